"""Batch tokenization and sentence boundary detection for any Hugging Face tokenizer definition."""

import json
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airshed.llm.text import iter_text_chunks

CACHED_WORDS = 1_000_000
PORTION_BYTES = 10 << 20

# Bit flag set on the last token id of a word that ends a sentence.
_SENTENCE_END_FLAG = 1 << 31
_SENTENCE_END_REGEX = r"""[.!?…。！？]["'”’»)\]]{0,3}"""
_SENTENCE_END = re.compile(rf"{_SENTENCE_END_REGEX}(?!\S)")
_LAST_OF_SENTENCE = re.compile(f"{_SENTENCE_END_REGEX}$")

# Most words are "plain": Latin letters, optionally followed by this punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&()*,.:;?'
_PROBE_TEXT = f"Two  words,\nthen a\tline's 10 ENDS!! {_LETTERS}{_PUNCTUATION} "

# Tokenizer steps that never cross a word boundary, and pre-tokenizers that drop whitespace.
_WORD_LOCAL_STEPS = {
    "NFC",
    "NFD",
    "Lowercase",
    "StripAccents",
    "ByteLevel",
    "Digits",
    "Punctuation",
}
_WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Recognizes regexes built only from elements that cannot match whitespace.
_NON_WHITESPACE_PATTERN = re.compile(
    r"(?:[\w'|+]|\[?(?:\\p\{[LMN]\})++\]?|\[\^\\s[^\]]*\])++"
)


class EncodedText(NamedTuple):
    """Token ids of a text and the exclusive end offset of each sentence, in tokens."""

    ids: np.ndarray
    sentence_ends: np.ndarray


class Encoder(ABC):
    """Produces the same ids as the tokenizer, without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: Sequence[bytes]) -> list[EncodedText]:
        flagged_ids = (np.frombuffer(ids, np.uint32) for ids in self._marked_ids(texts))
        return [
            EncodedText(
                ids & (_SENTENCE_END_FLAG - 1),
                np.flatnonzero(ids >= _SENTENCE_END_FLAG) + 1,
            )
            for ids in flagged_ids
        ]

    @abstractmethod
    def _marked_ids(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed 32-bit token ids of each text, with sentence ends flagged."""


class TextEncoder(Encoder):
    """Encodes each full text in a single tokenizer call. Works with any tokenizer."""

    def _marked_ids(self, texts: Sequence[bytes]) -> list[bytes]:
        return [self._marked_text(text.decode(errors="replace")) for text in texts]

    def _marked_text(self, text: str) -> bytes:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        char_ends = [match.end() for match in _SENTENCE_END.finditer(text)]
        token_ends = np.searchsorted(
            [start for start, _ in encoding.offsets], char_ends
        )
        ids[token_ends[token_ends > 0] - 1] |= _SENTENCE_END_FLAG
        return ids.tobytes()


class WordEncoder(Encoder):
    """Caches token ids per word, for tokenizers that encode words independently and drop whitespace.

    Splitting, cache lookup and id concatenation run in Arrow, so only cache misses reach Python.
    ``shares_forms`` is for tokenizers that are also case-insensitive and split off punctuation:
    case and punctuation variants of a plain word then share one cache entry, which is encoded
    directly by the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer, shares_forms: bool):
        super().__init__(tokenizer)
        self._model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        self._letters = _LETTERS if shares_forms else ""
        self._spelling = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
            for char in self._letters
            if pre_tokenizer
        }
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def _marked_ids(self, texts: Sequence[bytes]) -> list[bytes]:
        chunks_by_text = [list(iter_text_chunks(text)) for text in texts]
        chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
        chunks_with_offsets = zip(accumulate(map(len, chunks)), chunks, strict=True)
        chunk_ids = (
            ids
            for _, batch in groupby(
                chunks_with_offsets, lambda pair: pair[0] // PORTION_BYTES
            )
            for ids in self._piece_ids([chunk for _, chunk in batch])
        )
        return [
            b"".join(islice(chunk_ids, len(text_chunks)))
            for text_chunks in chunks_by_text
        ]

    def _piece_ids(self, chunks: list[bytes]) -> list[bytes]:
        offsets, words = _dictionary_encode_words(chunks)
        ids = self._form_ids(words.dictionary)
        # Arrow would otherwise retain its hash table memory in every worker.
        pa.default_memory_pool().release_unused()
        ids_by_chunk = pa.ListArray.from_arrays(offsets, ids.take(words.indices))
        return pc.binary_join(ids_by_chunk, b"").to_pylist()

    def _form_ids(self, forms: pa.Array) -> pa.Array:
        """Return the ids of each surface form, splitting plain words into letters and punctuation."""
        stems = pc.ascii_rtrim(forms, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(forms, self._letters)
        form_len, stem_len, suffix_len = (
            pc.binary_length(arr).to_numpy() for arr in (forms, stems, suffixes)
        )
        is_plain = (stem_len > 0) & (stem_len + suffix_len == form_len)
        lookup_keys = pc.if_else(is_plain, pc.utf8_lower(stems), forms), pc.if_else(
            is_plain, suffixes, ""
        )
        ids = self._look_up(pa.concat_arrays(lookup_keys))
        return pc.binary_join_element_wise(ids[: len(forms)], ids[len(forms) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = map(
            self._word_ids,
            encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False),
        )
        ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.binary())])
        # Frequent words tend to appear first, so keep the oldest entries when the cache is full.
        self._words, self._ids = encoded.dictionary[:CACHED_WORDS], ids[:CACHED_WORDS]
        return ids.take(encoded.indices[num_cached:])

    def _word_ids(self, word: str) -> bytes:
        if not word.strip(self._letters):
            pre_tokenized = word if word.isascii() else word.translate(self._spelling)
            return array(
                "I", map(attrgetter("id"), self._model.tokenize(pre_tokenized))
            ).tobytes()
        ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids)
        if ids and _LAST_OF_SENTENCE.search(word):
            ids[-1] |= _SENTENCE_END_FLAG
        return ids.tobytes()


def _dictionary_encode_words(texts: list[bytes]) -> tuple[pa.Array, pa.DictionaryArray]:
    """Split texts on whitespace and return the list offsets and the dictionary-encoded words."""
    strings = pa.array((text.decode(errors="replace") for text in texts), pa.string())
    words = pc.ascii_split_whitespace(strings)
    return words.offsets, words.flatten().dictionary_encode()


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the fastest encoder compatible with a tokenizer's JSON definition, cached across tasks.

    Word-level encoding is used only if the tokenizer's declared steps allow it and it reproduces
    the tokenizer's ids on a probe text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join(
        [
            _PROBE_TEXT,
            *added_tokens,
            *(f"A{token}s. {token.upper()}" for token in added_tokens),
        ]
    )
    expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
    for shares_forms in (True, False) if _supports_word_encoding(tokenizer) else ():
        encoder = WordEncoder(tokenizer, shares_forms)
        if encoder.encode([probe.encode()])[0].ids.tolist() == expected_ids:
            return encoder
    return TextEncoder(tokenizer)


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    def get_steps(component: object) -> list[dict]:
        if component is None:
            return []
        config = json.loads(component.__getstate__())
        return config.get("normalizers", config.get("pretokenizers", [config]))

    def drops_whitespace(step: dict) -> bool:
        keeps_matches = step.get("invert") and step.get("behavior") == "Removed"
        excludes_whitespace = keeps_matches and _NON_WHITESPACE_PATTERN.fullmatch(
            step["pattern"].get("Regex", "")
        )
        return step["type"] in _WHITESPACE_PRE_TOKENIZERS or bool(excludes_whitespace)

    normalizers = get_steps(tokenizer.normalizer)
    pre_tokenizers = get_steps(tokenizer.pre_tokenizer)
    other_steps = [
        step for step in normalizers if step != _COLLAPSE_WHITESPACE_STEP
    ] + pre_tokenizers[1:]
    is_word_local = all(step["type"] in _WORD_LOCAL_STEPS for step in other_steps)
    return is_word_local and any(map(drops_whitespace, pre_tokenizers[:1]))
