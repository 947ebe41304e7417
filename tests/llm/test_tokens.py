import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer, normalizers

from airshed.llm import text, tokens
from airshed.llm.queries import default_tokenizer
from airshed.llm.tokens import TextEncoder, WordEncoder, get_encoder

# Synthetic fragments that exercise interactions between case, accents and punctuation.
TEXT_FRAGMENTS = [
    *"abJSTWß'’..!?,,   \n\t\x1c\x85\xa0İΣéÉÿ1<|>漢\u0301\u030a\u030c",
    "'s",
    "'LL",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


def load_tokenizer_json(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def assert_token_ids_match(tokenizer_json, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoded = get_encoder(tokenizer_json).encode([sample.encode() for sample in texts])
    for sample, actual in zip(texts, encoded, strict=True):
        assert (
            actual.ids.tolist()
            == tokenizer.encode(sample, add_special_tokens=False).ids
        ), sample


@pytest.mark.parametrize(
    ("name", "kind"),
    [("word_bpe_49k.json", WordEncoder), ("byte_bpe_50k.json", TextEncoder)],
)
def test_selected_encoder_matches_tokenizer(name, kind):
    tokenizer_json = load_tokenizer_json(name)
    rng = random.Random(0)
    assert isinstance(get_encoder(tokenizer_json), kind)
    for _ in range(20):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 10)))
            for _ in range(1000)
        ]
        assert_token_ids_match(tokenizer_json, texts)


def test_encodes_texts_across_chunk_and_batch_boundaries(monkeypatch):
    monkeypatch.setattr(text, "PIECE_BYTES", 20)
    monkeypatch.setattr(tokens, "PORTION_BYTES", 100)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size))
        for size in (0, 500, 0, 0, 3, 90, 0)
    ]
    assert_token_ids_match(load_tokenizer_json("word_bpe_49k.json"), texts)


@pytest.mark.parametrize("added", ["ozonelayer", "ozone layer"])
def test_respects_alphabetic_added_tokens(added):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.add_tokens([added])
    assert_token_ids_match(
        tokenizer.to_str(), [f"The {added}, and thin{added.upper()}s."]
    )


def test_respects_multi_word_normalizer_not_covered_by_probe_texts():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    steps = [normalizers.Lowercase(), normalizers.Replace("ozone layer", "sky")]
    tokenizer.normalizer = normalizers.Sequence(steps)
    assert_token_ids_match(tokenizer.to_str(), ["The ozone layer is thin."])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sentence_boundary_requires_terminator_followed_by_whitespace(name):
    (encoded,) = get_encoder(load_tokenizer_json(name)).encode(
        [b"See a.b, then go. Now! ok"]
    )
    assert (len(encoded.ids), encoded.sentence_ends.tolist()) == (11, [8, 10])


def test_invalid_utf8_decodes_to_replacement_characters():
    # Deliberately malformed UTF-8.
    malformed = b"caf\xc3 \xff. ok"
    encoder = get_encoder(load_tokenizer_json("word_bpe_49k.json"))
    actual, expected = encoder.encode(
        [malformed, malformed.decode(errors="replace").encode()]
    )
    assert actual.ids.tolist() == expected.ids.tolist()
