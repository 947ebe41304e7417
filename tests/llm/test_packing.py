import os
import zlib
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airshed.llm import tokens
from airshed.llm.packing import (
    PackingOptions,
    assemble_sequences,
    find_min_cost_cuts,
    pack_documents,
)
from airshed.llm.queries import default_tokenizer, packed_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_table,
)
from tests.support import get_data_dir


@cache
def load_tokenizer_json():
    return Path(default_tokenizer()).read_text(encoding="utf-8")


@cache
def load_tokenizer():
    return Tokenizer.from_str(load_tokenizer_json())


def encode_with_eos(text):
    return np.array(
        [*load_tokenizer().encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


_EDGE_CASE_FRAGMENTS = [
    *"aJÉßΣİ'.!<, \n\x1c\x85\xa0\u030c7",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, database=None, max_examples=400)
@given(st.text() | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join))
def test_per_word_encoding_matches_tokenizer(text):
    (encoded,) = tokens.get_encoder(load_tokenizer_json()).encode([text.encode()])
    assert encoded.ids.tolist() == encode_with_eos(text)[:-1].tolist()


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 100)
    encoder = tokens.WordEncoder(load_tokenizer(), shares_forms=True)
    for text in (generate_text(seed, 30) for seed in range(30)):
        assert (
            encoder.encode([text.encode()])[0].ids.tolist()
            == encode_with_eos(text)[:-1].tolist()
        )
        assert len(encoder) <= 100


def test_packed_ids_match_whitespace_preserving_tokenizer(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    options = PackingOptions(length=64, shortest=16, end_id=50256)
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(make_edge_case_documents(spark), path, options).orderBy(
        "doc_id", "copy", "start"
    )
    texts = [
        row[1] or "" for row in sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or 0)
    ]
    expected = [
        token_id for text in texts for token_id in (*tokenizer.encode(text).ids, 50256)
    ]
    assert (
        np.frombuffer(b"".join(row.ids for row in pieces.collect()), "<u4").tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(0, 9)), min_size=1, max_size=40)
)
def test_cuts_have_minimum_total_cost(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = dict(
        zip(positions.tolist(), [0, *(penalty for _, penalty in steps)], strict=True)
    )

    def cost(start, end):
        return penalties[end] + (0 if end - start in (4, 8, 16) else 16 - end + start)

    @cache
    def min_cost(end):
        starts = [start for start in penalties if 0 < end - start <= 16]
        return min((min_cost(start) + cost(start, end) for start in starts), default=0)

    cuts = find_min_cost_cuts(
        positions, np.array(list(penalties.values())), 16, shortest=4
    )
    assert (cuts[0], cuts[-1], np.diff(cuts).max() <= 16) == (0, positions[-1], True)
    assert sum(cost(*window) for window in pairwise(cuts)) == min_cost(positions[-1])


def test_packs_every_token_once_in_order_with_low_padding(spark):
    docs = read_parquet_table("documents").sort_values("doc_id")
    token_ids = dict(zip(docs.doc_id, map(encode_with_eos, docs.text), strict=True))
    pieces = packed_pieces(spark, get_data_dir("sf0.001")).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert pieces.doc_id.is_monotonic_increasing
    for key, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        assert (pieces.groupby(key).length.cumsum() - pieces.length).equals(
            pieces[offset_col]
        )
    assert pieces.groupby("doc_id").length.sum().tolist() == [
        len(ids) for ids in token_ids.values()
    ]
    for piece in pieces.itertuples():
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )

    lengths = pieces.groupby("sequence_id").length.sum()
    assert lengths.max() <= 4096
    assert (4096 - lengths[np.bitwise_count(lengths) > 1]).sum() < 0.01 * lengths.sum()
    period_id = encode_with_eos(".")[0]
    continuations = pieces[pieces.start > 0]
    assert (
        np.mean(
            [
                token_ids[p.doc_id][p.start - 1] == period_id
                for p in continuations.itertuples()
            ]
        )
        > 0.8
    )


def test_edge_case_rows_round_trip_across_multiple_shards(spark):
    options = PackingOptions(length=64, shortest=16)
    pieces = pack_documents(
        make_edge_case_documents(spark), default_tokenizer(), options, shard_bytes=300
    )
    sequences = sorted(assemble_sequences(pieces, length=64, pad_id=7).collect())
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or 0)
    expected = np.concatenate([encode_with_eos(row[1]) for row in sorted_rows])
    assert (
        b"".join(row.ids[: 4 * row.tokens] for row in sequences) == expected.tobytes()
    )
    for row in sequences:
        padding = np.frombuffer(row.ids, "<u4")[row.tokens :].tolist()
        assert padding == (
            [] if row.tokens.bit_count() == 1 else [7] * (64 - row.tokens)
        )


def test_handles_empty_input(spark):
    assert (
        pack_documents(make_documents(spark, []), default_tokenizer()).collect() == []
    )
