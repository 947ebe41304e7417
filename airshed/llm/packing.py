"""Pack documents, in order, into training sequences using dynamic programming.

Token ids are concatenated and cut into windows. A window's cost is its padding, plus a penalty if
it ends inside a document, and the cuts are chosen to minimize the total cost. Each shard of
document ids is packed independently by one task, a few million tokens at a time.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.ordering import ShardBoundaries
from airshed.llm.tokens import EncodedText, Encoder, get_encoder
from airshed.session import ship_package

SHARD_BYTES = 8 << 20
RUN_BYTES = 10 << 20

_PIECE_INT_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_PIECE_INT_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)
# Approximate memory overhead per document, expressed in equivalent bytes of text.
_DOCUMENT_OVERHEAD = 100


@dataclass(frozen=True)
class PackingOptions:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A sequence whose length is a power of two needs no padding, but only such lengths of at least
    ``shortest`` are considered. A sentence may be cut only at multiples of ``long_sentence``
    tokens, so that text without sentence breaks still fits.
    """

    length: int = 4096
    shortest: int = 256
    end_id: int = 2
    document_cut_penalty: int = 16
    sentence_cut_penalty: int = 64
    long_sentence: int = 128


class _Document(NamedTuple):
    doc_id: int | None
    copy: int
    text: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    rules: PackingOptions = PackingOptions(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    Every token belongs to exactly one piece. A piece has ``length`` tokens, begins at ``start`` in
    a document of ``doc_tokens`` tokens, and is placed at ``offset`` in ``sequence_id``. ``ids``
    holds the token ids as little-endian 32-bit integers. Sequence ids increase with ``doc_id``,
    nulls first, but are not consecutive. Each document ends with the end token, which is the only
    token of an empty document. Rows with the same ``doc_id`` are numbered by ``copy``, and later
    copies are placed after the rest of their shard so that they rarely share a sequence.
    Extra columns are ignored regardless of their names, and empty input produces empty output.

    ``tokenizer_file`` can be any JSON file from the tokenizers library. It is read on the driver
    and shipped with the tasks.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder(definition)
    text = coalesce("text", lit("")).cast("binary").alias("text")
    df = docs.select(col("doc_id").cast("bigint"), text)
    shards = ShardBoundaries.of(
        df, "doc_id", F.length("text") + _DOCUMENT_OVERHEAD, shard_bytes
    )
    copy_index = (
        row_number().over(Window.partitionBy("shard", "doc_id").orderBy("text")) - 1
    )
    return (
        df.withColumn("shard", shards.locate("doc_id"))
        .repartitionById(len(shards), "shard")
        .withColumn("copy", copy_index)
        .sortWithinPartitions("shard", "copy", "doc_id")
        .mapInArrow(
            partial(_pack_partition, definition, rules),
            from_arrow_schema(_PIECE_SCHEMA),
        )
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with its ``tokens`` count and ``ids``.

    ``ids`` is padded to ``length`` unless the token count is a power of two.
    """
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    num_tokens = F.sum("length")
    padded_length = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(length).cast("int")
    )
    ids = call_function(
        "rpad", concatenated, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        num_tokens.alias("tokens"), ids.alias("ids")
    )


def find_min_cost_cuts(
    positions: np.ndarray, penalties: np.ndarray, length: int, shortest: int = 1
) -> np.ndarray:
    """Return the cuts, from the first position to the last, that minimize padding plus penalties.

    A window from i to j needs ``length - positions[j] + positions[i]`` padding, so the best start
    for j is the reachable one that minimizes ``cost[i] + positions[i]``. A monotonic queue keeps
    that start at its front. The few windows with a power-of-two length are checked separately.
    """
    offsets = positions.tolist()
    earliest_start = np.searchsorted(positions, positions - length).tolist()
    unpadded = _unpadded_windows(positions, length, shortest)
    unpadded_end, unpadded_start = next(unpadded, (0, 0))

    # A position's key is the minimum cost of all windows before it, plus the position itself.
    keys = [offsets[0]]
    predecessors = [0]
    queue = deque([0])
    for end, penalty in enumerate(penalties[1:].tolist(), 1):
        while (best_start := queue[0]) < earliest_start[end]:
            queue.popleft()
        key = keys[best_start] + length
        while unpadded_end == end:
            if (
                unpadded_key := keys[unpadded_start]
                + offsets[end]
                - offsets[unpadded_start]
            ) < key:
                key, best_start = unpadded_key, unpadded_start
            unpadded_end, unpadded_start = next(unpadded, (0, 0))
        key += penalty
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(end)
        keys.append(key)
        predecessors.append(best_start)

    cut_indices = [len(offsets) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _unpadded_windows(
    positions: np.ndarray, length: int, shortest: int
) -> Iterator[tuple[int, int]]:
    """Return the (end, start) indices of every window of power-of-two length, sorted by end."""
    index_pairs = [np.zeros((2, 0), int)]
    for bit in range((shortest - 1).bit_length(), length.bit_length()):
        starts = np.searchsorted(positions, positions - (1 << bit))
        ends = np.flatnonzero(positions[starts] == positions - (1 << bit))
        index_pairs.append(np.stack([ends, starts[ends]]))
    windows = np.hstack(index_pairs)
    return zip(*windows[:, np.argsort(windows[0], kind="stable")].tolist(), strict=True)


def _pack_partition(
    definition: str, rules: PackingOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = get_encoder(definition)
    next_sequence_id = 0
    for shard, docs in _iter_shard_runs(batches):
        pieces = _pack_run(docs, encoder, rules, max(next_sequence_id, shard << 32))
        next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
        yield pieces


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[_Document]]]:
    """Yield ``(shard, documents)`` runs, splitting each shard so that a run fits in memory."""
    buffer = []
    buffered_bytes = 0
    current_shard = None
    for batch in batches:
        keys = (batch[name].to_pylist() for name in ("shard", "doc_id", "copy"))
        for shard, doc_id, copy, text in zip(*keys, batch["text"], strict=True):
            if buffer and (shard != current_shard or buffered_bytes >= RUN_BYTES):
                yield current_shard, buffer
                buffer, buffered_bytes = [], 0
            buffer.append(_Document(doc_id, copy, text.as_py()))
            buffered_bytes = buffered_bytes + len(buffer[-1].text) + _DOCUMENT_OVERHEAD
            current_shard = shard
    if buffer:
        yield current_shard, buffer


def _pack_run(
    docs: list[_Document],
    encoder: Encoder,
    rules: PackingOptions,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_ids, copies, texts = zip(*docs, strict=True)
    encoded = encoder.encode(texts)
    end_token = np.array([rules.end_id], np.uint32)
    token_ids = [part for doc in encoded for part in (doc.ids, end_token)]
    doc_offsets = np.cumsum([0, *(len(doc.ids) + 1 for doc in encoded)])
    cuts = find_min_cost_cuts(
        *_find_candidate_cuts(encoded, doc_offsets, rules), rules.length, rules.shortest
    )

    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_index, window_index = (
        np.searchsorted(offsets, starts, "right") - 1 for offsets in (doc_offsets, cuts)
    )
    buffers = (4 * piece_offsets).astype(np.int32), np.concatenate(token_ids).astype(
        "<u4", copy=False
    )
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
        "copy": np.take(copies, doc_index),
        "start": starts - doc_offsets[doc_index],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_index],
        "sequence_id": first_sequence_id + window_index,
        "offset": starts - cuts[window_index],
        "ids": pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        ),
    }
    return pa.record_batch(columns, schema=_PIECE_SCHEMA)


def _find_candidate_cuts(
    encoded_docs: list[EncodedText], doc_offsets: np.ndarray, rules: PackingOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where a window may end and the penalty for each."""
    # Keep the end token with the last sentence of its document.
    sentence_starts = [
        start + np.append(0, doc.sentence_ends[doc.sentence_ends < len(doc.ids)])
        for start, doc in zip(doc_offsets[:-1], encoded_docs, strict=True)
    ]
    sentence_cuts = np.concatenate([*sentence_starts, doc_offsets[-1:]])
    stride = min(rules.long_sentence, rules.length)
    long_sentences = np.flatnonzero(np.diff(sentence_cuts) > stride)
    mid_sentence_cuts = [
        np.arange(sentence_cuts[i] + stride, sentence_cuts[i + 1], stride)
        for i in long_sentences
    ]

    positions = np.sort(np.concatenate([sentence_cuts, *mid_sentence_cuts]))
    penalties = np.full(len(positions), rules.sentence_cut_penalty)
    penalties[np.searchsorted(positions, sentence_cuts)] = rules.document_cut_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties
