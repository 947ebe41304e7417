import math
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airshed.llm.boxes import hilbert_keys, build_candidate_mask
from airshed.llm.queries import embedding_codes
from airshed.llm.search import quantize
from airshed.llm.vector_codes import quantize_vectors, with_label_errors
from airshed.session import create_small_df
from tests.llm.support import read_parquet_table
from tests.support import INF, NAN, get_data_dir


def brute_force_quantize(vectors, parts=8, entries=16, passes=6):
    """Return reference codebooks, codes and errors by exhaustive search, using exact Python ints."""
    subvectors = (
        np.array(vectors, object).reshape(len(vectors), parts, -1).swapaxes(0, 1)
    )
    codebooks = subvectors[:, :entries].copy()
    for remaining in range(passes, -1, -1):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part, entry in product(
            range(parts), range(codebooks.shape[1] if remaining else 0)
        ):
            if len(members := subvectors[part, codes[part] == entry]):
                codebooks[part, entry] = members.sum(axis=0) // len(members)
    errors = distances.min(axis=2).sum(axis=0)
    return (
        codebooks.tolist(),
        [bytes(code) for code in codes.T.tolist()],
        errors.tolist(),
    )


def make_vectors_df(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id bigint, vector array<bigint>"
    )


def test_embedding_codes_match_brute_force(spark):
    embeddings = read_parquet_table("embeddings").sort_values("vec_id")
    vectors = [
        [math.floor(4096 * float(x)) for x in vector] for vector in embeddings.embedding
    ]
    codebooks, codes, errors = brute_force_quantize(vectors)
    actual = (
        embedding_codes(spark, get_data_dir("sf0.001")).orderBy("vec_id").toPandas()
    )
    assert (actual.code.tolist(), actual.error.tolist()) == (
        [code.hex() for code in codes],
        errors,
    )
    label_errors = (
        embeddings.assign(error=errors)
        .groupby("label", dropna=False)
        .error.transform("sum")
    )
    assert actual.label_error.tolist() == label_errors.tolist()
    serialized = ",".join(map(str, np.ravel(codebooks)))
    assert set(actual.codebooks_sha256) == {sha256(serialized.encode()).hexdigest()}


@pytest.mark.parametrize("scale", [1, 1 << 29], ids=["ties", "beyond 64 bits"])
def test_duplicate_vectors_across_partitions_match_brute_force(spark, configure, scale):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    vectors = np.random.default_rng(0).integers(-3, 4, (3000, 4)) * scale
    vectors[::3] = vectors[0]
    quantized = quantize_vectors(
        make_vectors_df(spark, vectors.tolist()).repartition(5), 2, 7, 3
    )
    codebooks, codes, errors = brute_force_quantize(vectors.tolist(), 2, 7, 3)
    assert quantized.codebooks.tolist() == codebooks
    decoded_df = quantized.codes.withColumn("decoded", quantized.decode(col("code")))
    _, actual_codes, actual_errors, decoded = map(
        list, zip(*sorted(decoded_df.collect()), strict=True)
    )
    assert (actual_codes, actual_errors) == (codes, errors)
    assert ((np.array(decoded, object) - vectors) ** 2).sum(axis=1).tolist() == errors


@pytest.mark.parametrize(("dimensions", "side"), [(1, 16), (2, 32), (3, 8), (8, 4)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, side):
    cells = np.array(list(product(range(side), repeat=dimensions)))
    path = cells[np.argsort(hilbert_keys((cells + 0.5) / side))]
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


def test_candidate_mask_prunes_most_centroids_but_keeps_nearest():
    points = np.random.default_rng(1).integers(0, 100, (64_000, 3))
    centroids = points[:16]
    blocks = points[np.argsort(hilbert_keys(points / 100))].reshape(-1, 64, 3)
    candidate_mask = build_candidate_mask(
        blocks.min(axis=1), blocks.max(axis=1), centroids
    )
    nearest = np.square(blocks[:, :, None] - centroids).sum(axis=3).argmin(axis=2)
    assert np.take_along_axis(candidate_mask, nearest, axis=1).all()
    assert candidate_mask.mean() < 0.2
    assert (candidate_mask.sum(axis=1) == 1).mean() > 0.2


def test_handles_malformed_rows_and_column_name_collisions(spark):
    embeddings = [
        (4, [1.0, -0.25, 3.0], None),
        (1, None, 1),
        (2, [1.0, None], 1),
        (3, [NAN, -INF], 1),
        (None, [5.0], 1),
        (5, [], None),
        (6, [9.0], 1),
        (6, [9.0], 1),
    ]
    df = create_small_df(
        spark, embeddings, "vec_id bigint, embedding array<float>, label int"
    )
    colliding_columns = dict.fromkeys(
        ["row", "part", "given", "code", "error"], lit("x")
    )
    df = df.withColumns({"vector": quantize("embedding", 1)} | colliding_columns)
    quantized = quantize_vectors(df, parts=2, entries=2, passes=1, keep=["label"])
    assert quantized.codebooks.tolist() == [[[6, -1], [0, 0]], [[3, 0], [0, 0]]]
    assert with_label_errors(quantized.codes).orderBy("vec_id").collect() == [
        (None, 1, b"\0\1", 2, 22),
        (4, None, b"\1\0", 2, 2),
        (5, None, b"\1\1", 0, 2),
        *[(6, 1, b"\0\1", 10, 22)] * 2,
    ]


def test_handles_int64_extremes_and_empty_input(spark):
    extremes_df = make_vectors_df(spark, [[2**63 - 1], [-(2**63)]])
    assert [
        row.error for row in quantize_vectors(extremes_df, passes=1).codes.collect()
    ] == [0, 0]
    single_centroid_df = quantize_vectors(extremes_df, entries=1, passes=1).codes
    assert [row.error for row in single_centroid_df.collect()] == [2**63 - 1] * 2
    empty_result = quantize_vectors(extremes_df.limit(0), passes=1)
    assert (empty_result.codebooks.size, empty_result.codes.collect()) == (0, [])
