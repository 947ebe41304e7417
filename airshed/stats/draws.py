"""Deterministic per-row random numbers that are stable across retries and repartitioning."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from airshed.schema import KEY

ROW_SEED = "_row_seed"


def row_seed() -> Column:
    """Hash the station and hour to 52 bits, so that a double can represent the seed exactly."""
    return shiftrightunsigned(xxhash64(*KEY), 12)


def uniform(seeds: np.ndarray, stream: int | np.ndarray) -> np.ndarray:
    """Generate one uniform value in [0, 1) per seed with SplitMix64. Streams are independent."""
    increment = (np.array(stream, dtype=np.uint64, ndmin=1) + 1) * 0x9E3779B97F4A7C15
    state = seeds.astype(np.uint64, copy=False) + increment
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> shift
        state *= multiplier
    state ^= state >> 31
    state >>= 11
    return state.view(np.int64) * 2.0**-53
