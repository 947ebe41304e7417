"""Exact nearest-centroid search over blocks of integer points, with bounding-box pruning."""

import numpy as np

_KEY_BITS = 63
_GRID_BITS = 10


def hilbert_keys(coords: np.ndarray) -> np.ndarray:
    """Return the Hilbert curve index (Skilling, 2004) of each row of coordinates in [0, 1].

    A key encodes at most 63 dimensions. Additional dimensions do not affect the ordering.
    """
    coords = coords[:, :_KEY_BITS]
    bits = min(_KEY_BITS // coords.shape[1], _GRID_BITS)
    axes = (coords.T * (1 << bits)).clip(0, (1 << bits) - 1).astype(np.int16, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = ((axis >> level) & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # The interleaved bits are the Gray code of the Hilbert index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


def build_candidate_mask(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return a box-by-centroid mask of the centroids that may be nearest to a point in each box.

    Ties go to the lowest index. The reference centroid minimizes the distance to the farthest
    corner of the box. Another centroid is pruned if the reference is preferred even at the corner
    most favorable to that centroid (Kanungo et al., 2002). This always holds when its minimum
    distance to the box exceeds the reference's maximum distance.
    """
    low, high = low[:, None], high[:, None]
    reference_idx = _squared_norms(
        np.maximum(centroids - low, high - centroids)
    ).argmin(axis=1)[:, None]
    reference = centroids[reference_idx]
    corner = np.where(centroids > reference, high, low)
    margin = _squared_norms(corner - centroids) - _squared_norms(corner - reference)
    return (margin < 0) | ((margin == 0) & (np.arange(len(centroids)) <= reference_idx))


def find_nearest_candidates(
    points: np.ndarray,
    block_sizes: np.ndarray,
    candidate_mask: np.ndarray,
    centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each point's nearest candidate centroid.

    ``points`` holds the concatenated blocks, whose lengths are given by ``block_sizes``. Each point
    is compared only with its block's candidates. Ties go to the lowest index.
    """
    nearest_idx = np.full(len(points), -1, np.int32)
    min_distances = np.zeros(len(points), points.dtype)
    for centroid_idx in np.flatnonzero(candidate_mask.any(axis=0)):
        rows = np.flatnonzero(candidate_mask[:, centroid_idx].repeat(block_sizes))
        distances = _squared_norms(points[rows] - centroids[centroid_idx])
        is_nearer = (nearest_idx[rows] < 0) | (distances < min_distances[rows])
        nearest_idx[rows[is_nearer]], min_distances[rows[is_nearer]] = (
            centroid_idx,
            distances[is_nearer],
        )
    return nearest_idx, min_distances


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
