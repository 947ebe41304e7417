"""Random forest regression, trained in two phases following PLANET (Panda et al., 2009).

Large nodes are split using histograms aggregated across all tasks. Once a node's rows fit in a
single task, Spark shuffles them to that task, which builds the subtree locally. MLlib uses the
first phase all the way to the leaves, which for deep trees means shuffling a histogram per node
and partition for millions of tiny nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target

from airshed.models.model import CLASSICAL, Model
from airshed.models.training_set import Examples, FitResult, TrainingSet
from airshed.operators.batches import PACKED_SCHEMA, Batches, map_each_group, unpack
from airshed.session import free_shuffle_files, share
from airshed.stats.blocks import MERGE_FAN_IN, RecordBlocks, RowBlocks
from airshed.stats.draws import uniform
from airshed.stats.tallies import sketch_columns

# A node key packs the tree ID into the upper 32 bits and the node index into the lower 32. The root
# has index 1, and the children of p are 2p and 2p + 1. The value is a split threshold or leaf mean.
NODE_DTYPE = np.dtype(
    [("key", "i8"), ("value", "f8"), ("rows", "f4"), ("feature", "i4")]
)
LEAF = -1
_TREE_SHIFT = 32
_NODE_INDEX_MASK = (1 << _TREE_SHIFT) - 1

# Maximum number of node histograms (about 8 kB each) that a task builds or merges at once.
_NODES_PER_PASS = 16_384
_NODES_PER_MERGE = 65_536

# Rows are shuffled in waves (batches of trees). The binned rows of eight trees are smaller than the
# training set itself. For small training sets, a wave takes enough trees to reach _WAVE_ROWS rows.
_WAVE_TREES = 8
_WAVE_ROWS = 4_000_000
# Run waves concurrently, because a wave's straggler tasks leave most cores idle.
_MAX_CONCURRENT_WAVES = 3
# Free the shuffle files of completed waves after this many rows (about 4 GB).
_ROWS_ON_DISK = 200_000_000

# Route blocks through a tree in batches to amortize the per-node overhead.
_BLOCKS_PER_BATCH = 32
# Accumulate histograms in chunks that fit in the CPU cache.
_CHUNK_ROWS = 8192
# Each row adds one complex number to a bin. The real part is its weight plus this fraction, which
# counts up to 2**26 rows exactly, and the imaginary part is its weighted label.
_ROW_COUNT_UNIT = 2.0**-26

# The number of times a row appears in a bootstrap sample is Poisson-distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_COMMON_DRAW_LIMIT = 4


@dataclass(frozen=True)
class Forest:
    """Trees stored as parallel arrays, with each tree's nodes in breadth-first order.

    ``step`` is the offset to the left child, which a row follows if its ``feature`` is at most
    ``value``. The right child is the node after that. A leaf has step 0 and stores its prediction
    in ``value``.
    """

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray) -> Forest:
        """Build a forest from nodes sorted by key."""
        keys = np.ascontiguousarray(nodes["key"])
        is_split = nodes["feature"] != LEAF
        step = (
            np.searchsorted(keys, _left_child(keys)) - np.arange(len(keys))
        ) * is_split
        feature = np.maximum(nodes["feature"], 0).astype(np.int16)
        roots = np.flatnonzero((keys & _NODE_INDEX_MASK) == 1)
        return cls(roots, feature, nodes["value"].copy(), step.astype(np.int32))

    def leaves(self, inputs: np.ndarray, tree: int) -> np.ndarray:
        """Return the leaf index in the given tree for each row of a C-ordered matrix."""
        flat_inputs = inputs.ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        node = np.full(len(inputs), self.roots[tree])
        while (step := self.step.take(node)).any():
            is_right = flat_inputs.take(
                row_offsets + self.feature.take(node)
            ) > self.value.take(node)
            node += step + (is_right & (step > 0))
        return node

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        inputs, trees = np.ascontiguousarray(inputs), range(len(self.roots))
        return sum(self.value[self.leaves(inputs, tree)] for tree in trees) / len(trees)


@dataclass(frozen=True)
class RandomForest:
    """Bagged regression trees that consider sqrt(n_features) candidate features at each split.

    Bootstrap and feature sampling are derived from row and node hashes, so task retries are
    deterministic and the trees do not depend on where the second phase starts.

    Attributes:
        max_bins: Number of quantiles per feature used as split thresholds, at most 256.
        task_rows: Maximum number of rows in a node whose subtree is built by a single task.
    """

    trees: int = 200
    max_depth: int = 15
    min_leaf_rows: int = 5
    max_bins: int = 64
    seed: int = 42
    task_rows: int = 200_000
    name: str = "random_forest"
    family = CLASSICAL

    def fit(self, data: TrainingSet) -> FitResult:
        builder = self._grower(data)
        with builder.bin_once(data.blocks) as binned:
            forest = builder.grow(binned)
        return FitResult(Model(self.name, self.family, data.inputs.fill_only(), forest))

    def cross_validate(self, data: TrainingSet) -> dict[int, float]:
        """Return the R-squared on each usable fold of a forest trained on the other folds."""
        builder, scores = self._grower(data), {}
        with builder.bin_once(data.blocks) as binned:
            for fold in data.usable_folds():
                train_blocks = binned.view(partial(_exclude_fold, fold))
                forest = share(binned.packed.sparkSession, builder.grow(train_blocks))
                squared_error = data.within(fold).reduce(
                    partial(_squared_error, forest), sum
                )
                forest.destroy()
                scores[fold] = float(
                    1 - squared_error / data.fold_moments[fold].scatter[-1, -1]
                )
        return scores

    def _grower(self, data: TrainingSet) -> _TreeBuilder:
        sketches = sketch_columns(data.blocks, len(data.inputs.columns))
        thresholds = np.full((len(sketches), self.max_bins), np.inf)
        for feature_thresholds, sketch in zip(thresholds, sketches, strict=True):
            bin_edges = sketch.thinned(self.max_bins).values[:-1]
            feature_thresholds[: len(bin_edges)] = bin_edges
        return _TreeBuilder(self, thresholds, label_mean=data.scaler.means[-1])


class _BinnedRows(NamedTuple):
    """Binned training rows. ``bins`` has shape (features, rows)."""

    bins: np.ndarray
    label: np.ndarray
    seed: np.ndarray


class _SampleChunk(NamedTuple):
    """A chunk of sampled rows, with each row's bin offset, node slot and histogram increment."""

    starts: np.ndarray
    slot: np.ndarray
    amount: np.ndarray

    @classmethod
    def all_of(
        cls,
        row_offsets: np.ndarray,
        slot: np.ndarray,
        weight: np.ndarray,
        label: np.ndarray,
    ) -> Iterator[_SampleChunk]:
        for start in range(0, len(row_offsets), _CHUNK_ROWS):
            chunk_slice = slice(start, start + _CHUNK_ROWS)
            weights = weight[chunk_slice].astype(np.float64)
            increment = np.empty(len(weights), complex)
            increment.real, increment.imag = (
                weights + _ROW_COUNT_UNIT,
                weights * label[chunk_slice],
            )
            yield cls(row_offsets[chunk_slice], slot[chunk_slice], increment)

    def bins(self, flat_bins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each row's bin at its node's offset. Flat indexing is much faster than 2-D."""
        indices = offsets.take(self.slot)
        indices += self.starts
        return flat_bins.take(indices)

    def add_to(
        self, sums: np.ndarray, flat_bins: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Accumulate the rows into ``sums``, given each node's candidate feature offsets."""
        node_offsets = self.slot * sums[0].size
        bin_count = sums.shape[-1]
        for candidate_idx, feature_offsets in enumerate(offsets.T):
            indices = node_offsets + self.bins(flat_bins, feature_offsets)
            np.add.at(sums.ravel()[candidate_idx * bin_count :], indices, self.amount)

    def moved(self, slot: np.ndarray) -> _SampleChunk:
        """Reassign the rows to new slots, dropping those with a negative slot."""
        if len(active := np.flatnonzero(slot >= 0)) == len(slot):
            return self._replace(slot=slot)
        return _SampleChunk(
            self.starts.take(active), slot.take(active), self.amount.take(active)
        )


@dataclass(frozen=True)
class _TreeBuilder:
    """Builds trees from binned features. Split values are bin indices until training ends."""

    settings: RandomForest
    thresholds: np.ndarray
    label_mean: float

    def bin_once(self, blocks: RowBlocks) -> AbstractContextManager[RecordBlocks]:
        """Bin the training rows to one byte per feature, so later passes read only the bins."""
        bins_field = "bins", "u1", (len(self.thresholds),)
        dtype = np.dtype([("label", "f8"), ("seed", "u8"), ("fold", "u1"), bins_field])

        def bin_block(block: np.ndarray) -> np.ndarray:
            records = np.empty(len(block), dtype)
            inputs, records["label"], records["fold"], records["seed"] = Examples.of(
                block
            )
            for feature, thresholds in enumerate(self.thresholds):
                records["bins"][:, feature] = np.searchsorted(
                    thresholds, inputs[:, feature]
                )
            return records

        return RecordBlocks.encoded(blocks, bin_block, dtype)

    def grow(self, blocks: RecordBlocks) -> Forest:
        spark = blocks.packed.sparkSession
        trees = np.arange(self.settings.trees)
        nodes = _new_leaves((trees << _TREE_SHIFT) + 1, self.label_mean, np.inf)
        while (
            is_large := self._is_open(nodes) & (nodes["rows"] > self.settings.task_rows)
        ).any():
            indices = np.flatnonzero(is_large)[:_NODES_PER_PASS]
            fan_in = min(_NODES_PER_MERGE // len(indices), MERGE_FAN_IN)
            nodes_bc = share(spark, nodes)
            histograms = blocks.reduce_partitions(
                partial(self._gather, nodes_bc, indices), sum, fan_in
            )
            nodes_bc.destroy()
            keys = nodes["key"][indices]
            nodes[indices], children = self._split(
                keys, self._tried_features(keys), histograms
            )
            nodes = _sorted_nodes(nodes, children)

        is_open = self._is_open(nodes)
        partial_forest_bc = share(
            spark, (Forest.of(nodes), np.where(is_open, nodes["key"], 0))
        )
        parts = [nodes[~is_open]]
        trees_per_wave = max(_WAVE_TREES, _WAVE_ROWS // blocks.row_count)
        max_waves_on_disk = max(_ROWS_ON_DISK // (trees_per_wave * blocks.row_count), 1)

        def build_subtrees(wave: np.ndarray) -> np.ndarray:
            keyed_df = blocks.emit_partitions(
                partial(self._hand_over, partial_forest_bc, wave), PACKED_SCHEMA
            )
            subtrees_df = map_each_group(
                keyed_df, ["key"], [], self._finish, PACKED_SCHEMA
            )
            return unpack(subtrees_df.toArrow(), NODE_DTYPE)

        waves = np.array_split(trees, math.ceil(len(trees) / trees_per_wave))
        for wave_group in batched(waves, max_waves_on_disk):
            with ThreadPoolExecutor(_MAX_CONCURRENT_WAVES) as pool:
                futures = [
                    pool.submit(inheritable_thread_target(spark)(build_subtrees), w)
                    for w in wave_group
                ]
            parts += [future.result() for future in futures]
            if len(wave_group) == max_waves_on_disk:
                free_shuffle_files(spark)
        partial_forest_bc.destroy()
        nodes = _sorted_nodes(*parts)

        splits = np.flatnonzero(nodes["feature"] != LEAF)
        split_bins = nodes["value"][splits].astype(np.intp)
        nodes["value"][splits] = self.thresholds[nodes["feature"][splits], split_bins]
        return Forest.of(nodes)

    def _gather(
        self,
        nodes_bc: Broadcast,
        node_indices: np.ndarray,
        blocks: Iterator[np.ndarray],
    ) -> np.ndarray:
        """Compute one partition's histograms for the nodes at the given indices."""
        nodes = nodes_bc.value
        keys = nodes["key"][node_indices]
        forest = Forest.of(nodes)
        candidates = self._tried_features(keys)
        trees = keys >> _TREE_SHIFT
        path_mask = _ancestor_mask(forest, node_indices)
        histograms = np.zeros((3, *candidates.shape, self.settings.max_bins))
        for rows in self._binned(blocks):
            for tree in np.unique(trees):
                tree_nodes, weight = np.flatnonzero(trees == tree), self._bootstrap(
                    rows, tree
                )
                rows_by_leaf = _route_rows_to_leaves(
                    forest, tree, path_mask, rows.bins, np.flatnonzero(weight > 0)
                )
                groups = [rows_by_leaf[node] for node in node_indices[tree_nodes]]
                sampled = np.concatenate(groups)
                sums = self._new_sums(candidates[tree_nodes])
                slot = np.repeat(
                    np.arange(len(tree_nodes)), [len(group) for group in groups]
                )
                offsets = candidates[tree_nodes] * len(weight)
                labels = rows.label.take(sampled)
                for chunk in _SampleChunk.all_of(
                    sampled, slot, weight.take(sampled), labels
                ):
                    chunk.add_to(sums, rows.bins.ravel(), offsets)
                histograms[:, tree_nodes] += _cumulative_histograms(sums)
        return histograms

    def _hand_over(
        self,
        partial_forest_bc: Broadcast,
        trees: np.ndarray,
        blocks: Iterator[np.ndarray],
    ) -> Batches:
        """Yield a partition's sampled rows for each tree, keyed by the open node they reach.

        Rows that do not reach an open node are skipped.
        """
        forest, open_keys = partial_forest_bc.value
        path_mask = _ancestor_mask(forest, np.flatnonzero(open_keys))
        for rows in self._binned(blocks):
            records = np.empty(len(rows.label), self._row_type)
            records["label"], records["bins"] = rows.label, rows.bins.T
            for tree in trees:
                records["weight"] = weight = self._bootstrap(rows, tree)
                rows_by_leaf = _route_rows_to_leaves(
                    forest, tree, path_mask, rows.bins, np.flatnonzero(weight > 0)
                )
                if nodes := [
                    node for node, group in rows_by_leaf.items() if len(group)
                ]:
                    payloads = [
                        records.take(rows_by_leaf[node]).tobytes() for node in nodes
                    ]
                    yield pa.record_batch(
                        {"key": open_keys[nodes], "records": payloads}
                    )

    def _finish(self, batch: pa.RecordBatch) -> Batches:
        key = batch["key"][0].as_py()
        subtree = self._subtree(key, unpack(batch, self._row_type))
        yield pa.record_batch({"key": [key], "records": [subtree.tobytes()]})

    def _subtree(self, key: int, samples: np.ndarray) -> np.ndarray:
        """Build the subtree rooted at ``key`` level by level and return all of its nodes."""
        level = _new_leaves(np.array([key]), 0.0, len(samples))
        finished = []
        row_offsets = np.arange(
            samples.dtype.fields["bins"][1], samples.nbytes, samples.itemsize
        )
        flat_bins = samples.view(np.uint8)
        slot = np.zeros(len(samples), np.intp)
        chunks = list(
            _SampleChunk.all_of(row_offsets, slot, samples["weight"], samples["label"])
        )
        while True:
            candidates = self._tried_features(level["key"])
            sums = self._new_sums(candidates)
            for chunk in chunks:
                chunk.add_to(sums, flat_bins, candidates)
            level, children = self._split(
                level["key"], candidates, _cumulative_histograms(sums)
            )
            is_open = self._is_open(children)
            finished += [level, children[~is_open]]
            if not is_open.any():
                return np.concatenate(finished)

            child_slots = np.full((len(level), 2), -1)
            next_slots = np.where(is_open, np.cumsum(is_open) - 1, -1)
            child_slots[level["feature"] != LEAF] = next_slots.reshape(-1, 2)
            features = level["feature"].astype(np.intp)
            split_bins = np.where(features != LEAF, level["value"], 0).astype(np.uint8)
            for i, chunk in enumerate(chunks):
                is_right = chunk.bins(flat_bins, features) > split_bins.take(chunk.slot)
                chunks[i] = chunk.moved(child_slots.take(2 * chunk.slot + is_right))
            level = children[is_open]

    def _split(
        self, keys: np.ndarray, candidates: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Choose the split that most reduces each node's squared error.

        Returns the finalized nodes and their children.
        """
        left = histograms.reshape(3, len(keys), -1)
        rows, weight, label_sum = left
        node_rows, node_weight, node_sum = node_stats = left[:, :, -1:]
        means = np.full(len(keys), self.label_mean)
        np.divide(node_sum[:, 0], node_weight[:, 0], means, where=node_weight[:, 0] > 0)
        parents = _new_leaves(keys, means, 0)

        min_rows = self.settings.min_leaf_rows
        is_valid = (rows >= min_rows) & (rows <= node_rows - min_rows)
        deviation = label_sum * node_weight - weight * node_sum
        denominator = weight * (node_weight - weight)
        gain = np.divide(
            deviation * deviation,
            denominator,
            np.zeros_like(denominator),
            where=is_valid,
        )
        splits = np.flatnonzero(gain.max(axis=1) > 0)
        best = gain[splits].argmax(axis=1)
        candidate_idx, split_bin = np.divmod(best, self.settings.max_bins)
        parents["feature"][splits], parents["value"][splits] = (
            candidates[splits, candidate_idx],
            split_bin,
        )

        left_stats = left[:, splits, best]
        child_stats = np.stack(
            [left_stats, node_stats[:, splits, 0] - left_stats], axis=-1
        )
        child_rows, child_weight, child_sum = child_stats.reshape(3, -1)
        child_keys = (_left_child(keys[splits])[:, None] + [0, 1]).ravel()
        return parents, _new_leaves(child_keys, child_sum / child_weight, child_rows)

    def _is_open(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of nodes awaiting a split attempt. Finalized nodes have row count 0."""
        below_max_depth = (nodes["key"] & _NODE_INDEX_MASK) < 2**self.settings.max_depth
        return below_max_depth & (nodes["rows"] >= 2 * self.settings.min_leaf_rows)

    def _tried_features(self, keys: np.ndarray) -> np.ndarray:
        num_features = len(self.thresholds)
        draws = uniform(
            ~keys[:, None], self.settings.seed * num_features + np.arange(num_features)
        )
        return np.argsort(draws, axis=1)[:, : math.isqrt(num_features)]

    def _new_sums(self, candidates: np.ndarray) -> np.ndarray:
        """Return a zeroed accumulator indexed by node, candidate feature and bin."""
        return np.zeros((*candidates.shape, self.settings.max_bins), complex)

    @property
    def _row_type(self) -> np.dtype:
        bins_field = "bins", "u1", (len(self.thresholds),)
        return np.dtype([("label", "f8"), ("weight", "u1"), bins_field])

    def _binned(self, blocks: Iterator[np.ndarray]) -> Iterator[_BinnedRows]:
        columns = (
            (block["bins"].T.copy(), block["label"], block["seed"]) for block in blocks
        )
        for parts in batched(columns, _BLOCKS_PER_BATCH):
            yield _BinnedRows(*map(np.hstack, zip(*parts, strict=True)))

    def _bootstrap(self, rows: _BinnedRows, tree: int) -> np.ndarray:
        """Return the number of times each row appears in the tree's bootstrap sample."""
        draws = uniform(rows.seed, self.settings.seed * self.settings.trees + tree)
        weight = sum(
            (draws >= limit).view(np.uint8)
            for limit in _POISSON_CDF[:_COMMON_DRAW_LIMIT]
        )
        tail_rows = np.flatnonzero(weight == _COMMON_DRAW_LIMIT)
        weight[tail_rows] = np.searchsorted(_POISSON_CDF, draws[tail_rows], "right")
        return weight


def _ancestor_mask(forest: Forest, leaves: np.ndarray) -> np.ndarray:
    """Return a mask of the given leaves and all of their ancestors."""
    mask = np.zeros(len(forest.step), bool)
    splits = np.flatnonzero(forest.step)
    mask[leaves], left = True, splits + forest.step[splits]
    while ((has_marked_child := mask[left] | mask[left + 1]) != mask[splits]).any():
        mask[splits] = has_marked_child
    return mask


def _route_rows_to_leaves(
    forest: Forest, tree: int, path_mask: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Group row indices by the leaf they reach, skipping branches outside ``path_mask``."""
    rows_by_leaf = {}
    stack = [(forest.roots[tree], rows)] if path_mask[forest.roots[tree]] else []
    while stack:
        node, rows = stack.pop()
        if not forest.step[node]:
            rows_by_leaf[node] = rows
            continue
        is_right = bins[forest.feature[node]].take(rows) > int(forest.value[node])
        branches = enumerate((~is_right, is_right), node + forest.step[node])
        stack += [
            (child, rows.compress(mask)) for child, mask in branches if path_mask[child]
        ]
    return rows_by_leaf


def _cumulative_histograms(sums: np.ndarray) -> np.ndarray:
    """Return cumulative row counts, bootstrap weights and weighted label sums.

    Each is indexed by node, candidate feature and bin.
    """
    cumulative = sums.cumsum(axis=-1)
    histograms = np.empty((3, *sums.shape))
    rows, weight, label_sum = histograms
    np.subtract(cumulative.real, np.floor(cumulative.real, out=weight), out=rows)
    rows *= 1 / _ROW_COUNT_UNIT
    label_sum[:] = cumulative.imag
    return histograms


def _new_leaves(
    keys: np.ndarray, mean: np.ndarray | float, rows: np.ndarray | float
) -> np.ndarray:
    nodes = np.empty(len(keys), NODE_DTYPE)
    nodes["key"], nodes["value"], nodes["rows"], nodes["feature"] = (
        keys,
        mean,
        rows,
        LEAF,
    )
    return nodes


def _left_child(keys: np.ndarray) -> np.ndarray:
    return keys + (keys & _NODE_INDEX_MASK)


def _sorted_nodes(*parts: np.ndarray) -> np.ndarray:
    nodes = np.concatenate(parts)
    return nodes.take(np.argsort(nodes["key"], kind="stable"))


def _exclude_fold(fold: int, records: np.ndarray) -> np.ndarray:
    return records.compress(records["fold"] != fold)


def _squared_error(forest: Broadcast, block: np.ndarray) -> float:
    examples = Examples.of(block)
    return float(np.sum((forest.value.predict(examples.inputs) - examples.label) ** 2))
