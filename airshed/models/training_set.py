"""Training data, prepared once and shared by all candidate models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from airshed.errors import NoDataError
from airshed.models.model import Model
from airshed.models.scaler import Scaler
from airshed.models.split import NUM_FOLDS
from airshed.schema import LABEL, quote_identifier
from airshed.stats.blocks import (
    RowBlocks,
    StoredColumns,
    fill_missing,
    elementwise_merge,
)
from airshed.stats.columns import median_fill_values
from airshed.stats.draws import ROW_SEED, row_seed
from airshed.stats.moments import Moments

# Shard count and shard size both grow with the square root of the row count, with the size capped
# to fit in one task. Neither depends on the cluster, so training is reproducible across clusters.
_SHARD_ROWS_PER_SHARD = 1000
_MAX_SHARD_ROWS = 1_000_000


class Examples(NamedTuple):
    """A training set block split into its feature, label, fold and seed columns."""

    inputs: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    seed: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Examples:
        return cls(block[:, :-3], block[:, -3], block[:, -2], block[:, -1])


@dataclass(frozen=True)
class FitResult:
    """A fitted model and, for networks, the losses and learning rate of each epoch."""

    model: Model
    train_losses: Sequence[float] = ()
    val_losses: Sequence[float] = ()
    rates: Sequence[float] = ()

    @property
    def epochs(self) -> int | None:
        return len(self.train_losses) or None


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with the precomputed statistics shared by all models.

    Attributes:
        rows: The original input DataFrame.
        blocks: The rows in :class:`Examples` layout, nulls imputed with the exact training median.
        scaler: Medians, means and standard deviations of the features, followed by the label.
        fold_moments: Per-fold moments of the same columns.
    """

    rows: DataFrame
    blocks: RowBlocks
    scaler: Scaler
    fold_moments: Sequence[Moments]

    @classmethod
    @contextmanager
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str = LABEL,
        shuffled: bool = False,
    ) -> Iterator[TrainingSet]:
        """Build a training set from labelled rows with a ``fold``, scoped to a ``with`` block.

        The input is scanned several times, so it should be a materialized table.

        Args:
            shuffled: Randomly shuffle the rows into evenly sized partitions, as iterative fits
                require, and cache them.

        Raises:
            NoDataError: If there are no rows.
        """
        columns = (*features, label)
        seeded_df = df.select(
            *map(quote_identifier, columns), "fold", row_seed().alias(ROW_SEED)
        )
        with (
            RowBlocks.cached(_shuffle_into_shards(seeded_df), seeded_df.columns)
            if shuffled
            else nullcontext(StoredColumns.of(seeded_df, seeded_df.columns))
        ) as blocks:
            if not blocks.row_count:
                raise NoDataError("there are no training rows")
            medians = median_fill_values(df, columns)
            imputed_blocks = blocks.view(
                partial(fill_missing, values=np.append(medians, [0, 0]))
            )
            fold_moments = imputed_blocks.reduce(
                _moments_by_fold, elementwise_merge(Moments.merge)
            )
            overall_moments = Moments.merge(fold_moments)
            scaler = Scaler(
                columns, medians, overall_moments.mean, overall_moments.scale
            )
            yield cls(df, imputed_blocks, scaler, fold_moments)

    @property
    def label(self) -> str:
        return self.scaler.columns[-1]

    @property
    def inputs(self) -> Scaler:
        return self.scaler[:-1]

    def usable_folds(self) -> list[int]:
        """Return the folds that have nonzero label variance and leave other rows to train on."""
        return [
            fold
            for fold, moments in enumerate(self.fold_moments)
            if moments.variance[-1] > 0 and moments.count < self.blocks.row_count
        ]

    def within(self, fold: int) -> RowBlocks:
        return self.blocks.view(lambda block: block[Examples.of(block).fold == fold])


def _shuffle_into_shards(seeded_df: DataFrame) -> DataFrame:
    row_count = seeded_df.count()
    num_shards = math.ceil(
        max(
            math.sqrt(row_count / _SHARD_ROWS_PER_SHARD), row_count / _MAX_SHARD_ROWS, 1
        )
    )
    return seeded_df.repartition(num_shards, ROW_SEED).sortWithinPartitions(ROW_SEED)


def _moments_by_fold(block: np.ndarray) -> list[Moments]:
    folds = Examples.of(block).fold
    return [Moments.of(block[folds == fold, :-2]) for fold in range(NUM_FOLDS)]
