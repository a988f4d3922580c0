"""Aggregate statistics over all user or item vectors.

The Gram matrix ``sum(c * v v')`` accounts for all missing pairs at once, so training never
enumerates them. It has ``factors**2`` entries regardless of the number of vectors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.functions.arrays import to_matrix
from tacit.functions.least_squares import weighted_outer_sums


class Moments(NamedTuple):
    """Additive statistics of a set of vectors. The defaults represent the empty set.

    Attributes:
        vectors: Number of vectors.
        squares: Sum of all squared entries.
        pair_loss: Set by an update: the loss of the vectors' pairs, minus their loss if treated as missing.
        seconds: Set by an update: the task time it took.
        gram: ``sum(c * v v')``.
    """

    vectors: float = 0.0
    squares: float = 0.0
    pair_loss: float = 0.0
    seconds: float = 0.0
    gram: np.ndarray | float = 0.0

    def plus(self, other: Moments) -> Moments:
        """Return the field-wise sum of these moments and ``other``."""
        return Moments(*(left + right for left, right in zip(self, other)))


def compute_flat_moments(
    vectors: np.ndarray,
    weights: np.ndarray,
    pair_loss: float = 0.0,
    seconds: float = 0.0,
) -> np.ndarray:
    """Compute the moments of ``vectors`` as a flat array, the format tasks use for partial aggregates."""
    return np.append(
        [len(vectors), np.square(vectors).sum(), pair_loss, seconds],
        weighted_outer_sums(vectors, weights),
    )


def collect_moments(partials: Iterable[Sequence]) -> dict[tuple, Moments]:
    """Sum ``(key..., cells)`` rows by key. Missing keys default to empty ``Moments``."""
    totals: dict[tuple, Moments] = defaultdict(Moments)
    for *key, (vectors, squares, pair_loss, seconds, *gram) in partials:
        moments = Moments(
            vectors,
            squares,
            pair_loss,
            seconds,
            np.reshape(gram, (math.isqrt(len(gram)), -1)),
        )
        totals[tuple(key)] = totals[tuple(key)].plus(moments)
    return totals


def sum_arrays_by_key(partials: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the ``cells`` arrays element-wise per key, exploding them so that Spark aggregates before the shuffle."""
    sums = (
        partials.select(*key, F.posexplode("cells"))
        .groupBy(*key, "pos")
        .agg(F.sum("col").alias("value"))
    )
    return sums.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("cells")
    )


def aggregate_moments(vectors: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate ``(vec, c)`` rows into one ``(key..., cells)`` row per key. The key must have low cardinality."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for key_values, rows in batch.select(key).to_pandas().groupby(list(key)):
                group_batch = batch.take(rows.index.to_numpy())
                totals[key_values] += compute_flat_moments(
                    to_matrix(group_batch["vec"]), group_batch["c"].to_numpy()
                )
            schema = batch.select([*key, "vec"]).rename_columns([*key, "cells"]).schema
        for key_values, cells in totals.items():
            yield pa.record_batch(
                [*([value] for value in key_values), [cells]], schema=schema
            )

    rows = vectors.select(*key, "vec", "c")
    return sum_arrays_by_key(
        rows.mapInArrow(
            aggregate_partition, rows.selectExpr(*key, "vec as cells").schema
        ),
        key,
    )


def moments_by(vectors: DataFrame, *key: str) -> dict[tuple, Moments]:
    """Compute the moments of the ``(vec, c)`` rows per key and collect them to the driver."""
    return collect_moments(aggregate_moments(vectors, key).collect())


def compute_gram_table(vectors: DataFrame, factors: int) -> DataFrame:
    """Compute the Gram matrix of one trial's vectors as ``(f, g, value)`` rows. Empty input gives all zeros."""
    moments_df = aggregate_moments(vectors, ["trial"]).agg(
        F.first("cells").alias("cells")
    )
    return moments_df.selectExpr(
        f"explode(sequence(0, {factors**2 - 1})) as cell", "cells"
    ).selectExpr(
        f"int(cell div {factors}) as f",
        f"cell % {factors} as g",
        f"coalesce(get(cells, size(cells) - {factors**2} + cell), 0D) as value",
    )
