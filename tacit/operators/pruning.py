"""K-core filtering: iteratively remove low-degree users and items until all remaining ids have enough pairs."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import (
    CountedFrame,
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    spill,
)
from tacit.joins import broadcast_or_skew_join
from tacit.operators.components import connected_components
from tacit.operators.interactions import (
    OPPOSITE_SIDE,
    PAIR_COLUMNS,
    ENTITY_TYPES,
    degrees,
)

# Initial passes that only remove ids already below the minimum degree. They do nearly all the work on real data.
SIMPLE_PRUNING_PASSES = 6


def compute_k_core(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest subset of ``pairs`` in which every id has at least ``min_degree`` pairs, with both ids' degrees.

    Each pass drops some ids along with their pairs, so later passes scan only the remaining rows.
    """
    pairs = materialize(pairs.select(*PAIR_COLUMNS))
    for pass_index in itertools.count():
        counts, metrics = materialize_with_metrics(
            degrees(pairs),
            ids=F.count("*"),
            rare=F.count_if(F.col("pairs") < min_degree),
        )
        if not metrics["rare"]:
            return _join_on_both_ids(
                pairs, CountedFrame(counts, metrics["ids"])
            ).select(*PAIR_COLUMNS, "user_pairs", "item_pairs")
        if pass_index < SIMPLE_PRUNING_PASSES:
            ids_to_remove = CountedFrame(
                counts.filter(F.col("pairs") < min_degree), metrics["rare"]
            )
        else:
            ids_to_remove = _find_cascading_removals(
                pairs,
                materialize_with_count(counts.filter(F.col("pairs") <= min_degree)),
                min_degree,
            )
        # A checkpoint would inherit the join's size estimate, which is squared in every pass.
        pairs = spill(
            _join_on_both_ids(pairs, ids_to_remove, "left_anti").select(*PAIR_COLUMNS)
        )


def _join_on_both_ids(
    pairs: DataFrame, counts: CountedFrame, how: str = "inner"
) -> DataFrame:
    """Join ``counts`` to the pairs on both user and item id. An anti join keeps the pairs where neither id matches."""
    joined = pairs
    for side in ENTITY_TYPES:
        side_counts = counts.rows.filter(f"side = '{side}'").selectExpr(
            f"id as {side}_id", f"pairs as {side}_pairs"
        )
        joined = broadcast_or_skew_join(
            joined,
            side_counts,
            counts.total,
            f"{side}_id",
            f"{OPPOSITE_SIDE[side]}_id",
            how,
            like=pairs,
        )
    return joined


def _find_cascading_removals(
    pairs: DataFrame, critical_ids: CountedFrame, min_degree: int
) -> CountedFrame:
    """Return the ``critical_ids`` (those with degree at most ``min_degree``) that are certain to be removed.

    A critical id is removed as soon as any of its neighbours is. A connected component of them can therefore be dropped
    at once if any member is below ``min_degree``, so a chain of removals takes a number of steps logarithmic in its length.
    """
    endpoints = (
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"))
        for side in ENTITY_TYPES
    )
    components = connected_components(
        _join_on_both_ids(pairs, critical_ids).select(*endpoints).toDF("a", "b")
    )
    nodes = critical_ids.rows.withColumn("node", F.struct("side", "id")).join(
        components, "node", "left"
    )
    nodes = materialize(nodes.withColumn("root", F.coalesce("root", "node")))
    roots_to_remove = (
        nodes.filter(F.col("pairs") < min_degree).select("root").distinct()
    )
    return materialize_with_count(
        broadcast_or_skew_join(
            nodes, roots_to_remove, critical_ids.total, "root", "id", "left_semi"
        ).select("side", "id", "pairs")
    )
