"""Adjacency lists (the items of each user and the users of each item), split into pages of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import (
    CountedFrame,
    broadcast_if_small,
    materialize_with_count,
    materialize,
)
from tacit.operators.interactions import OPPOSITE_SIDE, PAIR_COLUMNS
from tacit.settings import TaskLimits


def find_hot_ids(pairs: DataFrame, side: str) -> CountedFrame:
    """Return ``(<side>_id, <side>_pages)`` for the ids with more pairs than fit in one page."""
    page_size = TaskLimits.of(pairs.sparkSession).page_links
    hot_id_counts = pairs.groupBy(f"{side}_id").count().filter(f"count > {page_size}")
    return materialize_with_count(
        hot_id_counts.selectExpr(
            f"{side}_id", f"ceil(count / {page_size}) as {side}_pages"
        )
    )


def build_adjacency_pages(pairs: DataFrame, side: str) -> DataFrame:
    """Build ``(id, page, neighbours)`` rows for one side. Hot ids are salted into multiple pages across tasks.

    Every other id has a single row with a null ``page``.
    """
    pairs = materialize(pairs.select(*PAIR_COLUMNS))
    edges, page_expr = pairs, "bigint(null)"
    if (hot_ids := find_hot_ids(pairs, side)).total:
        edges = pairs.join(broadcast_if_small(*hot_ids), f"{side}_id", "left")
        page_expr = f"pmod(xxhash64({OPPOSITE_SIDE[side]}_id), {side}_pages)"
    salted_edges = edges.selectExpr(
        f"{side}_id as id", f"{page_expr} as page", f"{OPPOSITE_SIDE[side]}_id as other"
    )
    # Repartition explicitly: after a shuffle join, Spark would reuse its partitioning and keep a hot id in one task.
    pages = salted_edges.repartition("id", "page").groupBy("id", "page")
    return pages.agg(F.sort_array(F.collect_list("other")).alias("neighbours"))


def merge_adjacency_pages(pages: DataFrame) -> DataFrame:
    """Merge pages into one ``(id, neighbours)`` row per id, with sorted neighbours. Only hot ids are shuffled.

    This is for consumers that require a single array per id; the array grows with the id's degree.
    Training and ranking work on pages and never call it.
    """
    merged_neighbours = F.sort_array(F.flatten(F.collect_list("neighbours"))).alias(
        "neighbours"
    )
    hot_df = pages.filter("page is not null").groupBy("id").agg(merged_neighbours)
    return pages.filter("page is null").drop("page").unionByName(hot_df)
