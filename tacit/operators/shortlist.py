"""Approximate top-k recommendations from shortlists, for catalogues too large to search exhaustively per user.

Users whose vectors have similar directions prefer the same items, so a sample of users serves as centroids
(indexed by the ``guide`` column). Each centroid shortlists the items that score within a margin of its own
top k, and every user searches only the shortlist of the nearest centroid. The margin is calibrated on the
centroids themselves, from how far their true top items fall below the k-th score of the nearest other centroid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import broadcast_if_small, materialize, union_by_name
from tacit.functions.arrays import to_matrix
from tacit.functions.selection import rowwise_dot
from tacit.functions.vectors import norm
from tacit.joins import skew_join
from tacit.operators.groups import apply_to_groups, pack_batches, pack_rows
from tacit.operators.model import DEFAULT_TRIAL
from tacit.operators.ranking import (
    TOP_K_SCHEMA,
    QUERY_COLUMNS,
    QUERY_SCHEMA,
    to_query_vectors,
    explode_top_k_lists,
    merge_top_k_lists,
    recommend,
    score_group,
    compute_top_k_lists,
)
from tacit.settings import TaskLimits
from tacit.threads import run_concurrently

# Centroids scale with the cube root of the user count: 320 for a thousand users, 3,200 for a million, 32,000 for a billion.
CENTROIDS_PER_CUBE_ROOT = 32

# Number of vectors scored against all centroids in one batch.
BATCH_ROWS = 500

SHORTLIST_SCHEMA = "item_id binary, item_vec binary, guide int, tile int"


class Centroids(NamedTuple):
    """The unit vector of each centroid and the minimum score an item needs to enter its shortlist."""

    directions: np.ndarray
    thresholds: np.ndarray


def recommend_from_shortlists(
    users: DataFrame, items: DataFrame, seen: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Approximate ``ranking.recommend``, with a fraction of about ``recall`` of the rows in the true top ``k``.

    Scores are exact. Users whose shortlist has fewer than ``k`` unseen items fall back to a full catalogue search.
    """
    queries = to_query_vectors(users.withColumn("k", F.lit(k)))
    nonzero_queries = queries.filter(norm("vec") > 0)
    sample = nonzero_queries.orderBy(F.xxhash64("id")).limit(
        math.ceil(CENTROIDS_PER_CUBE_ROOT * users.count() ** (1 / 3))
    )
    centroids = _train_centroids(sample, items, seen, k, recall)
    if centroids is None:
        return recommend(users, items, seen, k)
    complete_lists = materialize(
        _search_shortlists(nonzero_queries, items, seen, centroids).filter(
            "size(best) = k"
        )
    )
    return explode_top_k_lists(
        complete_lists.unionByName(
            compute_top_k_lists(
                queries.join(complete_lists, "id", "left_anti"), items, seen
            )
        )
    )


def _train_centroids(
    sample: DataFrame, items: DataFrame, seen: DataFrame, k: int, recall: float
) -> Centroids | None:
    """Build centroids from the sampled users with a complete top-k list, or return ``None`` if there are none."""
    recommendations = explode_top_k_lists(
        compute_top_k_lists(sample, items, seen).filter("size(best) = k"), "vec"
    )
    top_items = recommendations.join(
        items.selectExpr("id as item_id", "vec as item_vec"), "item_id"
    ).toArrow()
    if not top_items.num_rows:
        return None
    top_items = top_items.sort_by([("user_id", "ascending"), ("rank", "ascending")])
    user_vectors, item_vectors = (
        to_matrix(top_items[name].combine_chunks()) for name in ("vec", "item_vec")
    )
    directions = user_vectors[::k] / np.linalg.norm(
        user_vectors[::k], axis=1, keepdims=True
    )
    kth_scores = rowwise_dot(directions, item_vectors[k - 1 :: k])

    nearest = np.empty(len(directions), int)
    for start in range(0, len(directions), BATCH_ROWS):
        similarity = directions[start : start + BATCH_ROWS] @ directions.T
        np.fill_diagonal(similarity[:, start:], -np.inf)
        nearest[start : start + BATCH_ROWS] = similarity.argmax(axis=1)
    nearest = nearest.repeat(k)
    margin = np.quantile(
        kth_scores[nearest] - rowwise_dot(directions[nearest], item_vectors), recall
    )
    return Centroids(
        directions, kth_scores - margin - 1e-9 * np.abs(item_vectors).max()
    )


def _search_shortlists(
    queries: DataFrame, items: DataFrame, seen: DataFrame, guides: Centroids
) -> DataFrame:
    """Compute each user's top-k list from the nearest centroid's shortlist. Large centroids are split into groups."""
    spark = queries.sparkSession
    items = items.selectExpr("id as item_id", "vec as item_vec", "xxhash64(id) as hash")
    assigned_users, assigned_items = run_concurrently(
        lambda: materialize(
            queries.mapInArrow(
                partial(_assign_users_to_centroids, guides),
                f"{QUERY_SCHEMA}, guide int",
            )
        ),
        lambda: materialize(
            items.mapInArrow(
                partial(_assign_items_to_shortlists, guides, ["item_id"]),
                "item_id bigint, guide int",
            )
        ),
    )
    shards, tiles = run_concurrently(
        lambda: _count_splits_per_centroid(
            assigned_users, guides, TaskLimits.of(spark).shard_users
        ),
        lambda: _count_splits_per_centroid(
            assigned_items, guides, TaskLimits.of(spark).tile_items
        ),
    )
    first_group = np.cumsum(shards * tiles) - shards * tiles
    grids = pa.table(
        {
            "guide": np.arange(len(shards)),
            "shards": shards,
            "tiles": tiles,
            "first_group": first_group,
        }
    )
    grids = broadcast_if_small(spark.createDataFrame(grids), len(shards))

    def assign_groups(
        df: DataFrame, shard_expr: str, tile_expr: str, *columns: str
    ) -> DataFrame:
        routed = df.join(grids, "guide").selectExpr(
            "*", f"{shard_expr} as to_shard", f"{tile_expr} as to_tile"
        )
        return routed.selectExpr(
            "int(first_group + to_shard * tiles + to_tile) as group", *columns
        )

    hashed_shard = "pmod(xxhash64(id), shards)"
    all_shards = "explode(sequence(0, shards - 1))"
    hashed_tile = "pmod(xxhash64(item_id), tiles)"
    all_tiles = "explode(sequence(0, tiles - 1))"
    shortlists = items.mapInArrow(
        partial(_pack_shortlists, guides, tiles), SHORTLIST_SCHEMA
    )
    seen = seen.selectExpr(
        "bigint(user_id) as id", "bigint(item_id) as item_id"
    ).dropna()
    exclusions = skew_join(
        seen.distinct(),
        assigned_users.select("id", "guide"),
        "id",
        "item_id",
        like=seen,
    )
    exclusions = skew_join(
        exclusions, assigned_items, ["item_id", "guide"], "id", "left_semi", like=seen
    )
    scoring_input = union_by_name(
        pack_rows(
            assign_groups(assigned_users, hashed_shard, all_tiles, *QUERY_COLUMNS[1:]),
            ["group"],
        ),
        pack_rows(
            assign_groups(
                exclusions,
                hashed_shard,
                hashed_tile,
                "id as seen_user",
                "item_id as seen_item",
            ),
            ["group"],
        ),
        assign_groups(shortlists, all_shards, "tile", "item_id", "item_vec"),
    ).selectExpr("*", f"{DEFAULT_TRIAL} as trial", "0 as tile")
    return merge_top_k_lists(
        apply_to_groups(
            scoring_input, int(shards @ tiles), partial(score_group, None), TOP_K_SCHEMA
        )
    )


def _count_splits_per_centroid(
    df: DataFrame, guides: Centroids, rows_per_split: int
) -> np.ndarray:
    """Return how many splits of about ``rows_per_split`` rows each centroid needs, with a minimum of one."""
    counts = dict(df.groupBy("guide").count().collect())
    return np.array(
        [
            math.ceil(counts.get(centroid_id, 1) / rows_per_split)
            for centroid_id in range(len(guides.thresholds))
        ]
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), BATCH_ROWS)
    )


def _assign_users_to_centroids(
    guides: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the index of each user's nearest centroid as the ``guide`` column."""
    for users in _slice_batches(batches):
        nearest = (to_matrix(users["vec"]) @ guides.directions.T).argmax(axis=1)
        yield users.append_column("guide", pa.array(nearest, pa.int32()))


def _assign_items_to_shortlists(
    guides: Centroids, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each item's ``columns`` once per centroid that shortlists it, with the centroid index as ``guide``."""
    for items in _slice_batches(batches):
        item_indices, centroid_ids = np.nonzero(
            to_matrix(items["item_vec"]) @ guides.directions.T >= guides.thresholds
        )
        yield items.select(columns).take(item_indices).append_column(
            "guide", pa.array(centroid_ids, pa.int32())
        )


def _pack_shortlists(
    guides: Centroids, tiles: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the shortlisted items and their vectors by centroid and tile before the shuffle."""

    def assign_tiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        tile = batch["hash"].to_numpy() % tiles[batch["guide"].to_numpy()]
        return batch.drop_columns("hash").append_column(
            "tile", pa.array(tile, pa.int32())
        )

    assigned_items = _assign_items_to_shortlists(
        guides, ["item_id", "item_vec", "hash"], batches
    )
    return pack_batches(["guide", "tile"], False, map(assign_tiles, assigned_items))
