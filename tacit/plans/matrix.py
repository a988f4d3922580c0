"""Jobs that profile and prepare the user-item matrix of the feedback history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.operators.estimates import estimate_daily_growth
from tacit.operators.interactions import (
    VALID_IDS_FILTER,
    ITEM,
    USER,
    build_dense_indexes,
    compute_matrix_stats,
    encode_matrix,
    union_sides,
)
from tacit.operators.neighbours import build_adjacency_pages, merge_adjacency_pages
from tacit.operators.pruning import compute_k_core
from tacit.operators.weights import count_users_per_item, compute_popularity_from_counts
from tacit.plans.inputs import read_history_pairs
from tacit.plans.presets import SWEEPS
from tacit.settings import BASELINE, Settings
from tacit.sources.tables import read_table
from tacit.sources.versions import publish_table


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the history's row, pair, user and item counts, sparsity and key skew."""
    return compute_matrix_stats(read_table(spark, data_dir, "rating_events"))


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily growth in users, items and pairs to within 5%, for cluster sizing."""
    return estimate_daily_growth(read_table(spark, data_dir, "rating_events"))


def min_interactions_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, minimum: int = 10
) -> DataFrame:
    """Publish as ``interactions`` the k-core in which every user and item has at least ``minimum`` pairs."""
    return publish_table(
        "interactions",
        compute_k_core(read_history_pairs(spark, data_dir), minimum),
        output_dir,
    )


def items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's items as a list sorted in ascending order."""
    adjacency_lists = merge_adjacency_pages(
        build_adjacency_pages(read_history_pairs(spark, data_dir), USER)
    )
    return adjacency_lists.selectExpr(
        "id as user_id",
        "bigint(size(neighbours)) as item_count",
        "neighbours as item_list",
    )


def users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's users as a list sorted in ascending order."""
    adjacency_lists = merge_adjacency_pages(
        build_adjacency_pages(read_history_pairs(spark, data_dir), ITEM)
    )
    return adjacency_lists.selectExpr(
        "id as item_id",
        "bigint(size(neighbours)) as user_count",
        "neighbours as user_list",
    )


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user and item ID to a dense index, for tools that address the matrix by position."""
    indexes = build_dense_indexes(
        read_table(spark, data_dir, "rating_events").filter(VALID_IDS_FILTER)
    )
    return union_sides(indexes[USER], indexes[ITEM])


def indexed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the pairs as a sparse matrix with dense row and column indexes and unit weights."""
    return encode_matrix(read_history_pairs(spark, data_dir))


def item_missing_weights(
    spark: SparkSession, data_dir: str, settings: Settings = BASELINE
) -> DataFrame:
    """Compute each item's popularity and the weight ``c`` given to its missing pairs as negative feedback."""
    popularity = compute_popularity_from_counts(
        count_users_per_item(read_history_pairs(spark, data_dir)), [settings.alpha]
    )
    return popularity.items.selectExpr(
        "*", f"{popularity.weight(settings.w0, settings.alpha)} as c"
    )


def missing_weight_ranges(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = SWEEPS["alpha"].values,
    w0s: Sequence[float] = SWEEPS["w0"].values,
) -> DataFrame:
    """Compute the minimum and maximum item weight for each ``alpha`` and ``w0``, as a sanity check before a sweep."""
    popularity = compute_popularity_from_counts(
        count_users_per_item(read_history_pairs(spark, data_dir)), alphas
    )
    share_stats = popularity.items.agg(
        F.count("*").alias("item_count"),
        F.min("share").alias("rarest"),
        F.max("share").alias("commonest"),
    )
    range_exprs = (
        f"struct({alpha}D as alpha, {w0}D as w0, item_count, {popularity.weight(w0, alpha, 'rarest')} as weight_min, "
        f"{popularity.weight(w0, alpha, 'commonest')} as weight_max)"
        for alpha in alphas
        for w0 in w0s
    )
    return share_stats.filter("item_count > 0").selectExpr(
        f"inline(array({', '.join(range_exprs)}))"
    )
