"""Build the sparse user-item matrix from feedback rows and compute statistics on it.

A *pair* is a distinct ``(user_id, item_id)``: any feedback counts as one positive, regardless of its
rating or how often it is repeated. An *event* is a feedback row with all its fields populated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import materialize
from tacit.joins import skew_join
from tacit.operators.ordering import numbered
from tacit.threads import run_concurrently

USER = "user"
ITEM = "item"
ENTITY_TYPES = (USER, ITEM)
OPPOSITE_SIDE = {USER: ITEM, ITEM: USER}
PAIR_COLUMNS = ["user_id", "item_id"]

VALID_IDS_FILTER = "user_id is not null and item_id is not null"
COMPLETE_EVENT_FILTER = f"{VALID_IDS_FILTER} and ts is not null and rating is not null and not isnan(rating)"


def filter_valid_ids(feedback: DataFrame) -> DataFrame:
    """Drop rows with a null user or item id and cast both ids to ``bigint``."""
    return feedback.filter(VALID_IDS_FILTER).withColumns(
        {name: F.col(name).cast("bigint") for name in PAIR_COLUMNS}
    )


def get_distinct_pairs(feedback: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs in a feedback table."""
    return filter_valid_ids(feedback).select(*PAIR_COLUMNS).distinct()


def get_pairs_with_first_ts(feedback: DataFrame) -> DataFrame:
    """Return each pair with its earliest timestamp as ``first_ts``, or null if it has no timestamp."""
    return (
        filter_valid_ids(feedback)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("ts").alias("first_ts"))
    )


def filter_complete_events(feedback: DataFrame) -> DataFrame:
    """Drop rows with a null id, timestamp or rating, or a NaN rating."""
    return feedback.filter(COMPLETE_EVENT_FILTER)


def with_arrival_order(events: DataFrame) -> DataFrame:
    """Add ``arrival``, a sort key that orders feed events as the collector received them."""
    return events.withColumn("arrival", F.struct("received_ts", "event_id"))


def deduplicate_feed_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the complete events of an at-least-once feed and add the ``arrival`` sort key."""
    return with_arrival_order(
        filter_complete_events(feed)
        .select("event_id", *PAIR_COLUMNS, "ts", "received_ts")
        .distinct()
    )


def to_bidirectional_edges(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each pair into two ``(side, id, other)`` edges: user to item and item to user."""
    edge_exprs = (
        f"struct('{side}' as side, {side}_id as id, {OPPOSITE_SIDE[side]}_id as other)"
        for side in ENTITY_TYPES
    )
    return pairs.selectExpr(f"inline(array({', '.join(edge_exprs)}))", *extra_columns)


def degrees(pairs: DataFrame) -> DataFrame:
    """Count the pairs of each user and item, as ``(side, id, pairs)`` rows."""
    return (
        to_bidirectional_edges(pairs)
        .groupBy("side", "id")
        .agg(F.count("*").alias("pairs"))
    )


def compute_matrix_stats(feedback: DataFrame) -> DataFrame:
    """Return one row with the size, sparsity and maximum user and item degrees of the ``feedback`` matrix."""
    pair_counts = feedback.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("rows"))
    # Keep rows missing either id as edges with a null id, so that a single scan yields all the counts.
    edges = to_bidirectional_edges(pair_counts, "rows").selectExpr(
        "side", "if(other is null, null, id) as id", "rows"
    )
    counts_per_id = edges.groupBy("side", "id").agg(
        F.sum("rows").alias("rows"), F.count("id").alias("pairs")
    )
    is_user, is_item = (f"side = '{side}' and id is not null" for side in ENTITY_TYPES)
    return counts_per_id.selectExpr(
        f"coalesce(sum(rows) filter (where side = '{USER}'), 0) as input_rows",
        f"coalesce(sum(rows) filter (where {is_user}), 0) as usable_rows",
        f"coalesce(sum(pairs) filter (where {is_user}), 0) as interactions",
        f"count_if({is_user}) as user_count",
        f"count_if({is_item}) as item_count",
        f"1 - try_divide(sum(pairs) filter (where {is_user}), double(count_if({is_user})) * count_if({is_item})) as sparsity",
        f"max(pairs) filter (where {is_user}) as max_user_pairs",
        f"max(pairs) filter (where {is_item}) as max_item_pairs",
    )


def build_dense_indexes(pairs: DataFrame) -> dict[str, DataFrame]:
    """Build an ``(id, idx)`` lookup table for each side, assigning contiguous zero-based indexes in id order."""

    def build_index(side: str) -> DataFrame:
        return numbered(
            pairs.selectExpr(f"{side}_id as id").distinct(), ["id"], "idx", start=0
        ).rows

    return dict(
        zip(
            ENTITY_TYPES,
            run_concurrently(lambda: build_index(USER), lambda: build_index(ITEM)),
        )
    )


def encode_matrix(pairs: DataFrame) -> DataFrame:
    """Encode the pairs as sparse matrix entries ``(user_idx, item_idx, weight)``, keeping their raw ids."""
    entries = pairs = materialize(pairs)
    for side, index in build_dense_indexes(pairs).items():
        index = index.selectExpr(f"id as {side}_id", f"idx as {side}_idx")
        entries = skew_join(
            entries, index, f"{side}_id", f"{OPPOSITE_SIDE[side]}_id", like=pairs
        )
    return entries.selectExpr(*PAIR_COLUMNS, "user_idx", "item_idx", "1D as weight")


def union_sides(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item tables with the same schema, adding a leading ``side`` column."""
    return users.selectExpr(f"'{USER}' as side", "*").unionByName(
        items.selectExpr(f"'{ITEM}' as side", "*")
    )
