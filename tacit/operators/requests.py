"""Batch serving of recommendation requests, each with its own list length ``k``.

Items are ranked once per user, up to that user's largest ``k``, regardless of how many requests they have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacit.frames import materialize, materialize_with_metrics, union_by_name
from tacit.functions.vectors import dot
from tacit.joins import skew_join, broadcast_or_skew_join
from tacit.operators.interactions import PAIR_COLUMNS
from tacit.operators.ordering import split_into_sorted_chunks
from tacit.operators.ranking import (
    ItemCatalogue,
    explode_top_k_lists,
    compute_top_k_lists,
)

DEFAULT_K = 10
EMPTY_ITEM_LIST_SQL = "cast(array() as array<bigint>)"
MAX_TIMESTAMP = 2**63 - 1


def with_default_k(requests: DataFrame) -> DataFrame:
    """Fill null ``k`` values with ``DEFAULT_K``."""
    return requests.fillna(DEFAULT_K, ["k"])


def answer_requests(
    requests: DataFrame, users: DataFrame, items: DataFrame, seen: DataFrame
) -> DataFrame:
    """Add ``known_user``, ``item_list`` and its ``scores``. Lists are empty for unknown users and for ``k`` below 1."""
    requests = materialize(requests)
    lists = compute_top_k_lists(
        _build_query_vectors(requests, users), items, seen
    ).select("id", "best")
    requesting_users = users.join(
        requests.selectExpr("user_id as id").distinct(), "id", "left_semi"
    )
    known_user_lists = (
        requesting_users.select("id")
        .join(lists, "id", "left")
        .selectExpr("id as user_id", "true as known", "best")
    )
    responses = skew_join(requests, known_user_lists, "user_id", "request_id", "left")
    return responses.withColumn(
        "best", F.expr("coalesce(slice(best, 1, greatest(k, 0)), array())")
    ).selectExpr(
        *requests.columns,
        "known is not null as known_user",
        "best.item_id as item_list",
        "best.score as scores",
    )


def answer_requests_as_of(
    requests: DataFrame,
    users: DataFrame,
    catalogue: ItemCatalogue,
    seen_events: DataFrame,
    lookup_item_vectors: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``(request_id, user_id, item_list)``, excluding items the user had seen before ``requested_ts``.

    ``seen_events`` has rows ``(user_id, item_id, seen_ts)``; a null timestamp counts as before every request.
    ``lookup_item_vectors`` returns ``(id, vec)`` rows for at least the given item ids.

    The only candidates are the top ``k`` items that the user never sees, plus items that they see later and that
    outscore the last of those. Each request filters this small candidate set by its timestamp. To handle skew, a very
    active user's timeline is split into chunks, and each chunk's top candidates are propagated to earlier times.
    """
    queries, metrics = materialize_with_metrics(
        _build_query_vectors(requests, users),
        entries=F.coalesce(F.sum(F.size("vec")), F.lit(0)),
    )
    query_users = queries.selectExpr("id as user_id", "vec", "k as depth")
    first_seen = seen_events.groupBy(*PAIR_COLUMNS).agg(
        F.expr("if(any(seen_ts is null), null, min(seen_ts)) as time")
    )
    ever_seen = broadcast_or_skew_join(
        first_seen,
        query_users,
        metrics["entries"],
        "user_id",
        "item_id",
        "left_semi",
        like=seen_events,
    )
    ever_seen = materialize(ever_seen)
    lists = materialize(compute_top_k_lists(queries, catalogue, ever_seen))
    never_seen = explode_top_k_lists(lists).selectExpr(
        *PAIR_COLUMNS, f"{MAX_TIMESTAMP} as time"
    )
    candidates = materialize(
        union_by_name(never_seen, ever_seen.filter("time is not null"))
    )

    items = lookup_item_vectors(candidates.select("item_id")).selectExpr(
        "id as item_id", "vec as item_vec"
    )
    query_users = query_users.join(
        lists.selectExpr("id as user_id", "get(best, k - 1).score as bar"),
        "user_id",
        "left",
    )
    scored = skew_join(candidates, items, "item_id", "user_id")
    scored = broadcast_or_skew_join(
        scored, query_users, metrics["entries"], "user_id", "item_id", like=candidates
    )
    scored = scored.select(
        *PAIR_COLUMNS, "time", "depth", "bar", dot("vec", "item_vec").alias("score")
    )
    eligible_candidates = scored.filter(
        "bar is null or score >= bar - 1e-9 * (1 + abs(bar))"
    ).drop("bar")
    valid_requests = requests.filter("k >= 1").selectExpr(
        "user_id", "request_id", "k", "requested_ts as time"
    )
    newest_first = [
        "user_id",
        F.desc("time"),
        F.asc_nulls_first("request_id"),
        "item_id",
    ]
    timeline, _ = split_into_sorted_chunks(
        materialize(union_by_name(eligible_candidates, valid_requests)), newest_first
    )

    chunks = timeline.unionByName(_propagate_chunk_candidates(timeline)).groupBy(
        "user_id", "group"
    )
    chunks = chunks.agg(
        F.expr(
            "sort_array(collect_list(if(item_id is null, null, struct(-score, item_id, time)))) as ranked"
        ),
        F.expr(
            "collect_list(if(request_id is null, null, struct(request_id, k, time))) as asked"
        ),
    )
    unseen_items_sql = "slice(filter(ranked, candidate -> candidate.time >= time), 1, k).item_id as item_list"
    lists = chunks.selectExpr("ranked", "inline(asked)").selectExpr(
        "request_id", unseen_items_sql
    )
    responses = requests.join(lists, "request_id", "left")
    return responses.selectExpr(
        "request_id",
        "user_id",
        f"coalesce(item_list, {EMPTY_ITEM_LIST_SQL}) as item_list",
    )


def _build_query_vectors(requests: DataFrame, users: DataFrame) -> DataFrame:
    max_k_per_user = (
        requests.filter("k >= 1")
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.max("k").alias("k"))
    )
    return users.join(max_k_per_user, "id")


def _propagate_chunk_candidates(timeline: DataFrame) -> DataFrame:
    """For users who span several chunks, replicate each chunk's top candidates into their subsequent chunks."""
    chunk_ranges = timeline.groupBy("user_id").agg(
        F.min("group").alias("first"), F.max("group").alias("last")
    )
    rank_window = Window.partitionBy("user_id", "group").orderBy(
        F.desc("score"), "item_id"
    )
    return (
        timeline.filter("item_id is not null")
        .join(materialize(chunk_ranges.filter("first < last")), "user_id")
        .filter("group < last")
        .repartition("user_id", "group")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank <= depth")
        .withColumn("group", F.expr("explode(sequence(group + 1, last))"))
        .select(*timeline.columns)
    )
