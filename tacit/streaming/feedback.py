"""Streaming jobs that clean and aggregate feedback events.

There is no watermark, so late events are never dropped and the state store keeps one entry per key. The recommended
session keeps that state in RocksDB rather than on the heap. The history is persisted once, clustered by user, and each
micro-batch reads only the part that contains its users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import materialize
from tacit.functions.numbers import HOUR
from tacit.operators.interactions import (
    COMPLETE_EVENT_FILTER,
    PAIR_COLUMNS,
    USER,
    filter_complete_events,
    get_distinct_pairs,
)
from tacit.operators.neighbours import build_adjacency_pages, merge_adjacency_pages
from tacit.operators.weights import count_users_per_item, compute_popularity_from_counts
from tacit.settings import BASELINE, Settings
from tacit.sources.rating_log import aggregate_log_pairs
from tacit.sources.tables import is_parquet, table_path
from tacit.sources.versions import TableWrite
from tacit.streaming.runner import (
    MicroBatch,
    BatchChanges,
    TriggerConfig,
    open_output_folder,
    run_stream,
    read_file_stream,
    read_feed_stream,
)

HISTORY_TABLES = {
    "activity": "user_id bigint, events bigint, added bigint",
    "histories": "id bigint, page bigint, neighbours array<bigint>",
}


def run_log_ingest(
    spark: SparkSession,
    log_path: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert pairs from incoming log lines into ``interactions``. ``first_line_no`` is null for text files."""
    if is_parquet(spark, log_path):
        lines = read_file_stream(spark, log_path, "rating_lines", pace)
    else:
        lines = read_file_stream(spark, log_path, None, pace).withColumn(
            "line_no", F.lit(None).cast("bigint")
        )
    pairs = aggregate_log_pairs(lines)

    def upsert_interactions(batch: MicroBatch) -> BatchChanges:
        return BatchChanges({"interactions": TableWrite(batch.rows, key=PAIR_COLUMNS)})

    folder = open_output_folder(
        spark, output_dir, lambda: {"interactions": pairs.schema}
    )
    return run_stream(pairs, folder, upsert_interactions, pace, mode="update").table(
        "interactions"
    )


def run_event_guard(
    spark: SparkSession,
    feed_path: str,
    output_dir: str | None = None,
    late_seconds: int = HOUR,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate events and route each to ``accepted``, or to ``quarantine`` with status ``incomplete`` or ``late``."""
    is_late = f"cast(received_ts as decimal(20)) - ts > {late_seconds}"
    status_expr = f"case when not ({COMPLETE_EVENT_FILTER}) then 'incomplete' when {is_late} then 'late' else 'accepted' end"
    events = read_feed_stream(spark, feed_path, pace).withColumn(
        "status", F.expr(status_expr)
    )
    table_filters = {
        "accepted": "status = 'accepted'",
        "quarantine": "status != 'accepted'",
    }

    def route_events(batch: MicroBatch) -> BatchChanges:
        return BatchChanges(
            {
                name: TableWrite(batch.rows.filter(condition), append=True)
                for name, condition in table_filters.items()
            }
        )

    folder = open_output_folder(
        spark, output_dir, lambda: dict.fromkeys(table_filters, events.schema)
    )
    version = run_stream(events, folder, route_events, pace)
    return (
        version.table("accepted")
        .unionByName(version.table("quarantine"))
        .select("event_id", *PAIR_COLUMNS, "ts", "status")
    )


def run_user_histories(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the seen items of every user in the feed, so they can be excluded from recommendations.

    The ``histories`` table stores the items in pages of bounded length, and ``activity`` counts each user's
    events and added items. Each batch upserts only the users it contains.
    """

    def build_initial_tables() -> dict[str, TableWrite | str]:
        history = get_distinct_pairs(spark.read.parquet(history_path))
        return {"history": TableWrite(history, cluster_by="user_id"), **HISTORY_TABLES}

    def upsert_histories(batch: MicroBatch) -> BatchChanges:
        batch_users = materialize(
            batch.rows.groupBy("user_id").agg(F.count("*").alias("events"))
        )
        table_names = "histories", "activity", "history"
        saved_pages, active_users, history = (
            batch.version.table(name, batch_users.select("user_id"))
            for name in table_names
        )
        saved_pages = saved_pages.withColumnRenamed("id", "user_id").join(
            batch_users, "user_id", "left_semi"
        )
        backfill_pairs = history.join(
            batch_users.join(active_users, "user_id", "left_anti"),
            "user_id",
            "left_semi",
        )
        existing_pairs = materialize(
            saved_pages.selectExpr(
                "user_id", "explode(neighbours) as item_id"
            ).unionByName(backfill_pairs)
        )
        new_pairs = materialize(
            get_distinct_pairs(batch.rows).join(
                existing_pairs, PAIR_COLUMNS, "left_anti"
            )
        )
        batch_totals = batch_users.join(
            new_pairs.groupBy("user_id").agg(F.count("*").alias("added")),
            "user_id",
            "left",
        ).fillna(0)
        activity_write = TableWrite(
            batch.running_totals("activity", batch_totals, ["user_id"]),
            key=["user_id"],
            cluster_by="user_id",
        )
        histories_write = TableWrite(
            build_adjacency_pages(existing_pairs.unionByName(new_pairs), USER),
            key=["id"],
            cluster_by="id",
        )
        return BatchChanges({"activity": activity_write, "histories": histories_write})

    events = filter_complete_events(read_feed_stream(spark, feed_path, pace))
    version = run_stream(
        events,
        open_output_folder(spark, output_dir, build_initial_tables),
        upsert_histories,
        pace,
    )
    item_lists = merge_adjacency_pages(version.table("histories")).selectExpr(
        "id as user_id", "neighbours as item_list"
    )
    return version.table("activity").join(item_lists, "user_id")


def run_item_weights(
    spark: SparkSession,
    history_path: str,
    feed_path: str,
    output_dir: str | None = None,
    settings: Settings = BASELINE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish item popularity and missing-feedback weights after each batch, for use in the next training run."""

    def build_weights_table(counts: DataFrame) -> dict[str, DataFrame]:
        popularity = compute_popularity_from_counts(counts, [settings.alpha])
        weight_expr = popularity.weight(settings.w0, settings.alpha)
        return {
            "weights": popularity.items.selectExpr(
                "item_id", "users", "new_users", f"{weight_expr} as c"
            )
        }

    def build_initial_tables() -> dict[str, TableWrite | DataFrame]:
        history = materialize(get_distinct_pairs(spark.read.parquet(history_path)))
        counts = count_users_per_item(history).selectExpr("*", "0L as new_users")
        return {
            "history": TableWrite(history, cluster_by="user_id"),
            **build_weights_table(counts),
        }

    def update_weights(batch: MicroBatch) -> BatchChanges:
        existing_pairs = batch.version.table(
            "history", batch.rows.select("user_id")
        ).join(batch.rows, PAIR_COLUMNS, "left_semi")
        increments = batch.rows.join(
            existing_pairs, PAIR_COLUMNS, "left_anti"
        ).selectExpr("item_id", "1L as users", "1L as new_users")
        grouped_counts = (
            batch.version.table("weights")
            .drop("c")
            .unionByName(increments)
            .groupBy("item_id")
        )
        return BatchChanges(
            build_weights_table(
                grouped_counts.agg(
                    F.sum("users").alias("users"), F.sum("new_users").alias("new_users")
                )
            )
        )

    pairs = (
        filter_complete_events(read_file_stream(spark, feed_path, "live_events", pace))
        .select(*PAIR_COLUMNS)
        .dropDuplicates()
    )
    return run_stream(
        pairs,
        open_output_folder(spark, output_dir, build_initial_tables),
        update_weights,
        pace,
    ).table("weights")


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log as a stream and return its distinct user-item pairs."""
    return run_log_ingest(spark, table_path(data_dir, "rating_lines"))


def stream_event_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated live feed events, each marked as accepted, incomplete or late."""
    return run_event_guard(spark, table_path(data_dir, "live_events"))


def stream_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full list of seen items for each user who is active in the live feed."""
    return run_user_histories(
        spark,
        table_path(data_dir, "rating_events"),
        table_path(data_dir, "live_events"),
    )


def stream_item_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item popularity and missing-feedback weights over the history and the live feed combined."""
    return run_item_weights(
        spark,
        table_path(data_dir, "rating_events"),
        table_path(data_dir, "live_events"),
    )
