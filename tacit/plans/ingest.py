"""Jobs that ingest feedback from the raw log, orders and application events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tacit.frames import create_local_df
from tacit.operators.interactions import PAIR_COLUMNS, filter_complete_events
from tacit.operators.ordering import take_first_rows
from tacit.operators.splits import number_events_by_time
from tacit.sources.business import extract_feedback_from_props, aggregate_purchases
from tacit.sources.rating_log import (
    LINE_STATUSES,
    with_line_status,
    filter_log_events,
    aggregate_log_pairs,
    read_lines,
)
from tacit.sources.tables import read_table, table_path
from tacit.sources.versions import publish_table


def run_load_interactions(
    spark: SparkSession, log_path: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the log's distinct pairs as the ``interactions`` table, the input to offline training."""
    pairs = aggregate_log_pairs(read_lines(spark, log_path, with_line_no=False))
    return publish_table(
        "interactions", pairs.select(*PAIR_COLUMNS, "lines", "first_ts"), output_dir
    )


def run_load_events(
    spark: SparkSession, log_path: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the log's complete lines as the ``events`` table, numbered chronologically by ``event_no``."""
    events = number_events_by_time(
        filter_log_events(read_lines(spark, log_path)), "line_no"
    ).rows
    return publish_table("events", events, output_dir)


def run_log_line_audit(
    spark: SparkSession, log_path: str, output_dir: str | None = None
) -> DataFrame:
    """Count log lines by validation status and publish the invalid ones as the ``quarantine`` table."""
    # Collect the counts while writing the quarantine table, so the log is parsed only once.
    observation = Observation()
    status_metrics = (
        F.expr(
            f"struct(count_if(status = '{status}'), min(if(status = '{status}', line_no, null))) as {status}"
        )
        for status in LINE_STATUSES
    )
    lines = with_line_status(read_lines(spark, log_path)).observe(
        observation, *status_metrics
    )
    publish_table("quarantine", lines.filter("status != 'ok'"), output_dir)
    rows = (
        {"status": status, "lines": n, "first_line_no": first_line_no}
        for status, (n, first_line_no) in observation.get.items()
    )
    counts = create_local_df(
        spark, rows, "status string, lines bigint, first_line_no bigint"
    ).filter("lines > 0")
    return counts.selectExpr(
        "*",
        "status in ('ok', 'bad_rating', 'bad_ts') as kept_offline",
        "status = 'ok' as kept_online",
    )


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log's distinct pairs, with their line count and first timestamp."""
    return run_load_interactions(spark, table_path(data_dir, "rating_lines"))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log as typed events, numbered chronologically."""
    return run_load_events(spark, table_path(data_dir, "rating_lines"))


def log_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw log lines each loader would drop, by reason."""
    return run_log_line_audit(spark, table_path(data_dir, "rating_lines"))


def earliest_events(
    spark: SparkSession, data_dir: str, count: int = 10_000
) -> DataFrame:
    """Return the first ``count`` complete events in the history, as a small dataset for experiments."""
    return take_first_rows(
        filter_complete_events(read_table(spark, data_dir, "rating_events")),
        ["ts", "seq"],
        count,
        "event_no",
    )


def first_interactions(
    spark: SparkSession, data_dir: str, count: int = 10_000
) -> DataFrame:
    """Return the first ``count`` distinct pairs in the raw log, as a small dataset for offline trials."""
    pairs = aggregate_log_pairs(read_lines(spark, table_path(data_dir, "rating_lines")))
    return take_first_rows(
        pairs.select(*PAIR_COLUMNS, "first_line_no", "first_ts"),
        ["first_line_no"],
        count,
        "pair_no",
    )


def interactions_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders into customer-part pairs, with their purchase count and first purchase time."""
    return aggregate_purchases(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "orders")
    )


def events_from_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract feedback events from application events whose JSON properties reference an item."""
    return extract_feedback_from_props(read_table(spark, data_dir, "events"))
