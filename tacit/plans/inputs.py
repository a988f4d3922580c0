"""Readers that prepare the standard tables in a data directory as job inputs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.functions.numbers import DAY, floor_div
from tacit.operators.interactions import (
    PAIR_COLUMNS,
    ENTITY_TYPES,
    filter_complete_events,
    get_distinct_pairs,
    deduplicate_feed_events,
    get_pairs_with_first_ts,
)
from tacit.operators.model import (
    DEFAULT_TRIAL,
    Model,
    to_single_trial_vectors,
    build_model_from_vectors,
)
from tacit.operators.splits import (
    TrainTestSplit,
    chronological_split,
    number_events_by_time,
    leave_one_out_split,
)
from tacit.settings import BASELINE, Settings
from tacit.sources.models import load_serving_model
from tacit.sources.tables import SCHEMAS, read_table, table_path


def read_history_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct user-item pairs from the feedback history."""
    return get_distinct_pairs(read_table(spark, data_dir, "rating_events"))


def live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete, deduplicated events from the live feed."""
    return read_feed(spark, table_path(data_dir, "live_events"))


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read the complete, deduplicated events from a Parquet feed."""
    return deduplicate_feed_events(
        spark.read.schema(SCHEMAS["live_events"]).parquet(feed_path)
    )


def with_daily_batch(events: DataFrame, after_day: int | None = None) -> DataFrame:
    """Add the day each event was received as ``batch``, keeping only days after ``after_day`` if given."""
    events = events.withColumn("batch", floor_div("received_ts", DAY))
    return events if after_day is None else events.filter(F.col("batch") > after_day)


def load_offline_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Split the history's pairs, holding out each user's latest pair for testing."""
    return leave_one_out_split(
        get_pairs_with_first_ts(read_table(spark, data_dir, "rating_events"))
    )


def load_online_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Split the history's complete events, holding out the latest 10% for testing."""
    events = filter_complete_events(read_table(spark, data_dir, "rating_events"))
    return chronological_split(
        number_events_by_time(events.select("seq", *PAIR_COLUMNS, "ts"), "seq")
    )


def read_ranking_inputs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the user vectors, item vectors and seen interactions needed for ranking.

    Uses the vectors and pairs saved in ``model_dir`` if given, otherwise the data directory's vectors and history.
    """
    if model_dir:
        model = load_serving_model(spark, model_dir)
        return model.users, model.items, model.pairs
    users, items = (
        to_single_trial_vectors(read_table(spark, data_dir, f"{side}_vectors"), side)
        for side in ENTITY_TYPES
    )
    return users, items, read_table(spark, data_dir, "rating_events")


def read_stored_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = BASELINE,
    model_dir: str | None = None,
) -> Model:
    """Build a trainable model from the stored vectors and the history's pairs and weights.

    If ``model_dir`` is given, load the model saved there instead, preserving its vector dimension, pairs and weights.
    """
    if not model_dir:
        return build_model_from_vectors(*read_ranking_inputs(spark, data_dir), settings)
    model = load_serving_model(spark, model_dir)
    saved_settings = {
        name: getattr(model.settings, name) for name in ("factors", "w0", "alpha")
    }
    return replace(model, trials={DEFAULT_TRIAL: replace(settings, **saved_settings)})
