"""Jobs that split the feedback history into train and test sets for the offline and online protocols."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import create_local_df
from tacit.operators.estimates import estimate_time_cutoff
from tacit.operators.interactions import filter_complete_events
from tacit.operators.splits import TrainTestSplit, offline_coverage, online_coverage
from tacit.plans.inputs import load_offline_split, load_online_split
from tacit.sources.tables import read_table
from tacit.sources.versions import VersionedFolder
from tacit.threads import run_concurrently


def split_leave_one_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the offline split as the ``train`` and ``test`` tables, and return all pairs with a ``split`` column."""
    return _publish_split(
        load_offline_split(spark, data_dir), VersionedFolder(spark, output_dir)
    )


def split_chronological(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the online split as the ``train`` and ``test`` tables, and return all events with a ``split`` column."""
    return _publish_split(
        load_online_split(spark, data_dir), VersionedFolder(spark, output_dir)
    )


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each protocol's test rows by coverage status. Rows that can never be hits cap its hit rate."""

    def summarize_coverage(
        protocol: str,
        split: TrainTestSplit,
        coverage_fn: Callable[[TrainTestSplit], DataFrame],
    ) -> DataFrame:
        totals = (
            coverage_fn(split)
            .groupBy("status")
            .agg(F.sum("test_rows").alias("test_rows"))
        )
        return totals.selectExpr(
            f"'{protocol}' as protocol",
            "*",
            f"test_rows / {max(split.test_rows, 1)} as share",
        )

    offline, online = run_concurrently(
        lambda: summarize_coverage(
            "offline", load_offline_split(spark, data_dir), offline_coverage
        ),
        lambda: summarize_coverage(
            "online", load_online_split(spark, data_dir), online_coverage
        ),
    )
    return offline.unionByName(online)


def approx_chronological_cutoff(
    spark: SparkSession, data_dir: str, share: float = 0.9, error: float = 0.001
) -> DataFrame:
    """Estimate the ``share`` quantile of the event timestamps to within a rank error of ``error``, without sorting."""
    cutoff = estimate_time_cutoff(
        filter_complete_events(read_table(spark, data_dir, "rating_events")),
        share,
        error,
    )
    return create_local_df(
        spark,
        [cutoff],
        "events bigint, cutoff_ts bigint, events_before bigint, events_at bigint",
    )


def _publish_split(split: TrainTestSplit, folder: VersionedFolder) -> DataFrame:
    version = folder.publish(train=split.train, test=split.test)
    train, test = (
        version.table(name).withColumn("split", F.lit(name))
        for name in ("train", "test")
    )
    return train.unionByName(test)
