"""Train/test splits for the offline and online evaluation protocols."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import (
    CountedFrame,
    materialize_with_count,
    materialize,
    spill_with_count,
)
from tacit.joins import skew_join, prefiltered_anti_join
from tacit.operators.interactions import PAIR_COLUMNS
from tacit.operators.ordering import numbered
from tacit.threads import run_concurrently


class TrainTestSplit(NamedTuple):
    """Disjoint train and test sets with their row counts."""

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int


def leave_one_out_split(pairs: DataFrame) -> TrainTestSplit:
    """Hold out the latest pair of each user with more than one pair.

    Pairs are ordered by ``first_ts`` (nulls first), then by item. The latest pair is found by
    aggregation and anti-joined on both user and item, so very active users do not cause skew.
    """
    pairs, total_rows = spill_with_count(pairs.select(*PAIR_COLUMNS, "first_ts"))
    latest = F.max(F.struct("first_ts", "item_id")).alias("latest")
    users = pairs.groupBy("user_id").agg(latest, F.count("*").alias("pairs"))
    test, test_rows = materialize_with_count(
        users.filter("pairs > 1").select("user_id", "latest.item_id", "latest.first_ts")
    )
    return TrainTestSplit(
        prefiltered_anti_join(pairs, CountedFrame(test, test_rows), PAIR_COLUMNS),
        test,
        total_rows - test_rows,
        test_rows,
    )


def number_events_by_time(events: DataFrame, tie_breaker: str) -> CountedFrame:
    """Add ``event_no``, a 1-based row number ordered by ``ts`` and then ``tie_breaker``."""
    return numbered(events, ["ts", tie_breaker], "event_no")


def chronological_split(
    numbered_events: CountedFrame, train_percent: int = 90
) -> TrainTestSplit:
    """Train on the earliest ``train_percent`` of the events from ``number_events_by_time`` and test on the rest."""
    events, total_rows = numbered_events
    cutoff = total_rows * train_percent // 100
    return TrainTestSplit(
        events.filter(f"event_no <= {cutoff}"),
        events.filter(f"event_no > {cutoff}"),
        cutoff,
        total_rows - cutoff,
    )


def offline_coverage(split: TrainTestSplit) -> DataFrame:
    """Count held-out pairs per item, with a ``status`` of reachable or cold. Test users always appear in training."""
    train_items = (
        split.train.select("item_id").distinct().withColumn("trained", F.lit(True))
    )
    test_counts = split.test.groupBy("item_id").agg(F.count("*").alias("test_rows"))
    flagged = test_counts.join(train_items, "item_id", "left")
    return flagged.selectExpr(
        "if(trained, 'reachable', 'cold_item') as status", "test_rows"
    )


def online_coverage(split: TrainTestSplit) -> DataFrame:
    """Assign a coverage ``status`` to each test event, based on all preceding events.

    Every event after a pair's first is a repeat, so the joins run on pairs rather than events.
    """
    events = split.train.unionByName(split.test)
    pairs = materialize(
        events.groupBy(*PAIR_COLUMNS).agg(
            F.min("event_no").alias("first_no"),
            F.count_if(F.col("event_no") > split.train_rows).alias("tested"),
        )
    )

    def get_first_seen(column: str) -> DataFrame:
        return materialize(
            pairs.groupBy(column).agg(F.min("first_no").alias(f"{column}_debut"))
        )

    users, items = run_concurrently(
        lambda: get_first_seen("user_id"), lambda: get_first_seen("item_id")
    )
    is_new = f"first_no > {split.train_rows}"
    new_pairs = pairs.filter(is_new)
    first_events = skew_join(
        skew_join(new_pairs, users, "user_id", "item_id"),
        items,
        "item_id",
        "user_id",
        like=new_pairs,
    )
    status_expr = "if(first_no = user_id_debut, 'cold_user', if(first_no = item_id_debut, 'cold_item', 'reachable'))"
    repeats = pairs.selectExpr(
        "'repeat' as status", f"tested - int({is_new}) as test_rows"
    ).filter("test_rows > 0")
    return first_events.selectExpr(
        f"{status_expr} as status", "1L as test_rows"
    ).unionByName(repeats)
