"""Approximate aggregations with known error, for tables too large for a full sort or an exact distinct count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacit.frames import union_by_name
from tacit.functions.numbers import DAY, floor_div
from tacit.operators.interactions import VALID_IDS_FILTER
from tacit.operators.ordering import numbered

# 2**14 registers give a standard error of 0.8%, and small counts are exact.
HLL_PRECISION = 14
DISTINCT_COUNT_EXPRS = {
    "user_count": "user_id",
    "item_count": "item_id",
    "interactions": "xxhash64(user_id, item_id)",
}


def estimate_daily_growth(feedback: DataFrame) -> DataFrame:
    """Return each day's ``events`` count and approximate cumulative counts of distinct users, items and pairs.

    A single pass builds daily HyperLogLog sketches. Their cumulative union is computed in buckets of consecutive days,
    each seeded with the totals of earlier buckets, so even bad timestamps spanning many days cannot overload one task.
    """
    grouped_by_day = feedback.filter(f"{VALID_IDS_FILTER} and ts is not null").groupBy(
        floor_div("ts", DAY).alias("day")
    )
    sketches = (
        F.hll_sketch_agg(F.expr(expr), HLL_PRECISION).alias(name)
        for name, expr in DISTINCT_COUNT_EXPRS.items()
    )
    daily_df, day_count = numbered(
        grouped_by_day.agg(F.count("*").alias("events"), *sketches),
        ["day"],
        "place",
        start=0,
    )
    days_per_bucket = math.isqrt(day_count) + 1
    last_bucket = (day_count - 1) // days_per_bucket
    daily_df = daily_df.withColumn("run", F.expr(f"place div {days_per_bucket}")).drop(
        "place"
    )
    bucket_totals = (
        daily_df.filter(f"run < {last_bucket}")
        .groupBy("run")
        .agg(*(F.hll_union_agg(n).alias(n) for n in DISTINCT_COUNT_EXPRS))
    )
    prior_totals = bucket_totals.withColumn(
        "run", F.expr(f"explode(sequence(run + 1, {last_bucket}))")
    )
    cumulative_window = (
        Window.partitionBy("run")
        .orderBy(F.asc_nulls_first("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(name)
        for name in DISTINCT_COUNT_EXPRS
    )
    return (
        union_by_name(daily_df, prior_totals)
        .select("day", "events", *estimates)
        .filter("day is not null")
    )


def estimate_time_cutoff(
    events: DataFrame, quantile: float, tolerance: float
) -> dict[str, int | None]:
    """Return the approximate ``quantile`` of ``ts``, with exact counts of the events before and at that cutoff.

    A quantile sketch estimates the cutoff and a second pass computes the counts. The sketch uses doubles, so it can
    be inaccurate for timestamps above 2**53; only then does this fall back to a full sort.
    """
    total, cutoff = events.agg(
        F.count("*"), F.percentile_approx("ts", quantile, math.ceil(10 / tolerance))
    ).first()
    if not total:
        return {"events": 0, "cutoff_ts": None, "events_before": 0, "events_at": 0}

    def count_before_and_at(ts: int) -> tuple[int, int]:
        return tuple(
            events.agg(
                F.count_if(F.col("ts") < ts), F.count_if(F.col("ts") == ts)
            ).first()
        )

    events_before, events_at = count_before_and_at(cutoff)
    if (
        not events_at
        or events_before > (quantile + tolerance) * total
        or events_before + events_at < (quantile - tolerance) * total
    ):
        timestamps = events.selectExpr("ts", "monotonically_increasing_id() as row")
        ranked_df = numbered(timestamps, ["ts", "row"], "place").rows
        cutoff = ranked_df.filter(
            F.col("place") == max(1, math.ceil(quantile * total))
        ).first()["ts"]
        events_before, events_at = count_before_and_at(cutoff)
    return {
        "events": total,
        "cutoff_ts": cutoff,
        "events_before": events_before,
        "events_at": events_at,
    }
