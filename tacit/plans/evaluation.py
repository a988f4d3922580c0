"""Jobs that evaluate a model on feed events, plus a popularity baseline for comparison.

Jobs that take a data directory evaluate its stored vectors, or the model saved by any job in ``model_dir`` if given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import sql_array
from tacit.operators.evaluation import (
    GAIN_SQL,
    STATUS_SQL,
    add_known_flags,
    metric_columns,
    hit_aggregates,
    rank_event_pairs,
    compute_popularity_ranks,
)
from tacit.operators.interactions import ITEM, PAIR_COLUMNS, USER, get_distinct_pairs
from tacit.plans.inputs import (
    live_events,
    load_offline_split,
    read_feed,
    read_ranking_inputs,
)
from tacit.sources.models import load_serving_model

DEFAULT_K_VALUES = (1, 5, 10, 20, 50, 100)


def run_evaluate(
    spark: SparkSession,
    model_dir: str,
    feed_path: str,
    lengths: Sequence[int] = DEFAULT_K_VALUES,
) -> DataFrame:
    """Compute hit rate and NDCG for the model in ``model_dir`` on a Parquet feed, at each k in ``lengths``."""
    model = load_serving_model(spark, model_dir)
    ranked = rank_event_pairs(
        read_feed(spark, feed_path), model.users, model.items, model.pairs, max(lengths)
    )
    return _compute_metrics_by_k(ranked, lengths)


def heldout_ranks(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return the stored model's rank for each live event's item, or a status explaining why it has no rank."""
    users, items, history = read_ranking_inputs(spark, data_dir, model_dir)
    events = live_events(spark, data_dir)
    ranked = rank_event_pairs(events, users, items, history, k)
    ranked_with_seen = ranked.join(
        get_distinct_pairs(history).withColumn("seen", F.lit(True)),
        PAIR_COLUMNS,
        "left",
    )
    event_ranks = events.join(
        add_known_flags(ranked_with_seen, users, items), PAIR_COLUMNS
    )
    return event_ranks.selectExpr(
        "event_id",
        *PAIR_COLUMNS,
        f"{STATUS_SQL} as status",
        "rank",
        f"{GAIN_SQL} as gain",
    )


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = DEFAULT_K_VALUES,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the stored model's hit rate and NDCG at each k in ``lengths``, ranking once at the largest k."""
    ranked = rank_event_pairs(
        live_events(spark, data_dir),
        *read_ranking_inputs(spark, data_dir, model_dir),
        max(lengths),
    )
    return _compute_metrics_by_k(ranked, lengths)


def metrics_by_item_popularity(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's metrics by users per item, in power-of-two buckets, to reveal popularity bias."""
    return _compute_metrics_by_count_bucket(spark, data_dir, ITEM, k, model_dir)


def metrics_by_user_activity(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's metrics by items per user, in power-of-two buckets, to show how much history it needs."""
    return _compute_metrics_by_count_bucket(spark, data_dir, USER, k, model_dir)


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Compute hit rate and NDCG cheaply by ranking every event but stopping once ``k`` items outscore its item.

    The early exit is the only shortcut, so the metrics have no sampling error.
    """
    ranked = rank_event_pairs(
        live_events(spark, data_dir),
        *read_ranking_inputs(spark, data_dir, model_dir),
        k,
    )
    return ranked.agg(*hit_aggregates()).select("events", *metric_columns())


def popularity_baseline_metrics(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute the offline protocol's metrics for a baseline that recommends the most popular unseen items."""
    totals = compute_popularity_ranks(load_offline_split(spark, data_dir), k).agg(
        *hit_aggregates()
    )
    return totals.select(
        F.col("events").alias("test_interactions"), "hits", *metric_columns()
    )


def _compute_metrics_by_k(ranked: DataFrame, lengths: Sequence[int]) -> DataFrame:
    agg_exprs = (
        f"struct({k} as k, sum(events) as events, sum(if(rank <= {k}, events, 0)) as hits, "
        f"sum(if(rank <= {k}, events * {GAIN_SQL}, 0)) as gain)"
        for k in lengths
    )
    totals = (
        ranked.selectExpr(f"{sql_array(agg_exprs)} as totals")
        .selectExpr("inline(totals)")
        .fillna(0)
    )
    return totals.select("k", "events", "hits", *metric_columns())


def _compute_metrics_by_count_bucket(
    spark: SparkSession, data_dir: str, side: str, k: int, model_dir: str | None
) -> DataFrame:
    """Compute metrics by each ID's pair count in the history, rounded down to a power of two (0 if it has none)."""
    users, items, history = read_ranking_inputs(spark, data_dir, model_dir)
    ranked = rank_event_pairs(live_events(spark, data_dir), users, items, history, k)
    pair_counts = get_distinct_pairs(history).groupBy(f"{side}_id").count()
    return (
        ranked.groupBy(f"{side}_id")
        .agg(*hit_aggregates())
        .join(pair_counts, f"{side}_id", "left")
        .groupBy(F.expr("coalesce(shiftleft(1L, length(bin(count)) - 1), 0) as band"))
        .agg(*(F.sum(name).alias(name) for name in ("events", "hits", "gain")))
        .select("band", "events", "hits", *metric_columns())
    )
