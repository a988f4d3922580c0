"""Reports over the experiment run history. Rows that share a ``run_id`` are assumed to be exact duplicates."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacit.frames import union_by_name
from tacit.functions.numbers import finite_or_null, floor_div, is_finite
from tacit.operators.protocols import PROTOCOLS
from tacit.operators.skyline import compute_pareto_front

GRID_PARAMETERS = ["factors", "max_iter", "reg", "w0", "alpha"]
TRIAL_KEY = [
    "study_id",
    "sweep",
    "protocol",
    *GRID_PARAMETERS,
    "top_k",
    "w_new",
    "online_iter",
    "row_limit",
]
METRIC_COLUMNS = ["final_loss", "hr_at_k", "ndcg_at_k", "runtime_seconds"]

# Number of training log iterations per window partition.
ITERATION_BUCKET_SIZE = 8_192


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run and the number of ``attempts`` for each trial. Non-finite metrics become null."""
    attempts = runs.select(
        *TRIAL_KEY, "run_id", "finished_ts", *map(finite_or_null, METRIC_COLUMNS)
    ).distinct()
    latest = F.max(F.struct("finished_ts", "run_id", *METRIC_COLUMNS)).alias("latest")
    trials = attempts.groupBy(*TRIAL_KEY).agg(F.count("*").alias("attempts"), latest)
    metrics = (f"latest.{name}" for name in METRIC_COLUMNS)
    return trials.select(
        "latest.run_id", *TRIAL_KEY, "attempts", "latest.finished_ts", *metrics
    )


def find_pending_trials(
    runs: DataFrame, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return each study's ``grid`` combinations that have no grid run with a finite hit rate. ``trial_no`` is 1-based."""
    dtypes = dict(runs.dtypes)
    combinations = (
        ", ".join(
            f"{dtypes[name]}({value}) as {name}" for name, value in zip(grid, values)
        )
        for values in itertools.product(*map(sorted, grid.values()))
    )
    trials = F.expr(
        f"array({', '.join(f'struct({fields})' for fields in combinations)})"
    )
    finished = F.when(
        (F.col("sweep") == "grid") & is_finite("hr_at_k"),
        F.array_position(trials, F.struct(*grid)),
    )
    studies = runs.groupBy("study_id").agg(F.collect_set(finished).alias("finished"))
    planned = studies.select("study_id", "finished", F.posexplode(trials)).withColumn(
        "trial_no", F.col("pos") + 1
    )
    return planned.filter("not array_contains(finished, trial_no)").select(
        "study_id", "trial_no", "col.*"
    )


def build_leaderboard(runs: DataFrame, size: int) -> DataFrame:
    """Return each study's top ``size`` grid runs by hit rate. Each task emits only its local top ``size`` per study."""
    metrics = ["hr_at_k", finite_or_null("ndcg_at_k"), finite_or_null("final_loss")]
    scored = (
        _filter_grid_runs(runs, "hr_at_k")
        .select("study_id", "run_id", *GRID_PARAMETERS, *metrics)
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("study_id").orderBy(F.desc("hr_at_k"), "run_id")
    )
    return scored.select("study_id", rank.alias("rank"), *scored.columns[1:]).filter(
        F.col("rank") <= size
    )


def find_pareto_optimal_runs(runs: DataFrame) -> DataFrame:
    """Return the grid runs on each study's Pareto front of hit rate, loss and runtime."""
    metrics = ["hr_at_k", "final_loss", "runtime_seconds"]
    candidates = _filter_grid_runs(runs, *metrics).select(
        "run_id", "study_id", *GRID_PARAMETERS, *metrics
    )
    hit_rate, loss, runtime = map(F.col, metrics)
    return compute_pareto_front(
        candidates, "study_id", -hit_rate, loss, runtime
    ).distinct()


def compare_protocols(runs: DataFrame) -> DataFrame:
    """Pivot the latest offline and online metrics into one row per study, sweep and swept value ``x``."""
    metrics = {"hr": "hr_at_k", "ndcg": "ndcg_at_k", "loss": "final_loss"}
    x = _get_swept_value(["factors", "alpha", "w0", "max_iter", "row_limit"], "double")
    swept = runs.withColumn("x", x).filter(
        F.col("x").isNotNull() & F.col("protocol").isin(*PROTOCOLS)
    )
    run = F.struct("finished_ts", "run_id", *map(finite_or_null, metrics.values()))
    latest = (
        F.max(F.when(F.col("protocol") == protocol, run)).alias(protocol)
        for protocol in PROTOCOLS
    )
    columns = (
        f"{protocol}.{name} as {protocol}_{suffix}"
        for protocol in PROTOCOLS
        for suffix, name in metrics.items()
    )
    return (
        swept.groupBy("study_id", "sweep", "x")
        .agg(*latest)
        .selectExpr("study_id", "sweep", "x", *columns)
    )


def estimate_runtime_exponents(runs: DataFrame) -> DataFrame:
    """Fit the power-law exponent of runtime against the swept value, per study, sweep and protocol."""
    group_key = ["study_id", "sweep", "protocol"]
    x = _get_swept_value(["row_limit", "factors", "max_iter"], "bigint")
    swept = runs.select(*group_key, "run_id", "runtime_seconds", x.alias("x"))
    valid_runs = (
        swept.filter(is_finite("runtime_seconds"))
        .filter("x > 0 and runtime_seconds > 0")
        .distinct()
    )
    fitted = valid_runs.groupBy(*group_key).agg(
        F.count("*").alias("runs"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.regr_slope(F.ln("runtime_seconds"), F.ln("x")).alias("exponent"),
    )
    return fitted.filter("x_min < x_max")


def compute_loss_trends(log: DataFrame) -> DataFrame:
    """Return the latest loss per run and iteration, with a ``trend`` of ``-`` if it did not increase and ``+`` otherwise.

    The window is partitioned by run and iteration bucket, so a very long run is spread across tasks.
    Each bucket also receives the last entry of the previous bucket to compare against.
    """

    def latest_loss_by(column: str) -> list[Column]:
        return [F.max(column).alias(column), F.max_by("loss", column).alias("loss")]

    latest = log.groupBy("run_id", "iteration").agg(*latest_loss_by("entry_id"))
    entries = latest.filter("loss is not null").withColumn(
        "band", floor_div("iteration", ITERATION_BUCKET_SIZE)
    )
    bucket_ends = entries.groupBy("run_id", "band").agg(*latest_loss_by("iteration"))
    next_bucket = F.lead("band").over(Window.partitionBy("run_id").orderBy("band"))
    boundary_rows = bucket_ends.withColumn("band", next_bucket).filter(
        "band is not null"
    )
    previous_loss = F.lag("loss", default=float("inf")).over(
        Window.partitionBy("run_id", "band").orderBy("iteration")
    )
    with_previous = (
        union_by_name(entries, boundary_rows)
        .withColumn("previous", previous_loss)
        .filter("entry_id is not null")
    )
    trend = F.expr("if(loss <= previous and not isnan(previous), '-', '+')")
    return with_previous.select(
        "run_id", "iteration", "entry_id", finite_or_null("loss"), trend.alias("trend")
    )


def _filter_grid_runs(runs: DataFrame, *finite_metrics: str) -> DataFrame:
    for metric in finite_metrics:
        runs = runs.filter(is_finite(metric))
    return runs.filter("sweep = 'grid'")


def _get_swept_value(names: Sequence[str], sql_type: str) -> Column:
    """Return the value of the column named by ``sweep``, cast to ``sql_type``, or null if it is not in ``names``."""
    return F.expr(
        f"case sweep {' '.join(f'when {name!r} then {sql_type}({name})' for name in names)} end"
    )
