"""Reports built from the result files, run history and training logs of past studies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import materialize_with_count
from tacit.operators import studies
from tacit.operators.protocols import PROTOCOLS
from tacit.operators.studies import METRIC_COLUMNS, TRIAL_KEY
from tacit.plans.presets import GRID, SWEEPS, sweep_file
from tacit.sources.result_files import (
    FILE_KEY,
    finite_number,
    read_result_files,
    records,
    typed_records,
)
from tacit.sources.tables import (
    ONLINE_PARAMETERS_SCHEMA,
    SCHEMAS,
    TRIAL_METRICS_SCHEMA,
    TRIAL_PARAMETERS_SCHEMA,
    read_table,
    table_path,
)
from tacit.sources.versions import VersionedFolder, TableWrite, publish_table

log = logging.getLogger(__name__)

RESULT_FILE_SCHEMA = f"protocol string, {TRIAL_PARAMETERS_SCHEMA}, {ONLINE_PARAMETERS_SCHEMA}, row_limit bigint, {TRIAL_METRICS_SCHEMA}"


def run_load_result_files(
    spark: SparkSession, results_path: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all CSV result files, whose schemas differ, and publish them as one typed ``results`` table."""
    files = read_result_files(spark, results_path).filter(
        F.col("file_name").endswith(".csv")
    )
    return publish_table(
        "results", typed_records(files, RESULT_FILE_SCHEMA), output_dir
    )


def run_sweep_chart_series(
    spark: SparkSession, results_path: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the data points for each study's sweep charts as ``series``, partitioned by sweep.

    Each chart compares the two protocols, so a sweep is skipped if either protocol's file is missing.
    Missing files are listed in the ``missing_files`` table.
    """
    files = read_result_files(spark, results_path)
    sweep_files_sql = ", ".join(
        f"struct('{sweep_file(label, protocol)}' as file_name, '{label}' as sweep, '{protocol}' as protocol)"
        for label, _ in SWEEPS.values()
        for protocol in PROTOCOLS
    )
    expected_files = (
        files.select("study_id")
        .distinct()
        .selectExpr("study_id", f"inline(array({sweep_files_sql}))")
    )
    missing_files, missing_count = materialize_with_count(
        expected_files.join(files, FILE_KEY, "left_anti")
    )
    if missing_count:
        log.warning(
            "%d sweep files are missing; the table missing_files lists them",
            missing_count,
        )

    complete_sweep_files = files.join(
        expected_files.join(missing_files, ["study_id", "sweep"], "left_anti"), FILE_KEY
    ).drop("file_name")
    swept_value = F.expr(
        f"case sweep {' '.join(f'when {sweep.label!r} then {name}' for name, sweep in SWEEPS.items())} end"
    )
    point_key = ["study_id", "sweep", "protocol", "line_no"]
    series = (
        records(complete_sweep_files, [*SWEEPS, *METRIC_COLUMNS])
        .withColumn("x", finite_number(swept_value))
        .unpivot([*point_key, "x"], METRIC_COLUMNS, "metric", "value")
        .select(*point_key, "metric", "x", finite_number(F.col("value")).alias("value"))
        .dropna()
    )
    tables = {
        "series": TableWrite(series, partition_by=["sweep"], plain=True),
        "missing_files": TableWrite(missing_files, plain=True),
    }
    return VersionedFolder(spark, output_dir).publish(**tables).table("series")


def run_results_upsert(
    spark: SparkSession, runs_path: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert trial runs into the ``results`` table, which has one current row per trial and is partitioned by sweep.

    Previously merged runs are stored in ``runs``, so a redelivered run counts as one attempt and only
    trials with new runs are rewritten.
    """
    folder = VersionedFolder(spark, output_dir)
    runs = spark.read.schema(SCHEMAS["trial_runs"]).parquet(runs_path)
    attempts = new_runs = runs.select(
        "run_id", *TRIAL_KEY, "finished_ts", *METRIC_COLUMNS
    ).distinct()
    if latest_version := folder.latest():
        existing_runs = latest_version.table("runs")
        new_runs = new_runs.join(existing_runs, "run_id", "left_anti")
        join_condition = F.expr(
            " and ".join(f"old.{name} <=> new.{name}" for name in TRIAL_KEY)
        )
        attempts = (
            existing_runs.alias("old")
            .join(new_runs.alias("new"), join_condition, "left_semi")
            .unionByName(new_runs)
        )
    results = TableWrite(
        studies.get_latest_runs(attempts), key=TRIAL_KEY, partition_by=["sweep"]
    )
    return folder.publish(
        runs=TableWrite(new_runs, append=True), results=results
    ).table("results")


def load_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all collected grid and sweep result files as typed records."""
    return run_load_result_files(spark, table_path(data_dir, "result_files"))


def sweep_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the quality, loss and runtime charts of all collected sweeps."""
    return run_sweep_chart_series(spark, table_path(data_dir, "result_files"))


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per trial, deduplicating reruns and restarts."""
    return run_results_upsert(spark, table_path(data_dir, "trial_runs"))


def pending_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameter combinations in the standard grid that each study has not completed."""
    return studies.find_pending_trials(read_table(spark, data_dir, "trial_runs"), GRID)


def trial_leaderboard(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return each study's top grid runs by hit rate."""
    return studies.build_leaderboard(read_table(spark, data_dir, "trial_runs"), size)


def baseline_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid runs that are Pareto-optimal on hit rate, loss and runtime, as candidate baseline settings."""
    return studies.find_pareto_optimal_runs(read_table(spark, data_dir, "trial_runs"))


def protocol_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offline and online quality and loss at each swept value, for the sweep tables of a study report."""
    return studies.compare_protocols(read_table(spark, data_dir, "trial_runs"))


def runtime_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exponents with which runtime scales with data size, vector dimension and iteration count."""
    return studies.estimate_runtime_exponents(read_table(spark, data_dir, "trial_runs"))


def loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the logged loss decreased or increased, to detect diverging runs."""
    return studies.compute_loss_trends(read_table(spark, data_dir, "training_log"))
