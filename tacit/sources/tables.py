"""Schemas and readers for a data directory's standard tables, each a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tacit.sources.files import HadoopPath

PARQUET_MAGIC = b"PAR1"

TRIAL_PARAMETERS_SCHEMA = (
    "factors int, max_iter int, reg double, w0 double, alpha double, top_k int"
)
ONLINE_PARAMETERS_SCHEMA = "w_new double, online_iter int"
TRIAL_METRICS_SCHEMA = (
    "train_interactions bigint, test_interactions bigint, user_count bigint, item_count bigint, "
    "final_loss double, hr_at_k double, ndcg_at_k double, runtime_seconds double"
)

# Timestamps are epoch seconds in UTC.
SCHEMAS = {
    "rating_events": "seq bigint, user_id bigint, item_id bigint, rating float, ts bigint",
    "rating_lines": "line_no bigint, value string",
    "live_events": "event_id bigint, user_id bigint, item_id bigint, rating float, ts bigint, received_ts bigint",
    "user_vectors": "user_id bigint, vec array<double>",
    "item_vectors": "item_id bigint, vec array<double>",
    "rec_requests": "request_id bigint, user_id bigint, k int, requested_ts bigint",
    "trial_configs": f"trial_id bigint, protocol string, {TRIAL_PARAMETERS_SCHEMA}, random_state int, {ONLINE_PARAMETERS_SCHEMA}",
    "trial_runs": (
        f"run_id bigint, study_id bigint, sweep string, protocol string, {TRIAL_PARAMETERS_SCHEMA}, "
        f"{ONLINE_PARAMETERS_SCHEMA}, row_limit bigint, {TRIAL_METRICS_SCHEMA}, finished_ts bigint"
    ),
    "training_log": "entry_id bigint, run_id bigint, iteration int, loss double",
    "result_files": "file_id bigint, study_id bigint, file_name string, content string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds Parquet, based on magic bytes or, if it has no data yet, on its extension."""
    header = HadoopPath(spark, path).first_bytes(len(PARQUET_MAGIC))
    return (
        path.rstrip("/").endswith(".parquet")
        if header is None
        else header == PARQUET_MAGIC
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
