"""The raw feedback log: headerless lines of ``user item rating time``, separated by white space."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import broadcast_if_small, create_local_df
from tacit.functions.text import parse_decimal, parse_integer
from tacit.sources.tables import SCHEMAS, is_parquet

FIELDS = ("user_id", "item_id", "rating", "ts")
FIELD_ERROR_STATUSES = ("bad_user", "bad_item", "bad_rating", "bad_ts")
LINE_STATUSES = ("blank", *FIELD_ERROR_STATUSES, "ok")

FILE_SPLIT_COLUMNS = ["file_path", "file_block_start", "file_block_length"]
SPLIT_OFFSETS_SCHEMA = "file_path string, file_block_start bigint, file_block_length bigint, first bigint, lines bigint, start bigint"


def read_lines(spark: SparkSession, path: str, with_line_no: bool = True) -> DataFrame:
    """Read a log as ``(line_no, value)`` rows from text files or from a Parquet table with that schema.

    Text lines are numbered from 1 across files, in file name order. This needs an extra scan to count the lines in
    each file split; pass ``with_line_no=False`` to skip it if ``line_no`` is unused. The lines are not shuffled.
    """
    if is_parquet(spark, path):
        return spark.read.schema(SCHEMAS["rating_lines"]).parquet(path)
    text_df = spark.read.text(path)
    if not with_line_no:
        return text_df.select(F.lit(None).cast("bigint").alias("line_no"), "value")
    lines_df = text_df.select(
        "value", *(f"_metadata.{name}" for name in FILE_SPLIT_COLUMNS)
    )
    lines_df = lines_df.withColumn("place", F.monotonically_increasing_id())
    # Collects only one row per file split, the same scale as Spark's own scan planning.
    splits = sorted(
        lines_df.groupBy(*FILE_SPLIT_COLUMNS)
        .agg(F.min("place").alias("first"), F.count("*").alias("lines"))
        .collect()
    )
    offsets = accumulate((split.lines for split in splits), initial=1)
    offsets = create_local_df(
        spark,
        ({**split.asDict(), "start": start} for split, start in zip(splits, offsets)),
        SPLIT_OFFSETS_SCHEMA,
    )
    split_mismatch_error = F.raise_error(
        F.lit(f"{path} was split differently when it was read again")
    )
    index_in_split = F.col("place") - F.col("first")
    line_no = (
        F.when(
            index_in_split.between(0, F.col("lines") - 1),
            F.col("start") + index_in_split,
        )
        .otherwise(split_mismatch_error)
        .alias("line_no")
    )
    return lines_df.join(
        broadcast_if_small(offsets, len(splits)), FILE_SPLIT_COLUMNS, "left"
    ).select(line_no, "value")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into four additional typed columns; missing or malformed fields are null.

    Only spaces are trimmed, so a leading tab leaves the first field empty. Text after the fourth
    field is ignored.
    """
    user, item, rating, ts = (F.get("fields", index) for index in range(len(FIELDS)))
    # Exploding a one-element array stops pushed-down filters from re-evaluating the split for every field.
    tokenized_df = lines.withColumn(
        "fields", F.explode(F.array(F.split(F.trim("value"), r"\s+", len(FIELDS) + 1)))
    )
    return tokenized_df.select(
        *lines.columns,
        parse_integer(user).alias("user_id"),
        parse_integer(item).alias("item_id"),
        parse_decimal(rating, "float").alias("rating"),
        parse_integer(ts).alias("ts"),
    )


def aggregate_log_pairs(lines: DataFrame) -> DataFrame:
    """Return one row per valid user-item pair, with its line count, first line number, and first and last timestamps.

    Lines with a malformed rating or timestamp are still counted. Also supports streaming DataFrames.
    """
    valid_df = parse_lines(lines).dropna(subset=["user_id", "item_id"])
    return valid_df.groupBy("user_id", "item_id").agg(
        F.count("*").alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def filter_log_events(lines: DataFrame) -> DataFrame:
    """Return the parsed lines whose four fields are all valid, without deduplicating them."""
    return parse_lines(lines).dropna(subset=list(FIELDS)).select("line_no", *FIELDS)


def with_line_status(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column with each line's first validation error, or ``ok`` if it has none."""
    status = F.when(F.col("value").rlike(r"\A\s*\z"), "blank")
    for field, error_status in zip(FIELDS, FIELD_ERROR_STATUSES):
        status = status.when(F.col(field).isNull(), error_status)
    return parse_lines(lines).select(
        "line_no", "value", status.otherwise("ok").alias("status")
    )
