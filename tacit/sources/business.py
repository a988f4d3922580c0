"""Derive implicit feedback from operational data: orders and application events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.functions.numbers import to_epoch_seconds

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def aggregate_purchases(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer and purchased part, with the order line count and the earliest order time."""
    ordered_at = to_epoch_seconds(
        F.col("o_orderdate"), orders.schema["o_orderdate"].dataType
    )
    order_headers = orders.select(
        "o_orderkey",
        F.col("o_custkey").cast("bigint").alias("user_id"),
        ordered_at.alias("ts"),
    )
    line_items = order_lines.select(
        "l_orderkey", F.col("l_partkey").cast("bigint").alias("item_id")
    )
    purchases = line_items.join(
        order_headers, line_items.l_orderkey == order_headers.o_orderkey
    )
    return (
        purchases.filter("user_id is not null and item_id is not null")
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("lines"), F.min("ts").alias("first_ts"))
    )


def extract_feedback_from_props(events: DataFrame, item_field: str = "k") -> DataFrame:
    """Extract feedback from application events whose ``props`` JSON has an integer item id in ``item_field``."""
    feedback = events.select(
        "event_id",
        "user_id",
        _parse_json_integer_field(F.col("props"), item_field).alias("item_id"),
        F.col("value").alias("rating"),
        to_epoch_seconds(F.col("ts"), events.schema["ts"].dataType).alias("ts"),
    )
    return feedback.dropna(subset=["user_id", "item_id", "ts"])


def _parse_json_integer_field(json_col: Column, field_name: str) -> Column:
    """Extract a top-level integer field, or null unless the input is exactly one well-formed JSON object.

    Spark's parser stops at the first closing brace and returns partial results on error. The input is therefore
    wrapped in an envelope with a trailing sentinel field that is parsed only if everything before it is valid.
    The sentinel is a hash of the input, so the input cannot forge it and close the envelope early.
    """
    digest = F.sha2(json_col, 256)
    envelope = F.concat(
        F.lit('{"body":['), json_col, F.lit('],"seal":"'), digest, F.lit('"}')
    )
    parsed = F.from_json(
        envelope,
        f"body array<struct<`{field_name}`: bigint>>, seal string",
        STRICT_JSON_OPTIONS,
    )
    return F.when(
        (parsed["seal"] == digest) & (F.size(parsed["body"]) == 1),
        F.get(parsed["body"], 0)[field_name],
    )
