"""Shared helpers for corpus operators: materializing intermediate tables and joining annotations to input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tacit.joins import skew_join, unique_column_name
from tacit.session import configured, new_scratch_path

# Rows with the same id and content get the same annotations, so ids may be null or non-unique.
ROW_KEY = ["doc_id", "content"]

# Delete shuffle files as soon as a table is written. No stage may still be running at that point, so disable AQE
# empty relation propagation, which can leave a stage running when one side of a join is empty.
_STORE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the full text, which is safe to use as a content key at any corpus size."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def deduplicate_texts(features: DataFrame) -> DataFrame:
    """Materialize one row per ``content``, with its minimum ``doc_id``, ``copies`` count and a unique ``node`` id.

    All other columns must depend only on the text.
    """
    feature_aggs = (
        F.first(name).alias(name) for name in features.columns if name not in ROW_KEY
    )
    texts = features.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *feature_aggs
    )
    return store(texts.withColumn("node", F.monotonically_increasing_id()))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. The optimizer would otherwise inline it in each lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def store(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared scratch storage and read it back, letting Spark clean up its upstream shuffle files."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "corpus")
    with configured(spark, _STORE_CONF):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def store_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` with ``store`` and compute ``aggregates`` in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return store(frame.observe(observation, *metrics)), observation.get


def annotate_documents(
    docs: DataFrame,
    content_key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` and add the columns that ``build_columns`` derives from them.

    ``annotations`` must be unique on ``content``, or on ``ROW_KEY`` if it has a ``doc_id``. Its non-key columns are
    passed to ``build_columns`` as a struct, which is null for unmatched rows. Derived columns replace input columns
    of the same name, and all other input columns pass through.
    """
    key_col, annotation_col = (
        unique_column_name(prefix, docs) for prefix in ("content", "found")
    )
    id_cols = ["doc_id"] if "doc_id" in annotations.columns else []
    values = F.struct(*(name for name in annotations.columns if name not in ROW_KEY))
    lookup_table = annotations.select(
        *id_cols, F.col("content").alias(key_col), values.alias(annotation_col)
    )
    joined = skew_join(
        docs.withColumn(key_col, content_key),
        lookup_table,
        [*id_cols, key_col],
        "doc_id",
        "left",
    )
    return joined.withColumns(dict(build_columns(F.col(annotation_col)))).drop(
        key_col, annotation_col
    )
