"""Helpers for materializing, counting and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacit.session import new_scratch_path, get_scratch_root
from tacit.settings import TaskLimits

parse_schema = cache(StructType.fromDDL)


class CountedFrame(NamedTuple):
    """A DataFrame and its row count."""

    rows: DataFrame
    total: int


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a reliable checkpoint, truncating its lineage, and clean up its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so an iterative job could fill the disks.
    """
    get_scratch_root(frame.sparkSession)
    # Use a separate query plan so that cleanup does not remove shuffles the caller may still need.
    isolated_df = frame.select("*")
    checkpointed_df = isolated_df.checkpoint()
    isolated_df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and evaluate the aggregates over it in the same pass."""
    observation = Observation()
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(frame.observe(observation, *metric_columns)), observation.get


def materialize_with_count(frame: DataFrame) -> CountedFrame:
    """Materialize ``frame`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return CountedFrame(materialized_df, metrics["rows"])


def spill(
    frame: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` to scratch Parquet and read it back, using the ``spark`` session if given.

    Slower than a checkpoint, but later reads benefit from column pruning, row group skipping and partition
    pruning on ``partition_by``, and the optimizer gets accurate size statistics.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def spill_with_count(frame: DataFrame) -> CountedFrame:
    """Spill ``frame`` and count its rows. Large, narrow tables are much faster to reread than from a checkpoint."""
    spilled_df = spill(frame)
    return CountedFrame(spilled_df, spilled_df.count())


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Keys not in the schema are ignored and missing keys become null."""
    struct = parse_schema(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def broadcast_if_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``max_rows``, an upper bound on its row count, is within the limit."""
    return (
        F.broadcast(frame)
        if max_rows <= TaskLimits.of(frame.sparkSession).broadcast_rows
        else frame
    )


def sql_array(values: Iterable[object]) -> str:
    """Build a SQL array expression from numbers or SQL expressions."""
    return f"array({', '.join(map(str, values))})"
