"""Global ordering and row numbering without moving all rows to a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.frames import CountedFrame, materialize, sql_array
from tacit.session import get_total_cores
from tacit.settings import TaskLimits

# monotonically_increasing_id stores the row index in this many low bits and the partition index in the bits above.
ROW_BITS = 33

# Below this many rows, the overhead of an extra task outweighs the gain in parallelism.
MIN_CHUNK_ROWS = 5_000


def numbered(
    frame: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> CountedFrame:
    """Assign consecutive row numbers by ``order``, which must not have ties.

    Rows are range-partitioned and sorted; a row's number is its index within its partition plus the size of
    all preceding partitions. Only one count per partition is collected to the driver. The result stays sorted.
    """
    sorted_df = materialize(
        frame.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset = F.get(F.expr(sql_array(f"{offset}L" for offset in offsets)), partition_id)
    row_number = offset + F.col("_place").bitwiseAND(2**ROW_BITS - 1)
    return CountedFrame(
        sorted_df.withColumn(name, row_number).drop("_place"),
        sum(partition_sizes.values()),
    )


def take_first_rows(
    frame: DataFrame, order: Sequence[Column | str], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered from 1. Small limits avoid a full sort."""
    if limit > TaskLimits.of(frame.sparkSession).chunk_rows:
        return numbered(frame, order, name).rows.filter(F.col(name) <= limit)
    top_rows = (
        frame.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.withColumn(name, F.monotonically_increasing_id() + 1)


def split_into_sorted_chunks(
    frame: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Split totally ordered rows into bounded chunks, adding the row index as ``place`` and the chunk as ``group``.

    Returns the rows and the number of chunks.
    """
    spark = frame.sparkSession
    numbered_df, num_rows = numbered(frame, order, "place", start=0)
    parallelism = max(2, min(get_total_cores(spark), num_rows // MIN_CHUNK_ROWS))
    chunk_size = min(
        TaskLimits.of(spark).chunk_rows, max(1, math.ceil(num_rows / parallelism))
    )
    return numbered_df.selectExpr("*", f"place div {chunk_size} as group"), math.ceil(
        num_rows / chunk_size
    )
