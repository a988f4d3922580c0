"""Utilities for shuffling rows into bounded-size groups efficiently and applying an array function to each group."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tacit.frames import parse_schema, sql_array
from tacit.functions.arrays import deduplicate_rows, pack_cells, find_run_boundaries
from tacit.session import get_parallelism

# Arrow batches are buffered until they reach this many bytes, then packed together.
PACKED_BYTES = 4_000_000

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum number of copies per row to generate in a single stage.
MAX_SINGLE_STAGE_COPIES = 64

# A group function either returns a single table or yields its output in chunks.
GroupFunction = Callable[[pa.Table], pa.Table | Iterable[pa.Table] | None]
TaskFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_NUMPY_INT_TYPES = {"int": np.int32, "bigint": np.int64}


def map_packed_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` over large arrays, setting a small Arrow batch size limit if the session has none.

    Spark's default of 64 MB would load the rows of many groups into a task at once.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, str(PACKED_BYTES))
    return rows.mapInArrow(partial(_run_and_release_memory, function), schema)


def _run_and_release_memory(
    function: BatchFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from function(batches)
    # The Python worker outlives the task and would otherwise retain memory freed by Arrow and by NumPy (C heap).
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_to_groups(
    rows: DataFrame,
    num_groups: int,
    function: GroupFunction,
    schema: str,
    group_expr: str = "group",
    part: str = "0",
) -> DataFrame:
    """Group rows by ``group_expr``, a SQL expression for an id below ``num_groups``, and apply ``function`` to each.

    Groups are assigned to tasks round-robin. Hash partitioning would leave cores idle when there are few groups,
    and adaptive query execution would coalesce groups that are small in bytes but compute-heavy.

    ``part`` is a SQL expression for a zero-based id that subdivides a group, such as the trial. The function receives
    one part at a time, followed by the group's rows with a null part, which bounds what a task holds in memory.

    Rows already partitioned by ``ensure_partitioned_by_group`` are not shuffled again.
    """
    output_schema = parse_schema(schema)
    if "_task" in rows.columns:
        rows = rows.repartition(num_groups, "_task")
    else:
        tasks = max(1, min(num_groups, get_parallelism(rows.sparkSession)))
        rows = rows.selectExpr(
            "*", f"int(({group_expr}) % {tasks}) as _task"
        ).repartitionById(tasks, "_task")
    key_exprs = f"{group_expr} as _group", f"coalesce({part}, -1) as _part"
    sorted_df = rows.selectExpr("*", *key_exprs).sortWithinPartitions("_group", "_part")
    return map_packed_batches(
        sorted_df.drop("_task"),
        partial(_apply_to_parts, function, to_arrow_schema(output_schema)),
        output_schema,
    )


def ensure_partitioned_by_group(
    rows: DataFrame, num_groups: int, group_expr: str
) -> DataFrame:
    """Repartition the rows into one partition per group, unless they already have a ``_task`` partition key."""
    return (
        rows
        if "_task" in rows.columns
        else repartition_by_group(rows, num_groups, group_expr)
    )


def _apply_to_parts(
    function: GroupFunction, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def apply(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        result = function(rows)
        for chunk in [result] if isinstance(result, pa.Table) else result or []:
            if chunk.num_rows:
                yield from chunk.select(schema.names).cast(schema).to_batches()

    for _, group_runs in groupby(iter_group_runs(batches), key=itemgetter(0)):
        shared_batches = []
        for part, runs in groupby(group_runs, key=itemgetter(1)):
            if part < 0:
                shared_batches = [run for *_, run in runs]
            else:
                yield from apply(
                    pa.Table.from_batches([run for *_, run in runs] + shared_batches)
                )


def iter_group_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield ``(group, part, rows)`` for each run of consecutive rows in a batch with the same group and part."""
    for batch in batches:
        groups = batch["_group"].to_numpy()
        parts = batch["_part"].to_numpy()
        for start, stop in pairwise(find_run_boundaries(groups, parts)):
            yield groups[start], parts[start], batch[start:stop]


def repartition_by_group(rows: DataFrame, tasks: int, group_expr: str) -> DataFrame:
    """Repartition the rows by ``group_expr``, a SQL expression for a zero-based group id.

    Spark tracks the partitioning by ``_task``, so a union of co-partitioned DataFrames is not shuffled again.
    """
    key = F.expr(
        f"{sql_array(_find_partition_keys(tasks))}[int(({group_expr}) % {tasks})]"
    )
    return rows.withColumn("_task", key).repartition(tasks, "_task")


@cache
def _find_partition_keys(tasks: int) -> list[int]:
    """Find a key that hashes to each partition, so that no task gets two keys while another is idle."""
    candidate_keys = (
        SparkSession.active()
        .range(32 * tasks, numPartitions=1)
        .selectExpr("int(id) as key")
    )
    key_by_task = dict(
        candidate_keys.groupBy(F.pmod(F.hash("key"), F.lit(tasks)))
        .agg(F.min("key"))
        .collect()
    )
    return [key_by_task[task] for task in range(tasks)]


@contextmanager
def on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows to executor disk, preserving partitioning. On exit, unpersist and remove their shuffle files."""
    with ExitStack() as cleanup:
        cleanup.callback(rows.persist(StorageLevel.DISK_ONLY).unpersist)
        lineage = rows.select("*").rdd
        try:
            yield rows
        finally:
            # Spark does not clean up the shuffle dependencies of cached data, so unpersist first.
            cleanup.close()
            lineage.cleanShuffleDependencies()


def apply_to_partitions(
    rows: DataFrame,
    tasks: int,
    function: TaskFunction,
    schema: str,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Stream each partition from ``repartition_by_group`` through ``function``, sorted by ``sort_columns`` if given."""
    output_schema = parse_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in function(batches):
            yield from chunk.select(arrow_schema.names).cast(arrow_schema).to_batches()
        # Drain the iterator: Spark does not reuse a Python worker that leaves input unread.
        deque(batches, maxlen=0)

    rows = rows.repartition(tasks, "_task")
    return map_packed_batches(
        rows.sortWithinPartitions(*sort_columns) if sort_columns else rows,
        apply,
        output_schema,
    )


def pack_rows(
    rows: DataFrame, key: Sequence[str], drop_repeats: bool = False
) -> DataFrame:
    """Combine rows with the same ``int`` key before a shuffle, packing each non-key column into binary cells.

    Spark then sorts, copies and converts a few large rows instead of millions of small ones. Columns
    must be non-null numbers or arrays of numbers; use ``arrays.unpack_cells`` to decode them.
    """
    schema = ", ".join(
        f"{name} {'int' if name in key else 'binary'}" for name in rows.columns
    )
    column_names = rows.columns
    int_dtypes = {
        name: _NUMPY_INT_TYPES[dtype]
        for name, dtype in rows.dtypes
        if dtype in _NUMPY_INT_TYPES
    }

    def restore_int_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["_integers"].flatten().to_numpy().reshape(-1, len(int_dtypes))
        columns = {
            name: values[:, i].astype(dtype)
            for i, (name, dtype) in enumerate(int_dtypes.items())
        }
        return pa.record_batch(
            {
                name: columns[name] if name in int_dtypes else batch[name]
                for name in column_names
            }
        )

    # Serializing a row to Python costs time per column rather than per byte, so send the integers as one array.
    int_array = F.array(*(F.col(name).cast("bigint") for name in int_dtypes))
    combined_df = rows.withColumn("_integers", int_array).drop(*int_dtypes)
    pack = partial(pack_batches, list(key), drop_repeats)
    return map_packed_batches(
        combined_df,
        lambda batches: pack(map(restore_int_columns, batches)),
        parse_schema(schema),
    )


def replicate_rows(
    rows: DataFrame, index_column: str, num_copies: int, key: Sequence[str]
) -> DataFrame:
    """Replicate each row ``num_copies`` times, adding the zero-based copy number as ``index_column``.

    Large fan-outs run in two stages, so that the few tasks holding a ``key`` do not write all of its copies.
    """
    if num_copies <= MAX_SINGLE_STAGE_COPIES:
        return rows.selectExpr(
            "*", f"explode(sequence(0, {num_copies - 1})) as {index_column}"
        )
    stride = math.isqrt(num_copies)
    first_stage_df = rows.selectExpr(
        "*", f"explode(sequence(0, {stride - 1})) as _first"
    )
    repartitioned_df = first_stage_df.repartition(
        get_parallelism(rows.sparkSession), *key, "_first"
    )
    return repartitioned_df.selectExpr(
        *rows.columns,
        f"explode(sequence(_first, {num_copies - 1}, {stride})) as {index_column}",
    )


def pack_batches(
    key: list[str], drop_repeats: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of Arrow batches by key. This is the executor-side implementation of ``pack_rows``."""
    for table in _coalesce_batches(batches):
        if drop_repeats:
            table = deduplicate_rows(table)
        table = table.sort_by([(name, "ascending") for name in key])
        boundaries = find_run_boundaries(*(table[name].to_numpy() for name in key))
        cells = {}
        for name in table.column_names:
            column = table[name].combine_chunks()
            if name in key:
                cells[name] = column.take(boundaries[:-1])
            elif pa.types.is_list(column.type):
                cells[name] = pack_cells(
                    column.values.to_numpy(), column.offsets.to_numpy()[boundaries]
                )
            else:
                cells[name] = pack_cells(column.to_numpy(), boundaries)
        yield pa.record_batch(cells)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of roughly ``PACKED_BYTES``, regardless of row width."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PACKED_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
