"""Process blocks in partitions (*lanes*), so that all blocks in a task share one copy of the vectors they read.

The block count grows with the input, and so would vector replication if each block had its own copy. The partition
count follows the cluster size instead, as long as a partition's vectors fit in a task's memory. Each task processes
several blocks concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacit.frames import union_by_name
from tacit.operators.groups import apply_to_partitions, iter_group_runs
from tacit.threads import map_in_threads

# Takes a trial's shared rows, streamed one batch at a time, and returns the function to apply to each block.
PartitionFunction = Callable[[Iterable[pa.Table]], Callable[[pa.Table], pa.Table]]


class BlockPartitioner(NamedTuple):
    """Assigns block ``b`` to partition ``b % total``, whose task processes ``threads`` blocks concurrently."""

    total: int
    threads: int


class VectorLookup(NamedTuple):
    """Executor-side lookup of vectors by id.

    ``entries`` and the weights ``c`` are in insertion order. ``ids`` is sorted, and ``places`` holds the position
    of each id's vector.
    """

    ids: np.ndarray
    places: np.ndarray
    entries: np.ndarray
    c: np.ndarray

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Return the position of each id's vector, or -1 if it is missing. Lookups are fastest for sorted ids."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        indices = self.ids.searchsorted(ids).clip(max=len(self.ids) - 1)
        return np.where(self.ids[indices] == ids, self.places[indices], -1)


class VectorBuffer:
    """Accumulates vectors in contiguous buffers, so that each input batch can be freed before the next is read."""

    def __init__(self) -> None:
        self._ids = bytearray()
        self._entries = bytearray()
        self._c = bytearray()

    def add(self, ids: np.ndarray, vectors: np.ndarray, weights: np.ndarray) -> None:
        """Append a batch of vectors with their ids and weights."""
        for buffer, values in (
            (self._ids, ids),
            (self._entries, vectors),
            (self._c, weights),
        ):
            buffer.extend(values.ravel().view(np.uint8).data)

    def held(self) -> VectorLookup:
        """Return a zero-copy lookup over all buffered vectors. The buffer must not be used afterwards."""
        ids = np.frombuffer(self._ids, np.int64)
        positions = ids.argsort()
        ids.sort()
        return VectorLookup(
            ids, positions, np.frombuffer(self._entries), np.frombuffer(self._c)
        )


def apply_by_partition(
    shared_df: DataFrame,
    blocks_df: DataFrame,
    partitioner: BlockPartitioner,
    function: PartitionFunction,
    schema: str,
) -> DataFrame:
    """Process each partition one ``trial`` at a time: first its ``shared_df`` rows, then the rows of each ``block``.

    Both DataFrames must be co-partitioned with ``repartition_by_group`` to match ``partitioner``.
    """
    rows = union_by_name(
        shared_df.selectExpr("*", "-1 as _part"),
        blocks_df.selectExpr("*", "block as _part"),
    )
    task_fn = partial(_process_partition, function, partitioner.threads)
    return apply_to_partitions(
        rows.selectExpr("*", "trial as _group"),
        partitioner.total,
        task_fn,
        schema,
        ["_group", "_part"],
    )


def _process_partition(
    function: PartitionFunction, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    def iter_block_jobs(runs: Iterator[tuple]) -> Iterator[Callable[[], pa.Table]]:
        process_block = function([])
        for block, block_runs in groupby(runs, key=itemgetter(1)):
            if block < 0:
                process_block = function(pa.table(run) for *_, run in block_runs)
            else:
                yield partial(
                    process_block, pa.Table.from_batches(run for *_, run in block_runs)
                )

    for _, trial_runs in groupby(iter_group_runs(batches), key=itemgetter(0)):
        yield from map_in_threads(
            lambda job: job(), iter_block_jobs(trial_runs), threads
        )
