"""Half-sweeps for online learning that shuffle only the updated vectors.

Each block of a trial is pinned to one partition for a range of steps. Its adjacency lists, its members and all vectors
that it reads are shuffled there once and persisted on the executor's disk. After that, an updated vector is sent only
to the blocks that will read it again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import partial
from itertools import chain, count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacit.frames import sql_array, union_by_name
from tacit.functions.arrays import (
    deserialize_arrays,
    pack_cells,
    find_indices,
    unpack_cells,
)
from tacit.operators.blocks import (
    NeighbourLists,
    BlockMembers,
    RoutingTable,
    BlockedFactors,
    step_bit,
)
from tacit.operators.groups import apply_to_partitions, repartition_by_group, on_disk
from tacit.operators.model import TrialSettings, replicate_per_trial
from tacit.operators.moments import Moments
from tacit.operators.sweep import (
    VECTOR_MESSAGE_SCHEMA,
    BlockUpdate,
    block_update,
    build_vector_messages,
    finalize_side_update,
)


class CachedSide:
    """One side from ``partition_steps``, partitioned by trial and block and persisted until the ``kept`` stack closes.

    If ``kept`` is ``None``, nothing is persisted, which is faster for a side that is updated only once.
    """

    def __init__(
        self, side: BlockedFactors, trials: TrialSettings, kept: ExitStack | None
    ) -> None:
        self._side = side
        self._trials = sorted(trials)
        self._kept = kept
        self._tasks = side.block_count * len(trials)
        structure = replicate_per_trial(side.structure, trials)
        self._held = self._placed(structure.select("trial", "block", "lists"))
        self._routes = self._placed(structure.select("trial", "block", "routes"))
        self._unsent = side.blocks
        self._versions = count()

    def send(self, destination: CachedSide, step: int) -> None:
        """Send the initial or most recently updated vectors to the blocks that read them in ``step`` or later."""
        version_expr = f"{next(self._versions)} as version"
        members = self._placed(
            self._unsent.selectExpr("trial", "block", version_expr, "members")
        )
        messages = apply_to_partitions(
            union_by_name(self._routes, members),
            self._tasks,
            partial(_send_vectors, step),
            VECTOR_MESSAGE_SCHEMA,
        )
        self._held = union_by_name(self._held, members)
        destination._held = union_by_name(
            destination._held,
            destination._placed(messages.selectExpr("*", version_expr)),
        )

    def update(
        self,
        other_moments: Mapping[int, Moments],
        trials: TrialSettings,
        step: int,
        turn: int,
    ) -> BlockedFactors:
        """Run a half-sweep over the ids active in ``step``, given the other side's moments, and return the deltas."""
        update_fn, schema = block_update(self._side, other_moments, trials, turn)
        blocks = apply_to_partitions(
            self._held,
            self._tasks,
            partial(_apply_block_update, update_fn, set(trials), step),
            schema,
        )
        deltas = finalize_side_update(
            self._side, [(blocks, self._side.block_count)], other_moments, trials, turn
        )
        self._unsent = deltas.blocks
        return deltas

    def _placed(self, df: DataFrame) -> DataFrame:
        trial_index_expr = f"array_position({sql_array(self._trials)}, trial) - 1"
        df = repartition_by_group(
            df, self._tasks, f"({trial_index_expr}) * {self._side.block_count} + block"
        )
        return self._kept.enter_context(on_disk(df)) if self._kept else df


def _extract_block_structure(
    batches: Iterator[pa.RecordBatch], column: str
) -> tuple[dict | None, Iterator[pa.Table]]:
    """Return the row in which the structure ``column`` is non-null, if any, and an iterator over the other rows."""
    rows = (pa.table(batch[i : i + 1]) for batch in batches for i in range(len(batch)))
    buffered = []
    for row in rows:
        if not row[column].null_count:
            return row.select(["trial", "block", column]).to_pylist()[0], chain(
                buffered, rows
            )
        buffered.append(row)
    return None, rows


def _send_vectors(step: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    block, rows = _extract_block_structure(batches, "routes")
    for row in rows:
        destinations, ids, last_steps = deserialize_arrays(block["routes"])
        members = BlockMembers(*deserialize_arrays(row["members"][0].as_py()))
        indices = find_indices(ids, members.ids)
        send_mask = (indices >= 0) & (last_steps >= step)
        yield from build_vector_messages(
            block["trial"],
            members,
            RoutingTable(destinations[send_mask], indices[send_mask]),
        )


def _apply_block_update(
    update: BlockUpdate, trials: set[int], step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Update a block using the latest version of each vector. Stale versions are dropped while streaming the rows."""
    block, rows = _extract_block_structure(batches, "lists")
    if block is None or block["trial"] not in trials:
        return
    lists = _get_step_adjacency_lists(block.pop("lists"), step)
    ids = lists.others
    member_versions = []
    vectors = None
    c = np.zeros(len(ids))
    versions = np.full(len(ids), -1, np.int32)
    for row in rows:
        version = row["version"][0].as_py()
        if not row["members"].null_count:
            members = BlockMembers(*deserialize_arrays(row["members"][0].as_py()))
            member_versions.append(
                (
                    version,
                    members.at(
                        find_indices(members.ids, np.append(lists.owners, lists.hot))
                        >= 0
                    ),
                )
            )
        elif len(ids):
            received_ids = unpack_cells(row["other_ids"], np.int64)
            received_vectors = unpack_cells(row["other_vectors"]).reshape(
                len(received_ids), -1
            )
            vectors = (
                np.empty((len(ids), received_vectors.shape[1]))
                if vectors is None
                else vectors
            )
            indices = ids.searchsorted(received_ids).clip(max=len(ids) - 1)
            newer = np.flatnonzero(
                (ids[indices] == received_ids) & (versions[indices] < version)
            )
            indices = indices[newer]
            vectors[indices], c[indices], versions[indices] = (
                received_vectors[newer],
                unpack_cells(row["other_c"])[newer],
                version,
            )
    if (versions < 0).any():
        raise ValueError("a pair has an id without a vector")
    (_, members), *deltas = sorted(member_versions, key=itemgetter(0))
    for _, delta in deltas:
        members.vectors[members.ids.searchsorted(delta.ids)] = delta.vectors
    columns = (
        {"other_ids": ids, "other_vectors": vectors, "other_c": c} if len(ids) else {}
    )
    neighbour_table = pa.table(
        {
            name: pack_cells(values, np.array([0, len(ids)]))
            for name, values in columns.items()
        }
    )
    yield update(block | {"step": step, "turn": 0}, members, lists, neighbour_table)


def _get_step_adjacency_lists(serialized: bytes, step: int) -> NeighbourLists:
    """Return the adjacency lists of the ids updated in ``step``, as of that step."""
    *columns, steps, fresh_steps = deserialize_arrays(serialized)
    lists = NeighbourLists(*columns)
    pair_indices = np.flatnonzero(steps & step_bit(step))
    lengths = np.diff(pair_indices.searchsorted(lists.lengths.cumsum()), prepend=0)
    neighbours = lists.neighbours[pair_indices]
    is_referenced = np.zeros(len(lists.others), bool)
    is_referenced[neighbours] = True
    reindexed = is_referenced.cumsum(dtype=np.int32)[neighbours] - 1
    is_fresh = fresh_steps[pair_indices] & step_bit(step) > 0
    is_active = lengths > 0
    other_ids = lists.others[is_referenced]
    return NeighbourLists(
        lists.owners[is_active],
        lists.homes[is_active],
        lengths[is_active],
        reindexed,
        is_fresh,
        lists.hot,
        other_ids,
    )
