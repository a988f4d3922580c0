"""The ALS half-sweep: update the vectors of one side while holding the other side fixed.

With the other side fixed, the loss is a separate quadratic in each vector ``x``. Summing over the neighbours
``y`` of ``x``, and with the other side's Gram matrix ``S``, its minimiser solves

    (sum((w - c_x * c_y) * y y') + c_x * S + reg * I) x = sum(w * y)

The vectors are independent and the sums are additive, so the result does not depend on the partitioning.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacit.frames import parse_schema, union_by_name
from tacit.functions.arrays import (
    serialize_arrays,
    deserialize_arrays,
    pack_cells,
    find_run_boundaries,
    take_rows,
    unpack_cells,
    unpack_chunks,
)
from tacit.functions.least_squares import (
    weighted_outer_sums,
    iter_padded_batches,
    solve_coordinate_descent,
    solve_exact,
    solve_coordinate_descent_matrix_free,
    weighted_vector_sums,
)
from tacit.operators.blocks import (
    BLOCK_FACTORS,
    BLOCK_SCHEMA,
    NeighbourLists,
    BlockMembers,
    RoutingTable,
    BlockedFactors,
    by_block,
    checkpoint_blocks,
)
from tacit.operators.lanes import VectorLookup, VectorBuffer, apply_by_partition
from tacit.operators.model import TrialSettings, replicate_per_trial
from tacit.operators.moments import Moments, compute_flat_moments
from tacit.session import get_total_cores
from tacit.settings import ENTRYWISE

VECTOR_MESSAGE_SCHEMA = (
    "trial int, block int, other_ids binary, other_vectors binary, other_c binary"
)

# Updated blocks, plus rows with null ``cells`` for hot members awaiting an update and the partial sums of their pages.
PARTIAL_UPDATE_SCHEMA = f"{BLOCK_SCHEMA}, hot_id bigint, sender int, sums binary"

# Up to this many factors, one matrix product per adjacency list is faster than one pass over the list per factor.
SYSTEM_FACTORS = 32

# Number of vector entries a task copies into outgoing messages before emitting them.
MAX_MESSAGE_CELLS = 500_000

# Maps a block's metadata, members, adjacency lists and received vectors to its updated rows.
BlockUpdate = Callable[
    [dict[str, Any], BlockMembers, NeighbourLists, pa.Table], pa.Table
]


class _Objective(NamedTuple):
    """The pair-independent terms of one trial's loss, its solver and the update's ``turn``."""

    gram: np.ndarray
    reg: float
    w_new: float
    solver: str
    turn: int


def run_half_sweep(
    own: BlockedFactors, other: BlockedFactors, trials: TrialSettings
) -> BlockedFactors:
    """Update every member of ``own`` with an adjacency list, in the given trials. Only vectors and moments are written."""
    own, other = own.only(trials), other.only(trials)
    update, schema = block_update(own, other.moments, trials)
    partitioning = own.lanes
    other_with_routes = _with_routes(other)
    lists = replicate_per_trial(own.at_home(own.structure.drop("routes")), trials)

    def build_pass(partitions: range) -> tuple[DataFrame, int]:
        messages = by_block(
            other_with_routes,
            partitioning.total,
            partial(_route_vectors_to_partitions, partitioning.total, partitions),
            VECTOR_MESSAGE_SCHEMA,
        )
        in_pass = (
            f"block % {partitioning.total} between {partitions[0]} and {partitions[-1]}"
            if len(partitions) < partitioning.total
            else "true"
        )
        other_vectors = union_by_name(
            own.at_home(messages), _colocate_members(other).filter(in_pass)
        )
        blocks = union_by_name(_colocate_members(own), lists).filter(in_pass)
        block_count = own.block_count // partitioning.total * len(partitions)
        return (
            apply_by_partition(
                other_vectors,
                blocks,
                partitioning,
                partial(_make_partition_updater, update),
                schema,
            ),
            block_count,
        )

    return finalize_side_update(
        own, map(build_pass, _plan_passes(own, trials)), other.moments, trials
    )


def block_update(
    own: BlockedFactors,
    others: Mapping[int, Moments],
    trials: TrialSettings,
    turn: int = 0,
) -> tuple[BlockUpdate, str]:
    """Return the update function for a block of ``own``, given the other side's moments, and its output schema.

    With a non-zero ``turn``, the output holds only deltas: the updated members, their previous vectors,
    and the resulting change in the moments and in the loss over observed pairs.
    """
    update = partial(_update_block, _build_objectives(others, trials, turn), own.paged)
    return update, PARTIAL_UPDATE_SCHEMA if own.paged else BLOCK_SCHEMA


def finalize_side_update(
    own: BlockedFactors,
    passes: Iterable[tuple[DataFrame, int]],
    others: Mapping[int, Moments],
    trials: TrialSettings,
    turn: int = 0,
) -> BlockedFactors:
    """Checkpoint the ``block_update`` output of each ``(DataFrame, block count)`` pass, then update the hot members."""
    checkpoints = [
        checkpoint_blocks(df, trials, block_count) for df, block_count in passes
    ]
    if own.paged:
        pending = union_by_name(*(df for df, _ in checkpoints)).filter("cells is null")
        hot_block_count = min(own.paged, own.block_count)
        hot_blocks = by_block(
            pending,
            hot_block_count,
            partial(_update_hot_members, _build_objectives(others, trials, turn)),
            BLOCK_SCHEMA,
        )
        checkpoints.append(checkpoint_blocks(hot_blocks, trials, hot_block_count))
    blocks = (
        union_by_name(*(df for df, _ in checkpoints))
        .filter("cells is not null")
        .selectExpr(*parse_schema(BLOCK_SCHEMA).names)
    )
    moments = {
        trial: reduce(Moments.plus, (totals[trial] for _, totals in checkpoints))
        for trial in trials
    }
    return replace(own, blocks=blocks, moments=moments)


def _build_objectives(
    others: Mapping[int, Moments], trials: TrialSettings, turn: int
) -> dict[int, _Objective]:
    return {
        trial: _Objective(others[trial].gram, s.reg, s.w_new, s.solver, turn)
        for trial, s in trials.items()
    }


def _plan_passes(side: BlockedFactors, trials: TrialSettings) -> list[range]:
    """Split the partitions into ranges that are updated sequentially, each large enough to keep all cores busy.

    The vector copies that a pass reads stay in shuffle files until it ends. Longer vectors get more passes, so that
    peak disk usage is about the same as for short ones.
    """
    target_passes = (
        max(settings.factors for settings in trials.values()) // BLOCK_FACTORS
    )
    num_passes = max(
        1,
        min(
            target_passes, side.lanes.total // get_total_cores(side.blocks.sparkSession)
        ),
    )
    return [
        range(
            side.lanes.total * i // num_passes, side.lanes.total * (i + 1) // num_passes
        )
        for i in range(num_passes)
    ]


def _colocate_members(side: BlockedFactors) -> DataFrame:
    return side.at_home(side.blocks.drop("before", "cells"))


def _with_routes(side: BlockedFactors) -> DataFrame:
    """Union the side's member rows with its routing table rows, which all trials share."""
    return union_by_name(
        _colocate_members(side), side.at_home(side.structure.drop("lists"))
    )


def _load_block_members(rows: pa.Table) -> tuple[dict[str, Any], BlockMembers]:
    """Return the metadata and members of the group's block, including hot members."""
    records = (
        rows.select(["trial", "block", "step", "turn", "members"])
        .drop_null()
        .to_pylist()
    )
    return records[0], reduce(
        BlockMembers.merged,
        (BlockMembers(*deserialize_arrays(row.pop("members"))) for row in records),
    )


def _load_shared_arrays(rows: pa.Table, part: str) -> Iterator[np.ndarray]:
    return deserialize_arrays(rows[part].drop_null()[0].as_py())


def _route_vectors_to_partitions(
    lanes: int, wanted: range, rows: pa.Table
) -> Iterator[pa.Table]:
    """Build one message per ``wanted`` partition with the vectors it reads. The block's own partition already has them."""
    (block, members), (destinations, member_indices) = _load_block_members(
        rows
    ), _load_shared_arrays(rows, "routes")
    send_mask = (
        (destinations >= wanted.start)
        & (destinations < wanted.stop)
        & (destinations != block["block"] % lanes)
    )
    return build_vector_messages(
        block["trial"],
        members,
        RoutingTable(destinations[send_mask], member_indices[send_mask]),
    )


def build_vector_messages(
    trial: int, members: BlockMembers, routes: RoutingTable
) -> Iterator[pa.Table]:
    """Yield one ``VECTOR_MESSAGE_SCHEMA`` row per destination in ``routes``. Runs on executors."""
    payload = {
        "other_ids": members.ids,
        "other_vectors": members.vectors,
        "other_c": members.c,
    }
    all_bounds = find_run_boundaries(routes.readers)
    for start, stop in pairwise(
        find_run_boundaries(
            all_bounds[:-1] * members.vectors.shape[1] // MAX_MESSAGE_CELLS
        )
    ):
        bounds = all_bounds[start : stop + 1]
        destinations, member_indices = (
            routes.readers[bounds[:-1]],
            routes.members[bounds[0] : bounds[-1]],
        )
        cells = {
            name: pack_cells(values.take(member_indices, axis=0), bounds - bounds[0])
            for name, values in payload.items()
        }
        yield pa.table(
            {"trial": np.full_like(destinations, trial), "block": destinations, **cells}
        )


def _make_partition_updater(
    update: BlockUpdate, read: Iterable[pa.Table]
) -> Callable[[pa.Table], pa.Table]:
    """Load the vectors that a partition reads and return a function that updates one of its blocks."""
    lookup = _load_partition_vectors(read)

    def update_block(rows: pa.Table) -> pa.Table:
        lists = NeighbourLists(*_load_shared_arrays(rows, "lists"))
        indices = lookup.find(lists.others)
        if (indices < 0).any():
            raise ValueError("a pair has an id without a vector")
        columns = {
            "places": indices,
            "other_vectors": lookup.entries,
            "other_c": lookup.c,
        }
        neighbour_table = pa.table(
            {
                name: pack_cells(values, np.array([0, len(values)]))
                for name, values in columns.items()
            }
        )
        return update(*_load_block_members(rows), lists, neighbour_table)

    return update_block


def _load_partition_vectors(read: Iterable[pa.Table]) -> VectorLookup:
    """Build a lookup of the vectors sent to a partition and those of the other side's co-located members."""
    buffer = VectorBuffer()
    for rows in read:
        buffer.add(
            unpack_cells(rows["other_ids"], np.int64),
            unpack_cells(rows["other_vectors"]),
            unpack_cells(rows["other_c"]),
        )
        for serialized in rows["members"].drop_null():
            members = BlockMembers(*deserialize_arrays(serialized.as_py()))
            buffer.add(members.ids, members.vectors, members.c)
    return buffer.held()


def _update_block(
    objectives: Mapping[int, _Objective],
    paged: int,
    block: dict[str, Any],
    members: BlockMembers,
    lists: NeighbourLists,
    rows: pa.Table,
) -> pa.Table:
    """Update members whose full adjacency list is local, and emit each page's partial sums for its owner's block."""
    start_time = time.perf_counter()
    objective = objectives[block["trial"]]
    before = members.vectors.copy()
    is_page = lists.homes >= 0
    members.moved[:] = False

    pair_loss = 0.0
    as_system = objective.solver != ENTRYWISE or before.shape[1] <= SYSTEM_FACTORS
    for batch, vectors, w, c in _gather_padded_batches(
        rows, lists, ~is_page, objective, as_system
    ):
        indices = members.ids.searchsorted(lists.owners[batch])
        curvature = w - members.c[indices, None] * c
        if as_system:
            new_vectors = _solve(
                weighted_outer_sums(vectors, curvature),
                weighted_vector_sums(vectors, w),
                members.at(indices),
                objective,
            )
        else:
            new_vectors = solve_coordinate_descent_matrix_free(
                vectors,
                w,
                curvature,
                members.c[indices],
                objective.gram,
                objective.reg,
                before[indices],
            )
        members.vectors[indices], members.moved[indices] = new_vectors, True
        old_loss = (
            _compute_loss_from_lists(vectors, w, curvature, before[indices])
            if objective.turn
            else -w.sum()
        )
        pair_loss += (
            _compute_loss_from_lists(vectors, w, curvature, new_vectors) - old_loss
        )
    if not paged:
        return _build_updated_block_row(
            block,
            members,
            before,
            objective,
            pair_loss,
            time.perf_counter() - start_time,
        )

    pending_tables = []
    for batch, vectors, w, c in _gather_padded_batches(
        rows, lists, is_page, objective, as_system=True
    ):
        partial_sums = (
            w.sum(axis=1),
            weighted_vector_sums(vectors, w),
            weighted_outer_sums(vectors, w),
            weighted_outer_sums(vectors, c),
        )
        cells = pack_cells(
            np.hstack([term.reshape(len(batch), -1) for term in partial_sums]),
            np.arange(len(batch) + 1),
        )
        metadata = {
            "trial": [block["trial"]] * len(batch),
            "sender": [block["block"]] * len(batch),
        }
        pending_tables.append(
            pa.table(
                {
                    **metadata,
                    "block": lists.homes[batch],
                    "hot_id": lists.owners[batch],
                    "sums": cells,
                }
            )
        )
    block |= dict.fromkeys(["hot_id", "sender", "sums"])
    if (is_hot := np.isin(members.ids, lists.hot)).any():
        pending_tables.append(
            pa.Table.from_pylist(
                [block | {"members": serialize_arrays(members.at(is_hot))}]
            )
        )
        members = members.at(~is_hot)
        before = before[~is_hot]
    updated_block = _build_updated_block_row(
        block, members, before, objective, pair_loss, time.perf_counter() - start_time
    )
    return pa.concat_tables(
        [updated_block, *pending_tables], promote_options="permissive"
    )


def _update_hot_members(
    objectives: Mapping[int, _Objective], rows: pa.Table
) -> pa.Table:
    """Aggregate each hot member's partial sums in a deterministic order and update its vector."""
    (block,) = rows.filter(rows["members"].is_valid()).to_pylist()
    members = BlockMembers(*deserialize_arrays(block["members"]))
    partial_sums = rows.select(["hot_id", "sender", "sums"]).drop_null()
    objective = objectives[block["trial"]]
    before = members.vectors.copy()
    pair_loss = 0.0
    if partial_sums.num_rows:
        partial_sums = partial_sums.sort_by(
            [("hot_id", "ascending"), ("sender", "ascending")]
        )
        ids = partial_sums["hot_id"].to_numpy()
        factors = members.vectors.shape[1]
        starts = find_run_boundaries(ids)[:-1]
        sums = np.add.reduceat(
            unpack_cells(partial_sums["sums"]).reshape(len(ids), -1), starts
        )
        w, b, outer = np.hsplit(sums, [1, 1 + factors])
        outer_w, outer_c = outer.reshape(-1, 2, factors, factors).swapaxes(0, 1)
        indices = members.ids.searchsorted(ids[starts])
        a = outer_w - members.c[indices, None, None] * outer_c
        members.vectors[indices], members.moved[indices] = (
            _solve(a, b, members.at(indices), objective),
            True,
        )
        old_loss = (
            _compute_loss_from_system(a, b, before[indices])
            if objective.turn
            else -w.sum()
        )
        pair_loss += (
            _compute_loss_from_system(a, b, members.vectors[indices]) - old_loss
        )
    return _build_updated_block_row(block, members, before, objective, pair_loss, 0.0)


def _build_updated_block_row(
    block: dict[str, Any],
    members: BlockMembers,
    before: np.ndarray,
    objective: _Objective,
    pair_loss: float,
    seconds: float,
) -> pa.Table:
    """Build the output row of an updated block: all its members, or only the deltas if ``turn`` is non-zero."""
    row = block | {"turn": objective.turn, "before": None}
    old_moments = 0.0
    if objective.turn:
        members, old_members = members.at(members.moved), members._replace(
            vectors=before
        ).at(members.moved)
        row["before"], old_moments = serialize_arrays(
            old_members
        ), compute_flat_moments(old_members.vectors, old_members.c)
    moments = (
        compute_flat_moments(members.vectors, members.c, pair_loss, seconds)
        - old_moments
    )
    return pa.Table.from_pylist(
        [row | {"members": serialize_arrays(members), "cells": moments}]
    )


def _gather_padded_batches(
    rows: pa.Table,
    lists: NeighbourLists,
    wanted: np.ndarray,
    objective: _Objective,
    as_system: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield padded batches of the ``wanted`` lists: list indices, neighbour vectors, and each pair's ``w`` and ``c``.

    Padding has zero weight. If ``rows`` holds extra vectors, its ``places`` column indexes those the lists reference.
    """
    if not wanted.any():
        return
    if "places" in rows.column_names:
        vector_indices = unpack_cells(rows["places"], np.int64)
    else:
        vector_indices = unpack_cells(rows["other_ids"], np.int64).argsort()
    chunks = unpack_chunks(rows["other_vectors"])
    c = unpack_cells(rows["other_c"])
    factors = sum(map(len, chunks)) // len(c)
    vectors = [chunk.reshape(-1, factors) for chunk in chunks]
    c = c[vector_indices]
    for batch, pair_indices in iter_padded_batches(
        lists.lengths, wanted, factors, as_system
    ):
        neighbour_indices = lists.neighbours[pair_indices].astype(np.intp)
        is_pair = pair_indices >= 0
        w = np.where(lists.fresh[pair_indices], float(objective.w_new), 1.0) * is_pair
        yield batch, take_rows(vectors, vector_indices[neighbour_indices]), w, c[
            neighbour_indices
        ] * is_pair


def _solve(
    a: np.ndarray, b: np.ndarray, members: BlockMembers, objective: _Objective
) -> np.ndarray:
    """Solve the normal equations for the members' new vectors, given the sums over their pairs."""
    system = members.c[:, None, None] * objective.gram + a
    system += objective.reg * np.eye(b.shape[1])
    if objective.solver == ENTRYWISE:
        return solve_coordinate_descent(system, b, members.vectors)
    return solve_exact(system, b)


def _compute_loss_from_lists(
    neighbours: np.ndarray, w: np.ndarray, curvature: np.ndarray, x: np.ndarray
) -> float:
    """Compute the part of the pair loss that depends on the vectors ``x``, from their adjacency lists."""
    scores = (neighbours @ x[..., None])[..., 0]
    return float(np.sum(scores * (curvature * scores - 2 * w)))


def _compute_loss_from_system(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> float:
    """Compute the part of the pair loss that depends on ``x`` from the aggregated sums: ``x'Ax - 2b'x``."""
    return float(np.sum(x * (np.einsum("nfk,nk->nf", a, x) - 2 * b)))
