"""Block layout for model training: each side (users or items) is split into *blocks* of bounded size.

Ids are hash-partitioned into blocks. A block's *structure* is a single row with its members' neighbour lists and a
routing table of which blocks on the opposite side read each vector. It is built once and reused across all trials and
iterations. The vectors take one additional row per trial, and only those rows are rewritten. As a result, the pairs
are sorted once, and a vector is shuffled once per partition (*lane*) of blocks that needs it, not once per pair.

To handle skew, the neighbour list of a hot id is salted into *pages* spread over different blocks, so an item with a
third of all pairs is processed by as many tasks as needed. Hot ids are updated last, after which a block stores
their vectors in a second row.

Online learning runs in *steps*, one per batch. A range of steps shares one structure, which holds only the lists of
the ids updated in that range, the steps in which each pair is active, and the vectors that those lists read.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tacit.frames import (
    CountedFrame,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    parse_schema,
    union_by_name,
)
from tacit.functions.arrays import (
    serialize_arrays,
    deserialize_arrays,
    sorted_distinct,
    unpack_cells,
    unpack_chunks,
    to_vector_column,
)
from tacit.operators.groups import (
    GroupFunction,
    apply_to_groups,
    repartition_by_group,
    map_packed_batches,
    on_disk,
    pack_rows,
    ensure_partitioned_by_group,
)
from tacit.operators.interactions import OPPOSITE_SIDE, ENTITY_TYPES, USER
from tacit.operators.lanes import BlockPartitioner
from tacit.operators.model import Model, TrialSettings, replicate_per_trial
from tacit.operators.moments import (
    Moments,
    compute_flat_moments,
    sum_arrays_by_key,
    collect_moments,
)
from tacit.operators.neighbours import find_hot_ids
from tacit.session import get_total_cores, get_executor_cores
from tacit.settings import TaskLimits
from tacit.threads import run_concurrently

# ``turn`` is the update's sequence number within a step, ``before`` holds the vectors that the update replaced, and
# ``cells`` holds the members' flattened moments.
BLOCK_SCHEMA = "trial int, block int, step int, turn int, members binary, before binary, cells array<double>"
VECTOR_SCHEMA = "trial int, step int, id bigint, vec array<double>, c double, since int"

# Below this many pairs, the overhead of an extra task outweighs the added parallelism.
MIN_BLOCK_LINKS = 50_000

# Blocks get fewer pairs when a trial has more factors than this. A task holds one trial in memory at a time.
BLOCK_FACTORS = 16

# Smaller blocks need no extra vector copies within a partition, so each is split this many ways to save memory.
BLOCK_CUTS = 4

# Number of pairs a task processes at a time while building a block.
SLICE_LINKS = 100_000

# Number of vectors a task unpacks into rows at a time.
SLICE_VECTORS = 10_000

_ID_COLUMNS = {"owner", "neighbour", "read_id"}

_BUILT_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, lists binary, routes binary"


class BlockMembers(NamedTuple):
    """A block's sorted ids, each with its vector, weight, first step, and whether the last update changed it."""

    ids: np.ndarray
    vectors: np.ndarray
    c: np.ndarray
    since: np.ndarray
    moved: np.ndarray

    def at(self, indices: np.ndarray | slice) -> BlockMembers:
        """Return the members at ``indices``."""
        return BlockMembers(*(column[indices] for column in self))

    def merged(self, other: BlockMembers) -> BlockMembers:
        """Return these members merged with ``other``, sorted by id."""
        indices = self.ids.searchsorted(other.ids)
        return BlockMembers(
            *(
                np.insert(column, indices, values, axis=0)
                for column, values in zip(self, other)
            )
        )


class NeighbourLists(NamedTuple):
    """A block's neighbour lists, concatenated into flat arrays.

    Attributes:
        owners: Per list, the id it belongs to.
        homes: Per list, the owner's home block if the list is a salted page, or -1 if it is complete.
        lengths: Per list, the number of pairs.
        neighbours: Per pair, the neighbour's index in ``others``.
        fresh: Per pair, whether it was learned online.
        hot: Members of this block whose lists are split into pages.
        others: Sorted distinct ids of all neighbours in the lists.
    """

    owners: np.ndarray
    homes: np.ndarray
    lengths: np.ndarray
    neighbours: np.ndarray
    fresh: np.ndarray
    hot: np.ndarray
    others: np.ndarray


class RoutingTable(NamedTuple):
    """Sorted partition ids of the opposite side, each paired with the index of a member whose vector it reads."""

    readers: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class BlockedFactors:
    """A model's user or item factors, split into blocks.

    Attributes:
        blocks: Rows of ``BLOCK_SCHEMA``. Rows with a nonzero ``turn`` are deltas to apply on top of the base row.
        structure: ``(block, step, lists, routes)``.
        moments: Moments of all vectors on this side, keyed by trial.
        block_count: Number of blocks.
        lanes: Partitioner that assigns blocks to tasks, the same for both sides.
        paged: Number of lists that are split into pages.
    """

    blocks: DataFrame
    structure: DataFrame
    moments: Mapping[int, Moments]
    block_count: int
    lanes: BlockPartitioner
    paged: int

    def only(self, trials: Collection[int]) -> BlockedFactors:
        """Return this side filtered to the given trials."""
        if len(trials) == len(self.moments):
            return self
        blocks = self.blocks.where(F.col("trial").isin(*trials))
        return replace(
            self,
            blocks=blocks,
            moments={trial: self.moments[trial] for trial in trials},
        )

    def at_home(self, rows: DataFrame) -> DataFrame:
        """Co-partition ``rows`` with this side's blocks on the ``block`` column."""
        return ensure_partitioned_by_group(rows, self.lanes.total, "block")

    def keeping(self, field_name: str, kept: ExitStack) -> BlockedFactors:
        """Return a copy with ``blocks`` or ``structure`` partitioned by block and persisted until ``kept`` closes."""
        return replace(
            self,
            **{
                field_name: kept.enter_context(
                    on_disk(self.at_home(getattr(self, field_name)))
                )
            },
        )


def partition_model(model: Model) -> dict[str, BlockedFactors]:
    """Partition both sides of a full model into blocks."""
    pairs = model.pairs
    hot_id_jobs = (
        partial(_find_hot_ids, pairs, side, model.count(OPPOSITE_SIDE[side]))
        for side in ENTITY_TYPES
    )
    pair_count, *hot_id_results = run_concurrently(pairs.count, *hot_id_jobs)
    hot_ids = dict(zip(ENTITY_TYPES, hot_id_results))
    block_count, partitioner = _plan_block_layout(model, pair_count)
    for side in ENTITY_TYPES:
        pairs = _assign_blocks(pairs, side, hot_ids[side], block_count)

    def build_side(side: str) -> BlockedFactors:
        list_rows = _select_list_rows(
            pairs, side, f"{OPPOSITE_SIDE[side]}_block % {partitioner.total} as reader"
        )
        # Routes are derived from a member's list, but a hot id's home block lacks the full list and needs extra rows.
        route_rows = list_rows.where("home >= 0").selectExpr(
            "home as block", "owner as read_id", "reader as read_by"
        )
        link_dfs = (
            [
                list_rows,
                route_rows.distinct(),
                _select_hot_rows(hot_ids[side], side, block_count),
            ]
            if hot_ids[side]
            else [list_rows]
        )
        blocks = _build_blocks(
            model.side(side).withColumn("since", F.lit(0)),
            link_dfs,
            model.trials,
            block_count,
            whole=True,
        )
        return _side(
            *checkpoint_blocks(blocks, model.trials, block_count),
            block_count,
            partitioner,
            hot_ids[side],
        )

    return dict(
        zip(
            ENTITY_TYPES,
            run_concurrently(*(partial(build_side, side) for side in ENTITY_TYPES)),
        )
    )


def partition_steps(
    links: Mapping[str, CountedFrame],
    vectors: Mapping[str, DataFrame],
    trials: TrialSettings,
) -> dict[str, BlockedFactors]:
    """Partition the data for a range of steps into blocks, one per partition, without computing moments.

    The serialized ``lists`` are followed by two bitmasks per pair: the steps in which it is active and those in which
    it is fresh. The ``routes`` reference members by id, each with the last step that reads it.

    For each side, ``links`` holds ``(steps, user_id, item_id, fresh)`` for the pairs of the ids being updated.
    ``steps`` is a bitmask of the steps that need the pair, so each pair is shuffled only once. ``vectors`` holds the
    vectors referenced by the opposite side's links, with ``since`` as the first step in which each exists.
    """
    spark = vectors[ENTITY_TYPES[0]].sparkSession
    hot_ids = dict(
        zip(
            ENTITY_TYPES,
            run_concurrently(
                *(
                    partial(_find_hot_ids, links[s].rows, s, links[s].total)
                    for s in ENTITY_TYPES
                )
            ),
        )
    )
    max_link_count = max(links[side].total for side in ENTITY_TYPES)
    block_count = _choose_block_count(spark, max_link_count, trials)
    assigned_links = {
        side: _assign_blocks(links[side].rows, side, hot_ids[side], block_count)
        for side in ENTITY_TYPES
    }

    def build_side(side: str) -> BlockedFactors:
        other_side = OPPOSITE_SIDE[side]
        block_expr = f"{_home(f'{side}_id', block_count)} as block"
        route_exprs = (
            f"{side}_id as read_id",
            f"{other_side}_block as read_by",
            "steps as read_steps",
        )
        link_dfs = [
            _select_list_rows(assigned_links[side], side, "steps"),
            assigned_links[other_side].selectExpr(block_expr, *route_exprs),
        ]
        link_dfs += (
            [_select_hot_rows(hot_ids[side], side, block_count)]
            if hot_ids[side]
            else []
        )
        blocks = _build_blocks(
            vectors[side], link_dfs, trials, block_count, whole=False
        )
        return _side(
            materialize(blocks),
            {},
            block_count,
            BlockPartitioner(block_count, 1),
            hot_ids[side],
        )

    return dict(
        zip(
            ENTITY_TYPES,
            run_concurrently(*(partial(build_side, side) for side in ENTITY_TYPES)),
        )
    )


def pack_pairs_with_vectors(
    model: Model,
) -> tuple[DataFrame, DataFrame, BlockPartitioner]:
    """Return packed vectors and pairs, co-partitioned for ``apply_by_partition``, along with their partitioner.

    Each partition holds ``(<side>, <side>_vec, <side>_c)`` once per id it references, shared by all of its blocks.
    Each block holds ``(user_id, item_id, fresh)``.
    """
    pairs = model.pairs
    pair_count, hot_ids = run_concurrently(
        pairs.count, partial(_find_hot_ids, pairs, USER, model.item_count)
    )
    block_count, partitioner = _plan_block_layout(model, pair_count)
    id_exprs = (f"bigint({side}_id) as {side}_id" for side in ENTITY_TYPES)
    pairs = _assign_blocks(pairs, USER, hot_ids, block_count).selectExpr(
        "user_block as block", *id_exprs, "int(fresh) as fresh"
    )

    def pack_vectors(side: str) -> DataFrame:
        columns = f"bigint(id) as {side}", f"vec as {side}_vec", f"c as {side}_c"
        required_ids = pairs.selectExpr(
            f"block % {partitioner.total} as block", f"{side}_id as {side}"
        ).distinct()
        return pack_rows(
            required_ids.join(model.side(side).selectExpr("trial", *columns), side),
            ["trial", "block"],
        )

    vectors = repartition_by_group(
        union_by_name(*map(pack_vectors, ENTITY_TYPES)), partitioner.total, "block"
    )
    return (
        vectors,
        replicate_per_trial(
            repartition_by_group(
                pack_rows(pairs, ["block"]), partitioner.total, "block"
            ),
            model.trials,
        ),
        partitioner,
    )


def step_bit(step: int) -> int:
    """Return the bitmask for a step (1 to 16) in the serialized lists."""
    return 1 << step - 1


def vectors_of(blocks: DataFrame, column: str = "members") -> DataFrame:
    """Unpack the blocks' ``members``, or their pre-update state in ``before``, into rows of ``VECTOR_SCHEMA``."""
    return map_packed_batches(
        blocks.select("trial", "step", column),
        _unpack_member_rows,
        parse_schema(VECTOR_SCHEMA),
    )


def by_block(
    rows: DataFrame, block_count: int, func: GroupFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each ``(block, trial)`` group. Rows with a null trial are shared by all trials."""
    return apply_to_groups(rows, block_count, func, schema, "block", "trial")


def checkpoint_blocks(
    blocks: DataFrame, trials: TrialSettings, block_count: int
) -> tuple[DataFrame, dict[int, Moments]]:
    """Checkpoint blocks and sum their moments, using observed metrics if small and a separate aggregation otherwise."""
    cell_count = block_count * sum(settings.factors**2 for settings in trials.values())
    if cell_count <= TaskLimits.of(blocks.sparkSession).summary_cells:
        partials = F.expr(
            "sort_array(collect_list(if(cells is null, null, struct(block, trial, cells))))"
        )
        blocks, metrics = materialize_with_metrics(blocks, partials=partials)
        totals = collect_moments(row[1:] for row in metrics["partials"])
    else:
        blocks = materialize(blocks)
        totals = collect_moments(sum_arrays_by_key(blocks, ["trial"]).collect())
    return blocks, {trial: totals[trial,] for trial in trials}


def _choose_block_count(
    spark: SparkSession, row_count: int, trials: TrialSettings
) -> int:
    """Choose enough blocks for ``row_count`` pairs and vectors to bound the block size and keep the cores busy."""
    width_ratio = max(
        1, max(settings.factors for settings in trials.values()) / BLOCK_FACTORS
    )
    parallelism = min(
        get_total_cores(spark), row_count * width_ratio * len(trials) / MIN_BLOCK_LINKS
    )
    return math.ceil(
        max(row_count * width_ratio / TaskLimits.of(spark).block_links, parallelism, 2)
    )


def _plan_block_layout(model: Model, pair_count: int) -> tuple[int, BlockPartitioner]:
    """Return the block count and partitioner for a full model.

    Each block gets its own partition if one side would not fit in a task's memory, or if the vectors are long enough
    to be shuffled in multiple passes.
    """
    spark = model.pairs.sparkSession
    max_id_count = max(map(model.count, ENTITY_TYPES))
    limits = TaskLimits.of(spark)
    factors = max(settings.factors for settings in model.trials.values())
    block_count = _choose_block_count(spark, pair_count + max_id_count, model.trials)
    if max_id_count * factors > limits.lane_cells or factors >= 2 * BLOCK_FACTORS:
        return block_count, BlockPartitioner(block_count, 1)
    thread_count = min(limits.lane_cores, get_executor_cores(spark))
    partition_count = max(
        2, math.ceil(min(block_count, get_total_cores(spark)) / thread_count)
    )
    # Including the copies made during an update, each vector element uses about as much memory as a pair.
    block_count = max(
        block_count,
        BLOCK_CUTS * (pair_count + max_id_count * factors) / limits.block_links,
    )
    return partition_count * math.ceil(block_count / partition_count), BlockPartitioner(
        partition_count, thread_count
    )


def _find_hot_ids(
    pairs: DataFrame, side: str, longest_list: int
) -> CountedFrame | None:
    """Return the ids whose lists need salting, or ``None``. ``longest_list`` is an upper bound on list length."""
    if longest_list <= TaskLimits.of(pairs.sparkSession).page_links:
        return None
    hot_ids = find_hot_ids(pairs, side)
    return hot_ids if hot_ids.total else None


def _home(column: str, block_count: int) -> str:
    """Return a SQL expression for an id's home block, which stores its vector."""
    return f"int(pmod(xxhash64({column}), {block_count}))"


def _assign_blocks(
    pairs: DataFrame, side: str, hot_ids: CountedFrame | None, block_count: int
) -> DataFrame:
    """Add ``<side>_block``, the block that stores each pair, and ``<side>_home`` (see ``NeighbourLists.homes``)."""
    home_expr = _home(f"{side}_id", block_count)
    if hot_ids is None:
        return pairs.selectExpr(
            "*", f"{home_expr} as {side}_block", f"-1 as {side}_home"
        )
    salt_expr = f"coalesce(pmod(xxhash64({OPPOSITE_SIDE[side]}_id), {side}_pages), 0)"
    return pairs.join(broadcast_if_small(*hot_ids), f"{side}_id", "left").selectExpr(
        *pairs.columns,
        f"int(({home_expr} + {salt_expr}) % {block_count}) as {side}_block",
        f"if({side}_pages is null, -1, {home_expr}) as {side}_home",
    )


def _select_list_rows(pairs: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    link_exprs = (
        f"{side}_id as owner",
        f"{side}_home as home",
        f"{OPPOSITE_SIDE[side]}_id as neighbour",
    )
    return pairs.selectExpr(
        f"{side}_block as block", *link_exprs, "int(fresh) as fresh", *extra_exprs
    )


def _select_hot_rows(hot_ids: CountedFrame, side: str, block_count: int) -> DataFrame:
    return hot_ids.rows.selectExpr(
        f"{_home(f'{side}_id', block_count)} as block", f"{side}_id as hot_id"
    )


def _build_blocks(
    vectors: DataFrame,
    link_dfs: list[DataFrame],
    trials: TrialSettings,
    block_count: int,
    whole: bool,
) -> DataFrame:
    """Build structure rows (null ``trial``) and member rows. ``link_dfs`` hold the list, route and hot id rows."""
    members = vectors.selectExpr(
        "trial", f"{_home('id', block_count)} as block", "id", "vec", "c", "since"
    )
    packed_links = (
        pack_rows(df, ["block"], drop_repeats="read_id" in df.columns)
        for df in link_dfs
    )
    factors = {trial: settings.factors for trial, settings in trials.items()}
    build_fn = partial(
        _build_block, factors, whole, to_arrow_schema(parse_schema(_BUILT_BLOCK_SCHEMA))
    )
    rows = union_by_name(pack_rows(members, ["trial", "block"]), *packed_links)
    return apply_to_groups(rows, block_count, build_fn, _BUILT_BLOCK_SCHEMA, "block")


def _side(
    blocks: DataFrame,
    moments: Mapping[int, Moments],
    block_count: int,
    partitioner: BlockPartitioner,
    hot_ids: CountedFrame | None,
) -> BlockedFactors:
    structure = blocks.where("trial is null").select("block", "step", "lists", "routes")
    hot_id_count = hot_ids.total if hot_ids else 0
    return BlockedFactors(
        blocks.where("trial is not null").drop("lists", "routes"),
        structure,
        moments,
        block_count,
        partitioner,
        hot_id_count,
    )


def _build_block(
    factors: Mapping[int, int], whole: bool, schema: pa.Schema, rows: pa.Table
) -> Iterator[pa.Table]:
    """Yield a block's structure row and one member row per trial, for a full model if ``whole``, else online steps."""
    key_columns = {"block": rows["block"][0].as_py(), "step": 0}
    ids = np.sort(
        unpack_cells(rows["id"].filter(pc.equal(rows["trial"], min(factors))), np.int64)
    )
    build_lists, build_routes = (
        (_build_neighbour_lists, _routes)
        if whole
        else (_build_step_lists, _build_step_routes)
    )
    structure = {
        "lists": serialize_arrays(build_lists(rows)),
        "routes": serialize_arrays(build_routes(rows, ids)),
    }
    yield pa.Table.from_pylist([key_columns | structure], schema)
    for trial in factors:
        trial_rows = rows.select(["id", "vec", "c", "since"]).filter(
            pc.equal(rows["trial"], trial)
        )
        members = _build_members(trial_rows, factors[trial])
        state = {
            "members": serialize_arrays(members),
            "cells": (
                compute_flat_moments(members.vectors, members.c) if whole else None
            ),
        }
        yield pa.Table.from_pylist(
            [key_columns | {"trial": trial, "turn": 0} | state], schema
        )


def _iter_slices(rows: pa.Table, *names: str) -> Iterator[list[np.ndarray]]:
    """Unpack the named columns and yield them in slices of at most ``SLICE_LINKS`` values."""
    for chunks in zip(
        *(
            unpack_chunks(rows[name], np.int64 if name in _ID_COLUMNS else np.int32)
            for name in names
        )
    ):
        for start in range(0, len(chunks[0]), SLICE_LINKS):
            yield [chunk[start : start + SLICE_LINKS] for chunk in chunks]


def _count_ids(rows: pa.Table, name: str) -> int:
    return (
        sum(map(len, unpack_chunks(rows[name], np.int64)))
        if name in rows.column_names
        else 0
    )


def _search_sorted_ids(ids: np.ndarray, sorted_ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in ``sorted_ids``. Lookups run in sorted order for CPU cache locality."""
    order = ids.argsort()
    indices = np.empty(len(ids), np.int64)
    indices[order] = sorted_ids.searchsorted(ids[order])
    if len(ids) and not (
        len(sorted_ids) and (sorted_ids.take(indices, mode="clip") == ids).all()
    ):
        raise ValueError("a pair has an id without a vector")
    return indices


def _build_members(rows: pa.Table, factors: int) -> BlockMembers:
    ids = unpack_cells(rows["id"], np.int64)
    since = unpack_cells(rows["since"], np.int32)
    vectors = unpack_cells(rows["vec"]).reshape(len(ids), factors)
    return BlockMembers(
        ids, vectors, unpack_cells(rows["c"]), since, np.zeros(len(ids), bool)
    ).at(ids.argsort())


def _build_neighbour_lists(rows: pa.Table) -> NeighbourLists:
    iter_columns = partial(_iter_slices, rows)
    max_pairs = _count_ids(rows, "owner")
    owners, neighbour_ids = (
        sorted_distinct((ids for (ids,) in iter_columns(name)), max_pairs)
        for name in ("owner", "neighbour")
    )
    homes = np.empty(len(owners), np.int32)

    def encode_pair_keys() -> Iterator[np.ndarray]:
        for owner, home, neighbour, fresh in iter_columns(
            "owner", "home", "neighbour", "fresh"
        ):
            owner_indices = _search_sorted_ids(owner, owners)
            homes[owner_indices] = home
            yield owner_indices << 32 | _search_sorted_ids(
                neighbour, neighbour_ids
            ) << 1 | (fresh > 0)

    # The lowest bit is the fresh flag, so deduplicating to the last key keeps a pair fresh if any duplicate is.
    keys = sorted_distinct(encode_pair_keys(), max_pairs)
    fresh = (keys.astype(np.uint8) & 1).view(bool)
    stale_indices = np.flatnonzero(fresh[1:] & ~fresh[:-1])
    if len(
        stale_indices := stale_indices[
            keys[stale_indices] + 1 == keys[stale_indices + 1]
        ]
    ):
        keys, fresh = np.delete(keys, stale_indices), np.delete(fresh, stale_indices)
    lengths = np.diff(
        keys.searchsorted(np.arange(len(owners) + 1, dtype=np.int64) << 32)
    )
    keys &= 2**32 - 1
    keys >>= 1
    hot_ids = (
        unpack_cells(rows["hot_id"], np.int64)
        if "hot_id" in rows.column_names
        else np.empty(0, np.int64)
    )
    return NeighbourLists(
        owners, homes, lengths, keys.astype(np.int32), fresh, hot_ids, neighbour_ids
    )


def _build_step_lists(rows: pa.Table) -> tuple[np.ndarray, ...]:
    lists = _build_neighbour_lists(rows)
    keys = (np.arange(len(lists.owners), dtype=np.int64) << 32).repeat(lists.lengths)
    keys |= lists.neighbours
    active_steps, fresh_steps = np.zeros((2, len(keys)), np.uint16)
    for owner, neighbour, fresh, step_masks in _iter_slices(
        rows, "owner", "neighbour", "fresh", "steps"
    ):
        indices = _search_sorted_ids(
            _search_sorted_ids(owner, lists.owners) << 32
            | _search_sorted_ids(neighbour, lists.others),
            keys,
        )
        bits = (step_masks >> 1).astype(np.uint16)
        np.bitwise_or.at(active_steps, indices, bits)
        np.bitwise_or.at(fresh_steps, indices[fresh > 0], bits[fresh > 0])
    return *lists, active_steps, fresh_steps


def _build_step_routes(rows: pa.Table, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    key_chunks = (
        (readers.astype(np.int64) << 32 | _search_sorted_ids(member_ids, ids)) << 8
        | np.frexp(step_masks)[1] - 1
        for member_ids, readers, step_masks in _iter_slices(
            rows, "read_id", "read_by", "read_steps"
        )
    )
    # The lowest byte is the step, so deduplicating to the last key keeps the last step that reads each route.
    keys = sorted_distinct(key_chunks, _count_ids(rows, "read_id"))
    keys = keys[np.diff(keys >> 8, append=-1) != 0]
    return (
        (keys >> 40).astype(np.int32),
        ids[(keys >> 8).astype(np.int32)],
        keys.astype(np.uint8),
    )


def _iter_block_reads(rows: pa.Table) -> Iterator[list[np.ndarray]]:
    """Yield member ids and the partitions that read them, from unsalted list rows and from explicit route rows."""
    for owner, home, reader in _iter_slices(rows, "owner", "home", "reader"):
        yield [owner[home < 0], reader[home < 0]]
    if "read_id" in rows.column_names:
        yield from _iter_slices(rows, "read_id", "read_by")


def _routes(rows: pa.Table, ids: np.ndarray) -> RoutingTable:
    key_chunks = (
        readers.astype(np.int64) << 32 | _search_sorted_ids(member_ids, ids)
        for member_ids, readers in _iter_block_reads(rows)
    )
    routes = sorted_distinct(
        key_chunks, _count_ids(rows, "owner") + _count_ids(rows, "read_id")
    )
    return RoutingTable((routes >> 32).astype(np.int32), routes.astype(np.int32))


def _unpack_member_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for trial, step, serialized in zip(*batch.columns):
            members, key_columns = BlockMembers(
                *deserialize_arrays(serialized.as_py())
            ), {"trial": trial.as_py(), "step": step.as_py()}
            for start in range(0, len(members.ids), SLICE_VECTORS):
                ids, vectors, c, since, _ = members.at(
                    slice(start, start + SLICE_VECTORS)
                )
                columns = {
                    name: np.full(len(ids), value, np.int32)
                    for name, value in key_columns.items()
                }
                yield pa.record_batch(
                    {
                        **columns,
                        "id": ids,
                        "vec": to_vector_column(vectors),
                        "c": c,
                        "since": since,
                    }
                )
