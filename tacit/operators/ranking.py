"""Exact top-k retrieval of each user's unseen items, without a full user-item cross join.

The catalogue is partitioned into *tiles* of bounded size by descending vector norm, and users into *shards*. Each
group scores one shard against one tile and returns only top-k lists. All users are scored against the first tile.
Later tiles are searched in growing rounds (*waves*), and a user is pruned once the largest remaining norm cannot
beat their k-th best score. Seen pairs are partitioned by tile, so even a crawler that has seen every item adds
at most one tile's worth of pairs to a group. All trials are scored in the same groups and share the seen pairs.

An incrementally updated model is ranked in all of its states at once. Each user row then has a ``step``, and item
versions and seen pairs have the step ``since`` which they are valid, so no data is duplicated per state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tacit.frames import (
    CountedFrame,
    broadcast_if_small,
    materialize_with_count,
    create_local_df,
    materialize_with_metrics,
    spill,
    union_by_name,
)
from tacit.functions.arrays import (
    find_indices,
    find_run_boundaries,
    unpack_cells,
    to_vector_column,
)
from tacit.functions.selection import (
    tie_tolerance,
    to_rank_keys,
    score_index_pairs,
    select_top_k_unseen,
)
from tacit.functions.vectors import norm
from tacit.joins import broadcast_or_skew_join
from tacit.operators.groups import apply_to_groups, replicate_rows, pack_rows
from tacit.operators.model import trial_lookup_sql
from tacit.operators.ordering import numbered
from tacit.session import get_total_cores
from tacit.settings import TaskLimits
from tacit.threads import run_concurrently

# A *query* is a user row for which a top-k list is requested.
QUERY_COLUMNS = ["trial", "step", "id", "vec", "k", "floor", "ceiling"]
QUERY_SCHEMA = "trial int, step int, id bigint, vec array<double>, k int, floor double, ceiling double"

# ``best`` is the top-k list in rank order. ``cost`` is the negated ranking key, so lists merge with an ascending sort.
TOP_K_SCHEMA = (
    f"{QUERY_SCHEMA}, best array<struct<cost: double, item_id: bigint, score: double>>"
)

# The minimum ranking key an item needs to enter a top-k list.
SCORE_THRESHOLD_SQL = "greatest(-get(best, k - 1).cost, floor)"

# Ratio of a wave's end tile index to its start tile index.
WAVE_GROWTH_FACTOR = 4

# One in this many slots of the first tile is reserved for the smallest item ids.
SMALL_ID_PLACES = 64

# Below this many scores, the overhead of an extra task outweighs the gain in parallelism.
MIN_GROUP_SCORES = 5_000_000

# Average number of list entries, and of seen items, that a shard may hold per user.
ENTRIES_PER_USER = 100

# Full shards per partition (*lane*). They are scored sequentially against a single copy of a tile.
SHARDS_PER_PARTITION = 4

# Each shard is split this many ways to save memory. Within a lane, smaller shards need no extra tile copies.
SHARD_CUTS = 4

# Maximum tiles per group in later waves, which reduces replication when there are many queries.
TILES_PER_SPAN = 4

# List entries that a task computes per output batch.
SLICE_ENTRIES = 100_000


@dataclass(frozen=True)
class ItemCatalogue:
    """The candidate items, partitioned into tiles.

    Attributes:
        items: ``(trial, id, vec, since, tile, wave)``; an item has the same tile in all trials and versions.
        tiles: The number of tiles.
        tile_items: The number of items in a full tile.
        extremes: The maximum vector norm (``longest``) and minimum id (``first``) per ``trial`` and ``wave`` above 0.
    """

    items: DataFrame
    tiles: int
    tile_items: int
    extremes: list[Row]

    def waves(self) -> list[range]:
        """Return the tile range of each wave. The first wave is just the first tile; later ones grow geometrically."""
        ends = [1]
        while ends[-1] < self.tiles:
            ends.append(min(ends[-1] * WAVE_GROWTH_FACTOR, self.tiles))
        return list(map(range, [0, *ends], ends))

    def with_changes(self, changed_items: CountedFrame) -> ItemCatalogue:
        """Return the catalogue with ``changed_items`` upserted. They go into the first tile, so they should be few."""
        unchanged_items = self.items.join(
            broadcast_if_small(changed_items.rows.select("id"), changed_items.total),
            "id",
            "left_anti",
        )
        items = unchanged_items.unionByName(
            changed_items.rows.selectExpr(
                "trial", "id", "vec", "0 as since", "0 as tile", "0 as wave"
            )
        )
        return replace(
            self,
            items=items,
            tiles=max(1, self.tiles),
            tile_items=self.tile_items + changed_items.total,
        )


def compute_top_k_lists(
    users: DataFrame,
    items: DataFrame | ItemCatalogue,
    seen: DataFrame,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top ``k`` items not in ``seen``, by descending score, breaking ties by smaller item id.

    Args:
        users: ``(trial, id, vec, k)`` with ``k >= 1``, and optionally a ``step``. Two more optional columns enable
            pruning: items that score below ``floor`` may be omitted, and a user with ``k`` items above ``ceiling``
            gets no list.
        items: ``(trial, id, vec)``, or an already tiled catalogue. With a ``since`` column, an item may have
            several versions, and each query uses the latest version as of its step.
        seen: ``(user_id, item_id)``; duplicates, nulls and unknown ids are allowed. With a ``since`` column,
            a row applies from that step onwards.
        decimals: Rank by scores rounded to this many decimals.

    Returns:
        The users with their top-k list in ``best``. Users without any candidates are omitted.
    """
    seen = _with_defaults(seen, since=0).selectExpr(
        "bigint(user_id) as id", "bigint(item_id) as item_id", "since"
    )
    several_trials = F.min("trial") < F.max("trial")
    (users, metrics), catalogue, seen = run_concurrently(
        lambda: materialize_with_metrics(
            to_query_vectors(users),
            users=F.count("*"),
            entries=F.sum("k"),
            several=several_trials,
        ),
        lambda: items if isinstance(items, ItemCatalogue) else tile_catalogue(items),
        lambda: CountedFrame(seen, seen.count()),
    )
    if not metrics["users"] or not catalogue.tiles:
        return create_local_df(users.sparkSession, [], TOP_K_SCHEMA)

    search = partial(_search_tiles, catalogue, decimals, metrics["several"])
    lists, seen = search(
        CountedFrame(users, metrics["users"]), metrics["entries"], seen, 0
    )
    for wave in range(1, len(catalogue.waves())):
        # The bound covers all remaining tiles, so a pruned user stays pruned and their seen pairs can be dropped.
        can_improve = _can_improve_top_k(catalogue, wave, decimals)
        lists, metrics = materialize_with_metrics(
            lists.withColumn("hopeful", can_improve),
            users=F.count_if("hopeful"),
            entries=F.expr("sum(if(hopeful, k, 0))"),
        )
        if not metrics["users"]:
            break
        active_lists = (
            lists.filter("hopeful")
            .withColumn("floor", F.expr(SCORE_THRESHOLD_SQL))
            .drop("hopeful")
        )
        wave_lists, seen = search(
            CountedFrame(active_lists, metrics["users"]), metrics["entries"], seen, wave
        )
        lists = union_by_name(
            lists.filter("not hopeful"),
            merge_top_k_lists(union_by_name(active_lists, wave_lists.drop("vec"))),
        )
    return lists.drop("hopeful").filter("size(best) > 0")


def explode_top_k_lists(lists: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode top-k lists into ``(user_id, rank, item_id, score)`` rows, ranked from 1, plus ``extra_columns``."""
    entries = lists.selectExpr("id as user_id", "posexplode(best)", *extra_columns)
    return entries.selectExpr(
        "user_id", "pos + 1 as rank", "col.item_id", "col.score", *extra_columns
    )


def recommend(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)`` for each user's top ``k`` unseen items in a single trial."""
    return explode_top_k_lists(
        compute_top_k_lists(users.withColumn("k", F.lit(k)), items, seen, decimals)
    )


def tile_catalogue(items: DataFrame) -> ItemCatalogue:
    """Partition the items into tiles by descending vector norm. The sort is skipped if they fit in about one tile.

    The first tile also holds the smallest ids, which win the tie-break for users whose scores are all equal.
    """
    tile_items = TaskLimits.of(items.sparkSession).tile_items
    items = _with_defaults(items, since=0).select("trial", "id", "vec", "since")
    items, metrics = materialize_with_metrics(items, ids=F.approx_count_distinct("id"))
    if metrics["ids"] <= tile_items:
        return ItemCatalogue(
            items.selectExpr("*", "0 as tile", "0 as wave"),
            min(metrics["ids"], 1),
            metrics["ids"],
            [],
        )
    norms = items.groupBy("id").agg(F.max(norm("vec")).alias("norm"))
    smallest_ids = (
        norms.select("id").orderBy("id").limit(tile_items // SMALL_ID_PLACES + 1)
    )
    is_large_id = F.col("id") > smallest_ids.agg(F.max("id")).first()[0]
    item_order, item_count = numbered(
        norms, [is_large_id, F.desc("norm"), "id"], "place", start=0
    )
    catalogue = ItemCatalogue(items, math.ceil(item_count / tile_items), tile_items, [])
    wave_sql = " + ".join(f"int(tile >= {tiles.stop})" for tiles in catalogue.waves())
    item_order = item_order.selectExpr(
        "id", f"int(place div {tile_items}) as tile"
    ).selectExpr("*", f"{wave_sql} as wave")
    tiled_items = spill(items.join(item_order, "id"), partition_by="wave")
    wave_stats = tiled_items.filter("wave > 0").groupBy("trial", "wave")
    wave_stats = wave_stats.agg(
        F.max(norm("vec")).alias("longest"), F.min("id").alias("first")
    )
    return replace(catalogue, items=tiled_items, extremes=wave_stats.collect())


def to_query_vectors(users: DataFrame) -> DataFrame:
    """Select the ``QUERY_COLUMNS`` from ``users``. A missing ``floor`` or ``ceiling`` defaults to unbounded."""
    return _with_defaults(users, step=0, floor=-math.inf, ceiling=math.inf).select(
        *QUERY_COLUMNS
    )


def _with_defaults(rows: DataFrame, **defaults: float) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in rows.columns
        }
    )


def _can_improve_top_k(
    catalogue: ItemCatalogue, wave: int, decimals: int | None
) -> Column:
    """Return whether an item in this or a later wave could enter a list, given their maximum norm and minimum id."""
    remaining_stats = sorted(
        (row for row in catalogue.extremes if row.wave >= wave),
        key=lambda row: row.longest,
    )
    upper_bound = (
        norm("vec")
        * F.expr(
            trial_lookup_sql({row.trial: f"{row.longest}D" for row in remaining_stats})
        )
        * (1 + 1e-12)
    )
    min_item_id = min(row.first for row in remaining_stats)
    wins_ties = F.expr(
        f"size(best) = k and get(best, k - 1).cost <= 0 and get(best, k - 1).item_id < {min_item_id}"
    )
    is_final = (upper_bound <= tie_tolerance(decimals) / 4) & wins_ties
    return F.coalesce(
        (upper_bound + tie_tolerance(decimals) >= F.expr(SCORE_THRESHOLD_SQL))
        & ~is_final,
        F.lit(False),
    )


def _search_tiles(
    catalogue: ItemCatalogue,
    decimals: int | None,
    several_trials: bool,
    seekers: CountedFrame,
    entries: int,
    seen: CountedFrame,
    wave: int,
) -> tuple[DataFrame, CountedFrame]:
    """Return a top-k list per query and tile, and the ``seen`` rows that may apply to those queries.

    ``seekers`` holds the queries, and ``entries`` is the total number of list entries they request.
    """
    spark = seekers.rows.sparkSession
    tiles = catalogue.waves()[wave]
    shard_users = TaskLimits.of(spark).shard_users
    # Memory load is measured in users. If seen pairs would determine the shard count, drop other users' pairs first.
    load = max(
        seekers.total,
        min(entries, seekers.total * catalogue.tile_items) / ENTRIES_PER_USER,
    )
    if load > shard_users and several_trials:
        # A task holds one trial at a time, and every shard gets the candidates of all trials.
        trial_loads = seekers.rows.groupBy("trial").agg(
            F.count("*"), F.sum(F.least("k", F.lit(catalogue.tile_items)))
        )
        load = max(
            max(num_users, num_entries / ENTRIES_PER_USER)
            for _, num_users, num_entries in trial_loads.collect()
        )
    if seen.total / ENTRIES_PER_USER > max(load, shard_users):
        seen = materialize_with_count(
            seen.rows.join(
                broadcast_if_small(seekers.rows.select("id"), seekers.total),
                "id",
                "left_semi",
            )
        )
    min_shards = max(load, seen.total / ENTRIES_PER_USER) / shard_users
    parallelism = max(
        2,
        min(
            get_total_cores(spark),
            seekers.total * len(tiles) * catalogue.tile_items / MIN_GROUP_SCORES,
        ),
    )
    span = max(
        1, min(TILES_PER_SPAN, len(tiles), seekers.total // (2 * catalogue.tile_items))
    )
    num_spans = len(tiles[::span])
    # Subgroups share some rows: trials share the seen pairs, and the shards of a single trial share the candidates.
    lanes_for_seen = (
        min(
            min_shards,
            SHARDS_PER_PARTITION * seen.total / ENTRIES_PER_USER / shard_users,
        )
        if several_trials
        else 0
    )
    num_lanes = math.ceil(
        max(
            min_shards / (SHARDS_PER_PARTITION * span),
            lanes_for_seen,
            parallelism / num_spans,
        )
    )
    num_shards = num_lanes * math.ceil(min_shards * SHARD_CUTS / num_lanes)
    subgroup_key = "trial" if several_trials else "shard"

    rows = _build_search_groups(
        seekers.rows, seen.rows, catalogue, wave, span, num_shards, num_lanes
    )
    score_fn = partial(_score_shards, decimals)
    group_key = f"int((tile - {tiles[0]}) div {span}) * {num_lanes} + lane"
    return (
        apply_to_groups(
            rows, num_spans * num_lanes, score_fn, TOP_K_SCHEMA, group_key, subgroup_key
        ),
        seen,
    )


def _score_shards(decimals: int | None, rows: pa.Table) -> Iterator[pa.Table]:
    """Score each shard that has queries in ``rows`` against the shared candidates, whose ``shard`` is null."""
    shards = rows["shard"].filter(rows["id"].is_valid()).unique()
    for shard in shards:
        shard_rows = (
            rows.filter(pc.equal(rows["shard"], shard).fill_null(True))
            if len(shards) > 1
            else rows
        )
        yield from score_group(decimals, shard_rows)


def _build_search_groups(
    seekers: DataFrame,
    seen: DataFrame,
    catalogue: ItemCatalogue,
    wave: int,
    span: int,
    shards: int,
    num_lanes: int,
) -> DataFrame:
    """Pack the queries, candidates and seen pairs, and replicate them to each ``(tile, lane)`` that needs them.

    Every ``span`` consecutive tiles are grouped under the index of the first.
    """
    shard_sql = f"int(pmod(xxhash64(id), {shards})) as shard"
    lane_sql = f"shard % {num_lanes} as lane"
    items = catalogue.items.filter(f"wave = {wave}")
    tiles = catalogue.waves()[wave]
    items = items.withColumn("tile", F.expr(f"tile - (tile - {tiles[0]}) % {span}"))
    if catalogue.tiles == 1:
        tiled_seen = seen.dropna().withColumn("tile", F.lit(0))
    else:
        tile_lookup = items.selectExpr("id as item_id", "tile").distinct()
        tiled_seen = broadcast_or_skew_join(
            seen.dropna(),
            tile_lookup,
            len(tiles) * catalogue.tile_items,
            "item_id",
            "id",
        )

    packed_queries = pack_rows(
        seekers.selectExpr(shard_sql, *QUERY_COLUMNS), ["trial", "shard"]
    )
    candidates = items.selectExpr(
        "trial", "tile", "id as item_id", "vec as item_vec", "since as item_since"
    )
    seen_pairs = tiled_seen.selectExpr(
        "tile",
        shard_sql,
        "id as seen_user",
        "item_id as seen_item",
        "since as seen_since",
    )
    return union_by_name(
        packed_queries.selectExpr(
            "*", lane_sql, f"explode(sequence({tiles[0]}, {tiles[-1]}, {span})) as tile"
        ),
        replicate_rows(
            pack_rows(candidates, ["trial", "tile"]),
            "lane",
            num_lanes,
            ["trial", "tile"],
        ),
        pack_rows(seen_pairs, ["tile", "shard"], drop_repeats=True).selectExpr(
            "*", lane_sql
        ),
    )


def merge_top_k_lists(lists: DataFrame) -> DataFrame:
    """Merge per-tile lists into one list per user, dropping users whose score threshold exceeds their ``ceiling``."""
    by_user = lists.groupBy("trial", "step", "id", "k", "floor", "ceiling")
    vector = F.first("vec", ignorenulls=True).alias("vec")
    merged = by_user.agg(vector, F.flatten(F.collect_list("best")).alias("entries"))
    return merged.selectExpr(
        *QUERY_COLUMNS, "slice(sort_array(entries), 1, k) as best"
    ).filter(f"{SCORE_THRESHOLD_SQL} <= ceiling")


def score_group(decimals: int | None, rows: pa.Table) -> Iterator[pa.Table]:
    """Yield a group's queries in batches, each query with its top candidates in ``best``. Runs on an executor.

    ``rows`` holds the packed query columns, ``(item_id, item_vec)`` and ``(seen_user, seen_item)``. The latter
    two may also have ``item_since`` and ``seen_since``, respectively.
    """
    user_ids = unpack_cells(rows["id"], np.int64)
    steps = unpack_cells(rows["step"], np.int32)
    k = unpack_cells(rows["k"], np.int32)
    floor = unpack_cells(rows["floor"])
    ceiling = unpack_cells(rows["ceiling"])
    item_ids, seen_users, seen_items = (
        unpack_cells(rows[name], np.int64)
        for name in ("item_id", "seen_user", "seen_item")
    )
    user_vecs, item_vecs = unpack_cells(rows["vec"]), unpack_cells(rows["item_vec"])
    num_factors = (user_vecs.size + item_vecs.size) // max(
        1, len(user_ids) + len(item_ids)
    )
    user_vecs, item_vecs = user_vecs.reshape(
        len(user_ids), num_factors
    ), item_vecs.reshape(len(item_ids), num_factors)
    item_since, seen_since = (
        (
            unpack_cells(rows[name], np.int32)
            if name in rows.column_names
            else np.zeros(len(ids), np.int32)
        )
        for name, ids in (("item_since", item_ids), ("seen_since", seen_users))
    )

    def build_top_k_table(
        batch_idx: np.ndarray, query_idx: np.ndarray, item_idx: np.ndarray
    ) -> pa.Table:
        scores = score_index_pairs(
            user_vecs, item_vecs, (batch_idx[query_idx], item_idx)
        )
        rank_keys = to_rank_keys(scores, decimals)
        entries = pa.StructArray.from_arrays(
            [-rank_keys, item_ids[item_idx], scores], ["cost", "item_id", "score"]
        )
        offsets = query_idx.searchsorted(np.arange(len(batch_idx) + 1)).astype(np.int32)
        trial = np.full(len(batch_idx), rows["trial"].drop_null()[0].as_py())
        columns = (
            trial,
            steps[batch_idx],
            user_ids[batch_idx],
            to_vector_column(user_vecs[batch_idx]),
            k[batch_idx],
            floor[batch_idx],
            ceiling[batch_idx],
        )
        lists = pa.table(
            [*columns, pa.ListArray.from_arrays(offsets, entries)],
            names=[*QUERY_COLUMNS, "best"],
        )

        # The first tile emits every query with fewer than k items above its ceiling; later tiles only non-empty lists.
        if rows["tile"][0].as_py() == 0:
            return lists.filter(
                np.bincount(
                    query_idx[rank_keys > ceiling[batch_idx[query_idx]]],
                    minlength=len(batch_idx),
                )
                < k[batch_idx]
            )
        return lists.filter(np.diff(offsets) > 0)

    item_order = np.lexsort((item_since, item_ids))
    for step in np.unique(steps):
        step_queries = np.flatnonzero(steps == step)
        visible_versions = item_order[item_since[item_order] <= step]
        step_queries = step_queries[k[step_queries].argsort(kind="stable")]
        latest_versions = visible_versions[
            find_run_boundaries(item_ids[visible_versions])[1:] - 1
        ]
        seen = np.stack(
            [
                find_indices(seen_users, user_ids[step_queries]),
                find_indices(seen_items, item_ids[latest_versions]),
            ]
        )
        seen = seen[:, (seen >= 0).all(axis=0) & (seen_since <= step)]
        seen = seen[:, seen[0].argsort()]
        candidates = item_vecs[latest_versions]
        cumulative_entries = np.minimum(k[step_queries], len(latest_versions)).cumsum(
            dtype=np.int64
        )
        for start, stop in pairwise(
            find_run_boundaries(cumulative_entries // SLICE_ENTRIES)
        ):
            batch_idx, (seen_user_idx, seen_item_idx) = (
                step_queries[start:stop],
                seen[:, slice(*seen[0].searchsorted([start, stop]))],
            )
            selection_args = floor[batch_idx], ceiling[batch_idx], decimals
            query_idx, candidate_idx = select_top_k_unseen(
                user_vecs[batch_idx],
                candidates,
                k[batch_idx],
                (seen_user_idx - start, seen_item_idx),
                *selection_args,
            )
            yield build_top_k_table(
                batch_idx, query_idx, latest_versions[candidate_idx]
            )
