"""Scalability tests: block sizes, skew, task retries, broadcast limits, shuffle volume and scan pruning."""

import re
import time
import tracemalloc
from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles, TaskContext

from tacit import BASELINE
from tacit.frames import broadcast_if_small
from tacit.functions.arrays import deserialize_arrays, unpack_cells
from tacit.operators import ranking, sweep
from tacit.operators.blocks import (
    NeighbourLists,
    _choose_block_count,
    _build_block,
    by_block,
    partition_model,
)
from tacit.operators.evaluation import score_test_pairs
from tacit.operators.groups import replicate_rows, pack_rows
from tacit.operators.interactions import OPPOSITE_SIDE
from tacit.operators.model import Model, init_model
from tacit.operators.neighbours import build_adjacency_pages
from tacit.operators.online import IGNORED, learn, replay_events
from tacit.operators.ranking import compute_top_k_lists
from tacit.operators.training import iterate, compute_loss_terms
from tacit.plans import ingest, matrix, reports
from tacit.plans.inputs import read_stored_model
from tacit.session import get_total_cores, get_scratch_root
from tacit.sources.models import save_indexed_model
from tacit.sources.versions import VersionedFolder
from tests.brute_force import DenseModel
from tests.traffic import traffic


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("side", ["user", "item"])
def test_hot_key_does_not_exceed_block_or_page_size(spark, configure, side):
    configure({"spark.tacit.page_links": 200, "spark.tacit.block_links": 2_000})
    pairs_df = spark.range(12_000).selectExpr(
        f"if(id % 3 = 0, -1, id % 900) as {side}_id", f"id as {OPPOSITE_SIDE[side]}_id"
    )
    blocks = partition_model(init_model(pairs_df, {0: replace(BASELINE, factors=2)}))[
        side
    ].structure.collect()
    sizes = [
        NeighbourLists(*deserialize_arrays(block.lists)).lengths.sum()
        for block in blocks
    ]
    assert sum(sizes) == 12_000 and max(sizes) < 2_000
    sizes = [
        len(page.neighbours) for page in build_adjacency_pages(pairs_df, side).collect()
    ]
    assert sum(sizes) == 12_000 and max(sizes) < 300


@pytest.mark.parametrize("side", ["user", "item"])
def test_skewed_vector_join_is_spread_across_partitions(spark, configure, side):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    configure({"spark.tacit.broadcast_rows": 1})
    pairs_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, 7, id) as {side}_id", f"id as {OPPOSITE_SIDE[side]}_id"
    )
    vectors_df = spark.range(24_000).selectExpr(
        "0 as trial", "id", "array(1D, 2D) as vec", "1D as c", "1 as k"
    )
    model = Model(
        vectors_df,
        vectors_df,
        pairs_df,
        {0: replace(BASELINE, factors=2)},
        24_000,
        24_000,
    )
    for joined_df in (
        model.known(pairs_df),
        score_test_pairs(
            pairs_df.selectExpr("*", "0 as trial"), vectors_df, vectors_df
        ),
    ):
        partition_sizes = Counter(
            joined_df.selectExpr("spark_partition_id()").collect()
        )
        assert (
            partition_sizes.total() == 24_000
            and max(partition_sizes.values()) < 24_000 / 4
        )


def test_retried_task_is_not_double_counted(
    spark, awkward_dir, tiny_sizing, configure, monkeypatch
):
    configure({"spark.tacit.block_links": 25})

    def flaky_by_block(rows, block_count, function, schema):
        def update(table):
            if (
                table["block"][0].as_py() == block_count - 1
                and TaskContext.get().attemptNumber() == 0
            ):
                raise RuntimeError("stopped by the test")
            return function(table)

        return by_block(rows, block_count, update, schema)

    monkeypatch.setattr(sweep, "by_block", flaky_by_block)
    states = iterate(
        read_stored_model(spark, awkward_dir, replace(BASELINE, max_iter=1))
    )
    assert [state.loss[0] for state in states] == pytest.approx(
        DenseModel.stored(awkward_dir, BASELINE).train(1)
    )


def test_trials_share_adjacency_lists_and_iterations_write_only_vectors(spark):
    pairs_df = spark.range(20_000).selectExpr(
        "id % 200 as user_id", "id div 200 as item_id"
    )
    trials = {n: replace(BASELINE, factors=2, max_iter=1, w0=n + 1.0) for n in range(5)}
    users = next(iterate(init_model(pairs_df, trials))).sides["user"]
    assert (
        sum(
            NeighbourLists(*deserialize_arrays(block.lists)).lengths.sum()
            for block in users.structure.collect()
        )
        == 20_000
    )
    bytes_written = sum(
        len(value)
        for block in users.blocks.collect()
        for value in block
        if isinstance(value, bytes)
    )
    assert bytes_written < 5 * 200 * 60


def test_long_tail_batch_cost_is_independent_of_history_size(spark, tmp_path):
    def list_scratch_files():
        return set(Path(urlparse(get_scratch_root(spark)).path).glob("*/part-*"))

    def measure_batch_cost(id_count):
        vectors_df = spark.range(id_count).selectExpr(
            "0 as trial", "id", "array(sin(id), cos(id)) as vec", "1D as c"
        )
        pairs_df = spark.range(5 * id_count).selectExpr(
            "id div 5 as user_id", f"id % {id_count} as item_id", "false as fresh"
        )
        model = Model(
            vectors_df,
            vectors_df,
            pairs_df,
            {0: replace(BASELINE, factors=2)},
            id_count,
            id_count,
        )
        events_df = spark.range(9).selectExpr(
            "id as arrival", "id as user_id", "id as item_id"
        )
        files_before = list_scratch_files()
        with traffic(spark, tmp_path) as io_stats:
            update = learn(model, events_df)
        assert update.moved["user"].count() == 9
        return io_stats["shuffled_bytes"], sum(
            path.stat().st_size for path in list_scratch_files() - files_before
        )

    small_cost = measure_batch_cost(5_000)
    large_cost = measure_batch_cost(50_000)
    assert large_cost[0] < 1.2 * small_cost[0] and large_cost[1] < 50_000


def test_text_log_audit_does_not_shuffle_lines(spark, tmp_path):
    (tmp_path / "log.txt").write_text("1 2 3 4\nx\n" * 5_000)
    with traffic(spark, tmp_path) as io_stats:
        audit_rows = ingest.run_log_line_audit(
            spark, str(tmp_path / "log.txt")
        ).collect()
    assert sorted(row[:3] for row in audit_rows) == [
        ("bad_user", 5_000, 2),
        ("ok", 5_000, 1),
    ]
    assert io_stats["scanned"] >= 10_000 and io_stats["shuffled"] < 10


def test_replicated_rows_are_spread_across_partitions(spark):
    replicated_df = replicate_rows(spark.range(2, numPartitions=1), "copy", 150, ["id"])
    rows = replicated_df.selectExpr("*", "spark_partition_id() as task").collect()
    assert sorted(row[:2] for row in rows) == [
        (key, replica) for key in range(2) for replica in range(150)
    ]
    assert len({row.task for row in rows}) > 2


def test_table_is_broadcast_only_within_row_limit(spark, configure, capsys):
    configure(
        {"spark.tacit.broadcast_rows": 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    small_df, large_df = (
        spark.range(99).join(
            broadcast_if_small(spark.range(row_count), row_count), "id"
        )
        for row_count in (10, 11)
    )
    assert "Broadcast" in get_physical_plan(
        small_df, capsys
    ) and "Broadcast" not in get_physical_plan(large_df, capsys)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    assert "struct<user_id:bigint,item_id:bigint>" in get_physical_plan(
        matrix.interaction_stats(spark, sample_dir), capsys
    )
    assert "EqualTo(sweep,grid)" in get_physical_plan(
        reports.trial_leaderboard(spark, sample_dir), capsys
    )


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    assert "TakeOrderedAndProject" in get_physical_plan(
        ingest.earliest_events(spark, sample_dir), capsys
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.trial_leaderboard(spark, sample_dir), capsys
    )


def test_half_sweeps_clean_up_shuffle_files(spark):
    def list_shuffle_files():
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )

    pairs_df = spark.range(2_000).selectExpr(
        "id % 50 as user_id", "id div 50 as item_id"
    )
    model = init_model(pairs_df, {0: replace(BASELINE, factors=2)})
    users, items = partition_model(model).values()
    in_use_df = pairs_df.repartition(2)
    in_use_df.collect()
    files_before = list_shuffle_files()
    for _ in range(3):
        users = sweep.run_half_sweep(users, items, model.trials)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert files_before and not list_shuffle_files() - files_before
    assert users.blocks.count() == users.block_count


def create_scattered_pairs_df(spark, count):
    """Create pairs hashed over 300 users and 300 items, so that nearly every block reads every vector."""
    id_exprs = (
        "pmod(xxhash64(id), 300) as user_id",
        "pmod(xxhash64(id, 1), 300) as item_id",
    )
    return spark.range(count).selectExpr(*id_exprs).distinct()


def test_training_trials_together_adds_no_shuffle_overhead(spark, configure, tmp_path):
    configure({"spark.tacit.block_links": 2_000})

    def measure_shuffle_bytes(trial_count):
        trials = {n: replace(BASELINE, factors=16, seed=n) for n in range(trial_count)}
        users, items = partition_model(
            init_model(create_scattered_pairs_df(spark, 6_000), trials)
        ).values()
        with traffic(spark, tmp_path) as io_stats:
            sweep.run_half_sweep(users, items, trials)
        return io_stats["shuffled_bytes"]

    assert measure_shuffle_bytes(8) <= 8 * measure_shuffle_bytes(1)


def test_replay_shuffles_each_pair_once_across_batches(spark, configure, tmp_path):
    configure({"spark.tacit.block_links": 20_000})
    model = init_model(
        create_scattered_pairs_df(spark, 40_000), {0: replace(BASELINE, factors=2)}
    )

    def measure_first_batch_shuffle_bytes(batch_count):
        id_exprs = "id % 300 as user_id", "id % 300 as item_id"
        events_df = spark.range(batch_count * 300).selectExpr(
            "id div 300 as batch", "id as arrival", *id_exprs
        )
        with traffic(spark, tmp_path) as io_stats:
            next(replay_events(model, events_df, IGNORED))
        return io_stats["shuffled_bytes"]

    assert measure_first_batch_shuffle_bytes(
        8
    ) < 1.5 * measure_first_batch_shuffle_bytes(1)


def test_low_rank_model_uses_one_block_per_core_for_millions_of_pairs(spark):
    block_count = max(2, get_total_cores(spark))
    assert (
        _choose_block_count(spark, 2_500_000 * block_count, {0: BASELINE})
        == block_count
    )
    assert (
        _choose_block_count(
            spark, 2_500_000 * block_count, {0: replace(BASELINE, factors=128)}
        )
        > 6 * block_count
    )


def test_pack_rows_sends_integers_as_one_arrow_column_and_preserves_widths(
    spark, capsys
):
    df = spark.range(5, numPartitions=1).selectExpr(
        "0 as block", f"{2**63 - 1} - id as wide", "int(-id) as narrow"
    )
    packed_df = pack_rows(df, ["block"])
    assert re.search(r"MapInArrow\nInput \[1\]", get_physical_plan(packed_df, capsys))
    table = packed_df.toArrow()
    assert unpack_cells(table["wide"], np.int64).tolist() == [
        2**63 - 1 - n for n in range(5)
    ]
    assert unpack_cells(table["narrow"], np.int32).tolist() == [0, -1, -2, -3, -4]


def test_high_rank_vectors_are_shuffled_in_multiple_passes(spark, configure, tmp_path):
    model = init_model(
        create_scattered_pairs_df(spark, 6_000),
        {0: replace(BASELINE, factors=64, init_stdev=0.1)},
    )
    single_pass = sweep.run_half_sweep(
        *partition_model(model).values(), model.trials
    ).moments[0]
    configure({"spark.tacit.block_links": 6_000 // get_total_cores(spark)})
    users, items = partition_model(model).values()
    with traffic(spark, tmp_path) as io_stats:
        multi_pass = sweep.run_half_sweep(users, items, model.trials).moments[0]
    assert io_stats["largest_shuffle"] < io_stats["shuffled_bytes"] / 3
    assert multi_pass.vectors == 300 and multi_pass.pair_loss == pytest.approx(
        single_pass.pair_loss
    )
    np.testing.assert_allclose(multi_pass.gram, single_pass.gram, atol=1e-9)


def test_solving_hot_key_does_not_reshuffle_other_vectors(spark, configure, tmp_path):
    pairs_df = spark.range(20_000).selectExpr(
        "if(id < 100, -1, id) as user_id", "id % 100 as item_id"
    )
    model = init_model(pairs_df, {0: BASELINE})

    def measure_shuffle_bytes(page_links):
        configure({"spark.tacit.page_links": page_links})
        users, items = partition_model(model).values()
        with traffic(spark, tmp_path) as io_stats:
            assert (
                sweep.run_half_sweep(users, items, model.trials).moments[0].vectors
                == model.user_count
            )
        return io_stats["shuffled_bytes"]

    assert measure_shuffle_bytes(50) < 1.1 * measure_shuffle_bytes(1_000)


def test_ranking_trials_together_adds_no_shuffle_overhead(spark, configure, tmp_path):
    configure({"spark.tacit.shard_users": 100})
    seen_df = spark.range(600).selectExpr("id as user_id", "id as item_id")

    def measure_shuffle_bytes(trial_count):
        ids_df = spark.range(600, numPartitions=2).selectExpr(
            f"explode(sequence(0, {trial_count - 1})) as trial", "id"
        )
        vectors_df = ids_df.selectExpr(
            "*",
            "transform(sequence(1, 12), f -> sin(hash(trial, id, f))) as vec",
            "1 as k",
        )
        with traffic(spark, tmp_path) as io_stats:
            assert (
                compute_top_k_lists(vectors_df, vectors_df, seen_df).count()
                == 600 * trial_count
            )
        return io_stats["shuffled_bytes"]

    assert measure_shuffle_bytes(6) < 1.1 * 6 * measure_shuffle_bytes(1)


def measure_peak_memory(action):
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def create_packed_row_table(key_values, **columns):
    return pa.Table.from_pylist(
        [key_values | {name: values.tobytes() for name, values in columns.items()}]
    )


def test_block_reads_shuffled_vectors_without_copying():
    ids = np.arange(90_000)
    vectors = np.random.default_rng(0).normal(size=(90_000, 32))
    chunks = (
        create_packed_row_table(
            {},
            other_ids=ids[n::3],
            other_vectors=vectors[n::3],
            other_c=np.ones(30_000),
        )
        for n in range(3)
    )
    table = pa.concat_tables(chunks)
    objective = sweep._Objective(np.eye(32), 0.1, 4.0, BASELINE.solver, 0)
    neighbour_lists = NeighbourLists(*[None] * len(NeighbourLists._fields))._replace(
        lengths=np.full(9_000, 10), neighbours=ids, fresh=ids < 0
    )
    batches = sweep._gather_padded_batches(
        table, neighbour_lists, np.ones(9_000, bool), objective, as_system=True
    )
    sums, peak_bytes = measure_peak_memory(
        lambda: [
            (gathered[..., 0] * weights).sum(axis=1)
            for _, gathered, weights, _ in batches
        ]
    )
    assert peak_bytes < vectors.nbytes / 2
    np.testing.assert_allclose(
        np.concatenate(sums), vectors[:, 0].reshape(-1, 10).sum(axis=1), atol=1e-12
    )


def test_build_block_peak_memory_is_below_input_size():
    pair_indices = np.arange(2_000_000)
    zeros = np.zeros(2_000_000, np.int32)
    ids = np.arange(2_000)
    links = create_packed_row_table(
        {},
        owner=pair_indices % 2_000,
        neighbour=pair_indices // 2_000,
        home=zeros - 1,
        fresh=zeros,
        reader=zeros,
    )
    members = create_packed_row_table(
        {"trial": 0, "block": 0}, id=ids, vec=ids / 2, c=ids / 2, since=zeros[:2_000]
    )
    table = pa.concat_tables([members, links], promote_options="permissive")
    block, peak_bytes = measure_peak_memory(
        lambda: next(
            _build_block({0: 1}, True, pa.schema({"lists": pa.binary()}), table)
        )
    )
    neighbour_lists = NeighbourLists(*deserialize_arrays(block["lists"][0].as_py()))
    assert peak_bytes < 0.7 * links.nbytes
    assert (neighbour_lists.lengths == 1_000).all() and (
        neighbour_lists.neighbours == pair_indices % 1_000
    ).all()


def test_later_batches_shuffle_only_updated_vectors(spark, tmp_path):
    pairs_df = spark.range(20_000).selectExpr("id as user_id", "id % 2 as item_id")
    model = init_model(pairs_df, {0: BASELINE, 3: replace(BASELINE, w0=2.0)})
    events_df = spark.range(3).selectExpr(
        "id as batch", "id as arrival", "id as user_id", "0L as item_id"
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    steps = replay_events(model, events_df, IGNORED)
    next(steps)
    with traffic(spark, tmp_path) as io_stats:
        assert [step.batch for step in steps] == [1, 2]
    assert io_stats["shuffled_bytes"] < 10_000 * BASELINE.factors * 8 / 10
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_later_iterations_do_not_shuffle_pairs(spark, tmp_path):
    def measure_shuffle_bytes(pair_count):
        states = iterate(
            init_model(
                create_scattered_pairs_df(spark, pair_count),
                {0: replace(BASELINE, factors=2)},
            )
        )
        next(states)
        with traffic(spark, tmp_path) as io_stats:
            next(states)
        return io_stats["shuffled_bytes"]

    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert measure_shuffle_bytes(60_000) < 1.1 * measure_shuffle_bytes(6_000)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_loss_does_not_shuffle_one_vector_per_pair(spark, configure, tmp_path):
    configure(
        {"spark.tacit.broadcast_rows": 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    pairs_df = (
        spark.range(40_000)
        .selectExpr("id div 8 as user_id", "pmod(xxhash64(id), 300) as item_id")
        .distinct()
    )
    model = init_model(pairs_df, {0: BASELINE})
    with traffic(spark, tmp_path) as io_stats:
        terms = compute_loss_terms(model)[0]
    assert terms.pairs == pairs_df.count() and terms.observed_loss == pytest.approx(
        terms.pairs, rel=1e-5
    )
    assert io_stats["shuffled_bytes"] < terms.pairs * BASELINE.factors * 8 / 2


def create_equal_norm_vectors_df(spark, count):
    """Create single-trial vectors with equal norms, so that norm-based pruning cannot skip any item."""
    vector_expr = "flatten(transform(sequence(1, 6), f -> array(sin(hash(id, f)), cos(hash(id, f))))) as vec"
    return spark.range(count, numPartitions=1).selectExpr(
        "0 as trial", "id", vector_expr, "1 as k"
    )


def test_shards_share_item_replicas(spark, configure, tmp_path):
    configure({"spark.tacit.shard_users": 10})
    seen_df = spark.range(160).selectExpr("id as user_id", "id + 1 as item_id")
    with traffic(spark, tmp_path) as io_stats:
        top_k_rows = compute_top_k_lists(
            create_equal_norm_vectors_df(spark, 160),
            create_equal_norm_vectors_df(spark, 5_000),
            seen_df,
        ).collect()
    assert sorted((row.id, row.best[0].item_id) for row in top_k_rows) == [
        (n, n) for n in range(160)
    ]
    assert io_stats["shuffled_bytes"] < 8 * 5_000 * 12 * 8


def test_full_catalogue_scan_does_not_replicate_users_per_tile(
    spark, configure, tmp_path
):
    configure({"spark.tacit.tile_items": 50})
    users_df = create_equal_norm_vectors_df(spark, 5_000)
    items_df = create_equal_norm_vectors_df(spark, 1_600)
    seen_df = spark.range(1).selectExpr("id as user_id", "id + 1 as item_id")
    with traffic(spark, tmp_path) as io_stats:
        top_k_rows = compute_top_k_lists(users_df, items_df, seen_df).collect()
    user_factors, item_factors = (
        np.array([row.vec for row in df.collect()]) for df in (users_df, items_df)
    )
    assert sorted((row.id, row.best[0].item_id) for row in top_k_rows) == list(
        enumerate((user_factors @ item_factors.T).argmax(axis=1))
    )
    assert io_stats["shuffled_bytes"] < 0.75 * 32 * user_factors.nbytes


def test_task_loads_only_part_of_a_shard_at_a_time(spark, configure, monkeypatch):
    configure({"spark.tacit.shard_users": 1_000})
    score_group = ranking.score_group

    def score_with_group_size(decimals, rows):
        for top_k_lists in score_group(decimals, rows):
            group_sizes = np.full(
                len(top_k_lists), len(unpack_cells(rows["id"], np.int64))
            )
            yield top_k_lists.drop_columns("step").append_column(
                "step", pa.array(group_sizes)
            )

    monkeypatch.setattr(ranking, "_score_shards", score_with_group_size)
    seen_df = spark.range(4_000).selectExpr("id as user_id", "id % 20 as item_id")
    group_sizes = [
        row.step
        for row in compute_top_k_lists(
            create_equal_norm_vectors_df(spark, 4_000),
            create_equal_norm_vectors_df(spark, 20),
            seen_df,
        ).collect()
    ]
    assert len(group_sizes) == 4_000 and max(group_sizes) < 400


def test_pairs_are_indexed_without_a_scratch_copy(spark, tmp_path):
    model = init_model(
        create_scattered_pairs_df(spark, 40_000), {0: replace(BASELINE, factors=2)}
    )
    scratch_dir = Path(urlparse(get_scratch_root(spark)).path)
    files_before = set(scratch_dir.glob("*/part-*"))
    version = save_indexed_model(VersionedFolder(spark, str(tmp_path)), model)
    assert (
        sum(
            path.stat().st_size
            for path in set(scratch_dir.glob("*/part-*")) - files_before
        )
        < 60_000
    )
    expected_pairs = sorted(model.pairs.collect())
    assert (
        sorted(version.table("pairs").collect())
        == sorted(version.table("item_pairs").collect())
        == expected_pairs
    )
