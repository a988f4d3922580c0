"""Tests for shuffle volume and memory usage as the input grows beyond one block per core."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tacit import BASELINE
from tacit.frames import CountedFrame
from tacit.functions.arrays import serialize_arrays, deserialize_arrays
from tacit.operators import sweep
from tacit.operators.blocks import BlockMembers, _unpack_member_rows, partition_model
from tacit.operators.groups import apply_to_groups
from tacit.operators.model import Model, filter_known_ids, init_model
from tacit.operators.online import IGNORED, learn
from tacit.operators.splits import leave_one_out_split
from tacit.operators.training import iterate, compute_loss_terms
from tacit.plans.inputs import read_stored_model
from tacit.session import get_total_cores
from tests.brute_force import DenseModel
from tests.test_scale import create_scattered_pairs_df, measure_peak_memory
from tests.traffic import traffic


def test_training_shuffle_size_stays_bounded_as_block_count_grows(
    spark, configure, tmp_path
):
    id_exprs = (
        "pmod(xxhash64(id), 3000) as user_id",
        "pmod(xxhash64(id, 1), 3000) as item_id",
    )
    model = init_model(
        spark.range(150_000).selectExpr(*id_exprs).distinct(),
        {0: replace(BASELINE, max_iter=2)},
    )

    def measure_second_iteration(num_blocks):
        configure({"spark.tacit.block_links": 150_000 // num_blocks})
        states = iterate(model)
        next(states)
        with traffic(spark, tmp_path) as io_metrics:
            (state,) = states
        return io_metrics["shuffled_bytes"], state.loss[0]

    baseline = measure_second_iteration(get_total_cores(spark))
    scaled = measure_second_iteration(3 * get_total_cores(spark))
    assert scaled[0] < 1.4 * baseline[0] and scaled[1] == pytest.approx(
        baseline[1], rel=1e-9
    )


def test_half_sweep_is_unchanged_when_model_is_too_large_for_shared_lanes(
    spark, configure
):
    configure({"spark.tacit.block_links": 1_000, "spark.tacit.page_links": 25})
    model = init_model(
        create_scattered_pairs_df(spark, 6_000), {0: replace(BASELINE, init_stdev=0.1)}
    )
    shared = sweep.run_half_sweep(*partition_model(model).values(), model.trials)
    configure({"spark.tacit.lane_cells": 1_000})
    per_block = sweep.run_half_sweep(*partition_model(model).values(), model.trials)
    assert shared.lanes.total < shared.block_count and per_block.lanes == (
        per_block.block_count,
        1,
    )
    assert per_block.moments[0].pair_loss == pytest.approx(
        shared.moments[0].pair_loss, rel=1e-12
    )
    np.testing.assert_allclose(
        per_block.moments[0].gram, shared.moments[0].gram, atol=1e-9
    )


def test_task_retry_after_failure_on_last_block_does_not_double_count(
    spark, awkward_dir, configure, monkeypatch
):
    configure({"spark.tacit.block_links": 100})
    original_block_update = sweep.block_update

    def flaky_block_update(own, others, trials):
        (update, schema), last_block = (
            original_block_update(own, others, trials),
            own.block_count - 1,
        )

        def fail_or_update(block, *args):
            if block["block"] == last_block and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stopped by the test")
            return update(block, *args)

        return fail_or_update, schema

    monkeypatch.setattr(sweep, "block_update", flaky_block_update)
    states = iterate(
        read_stored_model(spark, awkward_dir, replace(BASELINE, max_iter=1))
    )
    assert [state.loss[0] for state in states] == pytest.approx(
        DenseModel.stored(awkward_dir, BASELINE).train(1)
    )


def test_leave_one_out_split_avoids_shuffling_training_pairs(
    spark, configure, tmp_path
):
    configure(
        {"spark.tacit.broadcast_rows": 500, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    split = leave_one_out_split(
        spark.range(20_000).selectExpr(
            "id % 1000 as user_id", "id as item_id", "id as first_ts"
        )
    )
    with traffic(spark, tmp_path) as io_metrics:
        train_rows = split.train.collect()
    assert sorted(train_rows, key=lambda row: row.item_id) == [
        (n % 1_000, n, n) for n in range(19_000)
    ]
    assert io_metrics["shuffled"] < 10_000


def test_loss_shuffle_size_stays_bounded_as_block_count_grows(
    spark, configure, tmp_path
):
    id_exprs = (
        "pmod(xxhash64(id), 300) as user_id",
        "pmod(xxhash64(id, 1), 3000) as item_id",
    )
    model = init_model(
        spark.range(150_000).selectExpr(*id_exprs).distinct(),
        {0: replace(BASELINE, init_stdev=0.1)},
    )

    def measure_loss(num_blocks):
        configure({"spark.tacit.block_links": 150_000 // num_blocks})
        with traffic(spark, tmp_path) as io_metrics:
            terms = compute_loss_terms(model)[0]
        return io_metrics["shuffled_bytes"], tuple(terms)

    baseline = measure_loss(get_total_cores(spark))
    scaled = measure_loss(3 * get_total_cores(spark))
    assert scaled[0] < 1.2 * baseline[0] and scaled[1] == pytest.approx(
        baseline[1], rel=1e-9
    )


def test_filtering_few_unknown_ids_avoids_shuffling_history(spark, configure, tmp_path):
    configure(
        {"spark.tacit.broadcast_rows": 50, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    history_df = spark.range(30_000).selectExpr(
        "id", "nullif(id % 110, 5) as user_id", "nullif(id % 103, 7) as item_id"
    )
    known_ids = CountedFrame(spark.range(100), 100)
    with traffic(spark, tmp_path) as io_metrics:
        actual = sorted(
            row.id
            for row in filter_known_ids(history_df, known_ids, known_ids).collect()
        )
    assert actual == [
        n for n in range(30_000) if 5 != n % 110 < 100 and 7 != n % 103 < 100
    ]
    assert io_metrics["shuffled"] < 15_000


def test_blocks_are_deserialized_one_at_a_time():
    ids = np.arange(15_000)
    serialized = serialize_arrays(
        BlockMembers(
            ids, np.ones((len(ids), 12)), ids / 2, ids.astype(np.int32), ids < 0
        )
    )
    blocks = pa.record_batch(
        {"trial": range(16), "step": [0] * 16, "members": [serialized] * 16}
    )
    id_sum, peak_bytes = measure_peak_memory(
        lambda: sum(
            rows["id"].to_numpy().sum() for rows in _unpack_member_rows([blocks])
        )
    )
    assert id_sum == 16 * ids.sum() and peak_bytes < blocks.nbytes / 3


def test_block_size_is_bounded_with_many_vectors_and_few_pairs(spark, configure):
    configure({"spark.tacit.block_links": 24_000})
    num_vectors = 3_000 * get_total_cores(spark)
    vectors_df = spark.range(num_vectors).selectExpr(
        "0 as trial", "id", "array_repeat(1D, 12) as vec", "1D as c"
    )
    pairs_df = spark.range(10).selectExpr(
        "id as user_id", "id as item_id", "false as fresh"
    )
    user_side = partition_model(
        Model(vectors_df, vectors_df, pairs_df, {0: BASELINE}, num_vectors, num_vectors)
    )["user"]
    block_sizes = [
        len(BlockMembers(*deserialize_arrays(block.members)).ids)
        for block in user_side.blocks.collect()
    ]
    assert sum(block_sizes) == num_vectors and max(block_sizes) < 1_000


def test_large_batch_with_few_distinct_ids_avoids_shuffling_history(
    spark, configure, tmp_path
):
    configure(
        {"spark.tacit.broadcast_rows": 500, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    model = init_model(
        create_scattered_pairs_df(spark, 100_000), {0: replace(BASELINE, factors=2)}
    )
    events_df = spark.range(900).selectExpr(
        "id as arrival", "id % 30 as user_id", "id div 30 as item_id"
    )
    with traffic(spark, tmp_path) as io_metrics:
        update = learn(model, events_df, IGNORED)
    assert sorted(row.id for row in update.moved["item"].collect()) == list(range(30))
    assert io_metrics["shuffled"] < model.pairs.count() / 2


def test_apply_to_groups_does_not_buffer_many_groups_at_once(spark):
    df = spark.range(40).selectExpr(
        "0 as group", "int(id) as shard", "binary(repeat('x', 1000000)) as cells"
    )

    def measure_buffer_size(table):
        return pa.table({"held": [table.get_total_buffer_size()]})

    buffer_sizes = [
        row.held
        for row in apply_to_groups(
            df, 1, measure_buffer_size, "held bigint", part="shard"
        ).collect()
    ]
    assert len(buffer_sizes) == 40 and max(buffer_sizes) < 10_000_000
