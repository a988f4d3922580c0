"""Tests that compare online updates with the dense reference model."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tacit import BASELINE
from tacit.functions.vectors import entries
from tacit.operators import online as operators
from tacit.operators.training import compute_loss_terms
from tacit.plans.inputs import live_events, read_stored_model
from tacit.plans.serving import recommend_all_users
from tacit.sources.models import load_model
from tacit.sources.versions import VersionedFolder
from tests.brute_force import (
    DenseModel,
    read_pairs_by_day,
    read_feed_events,
    metrics,
    extract_pairs,
)
from tests.compare import assert_same_rows
from tests.starts import build_initial_vector_lookup


def load_saved_vector_entries(spark, model_dir):
    return (
        load_model(VersionedFolder(spark, str(model_dir)).latest())
        .vectors()
        .select("side", "id", entries())
        .collect()
    )


def compute_expected_daily_metrics(dense, data_dir):
    rows = []
    for day, events in read_pairs_by_day(data_dir).items():
        daily_metrics = metrics(dense.gains(events))
        dense.learn(events, lambda side, key: np.zeros(12))
        rows.append(
            (
                day,
                len(events),
                *daily_metrics,
                *map(len, dense.vectors.values()),
                dense.loss(),
            )
        )
    return rows


def test_single_event_batches_match_sequential_updates(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(operators, "STRETCH_BATCHES", 4)
    rows = read_feed_events(awkward_dir)[:7]
    settings = replace(BASELINE, w0=3.0)
    dense = DenseModel.stored(awkward_dir, settings)
    get_initial_vector = build_initial_vector_lookup(
        spark, extract_pairs(rows), settings
    )
    for pair in extract_pairs(rows):
        dense.learn([pair], get_initial_vector)
    batch_expr = f"array_position(array({', '.join(str(row['event_id']) for row in rows)}), event_id) as batch"
    events_df = (
        live_events(spark, awkward_dir).selectExpr("*", batch_expr).filter("batch > 0")
    )
    *_, last_step = operators.replay_events(
        read_stored_model(spark, awkward_dir, settings), events_df
    )
    assert_same_rows(
        last_step.update.model.vectors().select("side", "id", entries()).collect(),
        dense.entries(),
    )


def test_small_batch_updates_only_affected_vectors(spark, sample_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    settings = replace(BASELINE, online_iter=2)
    dense = DenseModel.stored(sample_dir, settings)
    user, item = min(dense.pairs, key=lambda pair: (dense.c[pair[1]], pair))
    pairs = [(user, item), (-5, item), (user, -6)]
    expected_ids = dense.learn(
        pairs, build_initial_vector_lookup(spark, pairs, settings)
    )
    rows = [(arrival, *pair) for arrival, pair in enumerate([*pairs, (None, item)])]
    events_df = spark.createDataFrame(rows, ["arrival", "user_id", "item_id"])
    model, updated_by_side, *_ = operators.learn(
        read_stored_model(spark, sample_dir, settings), events_df
    )
    assert_same_rows(
        model.vectors().select("side", "id", entries()).collect(), dense.entries()
    )
    assert {
        side: {row.id for row in df.collect()} for side, df in updated_by_side.items()
    } == expected_ids
    assert [model.user_count, model.item_count] == [
        len(vectors) for vectors in dense.vectors.values()
    ]
    assert compute_loss_terms(model)[0].loss == pytest.approx(dense.loss())
