"""Tests that compare distributed training with the dense brute-force reference model."""

import logging
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tacit import BASELINE, Settings
from tacit.functions.least_squares import solve_coordinate_descent, solve_exact
from tacit.functions.vectors import entries
from tacit.operators.interactions import USER
from tacit.operators.model import to_single_trial_vectors, build_model_from_vectors
from tacit.operators.training import fit, fit_trials, iterate, compute_loss_terms
from tacit.plans import training
from tacit.plans.inputs import read_history_pairs, read_ranking_inputs
from tacit.sources.models import load_model
from tacit.sources.versions import VersionedFolder
from tests.brute_force import DenseModel, read_feed_events, extract_pairs
from tests.compare import assert_same_rows, read_table_rows
from tests.starts import fit_dense_reference

FAST_SETTINGS = replace(BASELINE, factors=4, max_iter=3)


def load_history_pairs(data_dir):
    return set(extract_pairs(read_table_rows(data_dir, "rating_events")))


@pytest.mark.parametrize("side", ["user", "item"])
def test_half_sweep_with_hot_keys_split(spark, awkward_dir, tiny_sizing, side):
    reference = DenseModel.stored(awkward_dir, BASELINE)
    reference.update(side)
    result_df = getattr(training, f"{side}_half_sweep")(spark, awkward_dir)
    assert_same_rows(
        result_df.collect(), [row[1:] for row in reference.entries() if row[0] == side]
    )


def test_warm_start_keeps_earlier_versions(spark, sample_dir, tmp_path):
    training.model_snapshot(spark, sample_dir, str(tmp_path))
    reference = DenseModel.stored(sample_dir, BASELINE)
    initial_entries = reference.entries()
    reference.train(5)
    assert_same_rows(
        training.warm_start_fit(spark, sample_dir, str(tmp_path)).collect(),
        reference.entries(),
    )
    initial_model = load_model(VersionedFolder(spark, str(tmp_path)).version(1))
    assert sorted(
        map(tuple, initial_model.vectors().select("side", "id", entries()).collect())
    ) == sorted(initial_entries)


def test_loss_history(spark, awkward_dir, tiny_sizing):
    losses = DenseModel.stored(awkward_dir, BASELINE).train(3)
    result_df = training.warm_start_loss_history(
        spark, awkward_dir, replace(BASELINE, max_iter=3)
    )
    assert_same_rows(
        result_df.collect(), [(n, loss, "-") for n, loss in enumerate(losses, start=1)]
    )


def test_retraining_replaces_pairs_and_preserves_weights(spark, awkward_dir):
    reference = DenseModel.stored(awkward_dir, BASELINE)
    users, items = reference.vectors.values()
    reference.pairs = {
        (u, i): 1.0
        for u, i in extract_pairs(read_feed_events(awkward_dir))
        if u in users and i in items
    }
    reference.train(5)
    assert_same_rows(
        training.retrain_on_new_positives(spark, awkward_dir).collect(),
        reference.entries(),
    )


def test_fit_from_random_initialization(spark, sample_dir):
    pairs = load_history_pairs(sample_dir)
    reference = fit_dense_reference(spark, pairs, BASELINE)
    result_df = training.model_fit(spark, sample_dir)
    assert_same_rows(
        result_df.select("side", "id", entries()).collect(), reference.entries()
    )
    expected_counts = Counter(("user", u) for u, _ in pairs) + Counter(
        ("item", i) for _, i in pairs
    )
    assert {
        (row.side, row.id): row.pairs for row in result_df.collect()
    } == expected_counts
    assert reference.loss() < len(pairs) / 2


def test_trials_trained_together_match_trials_trained_separately(
    spark, awkward_dir, tiny_sizing
):
    trials = {
        3: FAST_SETTINGS,
        5: replace(FAST_SETTINGS, max_iter=1),
        8: replace(FAST_SETTINGS, factors=1, w0=300.0, alpha=0.0, max_iter=2),
        9: replace(
            FAST_SETTINGS, factors=7, seed=-1, init_mean=0.1, solver="vectorwise"
        ),
    }
    finished_trials = []
    for progress in fit_trials(read_history_pairs(spark, awkward_dir), trials):
        terms = compute_loss_terms(progress.model)
        for trial in progress.model.trials:
            reference = fit_dense_reference(
                spark, load_history_pairs(awkward_dir), trials[trial]
            )
            vectors_df = progress.model.vectors().filter(f"trial = {trial}")
            assert_same_rows(
                vectors_df.select("side", "id", entries()).collect(),
                reference.entries(),
            )
            assert [progress.loss[trial], terms[trial].loss] == pytest.approx(
                [reference.loss()] * 2
            )
            finished_trials.append(trial)
    assert finished_trials == [5, 8, 3, 9]


def test_long_training_has_stable_iteration_time_and_non_increasing_loss(
    spark, awkward_dir
):
    initial_model = build_model_from_vectors(
        *read_ranking_inputs(spark, awkward_dir), replace(BASELINE, max_iter=25)
    )
    states = list(iterate(initial_model))
    losses = [state.loss[0] for state in states]
    durations = np.diff([state.seconds[0] for state in states])
    assert losses == sorted(losses, reverse=True)
    assert np.median(durations[-5:]) < 3 * np.median(durations[:5])


def test_interrupted_fit_resumes_from_last_iteration(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    def interrupt_after_one_iteration(model, done):
        yield next(iterate(model, done))
        raise InterruptedError

    def run_fit(settings):
        caplog.clear()
        return training.run_model_fit(
            spark, f"{awkward_dir}/rating_events.parquet", str(tmp_path), settings
        )

    caplog.set_level(logging.INFO, "tacit")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "iterate", interrupt_after_one_iteration)
        run_fit(FAST_SETTINGS)
    assert VersionedFolder(spark, str(tmp_path)).latest() is None

    resumed_rows = run_fit(FAST_SETTINGS).select("side", "id", entries()).collect()
    assert "iteration 1:" not in caplog.text and "iteration 2:" in caplog.text
    assert_same_rows(
        resumed_rows,
        fit_dense_reference(
            spark, load_history_pairs(awkward_dir), FAST_SETTINGS
        ).entries(),
    )
    run_fit(FAST_SETTINGS)
    assert "reusing" in caplog.text and "loss" not in caplog.text
    run_fit(replace(FAST_SETTINGS, max_iter=1, reg=0.2))
    assert "iteration 1:" in caplog.text


def test_initial_vectors_are_independent_normal_samples(spark, larger_dir, configure):
    initial_vectors = {
        (row.side, row.id): row.vec
        for row in training.factor_init(spark, larger_dir).collect()
    }
    vectors = np.array(list(initial_vectors.values()))
    unit_std_error = len(vectors) ** -0.5
    assert len(np.unique(vectors, axis=0)) == len(vectors)
    assert np.abs(vectors.mean(axis=0)).max() < 0.005 * unit_std_error
    assert np.abs(vectors.std(axis=0) - 0.001).max() < 0.004 * unit_std_error
    assert np.abs(np.corrcoef(vectors.T) - np.eye(12)).max() < 5 * unit_std_error
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": "false"}
    )
    assert {
        (row.side, row.id): row.vec
        for row in training.factor_init(spark, larger_dir).collect()
    } == initial_vectors


def test_fit_without_pairs(spark, empty_dir):
    fitted = fit(read_history_pairs(spark, empty_dir), FAST_SETTINGS)
    assert (
        fitted.loss[0],
        fitted.model.user_count,
        fitted.model.vectors().count(),
    ) == (0.0, 0, 0)


@pytest.mark.parametrize(
    "vector", [[1.0], [1.0, float("nan")], [1.0, None], [float("-inf"), 1.0], None]
)
def test_invalid_stored_vectors_are_rejected(spark, empty_dir, vector):
    users_df = to_single_trial_vectors(
        spark.createDataFrame(
            [(1, [0.0, 1.0]), (2, vector)], "user_id bigint, vec array<double>"
        ),
        USER,
    )
    with pytest.raises(ValueError, match="1 of 2 user vectors"):
        build_model_from_vectors(
            users_df,
            *read_ranking_inputs(spark, empty_dir)[1:],
            replace(BASELINE, factors=2),
        )


@pytest.mark.parametrize(
    "change", [{"factors": 0}, {"reg": -0.1}, {"w0": float("nan")}, {"solver": "guess"}]
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        Settings(**change)


def test_coordinate_descent_clips_large_values_and_skips_zero_diagonal():
    systems = np.array([[[4.1]], [[0.1]], [[0.0]]])
    targets = np.array([[2.0], [100.0], [1.0]])
    assert solve_coordinate_descent(
        systems, targets, np.full((3, 1), 7.0)
    ).ravel() == pytest.approx([2 / 4.1, 10.0, 7.0])


def test_singular_system_returns_minimum_norm_solution():
    assert solve_exact(
        np.ones((1, 2, 2)), np.array([[2.0, 2.0]])
    ).ravel() == pytest.approx([1.0, 1.0])
