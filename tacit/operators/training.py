"""Alternating least squares (ALS) training and loss computation. Each iteration runs two half-sweeps."""

from __future__ import annotations

import logging
import math
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tacit.functions.arrays import unpack_cells
from tacit.functions.selection import score_index_pairs
from tacit.operators.blocks import (
    SLICE_LINKS,
    BlockedFactors,
    partition_model,
    pack_pairs_with_vectors,
    vectors_of,
)
from tacit.operators.interactions import ITEM, OPPOSITE_SIDE, ENTITY_TYPES, USER
from tacit.operators.lanes import VectorLookup, VectorBuffer, apply_by_partition
from tacit.operators.model import (
    DEFAULT_TRIAL,
    VECTOR_COLUMNS,
    Model,
    TrialSettings,
    init_model,
)
from tacit.operators.moments import Moments, moments_by
from tacit.operators.sweep import run_half_sweep
from tacit.settings import Settings
from tacit.threads import run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingProgress:
    """Training state after an iteration, for the trials that were active in it.

    ``seconds`` is the cumulative wall-clock time. When trials train together, each iteration's time
    is split among them in proportion to their task time.
    """

    iteration: int
    loss: Mapping[int, float]
    seconds: Mapping[int, float]
    start: Model
    sides: Mapping[str, BlockedFactors]

    @cached_property
    def model(self) -> Model:
        """The model after this iteration."""
        users, items = (
            vectors_of(self.sides[side].blocks).select(*VECTOR_COLUMNS)
            for side in ENTITY_TYPES
        )
        trials = {trial: self.start.trials[trial] for trial in self.loss}
        return Model(
            users,
            items,
            self.start.pairs,
            trials,
            self.start.user_count,
            self.start.item_count,
        )


class FittedTrials(NamedTuple):
    """Trials that have finished training, with their loss and their share of the wall-clock time."""

    model: Model
    loss: Mapping[int, float]
    seconds: Mapping[int, float]


class LossTerms(NamedTuple):
    """The observed, missing-feedback and regularization loss terms, with the number of observed pairs."""

    pairs: int
    observed_loss: float
    missing_loss: float
    reg_loss: float

    @property
    def loss(self) -> float:
        """The sum of the three loss terms."""
        return self.observed_loss + self.missing_loss + self.reg_loss


def get_loss_trend_sign(loss: float, previous_loss: float) -> str:
    """Return ``-`` if the loss did not increase, otherwise ``+``."""
    return "-" if loss <= previous_loss else "+"


def iterate(model: Model, completed_iterations: int = 0) -> Iterator[TrainingProgress]:
    """Train each trial from ``completed_iterations + 1`` to its ``max_iter``, yielding after every iteration."""
    start_time = time.perf_counter()
    seconds = dict.fromkeys(model.trials, 0.0)
    previous_losses = dict.fromkeys(model.trials, math.inf)
    for iteration, trials, users, items in _run_iterations(model, completed_iterations):
        task_seconds = {
            trial: users.moments[trial].seconds + items.moments[trial].seconds
            for trial in trials
        }
        iteration_seconds = allocate_runtime(
            time.perf_counter() - start_time, task_seconds
        )
        seconds = {trial: seconds[trial] + iteration_seconds[trial] for trial in trials}
        losses = compute_loss_after_sweep(users, items, trials)
        for trial, loss in losses.items():
            trend = get_loss_trend_sign(loss, previous_losses[trial])
            log.info(
                "trial %d, iteration %d: loss %.6f [%s], %.1f s",
                trial,
                iteration,
                loss,
                trend,
                seconds[trial],
            )
        previous_losses = losses
        yield TrainingProgress(
            iteration, losses, seconds, model, {USER: users, ITEM: items}
        )
        start_time = time.perf_counter()


def _run_iterations(
    model: Model, completed_iterations: int
) -> Iterator[tuple[int, TrialSettings, BlockedFactors, BlockedFactors]]:
    """Yield each iteration number with its active trials and the updated user and item factors.

    The block structure is distributed to the tasks once. Each version of the vectors is also distributed once
    and reused by the two half-sweeps that read it.
    """
    with ExitStack() as structure_stack, ExitStack() as user_stack, ExitStack() as item_stack:
        users, items = (
            side.keeping("structure", structure_stack)
            for side in partition_model(model).values()
        )
        cached_users = users
        for iteration in range(
            completed_iterations + 1, max(s.max_iter for s in model.trials.values()) + 1
        ):
            trials = {
                trial: s for trial, s in model.trials.items() if s.max_iter >= iteration
            }
            cached_items = items.keeping("blocks", item_stack)
            users = run_half_sweep(cached_users, cached_items, trials)
            user_stack.close()
            cached_users = users.keeping("blocks", user_stack)
            items = run_half_sweep(cached_items, cached_users, trials)
            item_stack.close()
            yield iteration, trials, users, items


def train(model: Model) -> Model:
    """Run all iterations of a model whose trials have the same ``max_iter``."""
    return deque(iterate(model), maxlen=1).pop().model


def fit(pairs: DataFrame, settings: Settings) -> FittedTrials:
    """Train a single randomly initialized model on the distinct ``pairs``."""
    return next(fit_trials(pairs, {DEFAULT_TRIAL: settings}))


def get_shared_training_settings(settings: Settings) -> Settings:
    """Reset ``max_iter`` and post-training settings, so trials that differ only in those compare equal."""
    return replace(settings, max_iter=1, top_k=1, w_new=1.0, online_iter=1)


def fit_trials(pairs: DataFrame, trials: TrialSettings) -> Iterator[FittedTrials]:
    """Train multiple randomly initialized trials, yielding those that finish at each iteration.

    Trials with the same training settings share one run and branch from it when they reach their ``max_iter``.
    """
    start_time = time.perf_counter()
    run_ids: dict[Settings, int] = {}
    run_by_trial = {
        trial: run_ids.setdefault(get_shared_training_settings(settings), len(run_ids))
        for trial, settings in trials.items()
    }
    run_settings = {
        run_by_trial[trial]: trials[trial]
        for trial in sorted(trials, key=lambda trial: trials[trial].max_iter)
    }
    model = init_model(pairs, run_settings)
    setup_seconds = (time.perf_counter() - start_time) / len(run_settings)
    for progress in iterate(model):
        finished = {
            trial: s for trial, s in trials.items() if s.max_iter == progress.iteration
        }
        if finished:
            loss = {trial: progress.loss[run_by_trial[trial]] for trial in finished}
            seconds = {
                trial: setup_seconds + progress.seconds[run_by_trial[trial]]
                for trial in finished
            }
            yield FittedTrials(
                progress.model.branch(finished, run_by_trial), loss, seconds
            )


def update_side(model: Model, side: str) -> DataFrame:
    """Run a single half-sweep for ``side`` and return its updated vectors."""
    sides = partition_model(model)
    return vectors_of(
        run_half_sweep(sides[side], sides[OPPOSITE_SIDE[side]], model.trials).blocks
    ).select(*VECTOR_COLUMNS)


def compute_loss_after_sweep(
    users: BlockedFactors, items: BlockedFactors, trials: TrialSettings
) -> dict[int, float]:
    """Compute each trial's loss right after an item half-sweep, reusing the pair loss it already aggregated."""
    return {
        t: items.moments[t].pair_loss
        + sum(
            compute_missing_and_penalty_terms(
                users.moments[t], items.moments[t], settings
            )
        )
        for t, settings in trials.items()
    }


def compute_loss_terms(model: Model) -> dict[int, LossTerms]:
    """Compute each trial's loss terms in one pass over the observed pairs, using Gram matrices for missing pairs."""
    schema = "trial int, pairs bigint, observed double, not_missing double"
    sums = apply_by_partition(
        *pack_pairs_with_vectors(model),
        partial(_make_partition_loss_aggregator, model.trials),
        schema,
    )
    sums = sums.groupBy("trial").sum("pairs", "observed", "not_missing")
    rows, moments = run_concurrently(
        sums.collect, lambda: moments_by(model.vectors(), "side", "trial")
    )
    sums_by_trial = {trial: values for trial, *values in rows}
    terms = {}
    for trial, settings in model.trials.items():
        pair_count, observed_loss, missing_correction = sums_by_trial.get(
            trial, (0, 0.0, 0.0)
        )
        all_missing_loss, reg_loss = compute_missing_and_penalty_terms(
            moments[USER, trial], moments[ITEM, trial], settings
        )
        terms[trial] = LossTerms(
            pair_count,
            observed_loss,
            max(all_missing_loss - missing_correction, 0.0),
            reg_loss,
        )
    return terms


def _make_partition_loss_aggregator(
    trials: TrialSettings, read: Iterable[pa.Table]
) -> Callable[[pa.Table], pa.Table]:
    """Load the vectors for a partition's pairs and return a function that aggregates the loss of one block."""
    buffers = {side: VectorBuffer() for side in ENTITY_TYPES}
    for rows in read:
        for side, buffer in buffers.items():
            buffer.add(
                unpack_cells(rows[side], np.int64),
                unpack_cells(rows[f"{side}_vec"]),
                unpack_cells(rows[f"{side}_c"]),
            )
    return partial(
        _compute_block_loss_sums,
        trials,
        {side: buffer.held() for side, buffer in buffers.items()},
    )


def _compute_block_loss_sums(
    trials: TrialSettings, held: Mapping[str, VectorLookup], rows: pa.Table
) -> pa.Table:
    """Return a block's pair count, its observed loss, and the loss its pairs would contribute if they were missing."""
    trial = rows["trial"][0].as_py()
    vectors = [
        held[side].entries.reshape(-1, trials[trial].factors) for side in ENTITY_TYPES
    ]
    indices = [
        held[side].find(unpack_cells(rows[f"{side}_id"], np.int64))
        for side in ENTITY_TYPES
    ]
    has_vectors = (indices[0] >= 0) & (indices[1] >= 0)
    user_indices, item_indices, is_new = (
        column[has_vectors]
        for column in (*indices, unpack_cells(rows["fresh"], np.int32) > 0)
    )
    item_weights = held[ITEM].c
    observed_loss = 0.0
    missing_correction = 0.0
    for start in range(0, len(user_indices), SLICE_LINKS):
        chunk = slice(start, start + SLICE_LINKS)
        scores = score_index_pairs(*vectors, (user_indices[chunk], item_indices[chunk]))
        observed_loss += np.sum(
            np.where(is_new[chunk], trials[trial].w_new, 1.0) * (1 - scores) ** 2
        )
        missing_correction += np.sum(
            item_weights[item_indices[chunk]] * scores * scores
        )
    return pa.table(
        {
            "trial": [trial],
            "pairs": [len(user_indices)],
            "observed": [observed_loss],
            "not_missing": [missing_correction],
        }
    )


def allocate_runtime(
    seconds: float, task_seconds: Mapping[int, float]
) -> dict[int, float]:
    """Split wall-clock time among trials in proportion to their task time."""
    total = sum(task_seconds.values())
    return {
        trial: seconds * (trial_seconds / total if total else 1 / len(task_seconds))
        for trial, trial_seconds in task_seconds.items()
    }


def compute_missing_and_penalty_terms(
    users: Moments, items: Moments, settings: Settings
) -> tuple[float, float]:
    """Return the missing-feedback term, treating every user-item pair as missing, and the regularization term."""
    return float(np.sum(users.gram * items.gram)), settings.reg * (
        users.squares + items.squares
    )
