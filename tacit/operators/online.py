"""Incremental model updates from new interactions, without full retraining.

Each batch of events adds its unknown ids to the model, marks its pairs as fresh, and updates first the affected
users and then the affected items. All other vectors are left unchanged.

The cost of a batch group depends only on the ids it affects. Their interaction lists and the vectors those lists
reference are shuffled once, and each batch then shuffles and writes only the updated vectors. All other vectors
contribute through the Gram matrices, which are corrected by the difference between the new and the old vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import (
    CountedFrame,
    broadcast_if_small,
    materialize_with_count,
    materialize,
    spill_with_count,
    sql_array,
    union_by_name,
)
from tacit.functions.vectors import dot
from tacit.joins import broadcast_or_skew_join
from tacit.operators.blocks import BlockedFactors, partition_steps, vectors_of
from tacit.operators.interactions import (
    ITEM,
    OPPOSITE_SIDE,
    PAIR_COLUMNS,
    ENTITY_TYPES,
    USER,
    filter_valid_ids,
)
from tacit.operators.model import (
    VECTOR_COLUMNS,
    Model,
    ModelDelta,
    TrialSettings,
    init_random_vectors,
    trial_setting_sql,
)
from tacit.operators.moments import Moments, moments_by
from tacit.operators.ordering import numbered
from tacit.operators.residence import CachedSide
from tacit.operators.training import compute_missing_and_penalty_terms
from tacit.settings import TaskLimits
from tacit.threads import run_concurrently

# Cold-start strategies for unknown ids: initialize their vectors randomly or to zero, or drop their events.
RANDOM = "random"
ZERO = "zero"
IGNORED = "ignored"

# Maximum batches per group, whose neighbourhoods are looked up in the model together. Each uses one bit of an int mask.
STRETCH_BATCHES = 16

# The moments of all vectors in a model, keyed by (side, trial).
ModelMoments = Mapping[tuple[str, int], Moments]


class ModelUpdate(NamedTuple):
    """The result of training a model on one batch.

    Attributes:
        model: The updated model.
        moved: The model rows that the batch inserted (flagged by ``is_new``) or updated, keyed by side.
        pairs: The distinct pairs in the batch.
        event_count: The number of events in the batch.
        totals: The moments of the updated model.
    """

    model: Model
    moved: Mapping[str, DataFrame]
    pairs: DataFrame
    event_count: int
    totals: ModelMoments


@dataclass(frozen=True, eq=False)
class BatchGroup:
    """Consecutive batches that are prepared together, numbered as steps starting from 1.

    Attributes:
        start: The model before the first batch.
        pairs: ``(step, user_id, item_id, events)``: the distinct pairs in each batch.
        seen: ``(user_id, item_id, fresh, since)``: all pairs of the batches' users, with the step that added them.
    """

    start: Model
    pairs: CountedFrame
    seen: DataFrame


@dataclass(frozen=True)
class ReplayStep:
    """One processed batch of an event replay.

    Attributes:
        batch: The value of the ``batch`` column for this batch.
        event_count: The number of events in the batch.
        stretch: The batch group it belongs to.
        number: Its step number within that group.
        changes: The group's blocks of vector updates up to and including this step, keyed by side.
        before: The moments of the model before the batch.
        after: The moments of the model after the batch.
    """

    batch: int
    event_count: int
    stretch: BatchGroup
    number: int
    changes: Mapping[str, DataFrame]
    before: ModelMoments
    after: ModelMoments

    def effort(self, trial: int) -> float:
        """Return the task time spent on a trial's update, in seconds."""
        return sum(
            self.after[side, trial].seconds - self.before[side, trial].seconds
            for side in ENTITY_TYPES
        )

    def loss_from_moves(self, trial: int) -> float:
        """Return the loss change caused by new and updated vectors, with the batch's pairs already added."""

        def compute_tracked_loss(totals: ModelMoments) -> float:
            user_moments = totals[USER, trial]
            item_moments = totals[ITEM, trial]
            settings = self.stretch.start.trials[trial]
            return (
                user_moments.pair_loss
                + item_moments.pair_loss
                + sum(
                    compute_missing_and_penalty_terms(
                        user_moments, item_moments, settings
                    )
                )
            )

        return compute_tracked_loss(self.after) - compute_tracked_loss(self.before)

    def versions(self, side: str, first_step: int = 1) -> DataFrame:
        """Return the final vectors written by each step from ``first_step`` through this one, with their ``step``."""
        last_iteration = trial_setting_sql(
            self.stretch.start.trials, "online_iter", "int"
        )
        return vectors_of(
            self.changes[side].filter(
                f"turn = {last_iteration} and step >= {first_step}"
            )
        )

    @cached_property
    def update(self) -> ModelUpdate:
        """The model after this batch, together with the changes the batch made."""
        pairs, num_pairs = self.stretch.pairs
        processed_pairs = pairs.filter(f"step <= {self.number}")
        latest_aggs = F.max_by("vec", "step").alias("vec"), F.first("c").alias("c")
        vectors = (
            self.versions(side).groupBy("trial", "id").agg(*latest_aggs)
            for side in ENTITY_TYPES
        )
        delta = ModelDelta(
            *vectors, processed_pairs.select(*PAIR_COLUMNS).distinct(), num_pairs
        )
        counts = (
            round(self.after[side, min(self.stretch.start.trials)].vectors)
            for side in ENTITY_TYPES
        )
        columns = *VECTOR_COLUMNS, "since = step as is_new"
        updated_vectors = {
            side: self.versions(side, self.number).selectExpr(*columns)
            for side in ENTITY_TYPES
        }
        batch_pairs = processed_pairs.filter(f"step = {self.number}").select(
            *PAIR_COLUMNS
        )
        return ModelUpdate(
            self.stretch.start.patched(delta, *counts),
            updated_vectors,
            batch_pairs,
            self.event_count,
            self.after,
        )


def init_unknown_ids(
    events: DataFrame, side: str, known_ids: CountedFrame, trials: TrialSettings
) -> CountedFrame:
    """Return ``(trial, id, arrival, idx, vec, c)`` for one side's event ids missing from ``known_ids``, and their count.

    ``idx`` continues the numbering of the known ids, in order of first ``arrival``. The n-th known item gets weight
    ``w0 / n``; existing weights are not recomputed until the next full training.
    """
    first_arrivals = events.groupBy(F.col(f"{side}_id").alias("id")).agg(
        F.min("arrival").alias("arrival")
    )
    indexed = numbered(
        first_arrivals.join(known_ids.rows, "id", "left_anti"),
        ["arrival", "id"],
        "idx",
        start=known_ids.total,
    )
    weight = (
        "1D"
        if side == USER
        else f"{trial_setting_sql(trials, 'w0', 'double')} / (idx + 1)"
    )
    return CountedFrame(
        init_random_vectors(indexed, side, trials).selectExpr("*", f"{weight} as c"),
        indexed.total,
    )


def replay_events(
    model: Model,
    events: DataFrame,
    new_ids: str = RANDOM,
    totals: ModelMoments | None = None,
) -> Iterator[ReplayStep]:
    """Train on ``(batch, arrival, user_id, item_id)`` events one batch at a time, in ascending batch order.

    ``arrival`` orders the events within a batch. Using one event per batch gives the strict per-event
    online protocol, at the cost of several Spark jobs per event. If the model's ``totals`` are not
    provided, they are computed with one scan of all its vectors.
    """
    events = filter_valid_ids(events).select("batch", "arrival", *PAIR_COLUMNS)
    events = materialize(model.known(events) if new_ids == IGNORED else events)
    while (
        batch_sizes := events.groupBy("batch")
        .count()
        .orderBy("batch")
        .take(STRETCH_BATCHES + 1)
    ):
        for step in _train_batch_group(
            model, events, dict(batch_sizes[:STRETCH_BATCHES]), new_ids, totals
        ):
            yield step
        if len(batch_sizes) <= STRETCH_BATCHES:
            return
        model = step.update.model.settled()
        totals = step.after
        events = events.filter(F.col("batch") > step.batch)


def learn(
    model: Model,
    events: DataFrame,
    new_ids: str = RANDOM,
    totals: ModelMoments | None = None,
) -> ModelUpdate | None:
    """Train on ``(arrival, user_id, item_id)`` events as a single batch. Return ``None`` if there are no events."""
    step = next(
        replay_events(model, events.withColumn("batch", F.lit(0)), new_ids, totals),
        None,
    )
    return step and step.update


def compute_model_moments(model: Model) -> ModelMoments:
    """Compute a model's moments from all of its vectors."""
    return moments_by(model.vectors(), "side", "trial")


def get_pre_update_pairs(steps: Sequence[ReplayStep]) -> DataFrame:
    """Return the pairs of a batch group's first steps, scored per trial by the model just before their batch.

    Each row has ``trial``, ``step``, ``batch``, the pair and its ``events`` count, the user's ``vec``, the pair's
    ``score``, the flags ``known_user``, ``known_item`` and ``seen`` (the pair already existed), and ``added_loss``,
    the increase in loss from adding the pair.
    """
    batch_group = steps[-1].stretch
    changes = steps[-1].changes
    (pairs, num_pairs), trials = batch_group.pairs, batch_group.start.trials
    prior_pairs = batch_group.seen.join(
        broadcast_if_small(pairs.drop("events"), num_pairs), PAIR_COLUMNS
    ).filter("since < step")
    known_pairs = prior_pairs.groupBy("step", *PAIR_COLUMNS).agg(
        F.max("fresh").alias("fresh")
    )
    joined = pairs.join(
        broadcast_if_small(known_pairs, num_pairs), ["step", *PAIR_COLUMNS], "left"
    )

    users, items = (
        vectors_of(changes[side].filter("turn = 1"), "before") for side in ENTITY_TYPES
    )
    users = users.selectExpr(
        "trial", "step", "id as user_id", "vec", "since < step as known_user"
    )
    items = items.selectExpr(
        "trial",
        "step",
        "id as item_id",
        "vec as item_vec",
        "c",
        "since < step as known_item",
    )
    num_entries = num_pairs * sum(settings.factors for settings in trials.values())
    joined = broadcast_or_skew_join(
        joined, users, num_entries, ["user_id", "step"], "item_id"
    )
    joined = broadcast_or_skew_join(
        joined, items, num_entries, ["item_id", "step", "trial"], "user_id"
    )

    w_new = trial_setting_sql(trials, "w_new", "double")
    old_loss = f"if(fresh is null, c * score * score, if(fresh, {w_new}, 1D) * pow(1 - score, 2))"
    return joined.withColumn("score", dot("vec", "item_vec")).selectExpr(
        "trial",
        "step",
        f"{sql_array(f'{step.batch}L' for step in steps)}[step - 1] as batch",
        *PAIR_COLUMNS,
        "events",
        "vec",
        "score",
        "known_user",
        "known_item",
        "fresh is not null as seen",
        f"{w_new} * pow(1 - score, 2) - {old_loss} as added_loss",
    )


def _train_batch_group(
    model: Model,
    events: DataFrame,
    batch_sizes: Mapping[int, int],
    new_ids: str,
    totals: ModelMoments | None,
) -> Iterator[ReplayStep]:
    """Train on the batches in ``batch_sizes``, which maps each batch to its event count."""
    step_sql = f"array_position({sql_array(f'{batch}L' for batch in batch_sizes)}, bigint(batch))"
    events = events.selectExpr("*", f"int({step_sql}) as step").filter("step > 0")
    pairs = materialize_with_count(
        events.groupBy("step", *PAIR_COLUMNS).agg(F.count("*").alias("events"))
    )
    totals, *results = run_concurrently(
        lambda: compute_model_moments(model) if totals is None else totals,
        *(partial(_get_affected_pairs, model, pairs, side) for side in ENTITY_TYPES),
        *(
            partial(_init_new_id_vectors, model, events, pairs, side, new_ids)
            for side in ENTITY_TYPES
            if new_ids != IGNORED
        ),
    )
    affected_pairs = dict(zip(ENTITY_TYPES, results))
    new_vectors = {
        side: result.rows
        for side, result in zip(ENTITY_TYPES, results[len(ENTITY_TYPES) :])
        if result.total
    }
    blocked_factors, *new_moments = run_concurrently(
        partial(_partition_into_blocks, model, affected_pairs, new_vectors),
        *(
            partial(moments_by, vectors, "since", "trial")
            for vectors in new_vectors.values()
        ),
    )
    batch_group = BatchGroup(model, pairs, affected_pairs[USER].rows.drop("steps"))
    changes = {}

    max_iterations = max(settings.online_iter for settings in model.trials.values())
    with ExitStack() as exit_stack:
        cache_side = partial(
            CachedSide,
            trials=model.trials,
            kept=exit_stack if len(batch_sizes) * max_iterations > 1 else None,
        )
        cached_sides = dict(
            zip(
                ENTITY_TYPES,
                run_concurrently(
                    *(
                        partial(cache_side, blocked_factors[side])
                        for side in ENTITY_TYPES
                    )
                ),
            )
        )
        cached_sides[USER].send(cached_sides[ITEM], 1)
        for step_number, (batch, event_count) in enumerate(
            batch_sizes.items(), start=1
        ):
            before = {
                (side, trial): totals[side, trial]
                for side in ENTITY_TYPES
                for trial in model.trials
            }
            # New ids contribute to the missing-pair term from the start of their batch.
            totals = dict(before)
            for side, moments in zip(new_vectors, new_moments):
                totals |= {
                    (side, trial): totals[side, trial].plus(moments[step_number, trial])
                    for trial in model.trials
                }
            for iteration in range(1, max_iterations + 1):
                active_trials = {
                    trial: settings
                    for trial, settings in model.trials.items()
                    if settings.online_iter >= iteration
                }
                for side, other_side in OPPOSITE_SIDE.items():
                    cached_sides[other_side].send(cached_sides[side], step_number)
                    updated = cached_sides[side].update(
                        {t: totals[other_side, t] for t in active_trials},
                        active_trials,
                        step_number,
                        iteration,
                    )
                    totals |= {
                        (side, trial): totals[side, trial].plus(updated.moments[trial])
                        for trial in active_trials
                    }
                    changes[side] = (
                        changes[side].union(updated.blocks)
                        if side in changes
                        else updated.blocks
                    )
            cumulative_changes = {
                side: blocks.coalesce(blocked_factors[side].block_count)
                for side, blocks in changes.items()
            }
            yield ReplayStep(
                batch,
                event_count,
                batch_group,
                step_number,
                cumulative_changes,
                before,
                totals,
            )


def _get_affected_pairs(model: Model, pairs: CountedFrame, side: str) -> CountedFrame:
    """Return all pairs of the ids to update, with a ``steps`` bitmask of the steps that need each pair."""
    join_key = f"{side}_id"
    affected_ids = pairs.rows.groupBy(join_key).agg(
        F.expr("bit_or(shiftleft(1, step)) as steps")
    )
    known_pairs = model.pairs_near(side, pairs.rows.select(join_key)).selectExpr(
        *PAIR_COLUMNS, "fresh", "0 as since"
    )
    candidates = known_pairs.union(pairs.rows.selectExpr(*PAIR_COLUMNS, "true", "step"))
    is_small = pairs.total <= TaskLimits.of(affected_ids.sparkSession).broadcast_rows
    affected_ids = (
        CountedFrame(affected_ids, pairs.total)
        if is_small
        else materialize_with_count(affected_ids)
    )
    affected_pairs = broadcast_or_skew_join(
        candidates, *affected_ids, join_key, f"{OPPOSITE_SIDE[side]}_id"
    )
    return spill_with_count(
        affected_pairs.withColumn(
            "steps", F.expr("shiftleft(shiftright(steps, since), since)")
        )
    )


def _partition_into_blocks(
    model: Model, lists: Mapping[str, CountedFrame], newcomers: Mapping[str, DataFrame]
) -> dict[str, BlockedFactors]:
    """Partition the affected ids' interaction lists, and the vectors they reference, into blocks."""

    def read_vectors(side: str) -> DataFrame:
        pairs, num_pairs = lists[OPPOSITE_SIDE[side]]
        ids = CountedFrame(pairs.select(f"{side}_id"), num_pairs)
        if num_pairs > TaskLimits.of(pairs.sparkSession).broadcast_rows:
            # The lookup scans the ids several times, and deduplicating may make them small enough to broadcast.
            ids = spill_with_count(ids.rows.distinct())
        known_vectors = model.vectors_of(side, ids).withColumn("since", F.lit(0))
        return (
            union_by_name(known_vectors, newcomers[side])
            if side in newcomers
            else known_vectors
        )

    vectors = dict(
        zip(
            ENTITY_TYPES,
            run_concurrently(*(partial(read_vectors, side) for side in ENTITY_TYPES)),
        )
    )
    return partition_steps(lists, vectors, model.trials)


def _init_new_id_vectors(
    model: Model, events: DataFrame, pairs: CountedFrame, side: str, new_ids: str
) -> CountedFrame:
    """Initialize vectors for one side's new ids, with ``since`` set to the step in which each first appears."""
    zero_init_trials = {
        trial: replace(settings, init_mean=0.0, init_stdev=0.0)
        for trial, settings in model.trials.items()
    }
    sequenced_events = events.withColumn("arrival", F.struct("step", "arrival"))
    known_ids = model.vectors_of(
        side, CountedFrame(pairs.rows.select(f"{side}_id"), pairs.total)
    ).select("id")
    new_vectors, num_new_ids = init_unknown_ids(
        sequenced_events,
        side,
        CountedFrame(known_ids, model.count(side)),
        zero_init_trials if new_ids == ZERO else model.trials,
    )
    return CountedFrame(
        new_vectors.selectExpr(*VECTOR_COLUMNS, "arrival.step as since"), num_new_ids
    )
