"""The matrix factorization model, stored as three DataFrames, and functions to initialize it.

The score of a user and an item is the dot product of their vectors. The loss sums
``w * (1 - score)**2`` over the pairs, ``c * score**2`` over all other user-item combinations, and
``reg`` times every squared vector entry. ``w`` is 1, or ``w_new`` for a fresh pair.

A model holds any number of *trials*: variants with their own settings and vectors over the same pairs
and ids. All trials run in the same Spark jobs, so a hyperparameter sweep needs only one sequence of jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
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
)
from tacit.functions.vectors import seeded_normal_vector
from tacit.joins import broadcast_or_skew_join
from tacit.operators.interactions import (
    ITEM,
    OPPOSITE_SIDE,
    PAIR_COLUMNS,
    USER,
    get_distinct_pairs,
    filter_valid_ids,
    union_sides,
)
from tacit.operators.weights import (
    ItemPopularity,
    count_users_per_item,
    compute_popularity,
    item_weight_sql,
)
from tacit.session import get_parallelism
from tacit.settings import Settings, TaskLimits
from tacit.threads import run_concurrently

TrialSettings = Mapping[int, Settings]

# Trial id of a single-trial model.
DEFAULT_TRIAL = 0

VECTOR_COLUMNS = ["trial", "id", "vec", "c"]

# Ids are small and occupy few partitions, but generating this many random vectors justifies a separate task.
MIN_TASK_VECTORS = 5_000


@dataclass(frozen=True)
class Model:
    """User and item vectors, positive pairs and per-trial settings.

    Attributes:
        users: ``(trial, id, vec, c)``. The weight of a missing pair is its user's ``c`` times its item's, and
            users have ``c = 1``. That makes the two sides interchangeable in every formula.
        items: ``(trial, id, vec, c)``.
        pairs: ``(user_id, item_id, fresh)``; every id has a vector.
        trials: The settings of each trial, keyed by zero-based trial id.
        user_count: Number of users per trial.
        item_count: Number of items per trial.
    """

    users: DataFrame
    items: DataFrame
    pairs: DataFrame
    trials: TrialSettings
    user_count: int
    item_count: int

    @property
    def settings(self) -> Settings:
        """The settings of a single-trial model."""
        (settings,) = self.trials.values()
        return settings

    def side(self, side: str) -> DataFrame:
        """Return the ``users`` or ``items`` DataFrame for the given side."""
        return self.users if side == USER else self.items

    def count(self, side: str) -> int:
        """Return the number of ids on the given side."""
        return self.user_count if side == USER else self.item_count

    def ids(self, side: str) -> DataFrame:
        """Return the distinct ``id`` values of the given side."""
        return self.side(side).filter(f"trial = {min(self.trials)}").select("id")

    def known(self, rows: DataFrame) -> DataFrame:
        """Keep the rows whose user and item both have a vector."""
        return filter_known_ids(
            rows,
            CountedFrame(self.ids(USER), self.user_count),
            CountedFrame(self.ids(ITEM), self.item_count),
        )

    def vectors(self) -> DataFrame:
        """Return the union of the user and item vectors, with a ``side`` column."""
        return union_sides(self.users, self.items)

    def vectors_near(self, side: str, ids: DataFrame) -> DataFrame:
        """Return a superset of the vectors for the single-column ``ids``. An indexed model prunes most other rows."""
        return self.side(side)

    def pairs_near(self, side: str, ids: DataFrame) -> DataFrame:
        """Return a superset of the pairs for the single-column ``ids``. An indexed model prunes most other rows."""
        return self.pairs

    def vectors_of(self, side: str, ids: CountedFrame) -> DataFrame:
        """Look up the vectors for the single-column ``ids``, which may contain duplicate or unknown ids."""
        lookup_ids = broadcast_if_small(ids.rows.toDF("id").distinct(), ids.total)
        return self.vectors_near(side, ids.rows).join(lookup_ids, "id", "left_semi")

    def patched(
        self, delta: ModelDelta, user_count: int, item_count: int
    ) -> PatchedModel:
        """Return this model with ``delta`` applied. The counts are the totals after applying it."""
        users, items = (
            delta.over_vectors(side, self.side(side)) for side in (USER, ITEM)
        )
        pairs = delta.over_pairs(self.pairs)
        return PatchedModel(
            users, items, pairs, self.trials, user_count, item_count, self, delta
        )

    def branch(
        self, trials: TrialSettings, parent_by_trial: Mapping[int, int]
    ) -> Model:
        """Return a model of new ``trials``, each warm-started from the existing trial given by ``parent_by_trial``."""
        children_by_parent = {
            parent: [child for child in trials if parent_by_trial[child] == parent]
            for parent in self.trials
        }
        children_sql = trial_lookup_sql(
            {
                parent: sql_array(children)
                for parent, children in children_by_parent.items()
                if children
            }
        )
        columns = [f"explode({children_sql}) as trial", *VECTOR_COLUMNS[1:]]
        users = self.users.selectExpr(*columns)
        items = self.items.selectExpr(*columns)
        return Model(users, items, self.pairs, trials, self.user_count, self.item_count)

    def beside(self, other: Model) -> Model:
        """Merge the trials of two models over the same pairs into one model."""
        users = self.users.unionByName(other.users)
        items = self.items.unionByName(other.items)
        return Model(
            users,
            items,
            self.pairs,
            {**self.trials, **other.trials},
            self.user_count,
            self.item_count,
        )


class ModelDelta(NamedTuple):
    """Changes from online learning: at most ``size`` distinct ``pairs``, and the vectors of their users and items."""

    users: DataFrame
    items: DataFrame
    pairs: DataFrame
    size: int

    def over_vectors(self, side: str, vectors: DataFrame) -> DataFrame:
        """Upsert this delta's vectors into ``vectors``."""
        changed_ids = broadcast_if_small(
            self.pairs.selectExpr(f"{side}_id as id").distinct(), self.size
        )
        unchanged_vectors = vectors.join(changed_ids, "id", "left_anti").select(
            *VECTOR_COLUMNS
        )
        return unchanged_vectors.unionByName(self.users if side == USER else self.items)

    def over_pairs(self, pairs: DataFrame) -> DataFrame:
        """Upsert this delta's pairs into ``pairs``, marking them as fresh."""
        unchanged_pairs = pairs.join(
            broadcast_if_small(self.pairs, self.size), PAIR_COLUMNS, "left_anti"
        )
        return unchanged_pairs.unionByName(
            self.pairs.selectExpr(*PAIR_COLUMNS, "true as fresh")
        )


@dataclass(frozen=True)
class PatchedModel(Model):
    """An immutable ``base`` model with a single delta, ``patch``, applied on top."""

    base: Model
    patch: ModelDelta

    def vectors_near(self, side: str, ids: DataFrame) -> DataFrame:
        return self.patch.over_vectors(side, self.base.vectors_near(side, ids))

    def pairs_near(self, side: str, ids: DataFrame) -> DataFrame:
        return self.patch.over_pairs(self.base.pairs_near(side, ids))

    def patched(
        self, delta: ModelDelta, user_count: int, item_count: int
    ) -> PatchedModel:
        users = delta.over_vectors(USER, self.patch.users)
        items = delta.over_vectors(ITEM, self.patch.items)
        merged_delta = ModelDelta(
            users,
            items,
            self.patch.pairs.union(delta.pairs).distinct(),
            self.patch.size + delta.size,
        )
        return self.base.patched(merged_delta, user_count, item_count)

    def settled(self) -> PatchedModel:
        """Return this model with its delta checkpointed, so that query plans do not grow with each update."""
        *tables, size = self.patch
        checkpointed = run_concurrently(
            *(partial(materialize, table) for table in tables)
        )
        return self.base.patched(
            ModelDelta(*checkpointed, size), self.user_count, self.item_count
        )


def trial_lookup_sql(values_by_trial: Mapping[int, object]) -> str:
    """Build a SQL expression that looks up a constant by the ``trial`` column, or null for unlisted trials."""
    return f"try_element_at(map({', '.join(f'{trial}, {sql}' for trial, sql in values_by_trial.items())}), trial)"


def trial_setting_sql(trials: TrialSettings, name: str, sql_type: str) -> str:
    """Build a SQL expression for the named setting of each row's trial."""
    return trial_lookup_sql(
        {
            trial: f"{sql_type}('{getattr(settings, name)}')"
            for trial, settings in trials.items()
        }
    )


def replicate_per_trial(rows: DataFrame, trials: TrialSettings) -> DataFrame:
    """Replicate each row once per trial, adding a ``trial`` column."""
    return rows.selectExpr(f"explode({sql_array(trials)}) as trial", "*")


def init_random_vectors(
    ids: CountedFrame, side: str, trials: TrialSettings
) -> DataFrame:
    """Add ``trial`` and a random initial vector ``vec`` to each ``id``. Trials with the same seed share their draws."""
    rows = ids.rows
    max_factors = max(settings.factors for settings in trials.values())
    num_partitions = min(
        ids.total * len(trials) // MIN_TASK_VECTORS, get_parallelism(rows.sparkSession)
    )
    if num_partitions > 1:
        rows = rows.repartition(num_partitions, "id")
    init_configs: dict[tuple, int] = {}
    config_index_by_trial = {
        t: init_configs.setdefault(
            (s.seed, s.init_mean, s.init_stdev), len(init_configs)
        )
        for t, s in trials.items()
    }
    draws = F.array(
        *(
            seeded_normal_vector(f"{seed}L, '{side}', id", max_factors, mean, stdev)
            for seed, mean, stdev in init_configs
        )
    )
    vector_expr = f"slice(draws[{trial_lookup_sql(config_index_by_trial)}], 1, {trial_setting_sql(trials, 'factors', 'int')}) as vec"
    return replicate_per_trial(rows.withColumn("draws", draws), trials).selectExpr(
        "trial", *rows.columns, vector_expr
    )


def init_model(pairs: DataFrame, trials: TrialSettings) -> Model:
    """Initialize an untrained model with random vectors and popularity weights. ``pairs`` must be distinct."""
    pairs, pair_count = spill_with_count(
        filter_valid_ids(pairs).selectExpr(*PAIR_COLUMNS, "false as fresh")
    )
    user_ids, popularity = run_concurrently(
        lambda: materialize_with_count(pairs.selectExpr("user_id as id").distinct()),
        lambda: compute_popularity(
            count_users_per_item(pairs), pair_count, (s.alpha for s in trials.values())
        ),
    )
    item_ids = CountedFrame(
        popularity.items.withColumnRenamed("item_id", "id"), popularity.item_count
    )
    users = _with_unit_weights(init_random_vectors(user_ids, USER, trials))
    items = _with_popularity_weights(
        init_random_vectors(item_ids, ITEM, trials), popularity, trials
    )
    return Model(users, items, pairs, trials, user_ids.total, item_ids.total)


def build_model_from_vectors(
    users: DataFrame, items: DataFrame, history: DataFrame, settings: Settings
) -> Model:
    """Build a model from existing ``(trial, id, vec)`` rows and the ``history`` pairs whose ids both have a vector.

    Raises ``ValueError`` unless all vectors have ``settings.factors`` finite entries.
    """
    trials = {DEFAULT_TRIAL: settings}
    user_count, item_count = run_concurrently(
        lambda: _validate_and_count_vectors(users, USER, settings.factors),
        lambda: _validate_and_count_vectors(items, ITEM, settings.factors),
    )
    known_history = filter_known_ids(
        filter_valid_ids(history),
        CountedFrame(users, user_count),
        CountedFrame(items, item_count),
    )
    pairs, pair_count = spill_with_count(
        get_distinct_pairs(known_history).selectExpr(*PAIR_COLUMNS, "false as fresh")
    )
    items_with_counts = items.join(
        count_users_per_item(pairs).withColumnRenamed("item_id", "id"), "id", "left"
    )
    popularity = compute_popularity(items_with_counts, pair_count, [settings.alpha])
    return Model(
        _with_unit_weights(users),
        _with_popularity_weights(popularity.items, popularity, trials),
        pairs,
        trials,
        user_count,
        item_count,
    )


def to_single_trial_vectors(vectors: DataFrame, side: str) -> DataFrame:
    """Convert ``(user_id, vec)`` or ``(item_id, vec)`` rows to ``(trial, id, vec)`` rows of the default trial."""
    return vectors.selectExpr(
        f"{DEFAULT_TRIAL} as trial",
        f"bigint({side}_id) as id",
        "cast(vec as array<double>) as vec",
    )


def filter_known_ids(
    rows: DataFrame, users: CountedFrame, items: CountedFrame
) -> DataFrame:
    """Keep the rows whose user and item match an ``id`` in ``users`` and ``items``. Hot join keys are salted."""
    sides = (USER, users), (ITEM, items)
    known_df = rows
    for (side, ids), unknown_ids in zip(
        sides,
        run_concurrently(
            *(partial(_find_broadcastable_unknown_ids, rows, *args) for args in sides)
        ),
    ):
        join_key = f"{side}_id"
        if unknown_ids is None:
            known_ids = ids.rows.selectExpr(f"id as {join_key}")
            known_df = broadcast_or_skew_join(
                known_df,
                known_ids,
                ids.total,
                join_key,
                f"{OPPOSITE_SIDE[side]}_id",
                "left_semi",
                like=rows,
            )
        else:
            known_df = known_df.dropna(subset=join_key).join(
                F.broadcast(unknown_ids), join_key, "left_anti"
            )
    return known_df


def _find_broadcastable_unknown_ids(
    rows: DataFrame, side: str, ids: CountedFrame
) -> DataFrame | None:
    """Return the ids in ``rows`` missing from ``ids`` if they can be broadcast and ``ids`` cannot, else ``None``.

    A broadcast anti-join against them avoids shuffling ``rows``.
    """
    join_key = f"{side}_id"
    broadcast_threshold = TaskLimits.of(rows.sparkSession).broadcast_rows
    if ids.total <= broadcast_threshold:
        return None
    unknown_ids = materialize_with_count(
        rows.select(join_key)
        .distinct()
        .join(ids.rows.selectExpr(f"id as {join_key}"), join_key, "left_anti")
    )
    return unknown_ids.rows if unknown_ids.total <= broadcast_threshold else None


def _with_unit_weights(users: DataFrame) -> DataFrame:
    return users.selectExpr("trial", "id", "vec", "1D as c")


def _with_popularity_weights(
    items: DataFrame, popularity: ItemPopularity, trials: TrialSettings
) -> DataFrame:
    normaliser_sql = trial_lookup_sql(
        {trial: f"{popularity.normalisers[s.alpha]}D" for trial, s in trials.items()}
    )
    weight_sql = item_weight_sql(
        trial_setting_sql(trials, "w0", "double"),
        trial_setting_sql(trials, "alpha", "double"),
        normaliser_sql,
    )
    return items.selectExpr("trial", "id", "vec", f"{weight_sql} as c")


def _validate_and_count_vectors(vectors: DataFrame, side: str, factors: int) -> int:
    is_valid = f"size(vec) = {factors} and forall(vec, x -> abs(x) < double('inf'))"
    total_count, valid_count = vectors.selectExpr(
        "count(*)", f"count_if({is_valid})"
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} of {total_count} {side} vectors do not have {factors} finite entries"
        )
    return total_count
