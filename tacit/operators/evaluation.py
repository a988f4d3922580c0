"""Hit rate and NDCG metrics, which measure how highly a model ranks the items that users later interacted with.

All test events are included. Those with an unknown user, an unknown item or an already seen item count as misses.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacit.frames import materialize
from tacit.functions.numbers import safe_divide
from tacit.functions.selection import tie_tolerance
from tacit.functions.vectors import dot
from tacit.joins import skew_join, broadcast_or_skew_join
from tacit.operators.interactions import OPPOSITE_SIDE, PAIR_COLUMNS, ENTITY_TYPES, USER
from tacit.operators.model import (
    DEFAULT_TRIAL,
    Model,
    replicate_per_trial,
    trial_setting_sql,
)
from tacit.operators.ordering import numbered
from tacit.operators.ranking import (
    ItemCatalogue,
    explode_top_k_lists,
    compute_top_k_lists,
)
from tacit.operators.splits import TrainTestSplit
from tacit.operators.weights import count_users_per_item

METRICS_SCHEMA = "hits bigint, hr_at_k double, ndcg_at_k double"

# With one relevant item per event the ideal gain is 1, so the mean gain is the NDCG.
GAIN_SQL = "coalesce(1 / log2(rank + 1), 0D)"

# Classifies a test pair as a hit, or by the reason it has no rank.
STATUS_SQL = """case when known_user is not true then 'cold_user' when known_item is not true then 'cold_item'
                 when seen then 'seen' when rank is not null then 'hit' else 'miss' end"""

# Scores of updated vectors are rounded before ranking, so floating-point noise does not affect the order.
RANK_DECIMALS = 9


@dataclass(frozen=True)
class HitStats:
    """Additive hit count and total gain for a set of test events."""

    hits: int = 0
    gain: float = 0.0

    def __add__(self, other: HitStats) -> HitStats:
        return HitStats(self.hits + other.hits, self.gain + other.gain)

    def metrics(self, event_count: int) -> dict[str, float]:
        """Return ``hits``, plus ``hr_at_k`` and ``ndcg_at_k`` averaged over ``event_count`` (0 with no events)."""
        return {
            "hits": self.hits,
            "hr_at_k": self.hits / max(event_count, 1),
            "ndcg_at_k": self.gain / max(event_count, 1),
        }


def metric_columns() -> list[Column]:
    """Return ``hr_at_k`` and ``ndcg_at_k``, computed from the summed columns ``events``, ``hits`` and ``gain``."""
    return [
        safe_divide("hits", "events").alias("hr_at_k"),
        safe_divide("gain", "events").alias("ndcg_at_k"),
    ]


def add_known_flags(events: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``known_user`` and ``known_item``: true if the id has a vector, else null."""
    flagged_df = events = materialize(events)
    for side, vectors in zip(ENTITY_TYPES, (users, items)):
        known_ids = vectors.selectExpr(f"id as {side}_id", f"true as known_{side}")
        flagged_df = skew_join(
            flagged_df,
            known_ids,
            f"{side}_id",
            f"{OPPOSITE_SIDE[side]}_id",
            "left",
            like=events,
        )
    return flagged_df


def hit_aggregates() -> list[Column]:
    """Return ``events``, ``hits`` and ``gain`` aggregates for pairs with ``events`` and ``rank`` (null for a miss)."""
    return [
        F.expr("coalesce(sum(events), 0) as events"),
        F.expr("coalesce(sum(events) filter (where rank is not null), 0) as hits"),
        F.expr(f"sum(events * {GAIN_SQL}) as gain"),
    ]


def count_events_per_pair(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``events`` per pair and ``group_cols``. Duplicates have the same outcome, so each is evaluated once."""
    return events.groupBy(*group_cols, *PAIR_COLUMNS).agg(F.count("*").alias("events"))


def score_test_pairs(
    test_pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    max_entries: int = sys.maxsize,
) -> DataFrame:
    """Return each ``(trial, user_id, item_id)`` with both vectors, adding ``score`` and the user's ``vec`` and ``k``.

    ``max_entries`` is an upper bound on the number of vector elements on either side. If it is too large for a
    broadcast join, hot ids are salted.
    """
    users = users.selectExpr("trial", "id as user_id", "vec", "k")
    items = items.selectExpr("trial", "id as item_id", "vec as item_vec")
    with_user_vec = broadcast_or_skew_join(
        test_pairs, users, max_entries, ["user_id", "trial"], "item_id"
    )
    with_both_vecs = broadcast_or_skew_join(
        with_user_vec,
        items,
        max_entries,
        ["item_id", "trial"],
        "user_id",
        like=test_pairs,
    )
    return with_both_vecs.withColumn("score", dot("vec", "item_vec")).drop("item_vec")


def compute_top_k_ranks(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    test_pairs: DataFrame,
    decimals: int | None = None,
    catalogue: DataFrame | ItemCatalogue | None = None,
    max_entries: int = sys.maxsize,
) -> DataFrame:
    """Return ``(trial, user_id, item_id, rank)`` rows that include every row of ``test_pairs`` ranked in the top k.

    ``users`` must have the list length ``k``. If a ``catalogue`` is given, ``items`` only needs the test items.
    """
    scored_pairs = score_test_pairs(test_pairs, users, items, max_entries).withColumn(
        "step", F.lit(0)
    )
    return compute_ranks_near_scores(
        scored_pairs, catalogue or items, seen, decimals
    ).drop("step")


def compute_ranks_near_scores(
    scored_pairs: DataFrame,
    items: DataFrame | ItemCatalogue,
    seen: DataFrame,
    decimals: int | None,
) -> DataFrame:
    """Return ``(trial, step, user_id, item_id, rank)`` for top-k items within the score range of a user's test pairs.

    ``scored_pairs`` has ``(trial, step, user_id, vec, k, score)``. Most test pairs miss, and the search can stop once
    ``k`` items outscore a user's best test item, so most users are scored against a small fraction of the catalogue.
    """
    margin = (1e-9 + tie_tolerance(decimals)) * (1 + F.abs("score"))
    user_queries = scored_pairs.groupBy(
        "trial", "step", F.col("user_id").alias("id"), "k"
    ).agg(
        F.first("vec").alias("vec"),
        F.min(F.col("score") - margin).alias("floor"),
        F.max(F.col("score") + margin).alias("ceiling"),
    )
    top_k_items = explode_top_k_lists(
        compute_top_k_lists(user_queries, items, seen, decimals),
        "trial",
        "step",
        "ceiling",
    )
    return top_k_items.filter("score <= ceiling").select(
        "trial", "step", *PAIR_COLUMNS, "rank"
    )


def rank_event_pairs(
    events: DataFrame, users: DataFrame, items: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each pair with its ``events`` count and its ``rank`` in a single-trial model, null beyond ``k``."""
    test_pairs = materialize(count_events_per_pair(events))
    ranks = compute_top_k_ranks(
        users.withColumn("k", F.lit(k)),
        items,
        seen,
        test_pairs.withColumn("trial", F.lit(DEFAULT_TRIAL)),
    )
    return test_pairs.join(ranks.drop("trial"), PAIR_COLUMNS, "left")


def find_hit_pairs(
    model: Model,
    events: DataFrame,
    decimals: int | None = None,
    seen: DataFrame | None = None,
    catalogue: ItemCatalogue | None = None,
) -> DataFrame:
    """Return ``(trial, user_id, item_id, events, rank)`` for the event pairs ranked in each trial's ``top_k``.

    Recommendations exclude ``seen``, which defaults to the model's pairs. Pass a ``catalogue`` of the model's items to
    avoid tiling them again.
    """
    test_pairs = replicate_per_trial(count_events_per_pair(events), model.trials)
    users, items = (
        model.vectors_near(side, events.select(f"{side}_id")) for side in ENTITY_TYPES
    )
    users = users.selectExpr(
        "*", f"{trial_setting_sql(model.trials, 'top_k', 'int')} as k"
    )
    seen = model.pairs_near(USER, events.select("user_id")) if seen is None else seen
    max_entries = max(model.user_count, model.item_count) * sum(
        settings.factors for settings in model.trials.values()
    )
    ranks = compute_top_k_ranks(
        users, items, seen, test_pairs, decimals, catalogue or model.items, max_entries
    )
    return ranks.join(test_pairs, ["trial", *PAIR_COLUMNS])


def count_hits(
    model: Model,
    events: DataFrame,
    decimals: int | None = None,
    seen: DataFrame | None = None,
) -> dict[int, HitStats]:
    """Return hit statistics for each trial's ``top_k`` items, excluding ``seen`` (default: the model's pairs)."""
    return aggregate_hits(find_hit_pairs(model, events, decimals, seen))


def aggregate_hits(ranked_pairs: DataFrame) -> dict[int, HitStats]:
    """Aggregate ``(trial, events, rank)`` rows into hit statistics per trial."""
    totals = ranked_pairs.groupBy("trial").agg(*hit_aggregates()).collect()
    return defaultdict(
        HitStats, {row.trial: HitStats(row.hits, row.gain) for row in totals}
    )


def compute_popularity_ranks(split: TrainTestSplit, k: int) -> DataFrame:
    """Return the held-out pairs with ``events`` set to 1 and their ``rank`` among the ``k`` most popular unseen items.

    All users share one popularity ranking, so a rank is the item's global position minus the number of the user's
    training items ranked above it. This avoids building per-user recommendation lists.
    """
    train_pairs = materialize(split.train.select(*PAIR_COLUMNS))
    global_ranks = numbered(
        count_users_per_item(train_pairs), [F.desc("users"), "item_id"], "place"
    ).rows.drop("users")
    test_pairs = materialize(
        split.test.select(*PAIR_COLUMNS).join(global_ranks, "item_id", "left")
    )
    seen_items = skew_join(
        train_pairs,
        test_pairs.selectExpr("user_id", "place as test_place"),
        "user_id",
        "item_id",
    )
    seen_items = skew_join(
        seen_items, global_ranks, "item_id", "user_id", like=train_pairs
    )
    seen_above_counts = (
        seen_items.filter("place < test_place").groupBy("user_id").count()
    )
    rank = F.col("place") - F.coalesce("count", F.lit(0))
    ranked_pairs = test_pairs.join(seen_above_counts, "user_id", "left")
    return ranked_pairs.select(
        *PAIR_COLUMNS, F.lit(1).alias("events"), F.when(rank <= k, rank).alias("rank")
    )
