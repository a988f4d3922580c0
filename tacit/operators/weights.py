"""Popularity-based weights for treating missing pairs as negative feedback.

A user who did not interact with a popular item probably saw it, so an item's weight ``c`` grows with its share
of all pairs: ``c = w0 * share**alpha / sum(share**alpha)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import materialize_with_metrics


@dataclass(frozen=True)
class ItemPopularity:
    """Per-item user counts (``users``) and ``share`` of all pairs, with the normalization constant for each alpha."""

    items: DataFrame
    item_count: int
    normalisers: Mapping[float, float]

    def weight(self, w0: float, alpha: float, share_sql: str = "share") -> str:
        """Return the SQL expression for an item's weight."""
        return item_weight_sql(
            f"{w0}D", f"{alpha}D", f"{self.normalisers[alpha]}D", share_sql
        )


def item_weight_sql(
    w0_sql: str, alpha_sql: str, normaliser_sql: str, share_sql: str = "share"
) -> str:
    """Build the SQL expression for an item's weight from SQL operands. A null share gives a weight of 0."""
    return f"coalesce(try_divide({w0_sql} * pow({share_sql}, {alpha_sql}), {normaliser_sql}), 0D)"


def count_users_per_item(pairs: DataFrame) -> DataFrame:
    """Count the users of each item in ``pairs``, returning ``(item_id, users)``."""
    return pairs.groupBy("item_id").agg(F.count("*").alias("users"))


def compute_popularity(
    item_counts: DataFrame, pair_count: int, alphas: Iterable[float]
) -> ItemPopularity:
    """Compute each item's share of ``pair_count`` from its ``users``, and the normalization constant for each alpha."""
    alphas = sorted(set(alphas))
    sum_exprs = {
        f"sum_{index}": F.sum(F.pow("share", F.lit(float(alpha))))
        for index, alpha in enumerate(alphas)
    }
    items, totals = materialize_with_metrics(
        item_counts.withColumn("share", F.col("users") / max(1, pair_count)),
        items=F.count("*"),
        **sum_exprs,
    )
    return ItemPopularity(
        items,
        totals["items"],
        {alpha: totals[name] or 0.0 for alpha, name in zip(alphas, sum_exprs)},
    )


def compute_popularity_from_counts(
    item_counts: DataFrame, alphas: Iterable[float]
) -> ItemPopularity:
    """Like ``compute_popularity``, but derive the total pair count from ``item_counts``."""
    item_counts, totals = materialize_with_metrics(item_counts, pairs=F.sum("users"))
    return compute_popularity(item_counts, totals["pairs"] or 0, alphas)
