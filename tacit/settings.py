"""Model hyperparameters and per-task size limits."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

ENTRYWISE = "entrywise"
VECTORWISE = "vectorwise"

# The entrywise solver clips every vector entry to [-ENTRY_LIMIT, ENTRY_LIMIT].
ENTRY_LIMIT = 10.0


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for one trial. Invalid values raise ``ValueError``.

    Attributes:
        factors: Number of latent factors in each user and item vector.
        max_iter: Number of training iterations; each updates all users, then all items.
        reg: L2 regularization strength.
        w0: Total weight of missing feedback, distributed across the items.
        alpha: Popularity exponent for an item's share of ``w0``; 0 gives uniform weights.
        top_k: Length of the recommendation lists that are served and evaluated.
        w_new: Weight of a pair learned online; historical pairs have weight 1.
        online_iter: Number of passes over the affected users and items per online update.
        seed: Random seed for vector initialization.
        init_mean: Mean of the initial vector entries.
        init_stdev: Standard deviation of the initial vector entries.
        solver: ``entrywise`` updates one entry at a time (coordinate descent); ``vectorwise`` solves for whole vectors.
    """

    factors: int = 10
    max_iter: int = 10
    reg: float = 0.01
    w0: float = 1.0
    alpha: float = 0.5
    top_k: int = 10
    w_new: float = 4.0
    online_iter: int = 1
    seed: int = 42
    init_mean: float = 0.0
    init_stdev: float = 0.001
    solver: str = ENTRYWISE

    def __post_init__(self) -> None:
        for name in ("factors", "max_iter", "top_k", "online_iter"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        for name in ("reg", "w0", "alpha", "w_new", "init_stdev"):
            if not 0 <= getattr(self, name) < math.inf:
                raise ValueError(
                    f"{name} must be finite and not negative, got {getattr(self, name)}"
                )
        if not math.isfinite(self.init_mean):
            raise ValueError(f"init_mean must be finite, got {self.init_mean}")
        if self.solver not in (ENTRYWISE, VECTORWISE):
            raise ValueError(
                f"solver must be {ENTRYWISE!r} or {VECTORWISE!r}, got {self.solver!r}"
            )


BASELINE = Settings(factors=12, max_iter=5, reg=0.1)


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data one task holds in memory. They affect performance, never results.

    Each can be overridden in the session configuration as ``spark.tacit.<name>``.

    Attributes:
        page_links: Maximum length of an unsplit adjacency list; longer lists are split into pages.
        block_links: Number of pairs and vectors per training block. A vector is shuffled once per block that reads it,
            unless the blocks share a task (a lane), so larger blocks trade task memory for less shuffle traffic.
        lane_cells: Maximum vector entries held by a multi-block task. Larger models use one task per block.
        lane_cores: Number of executor cores a multi-block task uses to update its blocks.
        tile_items: Number of items scored per ranking group.
        shard_users: Number of users per ranking group.
        chunk_rows: Number of rows per group in an ordered scan.
        wave_factors: Total factor count of a batch of trials that are trained together and saved as they finish.
        summary_cells: Maximum values collected to the driver unaggregated; more are first summed by Spark.
        broadcast_rows: Maximum id rows to broadcast; larger tables use a shuffle join.
    """

    page_links: int = 100_000
    block_links: int = 3_000_000
    lane_cells: int = 120_000_000
    lane_cores: int = 4
    tile_items: int = 65_536
    shard_users: int = 50_000
    chunk_rows: int = 250_000
    wave_factors: int = 160
    summary_cells: int = 1_000_000
    broadcast_rows: int = 1_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> TaskLimits:
        """Read the limits from the session configuration, falling back to the defaults."""
        return cls(
            **{
                f.name: int(spark.conf.get(f"spark.tacit.{f.name}", str(f.default)))
                for f in fields(cls)
            }
        )
