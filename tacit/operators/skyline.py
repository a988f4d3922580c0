"""Per-group Pareto front (skyline) over three metrics.

Neither a group nor its Pareto front has to fit in one task, and no pairwise self-join is needed. Most points are
pruned locally within small buckets. The rest are range-partitioned into bands by the first metric, then by the second.
A point is dominated either by a point in the same x or y band, which a sorted scan detects, or by a point in an
earlier band on both axes. The second case needs only the minimum of the third metric in each cell of the band grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacit.frames import materialize, union_by_name
from tacit.operators.groups import apply_to_groups
from tacit.operators.ordering import split_into_sorted_chunks

POINT_COLUMNS = ["key", "x", "y", "z"]
CELL_COLUMNS = ["key", "x_band", "y_band"]
BANDED_SCHEMA = "key bigint, x double, y double, z double, x_band bigint, group bigint"

# Number of points compared pairwise per bucket and per scan chunk, respectively.
BUCKET_POINTS = 64
SCAN_POINTS = 512


def compute_pareto_front(
    df: DataFrame, key: str, x: Column, y: Column, z: Column
) -> DataFrame:
    """Return the rows not dominated by any row with the same ``key``, minimising ``x``, ``y`` and ``z``."""
    with_coordinates = df.withColumns(dict(zip(POINT_COLUMNS, (F.col(key), x, y, z))))
    by_x, num_bands = split_into_sorted_chunks(
        _prune_locally_dominated(with_coordinates.select(*POINT_COLUMNS)).distinct(),
        POINT_COLUMNS,
    )
    candidates = apply_to_groups(
        by_x.selectExpr("*", "group as x_band"), num_bands, _scan_band, BANDED_SCHEMA
    )
    by_y, num_bands = split_into_sorted_chunks(
        materialize(candidates.drop("group")), ["key", "y", "x", "z"]
    )
    candidates = apply_to_groups(by_y, num_bands, _scan_band, BANDED_SCHEMA)
    candidates = materialize(candidates.withColumnRenamed("group", "y_band"))
    front = candidates.join(_compute_prefix_min_z(candidates), CELL_COLUMNS).filter(
        "lowest is null or z < lowest"
    )
    return with_coordinates.join(front, POINT_COLUMNS, "left_semi").select(*df.columns)


def _prune_locally_dominated(points: DataFrame) -> DataFrame:
    """Drop the points dominated within their bucket, a small set of points with the same key and partition."""
    bucket = F.expr(f"monotonically_increasing_id() div {BUCKET_POINTS}")
    buckets = (
        points.sortWithinPartitions(*POINT_COLUMNS)
        .withColumn("bucket", bucket)
        .groupBy("key", "bucket")
    )
    is_dominated = (
        "exists(points, q -> q.x <= p.x and q.y <= p.y and q.z <= p.z and q != p)"
    )
    collected = buckets.agg(F.collect_list(F.struct("x", "y", "z")).alias("points"))
    return collected.selectExpr(
        "key", f"inline(filter(points, p -> not {is_dominated}))"
    )


def _scan_band(points: pa.Table) -> pa.Table:
    """Drop dominated points by scanning in ``x`` order, tracking the current key's front (``y`` ascending, ``z`` descending)."""
    points = points.sort_by([(name, "ascending") for name in POINT_COLUMNS])
    key, y, z = (points[name].to_numpy() for name in ("key", "y", "z"))
    keep = np.empty(len(key), bool)
    front = np.empty(0, int)
    for chunk in np.array_split(
        np.arange(len(key)), range(SCAN_POINTS, len(key), SCAN_POINTS)
    ):
        dominated_in_chunk = np.tril(
            (key[chunk, None] == key[chunk])
            & (y[chunk, None] >= y[chunk])
            & (z[chunk, None] >= z[chunk]),
            -1,
        )
        min_z = np.append(np.inf, z[front])[y[front].searchsorted(y[chunk], "right")]
        keep[chunk] = ~dominated_in_chunk.any(axis=1) & (
            (key[chunk] != key[chunk[0] - 1]) | (z[chunk] < min_z)
        )
        front = np.append(front, chunk[keep[chunk]])
        front = front[key[front] == key[chunk[-1]]]
        front = front[np.lexsort((z[front], y[front]))]
        front = front[z[front] == np.minimum.accumulate(z[front])]
    return points.filter(keep).select([*POINT_COLUMNS, "x_band", "group"])


def _compute_prefix_min_z(points: DataFrame) -> DataFrame:
    """For each non-empty cell, compute ``lowest``: the minimum z over the cells that precede it on both axes."""
    cells = points.groupBy(*CELL_COLUMNS).agg(F.min("z").alias("z"))
    max_x_band = cells.groupBy("key").agg(F.max("x_band").alias("last"))
    x_window = Window.partitionBy("key", "y_band").orderBy("x_band")
    running_min = cells.select(
        *CELL_COLUMNS,
        F.min("z").over(x_window).alias("z"),
        F.lead("x_band").over(x_window).alias("next"),
    )
    forward_filled = (
        running_min.join(max_x_band, "key")
        .filter("x_band < last")
        .selectExpr(
            "key",
            "explode(sequence(x_band + 1, coalesce(next, last))) as x_band",
            "y_band",
            "z",
        )
    )
    y_window = (
        Window.partitionBy("key", "x_band")
        .orderBy("y_band")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name(forward_filled, cells.drop("z"))
        .withColumn("lowest", F.min("z").over(y_window))
        .filter("z is null")
        .drop("z")
    )
