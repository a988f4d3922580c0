"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import spill, union_by_name
from tacit.joins import skew_join
from tacit.operators.groups import apply_to_groups
from tacit.settings import TaskLimits


def connected_components(
    links: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = spill
) -> DataFrame:
    """Map each ``node`` in ``links`` (``a``, ``b``) to its ``root``, the component's smallest node. Roots are omitted.

    The number of steps is polylogarithmic in the component size, the edge count never grows, and no task collects all
    neighbours of a node. ``checkpoint`` materializes the edges after each step.
    """
    edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = checkpoint(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint(_large_star(checkpoint(_small_star(edges))))
    return edges


def contract_edges(links: DataFrame) -> DataFrame:
    """Reduce the edge count, preserving components, by converting bounded-size groups of edges to star graphs.

    ``links`` must have integer node ids and should already be materialized.
    """
    group_count = max(
        1, math.ceil(links.count() / TaskLimits.of(links.sparkSession).chunk_rows)
    )
    return apply_to_groups(
        links,
        group_count,
        _to_star_edges,
        "a bigint, b bigint",
        f"pmod(xxhash64(a, b), {group_count})",
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"a": nodes, "b": nodes[roots]})


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    edges = skew_join(edges, _find_min_neighbours(edges), "node", "root")
    return edges.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    edges = skew_join(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        "node",
        "left",
    )
    return edges.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = union_by_name(
        edges.select("node", F.lit(1).alias("has_root")),
        edges.select(F.col("root").alias("node")),
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.count("has_root").alias("roots")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("degree") > 1)).count() == 0
