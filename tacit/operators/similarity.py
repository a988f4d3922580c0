"""Exact item-to-item nearest neighbours, using the same tiled top-k search as user recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacit.frames import materialize
from tacit.functions.vectors import norm
from tacit.operators.evaluation import RANK_DECIMALS
from tacit.operators.ranking import recommend


def find_similar_items(items: DataFrame, k: int) -> DataFrame:
    """Return ``(item_id, rank, similar_item_id, similarity)`` for the ``(trial, id, vec)`` rows of one trial.

    Neighbours are ranked by rounded cosine similarity, with ties broken by the smaller id. Zero vectors have no
    direction, so they are excluded both as queries and as neighbours.
    """
    # Scale by the largest absolute entry first so that squaring very small values does not underflow.
    nonzero = items.withColumn(
        "largest", F.greatest(F.array_max("vec"), -F.array_min("vec"))
    ).filter("largest > 0")
    scaled = nonzero.selectExpr(
        "trial", "id", "transform(vec, x -> x / largest) as vec"
    )
    scaled = scaled.withColumn("length", norm("vec"))
    normalized = materialize(
        scaled.selectExpr("trial", "id", "transform(vec, x -> x / length) as vec")
    )
    neighbours = recommend(
        normalized,
        normalized,
        normalized.selectExpr("id as user_id", "id as item_id"),
        k,
        RANK_DECIMALS,
    )
    return neighbours.toDF("item_id", "rank", "similar_item_id", "similarity")
