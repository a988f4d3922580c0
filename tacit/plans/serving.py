"""Scoring and recommendation jobs that use stored vectors, a model saved in ``model_dir``, or a newly trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import materialize_with_metrics
from tacit.functions.numbers import safe_divide
from tacit.functions.vectors import dot
from tacit.joins import skew_join
from tacit.operators.interactions import ITEM, PAIR_COLUMNS, get_distinct_pairs
from tacit.operators.model import DEFAULT_TRIAL, to_single_trial_vectors, init_model
from tacit.operators.ranking import recommend
from tacit.operators.requests import answer_requests, with_default_k
from tacit.operators.shortlist import recommend_from_shortlists
from tacit.operators.similarity import find_similar_items
from tacit.operators.weights import count_users_per_item
from tacit.plans.ingest import interactions_from_orders
from tacit.plans.inputs import read_history_pairs, read_ranking_inputs
from tacit.plans.training import train_and_save
from tacit.session import new_scratch_path
from tacit.settings import BASELINE, Settings
from tacit.sources.models import load_serving_model
from tacit.sources.rating_log import aggregate_log_pairs, read_lines
from tacit.sources.tables import SCHEMAS, read_table, table_path
from tacit.sources.versions import VersionedFolder, publish_table

RECOMMENDATIONS_TABLE = "recommendations"


def score_pairs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each pair in the live feed with the stored model. The score is null if either vector is missing."""
    users, items, _ = read_ranking_inputs(spark, data_dir, model_dir)
    feed = read_table(spark, data_dir, "live_events")
    pairs = get_distinct_pairs(feed)
    pairs = skew_join(
        pairs,
        users.selectExpr("id as user_id", "vec as p"),
        "user_id",
        "item_id",
        "left",
        feed,
    )
    pairs = skew_join(
        pairs,
        items.selectExpr("id as item_id", "vec as q"),
        "item_id",
        "user_id",
        "left",
        feed,
    )
    return pairs.select(*PAIR_COLUMNS, dot("p", "q").alias("score"))


def recommend_all_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Publish the top ``k`` unseen items for every stored user as the ``recommendations`` table."""
    return publish_table(
        RECOMMENDATIONS_TABLE,
        recommend(*read_ranking_inputs(spark, data_dir), k),
        output_dir,
    )


def approx_recommend_all_users(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return the approximate top ``k`` unseen items for every stored user, with at least 90% recall."""
    return recommend_from_shortlists(
        *read_ranking_inputs(spark, data_dir, model_dir), k
    )


def recommend_for_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a recommendation list of the requested length for each request. Unknown users get an empty list."""
    requests = _read_requests(spark, table_path(data_dir, "rec_requests"))
    return answer_requests(
        requests, *read_ranking_inputs(spark, data_dir, model_dir)
    ).drop("scores")


def similar_items(
    spark: SparkSession, data_dir: str, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return each stored item's ``k`` nearest neighbors by cosine similarity, for item-to-item recommendations."""
    if model_dir:
        return find_similar_items(load_serving_model(spark, model_dir).items, k)
    return find_similar_items(
        to_single_trial_vectors(read_table(spark, data_dir, "item_vectors"), ITEM), k
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compare how often each stored item is recommended with its popularity, to show bias and coverage."""
    by_item = recommend(*read_ranking_inputs(spark, data_dir), k).groupBy("item_id")
    exposure = by_item.agg(
        F.count("*").alias("lists"),
        F.count_if(F.col("rank") == 1).alias("first_places"),
    )
    exposure, totals = materialize_with_metrics(exposure, slots=F.sum("lists"))
    return (
        read_table(spark, data_dir, "item_vectors")
        .select("item_id")
        .join(
            count_users_per_item(read_history_pairs(spark, data_dir)), "item_id", "left"
        )
        .join(exposure, "item_id", "left")
        .fillna(0)
        .withColumn("share", safe_divide("lists", F.lit(totals["slots"] or 0)))
    )


def run_recommend(
    spark: SparkSession, model_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Publish the top ``k`` unseen items for every user, using the model in ``model_dir``."""
    model = load_serving_model(spark, model_dir)
    return publish_table(
        RECOMMENDATIONS_TABLE,
        recommend(model.users, model.items, model.pairs, k),
        output_dir,
    )


def run_answer_requests(
    spark: SparkSession,
    model_dir: str,
    requests_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one scored recommendation list per request as ``answers``, using the model in ``model_dir``."""
    model = load_serving_model(spark, model_dir)
    requests = _read_requests(spark, requests_path)
    answers = answer_requests(requests, model.users, model.items, model.pairs)
    answers = skew_join(
        answers,
        model.pairs.groupBy("user_id").count(),
        "user_id",
        "request_id",
        "left",
        requests,
    )
    list_exprs = (
        "coalesce(count, 0) as seen_items",
        "item_list",
        "size(item_list) as list_length",
    )
    return publish_table(
        "answers",
        answers.selectExpr(*requests.columns, "known_user", *list_exprs, "scores"),
        output_dir,
    )


def run_export(
    spark: SparkSession, output_dir: str, table: str, target_path: str | None = None
) -> DataFrame:
    """Return the current version of a published table.

    If ``target_path`` is given, also write the table there as plain Parquet. The path must not already exist.
    """
    df = VersionedFolder(spark, output_dir).current().table(table)
    if target_path:
        df.write.parquet(target_path)
    return df


def fit_and_publish(
    pairs: DataFrame, output_dir: str | None, settings: Settings
) -> DataFrame:
    """Train a model on ``pairs``, save it under ``model`` and publish its ``recommendations`` table."""
    spark = pairs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "output")
    model = train_and_save(
        init_model(pairs, {DEFAULT_TRIAL: settings}),
        VersionedFolder(spark, f"{output_dir}/model"),
    )
    return publish_table(
        RECOMMENDATIONS_TABLE,
        recommend(model.users, model.items, model.pairs, settings.top_k),
        output_dir,
    )


def run_train_and_recommend(
    spark: SparkSession,
    log_path: str,
    output_dir: str | None = None,
    settings: Settings = BASELINE,
) -> DataFrame:
    """Run the production pipeline: train on all pairs in the raw log, save the model and publish recommendations."""
    return fit_and_publish(
        aggregate_log_pairs(read_lines(spark, log_path, with_line_no=False)),
        output_dir,
        settings,
    )


def train_and_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all pairs in the raw log and recommend ten unseen items for every user."""
    return run_train_and_recommend(spark, table_path(data_dir, "rating_lines"))


def order_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = BASELINE,
) -> DataFrame:
    """Train on purchases and publish recommendations of parts that each customer has not bought."""
    return fit_and_publish(
        interactions_from_orders(spark, data_dir), output_dir, settings
    )


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    requests = (
        spark.read.schema(SCHEMAS["rec_requests"])
        .parquet(path)
        .select("request_id", "user_id", "k")
    )
    return with_default_k(requests.distinct())
