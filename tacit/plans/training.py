"""Training jobs that start from random or stored vectors and checkpoint their progress."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import create_local_df, materialize
from tacit.functions.vectors import entries, norm
from tacit.operators.interactions import (
    ITEM,
    PAIR_COLUMNS,
    USER,
    filter_complete_events,
    degrees,
    get_distinct_pairs,
    union_sides,
)
from tacit.operators.model import DEFAULT_TRIAL, Model, init_model
from tacit.operators.moments import compute_gram_table
from tacit.operators.ordering import numbered
from tacit.operators.training import (
    iterate,
    compute_loss_terms,
    train,
    get_loss_trend_sign,
    update_side,
)
from tacit.plans.inputs import (
    read_history_pairs,
    read_stored_model,
    read_ranking_inputs,
)
from tacit.settings import BASELINE, ENTRY_LIMIT, Settings
from tacit.sources.models import load_model, load_vectors, save_model, to_vector_tables
from tacit.sources.tables import read_table, table_path
from tacit.sources.versions import Version, VersionedFolder
from tacit.threads import run_concurrently, submit_with_job_group

log = logging.getLogger(__name__)


def train_and_save(
    model: Model, folder: VersionedFolder, notes: Mapping[str, Any] | None = None
) -> Model:
    """Train ``model``, publish it as the folder's next version with ``notes`` as metadata, and return it reloaded.

    Intermediate iterations are checkpointed under ``progress``. A rerun with the same initial vectors, pairs and
    settings resumes from the last checkpoint, or returns the trained model if it is already the latest version.
    """
    fingerprint = _compute_run_fingerprint(model)
    if (latest := folder.latest()) and latest.notes.get("stamp") == fingerprint:
        log.info("reusing model version %d", latest.number)
        return load_model(latest)
    checkpoint_folder = VersionedFolder(folder.spark, f"{folder.root}/progress")
    completed_iterations = 0
    if (checkpoint := checkpoint_folder.latest()) and checkpoint.notes[
        "stamp"
    ] == fingerprint:
        model = replace(model, **load_vectors(checkpoint))
        completed_iterations = checkpoint.notes["iteration"]
        log.info("going on after iteration %d", completed_iterations)
    with ThreadPoolExecutor(1) as executor:
        futures = []
        for state in iterate(model, completed_iterations):
            if state.iteration < model.settings.max_iter:
                metadata = {"stamp": fingerprint, "iteration": state.iteration}
                tables = to_vector_tables(state.model.users, state.model.items)
                futures.append(
                    submit_with_job_group(
                        executor, partial(checkpoint_folder.publish, metadata, **tables)
                    )
                )
        for future in futures:
            future.result()
    return load_model(
        save_model(folder, state.model, {"stamp": fingerprint, **(notes or {})})
    )


def save_snapshot(folder: VersionedFolder, model: Model) -> Version:
    """Publish a model with a ``dictionary`` table that maps user and item ids to separate zero-based indices."""
    id_dfs = (model.users.select("id"), model.items.select("id"))
    users, items = run_concurrently(
        *(partial(numbered, ids_df, ["id"], "idx", start=0) for ids_df in id_dfs)
    )
    return save_model(folder, model, dictionary=union_sides(users.rows, items.rows))


def run_model_fit(
    spark: SparkSession,
    feedback_path: str,
    model_dir: str | None = None,
    settings: Settings = BASELINE,
) -> DataFrame:
    """Fit a model on a Parquet table with ``user_id`` and ``item_id`` columns, save it, and return its vectors."""
    initial_model = init_model(
        get_distinct_pairs(spark.read.parquet(feedback_path)), {DEFAULT_TRIAL: settings}
    )
    model = train_and_save(initial_model, VersionedFolder(spark, model_dir))
    return (
        degrees(model.pairs)
        .join(model.vectors(), ["side", "id"])
        .select("side", "id", "pairs", "vec")
    )


def model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the full interaction history and return its user and item vectors."""
    return run_model_fit(spark, table_path(data_dir, "rating_events"))


def factor_init(
    spark: SparkSession, data_dir: str, settings: Settings = BASELINE
) -> DataFrame:
    """Return the randomly initialized vectors for a fit on the interaction history."""
    return (
        init_model(read_history_pairs(spark, data_dir), {DEFAULT_TRIAL: settings})
        .vectors()
        .select("side", "id", "vec")
    )


def user_gram(
    spark: SparkSession, data_dir: str, settings: Settings = BASELINE
) -> DataFrame:
    """Compute the Gram matrix of the stored user vectors, which item updates use to account for unobserved pairs."""
    users, _, _ = read_ranking_inputs(spark, data_dir)
    return compute_gram_table(users.withColumn("c", F.lit(1.0)), settings.factors)


def item_gram_weighted(
    spark: SparkSession, data_dir: str, settings: Settings = BASELINE
) -> DataFrame:
    """Compute the stored items' weighted Gram matrix, which user updates use to account for unobserved pairs."""
    return compute_gram_table(
        read_stored_model(spark, data_dir, settings).items, settings.factors
    )


def training_loss(
    spark: SparkSession, data_dir: str, settings: Settings = BASELINE
) -> DataFrame:
    """Compute the stored model's loss over the full user-item matrix, broken down by term."""
    model = read_stored_model(spark, data_dir, settings)
    terms = compute_loss_terms(model)[DEFAULT_TRIAL]
    row = {
        "user_count": model.user_count,
        "item_count": model.item_count,
        **terms._asdict(),
        "loss": terms.loss,
    }
    loss_schema = (
        "observed_loss double, missing_loss double, reg_loss double, loss double"
    )
    return create_local_df(
        spark,
        [row],
        f"user_count bigint, item_count bigint, pairs bigint, {loss_schema}",
    )


def user_half_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = BASELINE
) -> DataFrame:
    """Update the stored user vectors once with the item vectors held fixed, and return their entries."""
    users = update_side(read_stored_model(spark, data_dir, settings), USER)
    return users.select(F.col("id").alias("user_id"), entries())


def item_half_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = BASELINE
) -> DataFrame:
    """Update the stored item vectors once with the user vectors held fixed, and return their entries."""
    items = update_side(read_stored_model(spark, data_dir, settings), ITEM)
    return items.select(F.col("id").alias("item_id"), entries())


def warm_start_fit(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = BASELINE,
    start_dir: str | None = None,
) -> DataFrame:
    """Warm-start from the stored vectors or the model in ``start_dir``, save a new version, and return its entries."""
    model = train_and_save(
        read_stored_model(spark, data_dir, settings, start_dir),
        VersionedFolder(spark, model_dir),
    )
    return model.vectors().select("side", "id", entries())


def warm_start_loss_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = replace(BASELINE, max_iter=10),
) -> DataFrame:
    """Return the loss and its trend for each iteration of a warm start, to show where training converges."""
    losses = [
        state.loss[DEFAULT_TRIAL]
        for state in iterate(read_stored_model(spark, data_dir, settings))
    ]
    rows = (
        {
            "iteration": iteration,
            "loss": loss,
            "trend": get_loss_trend_sign(loss, previous_loss),
        }
        for iteration, (loss, previous_loss) in enumerate(
            zip(losses, [math.inf, *losses]), start=1
        )
    )
    return create_local_df(spark, rows, "iteration int, loss double, trend string")


def retrain_on_new_positives(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = BASELINE,
    start_dir: str | None = None,
) -> DataFrame:
    """Retrain the stored model, or the one in ``start_dir``, on live event pairs only and return its vector entries."""
    model = read_stored_model(spark, data_dir, settings, start_dir)
    live_pairs = get_distinct_pairs(
        filter_complete_events(read_table(spark, data_dir, "live_events"))
    )
    pairs = materialize(
        model.known(live_pairs).selectExpr(*PAIR_COLUMNS, "false as fresh")
    )
    return train(replace(model, pairs=pairs)).vectors().select("side", "id", entries())


def model_snapshot(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = BASELINE,
) -> DataFrame:
    """Save the stored vectors, pairs, weights and id dictionary as a model version and summarize the reloaded model."""
    version = save_snapshot(
        VersionedFolder(spark, model_dir), read_stored_model(spark, data_dir, settings)
    )
    saved_model = load_model(version)
    join_keys = ["side", "id"]
    joined_df = (
        saved_model.vectors()
        .join(version.table("dictionary"), join_keys)
        .join(degrees(saved_model.pairs), join_keys, "left")
    )
    return joined_df.select(
        *join_keys,
        "idx",
        F.coalesce("pairs", F.lit(0)).alias("pairs"),
        F.when(F.col("side") == ITEM, F.col("c")).alias("c"),
        norm("vec").alias("norm"),
        F.size(F.filter("vec", lambda entry: F.abs(entry) == ENTRY_LIMIT)).alias(
            "at_limit"
        ),
    )


def _compute_run_fingerprint(model: Model) -> dict:
    """Return a training run's fingerprint: its settings and a checksum of its initial vectors and pairs."""
    vector_hashes = model.vectors().selectExpr("xxhash64(side, id, vec)")
    pair_hashes = model.pairs.selectExpr("xxhash64(*)")
    checksum = (
        vector_hashes.union(pair_hashes).toDF("hash").agg(F.bit_xor("hash")).first()[0]
    )
    return {"settings": asdict(model.settings), "checksum": checksum}
