"""Streaming jobs for a deployed model: online updates, monitoring and serving recommendations.

Each stream first persists its lookup tables, clustered by id, and tiles the item catalogue. A micro-batch then reads
only the part of those tables that contains its own users and items.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import (
    CountedFrame,
    materialize_with_count,
    create_local_df,
    union_by_name,
)
from tacit.functions.numbers import HOUR
from tacit.operators.evaluation import (
    METRICS_SCHEMA,
    RANK_DECIMALS,
    count_events_per_pair,
    find_hit_pairs,
    add_known_flags,
    metric_columns,
    hit_aggregates,
    aggregate_hits,
)
from tacit.operators.interactions import (
    ITEM,
    PAIR_COLUMNS,
    ENTITY_TYPES,
    to_bidirectional_edges,
    filter_complete_events,
    degrees,
    get_distinct_pairs,
    with_arrival_order,
)
from tacit.operators.model import DEFAULT_TRIAL, Model
from tacit.operators.online import learn
from tacit.operators.ranking import ItemCatalogue, recommend, tile_catalogue
from tacit.operators.requests import answer_requests_as_of, with_default_k
from tacit.plans.inputs import read_stored_model, read_ranking_inputs
from tacit.settings import BASELINE, TaskLimits
from tacit.sources.models import (
    ensure_indexed,
    load_indexed_model,
    load_model,
    build_model_upserts,
    save_indexed_model,
)
from tacit.sources.tables import table_path
from tacit.sources.versions import Version, VersionedFolder, TableWrite
from tacit.streaming.runner import (
    MicroBatch,
    BatchChanges,
    TriggerConfig,
    open_output_folder,
    run_stream,
    read_file_stream,
    read_feed_stream,
)
from tacit.threads import run_concurrently

VECTOR_KEY = ["side", "id"]
UPDATE_TABLES = {
    "event_counts": "side string, id bigint, events bigint",
    "batch_metrics": f"batch bigint, events bigint, {METRICS_SCHEMA}",
}
HOURLY_SCHEMA = f"hour_start bigint, events bigint, cold_events bigint, gain double, {METRICS_SCHEMA}"


class IncrementalCatalogue:
    """Tiled item catalogue for a changing model, rebuilt only when the changed items exceed the tile size."""

    def __init__(self) -> None:
        self._tiled: ItemCatalogue | None = None
        self._moved: CountedFrame | None = None

    def of(self, model: Model) -> ItemCatalogue:
        """Return the model's catalogue. All item changes since the last call must have been passed to ``record``."""
        if (
            self._tiled is None
            or self._moved
            and self._moved.total > TaskLimits.of(model.items.sparkSession).tile_items
        ):
            self._tiled, self._moved = tile_catalogue(model.items), None
        return self._tiled.with_changes(self._moved) if self._moved else self._tiled

    def record(self, changed_items: DataFrame) -> None:
        """Record inserted or updated items, keeping the latest row for each id."""
        if self._moved:
            changed_items = changed_items.unionByName(
                self._moved.rows.join(changed_items, "id", "left_anti")
            )
        self._moved = materialize_with_count(changed_items)


def run_model_update(
    spark: SparkSession,
    feed_path: str,
    model_dir: str,
    w_new: float = BASELINE.w_new,
    online_iter: int = BASELINE.online_iter,
    top_k: int = BASELINE.top_k,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the model in ``model_dir`` from the feed, publishing one version per micro-batch.

    The model is evaluated on each batch before training on it, and the metrics are appended to ``batch_metrics``.
    Returns every user and item with its event and pair counts, and whether the stream added it.
    """
    folder = VersionedFolder(spark, model_dir)
    latest_version = ensure_indexed(folder)
    catalogue = IncrementalCatalogue()
    if "stream_start" not in latest_version.notes:
        folder.publish({"stream_start": latest_version.number}, **UPDATE_TABLES)

    def evaluate_and_train(batch: MicroBatch) -> BatchChanges:
        saved_model = load_indexed_model(batch.version)
        events = batch.rows
        settings = replace(
            saved_model.settings, w_new=w_new, online_iter=online_iter, top_k=top_k
        )
        model = replace(saved_model, trials={DEFAULT_TRIAL: settings})
        hits, update = run_concurrently(
            lambda: aggregate_hits(
                find_hit_pairs(
                    model, events, RANK_DECIMALS, catalogue=catalogue.of(model)
                )
            ),
            lambda: learn(model, events, totals=model.totals),
        )
        if update is None:
            return BatchChanges()
        catalogue.record(update.moved[ITEM])
        metrics_row = {
            "batch": batch.number,
            "events": update.event_count,
            **hits[DEFAULT_TRIAL].metrics(update.event_count),
        }
        event_counts = (
            to_bidirectional_edges(events)
            .groupBy(*VECTOR_KEY)
            .agg(F.count("*").alias("events"))
        )
        metadata, writes = build_model_upserts(batch.version, update)
        writes["batch_metrics"] = TableWrite(
            create_local_df(spark, [metrics_row], UPDATE_TABLES["batch_metrics"]),
            append=True,
        )
        event_counts = batch.running_totals("event_counts", event_counts, VECTOR_KEY)
        return BatchChanges(
            writes
            | {
                "event_counts": TableWrite(
                    event_counts, key=VECTOR_KEY, cluster_by="id"
                )
            },
            metadata,
        )

    feed = with_arrival_order(
        filter_complete_events(read_feed_stream(spark, feed_path, pace))
    )
    version = run_stream(feed, folder, evaluate_and_train, pace)
    model = load_model(version)
    initial_model = load_model(folder.version(version.notes["stream_start"]))
    return (
        model.vectors()
        .join(
            initial_model.vectors().selectExpr(*VECTOR_KEY, "false as is_new"),
            VECTOR_KEY,
            "left",
        )
        .join(version.table("event_counts"), VECTOR_KEY, "left")
        .join(degrees(model.pairs), VECTOR_KEY, "left")
        .fillna({"is_new": True, "events": 0, "pairs": 0})
        .select(*VECTOR_KEY, "is_new", "events", "pairs", "vec")
    )


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's vectors after applying streaming updates from the live feed."""
    initial_version = save_indexed_model(
        VersionedFolder(spark), read_stored_model(spark, data_dir)
    )
    return run_model_update(
        spark, table_path(data_dir, "live_events"), initial_version.root
    )


def stream_ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    pace: TriggerConfig = TriggerConfig(),
    model_dir: str | None = None,
) -> DataFrame:
    """Compute hit rate and NDCG of the stored model's recommendations (``lists``) per event-time hour.

    Late events are never dropped: the row for their hour is upserted into ``hourly``. If ``model_dir`` is set, the
    recommendations come from the model saved there when the stream first starts.
    """

    def build_initial_tables() -> dict[str, TableWrite | str]:
        users, items, history = read_ranking_inputs(spark, data_dir, model_dir)
        known_id_writes = {
            f"{side}s": TableWrite(df.select("id"), cluster_by="id")
            for side, df in zip(ENTITY_TYPES, (users, items))
        }
        recommendations_write = TableWrite(
            recommend(users, items, history, k), cluster_by="user_id"
        )
        return {
            "lists": recommendations_write,
            "hourly": HOURLY_SCHEMA,
            **known_id_writes,
        }

    def upsert_hourly_metrics(batch: MicroBatch) -> BatchChanges:
        pairs = count_events_per_pair(
            batch.rows.selectExpr(
                *PAIR_COLUMNS, f"ts - pmod(ts, {HOUR}) as hour_start"
            ),
            "hour_start",
        )
        recommendations = batch.version.table("lists", batch.rows.select("user_id"))
        known_ids = (
            batch.version.table(f"{side}s", batch.rows.select(f"{side}_id"))
            for side in ENTITY_TYPES
        )
        ranked_pairs = add_known_flags(
            pairs.join(recommendations, PAIR_COLUMNS, "left"), *known_ids
        )
        cold_start_count = F.expr(
            "sum(if(known_user and known_item, 0, events)) as cold_events"
        )
        batch_totals = ranked_pairs.groupBy("hour_start").agg(
            *hit_aggregates(), cold_start_count
        )
        hourly_metrics = batch.running_totals("hourly", batch_totals, ["hour_start"])
        hourly_metrics = hourly_metrics.select(
            "hour_start", "events", "cold_events", "gain", "hits", *metric_columns()
        )
        return BatchChanges({"hourly": TableWrite(hourly_metrics, key=["hour_start"])})

    events = filter_complete_events(
        read_feed_stream(spark, table_path(data_dir, "live_events"), pace)
    )
    return (
        run_stream(
            events,
            open_output_folder(spark, output_dir, build_initial_tables),
            upsert_hourly_metrics,
            pace,
        )
        .table("hourly")
        .drop("gain")
    )


def stream_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model_dir: str | None = None,
) -> DataFrame:
    """Append one response per request to ``answers``, excluding items the user had seen as of the request time.

    Uses the stored vectors, or those saved in ``model_dir`` when the stream first starts. The live feed may keep
    growing: its new files are ingested before each batch.
    """

    def build_initial_tables() -> dict[str, TableWrite | str]:
        users, items, history = read_ranking_inputs(spark, data_dir, model_dir)
        return {
            "users": TableWrite(users, cluster_by="id"),
            "items": TableWrite(items, cluster_by="id"),
            "history": TableWrite(get_distinct_pairs(history), cluster_by="user_id"),
            "answers": "request_id bigint, user_id bigint, item_list array<bigint>",
        }

    folder = open_output_folder(spark, output_dir, build_initial_tables)
    get_catalogue = cache(lambda: tile_catalogue(folder.current().table("items")))

    def serve_requests(batch: MicroBatch) -> BatchChanges:
        feed_version = _ingest_new_feed_files(
            spark, table_path(data_dir, "live_events"), f"{folder.root}/feed"
        )
        user_ids = batch.rows.select("user_id")
        read_table = batch.version.table
        seen_pairs = union_by_name(
            read_table("history", user_ids), feed_version.table("sightings", user_ids)
        )
        responses = answer_requests_as_of(
            batch.rows,
            read_table("users", user_ids),
            get_catalogue(),
            seen_pairs,
            partial(read_table, "items"),
        )
        return BatchChanges({"answers": TableWrite(responses, append=True)})

    raw_requests = read_file_stream(
        spark, table_path(data_dir, "rec_requests"), "rec_requests", pace
    )
    requests = with_default_k(raw_requests.dropDuplicates(["request_id"]))
    return run_stream(requests, folder, serve_requests, pace).table("answers")


def _ingest_new_feed_files(spark: SparkSession, feed_path: str, root: str) -> Version:
    """Append events from feed files added since the last call to the ``sightings`` table, clustered by user."""
    feed = filter_complete_events(
        read_file_stream(spark, feed_path, "live_events", TriggerConfig())
    ).selectExpr(*PAIR_COLUMNS, "received_ts as seen_ts")

    def append_batch(batch: MicroBatch) -> BatchChanges:
        return BatchChanges(
            {"sightings": TableWrite(batch.rows, append=True, cluster_by="user_id")}
        )

    return run_stream(
        feed,
        open_output_folder(spark, root, lambda: {"sightings": feed.schema}),
        append_batch,
        TriggerConfig(),
    )
