"""Run a streaming query into a versioned folder with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacit.frames import spill
from tacit.sources.files import HadoopPath
from tacit.sources.tables import SCHEMAS
from tacit.sources.versions import Schema, Version, VersionedFolder, TableWrite


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and version retention settings for a file stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch; 0 reads all available files.
        interval_seconds: Polling interval for new files; 0 processes the available files and stops.
        keep_versions: Number of recent versions from this run to retain before expiring older ones; 0 retains all.
    """

    files_per_batch: int = 0
    interval_seconds: int = 0
    keep_versions: int = 100


@dataclass(frozen=True)
class BatchChanges:
    """The output of a micro-batch: writes keyed by table name, and version metadata (``notes``)."""

    writes: Mapping[str, TableWrite | DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class MicroBatch(NamedTuple):
    """A micro-batch and the base version it is applied to."""

    number: int
    rows: DataFrame
    version: Version

    def running_totals(
        self, table_name: str, batch_totals: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``batch_totals`` plus the stored totals for the same keys.

        If the table is clustered, it must be clustered by the last key column.
        """
        previous_totals = self.version.table(
            table_name, batch_totals.select(key_columns[-1])
        ).join(batch_totals, list(key_columns), "left_semi")
        sum_exprs = (
            F.sum(name).alias(name)
            for name in batch_totals.columns
            if name not in key_columns
        )
        return (
            batch_totals.unionByName(previous_totals.select(*batch_totals.columns))
            .groupBy(*key_columns)
            .agg(*sum_exprs)
        )


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str | None,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream the files in ``path`` as Parquet with the named table's schema, or as text lines if no table is given."""
    reader = (
        spark.readStream.schema(SCHEMAS[table_name]).format("parquet")
        if table_name
        else spark.readStream.format("text")
    )
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.load(
        f"{path[:-1]}[{path[-1]}]" if HadoopPath(spark, path).is_file() else path
    )


def read_feed_stream(
    spark: SparkSession, feed_path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the live feed, deduplicated by ``event_id`` with no watermark, so events and duplicates may arrive arbitrarily late."""
    return read_file_stream(
        spark, feed_path, "live_events", trigger_config
    ).dropDuplicates(["event_id"])


def open_output_folder(
    spark: SparkSession,
    output_dir: str | None,
    start: Callable[[], Mapping[str, TableWrite | DataFrame | Schema]],
) -> VersionedFolder:
    """Open a stream's output folder, initializing it on first use with the tables returned by ``start``."""
    folder = VersionedFolder(spark, output_dir)
    if folder.latest() is None:
        folder.publish(**start())
    return folder


def run_stream(
    stream_df: DataFrame,
    folder: VersionedFolder,
    process_batch: Callable[[MicroBatch], BatchChanges],
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> Version:
    """Publish one version per micro-batch and return the latest. The folder must already have an initial version.

    Writes are idempotent: each version records its batch id, so a batch that Spark replays after a restart is skipped.
    """
    spark, folder = folder.spark, VersionedFolder(
        folder.spark, folder.root, trigger_config.keep_versions
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be fully consumed, or the stream's state would not be committed. Reading it
        # back in the caller's session also restores adaptive query execution, which stateful streams disable.
        batch_df = spill(batch_df, spark)
        version = folder.latest()
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if version.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{folder.root} was fed by a stream whose checkpoint is gone; start a new folder"
            )
        if batch_id > version.notes.get("batch", -1):
            changes = process_batch(MicroBatch(batch_id, batch_df, version))
            folder.publish(
                {**changes.notes, "stream_id": stream_id, "batch": batch_id},
                **changes.writes,
            )

    interval_seconds = trigger_config.interval_seconds
    trigger_options = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode(mode)
        .trigger(**trigger_options)
    )
    writer.option(
        "checkpointLocation", f"{folder.root}/_stream"
    ).start().awaitTermination()
    return folder.latest()
