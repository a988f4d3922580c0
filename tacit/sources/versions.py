"""Versioned Parquet tables with atomic commits.

A writer first writes its rows to new directories, called *layers*, and then commits a small manifest that lists
the layers of every table. Readers use the latest manifest, so they never see a partial write, an interrupted write
leaves the previous version current, and earlier versions stay readable. Concurrent writers to one folder are not
supported. Nothing is deleted, except that a long-running writer can expire the versions it published itself.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import deque
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tacit.frames import (
    CountedFrame,
    materialize_with_count,
    create_local_df,
    union_by_name,
)
from tacit.session import new_scratch_path
from tacit.sources.files import HadoopPath
from tacit.threads import run_concurrently

Schema = StructType | str

# Compaction fan-in: this many layers of the same tier are merged into one, limiting read and write amplification.
FOLD = 8

# In an upsert layer, true for tombstone rows, which mark a key's earlier rows as deleted.
TOMBSTONE_COLUMN = "_gone"

# A clustered layer has one directory per hash bucket of its key. The bucket count is a power of two up to MOST_BUCKETS.
BUCKET, MOST_BUCKETS = "key_bucket", 1 << 14

# Lookups of up to this many ids are pushed down to the Parquet reader as a predicate.
MAX_PUSHDOWN_IDS = 256

# Marker file in a plain table's directory that records its original layer path.
LAYER_MARKER = "_layer"


@dataclass(frozen=True)
class TableWrite:
    """The rows to write to one table, with their write mode (overwrite, append or upsert) and file layout.

    Attributes:
        rows: The rows to write.
        key: Upsert key columns. If set, the rows replace all existing rows with the same key.
        covers: Keys whose existing rows an upsert deletes even if it has no replacement rows for them.
        append: Without a key, append to the table instead of overwriting it.
        partition_by: Partition columns, written as directories named ``by_<column>``.
        cluster_by: An id column to hash-bucket the files by, so that a few ids can be looked up without
            a full table scan. Later upserts and appends inherit it.
        plain: Expose an overwritten table at ``<root>/<name>`` for any Parquet reader, until the table next changes.
        total: The row count, if the rows are cheap to read again. They are then bucketed without a checkpoint.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    covers: DataFrame | None = None
    append: bool = False
    partition_by: Sequence[str] = ()
    cluster_by: str | None = None
    plain: bool = False
    total: int | None = None


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a folder: its tables and the writer-supplied metadata in ``notes``."""

    spark: SparkSession
    root: str
    number: int
    tables: Mapping[str, Mapping[str, Any]]
    notes: Mapping[str, Any]

    def table(self, name: str, lookup_ids: DataFrame | None = None) -> DataFrame:
        """Read a table as of this version.

        For a clustered table, the single-column ``lookup_ids`` prunes the scan. The result may still include other ids.
        """
        entry = self.tables[name]
        max_buckets = max(
            (layer.get("buckets", 1) for layer in entry["layers"]), default=1
        )
        if lookup_ids is None or max_buckets == 1:
            layers = self.layers(name, entry["layers"])
        else:
            buckets, predicate = _build_id_lookup_filter(
                lookup_ids.toDF(entry["cluster_by"]), max_buckets
            )
            layers = [
                df.filter(predicate)
                for df in self.layers(name, entry["layers"], buckets)
            ]
        if not layers:
            return create_local_df(self.spark, [], StructType.fromJson(entry["schema"]))
        return (
            _merge_layers(layers, entry["key"])
            .filter(f"{TOMBSTONE_COLUMN} is null")
            .drop(TOMBSTONE_COLUMN)
        )

    def layers(
        self,
        name: str,
        layers: Sequence[Mapping[str, Any]],
        buckets: Collection[int] | None = None,
    ) -> list[DataFrame]:
        """Read the given layers unmerged, optionally pruned to ``buckets`` of the table's finest bucketing."""
        schema = StructType.fromJson(self.tables[name]["schema"]).add(
            TOMBSTONE_COLUMN, "boolean"
        )
        layer_dfs = []
        for layer in layers:
            path = f"{self.root}/{layer['path']}"
            if layer.get("plain") and not HadoopPath(self.spark, path).exists():
                path = f"{self.root}/{name}"
            elif buckets is not None and layer.get("buckets", 1) > 1:
                path += f"/{BUCKET}={{{','.join({str(bucket % layer['buckets']) for bucket in buckets})}}}"
                if not HadoopPath(self.spark, path).matches_any():
                    continue
            layer_dfs.append(
                self.spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
            )
        return layer_dfs

    def paths(self) -> set[str]:
        """Return the layer paths of all tables in this version."""
        return {
            layer["path"] for entry in self.tables.values() for layer in entry["layers"]
        }


class VersionedFolder:
    """A directory of tables that are committed together. ``root`` defaults to a new scratch directory.

    With ``keep``, only that many of the latest versions published by this instance are retained. It deletes its
    older manifests and any layers it wrote that no retained version references.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, keep: int = 0
    ) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        self._keep = keep
        self._own_versions: deque[Version] = deque()
        self._own_layers: set[str] = set()

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        manifest_name = self._location("_versions").last_name()
        return (
            self.version(int(manifest_name.removesuffix(".json")))
            if manifest_name
            else None
        )

    def current(self) -> Version:
        """Return the latest committed version. Raises ``FileNotFoundError`` if there is none."""
        if (latest := self.latest()) is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return latest

    def version(self, number: int) -> Version:
        """Load a version by number. Version numbers start at 1."""
        return Version(
            self.spark,
            self.root,
            number,
            **json.loads(self._manifest(number).read_text()),
        )

    def publish(
        self,
        notes: Mapping[str, Any] | None = None,
        **tables: TableWrite | DataFrame | Schema,
    ) -> Version:
        """Write and commit the next version. Omitted tables and ``notes`` keys carry over from the previous one.

        A DataFrame overwrites its table, and a schema declares an empty table.
        """
        previous = self.latest() or Version(self.spark, self.root, 0, {}, {})
        entries = run_concurrently(
            *(
                partial(self._write, previous, name, content)
                for name, content in tables.items()
            )
        )
        all_tables = {**previous.tables, **dict(zip(tables, entries))}
        return self._commit(previous, all_tables, {**previous.notes, **(notes or {})})

    def restore(self, version: Version, notes: Mapping[str, Any]) -> Version:
        """Roll back by recommitting ``version`` with ``notes`` merged into its metadata. No rows are written."""
        return self._commit(self.current(), version.tables, {**version.notes, **notes})

    def _location(self, path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{path}")

    def _manifest(self, number: int) -> HadoopPath:
        return self._location(f"_versions/{number:010d}.json")

    def _commit(
        self, previous: Version, tables: Mapping[str, Any], notes: Mapping[str, Any]
    ) -> Version:
        version = Version(self.spark, self.root, previous.number + 1, tables, notes)
        self._manifest(version.number).create_text(
            json.dumps({"tables": tables, "notes": notes}, indent=1)
        )
        for name, entry in tables.items():
            if entry != previous.tables.get(name):
                self._show(name, entry["layers"])
        if self._keep:
            self._own_versions.append(version)
        if len(self._own_versions) > self._keep:
            expired_version = self._own_versions.popleft()
            self._manifest(expired_version.number).remove()
            for path in self._own_layers & expired_version.paths().difference(
                *map(Version.paths, self._own_versions)
            ):
                self._location(path).remove()
                self._own_layers.remove(path)
        return version

    def _show(self, name: str, layers: Sequence[Mapping[str, Any]]) -> None:
        """Move the layer at ``<root>/<name>`` back to its original path, then move in the new plain table, if any."""
        if (marker := self._location(f"{name}/{LAYER_MARKER}")).exists():
            self._location(name).move_to(self._location(marker.read_text()))
        if len(layers) == 1 and layers[0].get("plain"):
            self._location(layers[0]["path"]).move_to(self._location(name))

    def _write(
        self, previous: Version, name: str, content: TableWrite | DataFrame | Schema
    ) -> dict[str, Any]:
        if isinstance(content, Schema):
            schema = (
                StructType.fromDDL(content) if isinstance(content, str) else content
            )
            return {"schema": schema.jsonValue(), "key": [], "layers": []}
        write = content if isinstance(content, TableWrite) else TableWrite(content)
        if (
            write.plain
            and self._location(name).exists()
            and not self._location(f"{name}/{LAYER_MARKER}").exists()
        ):
            raise FileExistsError(f"{self.root}/{name} is not a table of this folder")
        rows = write.rows
        is_incremental = bool(write.key or write.append)
        if write.covers is not None:
            rows = union_by_name(
                rows, write.covers.withColumn(TOMBSTONE_COLUMN, F.lit(True))
            )

        # Tiered compaction: each layer records how many writes it holds. An overwrite counts 0 and is never compacted.
        previous_entry = previous.tables.get(name, {}) if is_incremental else {}
        retained_layers, write_count, layers_to_compact = (
            previous_entry.get("layers", []),
            int(is_incremental),
            [],
        )
        while [layer["writes"] for layer in retained_layers[1 - FOLD :]] == [
            write_count
        ] * (FOLD - 1):
            retained_layers, layers_to_compact, write_count = (
                retained_layers[: 1 - FOLD],
                retained_layers[1 - FOLD :] + layers_to_compact,
                write_count * FOLD,
            )
        if layers_to_compact:
            rows = _merge_layers(
                [*previous.layers(name, layers_to_compact), rows], write.key
            )

        cluster_by = write.cluster_by or previous_entry.get("cluster_by")
        buckets = 1
        if cluster_by:
            counted_frame = (
                materialize_with_count(rows)
                if write.total is None or layers_to_compact
                else CountedFrame(rows, write.total)
            )
            rows, buckets = _assign_buckets(*counted_frame, cluster_by)
        # Partition paths cannot distinguish an empty string from null, so partition by copies and keep the originals.
        partition_exprs = {
            f"by_{column}": F.col(column) for column in write.partition_by
        }
        path = f"_layers/{name}/{previous.number + 1:010d}-{uuid.uuid4().hex[:8]}"
        partition_columns = (
            [*partition_exprs, BUCKET] if buckets > 1 else list(partition_exprs)
        )
        rows.withColumns(partition_exprs).write.parquet(
            f"{self.root}/{path}", partitionBy=partition_columns or None
        )
        self._own_layers.add(path)
        if write.plain:
            self._location(f"{path}/{LAYER_MARKER}").create_text(path)
        layers = [
            *retained_layers,
            {
                "path": path,
                "writes": write_count,
                "buckets": buckets,
                "plain": write.plain,
            },
        ]
        layout = {"key": list(write.key), "cluster_by": cluster_by, "layers": layers}
        return {"schema": write.rows.schema.jsonValue(), **layout}


def publish_table(name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Overwrite the plain Parquet table ``<output_dir>/<name>`` and return it reloaded from storage."""
    return (
        VersionedFolder(rows.sparkSession, output_dir)
        .publish(**{name: TableWrite(rows, plain=True)})
        .table(name)
    )


def _bucket_sql(column: str, buckets: int) -> str:
    return f"int(pmod(xxhash64(bigint({column})), {buckets}))"


def _build_id_lookup_filter(ids: DataFrame, buckets: int) -> tuple[set[int], str]:
    """Return the buckets of ``ids`` and a matching predicate. Small id sets are inlined for Parquet page skipping."""
    (column,), ids = ids.columns, ids.dropna()
    bucket_by_value = dict(
        ids.distinct()
        .selectExpr(column, _bucket_sql(column, buckets))
        .take(MAX_PUSHDOWN_IDS + 1)
    )
    if len(bucket_by_value) > MAX_PUSHDOWN_IDS:
        column = _bucket_sql(column, buckets)
        bucket_by_value = {
            bucket: bucket for (bucket,) in ids.selectExpr(column).distinct().collect()
        }
    return set(bucket_by_value.values()), (
        f"{column} in ({', '.join(map(str, bucket_by_value))})"
        if bucket_by_value
        else "false"
    )


def _assign_buckets(rows: DataFrame, total: int, column: str) -> tuple[DataFrame, int]:
    """Return the hash-bucketed rows and the bucket count. Bucket count and size both scale with ``sqrt(total)``."""
    buckets = min(1 << (math.isqrt(total) // 16).bit_length(), MOST_BUCKETS)
    if buckets == 1:
        return rows, 1
    # Also range-partition on a hash of the whole row, so a bucket skewed by a hot id can be written by many tasks.
    bucketed_df = rows.selectExpr("*", f"{_bucket_sql(column, buckets)} as {BUCKET}")
    return (
        bucketed_df.repartitionByRange(
            BUCKET, F.xxhash64(*rows.columns)
        ).sortWithinPartitions(BUCKET, column),
        buckets,
    )


def _merge_layers(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union the layers. With ``key``, keep only each key's rows from its latest layer, using null-safe equality."""
    if len(layers) == 1 or not key:
        return union_by_name(*layers)
    base_df, updates_df = layers[0], layers[1]
    if len(layers) > 2:
        deltas_df = union_by_name(
            *(
                df.withColumn("_layer", F.lit(index))
                for index, df in enumerate(layers[1:])
            )
        )
        is_latest = F.col("_layer") == F.max("_layer").over(Window.partitionBy(*key))
        updates_df = (
            deltas_df.withColumn("_last", is_latest)
            .filter("_last")
            .drop("_layer", "_last")
        )
    join_condition = F.expr(
        " and ".join(f"base.{name} <=> newer.{name}" for name in key)
    )
    return union_by_name(
        base_df.alias("base").join(
            updates_df.alias("newer"), join_condition, "left_anti"
        ),
        updates_df,
    )
