"""Spark session setup and shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize joins skewed by a hot user or item, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state for every key, which does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Training reruns the same few query plans, so cache their generated code and clean up old checkpoints.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics are delivered as listener events, which are dropped if the queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
}

_init_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. ``master`` defaults to spark-submit's setting."""
    builder = SparkSession.builder.appName("tacit").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_executor_cores(spark: SparkSession) -> int:
    """Return the maximum number of concurrent tasks per executor."""
    return int(spark.conf.get("spark.executor.cores", None) or get_total_cores(spark))


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for large stages: the greater of total cores and shuffle partitions."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_scratch_root(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _init_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tacit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
