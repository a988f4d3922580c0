"""Measure the scan and shuffle volume of Spark jobs using a dedicated event log."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def traffic(spark, folder):
    """Yield a Counter of I/O metrics for the jobs run in the ``with`` block, populated on exit.

    ``scanned`` counts input rows in stages that read files, and ``read`` counts rows from files and checkpoints.
    ``shuffled`` and ``shuffled_bytes`` are the total shuffle rows and bytes written, and ``largest_shuffle`` is
    the maximum shuffle bytes written by a single stage.
    """
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_name = uuid.uuid4().hex
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    io_stats = Counter()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield io_stats
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (folder / log_name).read_bytes().splitlines()))
    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    scan_stage_ids = {
        stage["Stage ID"]
        for stage in stages
        if any(rdd["Name"] == "FileScanRDD" for rdd in stage["RDD Info"])
    }
    shuffle_bytes_by_stage = Counter()
    for event in events:
        if metrics := event.get("Task Metrics"):
            io_stats["scanned"] += metrics["Input Metrics"]["Records Read"] * (
                event["Stage ID"] in scan_stage_ids
            )
            io_stats["read"] += metrics["Input Metrics"]["Records Read"]
            io_stats["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            io_stats["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_bytes_by_stage[event["Stage ID"]] += metrics[
                "Shuffle Write Metrics"
            ]["Shuffle Bytes Written"]
    io_stats["largest_shuffle"] = max(shuffle_bytes_by_stage.values(), default=0)
