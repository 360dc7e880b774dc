"""Helpers for reading task input, shuffle and memory metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def rows_per_task(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[int]:
    """Run ``action``, logging events to a new ``log_dir``, and return the shuffle records read per task."""
    return [
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in _collect_task_metrics(spark, log_dir, action)
    ]


def rows_scanned(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total number of rows read from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def bytes_shuffled(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total shuffle bytes written."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def shuffle_rows_per_scan_task(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle records written by each file scan task."""
    scan_tasks = [
        task
        for task in _collect_task_metrics(spark, log_dir, action)
        if task["Input Metrics"]["Records Read"]
    ]
    return [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in scan_tasks
    ]


def peak_task_memory(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the peak execution memory (sorts, aggregations, joins) of any task, in bytes."""
    return max(
        task["Peak Execution Memory"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
