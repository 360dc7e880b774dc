"""Helpers for configuring a Spark session and running independent actions concurrently."""

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from math import ceil
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results; the jobs run on any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The largest aggregations deduplicate nearly unique rows, where a first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Jobs share most of their stages, so a larger codegen cache avoids recompiling generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 500_000

_MAX_PARALLEL_ACTIONS = 8
_SHUFFLED_BYTES_PER_ROW = 16

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("cardtide").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config unless it is already set. The default is unset when the last thread exits."""
    key = (spark, name)
    with _defaults_lock:
        if (
            is_default := key in _default_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _default_ref_counts[key] += 1
    try:
        yield
    finally:
        if is_default:
            with _defaults_lock:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[bool]:
    """Temporarily size partitions so that each task processes about ROWS_PER_TASK of the stored ``rows``.

    Spark sizes tasks by compressed bytes, but a narrow row is ten times larger in a hash table. High-cardinality
    aggregations would therefore need increasing amounts of memory and eventually spill. A task still reads
    at least one Parquet row group, and explicit session settings are not overridden.
    Yields whether the required number of tasks exceeds the session's default parallelism.
    """
    spark = rows.sparkSession
    num_tasks = ceil(rows.count() / ROWS_PER_TASK)
    partition_settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_tasks, get_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": ROWS_PER_TASK
        * _SHUFFLED_BYTES_PER_ROW,
    }
    exceeds_parallelism = num_tasks > spark.sparkContext.defaultParallelism
    with ExitStack() as stack:
        if exceeds_parallelism:
            for name, value in partition_settings.items():
                stack.enter_context(default_setting(spark, name, str(value)))
        yield exceeds_parallelism


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' PYTHONPATH.

    This is sufficient in local mode or with a shared installation. Otherwise, ship the package with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).absolute().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Results are returned in input order. If an action fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
