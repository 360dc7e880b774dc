"""Checkpoint and stage intermediate results in shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardtide.session import default_setting
from cardtide.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MAX_OPEN_FILES = 32


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardtide-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_checkpoint_dir(spark)}/cardtide-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory.

    Use this for aggregates read by several downstream steps, each of which would otherwise rescan the
    underlying transactions, and to truncate lineage in loops.
    """
    spark = rows.sparkSession
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark)).path
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{checkpoint_dir}/"):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def write_parquet(
    rows: DataFrame, path: str, partition_by: list[str] | None = None, **options
) -> None:
    """Write a new Parquet directory. Tasks keep a file open per partition and sort only past the open-file limit."""
    writer = rows.write.options(**options)
    if not partition_by:
        writer.parquet(path)
        return
    with default_setting(
        rows.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_MAX_OPEN_FILES),
    ):
        writer.parquet(path, partitionBy=partition_by)


def stage(rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Like ``materialize``, but for large data: Parquet is several times smaller and supports column pruning."""
    path = resolve_output_dir(rows.sparkSession)
    write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
