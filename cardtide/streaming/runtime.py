"""Helpers for reading, deduplicating and starting Structured Streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardtide.functions.text import pack_columns
from cardtide.sources.schemas import Input
from cardtide.sources.table import Table
from cardtide.sources.upserts import KeyedTable
from cardtide.sources.workspace import is_local

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    # Commit each micro-batch by uploading a changelog instead of a state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra lookup per row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, source_dir: str, table: Input, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 digest of the given columns, used as the row's key in the state store."""
    return F.unhex(F.sha2(pack_columns(columns), 256))


def deduplicate_by_digest(
    df: DataFrame, digest: Column, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` from the first row for each digest. Only those columns and the digest are shuffled.

    Unlike a batch ``distinct``, streaming ``dropDuplicates`` has no map-side combine, so all duplicates of a
    hot key would go to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column(0)
            yield batch.take(pc.index_in(digests.unique(), digests))

    keyed_df = df.select(digest.alias("_digest"), *columns)
    return (
        keyed_df.mapInArrow(deduplicate_batches, keyed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with its checkpoint next to its table, defaulting to the off-heap RocksDB state store."""
    writer = writer.option("checkpointLocation", f"{table_path}_checkpoint")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced and each is a RocksDB instance; 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config on start, so the original config can be restored afterwards.
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_batch(
    table: Table, batch_df: DataFrame, batch_id: int, bundle: int = 100
) -> None:
    """Append a micro-batch exactly once, compacting every ``bundle`` batches into one part with larger files."""
    previous_parts = {
        name for name in table.version().parts if name.startswith("batch-")
    } - {f"batch-{batch_id}"}
    if len(previous_parts) >= bundle:
        table.put(
            f"before-{batch_id}", table.read(previous_parts), dropping=previous_parts
        )
    table.put(f"batch-{batch_id}", batch_df)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the batch ID column, which lets rows from later batches supersede earlier ones."""
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))


def upsert_changes(
    aggregate_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    trigger_interval: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each micro-batch."""
    target = KeyedTable(table, keys, BATCH_ID_COLUMN)
    table.create(with_batch_id(finalize(aggregate_df), 0).schema)
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: target.merge(
            with_batch_id(finalize(batch_df), batch_id)
        )
    )
    return LiveTable(
        start(table.spark, writer, table.path, trigger_interval),
        lambda: target.read().drop(BATCH_ID_COLUMN),
    )
