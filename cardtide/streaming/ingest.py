"""Streaming jobs that ingest, clean and upsert incoming rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import cleaning, exports
from cardtide.sources import csv_files
from cardtide.sources.schemas import TRANSACTIONS, Entity
from cardtide.sources.table import Table, partition_by_month
from cardtide.sources.upserts import KeyedTable
from cardtide.sources.workspace import cached
from cardtide.streaming.runtime import (
    LiveTable,
    append_batch,
    deduplicate_by_digest,
    row_digest,
    start,
)


def load_lines(
    lines: DataFrame,
    out_dir: str,
    entity: Entity = TRANSACTIONS,
    every: str | None = None,
) -> LiveTable:
    """Append valid export lines from a stream to a raw table and quarantine invalid ones.

    The raw table keeps each row's ``line_id``. Invalid lines go to ``NAME_rejected`` with their file and line number.
    """
    return _start_load_stream(lines, lambda batch_df: batch_df, out_dir, entity, every)


def load_csv_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    entity: Entity = TRANSACTIONS,
    every: str | None = None,
) -> LiveTable:
    """Like ``load_lines``, but read the *.csv files that arrive in ``landing_dir`` under the raw table's name."""
    return _start_load_stream(
        csv_files.read_lines(spark.readStream, landing_dir),
        csv_files.number_lines,
        out_dir,
        entity,
        every,
    )


def _start_load_stream(
    stream_df: DataFrame,
    to_export_lines: Callable[[DataFrame], DataFrame],
    out_dir: str,
    entity: Entity,
    every: str | None,
) -> LiveTable:
    spark = stream_df.sparkSession
    raw_table = Table(spark, f"{out_dir}/{entity.name}")
    rejected_table = Table(spark, f"{out_dir}/{entity.name}_rejected")
    raw_table.create(exports.loaded_schema(entity))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            exports.classify_lines(to_export_lines(batch_df), [entity])
        ) as classified_df:
            append_batch(
                raw_table, exports.get_loaded_rows(classified_df, entity), batch_id
            )
            append_batch(
                rejected_table, exports.get_rejected_lines(classified_df), batch_id
            )

    return LiveTable(
        start(
            spark,
            stream_df.writeStream.foreachBatch(process_batch),
            raw_table.path,
            every,
        ),
        raw_table.read,
    )


def clean_rows(
    raw_df: DataFrame,
    out_dir: str,
    entity: Entity = TRANSACTIONS,
    every: str | None = None,
) -> LiveTable:
    """Deduplicate and cast a raw stream, appending each row to a Parquet table exactly once."""
    spark = raw_df.sparkSession
    path = f"{out_dir}/{entity.clean_name}_live"
    deduplicated_df = deduplicate_by_digest(
        cleaning.normalize_names(raw_df, entity),
        row_digest(entity.columns),
        *entity.columns,
    )
    cleaned_df = cleaning.convert_types(deduplicated_df, entity)
    query = start(
        spark,
        cleaned_df.writeStream.format("parquet").option("path", path),
        path,
        every,
    )
    return LiveTable(query, partial(spark.read.schema(cleaned_df.schema).parquet, path))


def apply_updates(
    raw_df: DataFrame,
    updates: DataFrame,
    out_dir: str,
    entity: Entity,
    every: str | None = None,
) -> LiveTable:
    """Initialize a table from cleaned raw data and upsert streaming updates, keeping the highest update_id per key.

    Rows that were never updated have a null update_id.
    """
    spark = raw_df.sparkSession
    table = Table(
        spark,
        f"{out_dir}/{entity.clean_name}_current",
        partition_by_month(entity.dated_by),
    )
    target_table = KeyedTable(table, [entity.key], "update_id")
    columns = [*entity.columns, "update_id"]
    if not table.exists():
        target_table.reset(cleaning.clean(raw_df, entity))
    changes = cleaning.convert_types(updates, entity).select(columns)
    writer = changes.writeStream.foreachBatch(
        lambda batch_df, _: target_table.merge(batch_df)
    )
    return LiveTable(start(spark, writer, table.path, every), target_table.read)
