"""Write a corpus as size-balanced shards that co-locate each group of documents::

    <path>/documents/shard=<n>/*.parquet   rows with their size and a row id that increases within each shard
    <path>/manifest/                       one row per file: shard, row count, bytes and slot of its first row

Shards span multiple files, so no single task has to process a whole shard or a very large group. The manifest
is written last: output without one is incomplete.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardtide.llm.documents import text_or_empty
from cardtide.llm.minimax import minimax_partition
from cardtide.sources.files import Folder

# Per-row overhead for the id, in addition to the text.
ROW_BYTES = 8

# A row id stores the position within the partition in these low bits, and the partition id above them.
_POSITION_BITS = 33


def _assign_shard(key: Column, boundaries: Sequence, first_shard: int = 0) -> Column:
    """Build a binary search expression that counts the ``boundaries`` less than or equal to ``key``."""
    if not boundaries:
        return F.lit(first_shard)
    mid = len(boundaries) // 2
    upper_branch = _assign_shard(key, boundaries[mid + 1 :], first_shard + mid + 1)
    return F.when(key >= F.lit(boundaries[mid]), upper_branch).otherwise(
        _assign_shard(key, boundaries[:mid], first_shard)
    )


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(Folder(spark, path).read_text("schema.json"))
    )
    return spark.read.schema(schema).parquet(f"{path}/documents")


def _extract_partition_id(row_id: Column) -> Column:
    return F.shiftright(row_id, _POSITION_BITS)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group_by: Column | None = None
) -> int:
    """Write all rows to a new ``path`` as shards 0 to ``num_shards`` - 1, and return the largest shard size.

    Row size is the text's UTF-8 length (zero if null) plus ``ROW_BYTES``. Rows are range-partitioned on
    ``group_by``, nulls first, with boundaries that minimise the largest shard without splitting a group. The
    default key is a hash of the text (null is treated as empty), which co-locates identical texts and
    pseudo-randomises the corpus order. Each group is sorted by ``doc_id``, and duplicate rows are kept.
    Trailing shards may be empty if groups are few or very large. All columns are preserved except ``size``,
    ``shard`` and ``slot``, which are overwritten.
    """
    spark = docs.sparkSession
    key = F.unhex(F.md5(text_or_empty(docs))) if group_by is None else group_by
    row_size = F.octet_length(text_or_empty(docs)).cast("bigint") + ROW_BYTES
    keyed_df = docs.select(
        key.alias("key"), row_size.alias("size"), F.struct(docs["*"]).alias("row")
    )
    shard_plan = minimax_partition(
        keyed_df.groupBy("key").agg(F.sum("size").alias("size")), num_shards
    )

    # Include the source partition id so that even identical rows can be split across files.
    sort_cols = ["shard", "key", "doc_id", "origin"]
    shard = _assign_shard(F.col("key"), shard_plan.first_keys)
    sharded_df = keyed_df.withColumns(
        {
            "shard": shard,
            "doc_id": F.col("row.doc_id"),
            "origin": F.spark_partition_id(),
        }
    )
    sorted_df = sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.drop("size", "shard", "slot").columns
    ]
    output_df = sorted_df.select(
        *passthrough_cols,
        "size",
        F.monotonically_increasing_id().alias("slot"),
        "shard",
    )
    output_df.write.parquet(f"{path}/documents", partitionBy="shard")
    Folder(spark, path).create_text("schema.json", output_df.schema.json())

    manifest_df = (
        _read_rows(spark, path)
        .groupBy("shard", _extract_partition_id(F.col("slot")).alias("task"))
        .agg(
            F.min("slot").alias("first_serial"),
            F.count("*").alias("documents"),
            F.sum("size").alias("bytes"),
        )
    )
    first_slot = F.sum("documents").over(
        Window.partitionBy("shard").orderBy("task")
    ) - F.col("documents")
    manifest_df.withColumn("first_slot", first_slot).write.parquet(f"{path}/manifest")
    return shard_plan.capacity


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the sharded rows with ``size``, ``shard`` and ``slot``, a consecutive zero-based index within each shard."""
    docs = _read_rows(spark, path)
    manifest_df = spark.read.parquet(f"{path}/manifest")
    join_condition = [
        docs["shard"] == manifest_df["shard"],
        _extract_partition_id(docs["slot"]) == manifest_df["task"],
    ]
    slot = docs["slot"] - manifest_df["first_serial"] + manifest_df["first_slot"]
    renumbered_row = F.struct(docs["*"]).withField("slot", slot).alias("row")
    # Safe to broadcast: the manifest has fewer rows than the shard count plus the shuffle partition count.
    return (
        docs.join(F.broadcast(manifest_df), join_condition)
        .select(renumbered_row)
        .select("row.*")
    )
