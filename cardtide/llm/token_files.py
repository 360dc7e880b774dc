"""Store a tokenized corpus as ORC files that training jobs can read in parallel or query by document::

    <path>/tokens/*.orc   file, doc_id, offset, n_tokens, ids; sorted by doc_id within and across files
    <path>/manifest/      one row per file: doc_id range, document and token counts, and token stream offset

ORC run-length encodes and bit-packs the integers, and its stripes can be read independently. Each row group is
indexed with ``doc_id`` min/max statistics and a Bloom filter, so point lookups decode little extra data.
The manifest is written last: output without one is incomplete.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtide.llm.batches import prepare_workers, split_batches
from cardtide.llm.documents import select_texts
from cardtide.llm.tokenizer import load_codec, read_definition
from cardtide.operators.relational import with_range_buckets

STRIPE_BYTES = 16 << 20

_ROW_SCHEMA = "file int, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_ORC_OPTIONS = {
    "compression": "zstd",
    # This format version supports RLEv2, which bit-packs integers.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size more often than it does by default.
    "orc.rows.between.memory.checks": "1000",
}


def _encode_file(
    definition: str, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in split_batches(batches):
        encoded = load_codec(definition).encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "file": batch["slice"],
                "doc_id": batch["doc_id"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids),
            }
        )
        tokens_written += len(ids)


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_ROW_SCHEMA).orc(f"{path}/tokens")


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the ids to a new ``path``, sorted by ``doc_id``.

    Null or empty text is stored as just ``end_id``. Null ids sort first, and rows with duplicate ids are all
    kept, ordered by text hash. Other columns are ignored. Empty input produces a readable, empty dataset.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    # Include the source partition id so that even identical rows can be split across files.
    sort_cols = ["doc_id", "text_hash", "origin"]
    keyed_df = select_texts(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = (
        with_range_buckets(keyed_df, sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("slice", "doc_id", "text")
    )
    encoded_df = sorted_df.mapInArrow(
        partial(_encode_file, read_definition(tokenizer_path), end_id), _ROW_SCHEMA
    )
    encoded_df.write.options(**_ORC_OPTIONS).option(
        "orc.stripe.size", stripe_bytes
    ).orc(f"{path}/tokens")

    manifest_df = (
        _read_rows(spark, path)
        .groupBy("file")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    file_start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    manifest_df.withColumn("file_start", file_start).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to skip stripes and row groups that cannot match.
    """
    # Safe to broadcast: the manifest has at most one row per shuffle partition of the write job.
    manifest_df = F.broadcast(
        spark.read.parquet(f"{path}/manifest").select("file", "file_start")
    )
    start = (F.col("file_start") + F.col("offset")).alias("start")
    return (
        _read_rows(spark, path)
        .join(manifest_df, "file")
        .select("doc_id", start, "n_tokens", "ids")
    )
