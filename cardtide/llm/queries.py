"""Queries that run each corpus operator on a data directory's ``documents`` table and return flat columns.

Large outputs are hashed so that results can be compared row by row across runs or engines.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.llm import bpe
from cardtide.llm.decontamination import find_benchmark_matches
from cardtide.llm.documents import read_table, text_or_empty
from cardtide.llm.licenses import scan_licenses
from cardtide.llm.line_dedup import dedup_lines
from cardtide.llm.pii import find_personal_data
from cardtide.llm.pii_labelers import BASE_PATTERNS
from cardtide.llm.quality import assess_quality
from cardtide.llm.sharding import read_shards, write_shards
from cardtide.llm.simhash import find_near_duplicate_groups
from cardtide.llm.token_counts import count_tokens
from cardtide.llm.token_files import read_token_files, write_token_files
from cardtide.sources.workspace import resolve_output_dir

NUM_SHARDS = 24
CONTEXT_TOKENS = 2048
END_ID = 1


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().view("<u4")
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Add the count and SHA-256 of ``ids`` (as space-separated decimals), and replace ``decoded`` with its SHA-256."""
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a hash of those spans, and all spans as kind:start:end."""
    pii_df = find_personal_data(read_table(spark, data_dir))
    pii_df = pii_df.withColumn("base", F.filter("spans", lambda span: span.base))

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_base_spans, BASE_PATTERNS),
        digest,
        _format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return with_token_digests(
        bpe.encode(read_table(spark, data_dir), with_decoded=True)
    ).drop("ids")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, all matched licenses, and their most restrictive category."""
    best_match = F.get("licenses", 0)
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.array_join("licenses.license", ",").alias("all_licenses"),
        "category",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write size-balanced shards that co-locate identical texts, and return each document's shard and slot."""
    output_path = resolve_output_dir(spark, out_dir)
    write_shards(read_table(spark, data_dir), output_path, NUM_SHARDS)
    sharded_df = read_shards(spark, output_path)
    return sharded_df.select(
        "doc_id",
        "size",
        F.crc32(text_or_empty(sharded_df)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, pass/fail flags, and repetition fractions."""
    metrics_df = assess_quality(read_table(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics_df.select(*leading_cols, *metrics_df.drop(*leading_cols).columns)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    return count_tokens(read_table(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC, then read back each document's token stream offset and the checksum of its ids."""
    output_path = resolve_output_dir(spark, out_dir)
    write_token_files(read_table(spark, data_dir), output_path, END_ID)
    checksum = F.arrow_udf(_crc32_of_ids, "bigint")("ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a hash of the text with boilerplate removed."""
    digest = F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256")
    return dedup_lines(read_table(spark, data_dir)).select(
        "row.doc_id", "n_lines", "n_dropped", digest
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated by a ``benchmark`` table item, returning the matched item and its overlap."""
    return find_benchmark_matches(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
