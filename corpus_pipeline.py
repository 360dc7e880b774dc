"""Convert raw documents to token IDs: quality filtering, line and near-duplicate removal, decontamination, encoding.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. Its output is written as Parquet
to shared storage and read back by the next stage, so completed stages are not recomputed after executor loss.
Every stage except the last preserves its input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.llm import bpe
from cardtide.llm.decontamination import drop_contaminated
from cardtide.llm.documents import read_table
from cardtide.llm.line_dedup import dedup_lines
from cardtide.llm.quality import drop_low_quality
from cardtide.llm.queries import with_token_digests
from cardtide.llm.simhash import drop_near_duplicates
from cardtide.sources.workspace import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and symbol-heavy documents. Each row is evaluated independently."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and update ``n_chars`` for modified texts.

    All rows are kept, even if the text is null or becomes empty. Duplicate rows count as one document.
    """
    row = F.col("row")
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return dedup_lines(docs).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest ID. Null, empty and blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null or empty text) with digests of the IDs and decoded text."""
    return with_token_digests(bpe.encode(docs, with_decoded=True))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encode_decode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized output."""
    docs = read_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
