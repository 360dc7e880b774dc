"""Helpers for reading documents, building document keys, and splitting text into words and shingles."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.session import get_shuffle_partitions
from cardtide.sources.workspace import stage

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID. Duplicate rows share a key."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty(docs)).alias("text_hash"),
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add ``document_key`` as ``document`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        document_key(docs).alias("document"), F.struct(docs["*"]).alias("row")
    )


def join_findings(docs: DataFrame, findings: DataFrame, census: DataFrame) -> DataFrame:
    """Left join ``with_document_key(docs)`` to ``findings``, which has at most one row per ``document``.

    ``census`` is a materialized table with the ``document`` key of every row. It is used to detect skewed keys
    that would overload a shuffle partition. Rows with those keys are salted by their source partition ID.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    skewed_keys = (
        census.groupBy("document")
        .count()
        .filter(F.col("count") * num_partitions > census.count())
    )
    # Safe to broadcast: the filter guarantees fewer skewed keys than partitions.
    skewed_keys = F.broadcast(
        stage(
            skewed_keys.select(
                "document", F.least("count", F.lit(num_partitions)).alias("salts")
            )
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_docs = (
        with_document_key(docs)
        .join(skewed_keys, "document", "left")
        .withColumn("salt", F.spark_partition_id() % num_salts)
    )
    salted_findings = findings.join(skewed_keys, "document", "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_docs.join(salted_findings, ["document", "salt"], "left").drop(
        "salt", "salts"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In array functions Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ASCII-only text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def plain_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words, ignoring punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def space_joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def shingles(
    words: Column, size: int, combine: Callable[..., Column] = space_joined
) -> Column:
    """Build shingles by applying ``combine`` to each sliding window of ``size`` words.

    Input shorter than ``size`` produces one null-padded shingle. Empty input produces no shingles.
    """

    def build_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - size, F.lit(0)))
        ngrams = F.transform(
            starts,
            lambda start: combine(
                *(F.get(tokens, start + offset) for offset in range(size))
            ),
        )
        return F.when(F.size(tokens) > 0, ngrams).otherwise(F.array())

    return bind(words, build_shingles)
