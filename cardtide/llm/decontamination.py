"""Detect benchmark contamination in training documents.

A document contains a benchmark item if it has most of the item's word shingles. Their Jaccard similarity is tiny
when the document is long, so no single MinHash signature length suits all documents. Following Zhu et al., "LSH
Ensemble" (2016), documents are partitioned by size and the search is tuned to each partition's upper bound.
Signatures are bottom-k sketches: a document's k smallest shingle hashes. Items are short, so all their hashes are
kept. Candidate pairs with enough matching hashes are then verified against the actual shingles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.documents import (
    with_document_key,
    document_key,
    plain_words,
    shingles,
    text_or_empty,
    select_texts,
)
from cardtide.operators.sieve import bloom_filter_join, split_by_keys
from cardtide.sources.workspace import stage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-9

_PAIR_KEY = ["document", "item"]
_PARTITION_GROWTH = 1.125
_MAX_BROADCAST_BYTES = 128 << 20
_ROW_BYTES = 96


def _build_item_shingles(
    benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one row per item and distinct shingle, with the item's shingle count and match threshold (``needs``)."""
    items = benchmark.select(
        "item_id", text_or_empty(benchmark).alias("text")
    ).distinct()
    shingled = items.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"),
        F.array_distinct(shingles(plain_words(F.col("text")), shingle_words)).alias(
            "shingles"
        ),
    )
    size = F.size("shingles").cast("bigint")
    min_shared = F.ceil(size * F.lit(min_containment).cast("decimal(10,9)")).cast(
        "bigint"
    )
    exploded = shingled.select(
        "item",
        size.alias("item_shingles"),
        min_shared.alias("needs"),
        F.explode("shingles").alias("shingle"),
    )
    return exploded.withColumn("hash", F.xxhash64("shingle"))


class _ItemIndex:
    """Materialized index of benchmark item shingles, for joining with document shingles."""

    def __init__(self, item_shingles: DataFrame) -> None:
        self._rows = stage(item_shingles)
        size_bytes, min_shared = self._rows.agg(
            F.sum(F.octet_length("shingle") + _ROW_BYTES), F.min("needs")
        ).first()
        self._is_small = (size_bytes or 0) <= _MAX_BROADCAST_BYTES
        self.least_needed = min_shared or 1

    def join(self, df: DataFrame, on: list[str]) -> DataFrame:
        """Join ``df`` with the index, using a broadcast join if the index is small enough.

        Otherwise, broadcast a fixed-size Bloom filter and shuffle only the rows that pass it.
        """
        return (
            df.join(F.broadcast(self._rows), on)
            if self._is_small
            else bloom_filter_join(df, self._rows, on)
        )


def _compute_minhash_signatures(
    docs: DataFrame, shingle_words: int, sample_rate: float
) -> DataFrame:
    """Return one row per document and MinHash value.

    The signature length is ``sample_rate`` times the ``upper`` bound of the document's size partition.
    """
    hashes = F.transform(
        shingles(plain_words(text_or_empty(docs)), shingle_words),
        lambda shingle: F.xxhash64(shingle),
    )
    hashed = docs.select(
        document_key(docs).alias("document"),
        F.sort_array(F.array_distinct(hashes)).alias("hashes"),
    )
    partition = F.floor(
        F.log(_PARTITION_GROWTH, F.greatest(F.size("hashes"), F.lit(1)))
    )
    # Keep the bound non-nullable, or Spark adds a separate null filter and shingles every text twice.
    with_bound = hashed.withColumn(
        "upper", F.coalesce(F.ceil(F.pow(_PARTITION_GROWTH, partition + 1)), F.lit(1))
    )
    signature = F.slice("hashes", 1, F.ceil(F.col("upper") * sample_rate).cast("int"))
    return with_bound.select("document", "upper", F.explode(signature).alias("hash"))


def _min_collisions(
    min_shared: Column, sample_rate: float, miss_probability: float
) -> Column:
    """Return the Hoeffding lower bound on how many of ``min_shared`` shared shingles appear in a signature."""
    return min_shared * sample_rate - F.sqrt(
        min_shared * -math.log(miss_probability) / 2
    )


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    index = _ItemIndex(_build_item_shingles(benchmark, shingle_words, min_containment))
    # Sample enough hashes to include a shared shingle of even the shortest item, except with miss_probability.
    sample_rate = 1 - miss_probability ** (1 / index.least_needed)

    collisions = index.join(
        _compute_minhash_signatures(docs, shingle_words, sample_rate), ["hash"]
    ).filter(F.col("upper") >= F.col("needs"))
    collision_counts = collisions.groupBy(*_PAIR_KEY, "needs").count()
    is_candidate = F.col("count") >= _min_collisions(
        F.col("needs"), sample_rate, miss_probability
    )
    candidates = stage(collision_counts.filter(is_candidate).select(_PAIR_KEY))

    candidate_docs = split_by_keys(
        with_document_key(select_texts(docs)), candidates.select("document")
    ).listed
    words = plain_words(F.col("row.text"))
    doc_shingles = candidate_docs.select(
        "document", F.explode(shingles(words, shingle_words)).alias("shingle")
    )
    shared_shingles = index.join(
        doc_shingles.withColumn("hash", F.xxhash64("shingle")), ["hash", "shingle"]
    )
    pairs = split_by_keys(shared_shingles, candidates).listed.groupBy(
        *_PAIR_KEY, "item_shingles", "needs"
    )
    shared_counts = pairs.agg(F.count_distinct("shingle").alias("shared_shingles"))
    return shared_counts.filter(F.col("shared_shingles") >= F.col("needs"))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Match documents to ``benchmark`` items (item_id, text) with a containment of at least ``min_containment``.

    Returns ``doc_id``, ``item_id`` and the exact ``containment``: the fraction of the item's distinct shingles
    found anywhere in the document, ignoring case and punctuation. There are no false positives, and each true
    match is missed with probability at most ``miss_probability``.

    Null texts and texts without words never match. An item shorter than one shingle only matches a document with
    exactly those words. Duplicate rows in either table produce one pair, while different texts with the same ID
    produce one pair each. Null IDs are preserved. Other columns are ignored.
    """
    matches = _matches(
        docs, benchmark, shingle_words, min_containment, miss_probability
    )
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return matches.select(
        "document.doc_id", "item.item_id", containment.alias("containment")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_matches``, preserving all columns. The corpus is not shuffled."""
    matches = _matches(
        docs, benchmark, shingle_words, min_containment, miss_probability
    )
    return split_by_keys(
        with_document_key(docs), stage(matches.select("document"))
    ).others.select("row.*")
