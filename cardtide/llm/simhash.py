"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Two fingerprints within Hamming distance ``max_bits`` share a variant halfway between them. Each distinct
fingerprint is exploded into all variants within half that distance, so one shuffle on the variant co-locates
candidate pairs. Few fingerprints map to any one variant (at most 65 by default), so there are no hot keys.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.llm.batches import get_parent_indices, prepare_workers, slice_by_size
from cardtide.llm.documents import (
    ascii_lower,
    split_on_whitespace,
    document_key,
    shingles,
    space_joined,
    text_or_empty,
)
from cardtide.operators.graph import connected_components
from cardtide.operators.relational import salted_lookup
from cardtide.session import get_shuffle_partitions
from cardtide.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_HASHES_PER_SLICE = 1 << 17
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Reduce each list of 64-bit hashes to one value, setting each bit that is set in more than half of them."""
    num_rows = len(hashes)
    bin_offsets = get_parent_indices(hashes) * 256
    hash_counts = pc.list_value_length(hashes).to_numpy()
    result = np.empty((num_rows, 8), np.uint8)
    for byte_index, byte_values in enumerate(
        hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ):
        bit_counts = (
            np.bincount(bin_offsets + byte_values, minlength=num_rows * 256).reshape(
                num_rows, 256
            )
            @ _BITS_OF_BYTE
        )
        result[:, byte_index] = np.packbits(2 * bit_counts > hash_counts[:, None])
    return result.view(np.int64).ravel()


def _fingerprint_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.list_value_length(batch["hashes"]), _HASHES_PER_SLICE
        ):
            fingerprints = _majority_bits(batch["hashes"][row_slice])
            yield pa.record_batch(
                {"document": batch["document"][row_slice], "fingerprint": fingerprints}
            )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    prepare_workers(docs.sparkSession)
    words = split_on_whitespace(ascii_lower(text_or_empty(docs)))
    hashes = shingles(
        words, shingle_words, lambda *shingle: F.xxhash64(space_joined(*shingle))
    )
    hashed_df = docs.select(
        document_key(docs).alias("document"), hashes.alias("hashes")
    )
    return hashed_df.mapInArrow(
        _fingerprint_batches,
        f"document {hashed_df.schema['document'].dataType.simpleString()}, fingerprint bigint",
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array literal of all 64-bit masks with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(64), num_bits)
    ]
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_bits: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return (node, parent) edges connecting all ``fingerprint`` values within Hamming distance ``max_bits``.

    Each bucket member is linked to the member nearest the bucket's variant rather than to all the others.
    Connectivity is preserved: if the variant is the midpoint of a matching pair, the nearest member is within
    ``max_bits`` of both.
    """
    # Set the partition count explicitly, or the small input to the explode would be coalesced into too few tasks.
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints_df.sparkSession))
    )
    exploded_df = distinct_df.select(
        "fingerprint", F.explode(_hamming_ball_masks((max_bits + 1) // 2)).alias("mask")
    )
    variants_df = exploded_df.select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "mask"
    )

    nearest_mask = F.first("mask").over(
        Window.partitionBy("variant").orderBy(F.bit_count("mask"), "mask")
    )
    collisions_df = variants_df.withColumn("nearest", nearest_mask).filter(
        F.col("mask") != F.col("nearest")
    )
    endpoints = [
        F.col("variant").bitwiseXOR(F.col(mask_col)) for mask_col in ("mask", "nearest")
    ]
    pairs_df = collisions_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    ).distinct()
    return pairs_df.filter(
        F.bit_count(F.col("node").bitwiseXOR(F.col("parent"))) <= max_bits
    )


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's unique ``serial``, ``document``, ``fingerprint`` and ``root`` (its component's min fingerprint)."""
    fingerprints_df = stage(
        _compute_fingerprints(docs, shingle_words).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    joined_df = salted_lookup(
        fingerprints_df, components_df, ["fingerprint"], spread_by="serial"
    )
    return joined_df.select(
        "serial",
        "document",
        "fingerprint",
        F.coalesce("parent", "fingerprint").alias("root"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the minimum id in its group.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased text's
    shingles. Grouping is transitive. Null, empty and blank texts have fingerprint zero and so form one group.
    Rows are matched on text only, never on a shared id, and ``component_id`` is null only if every id in the
    group is null. Other columns are ignored.
    """
    members_df = stage(_assign_components(docs, shingle_words, max_bits))
    component_ids_df = members_df.groupBy("root").agg(
        F.min("document.doc_id").alias("component_id")
    )
    labelled_df = salted_lookup(
        members_df, component_ids_df, ["root"], spread_by="serial"
    )
    return labelled_df.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by text hash and then by the
    remaining columns.
    """
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    groups = _assign_components(docs, shingle_words, max_bits).groupBy("root")
    canonical_df = groups.agg(F.min(sort_key)["document"].alias("document")).select(
        "document"
    )

    # A semi join, or join keys with different nullability, would make Spark shuffle the texts a second time.
    join_key = document_key(docs).cast(canonical_df.schema["document"].dataType)
    keyed_df = docs.select(join_key.alias("document"), F.struct(docs["*"]).alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    return (
        keyed_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(canonical_df, "document")
        .select("row.*")
    )
