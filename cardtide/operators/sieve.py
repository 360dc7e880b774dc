"""Bloom filter joins that avoid shuffling a large table when few of its rows match."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.operators.relational import is_broadcastable, lookup, salted_lookup
from cardtide.session import bounded_tasks
from cardtide.sources.workspace import stage

# Bloom filter size in 64-bit words; each key sets three bits in one word. With ten million keys the false
# positive rate is about 1 in 400. More keys raise that rate, which costs time but does not affect results.
_WORDS = 1 << 22
_BIT_SHIFTS = (40, 46, 52)
_ROW_ID_COLUMN = "_serial"


class SplitResult(NamedTuple):
    listed: DataFrame
    others: DataFrame


def _bits(key_hash: Column) -> Column:
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _bloom_split_by_hash(
    df: DataFrame, row_hash: Column, keys: DataFrame, key_hash: Column
) -> SplitResult:
    word_index = F.pmod(row_hash, F.lit(_WORDS))
    mask = _bits(row_hash)
    keys_by_word = keys.groupBy(F.pmod(key_hash, F.lit(_WORDS)).alias("_word"))
    bloom_filter = F.broadcast(
        keys_by_word.agg(F.bit_or(_bits(key_hash)).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return SplitResult(
        df.join(bloom_filter, may_match, "left_semi"),
        df.join(bloom_filter, may_match, "left_anti"),
    )


def split_by_bloom_filter(df: DataFrame, keys: DataFrame) -> SplitResult:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter built from ``keys``."""
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys.schema)
    )
    return _bloom_split_by_hash(df, key_hash, keys, key_hash)


def split_duplicate_candidates(df: DataFrame, on: Sequence[str]) -> SplitResult:
    """Split a stored ``df`` into duplicate candidates and rows whose key is guaranteed to be unique.

    Only key hashes are shuffled, and the duplicated ones are broadcast as a Bloom filter. Candidates can include
    false positives, but all rows with the same key end up on the same side. Key comparison is null-safe.
    The hashes are counted eagerly, in tasks whose memory use does not grow with the table.
    """
    key_hash = F.xxhash64(*on)
    hash_counts = df.groupBy(key_hash.alias("_hash")).count()
    with bounded_tasks(df):
        duplicate_hashes = stage(hash_counts.filter(F.col("count") > 1).select("_hash"))
    return _bloom_split_by_hash(df, key_hash, duplicate_hashes, F.col("_hash"))


def _bloom_split_and_stage(
    df: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split on a Bloom filter of the dimension's keys into staged candidates with row IDs, and non-matches."""
    candidates, unmatched = split_by_bloom_filter(df, dimension.select(*on))
    return (
        stage(candidates.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())),
        unmatched,
    )


def _join_candidates(
    candidates: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return salted_lookup(
        candidates, dimension, on, spread_by=_ROW_ID_COLUMN, how=how
    ).drop(_ROW_ID_COLUMN)


def bloom_filter_join(
    df: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a null-safe inner join to a stored ``dimension`` that is too large to broadcast.

    A fixed-size Bloom filter of its join keys is broadcast instead. Only the rows that pass it are shuffled,
    and they are salted by row ID so that even exact duplicates are spread across tasks.
    """
    candidates, _ = _bloom_split_and_stage(df, dimension, on)
    return _join_candidates(candidates, dimension, on, "inner")


def split_by_keys(df: DataFrame, keys: DataFrame) -> SplitResult:
    """Split ``df`` into rows with and without a null-safe match in ``keys``, which must be stored and narrow.

    The keys are counted and broadcast if small enough. Otherwise ``df`` is prefiltered as in ``bloom_filter_join``.
    """
    on = keys.columns
    if is_broadcastable(keys):
        return SplitResult(
            *(
                lookup(df, F.broadcast(keys), on, how)
                for how in ("left_semi", "left_anti")
            )
        )
    candidates, unmatched = _bloom_split_and_stage(df, keys, on)
    false_positives = _join_candidates(candidates, keys, on, "left_anti")
    return SplitResult(
        _join_candidates(candidates, keys, on, "left_semi"),
        unmatched.unionByName(false_positives),
    )
