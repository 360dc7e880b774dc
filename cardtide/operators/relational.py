"""General-purpose relational operators that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.session import get_shuffle_partitions
from cardtide.sources.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000

_NUMBERS_PER_CHUNK = 50_000
# Salts are hash-partitioned. With only one salt per partition, collisions would leave the partitions unbalanced.
_SALTS_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a dimension with one row per join key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise splits
    skewed partitions of ``df``. It can only split when both sides come straight from a shuffle, and a plain
    join would reuse the partitioning of the aggregate that built the dimension. Null-safe keys hash
    differently, which forces the required shuffle on the dimension side.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(dimension.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup`` salted with a hash of ``spread_by``, splitting hot keys regardless of their size in bytes.

    Each dimension row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_dimension = lookup(
        salted.select(*on, "_salt").distinct(), dimension, on, "inner"
    )
    return lookup(salted, salted_dimension, [*on, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row limit. Runs a count; expects stored, narrow input."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``is_broadcastable``; otherwise leave it to be shuffled."""
    return F.broadcast(df) if is_broadcastable(df) else df


def with_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition into buckets of similar size and add ``slice``, a non-decreasing ID along ``order_by``.

    Range boundaries are sampled and differ between evaluations, so a result that is read more than once
    must be materialized.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group as ``position``, and the group size as ``out_of``.

    A plain ``row_number`` would sort a whole group in one task. Instead, each range partition is numbered
    independently and offset by the row counts of the preceding ones. ``order_by`` must have no ties.
    """
    sort_keys = [*within, *order_by]
    id_columns = {
        "_group": F.struct(F.lit(0), *within),
        "_serial": F.monotonically_increasing_id(),
    }
    bucketed = materialize(
        with_range_buckets(df, sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_columns)
    )
    bucket_stats = bucketed.groupBy("_group", "slice").agg(
        F.min("_serial").alias("first"), F.count("*").alias("rows")
    )
    window = Window.partitionBy("_group")
    prior_rows = F.sum("rows").over(window.orderBy("slice")) - F.col("rows")
    offsets = bucket_stats.select(
        "_group",
        "slice",
        (prior_rows + 1 - F.col("first")).alias("_shift"),
        F.sum("rows").over(window).alias("out_of"),
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return bucketed.join(offsets, ["_group", "slice"]).select(
        *df.columns, position, "out_of"
    )


def explode_range(df: DataFrame, name: str, first: int, last: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` through its ``last`` column, inclusive.

    Rows with an empty range are dropped. Long ranges are chunked and repartitioned before being exploded.
    """
    start, end = F.col("_start"), F.col(last)
    chunk_starts = F.sequence(
        F.lit(first).cast("bigint"), end, F.lit(_NUMBERS_PER_CHUNK)
    )
    chunks = df.filter(end >= first).withColumn("_start", F.explode(chunk_starts))
    # Chunks are tiny until exploded, so AQE would coalesce them without an explicit partition count.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    numbers = F.sequence(start, F.least(start + (_NUMBERS_PER_CHUNK - 1), end))
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(name, F.explode(numbers))
        .drop("_start")
    )
