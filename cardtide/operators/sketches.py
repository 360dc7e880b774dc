"""Approximate aggregates from fixed-size sketches, for when an exact count or sort is not worth the shuffle.

Every scan task produces a sketch, so a large table yields hundreds of thousands of them. They are merged
in two stages, first within ``_FAN_IN`` partition buckets, so that no single task has to read them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cardtide.functions.dates import month_start
from cardtide.functions.numbers import total_count
from cardtide.operators.features import filter_activated
from cardtide.operators.profiling import table_name
from cardtide.operators.relational import lookup
from cardtide.sources.schemas import Entity

_FAN_IN = 512
# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8 percent.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error under 0.04 percent, with 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 8192
# The error in a frequent item's count is at most 3.5 / _ITEMS_TRACKED of the total row count.
_ITEMS_TRACKED = 10_000


def _group_by_partition_bucket(df: DataFrame, *group_by: Column | str) -> GroupedData:
    return df.withColumn("_task_set", F.spark_partition_id() % _FAN_IN).groupBy(
        *group_by, "_task_set"
    )


def _hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash non-null values so that sketches accept any type and count empty strings, which they otherwise ignore."""
    return df.withColumns(
        {name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns}
    )


def _distinct_sketch(name: str) -> Column:
    return F.hll_sketch_agg(name, _REGISTER_BITS).alias(name)


def column_cardinalities(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    non_null_counts = F.struct(
        *[F.count(name).alias(name) for name in entity.columns]
    ).alias("filled")
    partials = _group_by_partition_bucket(_hash_columns(raw, entity.columns)).agg(
        non_null_counts, *map(_distinct_sketch, entity.columns)
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            total_count(F.col("filled")[name]).alias("non_null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias("approx_distinct"),
        )
        for name in entity.columns
    ]
    return partials.agg(F.array(*profiles).alias("profiles")).select(
        table_name(entity), F.inline("profiles")
    )


def monthly_sketches(spending: DataFrame) -> DataFrame:
    """Return one row per month with its transaction count and mergeable HLL sketches of company and card IDs."""
    hashed = _hash_columns(spending, ["company_id", "card_id"])
    partials = _group_by_partition_bucket(
        hashed, month_start("transaction_date").alias("month")
    ).agg(
        F.count("*").alias("transactions"),
        _distinct_sketch("company_id"),
        _distinct_sketch("card_id"),
    )
    return partials.groupBy("month").agg(
        F.sum("transactions").alias("transactions"),
        F.hll_union_agg("company_id").alias("companies"),
        F.hll_union_agg("card_id").alias("cards"),
    )


def active_counts(
    sketches: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Merge monthly sketches into distinct count estimates per period; an ID active in several months counts once."""
    periods = [F.trunc("month", grain).alias(grain) for grain in grains]
    by_grain = sketches.unpivot(
        ["transactions", "companies", "cards"], periods, "grain", "period_date"
    )
    return by_grain.groupBy("grain", "period_date").agg(
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("approx_companies"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
    )


def approx_amount_percentiles(
    spending: DataFrame,
    company_statuses: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate transaction amount percentiles per churn cohort. Results are observed amounts, not interpolated."""
    labeled = lookup(
        spending,
        filter_activated(company_statuses).select("company_id", "churn_flag"),
        ["company_id"],
        "inner",
    )
    sketch = F.kll_sketch_agg_bigint(
        (100 * F.col("amount")).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    partials = _group_by_partition_bucket(labeled, "churn_flag").agg(
        F.count("*").alias("transactions"), sketch.alias("cents")
    )
    merged = F.kll_merge_agg_bigint("cents", _QUANTILE_SKETCH_SIZE)
    cohorts = partials.groupBy("churn_flag").agg(
        F.sum("transactions").alias("transactions"),
        F.kll_sketch_get_quantile_bigint(
            merged, F.lit([p / 100 for p in percentiles])
        ).alias("cents"),
    )
    percentile_values = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "cents")
    )
    amount = (
        (F.col("cents").cast("decimal(15,0)") / 100)
        .cast("decimal(15,2)")
        .alias("approx_amount")
    )
    by_percentile = cohorts.select("churn_flag", "transactions", percentile_values)
    return by_percentile.select("churn_flag", "percentile", "transactions", amount)


def approx_frequent_values(df: DataFrame, name: str, min_share: float) -> DataFrame:
    """Return the strings estimated to make up at least ``min_share`` of the non-empty values in column ``name``."""
    top_k = int(1 / min_share) + 1
    max_items_tracked = F.lit(max(_ITEMS_TRACKED, 40 * top_k))
    partials = _group_by_partition_bucket(df.filter(F.col(name) != "")).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col(name), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("total_rows"),
    )
    # Without a grouping key, Spark would also serialize the uninitialized sketch of an empty partition and fail.
    merged = partials.groupBy(F.lit(name)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    candidates = merged.select(
        F.inline(top_items).alias(name, "approx_rows"), "total_rows"
    )
    return candidates.filter(F.col("approx_rows") >= min_share * F.col("total_rows"))
