"""Cohort comparison of churned and retained companies. All means weight companies equally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.numbers import as_volume, mean, ratio, total_count, total_volume
from cardtide.operators.activity import spending_aggregates
from cardtide.operators.features import filter_activated, with_age
from cardtide.operators.relational import (
    lookup,
    with_row_number,
    union_all,
    with_range_buckets,
)
from cardtide.rules import Rules
from cardtide.sources.workspace import materialize

_SAMPLE_KEY = ["churn_flag", "metric"]
_CURVE_POINT_KEY = ["age_days", "metric"]
_SIGNALS = ["txns", "volume"]


def flag_counts(standings: DataFrame) -> DataFrame:
    """Count companies by churn flag."""
    return standings.groupBy("churn_flag").agg(F.count("*").alias("companies"))


def churn_by_segment(standings: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute churn flag counts and the churn rate over a cube of the attributes.

    ``rolled_up`` is the grouping ID: one bit per attribute, most significant first, set when it is rolled up.
    """
    flags = (labels.NOT_ACTIVATED, labels.CHURNED, labels.UNCHURNED)
    segment_counts = standings.groupBy(*attributes).agg(
        F.count("*").alias("companies"),
        *[F.count_if(F.col("churn_flag") == flag).alias(flag) for flag in flags],
    )
    count_columns = ["companies", *flags]
    cube = segment_counts.cube(*attributes).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in count_columns],
    )
    churn_rate = ratio(labels.CHURNED, F.col(labels.CHURNED) + F.col(labels.UNCHURNED))
    return cube.select(
        "rolled_up", *attributes, *count_columns, churn_rate.alias("churn_rate")
    )


def lifetime_means(features: DataFrame) -> DataFrame:
    """Compute the mean lifetime volume and transaction count per cohort."""
    return (
        filter_activated(features)
        .groupBy("churn_flag")
        .agg(
            F.count("*").alias("companies"),
            mean("lifetime_volume").alias("avg_total_volume"),
            mean("lifetime_txns").alias("avg_txns"),
        )
    )


def early_means(features: DataFrame, rules: Rules) -> DataFrame:
    """Compute the mean early-stage volume, transaction size and transaction count per cohort."""
    return (
        filter_activated(features)
        .groupBy("churn_flag")
        .agg(
            F.count("*").alias("companies"),
            mean(rules.early_volume_column).alias("avg_total_volume"),
            F.avg(ratio(rules.early_volume_column, rules.early_txns_column)).alias(
                "avg_txn_size"
            ),
            mean(rules.early_txns_column).alias("avg_txns"),
            F.bround(mean(rules.early_txns_column))
            .cast("bigint")
            .alias("avg_txns_rounded"),
        )
    )


def early_gap(features: DataFrame, rules: Rules) -> DataFrame:
    """Compute the percentage by which each early-stage mean is lower for churned than for retained companies."""
    metrics = {
        "txns": "avg_txns",
        "volume": "avg_total_volume",
        "txn_size": "avg_txn_size",
    }

    def get_cohort_mean(flag: str, column: str) -> Column:
        return F.max(F.when(F.col("churn_flag") == flag, F.col(column))).alias(
            f"{flag}_mean"
        )

    pairs = [
        F.struct(
            F.lit(metric).alias("metric"),
            get_cohort_mean(labels.CHURNED, column),
            get_cohort_mean(labels.UNCHURNED, column),
        )
        for metric, column in metrics.items()
    ]
    means = (
        early_means(features, rules)
        .agg(F.array(*pairs).alias("pairs"))
        .select(F.inline("pairs"))
    )
    return means.withColumn(
        "gap_pct", 100 * (1 - ratio("churned_mean", "unchurned_mean"))
    )


def _rank_samples(features: DataFrame, rules: Rules) -> DataFrame:
    """Unpivot each company's early-stage count and volume into ``value`` and rank it per cohort and metric.

    Avoids Spark's exact ``percentile``, which would hold all of a cohort's distinct volumes in one task's memory.
    """
    metrics = [
        as_volume(name).alias(name)
        for name in (rules.early_txns_column, rules.early_volume_column)
    ]
    samples = filter_activated(features).unpivot(
        ["churn_flag", "company_id"], metrics, "metric", "value"
    )
    return with_row_number(samples, ["value", "company_id"], within=_SAMPLE_KEY)


def _quartiles() -> list[Column]:
    """Build q1, median and q3 aggregates over ranked samples, using exact decimal linear interpolation."""

    def interpolate_quartile(quartile: int) -> Column:
        target_rank = 1 + (F.col("out_of") - 1) * F.lit(quartile / 4).cast(
            "decimal(3,2)"
        )
        weight = (1 - F.abs(F.col("position") - target_rank)).cast("decimal(3,2)")
        is_adjacent = F.abs(F.col("position") - target_rank) < 1
        return F.sum(F.when(is_adjacent, F.col("value") * weight)).cast("decimal(27,4)")

    return [
        interpolate_quartile(quartile).alias(name)
        for quartile, name in enumerate(("q1", "median", "q3"), start=1)
    ]


def _cast_to_double(*names: str) -> list[Column]:
    return [F.col(name).cast("double") for name in names]


def describe(features: DataFrame, rules: Rules) -> DataFrame:
    """Compute count, mean, sample standard deviation, range and exact quartiles per cohort and early-stage metric."""
    summary = (
        _rank_samples(features, rules)
        .groupBy(_SAMPLE_KEY)
        .agg(
            F.count("*").alias("companies"),
            mean("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            *_quartiles(),
            F.max("value").alias("max_value"),
        )
    )
    quantile_columns = _cast_to_double("min_value", "q1", "median", "q3", "max_value")
    return summary.select(*_SAMPLE_KEY, "companies", "mean", "std", *quantile_columns)


def box_plot(features: DataFrame, rules: Rules) -> DataFrame:
    """Compute quartiles, whiskers and low and high outlier counts per cohort and early-stage metric.

    Fences are 1.5 * IQR below q1 and above q3. Each whisker extends to the most extreme value within its fence.
    """
    samples = _rank_samples(features, rules)
    quartiles = samples.groupBy(_SAMPLE_KEY).agg(*_quartiles())
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = (q3 - q1) * F.lit(1.5).cast("decimal(2,1)")
    is_low_outlier = value < q1 - fence_offset
    is_high_outlier = value > q3 + fence_offset
    # Safe to broadcast: the quartiles have at most four rows (two cohorts times two metrics).
    stats = (
        samples.join(F.broadcast(quartiles), _SAMPLE_KEY)
        .groupBy(quartiles.columns)
        .agg(
            F.least(F.min(F.when(~is_low_outlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(~is_high_outlier, value)), q3).alias(
                "whisker_high"
            ),
            F.count_if(is_low_outlier).alias("outliers_low"),
            F.count_if(is_high_outlier).alias("outliers_high"),
        )
    )
    stat_columns = _cast_to_double("q1", "median", "q3", "whisker_low", "whisker_high")
    return stats.select(*_SAMPLE_KEY, *stat_columns, "outliers_low", "outliers_high")


def _count_cumulative_values(
    daily_totals: DataFrame, standings: DataFrame, rules: Rules
) -> DataFrame:
    """Count churned and retained companies by age, metric and cumulative ``value``."""
    mature_companies = standings.filter(
        F.col("days_since_first_txn") > rules.early_days
    ).select("company_id", "churn_flag")
    age_window = Window.partitionBy("company_id").orderBy("age")
    running_totals = (
        with_age(daily_totals)
        .filter(F.col("age") <= rules.early_days)
        .join(mature_companies, "company_id")
        .select(
            "churn_flag",
            F.sequence(
                "age", F.lead("age", default=rules.early_days + 1).over(age_window) - 1
            ).alias("ages"),
            as_volume(F.sum("transactions").over(age_window)).alias("txns"),
            as_volume(F.sum("volume").over(age_window)).alias("volume"),
        )
    )
    forward_filled = running_totals.withColumn("age_days", F.explode("ages"))
    daily_metrics = forward_filled.unpivot(
        ["churn_flag", "age_days"], _SIGNALS, "metric", "value"
    )
    counts = [
        F.count_if(F.col("churn_flag") == flag).alias(flag)
        for flag in (labels.CHURNED, labels.UNCHURNED)
    ]
    return daily_metrics.groupBy(*_CURVE_POINT_KEY, "value").agg(*counts)


def _concordant_pairs(ascending_window: WindowSpec, ties: float) -> Column:
    """Count pairs of a row's retained companies with churned ones in earlier rows, plus ties weighted by ``ties``."""
    churned = F.col(labels.CHURNED)
    return F.col(labels.UNCHURNED) * (
        F.sum(churned).over(ascending_window) - (1 - ties) * churned
    )


def compute_signal_curve(
    daily_totals: DataFrame, standings: DataFrame, rules: Rules
) -> DataFrame:
    """Measure how well cumulative transactions and volume predict churn on each day of the early stage.

    ``separation`` is the exact ROC AUC: the share of churned-retained pairs in which the churned company has the
    lower value, with ties counting as half. Pairs are counted from the sorted values without being materialized,
    first within evenly sized range buckets and then across buckets.
    """
    flags = (labels.CHURNED, labels.UNCHURNED)
    bucketed = with_range_buckets(
        _count_cumulative_values(daily_totals, standings, rules),
        [*_CURVE_POINT_KEY, "value"],
    )
    intra_bucket_pairs = bucketed.withColumn(
        "wins",
        _concordant_pairs(
            Window.partitionBy(*_CURVE_POINT_KEY, "slice").orderBy("value"), ties=0.5
        ),
    )
    bucket_totals = intra_bucket_pairs.groupBy(*_CURVE_POINT_KEY, "slice").agg(
        *[F.sum(name).alias(name) for name in ("wins", *flags)],
        *[F.sum(F.col("value") * F.col(flag)).alias(f"{flag}_total") for flag in flags],
    )
    pair_counts = bucket_totals.withColumn(
        "wins",
        F.col("wins")
        + _concordant_pairs(
            Window.partitionBy(_CURVE_POINT_KEY).orderBy("slice"), ties=0.0
        ),
    )
    # Add a placeholder row per curve point so that it appears even when there are no companies.
    ages = daily_totals.sparkSession.range(rules.early_days + 1).select(
        F.col("id").cast("int").alias("age_days")
    )
    return (
        union_all([pair_counts, ages.withColumn("metric", F.explode(F.lit(_SIGNALS)))])
        .groupBy(_CURVE_POINT_KEY)
        .agg(
            *[total_count(flag).alias(flag) for flag in flags],
            *[
                ratio(F.sum(f"{flag}_total"), F.sum(flag)).alias(f"{flag}_mean")
                for flag in flags
            ],
            ratio(
                F.sum("wins"),
                F.sum(labels.CHURNED).cast("double") * F.sum(labels.UNCHURNED),
            ).alias("separation"),
        )
    )


def compute_spend_mix(
    spending: DataFrame, standings: DataFrame, rules: Rules
) -> DataFrame:
    """Compute early-stage spending, adoption and volume share per cohort and category."""
    cohort_members = materialize(
        filter_activated(standings).select("company_id", "churn_flag", "first_txn_date")
    )
    early_spending = lookup(spending, cohort_members, ["company_id"], "inner").filter(
        F.datediff("transaction_date", "first_txn_date") <= rules.early_days
    )
    per_company = early_spending.groupBy("churn_flag", "category", "company_id").agg(
        *spending_aggregates()
    )
    mix = per_company.groupBy("churn_flag", "category").agg(
        total_count("transactions").alias("transactions"),
        total_volume("volume").alias("volume"),
        F.count("*").alias("companies"),
    )
    mix = materialize(mix)
    cohort_sizes = cohort_members.groupBy("churn_flag").agg(
        F.count("*").alias("cohort_size")
    )
    cohort_volumes = mix.groupBy("churn_flag").agg(
        F.sum("volume").alias("cohort_volume")
    )
    # Safe to broadcast: both have one row per cohort.
    return (
        mix.join(F.broadcast(cohort_sizes), "churn_flag")
        .join(F.broadcast(cohort_volumes), "churn_flag")
        .select(
            *mix.columns,
            ratio("companies", "cohort_size").alias("adoption"),
            ratio("volume", "cohort_volume").alias("volume_share"),
        )
    )
