"""Retention, churn and reactivation metrics over time.

Every window here covers one company's days or months, or one plan's tenures, so its partition size is
bounded by the date range regardless of the transaction count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.dates import day, explode_date_range, month_index, month_start
from cardtide.functions.numbers import (
    as_count,
    as_volume,
    ratio,
    total_count,
    total_volume,
)
from cardtide.operators.activity import drop_null_companies
from cardtide.operators.features import filter_activated
from cardtide.rules import Rules
from cardtide.sources.workspace import materialize


def activation_funnel(company_statuses: DataFrame, cards: DataFrame) -> DataFrame:
    """Count the companies that reached each funnel stage by approval month. Stages are counted independently."""
    cardholders = cards.groupBy("company_id").agg(
        F.bool_or(F.col("activation_date").isNotNull()).alias("activated")
    )
    companies = company_statuses.join(cardholders, "company_id", "left")
    # The exact median keeps one counter per distinct number of days, not one entry per company.
    return companies.groupBy(
        month_start("kyb_approval_date").alias("approval_month")
    ).agg(
        F.count("*").alias("companies"),
        F.count("activated").alias("with_card"),
        F.count_if("activated").alias("with_activated_card"),
        F.count("first_txn_date").alias("transacted"),
        F.count_if(F.col("churn_flag") == labels.UNCHURNED).alias("unchurned"),
        F.median(F.datediff("first_txn_date", "kyb_approval_date")).alias(
            "median_days_to_first_txn"
        ),
    )


def retention_triangle(months: DataFrame) -> DataFrame:
    """Compute cohort retention by month of first spend and months elapsed, including inactive months."""
    cohort_month = F.min("period_date").over(Window.partitionBy("company_id"))
    months_since = month_index("period_date") - month_index("cohort_month")
    cohort_activity = materialize(
        drop_null_companies(months)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_companies"), F.sum("volume").alias("volume"))
    )
    final_month = cohort_activity.agg(
        F.max(month_index("cohort_month") + F.col("months_since"))
    ).scalar()
    cohorts = cohort_activity.filter(F.col("months_since") == 0).select(
        "cohort_month",
        F.col("active_companies").alias("cohort_size"),
        (final_month - month_index("cohort_month")).alias("age"),
    )
    month_spine = cohorts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), "age"))
    )
    return month_spine.join(
        cohort_activity, ["cohort_month", "months_since"], "left"
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        as_count("active_companies").alias("active_companies"),
        as_volume("volume").alias("volume"),
        ratio(as_count("active_companies"), "cohort_size").alias("retention"),
    )


def growth_accounting(months: DataFrame) -> DataFrame:
    """Count new, continuing, returned and lost companies per month, with current and previous-month volume."""
    company_window = Window.partitionBy("company_id").orderBy("period_date")
    active_months = drop_null_companies(months).select(
        "period_date",
        "volume",
        F.lag("period_date").over(company_window).alias("prior_month"),
        F.lag("volume").over(company_window).alias("prior_volume"),
        F.lead("period_date").over(company_window).alias("next_month"),
    )

    def build_entry(
        month: Column, movement: Column, volume: Column, previous_volume: Column
    ) -> Column:
        volumes = [
            as_volume(volume).alias("volume"),
            as_volume(previous_volume).alias("previous_volume"),
        ]
        return F.struct(
            month.alias("period_date"), movement.alias("movement"), *volumes
        )

    month = F.col("period_date")
    following_month = F.add_months("period_date", 1)
    is_continuing = F.add_months("prior_month", 1) == month
    movement = (
        F.when(F.col("prior_month").isNull(), "new")
        .when(is_continuing, "continuing")
        .otherwise("returned")
    )
    active = build_entry(
        month, movement, F.col("volume"), F.when(is_continuing, F.col("prior_volume"))
    )
    lost = build_entry(following_month, F.lit("lost"), F.lit(0), F.col("volume"))
    entries = F.when(F.col("next_month") == following_month, F.array(active)).otherwise(
        F.array(active, lost)
    )
    movement_totals = (
        active_months.select(F.inline(entries))
        .groupBy("period_date", "movement")
        .agg(
            F.count("*").alias("companies"),
            total_volume("volume").alias("volume"),
            total_volume("previous_volume").alias("previous_volume"),
        )
    )
    # Drop the unobserved month after the data ends, where every company active in the final month appears lost.
    movement_totals = materialize(movement_totals)
    return movement_totals.filter(
        month < movement_totals.agg(F.max("period_date")).scalar()
    )


def activity_spells(daily_totals: DataFrame, rules: Rules) -> DataFrame:
    """Sessionize each company's history into spells, splitting at inactivity gaps over the churn threshold."""
    company_window = Window.partitionBy("company_id").orderBy("transaction_date")
    gap_days = F.datediff(
        "transaction_date", F.lag("transaction_date").over(company_window)
    )
    # The gap is null on a company's first day, so the spell number is one plus the running count of long gaps.
    return (
        daily_totals.withColumn(
            "gap_days", F.when(gap_days > rules.churn_days, gap_days)
        )
        .withColumn(
            "spell_no", (1 + F.count("gap_days").over(company_window)).cast("int")
        )
        .groupBy("company_id", "spell_no")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max("transaction_date").alias("end_date"),
            total_count("transactions").alias("transactions"),
            total_volume("volume").alias("volume"),
            F.max("gap_days").alias("gap_days"),
        )
    )


def survival_curve(company_statuses: DataFrame, segment: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate per segment. Active companies are censored at their current tenure."""
    is_churned = F.col("churn_flag") == labels.CHURNED
    lifetime = F.datediff("last_txn_date", "first_txn_date")
    tenure = F.when(is_churned, lifetime).otherwise(F.col("days_since_first_txn"))
    event_counts = (
        filter_activated(company_statuses)
        .groupBy(segment, tenure.alias("tenure_days"))
        .agg(
            F.count_if(is_churned).alias("churned"),
            F.count_if(~is_churned).alias("censored"),
        )
    )
    segment_window = Window.partitionBy(segment)
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        segment_window.orderBy(F.desc("tenure_days"))
    )
    survival = F.product(1 - ratio("churned", "at_risk")).over(
        segment_window.orderBy("tenure_days")
    )
    risk_table = event_counts.select(
        segment, "tenure_days", at_risk.alias("at_risk"), "churned", "censored"
    )
    return risk_table.withColumn("survival", survival)


def rolling_active(
    spending: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the exact distinct count of active companies in each trailing window for every calendar day.

    A company is counted only through its most recent active day, which turns the distinct counts into sums.
    Each active day covers the ``reach`` days until the company's next one, capped at the longest window.
    Rows are pre-aggregated by date and ``reach`` before being exploded over the days they cover.
    """
    max_window_days = max(window_days)
    company_window = Window.partitionBy("company_id").orderBy("transaction_date")
    days_to_next_txn = F.datediff(
        F.lead("transaction_date").over(company_window), "transaction_date"
    )
    intervals = materialize(
        spending.select("company_id", "transaction_date")
        .distinct()
        .withColumn("reach", F.least(days_to_next_txn, F.lit(max_window_days)))
        .groupBy("transaction_date", "reach")
        .agg(F.count("company_id").alias("companies"))
    )
    counts = (
        intervals.withColumn(
            "idle", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
        )
        .groupBy(F.date_add("transaction_date", "idle").alias("as_of_date"))
        .agg(
            *[
                F.sum(F.when(F.col("idle") < n, F.col("companies"))).alias(
                    f"active_{n}d"
                )
                for n in window_days
            ]
        )
    )
    date_bounds = intervals.agg(
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )
    date_spine = date_bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("as_of_date")
    )
    return date_spine.join(counts, "as_of_date", "left").fillna(0)


def volume_forecast(spending: DataFrame, min_months: int = 3) -> DataFrame:
    """Forecast each company's volume one month ahead with a least-squares linear fit of its monthly volumes.

    Each series runs from the company's first month to the last month in the dataset. Inactive months add
    nothing to the two sums that determine the fit, so no gap filling is needed. The sums are exact decimals.
    """
    month = month_index("transaction_date")
    sums = (
        drop_null_companies(spending)
        .groupBy("company_id")
        .agg(
            F.min(month).alias("first"),
            F.max("transaction_date").alias("last_txn_date"),
            F.sum("amount").alias("volume"),
            F.sum(month * F.col("amount")).alias("moment"),
        )
    )
    sums = materialize(sums)
    series_stats = sums.withColumn(
        "final_month", sums.agg(month_start(F.max("last_txn_date"))).scalar()
    )
    first = F.col("first")
    last = month_index("final_month")
    num_months = last - first + 1
    slope = 6 * ratio(
        2 * F.col("moment") - (first + last) * F.col("volume"),
        F.pow(num_months, 3) - num_months,
    )
    forecast = ratio("volume", num_months) + slope * (num_months + 1) / 2
    return series_stats.filter(num_months >= min_months).select(
        "company_id",
        num_months.alias("months"),
        slope.alias("monthly_trend"),
        F.add_months("final_month", 1).alias("forecast_month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_volume"),
    )


def cumulative_monthly_totals(months: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the cumulative transaction count and next active month per registered company and active month."""
    company_window = Window.partitionBy("company_id").orderBy("period_date")
    return months.join(companies.select("company_id"), "company_id").select(
        "company_id",
        "period_date",
        "last_txn_date",
        F.sum("transactions").over(company_window).alias("txns_to_date"),
        F.lead("period_date").over(company_window).alias("next_month"),
    )


def churn_flags_as_of(
    cumulative_totals: DataFrame, as_of_dates: Sequence[date], rules: Rules
) -> DataFrame:
    """Compute point-in-time churn flags from the output of ``cumulative_monthly_totals``.

    Each of ``as_of_dates`` must be the last transaction date of a month.
    """
    as_of = F.col("as_of_date")
    exploded = cumulative_totals.withColumn(
        "as_of_date", F.explode(F.array(*map(day, as_of_dates)).cast("array<date>"))
    )
    is_superseded = F.coalesce(F.col("next_month") <= as_of, F.lit(False))
    churn_flag = labels.churn_flag(F.datediff(as_of, "last_txn_date"), rules).alias(
        "churn_flag"
    )
    snapshots = exploded.filter((F.col("period_date") <= as_of) & ~is_superseded)
    return snapshots.select(
        as_of, "company_id", "last_txn_date", "txns_to_date", churn_flag
    )
