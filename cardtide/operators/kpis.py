"""Summary tables for the four dashboards: business health, engagement, churn risk and support."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.dates import month_start
from cardtide.functions.numbers import (
    growth_pct,
    mean,
    ratio,
    total_count,
    total_volume,
)
from cardtide.operators.activity import spending_aggregates, drop_null_companies
from cardtide.operators.relational import lookup
from cardtide.rules import Rules
from cardtide.sources.workspace import materialize

GROWTH_COLUMNS = {
    "volume": "volume_growth_pct",
    "transactions": "transactions_growth_pct",
    "active_companies": "companies_growth_pct",
}


def with_growth(
    monthly: DataFrame, growth_columns: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's growth over the previous calendar month, named according to ``growth_columns``."""
    monthly = materialize(monthly)
    previous_month = monthly.filter(F.col("period_date").isNotNull()).select(
        *within,
        F.add_months("period_date", 1).alias("period_date"),
        F.struct(*growth_columns).alias("previous")
    )
    growth = [
        growth_pct(F.col(measure), F.col("previous")[measure]).alias(
            growth_columns[measure]
        )
        for measure in growth_columns
    ]
    return lookup(monthly, previous_month, [*within, "period_date"]).select(
        *monthly.columns, *growth
    )


def business_health(months: DataFrame) -> DataFrame:
    """Aggregate company-month totals into monthly volume, transactions, active companies and their growth."""
    monthly = months.groupBy("period_date").agg(
        total_volume("volume").alias("volume"),
        total_count("transactions").alias("transactions"),
        F.count("company_id").alias("active_companies"),
    )
    return with_growth(monthly, GROWTH_COLUMNS)


def engagement_mix(labelled: DataFrame) -> DataFrame:
    """Compute company count, spending and share of the month's companies per month and engagement label."""
    mix = (
        drop_null_companies(labelled)
        .groupBy("period_date", "engagement_label")
        .agg(
            F.count("*").alias("companies"),
            total_count("transactions").alias("transactions"),
            total_volume("transaction_volume").alias("volume"),
        )
    )
    return mix.withColumn(
        "share",
        ratio("companies", F.sum("companies").over(Window.partitionBy("period_date"))),
    )


def risk_summary(risks: DataFrame, rules: Rules) -> DataFrame:
    """Compute company count, volume and share of the bucket's companies per life-cycle bucket and risk label."""
    stage = labels.life_cycle_stage(F.col("days_since_first_txn"), rules).alias(
        "life_cycle_bucket_sort"
    )
    summary = risks.groupBy("life_cycle_bucket", stage, "risk_label").agg(
        F.count("*").alias("companies"),
        total_volume("total_volume").alias("total_volume"),
        F.max("benchmark").alias("benchmark"),
    )
    bucket_size = F.sum("companies").over(Window.partitionBy("life_cycle_bucket"))
    return summary.withColumn("share", ratio("companies", bucket_size))


def support_monthly(frozen_tickets: DataFrame) -> DataFrame:
    """Compute ticket counts, mean resolution time and mean satisfaction per creation month and ticket type."""
    return frozen_tickets.groupBy(
        month_start("created_date").alias("period_date"), "ticket_type"
    ).agg(
        F.count("*").alias("created"),
        F.count("resolved_date").alias("resolved"),
        F.count_if(F.col("resolved_date").isNull()).alias("unresolved"),
        mean("resolution_time").alias("avg_resolution_days"),
        mean("satisfaction_score").alias("avg_satisfaction"),
    )


def rank_top_companies(spending: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` companies by volume, with their share of the month's total volume.

    The monthly total is ranked first in the same window as the companies, which avoids a second pass.
    Each task keeps only its local top rows before the shuffle by month.
    """
    spending_with_month = spending.withColumn(
        "period_date", month_start("transaction_date")
    )
    volumes = spending_with_month.groupingSets(
        [["period_date", "company_id"], ["period_date"]], "period_date", "company_id"
    ).agg(
        F.sum("amount").alias("volume"),
        (F.grouping("company_id") == 1).alias("is_total"),
    )
    rank_window = Window.partitionBy("period_date").orderBy(
        F.desc("is_total"), F.desc("volume"), "company_id"
    )
    top_ranked = (
        volumes.filter(F.col("is_total") | F.col("company_id").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
    )
    month_total = F.first("volume").over(rank_window)
    shares = top_ranked.select(
        "period_date",
        (F.col("place") - 1).alias("position"),
        "company_id",
        "volume",
        ratio("volume", month_total).alias("share"),
        ratio(F.sum("volume").over(rank_window) - month_total, month_total).alias(
            "cumulative_share"
        ),
    )
    return shares.filter(F.col("position") > 0)


def compute_currency_mix(spending: DataFrame) -> DataFrame:
    """Compute transaction count, volume and share of monthly volume per month and currency."""
    month = month_start("transaction_date").alias("period_date")
    mix = materialize(spending.groupBy(month, "currency").agg(*spending_aggregates()))
    monthly_totals = mix.groupBy("period_date").agg(
        F.sum("volume").alias("month_volume")
    )
    share = ratio("volume", "month_volume").alias("share")
    # Safe to broadcast: the totals have one row per calendar month.
    return mix.join(F.broadcast(monthly_totals), "period_date").select(
        *mix.columns, share
    )
