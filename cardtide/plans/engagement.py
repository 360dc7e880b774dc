"""Jobs that measure the monthly engagement of active companies over the closed months."""

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import engagement, sketches
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.catalog import publish_temp_view
from cardtide.sources.table import Table
from cardtide.sources.workspace import resolve_output_dir


def company_month_activity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate transactions, volume and cards used per company and month with spending."""
    return engagement.aggregate_monthly_activity(
        Portfolio(spark, data_dir, rules).spending
    )


def activated_cards(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each company's cards with at least one qualifying transaction."""
    return engagement.count_activated_cards(Portfolio(spark, data_dir, rules).spending)


def monthly_average_activity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each month's mean transaction count per active company, used as the engagement benchmark."""
    return engagement.compute_monthly_average(Portfolio(spark, data_dir, rules).months)


def company_month_engagement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish a view that labels each active company-month as high, medium or low engagement."""
    return publish_temp_view(
        "company_month_engagement", Portfolio(spark, data_dir, rules).engagement
    )


def engagement_transitions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count companies' month-to-month transitions between engagement states, including inactivity."""
    return engagement.compute_transition_shares(
        Portfolio(spark, data_dir, rules).engagement
    )


def engagement_outlook(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast the engagement mix of existing customers twelve months ahead from historical transitions."""
    return engagement.forecast_state_distribution(
        Portfolio(spark, data_dir, rules).engagement
    )


def approx_active_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write compact monthly sketches and use them to estimate distinct active companies and cards per period."""
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/monthly_sketches")
    stored = table.replace(
        sketches.monthly_sketches(Portfolio(spark, data_dir, rules).spending)
    )
    return sketches.active_counts(stored)
