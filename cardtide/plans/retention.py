"""Jobs that track activation and retention over time."""

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import retention
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.schemas import CARDS


def activation_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count companies per approval month at each funnel stage: card issued, activated, transacted and retained."""
    portfolio = Portfolio(spark, data_dir, rules)
    return retention.activation_funnel(portfolio.standings, portfolio.cleaned(CARDS))


def cohort_retention(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the retention triangle: active companies by cohort month and months since first transaction."""
    return retention.retention_triangle(Portfolio(spark, data_dir, rules).months)


def growth_accounting(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down monthly company counts and volume into new, continuing, returned and lost accounts."""
    return retention.growth_accounting(Portfolio(spark, data_dir, rules).months)


def activity_spells(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each company's history into activity spells. Every spell after the first is a reactivation."""
    return retention.activity_spells(Portfolio(spark, data_dir, rules).days, rules)


def churn_survival_curve(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each plan's survival curve: the share of companies still active by days since first transaction."""
    return retention.survival_curve(Portfolio(spark, data_dir, rules).standings, "plan")


def rolling_active_companies(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active companies per day and over trailing 7-day and 30-day windows."""
    return retention.rolling_active(
        Portfolio(spark, data_dir, rules, open_month=True).spending
    )


def company_volume_forecast(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast each company's next-month volume from a linear trend, to identify declining accounts."""
    return retention.volume_forecast(Portfolio(spark, data_dir, rules).spending)
