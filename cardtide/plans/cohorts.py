"""Jobs that compare churned and retained companies over the closed months."""

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import cohorts, features, sketches
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.workspace import stage


def cohort_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the cohorts by mean lifetime volume and number of transactions."""
    return cohorts.lifetime_means(Portfolio(spark, data_dir, rules).features)


def cohort_first_window(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the cohorts by volume, transaction size and count in each company's early-stage window."""
    return cohorts.early_means(Portfolio(spark, data_dir, rules).features, rules)


def cohort_gap(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the percentage gap in early engagement of churned companies relative to retained companies."""
    return cohorts.early_gap(Portfolio(spark, data_dir, rules).features, rules)


def cohort_describe(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the distribution of early transaction count and volume in each cohort."""
    return cohorts.describe(Portfolio(spark, data_dir, rules).features, rules)


def cohort_boxplot_stats(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts for box plots of the cohorts' early activity."""
    return cohorts.box_plot(Portfolio(spark, data_dir, rules).features, rules)


def early_signal_curve(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how well cumulative activity separates churned from retained companies on each early-stage day."""
    portfolio = Portfolio(spark, data_dir, rules)
    daily_totals = stage(portfolio.days)
    return cohorts.compute_signal_curve(
        daily_totals,
        features.standings(portfolio.companies, daily_totals, portfolio.as_of, rules),
        rules,
    )


def churn_by_segment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down churn and activation by industry, size and plan, including all subtotals."""
    churn_status = Portfolio(spark, data_dir, rules).standings
    return cohorts.churn_by_segment(churn_status, ["industry", "company_size", "plan"])


def spend_mix_by_cohort(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the cohorts' early-stage spending by category."""
    portfolio = Portfolio(spark, data_dir, rules)
    return cohorts.compute_spend_mix(
        portfolio.spending_with("category"), portfolio.standings, rules
    )


def approx_cohort_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate percentiles of the cohorts' transaction amounts without sorting them."""
    portfolio = Portfolio(spark, data_dir, rules)
    return sketches.approx_amount_percentiles(portfolio.spending, portfolio.standings)
