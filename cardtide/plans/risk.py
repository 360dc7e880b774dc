"""Jobs that label new customers by churn risk and backtest those labels."""

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import features, risk, support
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.catalog import publish_temp_view
from cardtide.sources.workspace import stage


def retained_benchmark(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the benchmark transaction count for each activation window from retained companies."""
    return risk.retained_benchmark(Portfolio(spark, data_dir, rules).features, rules)


def early_stage_risk(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish each new customer's churn risk, based on inactivity and transaction count relative to the benchmark."""
    return publish_temp_view(
        "early_stage_risk", Portfolio(spark, data_dir, rules).risks
    )


def intervention_worklist(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank at-risk new customers per account manager, with their unresolved ticket counts."""
    portfolio = Portfolio(spark, data_dir, rules)
    return risk.build_worklist(
        portfolio.risks,
        portfolio.companies,
        support.ticket_totals_by_company(portfolio.frozen_tickets),
    )


def risk_label_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the risk labels from 90 days before the as-of date against subsequent churn."""
    return risk.backtest(_build_backtest_labels(Portfolio(spark, data_dir, rules)))


def risk_threshold_search(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Grid-search the high-risk rule's inactivity and benchmark thresholds, scoring each pair against later churn."""
    return risk.threshold_search(
        _build_backtest_labels(Portfolio(spark, data_dir, rules))
    )


def _build_backtest_labels(portfolio: Portfolio) -> DataFrame:
    """Join historical risk labels to current churn flags. Both use the daily totals, which are computed once."""
    daily_df = stage(portfolio.days)
    as_of = portfolio.as_of
    rules = portfolio.rules
    return risk.historical_labels_with_churn(
        features.standings(portfolio.companies, daily_df, as_of, rules),
        daily_df,
        as_of,
        rules,
    )
