"""Company lifecycle jobs: activation, recency and churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.functions.dates import day
from cardtide.operators import aliases, cards, cohorts
from cardtide.operators.features import (
    analysis_view,
    dashboard_view,
    build_onboarding_view,
)
from cardtide.operators.relational import with_row_number
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.catalog import publish_temp_view
from cardtide.sources.schemas import CARDS, COMPANIES


def features(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish each company's activation metrics and churn flag over the closed months."""
    return publish_temp_view(
        "features", analysis_view(Portfolio(spark, data_dir, rules).features, rules)
    )


def company_features(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish each company's activation metrics and churn flag as of the latest transaction."""
    portfolio = Portfolio(spark, data_dir, rules, open_month=True)
    return publish_temp_view(
        "company_features", analysis_view(portfolio.features, rules)
    )


def features_dashboard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish each company's activation windows, recency, lifecycle bucket and churn flag over the closed months."""
    return publish_temp_view(
        "features_dashboard",
        dashboard_view(Portfolio(spark, data_dir, rules).features, rules),
    )


def features_dashboard_untrimmed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish activation windows, lifecycle buckets and KYB approval metrics as of the latest transaction."""
    portfolio = Portfolio(spark, data_dir, rules, open_month=True)
    return publish_temp_view(
        "features_dashboard_untrimmed", build_onboarding_view(portfolio.features, rules)
    )


def first_txn_dates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each company's KYB approval date and first qualifying transaction date, including the open month."""
    standings = Portfolio(spark, data_dir, rules, open_month=True).standings
    return standings.select(
        "company_id",
        "company_name",
        "company_size",
        "kyb_approval_date",
        "first_txn_date",
    )


def churn_flags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag each company as churned, unchurned or not activated at the end of the last closed month."""
    standings = Portfolio(spark, data_dir, rules).standings
    return standings.select(
        "company_id", "last_txn_date", "days_since_last_txn", "churn_flag"
    )


def churn_flag_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count churned, unchurned and never-activated companies (the primary KPI)."""
    return cohorts.flag_counts(Portfolio(spark, data_dir, rules).standings)


def lifecycle_buckets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign companies to early-stage buckets by days since their first qualifying transaction."""
    return Portfolio(spark, data_dir, rules).standings.select(
        "company_id",
        "days_since_first_txn",
        "is_early_stage",
        "life_cycle_bucket",
        "life_cycle_bucket_sort",
    )


def activation_windows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each company's transactions per activation window over the closed months."""
    window_columns = [*rules.window_columns.values(), rules.early_volume_column]
    return Portfolio(spark, data_dir, rules).features.select(
        "company_id", "first_txn_date", *window_columns
    )


def activation_windows_excl_first(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each company's first-day transactions and its repeat transactions in the rest of the early stage."""
    repeat_txns = (F.col(rules.early_txns_column) - F.col("first_day_txns")).alias(
        f"repeat_{rules.early_days}d_txns"
    )
    portfolio = Portfolio(spark, data_dir, rules, open_month=True)
    return portfolio.features.select(
        "company_id", "first_txn_date", "first_day_txns", repeat_txns
    )


def kyb_window_txns(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List companies with spending in the window after KYB approval, by descending transaction count."""
    count_column = f"kyb_txn_{rules.approval_window_days}d"
    portfolio = Portfolio(spark, data_dir, rules, open_month=True)
    txn_counts = portfolio.features.select(
        "company_id", F.col(rules.approval_txns_column).alias(count_column)
    )
    return txn_counts.filter(F.col(count_column) > 0).orderBy(
        F.desc(count_column), "company_id"
    )


def active_companies_recent(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count companies with spending in the ``churn_days`` calendar days ending on the latest transaction date."""
    portfolio = Portfolio(spark, data_dir, rules, open_month=True)
    as_of = day(portfolio.as_of)
    recent_txns = portfolio.spending.filter(
        F.col("transaction_date") > F.date_sub(as_of, rules.churn_days)
    )
    active_companies = recent_txns.select("company_id").distinct()
    return active_companies.agg(
        as_of.alias("as_of_date"), F.count("company_id").alias("active_companies")
    )


def features_ranked(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank all companies by early-stage transaction count, including the open month."""
    columns = [rules.early_txns_column, rules.early_volume_column, "churn_flag"]
    companies = Portfolio(spark, data_dir, rules, open_month=True).features.select(
        "company_id", *columns
    )
    return with_row_number(
        companies, [F.desc(rules.early_txns_column), "company_id"]
    ).select("company_id", "position", *columns)


def card_usage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each card as unused, dormant or in use, and count the months it exceeded its limit."""
    portfolio = Portfolio(spark, data_dir, rules)
    return cards.summarize_usage(
        portfolio.cleaned(CARDS), portfolio.spending, portfolio.as_of, rules
    )


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve company ids to businesses using connected components over shared names and cards."""
    portfolio = Portfolio(spark, data_dir)
    return aliases.find_alias_groups(
        portfolio.source(COMPANIES), portfolio.source(CARDS)
    )


def churn_by_business(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag churn per alias group, so a business still active under a new company id is not counted as churned."""
    standings = Portfolio(spark, data_dir, rules).standings
    return aliases.compute_business_flags(
        company_alias_groups(spark, data_dir), standings, rules
    )
