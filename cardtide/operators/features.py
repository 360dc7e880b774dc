"""Per-company life-cycle features.

A company's *history* (first and last transaction dates, activation windows) depends only on its transactions.
Its life-cycle status, or *standing* (age, recency, churn flag, bucket), also depends on the reporting date.
Separating them lets incremental and streaming jobs store histories and recompute only the status for a new date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.dates import day
from cardtide.functions.numbers import total_count, total_volume
from cardtide.operators.activity import drop_null_companies
from cardtide.rules import Rules


def with_age(daily_totals: DataFrame) -> DataFrame:
    """Add ``age``, the number of days since the company's first transaction, to daily totals."""
    first_txn_date = F.min("transaction_date").over(Window.partitionBy("company_id"))
    return daily_totals.withColumn(
        "age", F.datediff("transaction_date", first_txn_date)
    )


def up_to_age(max_age: int, column: str) -> Column:
    """Return ``column`` for days 0 through ``max_age`` after the company's first transaction, otherwise null."""
    return F.when(F.col("age") <= max_age, F.col(column))


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("transaction_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
    ]


def aggregate_histories(
    daily_totals: DataFrame, rules: Rules, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate daily totals per company into first and last dates, activation windows and ``extra_aggregates``."""
    windows = rules.window_columns.items()
    return (
        with_age(daily_totals)
        .groupBy("company_id")
        .agg(
            *_date_range_aggregates(),
            *[
                total_count(up_to_age(max_age, "transactions")).alias(name)
                for max_age, name in windows
            ],
            total_volume(up_to_age(rules.early_days, "volume")).alias(
                rules.early_volume_column
            ),
            *extra_aggregates,
        )
    )


def with_lifecycle_status(
    companies: DataFrame, as_of: date | None, rules: Rules
) -> DataFrame:
    """Add the status columns derived from ``first_txn_date`` and ``last_txn_date`` as of the reporting date."""
    age = F.datediff(day(as_of), "first_txn_date")
    inactive_days = F.datediff(day(as_of), "last_txn_date")
    stage = labels.life_cycle_stage(age, rules)
    return companies.withColumns(
        {
            "days_since_first_txn": age,
            "days_since_last_txn": inactive_days,
            "churn_flag": labels.churn_flag(inactive_days, rules),
            "is_early_stage": stage.isNotNull().cast("int"),
            "life_cycle_bucket": labels.life_cycle_bucket(stage, rules),
            "life_cycle_bucket_sort": stage,
        }
    )


def standings(
    companies: DataFrame, spending: DataFrame, as_of: date | None, rules: Rules
) -> DataFrame:
    """Return every company with its first and last transaction dates and life-cycle status, without counts.

    Duplicates cannot affect a min or max date, so Spark skips deduplication here and shuffles only
    partial aggregates per company. Prefer this to ``features`` when these columns are sufficient.
    """
    date_ranges = (
        drop_null_companies(spending)
        .groupBy("company_id")
        .agg(*_date_range_aggregates())
    )
    return with_lifecycle_status(
        companies.join(date_ranges, "company_id", "left"), as_of, rules
    )


def _in_approval_window(rules: Rules) -> Column:
    return F.datediff("transaction_date", "kyb_approval_date").between(
        0, rules.approval_window_days - 1
    )


def features(
    companies: DataFrame, daily_totals: DataFrame, as_of: date | None, rules: Rules
) -> DataFrame:
    """Return every company with its attributes, history and status. Counts and volumes are 0 without spending.

    Includes the columns of all feature views. Column pruning skips any that the caller does not select.
    """
    approvals = companies.select("company_id", "kyb_approval_date")
    approval_window_txns = F.when(_in_approval_window(rules), F.col("transactions"))
    history = aggregate_histories(
        daily_totals.join(approvals, "company_id", "left"),
        rules,
        total_count(approval_window_txns).alias(rules.approval_txns_column),
        total_count(up_to_age(0, "transactions")).alias("first_day_txns"),
        total_count("transactions").alias("lifetime_txns"),
        total_volume("volume").alias("lifetime_volume"),
    )
    return with_lifecycle_status(
        companies.join(history, "company_id", "left").fillna(0), as_of, rules
    )


def filter_activated(companies: DataFrame) -> DataFrame:
    """Filter to companies that have spent at least once."""
    return companies.filter(F.col("first_txn_date").isNotNull())


def analysis_view(all_features: DataFrame, rules: Rules) -> DataFrame:
    """Select the features used by the cohort analysis."""
    return all_features.select(
        "company_id",
        "company_name",
        "company_size",
        "kyb_approval_date",
        rules.approval_txns_column,
        "first_txn_date",
        rules.early_txns_column,
        rules.early_volume_column,
        "days_since_first_txn",
        "last_txn_date",
        "churn_flag",
    )


def dashboard_view(all_features: DataFrame, rules: Rules) -> DataFrame:
    """Select the features used by the dashboards."""
    return all_features.select(
        "company_id",
        "company_name",
        "first_txn_date",
        "days_since_first_txn",
        *rules.window_columns.values(),
        rules.early_volume_column,
        "last_txn_date",
        "days_since_last_txn",
        "is_early_stage",
        "churn_flag",
        "life_cycle_bucket",
        "life_cycle_bucket_sort",
    )


def build_onboarding_view(all_features: DataFrame, rules: Rules) -> DataFrame:
    """Select the dashboard's activation windows and life-cycle buckets, plus company size and approval metrics."""
    return all_features.select(
        "company_id",
        "company_name",
        "company_size",
        "kyb_approval_date",
        rules.approval_txns_column,
        "first_txn_date",
        *rules.window_columns.values(),
        "days_since_first_txn",
        "is_early_stage",
        rules.early_volume_column,
        "last_txn_date",
        "churn_flag",
        "life_cycle_bucket",
        "life_cycle_bucket_sort",
    )
