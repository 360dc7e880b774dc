"""Early churn risk: benchmark new customers against retained customers at the same tenure."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.numbers import as_count, ratio, rounded_ratio, total_count
from cardtide.operators import features
from cardtide.operators.activity import filter_as_of
from cardtide.operators.relational import with_row_number
from cardtide.rules import Rules
from cardtide.sources.workspace import materialize


def retained_totals(companies: DataFrame, rules: Rules, *group_by: str) -> DataFrame:
    """Count unchurned companies past the early stage and sum each of their activation window columns."""
    retained = companies.filter(
        (F.col("churn_flag") == labels.UNCHURNED) & (F.col("is_early_stage") == 0)
    )
    sums = [F.sum(column).alias(column) for column in rules.window_columns.values()]
    return retained.groupBy(*group_by).agg(F.count("*").alias("companies"), *sums)


def benchmark_from_totals(totals: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate any rows of ``retained_totals`` into one row with the rounded mean of each activation window."""
    means = [
        rounded_ratio(F.sum(column), F.sum("companies"), 0)
        .cast("bigint")
        .alias(f"benchmark_{days}d")
        for days, column in rules.window_columns.items()
    ]
    return totals.agg(total_count("companies").alias("companies"), *means)


def retained_benchmark(companies: DataFrame, rules: Rules) -> DataFrame:
    """Return one row with each activation window's rounded mean over unchurned companies past the early stage."""
    return benchmark_from_totals(retained_totals(companies, rules), rules)


def early_stage_risk(
    companies: DataFrame, rules: Rules, benchmark: DataFrame | None = None
) -> DataFrame:
    """Label each early-stage company's risk using the benchmark for the window that ends its lifecycle bucket.

    ``companies`` holds the dashboard features. Without a ``benchmark`` it is read twice, so it should be stored
    or materialized.
    """
    benchmark_array = F.array(
        *[f"benchmark_{days}d" for days in rules.activation_windows]
    )
    benchmarks = (
        (benchmark or retained_benchmark(companies, rules))
        .select(benchmark_array)
        .scalar()
    )
    early_stage = companies.filter(F.col("is_early_stage") == 1).select(
        "company_id",
        "company_name",
        "days_since_first_txn",
        "life_cycle_bucket",
        F.col(rules.early_txns_column).alias("transactions"),
        F.col(rules.early_volume_column).alias("total_volume"),
        "days_since_last_txn",
        F.element_at(benchmarks, F.col("life_cycle_bucket_sort")).alias("benchmark"),
    )
    return early_stage.withColumn("risk_label", labels.risk_label(rules))


def historical_labels_with_churn(
    company_statuses: DataFrame,
    daily_totals: DataFrame,
    as_of: date | None,
    rules: Rules,
    lookback_days: int = 90,
) -> DataFrame:
    """Recompute risk labels at ``lookback_days`` days before ``as_of`` and join the current ``churned`` flag.

    Labels and benchmarks use only the daily totals up to that cutoff date.
    """
    cutoff = as_of and as_of - timedelta(days=lookback_days)
    is_churned = (F.col("churn_flag") == labels.CHURNED).alias("churned")
    outcomes = company_statuses.select("company_id", "company_name", is_churned)
    histories = features.aggregate_histories(
        filter_as_of(daily_totals, cutoff), rules
    ).join(outcomes, "company_id")
    snapshot = materialize(features.with_lifecycle_status(histories, cutoff, rules))
    return early_stage_risk(snapshot, rules).join(
        snapshot.select("company_id", "churned"), "company_id"
    )


def backtest(historical_labels: DataFrame) -> DataFrame:
    """Compute the subsequent churn count and rate for each historical lifecycle bucket and risk label."""
    counts = historical_labels.groupBy("life_cycle_bucket", "risk_label").agg(
        F.count("*").alias("companies"), F.count_if("churned").alias("churned")
    )
    return counts.withColumn("churn_rate", ratio("churned", "companies"))


def threshold_search(
    historical_labels: DataFrame,
    idle_days: Sequence[int] = (7, 14, 21, 28),
    benchmark_pcts: Sequence[int] = range(20, 101, 10),
) -> DataFrame:
    """Compute precision and recall of the high-risk rule against later churn for every pair of thresholds."""
    feature_counts = historical_labels.groupBy(
        "days_since_last_txn", "transactions", "benchmark", "churned"
    ).count()
    # A zero-count placeholder row keeps every threshold pair in the result when the input is empty.
    placeholder = historical_labels.sparkSession.range(1).select(
        F.lit(0).alias("count")
    )
    threshold_grid = (
        feature_counts.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("idle_days", F.explode(F.lit(list(idle_days))))
        .withColumn("benchmark_pct", F.explode(F.lit(list(benchmark_pcts))))
    )
    is_flagged = labels.is_underperforming(F.col("idle_days"), F.col("benchmark_pct"))
    is_churned = F.col("churned")
    outcomes = {
        "flagged": is_flagged,
        "caught": is_flagged & is_churned,
        "missed": ~is_flagged & is_churned,
    }
    counts = threshold_grid.groupBy("idle_days", "benchmark_pct").agg(
        *[
            total_count(F.when(condition, F.col("count"))).alias(name)
            for name, condition in outcomes.items()
        ]
    )
    return counts.withColumns(
        {
            "precision": ratio("caught", "flagged"),
            "recall": ratio("caught", F.col("caught") + F.col("missed")),
        }
    )


def build_worklist(
    risks: DataFrame, companies: DataFrame, ticket_totals: DataFrame
) -> DataFrame:
    """Rank each account manager's at-risk companies, most urgent first."""
    at_risk_companies = (
        risks.filter(F.col("risk_label") != labels.HEALTHY)
        .join(companies.select("company_id", "account_manager"), "company_id")
        .join(
            ticket_totals.select("company_id", "unresolved_tickets"),
            "company_id",
            "left",
        )
        .withColumn("unresolved_tickets", as_count("unresolved_tickets"))
    )
    priority_order = [
        F.desc(F.col("risk_label") == labels.HIGH_RISK),
        F.desc("unresolved_tickets"),
        F.desc("total_volume"),
        "company_id",
    ]
    return with_row_number(
        at_risk_companies, priority_order, within=["account_manager"]
    ).select(
        "company_id",
        "account_manager",
        "position",
        "company_name",
        "risk_label",
        "days_since_last_txn",
        "total_volume",
        "unresolved_tickets",
    )
