"""Transaction and company label definitions, shared by the batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtide.functions.text import normalize_code
from cardtide.rules import Rules

NOT_ACTIVATED = "not_activated"
CHURNED = "churned"
UNCHURNED = "unchurned"

HIGH_ENGAGEMENT = "High Engagement"
MEDIUM_ENGAGEMENT = "Medium Engagement"
LOW_ENGAGEMENT = "Low Engagement"
INACTIVE = "Inactive"

HEALTHY = "Healthy"
MEDIUM_RISK = "Medium Risk"
HIGH_RISK = "High Risk"


def is_qualifying(amount: Column, rules: Rules) -> Column:
    """Return whether a transaction counts as spend.

    It must have a date, a qualifying status and type, and a positive ``amount`` (already parsed as a number).
    """
    return (
        F.col("transaction_date").isNotNull()
        & (normalize_code("status") == rules.qualifying_status)
        & normalize_code("transaction_type").isin(*rules.qualifying_types)
        & (amount > 0)
    )


def churn_flag(idle_days: Column, rules: Rules) -> Column:
    """Derive a company's churn flag from the days since its last spend. Null ``idle_days`` means it never spent."""
    return (
        F.when(idle_days <= rules.churn_days, UNCHURNED)
        .when(idle_days > rules.churn_days, CHURNED)
        .otherwise(NOT_ACTIVATED)
    )


def life_cycle_stage(age_days: Column, rules: Rules) -> Column:
    """Return the 1-based index of the shortest activation window containing ``age_days``, or null if none does."""
    stages = enumerate(rules.activation_windows, start=1)
    return F.coalesce(
        *[F.when(age_days.between(0, end), stage) for stage, end in stages]
    )


def life_cycle_bucket(stage: Column, rules: Rules) -> Column:
    """Return the age range label for a life-cycle stage, such as '15-30'."""
    ends = rules.activation_windows
    starts = [0, *(end + 1 for end in ends[:-1])]
    return F.try_element_at(
        F.lit([f"{start}-{end}" for start, end in zip(starts, ends)]), stage
    )


def engagement_label(
    txn_count: Column, avg_txn_count: Column, utilization: Column, rules: Rules
) -> Column:
    """Classify a company's monthly engagement by card utilization and transaction count relative to the average."""
    is_high = (txn_count >= avg_txn_count) & (
        100 * utilization > rules.high_utilization_pct
    )
    has_low_activity = 100 * txn_count < rules.low_activity_pct * avg_txn_count
    has_low_utilization = 100 * utilization < rules.low_utilization_pct
    is_low = has_low_activity | has_low_utilization
    return (
        F.when(is_high, HIGH_ENGAGEMENT)
        .when(is_low, LOW_ENGAGEMENT)
        .otherwise(MEDIUM_ENGAGEMENT)
    )


def is_underperforming(
    max_idle_days: int | Column, min_benchmark_pct: int | Column
) -> Column:
    """Return whether an early-stage company has been inactive too long or is too far below benchmark. Never null."""
    is_inactive = F.col("days_since_last_txn") > max_idle_days
    is_below_benchmark = 100 * F.col("transactions") < min_benchmark_pct * F.col(
        "benchmark"
    )
    return F.coalesce(is_inactive | is_below_benchmark, F.lit(False))


def risk_label(rules: Rules) -> Column:
    """Classify an early-stage company's churn risk.

    Without a benchmark, a company is never labeled healthy and only inactivity makes it high risk.
    """
    is_recently_active = F.col("days_since_last_txn") <= rules.healthy_idle_days
    meets_benchmark = 100 * F.col(
        "transactions"
    ) >= rules.healthy_benchmark_pct * F.col("benchmark")
    is_high_risk = is_underperforming(rules.risky_idle_days, rules.risky_benchmark_pct)
    return (
        F.when(is_recently_active & meets_benchmark, HEALTHY)
        .when(is_high_risk, HIGH_RISK)
        .otherwise(MEDIUM_RISK)
    )
