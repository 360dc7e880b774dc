"""Publish the standard reports from the output of a full refresh."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import cohorts, kpis, retention
from cardtide.operators.profiling import compute_control_totals
from cardtide.operators.relational import union_all
from cardtide.plans.refresh import refresh_relations
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.session import run_concurrently
from cardtide.sources.catalog import publish_permanent_view
from cardtide.sources.inputs import Inputs
from cardtide.sources.table import Table
from cardtide.sources.workspace import resolve_output_dir

_SUMMARIES = (
    "features_dashboard",
    "company_month_engagement",
    "early_stage_risk",
    "support_tickets_snapshot",
)


class UnfinishedRefreshError(RuntimeError):
    """Raised when the stored relations do not all come from the same refresh."""


def _get_report_builders(
    inputs: Inputs, rules: Rules
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to its builder. Builders read only the summary tables, not the transactions."""
    tables = [inputs.stored(name) for name in _SUMMARIES]
    fingerprints = {table.note("source") for table in tables}
    if len(fingerprints) > 1 or None in fingerprints:
        raise UnfinishedRefreshError(
            "run full_refresh to its end before publishing reports"
        )
    companies_df, engagement_df, risks_df, tickets_df = (
        table.read() for table in tables
    )
    monthly_df = engagement_df.select(
        "company_id",
        "period_date",
        "transactions",
        F.col("transaction_volume").alias("volume"),
    )
    lifetime_totals_df = monthly_df.groupBy("company_id").agg(
        F.sum("transactions").alias("lifetime_txns"),
        F.sum("volume").alias("lifetime_volume"),
    )
    return {
        "kpi_business_health": partial(kpis.business_health, monthly_df),
        "kpi_engagement_mix": partial(kpis.engagement_mix, engagement_df),
        "kpi_risk_summary": partial(kpis.risk_summary, risks_df, rules),
        "kpi_support_monthly": partial(kpis.support_monthly, tickets_df),
        "churn_flag_counts": partial(cohorts.flag_counts, companies_df),
        "cohort_totals": partial(
            cohorts.lifetime_means, companies_df.join(lifetime_totals_df, "company_id")
        ),
        "cohort_first_window": partial(cohorts.early_means, companies_df, rules),
        "cohort_describe": partial(cohorts.describe, companies_df, rules),
        "cohort_boxplot_stats": partial(cohorts.box_plot, companies_df, rules),
        "cohort_gap": partial(cohorts.early_gap, companies_df, rules),
        "cohort_retention": partial(retention.retention_triangle, monthly_df),
        "growth_accounting": partial(retention.growth_accounting, monthly_df),
    }


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str = "reports",
) -> DataFrame:
    """Write the twelve dashboard, cohort and retention reports, and publish them as permanent views.

    ``data_dir`` is the output directory of a full refresh run with the same rules. If it contains raw tables
    instead, they are refreshed into ``out_dir`` first. Views are updated only after all reports are written.
    Returns control totals for every numeric column, computed from the published views.
    """
    inputs, out_dir = Inputs(spark, data_dir), resolve_output_dir(spark, out_dir)
    if not inputs.is_refresh_output():
        refresh_relations(inputs, out_dir, rules)
        inputs = Inputs(spark, out_dir)
    builders = _get_report_builders(inputs, rules)
    tables = {name: Table(spark, f"{out_dir}/{name}") for name in builders}

    def write_report(name: str) -> None:
        tables[name].replace(builders[name]())

    run_concurrently(spark, [partial(write_report, name) for name in builders])
    views = {
        name: publish_permanent_view(database, name, table)
        for name, table in tables.items()
    }
    return union_all(
        compute_control_totals(view).select(F.lit(name).alias("report"), "*")
        for name, view in views.items()
    )
