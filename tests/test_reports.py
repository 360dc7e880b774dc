"""Tests for reports built from persisted refresh output and for their permanent catalog views."""

import re
from datetime import date

import pytest

from cardtide.plans import (
    cohorts,
    cohorts_sql,
    dashboards,
    dashboards_sql,
    lifecycle,
    lifecycle_sql,
    refresh,
    reports,
    retention,
    retention_sql,
    support,
    support_sql,
)
from cardtide.plans.portfolio import Portfolio
from cardtide.sources.table import Table
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb, rows
from tests.failures import stopping_at
from tests.made_up import make_company, make_month_close_transactions, make_transactions

MODULES = (cohorts_sql, dashboards_sql, lifecycle_sql, retention_sql, support_sql)
SQL = {name.lower(): sql for module in MODULES for name, sql in vars(module).items()}


@pytest.fixture(scope="module")
def refreshed(spark, messy_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("refreshed"))
    refresh.full_refresh(spark, messy_dir, output_dir)
    return output_dir


@pytest.mark.parametrize(
    "job",
    [
        cohorts.spend_mix_by_cohort,
        dashboards.kpi_engagement_mix,
        retention.activation_funnel,
        lifecycle.company_features,
        lifecycle.churn_by_business,
        support.activity_around_tickets,
    ],
    ids=lambda job: job.__name__,
)
def test_report_from_clean_tables_matches_report_from_raw_tables(
    spark, refreshed, messy_dir, job
):
    assert_matches_sql(job(spark, refreshed), SQL[job.__name__], messy_dir)


def test_stored_spending_avoids_shuffle_and_parsing_and_prunes_open_month(
    spark, refreshed
):
    spending_df = Portfolio(spark, refreshed).spending
    assert not re.search(
        "Exchange|RLIKE", spending_df._jdf.queryExecution().executedPlan().toString()
    )
    assert spending_df.inputFiles() and not any(
        re.search("2024-07-01|undated", file) for file in spending_df.inputFiles()
    )


def test_date_range_read_prunes_month_partitions(spark, refreshed):
    table = Table(spark, f"{refreshed}/clean_transactions")
    in_range_df = table.read_dates(
        "transaction_date", date(2024, 3, 20), date(2024, 4, 1)
    )
    assert {
        re.search("part=([^/]+)", file)[1] for file in in_range_df.inputFiles()
    } == {"2024-03-01", "2024-04-01"}
    assert rows(in_range_df) == rows(
        table.read().filter("transaction_date BETWEEN '2024-03-20' AND '2024-04-01'")
    )


def test_reports_are_visible_to_other_sessions_and_match_control_totals(
    spark, refreshed, messy_dir, out
):
    reports.publish_reports(spark, refreshed, out, database="standing")
    totals = rows(reports.publish_reports(spark, refreshed, out, database="standing"))
    report_names = {row[0] for row in totals}
    expected = []
    assert len(report_names) == 12
    for name in report_names:
        assert_matches_sql(
            spark.newSession().table(f"standing.{name}"), SQL[name], messy_dir
        )
        with connect_duckdb(messy_dir) as connection:
            report = connection.sql(SQL[name]).df().select_dtypes("number")
        for column, values in report.items():
            expected.append(
                (name, column, len(values), values.count(), float(values.abs().sum()))
            )
    assert_same_rows(totals, expected)


def test_report_views_switch_together_and_require_complete_refresh(
    spark, data, refreshed, out
):
    totals = {
        row[:2]: row[2:]
        for row in rows(
            reports.publish_reports(spark, data(), out, database="switching")
        )
    }
    assert totals["churn_flag_counts", "companies"] == (0, 0, None) and totals[
        "cohort_gap", "gap_pct"
    ] == (3, 0, None)
    with stopping_at("growth_accounting", version=2):
        reports.publish_reports(spark, refreshed, out, database="switching")
    assert spark.table("switching.churn_flag_counts").isEmpty()

    with stopping_at("early_stage_risk", version=2):
        refresh.full_refresh(spark, data(companies=[make_company("A")]), out)
    with pytest.raises(reports.UnfinishedRefreshError):
        reports.publish_reports(spark, out, out, database="switching")
    reports.publish_reports(spark, data(), out, database="switching")
    assert rows(spark.table("switching.churn_flag_counts")) == [("not_activated", 1)]


def test_dashboard_views_show_latest_successful_export(spark, data, out):
    def read_views() -> list[list[tuple]]:
        views = ["boards.kpi_business_health", "boards.fact_engagement"]
        return [rows(spark.newSession().table(view), "transactions") for view in views]

    for days in ([3], [3, 4]):
        data_dir = data(
            transactions=make_transactions("A", *days) + make_month_close_transactions()
        )
        dashboards.kpi_business_health(spark, data_dir, out, database="boards")
        dashboards.dashboard_model_export(spark, data_dir, out, database="boards")
    assert read_views() == [[(2,)], [(2,)]]
    with stopping_at("dim_card", version=3):
        dashboards.dashboard_model_export(
            spark, data(transactions=[]), out, database="boards"
        )
    assert read_views() == [[(2,)], [(2,)]]
