"""Compare every job expressible in plain SQL with its DuckDB reference query: column names, types and rows."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardtide.plans import (
    cleaning,
    cleaning_sql,
    cohorts,
    cohorts_sql,
    dashboards,
    dashboards_sql,
    engagement,
    engagement_sql,
    lifecycle,
    lifecycle_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    retention,
    retention_sql,
    risk,
    risk_sql,
    support,
    support_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    cleaning.clean_companies: cleaning_sql.CLEAN_COMPANIES,
    cleaning.clean_cards: cleaning_sql.CLEAN_CARDS,
    cleaning.clean_tickets: cleaning_sql.CLEAN_TICKETS,
    cleaning.clean_transactions: cleaning_sql.CLEAN_TRANSACTIONS,
    cleaning.normalize_names: cleaning_sql.NORMALIZE_NAMES,
    cleaning.exact_dedup: cleaning_sql.EXACT_DEDUP,
    cleaning.trim_last_month: cleaning_sql.TRIM_LAST_MONTH,
    cleaning.qualifying_transactions: cleaning_sql.QUALIFYING_TRANSACTIONS,
    cleaning.qualifying_transactions_untrimmed: cleaning_sql.QUALIFYING_TRANSACTIONS_UNTRIMMED,
    cleaning.support_tickets_snapshot: cleaning_sql.SUPPORT_TICKETS_SNAPSHOT,
    cleaning.enforce_keys: cleaning_sql.ENFORCE_KEYS,
    cleaning.volume_reconciliation: cleaning_sql.VOLUME_RECONCILIATION,
    quality.profile_row_key_counts: quality_sql.PROFILE_ROW_KEY_COUNTS,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.rows_of_duplicate_keys: quality_sql.ROWS_OF_DUPLICATE_KEYS,
    quality.duplicate_record_review: quality_sql.DUPLICATE_RECORD_REVIEW,
    quality.surplus_duplicates: quality_sql.SURPLUS_DUPLICATES,
    quality.blank_profile: quality_sql.BLANK_PROFILE,
    quality.blank_values: quality_sql.BLANK_VALUES,
    quality.malformed_values: quality_sql.MALFORMED_VALUES,
    quality.value_frequency: quality_sql.VALUE_FREQUENCY,
    quality.distinct_values: quality_sql.DISTINCT_VALUES,
    quality.pk_violations: quality_sql.PK_VIOLATIONS,
    quality.fk_violations: quality_sql.FK_VIOLATIONS,
    quality.clean_report: quality_sql.CLEAN_REPORT,
    quality.ticket_conflicts: quality_sql.TICKET_CONFLICTS,
    quality.transaction_card_conflicts: quality_sql.TRANSACTION_CARD_CONFLICTS,
    lifecycle.features: lifecycle_sql.FEATURES,
    lifecycle.company_features: lifecycle_sql.COMPANY_FEATURES,
    lifecycle.features_dashboard: lifecycle_sql.FEATURES_DASHBOARD,
    lifecycle.features_dashboard_untrimmed: lifecycle_sql.FEATURES_DASHBOARD_UNTRIMMED,
    lifecycle.first_txn_dates: lifecycle_sql.FIRST_TXN_DATES,
    lifecycle.churn_flags: lifecycle_sql.CHURN_FLAGS,
    lifecycle.churn_flag_counts: lifecycle_sql.CHURN_FLAG_COUNTS,
    lifecycle.lifecycle_buckets: lifecycle_sql.LIFECYCLE_BUCKETS,
    lifecycle.activation_windows: lifecycle_sql.ACTIVATION_WINDOWS,
    lifecycle.activation_windows_excl_first: lifecycle_sql.ACTIVATION_WINDOWS_EXCL_FIRST,
    lifecycle.kyb_window_txns: lifecycle_sql.KYB_WINDOW_TXNS,
    lifecycle.active_companies_recent: lifecycle_sql.ACTIVE_COMPANIES_RECENT,
    lifecycle.features_ranked: lifecycle_sql.FEATURES_RANKED,
    lifecycle.card_usage: lifecycle_sql.CARD_USAGE,
    lifecycle.company_alias_groups: lifecycle_sql.COMPANY_ALIAS_GROUPS,
    lifecycle.churn_by_business: lifecycle_sql.CHURN_BY_BUSINESS,
    engagement.company_month_activity: engagement_sql.COMPANY_MONTH_ACTIVITY,
    engagement.activated_cards: engagement_sql.ACTIVATED_CARDS,
    engagement.monthly_average_activity: engagement_sql.MONTHLY_AVERAGE_ACTIVITY,
    engagement.company_month_engagement: engagement_sql.COMPANY_MONTH_ENGAGEMENT,
    engagement.engagement_transitions: engagement_sql.ENGAGEMENT_TRANSITIONS,
    engagement.engagement_outlook: engagement_sql.ENGAGEMENT_OUTLOOK,
    risk.retained_benchmark: risk_sql.RETAINED_BENCHMARK,
    risk.early_stage_risk: risk_sql.EARLY_STAGE_RISK,
    risk.intervention_worklist: risk_sql.INTERVENTION_WORKLIST,
    risk.risk_label_backtest: risk_sql.RISK_LABEL_BACKTEST,
    risk.risk_threshold_search: risk_sql.RISK_THRESHOLD_SEARCH,
    cohorts.cohort_totals: cohorts_sql.COHORT_TOTALS,
    cohorts.cohort_first_window: cohorts_sql.COHORT_FIRST_WINDOW,
    cohorts.cohort_gap: cohorts_sql.COHORT_GAP,
    cohorts.cohort_describe: cohorts_sql.COHORT_DESCRIBE,
    cohorts.cohort_boxplot_stats: cohorts_sql.COHORT_BOXPLOT_STATS,
    cohorts.early_signal_curve: cohorts_sql.EARLY_SIGNAL_CURVE,
    cohorts.churn_by_segment: cohorts_sql.CHURN_BY_SEGMENT,
    cohorts.spend_mix_by_cohort: cohorts_sql.SPEND_MIX_BY_COHORT,
    retention.activation_funnel: retention_sql.ACTIVATION_FUNNEL,
    retention.cohort_retention: retention_sql.COHORT_RETENTION,
    retention.growth_accounting: retention_sql.GROWTH_ACCOUNTING,
    retention.activity_spells: retention_sql.ACTIVITY_SPELLS,
    retention.churn_survival_curve: retention_sql.CHURN_SURVIVAL_CURVE,
    retention.rolling_active_companies: retention_sql.ROLLING_ACTIVE_COMPANIES,
    retention.company_volume_forecast: retention_sql.COMPANY_VOLUME_FORECAST,
    support.tickets_created_after: support_sql.TICKETS_CREATED_AFTER,
    support.tickets_by_type: support_sql.TICKETS_BY_TYPE,
    support.ticket_backlog_daily: support_sql.TICKET_BACKLOG_DAILY,
    support.support_bottlenecks: support_sql.SUPPORT_BOTTLENECKS,
    support.support_by_churn_flag: support_sql.SUPPORT_BY_CHURN_FLAG,
    support.activity_around_tickets: support_sql.ACTIVITY_AROUND_TICKETS,
    support.ticket_time_in_status: support_sql.TICKET_TIME_IN_STATUS,
    dashboards.kpi_business_health: dashboards_sql.KPI_BUSINESS_HEALTH,
    dashboards.kpi_engagement_mix: dashboards_sql.KPI_ENGAGEMENT_MIX,
    dashboards.kpi_risk_summary: dashboards_sql.KPI_RISK_SUMMARY,
    dashboards.kpi_support_monthly: dashboards_sql.KPI_SUPPORT_MONTHLY,
    dashboards.top_companies_by_month: dashboards_sql.TOP_COMPANIES_BY_MONTH,
    dashboards.currency_mix: dashboards_sql.CURRENCY_MIX,
    refresh.full_refresh: refresh_sql.RELATION_SIZES,
    refresh.sql_views: refresh_sql.ACCOUNT_OVERVIEW,
}


def compare(spark, job, data_dir: str) -> None:
    result = job(spark, data_dir)
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since on small data they spend most of their time waiting.

    Each gets its own Spark session to isolate its temp views.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        name: request.getfixturevalue(name)
        for name in {case["folder"] for case in cases}
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["folder"]): pool.submit(
            compare, spark.newSession(), case["job"], data_dirs[case["folder"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, folder):
    comparisons[job, folder].result()
