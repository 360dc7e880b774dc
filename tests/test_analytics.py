"""Test the business rules on small inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from pytest import approx

from cardtide import Rules
from cardtide.plans import (
    cleaning,
    cohorts,
    dashboards,
    engagement,
    lifecycle,
    quality,
    retention,
    risk,
    support,
)
from tests.compare import collect_by_key, rows
from tests.made_up import (
    days_before_as_of,
    make_company,
    make_month_close_transactions,
    make_transaction,
    make_transactions,
    ticket,
)


def test_latest_month_is_trimmed_even_if_it_has_only_a_declined_transaction(
    spark, data
):
    dates = [date(2024, 5, 31), date(2024, 6, 1), date(2024, 6, 30), None]
    txns = [make_transaction("A", txn_date) for txn_date in dates]
    assert rows(
        cleaning.trim_last_month(spark, data(transactions=txns)), "transaction_date"
    ) == [(dates[0],)]

    open_month_dir = data(
        transactions=[*txns, make_transaction("A", date(2024, 7, 1), status="declined")]
    )
    assert cleaning.trim_last_month(spark, open_month_dir).count() == 3


def test_qualifying_filter_is_case_insensitive_and_preserves_original_text(spark, data):
    accepted = make_transaction(
        "A",
        days_before_as_of(1),
        "0.005",
        status=" Success",
        transaction_type="CASH_WITHDRAWAL",
    )
    rejected = [
        make_transaction("A", days_before_as_of(1), amount)
        for amount in (None, "", "0", "0.004", "-1")
    ]
    rejected += [
        make_transaction("A", days_before_as_of(1), status="pending"),
        make_transaction("A", days_before_as_of(1), transaction_type="refund"),
    ]
    cleaning.qualifying_transactions(
        spark,
        data(
            transactions=[
                accepted,
                accepted,
                *rejected,
                *make_month_close_transactions(),
            ]
        ),
    )
    assert rows(spark.table("qualifying_transactions"), "status", "amount") == [
        (" Success", Decimal("0.01"))
    ]


def test_deduplicates_before_casting(spark, data):
    row = make_transaction("A", days_before_as_of(1), "1.0", merchant_name="")
    cleaned_df = cleaning.clean_transactions(
        spark, data(transactions=[row, row, {**row, "amount": "1.00"}])
    )
    assert rows(cleaned_df, "amount", "merchant_name") == [(Decimal(1), None)] * 2


def test_activation_windows_include_last_day(spark, data):
    txns = make_transactions(
        "A", *[100 - offset for offset in (0, 0, 14, 15, 30, 31, 45, 46, 60, 61)]
    )
    data_dir = data(
        companies=[make_company("A"), make_company("B")],
        transactions=txns + make_month_close_transactions(),
    )
    assert rows(lifecycle.activation_windows(spark, data_dir)) == [
        ("A", days_before_as_of(100), 3, 5, 7, 9, Decimal(90)),
        ("B", None, 0, 0, 0, 0, Decimal(0)),
    ]
    assert rows(lifecycle.activation_windows_excl_first(spark, data_dir))[0] == (
        "A",
        days_before_as_of(100),
        2,
        7,
    )


def test_kyb_window_excludes_last_day_and_sorts_by_count_descending(spark, data):
    companies = [
        make_company(company_id, kyb_approval_date=days_before_as_of(50))
        for company_id in "ABC"
    ]
    companies.append(make_company("A", kyb_approval_date=days_before_as_of(40)))
    txns = (
        make_transactions("A", 51, 50, 21, 20)
        + make_transactions("B", 40, 40, 40)
        + make_transactions("C", 20)
    )
    result = lifecycle.kyb_window_txns(
        spark, data(companies=companies, transactions=txns)
    )
    assert [tuple(row) for row in result.collect()] == [("B", 3), ("A", 2)]


def test_company_inactive_for_30_days_is_neither_churned_nor_recently_active(
    spark, data
):
    txns = (
        make_transactions("A", 29)
        + make_transactions("B", 30)
        + make_transactions("C", 31)
        + make_transactions("unregistered", 0)
    )
    data_dir = data(
        companies=[make_company(company_id) for company_id in "ABCD"], transactions=txns
    )
    flags = collect_by_key(
        lifecycle.company_features(spark, data_dir), "company_id", "churn_flag"
    )
    assert flags == {
        "A": "unchurned",
        "B": "unchurned",
        "C": "churned",
        "D": "not_activated",
    }
    assert rows(lifecycle.active_companies_recent(spark, data_dir)) == [
        (days_before_as_of(0), 2)
    ]


def test_business_active_under_new_id_is_not_churned(spark, data):
    companies = [
        make_company("A", company_name="Same, Ltd."),
        make_company("B", company_name="SAME LTD"),
    ]
    data_dir = data(
        companies=companies,
        transactions=make_transactions("A", 200, 90)
        + make_transactions("B", 80, 2)
        + make_month_close_transactions(),
    )
    assert rows(lifecycle.churn_by_business(spark, data_dir)) == [
        ("A", 2, 1, days_before_as_of(200), days_before_as_of(2), "unchurned")
    ]


def test_early_stage_risk_uses_benchmark_for_each_lifecycle_bucket(spark, data):
    retained_txns = make_transactions(
        "R1", 100, 100, 100, 100, 75, 75, 0
    ) + make_transactions("R2", 61, 0)
    early_stage_txns = (
        make_transactions("steady", 5, 4, 3)
        + make_transactions("slow", 20, 2)
        + make_transactions("silent", 16, 16, 15, 15)
    )
    company_ids = ["R1", "R2", "gone", "steady", "slow", "silent"]
    txns = (
        retained_txns
        + early_stage_txns
        + make_transactions("gone", *[200] * 50)
        + make_month_close_transactions()
    )
    data_dir = data(
        companies=[make_company(company_id) for company_id in company_ids],
        transactions=txns,
    )
    assert rows(risk.retained_benchmark(spark, data_dir)) == [(2, 3, 4, 4, 4)]
    assert collect_by_key(
        risk.early_stage_risk(spark, data_dir), "company_id", "benchmark", "risk_label"
    ) == {
        "steady": (3, "Healthy"),
        "slow": (4, "High Risk"),
        "silent": (4, "High Risk"),
    }


def test_custom_rules_change_windows_and_column_names(spark, data):
    data_dir = data(
        companies=[make_company("A")],
        transactions=make_transactions("A", 80, 73, 11)
        + make_month_close_transactions(),
    )
    result = lifecycle.features_dashboard(
        spark, data_dir, Rules(activation_windows=(7, 90), churn_days=10)
    )
    columns = [
        "activation_7d_txns",
        "activation_90d_volume",
        "life_cycle_bucket",
        "churn_flag",
    ]
    assert rows(result, *columns) == [(2, Decimal(30), "8-90", "churned")]


def test_new_card_lowers_utilization_of_earlier_months(spark, data):
    txns = [
        make_transaction("A", days_before_as_of(days), card_id=card_id)
        for days, card_id in [(40, "1"), (5, "1"), (5, "2"), (5, "3")]
    ]
    result = engagement.company_month_engagement(
        spark, data(transactions=txns + make_month_close_transactions())
    )
    assert collect_by_key(
        result, "period_date", "card_utilization", "engagement_label"
    ) == {
        date(2024, 5, 1): (Decimal("0.33"), "Low Engagement"),
        date(2024, 6, 1): (Decimal("1.00"), "High Engagement"),
    }


def test_quartiles_interpolate_and_value_on_iqr_fence_is_not_an_outlier(spark, data):
    volumes = {
        "A": "0.10",
        "B": "0.20",
        "C": "0.40",
        "D": "0.50",
        "E": "0.60",
        "F": "1.06",
    }
    counts = {"A": 1, "B": 1, "C": 1, "D": 3, "E": 3, "F": 6}
    txns = [
        make_transaction(company_id, days_before_as_of(1), volume)
        for company_id, volume in volumes.items()
    ]
    txns += [
        make_transaction(f"old {company_id}", days_before_as_of(99))
        for company_id, count in counts.items()
        for _ in range(count)
    ]
    companies = [make_company(row["company_id"]) for row in txns]
    stats = rows(
        cohorts.cohort_boxplot_stats(
            spark,
            data(
                companies=companies, transactions=txns + make_month_close_transactions()
            ),
        )
    )
    assert stats[0] == ("churned", "activation_60d_txns", 1.0, 2.0, 3.0, 1.0, 6.0, 0, 0)
    assert stats[3] == (
        "unchurned",
        "activation_60d_volume",
        0.25,
        0.45,
        0.575,
        0.1,
        1.06,
        0,
        0,
    )


def test_cohort_means_weight_companies_equally_and_round_half_to_even(spark, data):
    txns = (
        make_transactions("A", 1, amount="100")
        + make_transactions("B", 1, 1, 1, 1)
        + make_transactions("C", 99)
    )
    data_dir = data(
        companies=[make_company(company_id) for company_id in "ABC"],
        transactions=txns + make_month_close_transactions(),
    )
    assert rows(cohorts.cohort_first_window(spark, data_dir))[1] == (
        "unchurned",
        2,
        70.0,
        55.0,
        2.5,
        2,
    )
    assert collect_by_key(cohorts.cohort_gap(spark, data_dir), "metric", "gap_pct")[
        "txns"
    ] == approx(60)


def test_growth_is_null_after_month_without_transactions(spark, data):
    data_dir = data(
        transactions=make_transactions("A", 100, 40, 40, 5, 5, 5)
        + make_month_close_transactions()
    )
    growth = collect_by_key(
        dashboards.kpi_business_health(spark, data_dir),
        "period_date",
        "transactions_growth_pct",
    )
    assert growth == {
        date(2024, 3, 1): None,
        date(2024, 5, 1): None,
        date(2024, 6, 1): 50.0,
    }


def test_gap_of_exactly_30_days_continues_activity_spell(spark, data):
    spells_df = retention.activity_spells(
        spark,
        data(
            transactions=make_transactions("A", 70, 40, 9)
            + make_month_close_transactions()
        ),
    )
    assert rows(spells_df, "spell_no", "start_date", "end_date", "gap_days") == [
        (1, days_before_as_of(70), days_before_as_of(40), None),
        (2, days_before_as_of(9), days_before_as_of(9), 31),
    ]


def test_resolution_after_cutoff_drops_all_rows_of_ticket_but_not_other_null_ids(
    spark, data
):
    tickets = [
        ticket(
            "on time",
            created_date=days_before_as_of(3),
            resolved_date=days_before_as_of(0),
        ),
        ticket("open", created_date=days_before_as_of(-9)),
        ticket("late", resolved_date=days_before_as_of(-1)),
        ticket("late"),
        ticket(None, resolved_date=days_before_as_of(-1)),
        ticket(None, resolved_date=days_before_as_of(2)),
    ]
    data_dir = data(tickets=tickets)
    snapshot_df = cleaning.support_tickets_snapshot(spark, data_dir)
    assert rows(snapshot_df, "ticket_id", "resolution_time") == [
        (None, -2),
        ("on time", 3),
        ("open", None),
    ]
    assert (
        cleaning.support_tickets_snapshot(
            spark, data_dir, rules=Rules(ticket_cutoff=days_before_as_of(-1))
        ).count()
        == 6
    )


def test_ticket_creation_date_is_excluded_from_before_and_after_windows(spark, data):
    txns = (
        make_transactions("A", 71, 70, 41, 40, 39, 10, 10, 9)
        + make_month_close_transactions()
    )
    data_dir = data(
        transactions=txns, tickets=[ticket("K", created_date=days_before_as_of(40))]
    )
    assert rows(support.activity_around_tickets(spark, data_dir)) == [
        ("K", "A", days_before_as_of(40), 2, 20, 3, 30, True)
    ]


def test_duplicate_key_rows_are_sorted_by_key(spark, messy_dir, many_slices):
    ids = [
        row.transaction_id
        for row in quality.rows_of_duplicate_keys(spark, messy_dir).collect()
    ]
    assert len(set(ids)) > 100 and ids == sorted(ids)
