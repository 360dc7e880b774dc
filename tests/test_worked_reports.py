"""Check reports on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from cardtide.plans import (
    cleaning,
    cohorts,
    engagement,
    lifecycle,
    quality,
    retention,
    risk,
    support,
)
from cardtide.sources.table import Table
from tests.compare import assert_same_rows, rows
from tests.made_up import (
    days_before_as_of,
    make_card,
    make_company,
    make_month_close_transactions,
    make_transaction,
    make_transactions,
    ticket,
)

MARCH, APRIL, MAY, JUNE, JULY = (date(2024, month, 1) for month in range(3, 8))
HIGH = "High Engagement"
MEDIUM = "Medium Engagement"
LOW = "Low Engagement"
INACTIVE = "Inactive"


@pytest.fixture
def closed(data):
    """Return a factory for datasets whose last closed month is June. Companies default to those in the transactions."""

    def write_dataset(transactions: list[dict], **tables) -> str:
        default_companies = [
            make_company(company_id)
            for company_id in {row["company_id"] for row in transactions}
        ]
        return data(
            transactions=transactions + make_month_close_transactions(),
            **{"companies": default_companies, **tables},
        )

    return write_dataset


def assert_frame_rows(df, *expected: tuple) -> None:
    assert_same_rows(df.collect(), expected)


@pytest.fixture
def pausing(closed) -> str:
    """A is active from April to June, B is inactive in May, and C starts in June. Each has one card with equal usage."""
    active_months = {
        "A": [APRIL, MAY, JUNE],
        "B": [APRIL, JUNE],
        "C": [JUNE],
        None: [MARCH],
    }
    return closed(
        [
            make_transaction(company_id, month)
            for company_id, months in active_months.items()
            for month in months
        ]
    )


def test_engagement_transitions(spark, pausing):
    assert_frame_rows(
        engagement.engagement_transitions(spark, pausing),
        (MAY, HIGH, HIGH, 1, 0.5),
        (MAY, HIGH, INACTIVE, 1, 0.5),
        (JUNE, HIGH, HIGH, 1, 1.0),
        (JUNE, INACTIVE, HIGH, 1, 1.0),
    )


def test_engagement_outlook(spark, pausing):
    outlook = engagement.engagement_outlook(spark, pausing).collect()
    state_counts = [(3.0, 0.0), (2.0, 1.0), (7 / 3, 2 / 3)]
    expected = [
        (months_ahead, state, company_count)
        for months_ahead, (high, inactive) in enumerate(state_counts)
        for state, company_count in [
            (HIGH, high),
            (MEDIUM, 0.0),
            (LOW, 0.0),
            (INACTIVE, inactive),
        ]
    ]
    assert len(outlook) == 52
    assert_same_rows([row for row in outlook if row.months_ahead < 3], expected)


def test_cohort_retention(spark, pausing):
    assert_frame_rows(
        retention.cohort_retention(spark, pausing),
        (APRIL, 0, 2, 2, 20, 1.0),
        (APRIL, 1, 2, 1, 10, 0.5),
        (APRIL, 2, 2, 2, 20, 1.0),
        (JUNE, 0, 1, 1, 10, 1.0),
    )


def test_growth_accounting(spark, pausing):
    assert_frame_rows(
        retention.growth_accounting(spark, pausing),
        (APRIL, "new", 2, 20, 0),
        (MAY, "continuing", 1, 10, 10),
        (MAY, "lost", 1, 0, 10),
        (JUNE, "continuing", 1, 10, 10),
        (JUNE, "returned", 1, 10, 0),
        (JUNE, "new", 1, 10, 0),
    )


@pytest.fixture
def hindsight(closed) -> str:
    """Backtest dataset: the benchmark was 5 at the cutoff 90 days ago. Early-stage companies "silent" and "slow" later churned."""
    return closed(
        make_transactions("veteran", 300, 300, 300, 300, 300, 120)
        + make_transactions("healthy", 104, 104, 104, 97, 30)
        + make_transactions("waning", 104, 104, 104, 1)
        + make_transactions("silent", 105, 105, 105, 105, 105, 89, 31)
        + make_transactions("slow", 90, 90)
        + make_transactions("too young", 89)
    )


def test_risk_label_backtest(spark, hindsight):
    assert_frame_rows(
        risk.risk_label_backtest(spark, hindsight),
        ("0-14", "Healthy", 1, 0, 0.0),
        ("0-14", "Medium Risk", 1, 0, 0.0),
        ("0-14", "High Risk", 1, 1, 1.0),
        ("15-30", "High Risk", 1, 1, 1.0),
    )


def test_risk_threshold_search(spark, hindsight):
    metrics_by_thresholds = {
        row[:2]: row[2:] for row in rows(risk.risk_threshold_search(spark, hindsight))
    }
    assert len(metrics_by_thresholds) == 36
    assert metrics_by_thresholds[14, 60] == (2, 2, 0, 1.0, 1.0)
    assert metrics_by_thresholds[14, 40] == (1, 1, 1, 1.0, 0.5)
    assert metrics_by_thresholds[7, 20] == (2, 1, 1, 0.5, 0.5)
    assert metrics_by_thresholds[21, 40] == (0, 0, 2, None, 0.0)
    assert metrics_by_thresholds[28, 100] == (3, 1, 1, 1 / 3, 0.5)


def test_intervention_worklist(spark, closed):
    transactions = [
        make_transaction(company_id, days_before_as_of(15))
        for company_id in ("a", "B", "asks", "alone")
    ] + make_transactions("rich", 15, amount="99")
    companies = [
        make_company(company_id, account_manager="m")
        for company_id in ("a", "B", "asks", "rich", "medium")
    ]
    tickets = [
        ticket("1", "asks", status="solved"),
        ticket("2", "a", resolved_date=days_before_as_of(0)),
        ticket("3", "medium"),
    ]
    data_dir = closed(
        transactions + make_transactions("medium", 14),
        companies=[*companies, make_company("alone")],
        tickets=tickets,
    )
    assert_frame_rows(
        risk.intervention_worklist(spark, data_dir).drop("company_name"),
        ("asks", "m", 1, "High Risk", 15, 10, 1),
        ("rich", "m", 2, "High Risk", 15, 99, 0),
        ("B", "m", 3, "High Risk", 15, 10, 0),
        ("a", "m", 4, "High Risk", 15, 10, 0),
        ("medium", "m", 5, "Medium Risk", 14, 10, 1),
        ("alone", None, 1, "High Risk", 15, 10, 0),
    )


@pytest.fixture
def two_cohorts(closed) -> str:
    """Churned companies with 1, 2 and 4 transactions in the activation window, and a retained company with 2."""
    churned_transactions = (
        make_transactions("A", 200, 139)
        + make_transactions("B", 200, 140, category="")
        + make_transactions("C", 200, 200, 199, 199)
    )
    return closed(
        churned_transactions + make_transactions("D", 200, 200, 30, category="fuel")
    )


def test_cohort_describe(spark, two_cohorts):
    stddev = (7 / 3) ** 0.5
    assert_frame_rows(
        cohorts.cohort_describe(spark, two_cohorts),
        ("churned", "activation_60d_txns", 3, 7 / 3, stddev, 1.0, 1.5, 2.0, 3.0, 4.0),
        (
            "churned",
            "activation_60d_volume",
            3,
            70 / 3,
            10 * stddev,
            10.0,
            15.0,
            20.0,
            30.0,
            40.0,
        ),
        ("unchurned", "activation_60d_txns", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0),
        (
            "unchurned",
            "activation_60d_volume",
            1,
            20.0,
            None,
            20.0,
            20.0,
            20.0,
            20.0,
            20.0,
        ),
    )


def test_spend_mix_by_cohort(spark, two_cohorts):
    assert_frame_rows(
        cohorts.spend_mix_by_cohort(spark, two_cohorts),
        ("churned", None, 5, 50, 2, 2 / 3, 5 / 7),
        ("churned", "", 2, 20, 1, 1 / 3, 2 / 7),
        ("unchurned", "fuel", 2, 20, 1, 1.0, 1.0),
    )


def test_early_signal_curve(spark, two_cohorts):
    assert_frame_rows(
        cohorts.early_signal_curve(spark, two_cohorts).filter(
            "metric = 'txns' AND age_days IN (0, 59, 60)"
        ),
        (0, "txns", 3, 1, 4 / 3, 2.0, 2.5 / 3),
        (59, "txns", 3, 1, 2.0, 2.0, 2 / 3),
        (60, "txns", 3, 1, 7 / 3, 2.0, 0.5),
    )


def test_churn_survival_curve(spark, closed):
    transactions = (
        make_transactions("A", 100)
        + make_transactions("B", 41, 31)
        + make_transactions("C", 10)
        + make_transactions("D", 50, 30)
    )
    assert_frame_rows(
        retention.churn_survival_curve(spark, closed(transactions)),
        (None, 0, 4, 1, 0, 0.75),
        (None, 10, 3, 1, 1, 0.5),
        (None, 50, 1, 0, 1, 0.5),
    )


def test_rolling_active_companies(spark, closed):
    transactions = (
        make_transactions("A", 28, 28, 27)
        + make_transactions("B", 27)
        + make_transactions(None, -3)
    )
    counts_by_day = {
        day: counts
        for day, *counts in rows(
            retention.rolling_active_companies(spark, closed(transactions))
        )
    }
    expected = {
        28: [1, 1, 1],
        27: [2, 2, 2],
        21: [0, 2, 2],
        20: [0, 0, 2],
        -2: [0, 0, 2],
        -3: [0, 0, 0],
    }
    assert (
        len(counts_by_day) == 32
        and {days: counts_by_day[days_before_as_of(days)] for days in expected}
        == expected
    )


def test_company_volume_forecast(spark, closed):
    transactions = [
        make_transaction("grows", APRIL, "10"),
        make_transaction("grows", JUNE, "50"),
        make_transaction("stops", APRIL, "30"),
    ]
    assert_frame_rows(
        retention.company_volume_forecast(
            spark, closed([*transactions, make_transaction("too short", MAY)])
        ),
        ("grows", 3, 20.0, JULY, 60.0),
        ("stops", 3, -15.0, JULY, 0.0),
    )


def test_ticket_backlog_daily(spark, data):
    included_tickets = [
        ticket("1", "A", days_before_as_of(2), days_before_as_of(2)),
        ticket("1", "A", days_before_as_of(2), days_before_as_of(0)),
        ticket("2", "A", days_before_as_of(2), days_before_as_of(-1)),
    ]
    excluded_tickets = [
        ticket("3", "A", days_before_as_of(5), days_before_as_of(6)),
        ticket("4", "A", None),
        ticket("5", "A", days_before_as_of(-1)),
    ]
    assert_frame_rows(
        support.ticket_backlog_daily(
            spark,
            data(
                tickets=[
                    *included_tickets * 2,
                    *excluded_tickets,
                    ticket("6", priority="P1"),
                ]
            ),
        ),
        (None, days_before_as_of(2), 3, 1, 2),
        (None, days_before_as_of(1), 0, 0, 2),
        (None, days_before_as_of(0), 0, 1, 1),
        ("P1", days_before_as_of(0), 1, 0, 1),
    )


def test_support_bottlenecks(spark, data):
    solved_tickets = [
        ticket(
            str(n),
            "A",
            days_before_as_of(20),
            days_before_as_of(20 - n),
            agent="x",
            satisfaction_score="4",
        )
        for n in (-2, 0, 10)
    ]
    unassigned_tickets = [
        ticket("open", "A", days_before_as_of(9), satisfaction_score="1"),
        ticket("late", "A", days_before_as_of(30), days_before_as_of(-1)),
    ]
    assert_frame_rows(
        support.support_bottlenecks(
            spark, data(tickets=solved_tickets + unassigned_tickets)
        ),
        ("agent", "x", 3, 0, None, 0.0, 8.0, 4.0),
        ("agent", None, 1, 1, days_before_as_of(9), None, None, 1.0),
        ("ticket_type", None, 4, 1, days_before_as_of(9), 0.0, 8.0, 3.25),
        ("priority", None, 4, 1, days_before_as_of(9), 0.0, 8.0, 3.25),
    )


def test_card_usage(spark, closed):
    cards = [
        make_card("K", "B", card_limit=Decimal(30)),
        make_card("K", "A", card_limit=Decimal(20)),
        make_card("L", "A"),
    ]
    transactions = make_transactions(
        "other", 70, 70, 70, 31, 30, card_id="K"
    ) + make_transactions("A", 31, -2, card_id="L")
    assert_frame_rows(
        lifecycle.card_usage(
            spark,
            closed(
                transactions,
                cards=[*cards, make_card("M", None, card_limit=Decimal(0))],
            ),
        ),
        ("K", "A", 20, 5, 50, 30, days_before_as_of(30), 1, "in_use"),
        ("L", "A", None, 1, 10, 10, days_before_as_of(31), None, "dormant"),
        ("M", None, 0, 0, 0, 0, None, 0, "unused"),
    )


def test_transaction_card_conflicts(spark, closed):
    cards = [
        make_card("K", "A", activation_date=str(days_before_as_of(5))),
        make_card("K", "B", activation_date=str(days_before_as_of(9))),
        make_card("L", "A"),
    ]
    transactions = (
        make_transactions("A", 10, 9, card_id="K")
        + make_transactions("C", 20, card_id="K")
        + make_transactions(None, -2, card_id="L")
    )
    assert_frame_rows(
        quality.transaction_card_conflicts(
            spark, closed(transactions + make_transactions("A", 1), cards=cards)
        ).drop("transaction_id"),
        (
            "K",
            "A",
            days_before_as_of(10),
            10,
            days_before_as_of(9),
            "before_activation",
        ),
        ("K", "C", days_before_as_of(20), 10, days_before_as_of(9), "other_company"),
        ("L", None, days_before_as_of(-2), 10, None, "never_activated"),
    )


def test_activation_funnel(spark, closed):
    companies = [
        make_company(company_id, kyb_approval_date=days_before_as_of(40))
        for company_id in "ABC"
    ] + [make_company("D")]
    cards = [
        make_card("K", "A", activation_date="2024-02-30"),
        make_card("L", "C", activation_date="2024-02-29"),
    ]
    data_dir = closed(
        make_transactions("A", 43, 30) + make_transactions("B", 32, 31),
        companies=companies,
        cards=cards,
    )
    assert_frame_rows(
        retention.activation_funnel(spark, data_dir),
        (MAY, 3, 2, 1, 2, 1, 2.5),
        (None, 1, 0, 0, 0, 0, None),
    )


def test_churn_by_segment(spark, closed):
    companies = [
        make_company("A", plan="Plus"),
        make_company("B", plan="Scale"),
        make_company("B", plan="Plus"),
        make_company("C"),
    ]
    result_df = cohorts.churn_by_segment(
        spark,
        closed(
            make_transactions("A", 31) + make_transactions("B", 30), companies=companies
        ),
    )
    by_plan = [
        (None, None, "Plus", 2, 0, 1, 1, 0.5),
        (None, None, None, 1, 1, 0, 0, None),
    ]
    all_plans = [
        (grouping_id, None, None, None, 3, 1, 1, 1, 0.5) for grouping_id in (1, 3, 5, 7)
    ]
    assert_frame_rows(
        result_df,
        *all_plans,
        *[(grouping_id, *row) for grouping_id in (0, 2, 4, 6) for row in by_plan],
    )


def test_clean_report(spark, data):
    data_dir = data(
        companies=[
            make_company("A", company_name=" firm"),
            make_company("A", company_name="FIRM"),
        ],
        cards=[
            make_card("K", "A", activation_date=""),
            make_card("K", "B"),
            make_card(None, "A"),
        ],
        transactions=[
            make_transaction("A", days_before_as_of(1), " ", merchant_name="")
        ]
        * 2,
    )
    assert_frame_rows(
        quality.clean_report(spark, data_dir),
        ("companies_raw", 2, 1, 1, 0, 0, 0, True),
        ("cards_raw", 3, 3, 0, 3, 1, 0, False),
        ("transactions_raw", 2, 1, 1, 0, 1, 1, False),
        ("support_tickets_raw", 0, 0, 0, 0, 0, 0, True),
    )


def test_volume_reconciliation(spark, data, out):
    unsuccessful_txn = make_transaction(
        "A", JUNE, "n/a", status=None, transaction_type="fee"
    )
    transactions = (
        [make_transaction("A", JUNE)] * 3
        + [unsuccessful_txn] * 2
        + [make_transaction("A", JUNE, "7", transaction_type="refund")]
    )
    transactions += [make_transaction("A", JUNE, ""), make_transaction("A", JUNE, "-4")]
    transactions += [
        make_transaction("A", None),
        make_transaction("A", JULY, status="declined"),
    ]
    assert_frame_rows(
        cleaning.volume_reconciliation(spark, data(transactions=transactions), out),
        (JUNE, "qualifying", 1, 10),
        (JUNE, "copy", 3, 20),
        (JUNE, "not_successful", 1, 0),
        (JUNE, "not_spending", 1, 7),
        (JUNE, "no_amount", 1, 0),
        (JUNE, "not_positive", 1, -4),
        (None, "undated", 1, 10),
        (JULY, "open_month", 1, 10),
    )
    assert Table(spark, f"{out}/excluded_transactions").read().count() == 9


def test_duplicate_record_review(spark, data):
    cards = [
        make_card("K", "A"),
        make_card("K", "a", status=""),
        make_card("", None),
        make_card("", None),
        make_card("L", "A"),
    ]
    review_df = quality.duplicate_record_review(
        spark, data(cards=cards, tickets=[ticket("T"), ticket(None)] * 2)
    )
    assert [row[:3] for row in review_df.collect()] == [
        *[("cards_raw", "", "")] * 2,
        *[("cards_raw", "K", "company_id,status")] * 2,
        *[("support_tickets_raw", "T", "")] * 2,
    ]
