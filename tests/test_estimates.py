"""Check that approximate jobs match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pytest import approx

from cardtide.plans import cohorts, engagement, quality
from cardtide.plans.portfolio_sql import CLOSED_MONTHS_CTES
from cardtide.sources.schemas import ENTITIES
from tests.compare import connect_duckdb, rows
from tests.made_up import (
    days_before_as_of,
    make_company,
    make_month_close_transactions,
    make_transaction,
    write_data_dir,
)


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    """Data whose cardinality exceeds every sketch's capacity, with merchants above and below the frequency threshold."""
    merchants = ["common"] * 100 + ["just in"] * 5 + ["too rare"] * 3 + [None] * 892
    transactions = [
        make_transaction(
            f"C{n % 9000}",
            days_before_as_of(n % 397),
            f"{n * 7919 % 50021}.5",
            merchant_name=merchants[n % 1000] or f"M{n}",
        )
        for n in range(60_000)
    ]
    companies = [make_company(f"C{n}") for n in range(9000)]
    return write_data_dir(
        tmp_path_factory.mktemp("tail"),
        companies=companies,
        transactions=transactions + make_month_close_transactions(),
    )


@pytest.fixture(params=["empty_dir", "messy_dir", "long_tail_dir"])
def folder(request, many_slices) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(folder):
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def approx_count(count: int):
    return approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_per_column(spark, folder, exact):
    profile = rows(quality.approx_key_profile(spark, folder))
    assert len(profile) == sum(len(entity.columns) for entity in ENTITIES)
    for table, column, non_null_count, estimate in profile:
        [(exact_non_null, exact_distinct)] = exact(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert (non_null_count, estimate) == (
            exact_non_null,
            approx_count(exact_distinct),
        )


def test_approx_active_companies_and_cards_per_period(spark, folder, exact):
    periods = exact(
        f"""{CLOSED_MONTHS_CTES}
        SELECT grain, date_trunc(grain, transaction_date)::DATE, count(*), count(DISTINCT company_id),
               count(DISTINCT card_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM spending) GROUP BY ALL ORDER BY ALL"""
    )
    expected = [
        (*row[:3], approx_count(row[3]), approx_count(row[4])) for row in periods
    ]
    assert rows(engagement.approx_active_counts(spark, folder)) == expected


def test_approx_amount_percentiles_per_cohort(spark, folder, exact):
    query = "SELECT churn_flag, list(amount ORDER BY amount) FROM spending JOIN accounts USING (company_id) GROUP BY 1"
    amounts = dict(exact(f"{CLOSED_MONTHS_CTES} {query}"))
    estimates = rows(cohorts.approx_cohort_quantiles(spark, folder))
    assert len(estimates) == 5 * len(amounts)
    for flag, percentile, n, estimate in estimates:
        assert n == len(amounts[flag]) and estimate in amounts[flag]
        assert (
            bisect_left(amounts[flag], estimate) <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            bisect_right(amounts[flag], estimate) >= (percentile / 100 - 0.001) * n - 1
        )


def test_approx_frequent_merchants(spark, folder, exact):
    counts = dict(
        exact(
            "SELECT merchant_name, count(*) FROM transactions_raw WHERE merchant_name <> '' GROUP BY 1"
        )
    )
    total = sum(counts.values())
    estimates = rows(quality.approx_frequent_merchants(spark, folder))
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for name, estimate, total_rows in estimates:
        assert total_rows == total and counts[name] >= 0.004 * total
        assert estimate == approx(counts[name], abs=0.001 * total)
