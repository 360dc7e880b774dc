"""Reconcile raw transactions with the reported volume by classifying every excluded row."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import day, month_start
from cardtide.functions.numbers import total_count, total_volume
from cardtide.functions.text import normalize_code
from cardtide.operators.cleaning import deduplicate_with_counts, parse_column
from cardtide.operators.relational import union_all, explode_range
from cardtide.rules import Rules
from cardtide.sources.schemas import TRANSACTIONS

DUPLICATE = "copy"
QUALIFYING = "qualifying"


def _outcome(latest_date: date | None, rules: Rules) -> Column:
    """Return the first exclusion reason for a deduplicated raw row, or QUALIFYING if it passes every check."""
    amount = parse_column(TRANSACTIONS, "amount")
    checks = {
        "undated": F.col("transaction_date").isNotNull(),
        "open_month": F.col("transaction_date") < month_start(day(latest_date)),
        "not_successful": normalize_code("status") == rules.qualifying_status,
        "not_spending": normalize_code("transaction_type").isin(
            *rules.qualifying_types
        ),
        "no_amount": amount.isNotNull(),
        "not_positive": amount > 0,
    }
    return F.coalesce(
        *[F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items()],
        F.lit(QUALIFYING)
    )


def find_excluded_rows(
    raw: DataFrame, latest_date: date | None, rules: Rules
) -> DataFrame:
    """Return the raw rows excluded from spending, with the exclusion reason in ``outcome``.

    Only transactions dated before the month of ``latest_date`` can qualify as spending.
    """
    classified = deduplicate_with_counts(raw, TRANSACTIONS).withColumn(
        "outcome", _outcome(latest_date, rules)
    )
    excluded_count = F.col("copies") - (F.col("outcome") == QUALIFYING).cast("int")
    excluded = explode_range(
        classified.withColumn("left_out", excluded_count),
        "number",
        first=1,
        last="left_out",
    )
    outcome = F.when(F.col("number") < F.col("copies"), DUPLICATE).otherwise(
        F.col("outcome")
    )
    return excluded.select(*TRANSACTIONS.columns, outcome.alias("outcome"))


def summarize_monthly_outcomes(raw: DataFrame, excluded: DataFrame) -> DataFrame:
    """Aggregate row count and volume by month and outcome. Qualifying totals are raw minus excluded totals."""

    def to_signed_entries(df: DataFrame, outcome: Column, sign: int) -> DataFrame:
        month = month_start("transaction_date").alias("period_date")
        amount = sign * parse_column(TRANSACTIONS, "amount")
        return df.select(
            month,
            outcome.alias("outcome"),
            F.lit(sign).alias("rows"),
            amount.alias("amount"),
        )

    qualifying = F.lit(QUALIFYING)
    entries = union_all(
        [
            to_signed_entries(raw, qualifying, 1),
            to_signed_entries(excluded, qualifying, -1),
            to_signed_entries(excluded, F.col("outcome"), 1),
        ]
    )
    totals = [
        total_count("rows").alias("row_count"),
        total_volume("amount").alias("volume"),
    ]
    return (
        entries.groupBy("period_date", "outcome")
        .agg(*totals)
        .filter(F.col("row_count") > 0)
    )
