"""Reporting dates, qualifying transactions, and the daily and monthly aggregates used downstream.

The data is skewed: one company may account for a third of all transactions. These aggregates have at most one
row per company per day or month, which makes windows partitioned by company safe elsewhere in the library.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import day, month_start
from cardtide.functions.labels import is_qualifying
from cardtide.operators.cleaning import parse_column
from cardtide.rules import Rules
from cardtide.sources.schemas import TRANSACTIONS


def get_month_end_dates(transactions: DataFrame) -> list[date]:
    """Return the latest transaction date of each month with data, in ascending order, regardless of status."""
    dated_txns = transactions.filter(F.col("transaction_date").isNotNull())
    month_ends = dated_txns.groupBy(month_start("transaction_date")).agg(
        F.max("transaction_date").alias("end")
    )
    return sorted(row.end for row in month_ends.select("end").collect())


def get_last_closed_date(transactions: DataFrame) -> date | None:
    """Return the last transaction date before the latest month, which is always treated as open.

    The date is collected to the driver so that filters on it are pushed down to the Parquet scan.
    """
    closed_month_ends = get_month_end_dates(transactions)[:-1]
    return closed_month_ends[-1] if closed_month_ends else None


def get_latest_date(transactions: DataFrame) -> date | None:
    """Return the latest transaction date, regardless of status."""
    return transactions.agg(F.max("transaction_date")).first()[0]


def filter_as_of(df: DataFrame, as_of: date | None) -> DataFrame:
    """Keep transactions or daily totals dated on or before ``as_of``. The result is empty if ``as_of`` is None."""
    return df.filter(F.col("transaction_date") <= day(as_of))


def qualifying(transactions: DataFrame, rules: Rules) -> DataFrame:
    """Filter cleaned transactions to those that qualify as spending."""
    return transactions.filter(is_qualifying(F.col("amount"), rules))


def qualifying_raw(raw: DataFrame, rules: Rules) -> DataFrame:
    """Filter raw transactions to those that will qualify as spending after cleaning."""
    return raw.filter(is_qualifying(parse_column(TRANSACTIONS, "amount"), rules))


def drop_null_companies(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``company_id``. Unregistered companies are kept."""
    return df.filter(F.col("company_id").isNotNull())


def spending_aggregates() -> list[Column]:
    """Return aggregate expressions for the number of ``transactions`` and their total ``volume``."""
    return [F.count("*").alias("transactions"), F.sum("amount").alias("volume")]


def aggregate_company_days(spending: DataFrame) -> DataFrame:
    """Aggregate transaction count and volume by company and ``transaction_date``."""
    return (
        drop_null_companies(spending)
        .groupBy("company_id", "transaction_date")
        .agg(*spending_aggregates())
    )


def aggregate_company_months(spending: DataFrame) -> DataFrame:
    """Aggregate transaction count, volume and latest date by company and ``period_date``, keeping null company ids."""
    return spending.groupBy(
        "company_id", month_start("transaction_date").alias("period_date")
    ).agg(*spending_aggregates(), F.max("transaction_date").alias("last_txn_date"))
