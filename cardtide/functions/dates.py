"""Date arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(value: date | None) -> Column:
    """Return a date literal. None becomes a null date, which never satisfies a comparison."""
    return F.lit(value and value.isoformat()).cast("date")


def month_start(value: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(value, "month")


def month_index(value: Column | str) -> Column:
    """Return a month index that increases by one each month, including across years."""
    return F.year(value) * 12 + F.month(value)


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if either is null."""
    return F.explode(
        F.transform(
            F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
        )
    )
