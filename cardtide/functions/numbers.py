"""Exact monetary sums and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

VOLUME = DecimalType(25, 2)


def as_count(value: Column | str) -> Column:
    """Cast a count to bigint, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast("bigint")


def as_volume(value: Column | str) -> Column:
    """Cast a monetary amount to ``VOLUME``, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(VOLUME)


def total_count(value: Column | str) -> Column:
    """Sum counts, returning 0 if there are none."""
    return as_count(F.sum(value))


def total_volume(value: Column | str) -> Column:
    """Sum amounts, returning 0 if there are none. Currencies are not converted."""
    return as_volume(F.sum(value))


def checksum(*columns: str) -> Column:
    """Aggregate the given columns into a checksum that is independent of row order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Both operands are cast first, because decimal division can keep as few as six decimal places.
    """
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean(value: Column | str) -> Column:
    """Compute the unrounded mean from an exact sum, so the result is independent of row order."""
    return ratio(F.sum(value), F.count(value))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide two counts and round half up, returning null if the denominator is 0.

    Uses decimal arithmetic because labels compare the result with thresholds: as a double, 57 / 200
    is slightly less than 0.285.
    """
    count_type = DecimalType(19, 0)
    return F.round(
        F.try_divide(
            _to_column(numerator).cast(count_type),
            _to_column(denominator).cast(count_type),
        ),
        scale,
    )


def growth_pct(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return 100 * ratio(value - previous, previous)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
