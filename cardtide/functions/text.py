"""Parse dates, numbers, codes and names from raw text. Invalid input returns null instead of raising."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

# Validate input before casting. Spark's casts are too lenient: they accept '2024-2-3', tabs and
# non-Latin digits. An extreme exponent also makes even try_cast throw.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?+[0-9.]++ *+\z"
_SCIENTIFIC_NUMBER_PATTERN = r"\A *+([+-]?+[0-9.]++)[eE]([+-]?+[0-9]++) *+\z"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty or invalid.

    Dates must be valid calendar dates in strict yyyy-MM-dd format. Numbers may have a sign, a decimal point,
    an exponent and surrounding spaces. They are rounded half away from zero and must then fit the type.
    """
    if isinstance(data_type, DateType):
        return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return (
            F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
            .otherwise(_clamp_exponent(text))
            .try_cast(data_type)
        )
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    raise TypeError(f"cannot read text as {data_type.simpleString()}")


def _clamp_exponent(text: Column) -> Column:
    """Clamp the exponent of a number in scientific notation so it is safe to cast. Other input casts to null.

    Once the exponent's magnitude exceeds the text length by more than the maximum decimal precision, the value
    always overflows or rounds to zero, so clamping preserves the result. A zero mantissa is zero for any exponent.
    """
    mantissa, exponent = (
        F.regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, group) for group in (1, 2)
    )
    limit = F.when(mantissa.rlike("[1-9]"), F.length(text) + 40).otherwise(0)
    clamped_exponent = F.greatest(-limit, F.least(limit, exponent.try_cast("double")))
    return F.concat(mantissa, F.lit("e"), clamped_exponent.cast("int").cast("string"))


def is_unparseable(text: Column, data_type: DataType) -> Column:
    """Return whether ``text`` is present but fails to parse. Null and '' count as missing, not invalid."""
    return text.isNotNull() & (text != "") & parse(text, data_type).isNull()


def normalize_code(column: str) -> Column:
    """Trim and lowercase a status or type code to match the format used in the rules."""
    return F.lower(F.trim(column))


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a name."""
    # The UNICODE collation makes case mapping independent of the system locale.
    return F.upper(F.collate(F.trim(name), "UNICODE")).cast(StringType())


def name_match_key(name: Column) -> Column:
    """Build a key for matching name variants from the uppercased letters and digits, or null if there are none."""
    return F.nullif(
        F.regexp_replace(normalize_name(name), r"[^\p{L}\p{Nd}]+", ""), F.lit("")
    )


def pack_columns(columns: Iterable[str]) -> Column:
    """Pack columns into one binary key. Two rows share a key if and only if they match on every column."""
    # Bytes FF and FE never occur in UTF-8, so values cannot collide with the separator or the null sentinel.
    values = ", ".join(f"coalesce(string(`{name}`), string(X'FE'))" for name in columns)
    return F.expr(f"binary(concat_ws(string(X'FF'), {values}))")
