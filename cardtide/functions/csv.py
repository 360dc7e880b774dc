"""Strict CSV line parsing.

Spark's ``from_csv`` silently repairs stray and unclosed quotes. The loader must detect them to account for
every line, so fields are matched with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted or unquoted field. Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if it has a stray or unclosed quote."""
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_FIELD_PATTERN},"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
