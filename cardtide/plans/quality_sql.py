"""DuckDB reference queries for the ``quality`` jobs, excluding the approximate ones."""

from collections.abc import Iterable

from cardtide.plans.portfolio_sql import (
    ACTIVATION_DATE,
    AMOUNT,
    CLEANED_CTES,
    RESOLVED_DATE,
    SATISFACTION_SCORE,
    TO_DATE_CTES,
)
from cardtide.sources.schemas import ENTITIES

_PARSE_EXPRESSIONS = {
    "activation_date": ACTIVATION_DATE,
    "amount": AMOUNT,
    "merchant_name": "merchant_name",
    "resolved_date": RESOLVED_DATE,
    "satisfaction_score": SATISFACTION_SCORE,
}


def _union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _cells(conditions: Iterable[str]) -> str:
    return " + ".join(
        f"count(*) FILTER ({condition})" for condition in ["false", *conditions]
    )


PROFILE_ROW_KEY_COUNTS = _union(
    f"""SELECT '{e.name}' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
               count(DISTINCT {e.key}) AS distinct_keys, count(*) - count({e.key}) AS null_keys
        FROM {e.name} t"""
    for e in ENTITIES
)

DUPLICATE_KEYS = _union(
    f"""SELECT '{e.name}' AS table_name, {e.key} AS key_value, count(*) AS row_count,
               count(DISTINCT t) AS versions
        FROM {e.name} t WHERE {e.key} IS NOT NULL GROUP BY ALL HAVING row_count > 1"""
    for e in ENTITIES
)

ROWS_OF_DUPLICATE_KEYS = """
SELECT * FROM transactions_raw QUALIFY count(transaction_id) OVER (PARTITION BY transaction_id) > 1
"""

DUPLICATE_RECORD_REVIEW = "\nUNION ALL BY NAME\n".join(
    f"""(SELECT '{e.name}' AS table_name, {e.key} AS key_value,
               concat_ws(',', {", ".join(f"if(count(DISTINCT [{c}]) OVER same > 1, '{c}', NULL)" for c in e.columns)})
                   AS differing_columns, *
        FROM {e.name} WINDOW same AS (PARTITION BY {e.key}) QUALIFY count({e.key}) OVER same > 1)"""
    for e in ENTITIES
    if e.name != "transactions_raw"
)

_NORMALIZED = {
    "companies_raw": "* REPLACE (upper(replace(trim(company_name, ' '), 'ß', 'ss')) AS company_name)"
}

SURPLUS_DUPLICATES = _union(
    f"""SELECT '{e.name}' AS table_name, {e.key} AS key_value, unnest(range(2, copies + 1)) AS copy_no, copies
        FROM (SELECT {_NORMALIZED.get(e.name, "*")}, count(*) AS copies FROM {e.name} GROUP BY ALL)"""
    for e in ENTITIES
)

BLANK_PROFILE = _union(
    f"""SELECT '{e.name}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count,
               count(*) FILTER ({c} = '') AS empty_count,
               count(*) FILTER (regexp_full_match({c}, ' +')) AS spaces_count,
               count(*) FILTER (regexp_matches({c}, '[^ ]')) AS filled_count, min({c}) AS min_value
        FROM {e.name}"""
    for e in ENTITIES
    for c in e.text_columns
)


def _matching_values_sql(table: str, key: str, column: str, condition: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {key} AS key_value,
                      {column} AS raw_value, count(*) AS row_count
               FROM {table} WHERE {condition} GROUP BY ALL"""


BLANK_VALUES = _union(
    _matching_values_sql(e.name, e.key, c, f"regexp_full_match({c}, ' *')")
    for e in ENTITIES
    for c in e.text_columns
)

MALFORMED_VALUES = _union(
    _matching_values_sql(
        e.name, e.key, c, f"{c} <> '' AND {_PARSE_EXPRESSIONS[c]} IS NULL"
    )
    for e in ENTITIES
    for c in e.conversions
)

VALUE_FREQUENCY = _union(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count, count({c}) AS value_count
        FROM transactions_raw GROUP BY ALL"""
    for c in ("merchant_name", "category", "currency", "transaction_type", "status")
)

DISTINCT_VALUES = (
    f"{CLEANED_CTES} SELECT DISTINCT merchant_name FROM clean_transactions"
)

PK_VIOLATIONS = CLEANED_CTES + _union(
    f"""SELECT '{e.name}' AS table_name, {e.key} AS key_value,
               if({e.key} IS NULL, 'null_key', 'duplicate_key') AS violation, count(*) AS row_count
        FROM {e.clean_name} GROUP BY ALL HAVING count({e.key}) <> 1""" for e in ENTITIES
)

FK_VIOLATIONS = CLEANED_CTES + _union(
    f"""SELECT '{e.name}' AS table_name, '{p.key}' AS column_name, {p.key} AS missing_value,
               count(*) AS row_count
        FROM {e.clean_name} ANTI JOIN {p.name} USING ({p.key}) WHERE {p.key} IS NOT NULL GROUP BY ALL"""
    for e in ENTITIES
    for p in e.parents
)

CLEAN_REPORT = CLEANED_CTES + _union(
    f"""SELECT table_name, raw_rows, clean_rows, raw_rows - clean_rows AS removed_rows,
               clean_rows - good_keys AS bad_key_rows, blanks_nulled, unreadable_nulled,
               clean_rows = good_keys AND unreadable_nulled = 0 AS passed
        FROM (
            SELECT '{e.name}' AS table_name, (SELECT count(*) FROM {e.name}) AS raw_rows,
                   (SELECT count(*) FROM {e.clean_name}) AS clean_rows,
                   (SELECT count({e.key})
                    FROM (SELECT {e.key} FROM {e.clean_name} GROUP BY ALL HAVING count(*) = 1)) AS good_keys,
                   {_cells(c + " = ''" for c in e.conversions)} AS blanks_nulled,
                   {_cells(f"{c} <> '' AND {_PARSE_EXPRESSIONS[c]} IS NULL" for c in e.conversions)} AS unreadable_nulled
            FROM (SELECT DISTINCT * FROM {e.name})
        )""" for e in ENTITIES
)

_TICKET_CHECKS = {
    "finished_without_date": "lower(trim(status, ' ')) IN ('solved', 'archived') AND resolved_date IS NULL",
    "unfinished_with_date": "lower(trim(status, ' ')) IN ('new', 'working', 'waiting') AND resolved_date NOTNULL",
    "resolved_before_created": "resolved_date < created_date",
}

TICKET_CONFLICTS = CLEANED_CTES + _union(
    f"SELECT ticket_id, status, created_date, resolved_date, '{name}' AS conflict FROM clean_tickets WHERE {condition}"
    for name, condition in _TICKET_CHECKS.items()
)

TRANSACTION_CARD_CONFLICTS = f"""{TO_DATE_CTES},
cards AS (
    SELECT card_id, min(activation_date) AS activation_date, list(company_id) AS owners
    FROM clean_cards GROUP BY ALL
)
SELECT transaction_id, card_id, company_id, transaction_date, amount, activation_date,
       CASE WHEN company_id IS NOT NULL AND NOT list_contains(owners, company_id) THEN 'other_company'
            WHEN activation_date IS NULL THEN 'never_activated'
            WHEN transaction_date < activation_date THEN 'before_activation' END AS conflict
FROM spending JOIN cards USING (card_id) WHERE conflict IS NOT NULL
"""
