"""DuckDB reference queries for the ``cleaning`` jobs."""

from cardtide.plans.portfolio_sql import (
    AMOUNT,
    CLEANED_CTES,
    CLOSED_MONTHS_CTES,
    TO_DATE_CTES,
)

CLEAN_COMPANIES = f"{CLEANED_CTES} SELECT * FROM clean_companies"
CLEAN_CARDS = f"{CLEANED_CTES} SELECT * FROM clean_cards"
CLEAN_TICKETS = f"{CLEANED_CTES} SELECT * FROM clean_tickets"
CLEAN_TRANSACTIONS = f"{CLEANED_CTES} SELECT * FROM clean_transactions"

NORMALIZE_NAMES = """
SELECT * REPLACE (upper(replace(trim(company_name, ' '), 'ß', 'ss')) AS company_name) FROM companies_raw
"""
EXACT_DEDUP = "SELECT DISTINCT * FROM transactions_raw"

TRIM_LAST_MONTH = f"{CLOSED_MONTHS_CTES} SELECT * FROM covered"
QUALIFYING_TRANSACTIONS = f"{CLOSED_MONTHS_CTES} SELECT * FROM spending"
QUALIFYING_TRANSACTIONS_UNTRIMMED = f"{TO_DATE_CTES} SELECT * FROM spending"
SUPPORT_TICKETS_SNAPSHOT = f"{CLEANED_CTES} SELECT * FROM frozen_tickets"

VOLUME_RECONCILIATION = f"""
WITH numbered AS (
    SELECT * REPLACE ({AMOUNT} AS amount), row_number() OVER (PARTITION BY t) AS copy_no,
           date_trunc('month', transaction_date)::DATE AS period_date
    FROM transactions_raw t
)
SELECT period_date,
       CASE WHEN copy_no > 1 THEN 'copy'
            WHEN period_date IS NULL THEN 'undated'
            WHEN period_date = (SELECT max(period_date) FROM numbered) THEN 'open_month'
            WHEN lower(trim(status, ' ')) IS DISTINCT FROM 'success' THEN 'not_successful'
            WHEN coalesce(lower(trim(transaction_type, ' ')), '') NOT IN ('purchase', 'cash_withdrawal')
                THEN 'not_spending'
            WHEN amount IS NULL THEN 'no_amount'
            WHEN amount <= 0 THEN 'not_positive'
            ELSE 'qualifying' END AS outcome,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS volume
FROM numbered GROUP BY ALL
"""


def _key_check_sql(key: str, *parents: str) -> str:
    foreign_key_checks = "".join(
        f""" WHEN {parent}_id IS NOT NULL AND {parent}_id NOT IN
             (SELECT id FROM {parent}_outcomes WHERE outcome = 'accepted') THEN 'missing_{parent}'"""
        for parent in parents
    )
    return f"""{key} AS id, CASE WHEN {key} IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'duplicate_key' {foreign_key_checks} ELSE 'accepted' END AS outcome"""


ENFORCE_KEYS = f"""{CLEANED_CTES},
company_outcomes AS (SELECT 'companies_raw' AS table_name, {_key_check_sql("company_id")} FROM clean_companies),
card_outcomes AS (SELECT 'cards_raw', {_key_check_sql("card_id", "company")} FROM clean_cards)
SELECT table_name, outcome, count(*) AS row_count FROM (
    FROM company_outcomes
    UNION ALL FROM card_outcomes
    UNION ALL SELECT 'transactions_raw', {_key_check_sql("transaction_id", "company", "card")} FROM clean_transactions
    UNION ALL SELECT 'support_tickets_raw', {_key_check_sql("ticket_id", "company")} FROM clean_tickets
) GROUP BY ALL
"""
