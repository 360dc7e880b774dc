"""DuckDB reference queries for the ``lifecycle`` jobs."""

from cardtide.plans.portfolio_sql import CLEANED_CTES, CLOSED_MONTHS_CTES, TO_DATE_CTES

_ANALYSIS_COLUMNS = """
SELECT company_id, company_name, company_size, kyb_approval_date, kyb_30d_txns, first_txn_date,
       activation_60d_txns, activation_60d_volume, days_since_first_txn, last_txn_date, churn_flag
FROM accounts
"""
_WINDOW_COUNTS = (
    "activation_14d_txns, activation_30d_txns, activation_45d_txns, activation_60d_txns"
)

FEATURES = CLOSED_MONTHS_CTES + _ANALYSIS_COLUMNS
COMPANY_FEATURES = TO_DATE_CTES + _ANALYSIS_COLUMNS

FEATURES_DASHBOARD = f"""{CLOSED_MONTHS_CTES}
SELECT company_id, company_name, first_txn_date, days_since_first_txn, {_WINDOW_COUNTS}, activation_60d_volume,
       last_txn_date, days_since_last_txn, is_early_stage, churn_flag, life_cycle_bucket, life_cycle_bucket_sort
FROM accounts
"""

FEATURES_DASHBOARD_UNTRIMMED = f"""{TO_DATE_CTES}
SELECT company_id, company_name, company_size, kyb_approval_date, kyb_30d_txns, first_txn_date, {_WINDOW_COUNTS},
       days_since_first_txn, is_early_stage, activation_60d_volume, last_txn_date, churn_flag,
       life_cycle_bucket, life_cycle_bucket_sort
FROM accounts
"""

FIRST_TXN_DATES = f"""{TO_DATE_CTES}
SELECT company_id, company_name, company_size, kyb_approval_date, first_txn_date FROM accounts
"""

CHURN_FLAGS = f"{CLOSED_MONTHS_CTES} SELECT company_id, last_txn_date, days_since_last_txn, churn_flag FROM accounts"

CHURN_FLAG_COUNTS = f"{CLOSED_MONTHS_CTES} SELECT churn_flag, count(*) AS companies FROM accounts GROUP BY ALL"

LIFECYCLE_BUCKETS = f"""{CLOSED_MONTHS_CTES}
SELECT company_id, days_since_first_txn, is_early_stage, life_cycle_bucket, life_cycle_bucket_sort FROM accounts
"""

ACTIVATION_WINDOWS = f"""{CLOSED_MONTHS_CTES}
SELECT company_id, first_txn_date, {_WINDOW_COUNTS}, activation_60d_volume FROM accounts
"""

ACTIVATION_WINDOWS_EXCL_FIRST = f"""{TO_DATE_CTES}
SELECT company_id, min(transaction_date) AS first_txn_date, count(*) FILTER (age = 0) AS first_day_txns,
       count(*) FILTER (age BETWEEN 1 AND 60) AS repeat_60d_txns
FROM register LEFT JOIN aged USING (company_id) GROUP BY ALL
"""

KYB_WINDOW_TXNS = f"{TO_DATE_CTES} SELECT company_id, kyb_30d_txns AS kyb_txn_30d FROM accounts WHERE kyb_30d_txns > 0"

ACTIVE_COMPANIES_RECENT = f"""{TO_DATE_CTES}
SELECT (SELECT as_of FROM period) AS as_of_date, count(DISTINCT company_id) AS active_companies
FROM aged WHERE days_ago < 30
"""

FEATURES_RANKED = f"""{TO_DATE_CTES}
SELECT company_id, row_number() OVER (ORDER BY activation_60d_txns DESC, company_id) AS position,
       activation_60d_txns, activation_60d_volume, churn_flag
FROM accounts
"""

CARD_USAGE = f"""{CLOSED_MONTHS_CTES},
cards AS (
    SELECT card_id, min(company_id) AS company_id, min(card_limit) AS card_limit
    FROM cards_raw WHERE card_id IS NOT NULL GROUP BY ALL
),
uses AS (
    SELECT * EXCLUDE company_id, sum(amount) OVER (PARTITION BY card_id, period_date) AS month_volume FROM aged
)
SELECT card_id, company_id, card_limit, count(amount) AS transactions,
       coalesce(sum(amount), 0)::DECIMAL(25, 2) AS volume,
       coalesce(max(month_volume), 0)::DECIMAL(25, 2) AS peak_month_volume,
       max(transaction_date) AS last_txn_date,
       if(card_limit IS NULL, NULL, count(DISTINCT period_date) FILTER (month_volume > card_limit))
           AS months_over_limit,
       if(count(amount) = 0, 'unused', if(min(days_ago) <= 30, 'in_use', 'dormant')) AS usage
FROM cards LEFT JOIN uses USING (card_id) GROUP BY card_id, company_id, card_limit
"""

COMPANY_ALIAS_GROUPS = rf"""{CLEANED_CTES},
clues AS (
    SELECT company_id, 'name' AS kind,
           nullif(regexp_replace(company_name, '[^\pL\p{{Nd}}]', '', 'g'), '') AS clue
    FROM clean_companies WHERE company_id IS NOT NULL
    UNION SELECT company_id, 'card', card_id FROM cards_raw SEMI JOIN register USING (company_id)
),
links AS (SELECT DISTINCT a.company_id AS one, b.company_id AS other FROM clues a JOIN clues b USING (kind, clue)),
reached AS (
    SELECT company_id, company_id AS one FROM register
    UNION SELECT company_id, other FROM reached JOIN links USING (one)
)
SELECT company_id, min(one) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

CHURN_BY_BUSINESS = f"""
SELECT group_id, group_size AS registrations, count(*) FILTER (flag = 'churned') AS churned_registrations,
       min(first_txn_date) AS first_txn_date, max(last_txn_date) AS last_txn_date,
       arg_min(flag, list_position(['unchurned', 'churned', 'not_activated'], flag)) AS churn_flag
FROM ({COMPANY_ALIAS_GROUPS})
JOIN ({CLOSED_MONTHS_CTES} SELECT * RENAME (churn_flag AS flag) FROM accounts) USING (company_id) GROUP BY ALL
"""
