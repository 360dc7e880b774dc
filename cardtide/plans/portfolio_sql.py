"""The portfolio's relations as DuckDB WITH clauses under the default rules; the other SQL builds on them.

All of this SQL favours the obvious formulation over the fast one, so that it is an independent check.
"""


def _parse_date_sql(column: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"if(regexp_full_match({column}, '{pattern}') AND {column} >= '0001', try_cast({column} AS DATE), NULL)"


def _parse_decimal_sql(column: str, precision: int, scale: int) -> str:
    pattern = " *[+-]?[0-9.]+([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast({column} AS DECIMAL({precision}, {scale})), NULL)"


ACTIVATION_DATE = _parse_date_sql("activation_date")
RESOLVED_DATE = _parse_date_sql("resolved_date")
AMOUNT = _parse_decimal_sql("amount", 15, 2)
SATISFACTION_SCORE = _parse_decimal_sql("satisfaction_score", 3, 1)

TYPED_TRANSACTION = (
    f"* REPLACE ({AMOUNT} AS amount, nullif(merchant_name, '') AS merchant_name)"
)
TYPED_TICKET = f"* REPLACE ({RESOLVED_DATE} AS resolved_date, {SATISFACTION_SCORE} AS satisfaction_score)"

QUALIFYING_PREDICATE = """(
    amount > 0 AND lower(trim(status, ' ')) = 'success'
    AND lower(trim(transaction_type, ' ')) IN ('purchase', 'cash_withdrawal')
)"""

# DuckDB maps case letter by letter, so the one letter that upper-cases to two is replaced beforehand.
CLEANED_CTES = f"""
WITH RECURSIVE
clean_companies AS (
    SELECT DISTINCT * REPLACE (upper(replace(trim(company_name, ' '), 'ß', 'ss')) AS company_name)
    FROM companies_raw
),
clean_cards AS (
    SELECT * REPLACE ({ACTIVATION_DATE} AS activation_date) FROM (SELECT DISTINCT * FROM cards_raw)
),
clean_transactions AS (SELECT {TYPED_TRANSACTION} FROM (SELECT DISTINCT * FROM transactions_raw)),
clean_tickets AS (SELECT {TYPED_TICKET} FROM (SELECT DISTINCT * FROM support_tickets_raw)),
register AS (
    SELECT company_id, min(COLUMNS(* EXCLUDE company_id))
    FROM clean_companies WHERE company_id IS NOT NULL GROUP BY company_id
),
frozen_tickets AS (
    SELECT * EXCLUDE (agent, satisfaction_score), (resolved_date - created_date)::INT AS resolution_time,
           agent, satisfaction_score
    FROM clean_tickets
    QUALIFY coalesce(
        if(ticket_id IS NULL, resolved_date, max(resolved_date) OVER (PARTITION BY ticket_id))
        <= DATE '2024-06-30', true)
)"""

_DERIVED_CTES = f"""
covered AS (SELECT * FROM clean_transactions WHERE transaction_date <= (SELECT as_of FROM period)),
spending AS (SELECT * FROM covered WHERE {QUALIFYING_PREDICATE}),
aged AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS period_date,
           transaction_date - min(transaction_date) OVER (PARTITION BY company_id) AS age,
           (SELECT as_of FROM period) - transaction_date AS days_ago
    FROM spending
),
histories AS (
    SELECT register.*,
           min(transaction_date) AS first_txn_date, max(transaction_date) AS last_txn_date,
           max(days_ago)::INT AS days_since_first_txn, min(days_ago)::INT AS days_since_last_txn,
           count(*) FILTER (transaction_date - kyb_approval_date BETWEEN 0 AND 29) AS kyb_30d_txns,
           count(*) FILTER (age <= 14) AS activation_14d_txns,
           count(*) FILTER (age <= 30) AS activation_30d_txns,
           count(*) FILTER (age <= 45) AS activation_45d_txns,
           count(*) FILTER (age <= 60) AS activation_60d_txns,
           coalesce(sum(amount) FILTER (age <= 60), 0)::DECIMAL(25, 2) AS activation_60d_volume
    FROM register LEFT JOIN aged USING (company_id) GROUP BY ALL
),
buckets (life_cycle_bucket_sort, life_cycle_bucket, youngest, oldest) AS (
    VALUES (1, '0-14', 0, 14), (2, '15-30', 15, 30), (3, '31-45', 31, 45), (4, '46-60', 46, 60)
),
accounts AS (
    SELECT histories.*, life_cycle_bucket, life_cycle_bucket_sort,
           (life_cycle_bucket IS NOT NULL)::INT AS is_early_stage,
           coalesce(['unchurned', 'churned'][1 + (days_since_last_txn > 30)::INT], 'not_activated') AS churn_flag
    FROM histories LEFT JOIN buckets ON days_since_first_txn BETWEEN youngest AND oldest
),
retained AS (
    SELECT count(*) AS companies,
           [round(avg(activation_14d_txns)), round(avg(activation_30d_txns)),
            round(avg(activation_45d_txns)), round(avg(activation_60d_txns))]::BIGINT[] AS benchmarks
    FROM histories WHERE days_since_last_txn <= 30 AND days_since_first_txn > 60
),
newcomers AS (
    SELECT company_id, company_name, days_since_first_txn, life_cycle_bucket,
           activation_60d_txns AS transactions, activation_60d_volume AS total_volume, days_since_last_txn,
           (SELECT benchmarks FROM retained)[life_cycle_bucket_sort] AS benchmark
    FROM accounts WHERE is_early_stage = 1
),
risks AS (
    SELECT *, if(days_since_last_txn <= 7 AND 100 * transactions >= 80 * benchmark, 'Healthy',
              if(days_since_last_txn > 14 OR 100 * transactions < 60 * benchmark, 'High Risk',
                 'Medium Risk')) AS risk_label
    FROM newcomers
),
company_months AS (
    SELECT company_id, period_date, count(*) AS transactions,
           sum(amount)::DECIMAL(25, 2) AS transaction_volume, count(DISTINCT card_id) AS active_cards,
           max(transaction_date) AS last_txn_in_month
    FROM aged GROUP BY ALL
),
rated_months AS (
    SELECT *, (200 * active_cards + activated_cards) // nullif(2 * activated_cards, 0) AS used_hundredths,
           (200 * sum(transactions) OVER peers + count(*) OVER peers) // (2 * count(*) OVER peers)
               AS mean_hundredths
    FROM company_months
    LEFT JOIN (SELECT company_id, count(DISTINCT card_id) AS activated_cards FROM spending GROUP BY ALL)
        USING (company_id)
    WINDOW peers AS (PARTITION BY period_date)
),
engagement AS (
    SELECT period_date, company_id, company_name, transactions, transaction_volume, active_cards,
           activated_cards, (used_hundredths * 0.01)::DECIMAL(3, 2) AS card_utilization, last_txn_in_month,
           (mean_hundredths::BIGINT * 0.01)::DECIMAL(20, 2) AS avg_txns_month,
           if(100 * transactions >= mean_hundredths AND used_hundredths > 70, 'High',
           if(200 * transactions < mean_hundredths OR used_hundredths < 40, 'Low', 'Medium'))
               || ' Engagement' AS engagement_label
    FROM rated_months LEFT JOIN register USING (company_id)
)"""

_LATEST_DATE = "(SELECT max(transaction_date) FROM transactions_raw)"
LAST_CLOSED_DATE = f"""(
    SELECT max(transaction_date) FROM transactions_raw WHERE transaction_date < date_trunc('month', {_LATEST_DATE})
)"""


def portfolio_ctes_as_of(as_of: str) -> str:
    """The WITH clauses of the portfolio as it stood on a date, given as a SQL expression."""
    return f"{CLEANED_CTES},\nperiod AS (SELECT {as_of} AS as_of),{_DERIVED_CTES}"


CLOSED_MONTHS_CTES = portfolio_ctes_as_of(LAST_CLOSED_DATE)
TO_DATE_CTES = portfolio_ctes_as_of(_LATEST_DATE)
