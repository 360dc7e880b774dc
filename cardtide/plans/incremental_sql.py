"""DuckDB reference queries for the ``incremental`` jobs, computed as full rebuilds."""

from cardtide.plans.portfolio_sql import (
    CLEANED_CTES,
    CLOSED_MONTHS_CTES,
    QUALIFYING_PREDICATE,
    TYPED_TICKET,
    TYPED_TRANSACTION,
)

_UPSERT_CTES = f"""{CLOSED_MONTHS_CTES},
winners AS (
    SELECT DISTINCT ON (transaction_id) * EXCLUDE (update_id, received_at), update_id
    FROM transaction_updates ORDER BY update_id DESC
),
updated AS (
    SELECT {TYPED_TRANSACTION} FROM winners
    UNION ALL SELECT *, NULL FROM clean_transactions ANTI JOIN winners USING (transaction_id)
),
updated_closed AS (
    SELECT * FROM updated WHERE transaction_date < (SELECT date_trunc('month', max(transaction_date)) FROM updated)
),
updated_spending AS (
    SELECT *, transaction_date - min(transaction_date) OVER (PARTITION BY company_id) AS age,
           (SELECT max(transaction_date) FROM updated_closed) - transaction_date AS days_ago
    FROM updated_closed WHERE {QUALIFYING_PREDICATE}
)"""

UPSERT_TRANSACTIONS = f"{_UPSERT_CTES} SELECT * FROM updated"

TICKET_HISTORY = f"""{CLEANED_CTES},
changes AS (
    SELECT * RENAME (changed_at AS valid_from),
           row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, update_id)::INT AS version
    FROM (SELECT {TYPED_TICKET} FROM (SELECT DISTINCT * FROM ticket_updates))
),
versions AS (SELECT *, 0 AS version FROM clean_tickets UNION ALL BY NAME SELECT * FROM changes)
SELECT v.ticket_id, v.version, v.update_id, make_timestamp(epoch_us(v.valid_from)) AS valid_from,
       make_timestamp(epoch_us(next.valid_from)) AS valid_to, next.version IS NULL AS is_current,
       v.* EXCLUDE (ticket_id, version, update_id, valid_from)
FROM versions v LEFT JOIN changes next ON next.ticket_id = v.ticket_id AND next.version = v.version + 1
"""

MONTH_CLOSE_RESTATEMENT = f"""{_UPSERT_CTES},
sides AS (
    SELECT company_id, transaction_date, amount AS earlier, NULL::DECIMAL(15, 2) AS later FROM spending
    UNION ALL SELECT company_id, transaction_date, NULL, amount FROM updated_spending
)
SELECT company_id, date_trunc('month', transaction_date)::DATE AS period_date,
       if(max(transaction_date) < (SELECT date_trunc('month', max(transaction_date)) FROM transactions_raw),
          'restated', 'newly_closed') AS change,
       count(earlier) AS txns_before, count(later) AS txns_after,
       coalesce(sum(earlier), 0)::DECIMAL(25, 2) AS volume_before,
       coalesce(sum(later), 0)::DECIMAL(25, 2) AS volume_after
FROM sides WHERE company_id IS NOT NULL GROUP BY company_id, period_date
HAVING txns_before <> txns_after OR volume_before <> volume_after
"""

INCREMENTAL_CHURN_FLAGS = f"""{_UPSERT_CTES},
rebuilt AS (
    SELECT company_id, min(transaction_date) AS first_txn_date, max(transaction_date) AS last_txn_date,
           count(*) FILTER (age <= 60) AS activation_60d_txns,
           if(count(amount) = 0, 'not_activated', if(min(days_ago) > 30, 'churned', 'unchurned')) AS churn_flag
    FROM register LEFT JOIN updated_spending USING (company_id) GROUP BY ALL
)
SELECT rebuilt.*, accounts.churn_flag AS previous_flag, rebuilt.churn_flag <> accounts.churn_flag AS changed
FROM rebuilt JOIN accounts USING (company_id)
"""

CHURN_FLAG_BACKFILL = f"""{CLOSED_MONTHS_CTES},
closes AS (SELECT max(transaction_date) AS as_of_date FROM covered GROUP BY date_trunc('month', transaction_date))
SELECT as_of_date, company_id, max(transaction_date) AS last_txn_date, count(*) AS txns_to_date,
       if(as_of_date - last_txn_date > 30, 'churned', 'unchurned') AS churn_flag
FROM spending JOIN register USING (company_id) JOIN closes ON transaction_date <= as_of_date
GROUP BY as_of_date, company_id
"""
