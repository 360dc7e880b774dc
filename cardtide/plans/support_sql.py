"""DuckDB SQL equivalents of the ``support`` jobs."""

from cardtide.plans.portfolio_sql import CLEANED_CTES, CLOSED_MONTHS_CTES

TICKETS_CREATED_AFTER = (
    f"{CLEANED_CTES} SELECT * FROM clean_tickets WHERE created_date > DATE '2024-03-31'"
)

TICKETS_BY_TYPE = f"""
SELECT ticket_type, count(ticket_type) AS tickets, count(*) AS row_count
FROM ({TICKETS_CREATED_AFTER}) GROUP BY ALL
"""

TICKET_BACKLOG_DAILY = f"""{CLEANED_CTES},
plausible AS (
    SELECT * FROM clean_tickets
    WHERE created_date <= DATE '2024-06-30' AND coalesce(resolved_date >= created_date, true)
),
calendar AS (
    SELECT priority,
           unnest(generate_series(min(created_date), DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM plausible GROUP BY priority
)
SELECT c.priority, backlog_date, count(*) FILTER (created_date = backlog_date) AS opened,
       count(*) FILTER (resolved_date = backlog_date) AS resolved,
       count(*) FILTER (coalesce(resolved_date > backlog_date, true)) AS backlog
FROM calendar c JOIN plausible t ON c.priority IS NOT DISTINCT FROM t.priority AND created_date <= backlog_date
GROUP BY ALL
"""

SUPPORT_BOTTLENECKS = CLEANED_CTES + " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {dimension} AS value, count(*) AS tickets,
               count(*) - count(resolved_date) AS unresolved,
               min(created_date) FILTER (resolved_date IS NULL) AS oldest_unresolved_date,
               quantile_cont(resolution_time, 0.5) AS median_days, quantile_cont(resolution_time, 0.9) AS p90_days,
               avg(satisfaction_score) AS avg_satisfaction
        FROM frozen_tickets GROUP BY ALL"""
    for dimension in ("agent", "ticket_type", "priority")
)

SUPPORT_BY_CHURN_FLAG = f"""{CLOSED_MONTHS_CTES}
SELECT churn_flag, count(DISTINCT company_id) AS companies, count(waiting) AS tickets,
       count(*) FILTER (waiting) AS unresolved_tickets,
       count(DISTINCT company_id) FILTER (waiting) AS companies_with_unresolved,
       avg(resolution_time) AS avg_resolution_days, avg(satisfaction_score) AS avg_satisfaction
FROM accounts LEFT JOIN (SELECT *, resolved_date IS NULL AS waiting FROM frozen_tickets) USING (company_id)
GROUP BY ALL
"""

ACTIVITY_AROUND_TICKETS = f"""{CLOSED_MONTHS_CTES},
raised AS (
    SELECT DISTINCT ticket_id, company_id, created_date FROM support_tickets_raw
    WHERE ticket_id IS NOT NULL AND company_id IS NOT NULL AND created_date IS NOT NULL
)
SELECT ticket_id, raised.company_id, created_date,
       count(*) FILTER (transaction_date < created_date) AS txns_before,
       coalesce(sum(amount) FILTER (transaction_date < created_date), 0)::DECIMAL(25, 2) AS volume_before,
       count(*) FILTER (transaction_date > created_date) AS txns_after,
       coalesce(sum(amount) FILTER (transaction_date > created_date), 0)::DECIMAL(25, 2) AS volume_after,
       coalesce(created_date + 30 <= (SELECT as_of FROM period), false) AS complete
FROM raised
LEFT JOIN spending ON raised.company_id = spending.company_id AND abs(transaction_date - created_date) <= 30
GROUP BY ticket_id, raised.company_id, created_date
"""

TICKET_TIME_IN_STATUS = """
WITH changes AS (
    SELECT DISTINCT update_id, ticket_id, epoch_us(changed_at) AS micros, lower(trim(status, ' ')) AS status
    FROM ticket_updates
),
entries AS (
    SELECT * FROM changes WINDOW history AS (PARTITION BY ticket_id ORDER BY micros, update_id)
    QUALIFY row_number() OVER history = 1 OR status IS DISTINCT FROM lag(status) OVER history
),
stays AS (
    SELECT *, lead(status) OVER history AS next_status, (lead(micros) OVER history - micros) / 3600e6 AS hours
    FROM entries WINDOW history AS (PARTITION BY ticket_id ORDER BY micros, update_id)
)
SELECT status, next_status, count(*) AS stays, count(DISTINCT ticket_id) AS tickets, avg(hours) AS avg_hours,
       max(hours) AS max_hours
FROM stays WHERE hours IS NOT NULL GROUP BY ALL
"""
