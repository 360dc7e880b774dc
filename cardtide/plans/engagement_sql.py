"""DuckDB reference queries for the ``engagement`` jobs that produce exact results."""

from cardtide.plans.portfolio_sql import CLOSED_MONTHS_CTES

COMPANY_MONTH_ACTIVITY = f"{CLOSED_MONTHS_CTES} SELECT * FROM company_months"

ACTIVATED_CARDS = f"""{CLOSED_MONTHS_CTES}
SELECT DISTINCT company_id, activated_cards FROM engagement WHERE company_id IS NOT NULL
"""

MONTHLY_AVERAGE_ACTIVITY = (
    f"{CLOSED_MONTHS_CTES} SELECT DISTINCT period_date, avg_txns_month FROM engagement"
)

COMPANY_MONTH_ENGAGEMENT = f"{CLOSED_MONTHS_CTES} SELECT * FROM engagement"

_ENGAGEMENT_STATE_CTES = f"""{CLOSED_MONTHS_CTES},
named AS (SELECT * FROM engagement WHERE company_id IS NOT NULL),
lives AS (
    SELECT company_id,
           unnest(generate_series(min(period_date), (SELECT max(period_date) FROM named), INTERVAL 1 MONTH))::DATE
               AS period_date
    FROM named GROUP BY company_id
),
states AS (
    SELECT period_date, coalesce(engagement_label, 'Inactive') AS to_state,
           lag(to_state) OVER (PARTITION BY company_id ORDER BY period_date) AS from_state
    FROM lives LEFT JOIN named USING (company_id, period_date)
)"""

ENGAGEMENT_TRANSITIONS = f"""{_ENGAGEMENT_STATE_CTES}
SELECT period_date, from_state, to_state, count(*) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY period_date, from_state) AS share
FROM states WHERE from_state IS NOT NULL GROUP BY period_date, from_state, to_state
"""

ENGAGEMENT_OUTLOOK = f"""{_ENGAGEMENT_STATE_CTES},
names AS (SELECT unnest(['High Engagement', 'Medium Engagement', 'Low Engagement', 'Inactive']) AS state),
chances AS (
    SELECT from_state, to_state, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS chance
    FROM states WHERE from_state IS NOT NULL GROUP BY from_state, to_state
    UNION ALL
    SELECT state, state, (NOT EXISTS (FROM states WHERE from_state = state))::DOUBLE FROM names
),
outlook AS (
    SELECT 0 AS months_ahead, state,
           (SELECT count(*) FROM states
            WHERE to_state = state AND period_date = (SELECT max(period_date) FROM named))::DOUBLE
               AS expected_companies
    FROM names
    UNION ALL
    SELECT months_ahead + 1, to_state, sum(expected_companies * chance)
    FROM outlook JOIN chances ON from_state = state WHERE months_ahead < 12 GROUP BY months_ahead, to_state
)
SELECT * FROM outlook
"""
