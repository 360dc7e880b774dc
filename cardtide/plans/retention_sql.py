"""DuckDB SQL equivalents of the ``retention`` jobs."""

from cardtide.plans.portfolio_sql import CLOSED_MONTHS_CTES, TO_DATE_CTES

ACTIVATION_FUNNEL = f"""{CLOSED_MONTHS_CTES}
SELECT date_trunc('month', kyb_approval_date)::DATE AS approval_month, count(*) AS companies,
       count(*) FILTER (company_id IN (SELECT company_id FROM clean_cards)) AS with_card,
       count(*) FILTER (company_id IN (SELECT company_id FROM clean_cards WHERE activation_date IS NOT NULL))
           AS with_activated_card,
       count(first_txn_date) AS transacted, count(*) FILTER (churn_flag = 'unchurned') AS unchurned,
       quantile_cont(first_txn_date - kyb_approval_date, 0.5) AS median_days_to_first_txn
FROM accounts GROUP BY ALL
"""

# One row per company and month, from its first active month to the latest month overall. Inactive months have volume 0.
_MONTHLY_SERIES_CTES = f"""{CLOSED_MONTHS_CTES},
named AS (SELECT * FROM company_months WHERE company_id IS NOT NULL),
lives AS (
    SELECT company_id, min(period_date) AS cohort_month,
           unnest(generate_series(min(period_date), (SELECT max(period_date) FROM named), INTERVAL 1 MONTH))::DATE
               AS period_date
    FROM named GROUP BY company_id
),
series AS (
    SELECT lives.*, date_diff('month', cohort_month, period_date)::INT AS months_since,
           coalesce(transaction_volume, 0) AS spent,
           lag(spent, 1, 0) OVER (PARTITION BY company_id ORDER BY period_date) AS spent_before
    FROM lives LEFT JOIN named USING (company_id, period_date)
)"""

COHORT_RETENTION = f"""{_MONTHLY_SERIES_CTES}
SELECT cohort_month, months_since, count(*) AS cohort_size, count(*) FILTER (spent > 0) AS active_companies,
       sum(spent)::DECIMAL(25, 2) AS volume, avg((spent > 0)::INT) AS retention
FROM series GROUP BY ALL
"""

GROWTH_ACCOUNTING = f"""{_MONTHLY_SERIES_CTES}
SELECT period_date,
       CASE WHEN months_since = 0 THEN 'new' WHEN spent = 0 THEN 'lost'
            WHEN spent_before = 0 THEN 'returned' ELSE 'continuing' END AS movement,
       count(*) AS companies, sum(spent)::DECIMAL(25, 2) AS volume,
       sum(spent_before)::DECIMAL(25, 2) AS previous_volume
FROM series WHERE spent > 0 OR spent_before > 0 GROUP BY ALL
"""

COMPANY_VOLUME_FORECAST = f"""{_MONTHLY_SERIES_CTES}
SELECT company_id, count(*)::INT AS months, regr_slope(spent, months_since) AS monthly_trend,
       (max(period_date) + INTERVAL 1 MONTH)::DATE AS forecast_month,
       greatest(regr_intercept(spent, months_since) + monthly_trend * count(*), 0) AS forecast_volume
FROM series GROUP BY company_id HAVING count(*) >= 3
"""

ACTIVITY_SPELLS = f"""{CLOSED_MONTHS_CTES},
dates AS (SELECT DISTINCT company_id, transaction_date FROM spending WHERE company_id IS NOT NULL),
starts AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY start_date)::INT AS spell_no FROM (
        SELECT company_id, transaction_date AS start_date,
               (start_date - lag(start_date) OVER (PARTITION BY company_id ORDER BY start_date))::INT AS gap_days
        FROM dates QUALIFY gap_days IS NULL OR gap_days > 30
    )
)
SELECT starts.company_id, spell_no, start_date, max(transaction_date) AS end_date, count(*) AS transactions,
       sum(amount)::DECIMAL(25, 2) AS volume, gap_days
FROM spending ASOF JOIN starts ON spending.company_id = starts.company_id AND transaction_date >= start_date
GROUP BY ALL
"""

CHURN_SURVIVAL_CURVE = f"""{CLOSED_MONTHS_CTES},
tenures AS (
    SELECT plan, churn_flag = 'churned' AS gone,
           days_since_first_txn - if(churn_flag = 'churned', days_since_last_txn, 0) AS tenure_days
    FROM accounts WHERE first_txn_date IS NOT NULL
),
steps AS (
    SELECT plan, tenure_days,
           (SELECT count(*) FROM tenures o
            WHERE o.plan IS NOT DISTINCT FROM t.plan AND o.tenure_days >= t.tenure_days) AS at_risk,
           count(*) FILTER (gone) AS churned, count(*) FILTER (NOT gone) AS censored
    FROM tenures t GROUP BY plan, tenure_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan ORDER BY tenure_days) AS survival FROM steps
"""

ROLLING_ACTIVE_COMPANIES = f"""{TO_DATE_CTES},
calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
        AS as_of_date
    FROM spending
)
SELECT as_of_date, count(DISTINCT company_id) FILTER (transaction_date = as_of_date) AS active_1d,
       count(DISTINCT company_id) FILTER (transaction_date > as_of_date - 7) AS active_7d,
       count(DISTINCT company_id) AS active_30d
FROM calendar LEFT JOIN spending ON transaction_date BETWEEN as_of_date - 29 AND as_of_date GROUP BY ALL
"""
