"""DuckDB reference queries for the ``dashboards`` summary jobs."""

from cardtide.plans.portfolio_sql import CLEANED_CTES, CLOSED_MONTHS_CTES

KPI_BUSINESS_HEALTH = f"""{CLOSED_MONTHS_CTES},
months AS (
    SELECT period_date, sum(amount)::DECIMAL(25, 2) AS volume, count(*) AS transactions,
           count(DISTINCT company_id) AS active_companies
    FROM aged GROUP BY ALL
)
SELECT m.*, 100 * (m.volume / p.volume - 1) AS volume_growth_pct,
       100 * (m.transactions / p.transactions - 1) AS transactions_growth_pct,
       100 * (m.active_companies / nullif(p.active_companies, 0) - 1) AS companies_growth_pct
FROM months m LEFT JOIN months p ON p.period_date + INTERVAL 1 MONTH = m.period_date
"""

KPI_ENGAGEMENT_MIX = f"""{CLOSED_MONTHS_CTES}
SELECT period_date, engagement_label, count(*) AS companies, sum(transactions)::BIGINT AS transactions,
       sum(transaction_volume)::DECIMAL(25, 2) AS volume,
       count(*) / sum(count(*)) OVER (PARTITION BY period_date) AS share
FROM engagement WHERE company_id IS NOT NULL GROUP BY period_date, engagement_label
"""

KPI_RISK_SUMMARY = f"""{CLOSED_MONTHS_CTES}
SELECT life_cycle_bucket, life_cycle_bucket_sort, risk_label, count(*) AS companies,
       sum(total_volume)::DECIMAL(25, 2) AS total_volume, benchmark,
       count(*) / sum(count(*)) OVER (PARTITION BY life_cycle_bucket) AS share
FROM risks JOIN buckets USING (life_cycle_bucket)
GROUP BY life_cycle_bucket, life_cycle_bucket_sort, risk_label, benchmark
"""

KPI_SUPPORT_MONTHLY = f"""{CLEANED_CTES}
SELECT date_trunc('month', created_date)::DATE AS period_date, ticket_type, count(*) AS created,
       count(resolved_date) AS resolved, count(*) - count(resolved_date) AS unresolved,
       avg(resolution_time) AS avg_resolution_days, avg(satisfaction_score) AS avg_satisfaction
FROM frozen_tickets GROUP BY ALL
"""

TOP_COMPANIES_BY_MONTH = f"""{CLOSED_MONTHS_CTES},
shares AS (
    SELECT period_date, company_id, transaction_volume AS volume,
           volume / sum(volume) OVER (PARTITION BY period_date) AS share
    FROM company_months
)
SELECT period_date, (row_number() OVER by_size)::INT AS position, company_id, volume, share,
       sum(share) OVER by_size AS cumulative_share
FROM shares WHERE company_id IS NOT NULL
WINDOW by_size AS (PARTITION BY period_date ORDER BY volume DESC, company_id) QUALIFY position <= 10
"""

CURRENCY_MIX = f"""{CLOSED_MONTHS_CTES}
SELECT period_date, currency, count(*) AS transactions, sum(amount)::DECIMAL(25, 2) AS volume,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY period_date) AS share
FROM aged GROUP BY period_date, currency
"""
