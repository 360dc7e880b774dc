"""DuckDB SQL equivalents of the ``risk`` jobs."""

from cardtide.plans.portfolio_sql import (
    CLOSED_MONTHS_CTES,
    LAST_CLOSED_DATE,
    portfolio_ctes_as_of,
)

RETAINED_BENCHMARK = f"""{CLOSED_MONTHS_CTES}
SELECT companies, benchmarks[1] AS benchmark_14d, benchmarks[2] AS benchmark_30d,
       benchmarks[3] AS benchmark_45d, benchmarks[4] AS benchmark_60d
FROM retained
"""

EARLY_STAGE_RISK = f"{CLOSED_MONTHS_CTES} SELECT * FROM risks"

INTERVENTION_WORKLIST = f"""{CLOSED_MONTHS_CTES},
cases AS (
    SELECT risks.*, account_manager,
           (SELECT count(*) FROM frozen_tickets t WHERE t.company_id = risks.company_id AND resolved_date IS NULL)
               AS unresolved_tickets
    FROM risks JOIN register USING (company_id) WHERE risk_label <> 'Healthy'
)
SELECT company_id, account_manager,
       row_number() OVER (PARTITION BY account_manager
                          ORDER BY risk_label, unresolved_tickets DESC, total_volume DESC, company_id) AS position,
       company_name, risk_label, days_since_last_txn, total_volume, unresolved_tickets
FROM cases
"""

_BACKTEST_CTES = f"""
WITH past AS ({portfolio_ctes_as_of(f"{LAST_CLOSED_DATE} - 90")} SELECT * FROM risks),
present AS ({CLOSED_MONTHS_CTES} SELECT company_id, churn_flag = 'churned' AS gone FROM accounts),
hindsight AS (SELECT * FROM past JOIN present USING (company_id))"""

RISK_LABEL_BACKTEST = f"""{_BACKTEST_CTES}
SELECT life_cycle_bucket, risk_label, count(*) AS companies, count(*) FILTER (gone) AS churned,
       avg(gone::INT) AS churn_rate
FROM hindsight GROUP BY ALL
"""

RISK_THRESHOLD_SEARCH = f"""{_BACKTEST_CTES},
pairs AS (
    SELECT idle_days, unnest(range(20, 101, 10))::INT AS benchmark_pct
    FROM (SELECT unnest([7, 14, 21, 28]) AS idle_days)
),
counts AS (
    SELECT idle_days, benchmark_pct, count(company_id) AS flagged, count(*) FILTER (gone) AS caught,
           (SELECT count(*) FROM hindsight WHERE gone) - count(*) FILTER (gone) AS missed
    FROM pairs
    LEFT JOIN hindsight ON days_since_last_txn > idle_days OR 100 * transactions < benchmark_pct * benchmark
    GROUP BY idle_days, benchmark_pct
)
SELECT *, caught / nullif(flagged, 0) AS "precision", caught / nullif(caught + missed, 0) AS recall FROM counts
"""
