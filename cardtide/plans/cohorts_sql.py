"""DuckDB reference queries for the ``cohorts`` jobs that produce exact results."""

from cardtide.plans.portfolio_sql import CLOSED_MONTHS_CTES

_COHORT_CTES = f"""{CLOSED_MONTHS_CTES},
flagged AS (SELECT aged.*, churn_flag FROM aged JOIN accounts USING (company_id)),
early AS (
    SELECT churn_flag, company_id, count(*)::DOUBLE AS txns, sum(amount)::DOUBLE AS volume,
           avg(amount) AS txn_size
    FROM flagged WHERE age <= 60 GROUP BY ALL
),
samples AS (
    SELECT churn_flag, 'activation_60d_txns' AS metric, txns AS value FROM early
    UNION ALL SELECT churn_flag, 'activation_60d_volume', volume FROM early
),
summaries AS (
    SELECT churn_flag, metric, count(*) AS companies, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM samples GROUP BY ALL
)"""

COHORT_TOTALS = f"""{_COHORT_CTES}
SELECT churn_flag, count(DISTINCT company_id) AS companies, sum(amount) / companies AS avg_total_volume,
       count(*) / companies AS avg_txns
FROM flagged GROUP BY churn_flag
"""

COHORT_FIRST_WINDOW = f"""{_COHORT_CTES}
SELECT churn_flag, count(*) AS companies, avg(volume) AS avg_total_volume, avg(txn_size) AS avg_txn_size,
       avg(txns) AS avg_txns, round_even(avg(txns), 0)::BIGINT AS avg_txns_rounded
FROM early GROUP BY ALL
"""

COHORT_GAP = _COHORT_CTES + " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, avg({metric}) FILTER (churn_flag = 'churned') AS churned_mean,
               avg({metric}) FILTER (churn_flag = 'unchurned') AS unchurned_mean,
               100 * (1 - churned_mean / unchurned_mean) AS gap_pct
        FROM early"""
    for metric in ("txns", "volume", "txn_size")
)

COHORT_DESCRIBE = f"{_COHORT_CTES} SELECT * FROM summaries"

COHORT_BOXPLOT_STATS = f"""{_COHORT_CTES},
fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) AS below, value > q3 + 1.5 * (q3 - q1) AS above
    FROM samples JOIN summaries USING (churn_flag, metric)
)
SELECT churn_flag, metric, q1, median, q3,
       least(q1, min(value) FILTER (NOT below)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT above)) AS whisker_high,
       count(*) FILTER (below) AS outliers_low, count(*) FILTER (above) AS outliers_high
FROM fenced GROUP BY churn_flag, metric, q1, median, q3
"""

EARLY_SIGNAL_CURVE = f"""{_COHORT_CTES},
points AS (SELECT range::INT AS age_days, unnest(['txns', 'volume']) AS metric FROM range(61)),
reached AS (
    SELECT age_days, metric, company_id, flagged.churn_flag, sum(if(metric = 'txns', 1, amount)) AS value
    FROM flagged JOIN accounts USING (company_id) JOIN points ON age <= age_days
    WHERE days_since_first_txn > 60 GROUP BY ALL
),
pairs AS (
    SELECT age_days, metric, avg((1 + sign(stayed.value - gone.value)) / 2) AS separation
    FROM reached gone JOIN reached stayed USING (age_days, metric)
    WHERE gone.churn_flag = 'churned' AND stayed.churn_flag = 'unchurned' GROUP BY ALL
)
SELECT age_days, metric,
       count(*) FILTER (churn_flag = 'churned') AS churned, count(*) FILTER (churn_flag = 'unchurned') AS unchurned,
       avg(value) FILTER (churn_flag = 'churned') AS churned_mean,
       avg(value) FILTER (churn_flag = 'unchurned') AS unchurned_mean, separation
FROM points LEFT JOIN reached USING (age_days, metric) LEFT JOIN pairs USING (age_days, metric) GROUP BY ALL
"""

CHURN_BY_SEGMENT = f"""{CLOSED_MONTHS_CTES}
SELECT grouping(industry, company_size, plan)::INT AS rolled_up, industry, company_size, plan,
       count(*) AS companies, count(*) FILTER (churn_flag = 'not_activated') AS not_activated,
       count(*) FILTER (churn_flag = 'churned') AS churned,
       count(*) FILTER (churn_flag = 'unchurned') AS unchurned,
       churned / nullif(churned + unchurned, 0) AS churn_rate
FROM accounts GROUP BY CUBE (industry, company_size, plan) HAVING companies > 0
"""

SPEND_MIX_BY_COHORT = f"""{_COHORT_CTES},
cohorts AS (SELECT churn_flag, count(*) AS cohort_size, sum(volume) AS cohort_volume FROM early GROUP BY ALL)
SELECT churn_flag, category, count(*) AS transactions, sum(amount)::DECIMAL(25, 2) AS volume,
       count(DISTINCT company_id) AS companies, companies / min(cohort_size) AS adoption,
       sum(amount) / min(cohort_volume) AS volume_share
FROM flagged JOIN cohorts USING (churn_flag) WHERE age <= 60 GROUP BY churn_flag, category
"""
