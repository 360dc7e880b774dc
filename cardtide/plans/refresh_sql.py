"""DuckDB SQL equivalents of the ``refresh`` jobs."""

from cardtide.plans.portfolio_sql import CLOSED_MONTHS_CTES

_CTE_BY_RELATION = {
    "clean_companies": "clean_companies",
    "clean_cards": "clean_cards",
    "clean_tickets": "clean_tickets",
    "clean_transactions": "clean_transactions",
    "trim_last_month": "covered",
    "qualifying_transactions": "spending",
    "support_tickets_snapshot": "frozen_tickets",
    "features": "accounts",
    "features_dashboard": "accounts",
    "company_month_engagement": "engagement",
    "early_stage_risk": "risks",
}

RELATION_SIZES = CLOSED_MONTHS_CTES + " UNION ALL ".join(
    f"SELECT '{relation}' AS relation, count(*) AS row_count, count(DISTINCT company_id) AS companies FROM {cte}"
    for relation, cte in _CTE_BY_RELATION.items()
)

ACCOUNT_OVERVIEW = f"""{CLOSED_MONTHS_CTES},
latest AS (SELECT DISTINCT ON (company_id) * FROM engagement ORDER BY period_date DESC)
SELECT a.company_id, a.company_name, churn_flag, period_date AS latest_active_month, engagement_label, risk_label,
       (SELECT count(DISTINCT card_id) FROM clean_cards c WHERE c.company_id = a.company_id) AS cards,
       (SELECT count(*) FROM frozen_tickets t WHERE t.company_id = a.company_id AND resolved_date IS NULL)
           AS unresolved_tickets
FROM accounts a LEFT JOIN latest USING (company_id) LEFT JOIN risks USING (company_id)
"""
