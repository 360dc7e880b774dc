"""Nightly full refresh of the reporting relations, and SQL views over them."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import activity, cleaning, engagement, features, risk, support
from cardtide.operators.relational import union_all
from cardtide.plans.cleaning import write_clean_table, write_quality_issues
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.session import bounded_tasks, run_concurrently
from cardtide.sources.catalog import publish_temp_view, publish_permanent_view
from cardtide.sources.inputs import Inputs
from cardtide.sources.schemas import COMPANIES, ENTITIES, TICKETS, TRANSACTIONS, Entity
from cardtide.sources.table import Table, partition_by_month
from cardtide.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

RELATIONS = (
    *(entity.clean_name for entity in ENTITIES),
    "trim_last_month",
    "qualifying_transactions",
    "support_tickets_snapshot",
    "features",
    "features_dashboard",
    "company_month_engagement",
    "early_stage_risk",
)

ACCOUNT_OVERVIEW = """
    SELECT company_id, f.company_name, f.churn_flag, e.latest_active_month, e.engagement_label, r.risk_label,
           coalesce(c.cards, 0) AS cards, coalesce(t.unresolved_tickets, 0) AS unresolved_tickets
    FROM features_dashboard f
    LEFT JOIN (
        SELECT company_id, max(period_date) AS latest_active_month,
               max_by(engagement_label, period_date) AS engagement_label
        FROM company_month_engagement GROUP BY company_id
    ) e USING (company_id)
    LEFT JOIN early_stage_risk r USING (company_id)
    LEFT JOIN (
        SELECT company_id, count(DISTINCT card_id) AS cards FROM clean_cards GROUP BY company_id
    ) c USING (company_id)
    LEFT JOIN (
        SELECT company_id, count(*) AS unresolved_tickets
        FROM support_tickets_snapshot WHERE resolved_date IS NULL GROUP BY company_id
    ) t USING (company_id)
"""


class _RefreshRun:
    """A single refresh. Each relation is built from stored upstream tables and tagged with a ``source`` fingerprint."""

    def __init__(self, inputs: Inputs, out_dir: str, rules: Rules) -> None:
        self.spark = inputs.spark
        self.inputs = inputs
        self.out_dir = out_dir
        self.rules = rules
        self.files = inputs.fingerprint(ENTITIES)
        self.files_and_rules = f"{self.files} {rules}"

    def table(self, name: str, dated_by: str | None = None) -> Table:
        # Month-partitioned outputs come from a table already partitioned by month, so skip the repartition.
        return Table(
            self.spark,
            f"{self.out_dir}/{name}",
            partition_by_month(dated_by),
            gather=False,
        )

    def run(self) -> None:
        clean_dfs = dict(
            zip(
                ENTITIES,
                run_concurrently(
                    self.spark, [partial(self._clean, entity) for entity in ENTITIES]
                ),
            )
        )
        build_snapshot = partial(
            support.snapshot, clean_dfs[TICKETS], self.rules.ticket_cutoff
        )
        steps = [
            partial(self._spending_relations, clean_dfs),
            partial(self._derive, "support_tickets_snapshot", build_snapshot),
            *[partial(self._report_faults, entity, clean_dfs) for entity in ENTITIES],
        ]
        with bounded_tasks(clean_dfs[TRANSACTIONS]):
            run_concurrently(self.spark, steps)

    def _is_current(self, name: str, source: str) -> bool:
        return self.table(name).note("source") == source

    def _clean(self, entity: Entity) -> DataFrame:
        if self._is_current(entity.clean_name, self.files):
            return self.table(entity.clean_name).read()
        log.info("building %s", entity.clean_name)
        return write_clean_table(
            self.inputs.read(entity), entity, self.out_dir, source=self.files
        )

    def _report_faults(
        self, entity: Entity, clean_dfs: dict[Entity, DataFrame]
    ) -> None:
        if not self._is_current(f"{entity.clean_name}_faults", self.files):
            write_quality_issues(
                self.inputs.read(entity),
                entity,
                clean_dfs,
                self.out_dir,
                source=self.files,
            )

    def _derive(
        self, name: str, build: Callable[[], DataFrame], dated_by: str | None = None
    ) -> DataFrame:
        if self._is_current(name, self.files_and_rules):
            return self.table(name).read()
        log.info("building %s", name)
        return self.table(name, dated_by).replace(build(), source=self.files_and_rules)

    def _spending_relations(self, clean_dfs: dict[Entity, DataFrame]) -> None:
        rules = self.rules
        dated_by = TRANSACTIONS.dated_by
        as_of = activity.get_last_closed_date(clean_dfs[TRANSACTIONS])
        closed_months_df = activity.filter_as_of(clean_dfs[TRANSACTIONS], as_of)
        qualifying_df = activity.qualifying(closed_months_df, rules)
        companies_df = cleaning.deduplicate_by_key(clean_dfs[COMPANIES], COMPANIES)
        features_df = features.features(
            companies_df, activity.aggregate_company_days(qualifying_df), as_of, rules
        )
        build_engagement = partial(
            engagement.engagement, qualifying_df, companies_df, rules
        )
        run_concurrently(
            self.spark,
            [
                partial(self._company_relations, features_df),
                partial(self._derive, "company_month_engagement", build_engagement),
                partial(
                    self._derive, "trim_last_month", lambda: closed_months_df, dated_by
                ),
                partial(
                    self._derive,
                    "qualifying_transactions",
                    lambda: qualifying_df,
                    dated_by,
                ),
            ],
        )

    def _company_relations(self, features_df: DataFrame) -> None:
        if not self._is_current("features", self.files_and_rules):
            features_df = materialize(features_df)
        self._derive(
            "features", partial(features.analysis_view, features_df, self.rules)
        )
        dashboard_df = self._derive(
            "features_dashboard",
            partial(features.dashboard_view, features_df, self.rules),
        )
        self._derive(
            "early_stage_risk", partial(risk.early_stage_risk, dashboard_df, self.rules)
        )


def refresh_relations(inputs: Inputs, out_dir: str, rules: Rules) -> dict[str, Table]:
    """Validate the raw table schemas and refresh all RELATIONS in ``out_dir``."""
    run_concurrently(
        inputs.spark, [partial(inputs.check, entity) for entity in ENTITIES]
    )
    refresh = _RefreshRun(inputs, out_dir, rules)
    refresh.run()
    return {name: refresh.table(name) for name in RELATIONS}


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ticket_cutoff: date | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Rebuild, write and publish every cleaned table, snapshot and reporting relation from the raw tables.

    ``ticket_cutoff`` overrides the date in ``rules``. Relations already built from the same input files
    and rules are skipped, so an interrupted run can resume. Key violations are written to ``NAME_faults``
    and do not fail the job. The relations are registered as temporary views and, if ``database`` is given,
    as permanent views in that database. Returns the row count and distinct company count of each relation.
    """
    rules = replace(rules, ticket_cutoff=ticket_cutoff or rules.ticket_cutoff)
    tables = refresh_relations(
        Inputs(spark, data_dir), resolve_output_dir(spark, out_dir), rules
    )
    if database:
        for name, table in tables.items():
            publish_permanent_view(database, name, table)
    return _count_relation_rows(
        spark,
        {name: publish_temp_view(name, table.read()) for name, table in tables.items()},
    )


def _count_relation_rows(
    spark: SparkSession, relations: dict[str, DataFrame]
) -> DataFrame:
    # Add an uncounted placeholder row per relation so that empty relations still appear in the result.
    placeholders_df = spark.range(1).select(
        F.explode(F.lit(list(relations))).alias("relation")
    )
    tagged_dfs = [
        df.select(
            F.lit(name).alias("relation"), "company_id", F.lit(True).alias("counted")
        )
        for name, df in relations.items()
    ]
    return (
        union_all([placeholders_df, *tagged_dfs])
        .groupBy("relation")
        .agg(
            F.count("counted").alias("row_count"),
            F.count_distinct("company_id").alias("companies"),
        )
    )


def register_views(portfolio: Portfolio) -> None:
    """Register RELATIONS as temporary views over the raw tables, for sessions without stored refresh output.

    Per-company summaries are computed eagerly so that queries on them do not repeat the transaction cleaning.
    """
    for entity in ENTITIES:
        publish_temp_view(entity.clean_name, portfolio.cleaned(entity))
    publish_temp_view("trim_last_month", portfolio.transactions)
    publish_temp_view(
        "qualifying_transactions",
        activity.qualifying(portfolio.transactions, portfolio.rules),
    )
    publish_temp_view("support_tickets_snapshot", portfolio.frozen_tickets)
    portfolio.share_spending()
    publish_temp_view(
        "features", features.analysis_view(portfolio.features, portfolio.rules)
    )
    summary_builders = [
        lambda: portfolio.dashboard_features,
        lambda: portfolio.engagement,
    ]
    dashboard_df, engagement_df = run_concurrently(
        portfolio.inputs.spark, summary_builders
    )
    publish_temp_view("features_dashboard", dashboard_df)
    publish_temp_view("company_month_engagement", engagement_df)
    publish_temp_view("early_stage_risk", portfolio.risks)


def sql_views(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    query: str = ACCOUNT_OVERVIEW,
) -> DataFrame:
    """Register the reporting relations as views and run ``query``, which defaults to the account overview."""
    register_views(Portfolio(spark, data_dir, rules))
    return spark.sql(query)
