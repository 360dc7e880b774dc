"""Jobs that build the cleaned tables and their snapshots from the raw tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import activity, cleaning, integrity, profiling, reconciliation
from cardtide.operators.relational import union_all
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.session import bounded_tasks, run_concurrently
from cardtide.sources.catalog import publish_temp_view
from cardtide.sources.inputs import Inputs
from cardtide.sources.schemas import CARDS, COMPANIES, TICKETS, TRANSACTIONS, Entity
from cardtide.sources.table import Table, partition_by_month, validate_row_count
from cardtide.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

_QUARANTINE = "quarantine"


def write_clean_table(
    raw: DataFrame, entity: Entity, out_dir: str, **metadata
) -> DataFrame:
    """Overwrite an entity's cleaned table, provided the written row count matches the distinct row count."""
    partitioning = partition_by_month(entity.dated_by)
    observation = Observation()
    # Observe after the last shuffle, where Spark counts a retried task only once.
    cleaned = cleaning.clean(raw, entity).observe(
        observation, F.count("*").alias("distinct_rows")
    )
    table = Table(
        raw.sparkSession, f"{out_dir}/{entity.clean_name}", partitioning, gather=False
    )
    return table.replace(
        cleaned,
        lambda written: validate_row_count(written, observation.get["distinct_rows"]),
        **metadata,
    )


def write_quality_issues(
    raw: DataFrame,
    entity: Entity,
    tables: Mapping[Entity, DataFrame],
    out_dir: str,
    **metadata,
) -> None:
    """Write and log the data quality issues of an entity's cleaned table: key violations and failed casts."""
    issues = integrity.find_key_violations(tables[entity], entity, tables)
    if entity.conversions:
        malformed = profiling.malformed_values(raw, entity).withColumnRenamed(
            "raw_value", "value"
        )
        counts = malformed.groupBy("table_name", "column_name", "value").agg(
            F.sum("row_count").alias("row_count")
        )
        issues = issues.unionByName(counts.withColumn("fault", F.lit("unreadable")))
    table = Table(raw.sparkSession, f"{out_dir}/{entity.clean_name}_faults")
    for column, issue, row_count in (
        table.replace(issues, **metadata)
        .groupBy("column_name", "fault")
        .sum()
        .collect()
    ):
        log.warning(
            "%s.%s: %s in %d rows, listed in %s",
            entity.name,
            column,
            issue,
            row_count,
            table.path,
        )


def _clean(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    inputs.check(entity)
    raw = inputs.read(entity)
    cleaned = write_clean_table(raw, entity, out_dir)
    # Cleaning never removes a key, so foreign keys can be checked against the raw parent tables.
    write_quality_issues(
        raw,
        entity,
        {parent: inputs.read(parent) for parent in entity.parents} | {entity: cleaned},
        out_dir,
    )
    return cleaned


def clean_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize company names and deduplicate, then write the cleaned table and its data quality report."""
    return _clean(spark, data_dir, out_dir, COMPANIES)


def clean_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate cards and cast the activation date, then write the cleaned table and its data quality report."""
    return _clean(spark, data_dir, out_dir, CARDS)


def clean_tickets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate tickets and cast the resolved date and score, then write the table and its data quality report."""
    return _clean(spark, data_dir, out_dir, TICKETS)


def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate transactions and cast amounts, then write them partitioned by month, with a data quality report."""
    return _clean(spark, data_dir, out_dir, TRANSACTIONS)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first cleaning step: return all raw companies with names trimmed and uppercased."""
    return cleaning.normalize_names(Inputs(spark, data_dir).read(COMPANIES), COMPANIES)


def exact_dedup(
    spark: SparkSession, data_dir: str, entity: Entity = TRANSACTIONS
) -> DataFrame:
    """Return a raw table (transactions by default) with exact duplicates removed and no type conversion."""
    return cleaning.deduplicate(Inputs(spark, data_dir).read(entity), entity)


def _closed_months_table(spark: SparkSession, out_dir: str | None) -> Table:
    path = f"{resolve_output_dir(spark, out_dir)}/trim_last_month"
    return Table(spark, path, partition_by_month(TRANSACTIONS.dated_by), gather=False)


def trim_last_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned transactions, excluding the latest calendar month, which may be incomplete.

    Monthly partitions grow with the table, so rows are not repartitioned by month. Each task writes the
    bounded input split that it read.
    """
    portfolio = Portfolio(spark, data_dir)
    transactions = portfolio.transactions
    with bounded_tasks(portfolio.source(TRANSACTIONS)):
        return _closed_months_table(spark, out_dir).replace(transactions)


def qualifying_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish a view of the qualifying transactions in closed months, the basis of all engagement metrics.

    The view reads the stored ``trim_last_month`` snapshot, which is created if it does not exist in ``out_dir``.
    """
    table = _closed_months_table(spark, out_dir)
    snapshot = (
        table.read() if table.exists() else trim_last_month(spark, data_dir, out_dir)
    )
    return publish_temp_view(
        "qualifying_transactions",
        activity.qualifying(publish_temp_view("trim_last_month", snapshot), rules),
    )


def qualifying_transactions_untrimmed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish a view of all qualifying transactions to date, including the open month."""
    transactions = Portfolio(spark, data_dir, open_month=True).transactions
    return publish_temp_view(
        "qualifying_transactions_untrimmed", activity.qualifying(transactions, rules)
    )


def volume_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the reported monthly volume with the raw transactions, broken down by exclusion reason.

    Excluded rows are written to ``excluded_transactions`` with their outcome.
    """
    raw = Inputs(spark, data_dir).read(TRANSACTIONS)
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/excluded_transactions")
    excluded = table.replace(
        reconciliation.find_excluded_rows(raw, activity.get_latest_date(raw), rules)
    )
    return reconciliation.summarize_monthly_outcomes(raw, excluded)


def support_tickets_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the ticket reporting snapshot with resolution times, excluding tickets resolved after the cutoff."""
    table = Table(
        spark, f"{resolve_output_dir(spark, out_dir)}/support_tickets_snapshot"
    )
    return table.replace(Portfolio(spark, data_dir, rules).frozen_tickets)


def _enforced(spark: SparkSession, out_dir: str, entity: Entity) -> Table:
    partitioning = F.when(F.col("reason").isNull(), integrity.ACCEPTED).otherwise(
        _QUARANTINE
    )
    return Table(
        spark, f"{out_dir}/{entity.clean_name}_enforced", partitioning, gather=False
    )


def read_accepted_rows(spark: SparkSession, out_dir: str, entity: Entity) -> DataFrame:
    """Read the typed rows that ``enforce_keys`` accepted for an entity."""
    return _enforced(spark, out_dir, entity).read([integrity.ACCEPTED]).drop("reason")


def read_quarantined_rows(
    spark: SparkSession, out_dir: str, entity: Entity
) -> DataFrame:
    """Read the rows that ``enforce_keys`` quarantined for an entity, each with its rejection ``reason``."""
    return _enforced(spark, out_dir, entity).read([_QUARANTINE])


def enforce_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all four tables with key constraints enforced, quarantining invalid rows with a rejection reason.

    A table and its quarantine are written in one pass, replaced together, and published as the views
    ``NAME_accepted`` and ``NAME_quarantined``. Returns the number of rows per table and outcome.
    """
    inputs, out_dir = Inputs(spark, data_dir), resolve_output_dir(spark, out_dir)

    def enforce_entity_keys(entity: Entity) -> DataFrame:
        parents = {
            parent: read_accepted_rows(spark, out_dir, parent)
            for parent in entity.parents
        }
        validated = integrity.with_rejection_reason(
            cleaning.clean(inputs.read(entity), entity), entity, parents
        )
        stored = _enforced(spark, out_dir, entity).replace(validated)
        publish_temp_view(
            f"{entity.clean_name}_accepted", read_accepted_rows(spark, out_dir, entity)
        )
        publish_temp_view(
            f"{entity.clean_name}_quarantined",
            read_quarantined_rows(spark, out_dir, entity),
        )
        outcome = F.coalesce("reason", F.lit(integrity.ACCEPTED)).alias("outcome")
        return stored.select(profiling.table_name(entity), outcome)

    outcomes = []
    for dependency_level in ([COMPANIES], [CARDS, TICKETS], [TRANSACTIONS]):
        outcomes += run_concurrently(
            spark, [partial(enforce_entity_keys, entity) for entity in dependency_level]
        )
    return (
        union_all(outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.count("*").alias("row_count"))
    )
