"""Read-only profiling and data quality jobs for a batch of raw tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import cards, integrity, profiling, sketches, support
from cardtide.operators.relational import union_all
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.inputs import Inputs
from cardtide.sources.schemas import (
    CARDS,
    COMPANIES,
    ENTITIES,
    TICKETS,
    TRANSACTIONS,
    Entity,
)

DESCRIPTIVE_COLUMNS = (
    "merchant_name",
    "category",
    "currency",
    "transaction_type",
    "status",
)


def _check_raw_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Entity], DataFrame],
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return union_all(check(inputs.read(entity), entity) for entity in entities)


def profile_row_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct rows, distinct keys and null keys of each raw table."""
    return _check_raw_tables(spark, data_dir, profiling.row_and_key_counts)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in each raw table, with the number of distinct rows per key."""
    return _check_raw_tables(spark, data_dir, profiling.duplicate_keys)


def rows_of_duplicate_keys(
    spark: SparkSession, data_dir: str, entity: Entity = TRANSACTIONS
) -> DataFrame:
    """Return all rows with a duplicate key in a raw table (transactions by default), ordered by key."""
    return profiling.rows_of_duplicate_keys(
        Inputs(spark, data_dir).read(entity), entity
    )


def duplicate_record_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw company, card and ticket rows with a duplicate key, listing the columns that differ."""
    duplicate_counts = _check_raw_tables(
        spark, data_dir, profiling.repeated_records, [COMPANIES, CARDS, TICKETS]
    )
    return profiling.expand_duplicates(duplicate_counts, ["table_name", "key_value"])


def surplus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate rows that cleaning removes from each raw table."""
    return _check_raw_tables(spark, data_dir, profiling.surplus_copies)


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, space-only and non-blank values of every string column, and report its minimum."""
    return _check_raw_tables(spark, data_dir, profiling.blank_profile)


def blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key and column of each empty or space-only value, so the source rows can be looked up."""
    return _check_raw_tables(spark, data_dir, profiling.blank_values)


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparseable dates, amounts and scores that cleaning would silently cast to null."""
    entities_with_conversions = [entity for entity in ENTITIES if entity.conversions]
    return _check_raw_tables(
        spark, data_dir, profiling.malformed_values, entities_with_conversions
    )


def value_frequency(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DESCRIPTIVE_COLUMNS
) -> DataFrame:
    """Count value frequencies in raw transaction columns (merchant and categorical columns by default)."""
    return profiling.count_value_frequencies(
        Inputs(spark, data_dir).read(TRANSACTIONS), columns
    )


def distinct_values(
    spark: SparkSession, data_dir: str, column: str = "merchant_name"
) -> DataFrame:
    """List the distinct values of a column in the cleaned transactions (``merchant_name`` by default)."""
    return (
        Portfolio(spark, data_dir)
        .cleaned(TRANSACTIONS, one_pass=True)
        .select(column)
        .distinct()
    )


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the primary keys that are null or still duplicated after cleaning."""
    portfolio = Portfolio(spark, data_dir)
    keys_by_entity = {
        entity: portfolio.cleaned(entity, [entity.key]) for entity in ENTITIES
    }
    return union_all(
        integrity.find_primary_key_violations(df, entity)
        for entity, df in keys_by_entity.items()
    )


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys in the cleaned tables that reference a missing company or card."""
    portfolio = Portfolio(spark, data_dir)
    tables = {
        entity: portfolio.cleaned(entity, [entity.key, *entity.foreign_keys])
        for entity in ENTITIES
    }
    child_entities = [entity for entity in ENTITIES if entity.parents]
    return union_all(
        integrity.find_foreign_key_violations(tables[child], child, tables)
        for child in child_entities
    )


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cleaned table with its raw source: removed rows, remaining key violations and nulled values."""
    return _check_raw_tables(spark, data_dir, profiling.cleaning_report)


def ticket_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the tickets whose status and dates are inconsistent."""
    return support.find_status_conflicts(
        Portfolio(spark, data_dir).cleaned(TICKETS), rules
    )


def transaction_card_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the qualifying transactions made with another company's card or a card not activated at the time."""
    portfolio = Portfolio(spark, data_dir, rules, open_month=True)
    return cards.find_spending_conflicts(
        portfolio.cleaned(CARDS), portfolio.spending_with("transaction_id")
    )


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column in a single scan, without shuffling rows."""
    return _check_raw_tables(spark, data_dir, sketches.column_cardinalities)


def approx_frequent_merchants(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find every merchant with at least ``min_share`` of the raw transactions, and none below ``0.8 * min_share``."""
    return sketches.approx_frequent_values(
        Inputs(spark, data_dir).read(TRANSACTIONS), "merchant_name", 0.9 * min_share
    )
