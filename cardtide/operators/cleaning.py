"""Deduplication and type conversion of raw tables.

Duplicates are detected on the raw strings, before type conversion: rows with amounts '1.0' and '1.00' are distinct.
Cleaning drops no other rows; key violations are reported by ``operators.integrity``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions.text import normalize_name, pack_columns, parse
from cardtide.operators.sieve import split_duplicate_candidates
from cardtide.session import bounded_tasks
from cardtide.sources.schemas import Entity
from cardtide.sources.workspace import stage

_PACKED_COLUMN = "_rest"


def normalize_names(raw: DataFrame, entity: Entity) -> DataFrame:
    """Trim and upper-case the name columns, so that rows differing only in padding or case become duplicates."""
    return raw.withColumns(
        {name: normalize_name(F.col(name)) for name in entity.name_columns}
    )


def _pack_other_columns(
    df: DataFrame, entity: Entity, keep_cols: Sequence[str] | None
) -> DataFrame:
    if keep_cols is None:
        return df
    return df.select(
        *keep_cols,
        pack_columns(name for name in entity.columns if name not in keep_cols).alias(
            _PACKED_COLUMN
        )
    )


def group_within_keys(
    df: DataFrame,
    entity: Entity,
    aggregate: Callable[[DataFrame], DataFrame],
    project_unique: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``aggregate(df)`` for an aggregation that never combines rows with different keys.

    Grouping mostly unique rows holds all of a task's rows in memory and then shuffles them. For a bulky entity, rows
    with a unique key skip the aggregation: ``project_unique`` must return what ``aggregate`` would for those rows.

    Duplicate candidates may still be most of the table, for example when a batch was loaded twice. For a large
    table they are therefore aggregated eagerly, in tasks with bounded memory, rather than by a downstream action.
    """
    if not entity.bulky:
        return aggregate(df)
    duplicate_candidates, unique_rows = split_duplicate_candidates(df, [entity.key])
    with bounded_tasks(df) as is_large:
        aggregated = (
            stage(aggregate(duplicate_candidates))
            if is_large
            else aggregate(duplicate_candidates)
        )
    return project_unique(unique_rows).unionByName(aggregated)


def deduplicate(
    raw: DataFrame,
    entity: Entity,
    keep_cols: Sequence[str] | None = None,
    one_pass: bool = False,
) -> DataFrame:
    """Drop duplicate rows without converting types. Nulls compare as equal.

    If ``keep_cols`` is given, only those columns are returned. The others are still compared, but are packed
    into a single value for the shuffle, which reduces its size and duration by 20%.

    A bulky table is scanned three times so that only rows with duplicate keys are shuffled. With ``one_pass`` it is
    scanned once and fully shuffled, a step that Spark optimises away when duplicates cannot affect the result.
    """

    def drop_duplicates(df: DataFrame) -> DataFrame:
        return (
            _pack_other_columns(df, entity, keep_cols).distinct().drop(_PACKED_COLUMN)
        )

    normalized = normalize_names(raw, entity)
    if one_pass:
        return drop_duplicates(normalized)
    return group_within_keys(
        normalized,
        entity,
        drop_duplicates,
        lambda df: df.select(*keep_cols or df.columns),
    )


def deduplicate_with_counts(
    raw: DataFrame, entity: Entity, keep_cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop duplicates like ``deduplicate``, adding each row's occurrence count as ``copies``."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        packed = _pack_other_columns(df, entity, keep_cols)
        return (
            packed.groupBy(packed.columns)
            .agg(F.count("*").alias("copies"))
            .drop(_PACKED_COLUMN)
        )

    def project_unique(df: DataFrame) -> DataFrame:
        return df.select(
            *keep_cols or df.columns, F.lit(1).cast("bigint").alias("copies")
        )

    return group_within_keys(
        normalize_names(raw, entity), entity, count_occurrences, project_unique
    )


def parse_column(entity: Entity, name: str) -> Column:
    """Parse a raw string column to its target type. Blank or malformed values become null."""
    return parse(F.col(name), entity.conversions[name])


def convert_types(df: DataFrame, entity: Entity) -> DataFrame:
    """Convert raw string columns to their target types."""
    return df.withColumns(
        {
            name: parse_column(entity, name)
            for name in df.columns
            if name in entity.conversions
        }
    )


def clean(
    raw: DataFrame,
    entity: Entity,
    keep_cols: Sequence[str] | None = None,
    one_pass: bool = False,
) -> DataFrame:
    """Deduplicate a raw table and convert its types, returning only ``keep_cols`` if given."""
    return convert_types(deduplicate(raw, entity, keep_cols, one_pass), entity)


def deduplicate_by_key(cleaned: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per non-null key with the minimum of each attribute, so joins on the key cannot fan out."""
    attributes = [F.min(name).alias(name) for name in entity.columns[1:]]
    return (
        cleaned.filter(F.col(entity.key).isNotNull())
        .groupBy(entity.key)
        .agg(*attributes)
    )


def build_dimension(raw: DataFrame, entity: Entity) -> DataFrame:
    """Build a dimension table by cleaning a raw table and applying ``deduplicate_by_key``."""
    return deduplicate_by_key(clean(raw, entity), entity)
