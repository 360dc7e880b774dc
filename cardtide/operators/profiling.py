"""Profile raw tables before cleaning: duplicates, blanks, unparseable values and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cardtide.functions.numbers import total_count
from cardtide.functions.text import is_unparseable, pack_columns
from cardtide.operators.cleaning import deduplicate_with_counts, group_within_keys
from cardtide.operators.relational import broadcast_if_small, lookup, explode_range
from cardtide.operators.sieve import split_duplicate_candidates
from cardtide.session import bounded_tasks
from cardtide.sources.schemas import TEXT, Entity
from cardtide.sources.workspace import materialize, stage


def table_name(entity: Entity) -> Column:
    """Return a literal column that identifies the source table in multi-table reports."""
    return F.lit(entity.name).alias("table_name")


def _count_rows_per_key(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count total and distinct rows per key, including the null key."""
    key = F.col(entity.key).alias("key_value")
    unit_count = F.lit(1).cast("bigint")

    def aggregate_counts(df: DataFrame) -> DataFrame:
        versions = df.groupBy(
            entity.key, pack_columns(entity.columns[1:]).alias("rest")
        ).count()
        return versions.groupBy(key).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("versions")
        )

    def assign_unit_counts(df: DataFrame) -> DataFrame:
        return df.select(
            key, unit_count.alias("row_count"), unit_count.alias("versions")
        )

    return group_within_keys(raw, entity, aggregate_counts, assign_unit_counts)


def row_and_key_counts(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return a single row with the table's counts of rows, distinct rows, distinct keys and null-key rows."""
    return _count_rows_per_key(raw, entity).agg(
        table_name(entity),
        total_count("row_count").alias("row_count"),
        total_count("versions").alias("distinct_rows"),
        F.count("key_value").alias("distinct_keys"),
        total_count(F.when(F.col("key_value").isNull(), F.col("row_count"))).alias(
            "null_keys"
        ),
    )


def duplicate_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate keys. ``versions`` is 1 for exact duplicates and higher for conflicting rows."""
    keyed_rows = raw.filter(F.col(entity.key).isNotNull())
    return (
        _count_rows_per_key(keyed_rows, entity)
        .filter(F.col("row_count") > 1)
        .select(table_name(entity), "*")
    )


def _count_row_occurrences(raw: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate rows with a non-null key and count their ``copies``, so exact duplicates cannot skew joins."""
    return (
        raw.filter(F.col(entity.key).isNotNull())
        .groupBy(entity.columns)
        .agg(F.count("*").alias("copies"))
    )


def expand_duplicates(row_counts: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Repeat each row ``copies`` times and sort the result."""
    # Sorting by ``sort_columns`` alone would put all rows of a hot key into one range partition.
    expanded = explode_range(
        row_counts.withColumn("_version", F.xxhash64("*")),
        "_copy",
        first=1,
        last="copies",
    )
    return expanded.orderBy(*sort_columns, "_version", "_copy").drop(
        "_version", "_copy", "copies"
    )


def rows_of_duplicate_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return all rows with a duplicate key, ordered by key."""
    key = [entity.key]
    candidates = split_duplicate_candidates(raw, key).listed
    with bounded_tasks(raw):
        row_counts = stage(_count_row_occurrences(candidates, entity))
        key_counts = row_counts.groupBy(key).agg(F.sum("copies").alias("rows"))
        non_unique_keys = materialize(key_counts.filter(F.col("rows") > 1).select(key))
    return expand_duplicates(
        lookup(row_counts, broadcast_if_small(non_unique_keys), key, "left_semi"), key
    )


def repeated_records(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the distinct rows of each duplicate key, with their ``copies`` and the columns in which they differ."""
    # Wrap values in a struct so that min and max treat null as a distinct value.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in entity.columns[1:]
    ]
    row_counts = _count_row_occurrences(raw, entity)
    key_stats = row_counts.groupBy(entity.key).agg(
        F.sum("copies").alias("rows"),
        F.concat_ws(",", *differing_columns).alias("differ"),
    )
    return lookup(
        row_counts, key_stats.filter(F.col("rows") > 1), [entity.key], "inner"
    ).select(
        table_name(entity),
        F.col(entity.key).alias("key_value"),
        F.col("differ").alias("differing_columns"),
        *row_counts.columns,
    )


def surplus_copies(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per duplicate that cleaning removes, numbered from 2 within its duplicate group."""
    row_counts = deduplicate_with_counts(raw, entity, [entity.key]).withColumnRenamed(
        entity.key, "key_value"
    )
    duplicates = explode_range(row_counts, "copy_no", first=2, last="copies")
    return duplicates.select(table_name(entity), "key_value", "copy_no", "copies")


def blank_profile(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count null, empty, space-only and populated values per text column, and report its minimum value."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        empty_count = F.count_if(value == "")
        spaces_count = F.count_if(value.startswith(" ") & (F.ltrim(value) == ""))
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(value)).alias("null_count"),
            empty_count.alias("empty_count"),
            spaces_count.alias("spaces_count"),
            (F.count(value) - empty_count - spaces_count).alias("filled_count"),
            F.min(value).alias("min_value"),
        )

    profiles = raw.agg(
        F.array(*map(profile_column, entity.text_columns)).alias("profiles")
    )
    return profiles.select(table_name(entity), F.inline("profiles"))


def _count_flagged_cells(
    raw: DataFrame, entity: Entity, predicates: dict[str, Column]
) -> DataFrame:
    """Count the cells that match their column's predicate, grouped by column, key and value."""
    cells = [
        F.when(
            predicate,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, predicate in predicates.items()
    ]
    key = F.col(entity.key).alias("key_value")
    return (
        raw.select(key, F.explode(F.array(*cells)).alias("cell"))
        .filter(F.col("cell").isNotNull())
        .groupBy(table_name(entity), "cell.column_name", "key_value", "cell.raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def blank_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Report empty and space-only values by text column and key."""
    return _count_flagged_cells(
        raw, entity, {name: F.trim(name) == "" for name in entity.text_columns}
    )


def malformed_values(raw: DataFrame, entity: Entity) -> DataFrame:
    """Report unparseable dates and numbers that cleaning will convert to null."""
    target_types = {
        name: data_type
        for name, data_type in entity.conversions.items()
        if data_type != TEXT
    }
    return _count_flagged_cells(
        raw,
        entity,
        {
            name: is_unparseable(F.col(name), data_type)
            for name, data_type in target_types.items()
        },
    )


def count_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per column. ``value_count`` is 0 for the null value."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"), F.count("value").alias("value_count"))
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute the row count, non-null count and sum of absolute values for each numeric column."""
    totals = [
        F.struct(
            F.lit(column.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(column.name).alias("value_count"),
            F.sum(F.abs(column.name)).cast("double").alias("abs_total"),
        )
        for column in df.schema
        if isinstance(column.dataType, NumericType)
    ]
    return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def cleaning_report(raw: DataFrame, entity: Entity) -> DataFrame:
    """Summarize cleaning in a single row: rows removed, values set to null and remaining key violations."""

    def count_matching_cells(predicates: list[Column]) -> Column:
        return sum((F.count_if(predicate) for predicate in predicates), F.lit(0))

    conversions = entity.conversions.items()
    key_stats = (
        deduplicate_with_counts(raw, entity, [entity.key, *entity.conversions])
        .groupBy(entity.key)
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("clean_rows"),
            count_matching_cells([F.col(name) == "" for name, _ in conversions]).alias(
                "blanks"
            ),
            count_matching_cells(
                [
                    is_unparseable(F.col(name), data_type)
                    for name, data_type in conversions
                ]
            ).alias("unreadable"),
        )
    )
    is_invalid_key = F.col(entity.key).isNull() | (F.col("clean_rows") > 1)
    report = key_stats.agg(
        table_name(entity),
        total_count("raw_rows").alias("raw_rows"),
        total_count("clean_rows").alias("clean_rows"),
        total_count(F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        total_count(F.when(is_invalid_key, F.col("clean_rows"))).alias("bad_key_rows"),
        total_count("blanks").alias("blanks_nulled"),
        total_count("unreadable").alias("unreadable_nulled"),
    )
    return report.withColumn(
        "passed", (F.col("bad_key_rows") == 0) & (F.col("unreadable_nulled") == 0)
    )
