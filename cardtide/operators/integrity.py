"""Primary and foreign key checks. Spark enforces neither, so violations are reported or their rows rejected."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators.profiling import table_name
from cardtide.operators.relational import lookup, union_all
from cardtide.sources.schemas import Entity

ACCEPTED = "accepted"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
UNKNOWN_PARENT = "unknown_parent"


def find_primary_key_violations(cleaned: DataFrame, entity: Entity) -> DataFrame:
    """Return the null and duplicate primary keys of a cleaned table, with their row counts."""
    key = F.col("key_value")
    counts = cleaned.groupBy(F.col(entity.key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    violation = (
        F.when(key.isNull(), NULL_KEY).otherwise(DUPLICATE_KEY).alias("violation")
    )
    invalid_keys = counts.filter(key.isNull() | (F.col("row_count") > 1))
    return invalid_keys.select(table_name(entity), key, violation, "row_count")


def find_foreign_key_violations(
    cleaned: DataFrame, entity: Entity, tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return non-null foreign keys missing from the entity's parents in ``tables``, with their row counts.

    Rows are aggregated per key before the join, which keeps it small and avoids skew.
    """
    join_keys = ["column_name", "missing_value"]
    foreign_keys = cleaned.unpivot([], entity.foreign_keys, *join_keys).dropna()
    parent_keys = union_all(
        tables[parent].unpivot([], [parent.key], *join_keys)
        for parent in entity.parents
    )
    counts = foreign_keys.groupBy(join_keys).agg(F.count("*").alias("row_count"))
    # Avoid an anti join: the optimizer may push it below the aggregation, where a hot key would overload one task.
    joined = counts.join(
        parent_keys.distinct().withColumn("found", F.lit(True)), join_keys, "left"
    )
    return joined.filter(F.col("found").isNull()).select(
        table_name(entity), *counts.columns
    )


def find_key_violations(
    cleaned: DataFrame, entity: Entity, tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return all primary and foreign key violations as (table_name, column_name, fault, value, row_count)."""
    pk_violations = find_primary_key_violations(cleaned, entity).withColumn(
        "column_name", F.lit(entity.key)
    )
    violations = [
        pk_violations.withColumnsRenamed({"violation": "fault", "key_value": "value"})
    ]
    if entity.parents:
        fk_violations = find_foreign_key_violations(cleaned, entity, tables).withColumn(
            "fault", F.lit(UNKNOWN_PARENT)
        )
        violations.append(fk_violations.withColumnRenamed("missing_value", "value"))
    return union_all(violations).select(
        "table_name", "column_name", "fault", "value", "row_count"
    )


def with_rejection_reason(
    cleaned: DataFrame, entity: Entity, accepted: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Add ``reason``: the first key constraint the row violates, or null if the row is valid.

    All rows with a duplicate key are rejected. Foreign keys are checked against ``accepted`` parent rows, so
    rejections cascade to child rows. Null foreign keys are allowed. Constraints are evaluated on the key
    columns only; full rows are joined just once, against the rejected keys.
    """
    foreign_keys = [F.min(name).alias(name) for name in entity.foreign_keys]
    keys = cleaned.groupBy(entity.key).agg(F.count("*").alias("rows"), *foreign_keys)
    reason = F.when(F.col(entity.key).isNull(), NULL_KEY).when(
        F.col("rows") > 1, DUPLICATE_KEY
    )
    for parent in entity.parents:
        found_column = f"found_{parent.key}"
        keys = lookup(
            keys,
            accepted[parent].select(parent.key, F.lit(True).alias(found_column)),
            [parent.key],
        )
        is_orphan = F.col(parent.key).isNotNull() & F.col(found_column).isNull()
        reason = reason.when(is_orphan, f"missing_{parent.key.removesuffix('_id')}")
    rejected_keys = keys.select(entity.key, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return lookup(cleaned, rejected_keys, [entity.key])
