"""Ticket version history (SCD Type 2), built from a change feed.

Version 0 is a row of the cleaned table. A ticket's updates are numbered from 1 in timestamp order, with ties
broken by update_id. Each is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), when the next starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators import cleaning
from cardtide.operators.relational import lookup, with_row_number, union_all
from cardtide.sources.schemas import TICKETS
from cardtide.sources.workspace import materialize

# Unique key of a history row: based on a generated ID for version 0 and on update_id for later versions.
ENTRY_COLUMN = "entry"


def build_initial_versions(cleaned: DataFrame) -> DataFrame:
    """Build the initial history, with every cleaned row as version 0."""
    null_timestamp = F.lit(None).cast("timestamp")
    return cleaned.withColumns(
        {
            ENTRY_COLUMN: F.concat(F.lit("row "), F.monotonically_increasing_id()),
            "version": F.lit(0),
            "update_id": F.lit(None).cast("bigint"),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
        }
    )


def get_changed_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the history rows to upsert: new versions, and existing ones whose number or validity period changes.

    Updates already in the history are ignored. The feed may be heavily skewed towards one ticket, so versions are
    numbered in range buckets and matched to their successor with a join rather than a per-ticket window.
    """
    key = TICKETS.key
    existing = materialize(
        lookup(history, updates.select(key).distinct(), [key], "left_semi")
    )
    new_updates = updates.distinct().join(
        existing.select("update_id").dropna(), "update_id", "left_anti"
    )
    added = cleaning.convert_types(new_updates, TICKETS).withColumnRenamed(
        "changed_at", "valid_from"
    )
    added = added.withColumn(ENTRY_COLUMN, F.concat(F.lit("update "), "update_id"))

    ranked = with_row_number(
        union_all([existing.filter(F.col("version") > 0), added]),
        ["valid_from", "update_id"],
        [key],
    )
    all_versions = union_all(
        [
            ranked,
            existing.filter(F.col("version") == 0).withColumn("position", F.lit(0)),
        ]
    )
    end_times = ranked.select(
        key, (F.col("position") - 1).alias("position"), F.col("valid_from").alias("end")
    )
    new_version = F.col("position").cast("int")
    new_valid_to = F.col("end")
    is_unchanged = new_version.eqNullSafe(F.col("version")) & new_valid_to.eqNullSafe(
        F.col("valid_to")
    )
    changed = lookup(all_versions, end_times, [key, "position"]).filter(~is_unchanged)
    return changed.withColumns(
        {"version": new_version, "valid_to": new_valid_to}
    ).select(history.columns)


def history_view(history: DataFrame) -> DataFrame:
    """Select the public history columns and add an ``is_current`` flag."""
    is_current = F.col("valid_to").isNull().alias("is_current")
    key, *attributes = TICKETS.columns
    return history.select(
        key, "version", "update_id", "valid_from", "valid_to", is_current, *attributes
    )
