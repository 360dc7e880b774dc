"""Validate CSV export lines against the declared schemas and parse the valid ones into raw rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardtide.functions.csv import split_fields
from cardtide.functions.numbers import checksum, total_count
from cardtide.functions.text import is_unparseable, parse
from cardtide.sources.schemas import ENTITIES, EXPORT_LINES, TEXT, Entity

SKIPPED = "skipped"
BAD_SHAPE = "bad_shape"
BAD_TYPE = "bad_type"
LOADED = "loaded"

FILE_KEY = ["target", "file_name"]


def _line_outcome(entity: Entity) -> Column:
    typed_fields = [
        (F.get("fields", index), column.dataType)
        for index, column in enumerate(entity.schema)
    ]
    has_parse_error = reduce(
        or_,
        [
            is_unparseable(text, data_type)
            for text, data_type in typed_fields
            if data_type != TEXT
        ],
    )
    return (
        F.when(F.size("fields") != len(entity.columns), BAD_SHAPE)
        .when(has_parse_error, BAD_TYPE)
        .otherwise(LOADED)
    )


def classify_lines(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Filter to the lines that target ``entities`` and add their ``fields`` and validation ``outcome``.

    Headers and empty lines are skipped. A misplaced quote or wrong field count yields ``BAD_SHAPE``.
    An unparseable date or limit yields ``BAD_TYPE``; columns declared as text accept any value.
    """
    line = F.col("line")
    outcome = F.when((F.col("line_no") == 1) | (line == ""), SKIPPED)
    outcome = outcome.when(F.col("fields").isNull(), BAD_SHAPE)
    for entity in entities:
        outcome = outcome.when(F.col("target") == entity.name, _line_outcome(entity))
    entity_lines = lines.filter(
        F.col("target").isin([entity.name for entity in entities])
    )
    return entity_lines.withColumn("fields", split_fields(line)).withColumn(
        "outcome", outcome
    )


def loaded_schema(entity: Entity) -> StructType:
    """Return the default output schema of ``get_loaded_rows``."""
    return StructType([EXPORT_LINES.schema["line_id"], *entity.schema])


def get_loaded_rows(
    classified: DataFrame, entity: Entity, leading_columns: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse a table's valid lines into raw rows, ``leading_columns`` first. Only text columns keep empty strings."""
    raw_fields = [
        (F.get("fields", index), column) for index, column in enumerate(entity.schema)
    ]
    columns = [
        (text if column.dataType == TEXT else parse(text, column.dataType)).alias(
            column.name
        )
        for text, column in raw_fields
    ]
    valid_lines = classified.filter(
        (F.col("target") == entity.name) & (F.col("outcome") == LOADED)
    )
    return valid_lines.select(*leading_columns, *columns)


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their file, line number and rejection reason."""
    rejected_lines = classified.filter(F.col("outcome").isin(BAD_SHAPE, BAD_TYPE))
    return rejected_lines.select(
        *FILE_KEY, "line_no", F.col("outcome").alias("reason"), "line"
    )


def file_digest() -> Column:
    """Aggregate a file's lines into a digest that changes when a line is added, removed, moved or modified."""
    return F.concat_ws("-", F.count("*"), checksum("line_no", "line")).alias("digest")


def summarize_files(classified: DataFrame) -> DataFrame:
    """Summarize each file: line count, counts by outcome, empty fields in loaded lines, and digest."""
    outcome = F.col("outcome")
    non_empty_fields = F.array_remove("fields", "")
    return classified.groupBy(FILE_KEY).agg(
        F.count("*").alias("total_lines"),
        *[
            F.count_if(outcome == name).alias(name)
            for name in (SKIPPED, BAD_SHAPE, BAD_TYPE, LOADED)
        ],
        total_count(
            F.when(outcome == LOADED, F.size("fields") - F.size(non_empty_fields))
        ).alias("empty_fields"),
        file_digest(),
    )
