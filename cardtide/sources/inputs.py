"""Locate and read the input tables in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.sources.files import Folder
from cardtide.sources.schemas import ENTITIES, TRANSACTIONS, Entity, Input
from cardtide.sources.table import Table

# Comma-separated with a header. Quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def read_csv(
    spark: SparkSession, path: str, table: Input, multi_line: bool = False
) -> DataFrame:
    """Read well-formed CSV files with the table's schema, failing on a header or type mismatch.

    Spark reads empty fields as null. String columns are restored to '' so that profiling can count
    blanks and cleaning can remove them. Use ``load_raw_exports`` for files that may be malformed.
    ``multi_line`` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    reader = spark.read.schema(table.schema).options(
        **CSV_DIALECT, mode="FAILFAST", enforceSchema="false"
    )
    return reader.csv(path, multiLine=multi_line).fillna("", table.text_columns)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write CSV files for ``read_csv`` to a new directory, each small enough for a single task to read."""
    df.write.options(**CSV_DIALECT, maxRecordsPerFile=rows_per_file).csv(path)


def _candidate_file_names(table: Input) -> list[str]:
    return [f"{table.name}.parquet", f"{table.name}.csv", table.name]


class Inputs:
    """Reader for a data directory. Each table is stored as NAME.parquet or NAME.csv (a file or a directory),
    or as a versioned table NAME written by a load job."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def read(self, table: Input) -> DataFrame:
        """Read the table with its declared schema."""
        path = self._locate(table)
        if path.endswith(".parquet"):
            return self.spark.read.schema(table.schema).parquet(path).to(table.schema)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, table)
        return Table(self.spark, path).read().to(table.schema)

    def is_refresh_output(self) -> bool:
        """Return whether the directory contains cleaned tables from a full refresh instead of raw tables."""
        return self._folder.has(TRANSACTIONS.clean_name) and not any(
            map(self._folder.has, _candidate_file_names(TRANSACTIONS))
        )

    def stored(self, name: str) -> Table:
        """Return a versioned table that a job wrote to this directory."""
        return Table(self.spark, f"{self._folder.path}/{name}")

    def entities(self) -> dict[Entity, DataFrame]:
        """Read the four raw business tables."""
        return {entity: self.read(entity) for entity in ENTITIES}

    def check(self, table: Input) -> None:
        """Raise SchemaError if any declared column is missing or has the wrong type.

        A plain read does not catch this, because Spark fills missing Parquet columns with nulls.
        """
        path = self._locate(table)
        expected_types = {
            column.name: column.dataType.simpleString() for column in table.schema
        }
        if path.endswith(".parquet"):
            actual_types = dict(self.spark.read.parquet(path).dtypes)
        elif path.endswith(".csv"):
            header = self.spark.read.options(**CSV_DIALECT).csv(path).columns
            actual_types = {name: expected_types.get(name) for name in header}
        else:
            actual_types = dict(Table(self.spark, path).read().dtypes)
        mismatches = [
            f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
            for name, data_type in expected_types.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")

    def fingerprint(self, tables: Iterable[Input]) -> str:
        """Hash the tables' file metadata to detect added, removed or rewritten files. No data is read."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files = reader.load([self._locate(table) for table in tables])
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]

    def _locate(self, table: Input) -> str:
        for name in _candidate_file_names(table):
            if self._folder.has(name):
                return f"{self._folder.path}/{name}"
        raise FileNotFoundError(f"{self._folder.path} holds no table {table.name}")
