"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old files before the new ones exist, so readers see missing data
and a crash loses the table. Instead, each write goes to a new directory, and a small version file then
records which directories make up the table::

    <table>/data/<write>/[part=<name>/]*.parquet
    <table>/versions/0000000007.json

Nothing is ever deleted; ``unused_folders`` lists the directories a retention job can remove.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardtide.functions.dates import day, month_start
from cardtide.sources.files import Folder
from cardtide.sources.workspace import write_parquet

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_UNDATED_PARTITION = "undated"
# A row group is read by one task. At Parquet's default 128 MB it would hold millions of narrow rows.
_ROW_GROUP_BYTES = 8 << 20


def partition_by_month(date_column: str | None) -> Column | None:
    """Return a ``split_by`` expression that partitions by month, or None if ``date_column`` is None."""
    return date_column and F.coalesce(
        month_start(date_column).cast("string"), F.lit(_UNDATED_PARTITION)
    )


def month_partition_name(value: date) -> str:
    """Return the partition name that ``partition_by_month`` assigns to a date."""
    return value.replace(day=1).isoformat()


def rebalance_for_write(df: DataFrame, split_by: Column | None) -> DataFrame:
    """Shuffle rows by output partition, splitting large partitions across tasks.

    Otherwise every task would write a small file to every partition.
    """
    return (
        df
        if split_by is None
        else df.withColumn(_PARTITION_COLUMN, split_by)
        .hint("rebalance", _PARTITION_COLUMN)
        .drop(_PARTITION_COLUMN)
    )


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


class RowCountError(RuntimeError):
    """Raised when the written row count does not match the source."""


def validate_row_count(written_df: DataFrame, expected_count: int) -> None:
    """Raise RowCountError if the row count differs from ``expected_count``. Only Parquet footers are read."""
    if (actual_count := written_df.count()) != expected_count:
        raise RowCountError(
            f"wrote {actual_count} rows, but the source has {expected_count}"
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the state before the first write."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    # Directory of each partition, relative to the table; None for a partition written with no rows.
    parts: dict[str, str | None] = field(default_factory=dict)
    # Commit metadata the writer needs to resume, such as the last applied batch.
    notes: dict = field(default_factory=dict)

    def followed_by(
        self,
        df: DataFrame,
        partitions: dict,
        metadata: dict,
        dropping: Container[str] = (),
    ) -> Version:
        """Return the next version, with the given partitions and metadata overriding existing entries."""
        retained_partitions = {
            name: folder for name, folder in self.parts.items() if name not in dropping
        }
        return Version(
            self.number + 1,
            df.schema.jsonValue(),
            retained_partitions | partitions,
            self.notes | metadata,
        )


class Table:
    """A versioned table whose named partitions can be replaced individually. Assumes a single writer.

    ``split_by`` is a low-cardinality expression giving each row's partition name (letters, digits, '-' and '_').
    Disable ``gather`` to skip the rebalance shuffle if rows are already grouped by partition, or if each task has
    enough rows to justify writing its own file to every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_by: Column | None = None,
        gather: bool = True,
    ) -> None:
        self.spark = spark
        self.split_by = split_by
        self.gather = gather
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def version(self) -> Version:
        """Return the latest committed version."""

        # Version numbers are contiguous, so exponential search finds the latest without an ever-growing listing.
        def is_missing(number: int) -> bool:
            return not self._folder.has(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            Version(**json.loads(self._folder.read_text(_version_file(latest))))
            if latest
            else Version()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def note(self, name: str, default=None):
        """Return a value from the latest version's commit metadata."""
        return self.version().notes.get(name, default)

    def date_note(self, name: str) -> date | None:
        """Return a commit metadata value parsed as a date."""
        iso_date = self.note(name)
        return iso_date and date.fromisoformat(iso_date)

    def read(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Later writes do not affect the returned DataFrame."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        folders = [
            version.parts.get(name)
            for name in (version.parts if partitions is None else set(partitions))
        ]
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(
            *sorted(f"{self.path}/{folder}" for folder in folders if folder)
        )

    def read_dates(
        self, column: str, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Read dates ``first`` through ``last`` from a ``partition_by_month`` table, pruning other months."""
        version = self.version()
        months = [
            name
            for name in version.parts
            if month_partition_name(first) <= name <= month_partition_name(last)
        ]
        return self.read(months, version).filter(
            F.col(column).between(day(first), day(last))
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(Version(1, schema.jsonValue()))

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **metadata,
    ) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the written data.

        ``check`` validates the written data before the commit; if it raises, the table is unchanged.
        """
        version = Version(
            self.version().number + 1,
            df.schema.jsonValue(),
            self._write_parts(df),
            metadata,
        )
        written_df = self.read(version=version)
        if check:
            check(written_df)
        self._commit(version)
        return written_df

    def replace_parts(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        dropping: Container[str] = (),
        **metadata,
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and drop the partitions in ``dropping``.

        Every row must belong to one of ``partitions``. Other partitions are not rewritten.
        """
        base_version = self.version()
        cleared_partitions = dict.fromkeys(partitions)
        written_partitions = self._write_parts(df)
        if (
            unexpected_partitions := written_partitions.keys()
            - cleared_partitions.keys()
        ):
            raise ValueError(
                f"rows for parts {sorted(unexpected_partitions)} of {self.path}, which are not being replaced"
            )
        self._commit(
            base_version.followed_by(
                df, cleared_partitions | written_partitions, metadata, dropping
            )
        )

    def put(
        self, partition: str, df: DataFrame, dropping: Container[str] = (), **metadata
    ) -> None:
        """Write ``df`` as one partition. Reusing a name overwrites it, so retried appends are idempotent."""
        self._commit(
            self.version().followed_by(
                df, {partition: self._write(df)}, metadata, dropping
            )
        )

    def whole_folder(self) -> str | None:
        """Return the Parquet directory of a table last written by ``replace``, for any engine; None if empty."""
        write_dirs = {
            folder and folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            for folder in self.version().parts.values()
        }
        if len(write_dirs) > 1 or None in write_dirs:
            raise ValueError(f"{self.path} has been changed part by part")
        return f"{self.path}/{write_dirs.pop()}" if write_dirs else None

    def unused_folders(self) -> list[str]:
        """List directories used only by old versions or uncommitted writes. Do not call during a write."""
        referenced_dirs = set(self.version().parts.values())
        unused_dirs = []
        for write_id in self._folder.names("data/*"):
            partition_dirs = [
                f"data/{write_id}/{name}"
                for name in self._folder.names(f"data/{write_id}/{_PARTITION_COLUMN}=*")
            ]
            if referenced_dirs.isdisjoint([f"data/{write_id}", *partition_dirs]):
                unused_dirs.append(f"data/{write_id}")
            else:
                unused_dirs.extend(
                    folder for folder in partition_dirs if folder not in referenced_dirs
                )
        return [f"{self.path}/{folder}" for folder in unused_dirs]

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data/{uuid4().hex}"
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        options = {"compression": codec, "parquet.block.size": _ROW_GROUP_BYTES}
        write_parquet(df, f"{self.path}/{folder}", list(partition_by), **options)
        return folder

    def _write_parts(self, df: DataFrame) -> dict[str, str]:
        if self.split_by is None:
            return {_DEFAULT_PARTITION: self._write(df)}
        df = rebalance_for_write(df, self.split_by) if self.gather else df
        folder = self._write(
            df.withColumn(_PARTITION_COLUMN, self.split_by), _PARTITION_COLUMN
        )
        names = self._folder.names(f"{folder}/{_PARTITION_COLUMN}=*")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }

    def _commit(self, version: Version) -> None:
        version_json = json.dumps(asdict(version), default=date.isoformat)
        self._folder.create_text(_version_file(version.number), version_json)
