import random
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardtide.sources import workspace
from cardtide.sources.catalog import publish_permanent_view
from cardtide.sources.inputs import CSV_DIALECT, Inputs, SchemaError, read_csv
from cardtide.sources.schemas import CARDS, TRANSACTIONS
from cardtide.sources.table import RowCountError, Table, validate_row_count
from tests.compare import rows
from tests.made_up import make_transactions


@pytest.fixture
def table(spark, out):
    """A table of integer IDs, partitioned by ``floor(id / 10)``."""
    return Table(spark, out, F.floor(F.col("id") / 10).cast("string"))


def ids(df) -> list[int]:
    return [row[0] for row in rows(df, "id")]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, table):
    snapshot_df = table.replace(spark.range(3))
    table.replace(spark.range(10, 12))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [10, 11])


def test_failed_write_or_validation_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3), source="first")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(40).filter(F.assert_true(F.col("id") < 39).isNull()),
            source="second",
        )
    with pytest.raises(RowCountError):
        table.replace(
            spark.range(5),
            lambda written_df: validate_row_count(written_df, 6),
            source="third",
        )
    assert (ids(table.read()), table.note("source")) == ([0, 1, 2], "first")


def test_partition_overwrite_leaves_other_partitions_untouched(spark, table):
    table.replace(spark.range(0, 30, 5))
    old_partitions = table.version().parts
    table.replace_parts(["1", "2"], spark.range(11, 12))
    assert ids(table.read()) == [0, 5, 11]
    assert table.version().parts["0"] == old_partitions["0"]
    assert sorted(table.unused_folders()) == [
        f"{table.path}/{old_partitions[partition]}" for partition in "12"
    ]
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace_parts(["1"], spark.range(9, 11))
    with pytest.raises(ValueError, match="part by part"):
        table.whole_folder()


def test_put_overwrites_existing_partition(spark, table):
    for partition, start_id in [("a", 0), ("b", 5), ("b", 7)]:
        table.put(partition, spark.range(start_id, start_id + 1))
    assert ids(table.read()) == [0, 7]


def test_second_commit_fails_for_concurrent_writers(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(spark.range(1), check=lambda _: table.replace(spark.range(5, 6)))
    assert ids(table.read()) == [5]


def test_reading_unwritten_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("size", [0, 25])
def test_catalog_view_is_visible_to_other_sessions(spark, table, size):
    table.replace(spark.range(size))
    publish_permanent_view("reporting", "numbers", table)
    view_df = spark.newSession().table("reporting.numbers")
    assert view_df.dtypes == [("id", "bigint")] and ids(view_df) == list(range(size))


def test_csv_round_trip_reads_null_strings_as_empty(spark, messy_dir, tmp_path):
    raw_df = Inputs(spark, messy_dir).read(TRANSACTIONS)
    raw_df.write.options(**CSV_DIALECT).csv(str(tmp_path / "transactions_raw.csv"))
    csv_inputs = Inputs(spark, str(tmp_path))
    csv_inputs.check(TRANSACTIONS)
    assert rows(csv_inputs.read(TRANSACTIONS)) == rows(raw_df.fillna(""))


def test_csv_round_trip_preserves_quoted_line_breaks(spark, data, out):
    transactions = [
        row
        for name in ("two\nlines", 'a "b"\r\nc', "plain")
        for row in make_transactions("A", 1, merchant_name=name)
    ]
    raw_df = Inputs(spark, data(transactions=transactions)).read(TRANSACTIONS)
    raw_df.write.options(**CSV_DIALECT).csv(out)
    assert rows(read_csv(spark, out, TRANSACTIONS, multi_line=True)) == rows(
        raw_df.fillna("")
    )


def test_schema_validation_reports_every_mismatch(spark, messy_dir, tmp_path):
    cards_df = (
        Inputs(spark, messy_dir)
        .read(CARDS)
        .drop("status")
        .withColumn("card_limit", F.lit(1))
    )
    cards_df.write.parquet(str(tmp_path / "cards_raw.parquet"))
    with pytest.raises(
        SchemaError,
        match=r"status should be string but is missing; card_limit .* is int",
    ):
        Inputs(spark, str(tmp_path)).check(CARDS)
    with pytest.raises(FileNotFoundError):
        Inputs(spark, str(tmp_path)).read(TRANSACTIONS)


def test_fingerprint_depends_only_on_selected_tables(spark, data):
    inputs = Inputs(spark, data())
    old_fingerprints = [
        inputs.fingerprint([CARDS]),
        inputs.fingerprint([CARDS, TRANSACTIONS]),
    ]
    data(transactions=make_transactions("A", 1))
    assert inputs.fingerprint([CARDS]) == old_fingerprints[0]
    assert inputs.fingerprint([CARDS, TRANSACTIONS]) != old_fingerprints[1]


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    assert workspace.resolve_output_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert workspace.resolve_output_dir(spark) != workspace.resolve_output_dir(spark)


def test_configured_checkpoint_dir_overrides_spark_context_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert workspace.materialize(spark.range(3)).count() == 3
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert not list(tmp_path.rglob("part-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
