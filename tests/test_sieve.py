import pytest
from pyspark.sql import functions as F

from cardtide.operators import cleaning, relational, sieve
from cardtide.sources.inputs import Inputs
from cardtide.sources.schemas import TRANSACTIONS
from cardtide.sources.table import Table
from cardtide.sources.workspace import stage
from tests.compare import assert_same_rows
from tests.events import rows_per_task
from tests.made_up import make_transactions

ROWS = [(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "c"), (-4, "d")]


@pytest.mark.parametrize("way", ["broadcast", "sifted", "saturated"])
def test_split_by_keys_is_exact_for_every_strategy(spark, monkeypatch, way):
    if way != "broadcast":
        monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    if way == "saturated":
        monkeypatch.setattr(sieve, "_WORDS", 1)
    df = stage(spark.createDataFrame(ROWS, "key int, value string"))
    keys_df = stage(
        spark.createDataFrame(
            [(key,) for key in (1, 1, None, *range(10, 300))], "key bigint"
        )
    )
    matched_df, unmatched_df = sieve.split_by_keys(df, keys_df)
    assert_same_rows(matched_df.collect(), [(1, "a"), (1, "a"), (None, "c")])
    assert_same_rows(unmatched_df.collect(), [(2, "b"), (3, None), (-4, "d")])


def test_unmatched_rows_are_not_shuffled(spark, many_slices, monkeypatch, tmp_path):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(100_000)
    keys_df = stage(spark.range(100).select((F.col("id") * 7).alias("id")))
    counts = []

    def count_unmatched():
        counts.append(sieve.split_by_keys(df, keys_df).others.count())

    assert sum(rows_per_task(spark, tmp_path / "log", count_unmatched)) < 1000
    assert counts == [99_900]


@pytest.fixture(params=["sifted", "saturated"])
def with_repeats(spark, data, monkeypatch, request):
    """Transactions with exact duplicates, conflicting rows for the same ID, and null IDs."""
    if request.param == "saturated":
        monkeypatch.setattr(sieve, "_WORDS", 1)
    transactions = [
        *make_transactions("A", 1, 1, 2, transaction_id=None),
        *make_transactions("A", *range(200)),
    ]
    conflicting_rows = [row | {"merchant_name": ""} for row in transactions[20:40]]
    return Inputs(
        spark, data(transactions=transactions + transactions[:30] + conflicting_rows)
    ).read(TRANSACTIONS)


@pytest.mark.parametrize("keep", [None, ["company_id", "transaction_date"]])
def test_deduplication_is_exact_despite_filter_false_positives(with_repeats, keep):
    expected_df = with_repeats.distinct().select(keep or "*")
    assert_same_rows(
        cleaning.deduplicate(with_repeats, TRANSACTIONS, keep).collect(),
        expected_df.collect(),
    )


def test_counts_and_removes_duplicates_in_large_table(with_repeats, monkeypatch):
    monkeypatch.setattr("cardtide.session.ROWS_PER_TASK", 20)
    counts_df = with_repeats.groupBy(with_repeats.columns).count()
    assert_same_rows(
        cleaning.deduplicate_with_counts(with_repeats, TRANSACTIONS).collect(),
        counts_df.collect(),
    )
    assert_same_rows(
        cleaning.deduplicate(with_repeats, TRANSACTIONS).collect(),
        counts_df.drop("count").collect(),
    )
