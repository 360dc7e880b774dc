"""Check that jobs over all transactions shuffle full rows only when necessary."""

import random
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from cardtide.plans import cleaning, quality, reports
from cardtide.session import default_setting
from cardtide.sources.table import Table
from tests.events import bytes_shuffled, peak_task_memory
from tests.made_up import (
    days_before_as_of,
    make_company,
    make_month_close_transactions,
    make_transaction,
    update,
    write_data_dir,
)

ROWS, NAME_BYTES = 2000, 1000
TABLE_BYTES = ROWS * NAME_BYTES


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Transactions whose size is dominated by random, incompressible merchant names, with a few duplicates and updates."""
    rng = random.Random(7)
    transactions = [
        make_transaction(
            "A",
            days_before_as_of(n % 90),
            merchant_name=rng.randbytes(NAME_BYTES // 2).hex(),
        )
        for n in range(ROWS)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("wide"),
        companies=[make_company("A")],
        transactions=transactions + transactions[:20] + make_month_close_transactions(),
        transaction_updates=[
            update(n, transactions[5 * n], hours=24 * n, amount="1.00")
            for n in range(16)
        ],
    )


@pytest.mark.parametrize(
    "job",
    [cleaning.trim_last_month, cleaning.qualifying_transactions],
    ids=lambda job: job.__name__,
)
def test_closed_months_are_shuffled_only_for_output_partitioning(
    spark, wide_dir, tmp_path, job
):
    session = spark.newSession()
    assert (
        bytes_shuffled(
            spark, tmp_path / "log", lambda: job(session, wide_dir).collect()
        )
        < 1.25 * TABLE_BYTES
    )


def test_reports_from_raw_tables_do_not_shuffle_full_transaction_rows(
    spark, wide_dir, tmp_path
):
    def publish():
        reports.publish_reports(spark, wide_dir, database="wide_reports").collect()

    assert bytes_shuffled(spark, tmp_path / "log", publish) < TABLE_BYTES / 4


def test_writing_few_partitions_avoids_sort(spark, out, tmp_path):
    table = Table(spark, out, F.col("id") % 5, gather=False)
    assert (
        peak_task_memory(
            spark, tmp_path / "log", lambda: table.replace(spark.range(1000))
        )
        == 0
    )
    assert table.read(["3"]).count() == 200


def test_no_rows_are_lost_when_partitions_exceed_concurrent_writer_limit(spark, out):
    table = Table(spark, out, F.col("id") % 50, gather=False)
    assert table.replace(spark.range(1000, numPartitions=1)).count() == 1000
    assert sorted(row.id for row in table.read(["3"]).collect()) == list(
        range(3, 1000, 50)
    )


@pytest.mark.parametrize("own", [None, "5"])
def test_default_setting_lasts_until_last_context_exits_and_respects_session_config(
    spark, own
):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own:
        session.conf.set(config_key, own)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default_setting(session, config_key, "32"))
        with default_setting(session, config_key, "32"):
            outer_stack.close()
            assert session.conf.get(config_key) == (own or "32")
    assert session.conf.get(config_key, None) == own
