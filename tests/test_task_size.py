"""Jobs must scale with transaction volume by increasing task count rather than task size."""

import pyarrow.parquet as pq
import pytest

from cardtide.plans import cleaning, quality, reports
from cardtide.sources import schemas
from tests.events import peak_task_memory, shuffle_rows_per_scan_task
from tests.made_up import make_company, write_table

ROWS, FILES = 360_000, 36
MAX_TASK_BYTES = 4 << 20


@pytest.fixture(scope="module")
def long_dir(spark, tmp_path_factory) -> str:
    """Write date-ordered transactions, each with a unique transaction ID, card ID and (company, date) pair."""
    data_dir = tmp_path_factory.mktemp("long")
    for table in (schemas.CARDS, schemas.TICKETS, schemas.TRANSACTION_UPDATES):
        write_table(data_dir / f"{table.name}.parquet", table, [])
    write_table(
        data_dir / "companies_raw.parquet", schemas.COMPANIES, [make_company("C1")]
    )
    spark.range(ROWS, numPartitions=FILES).selectExpr(
        "concat('T', id) AS transaction_id",
        "concat('K', id) AS card_id",
        "concat('C', id % 1000) AS company_id",
        "date_add(DATE'2023-01-01', int(id / 1000)) AS transaction_date",
        "'10.00' AS amount",
        "'USD' AS currency",
        "'Shop' AS merchant_name",
        "'meals' AS category",
        "'purchase' AS transaction_type",
        "'success' AS status",
    ).write.parquet(str(data_dir / "transactions_raw.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def twice_dir(spark, long_dir, tmp_path_factory) -> str:
    """Write the `long_dir` transactions with every row duplicated."""
    data_dir = tmp_path_factory.mktemp("twice")
    source_df = spark.read.parquet(f"{long_dir}/transactions_raw.parquet")
    source_df.union(source_df).write.option("maxRecordsPerFile", ROWS // FILES).parquet(
        str(data_dir / "transactions_raw.parquet")
    )
    return str(data_dir)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with rows per task and the AQE minimum partition size scaled down to simulate a large input."""
    monkeypatch.setattr("cardtide.session.ROWS_PER_TASK", ROWS // FILES)
    scaled_session = spark.newSession()
    scaled_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "20k"
    )
    return scaled_session


@pytest.fixture
def small_sieve(monkeypatch):
    """Scale down the Bloom filter to match the smaller tasks, since its size per task is fixed."""
    monkeypatch.setattr("cardtide.operators.sieve._WORDS", 1 << 12)


def test_qualifying_transactions_untrimmed_stays_within_task_memory_limit(
    session, long_dir, tmp_path
):
    def run_job():
        assert (
            cleaning.qualifying_transactions_untrimmed(session, long_dir).count()
            == ROWS
        )

    assert peak_task_memory(session, tmp_path / "log", run_job) < MAX_TASK_BYTES
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_reports_limit_shuffle_rows_per_task_and_use_zstd_compression(
    session, long_dir, tmp_path, out
):
    def run_job():
        reports.publish_reports(session, long_dir, out, database="long_reports")

    assert (
        max(shuffle_rows_per_scan_task(session, tmp_path / "log", run_job)) < ROWS / 8
    )
    files = (tmp_path / "out").rglob("*.parquet")
    row_groups = [
        row_group
        for file in files
        for row_group in pq.read_metadata(file).to_dict()["row_groups"]
    ]
    assert {
        column["compression"]
        for row_group in row_groups
        for column in row_group["columns"]
    } == {"ZSTD"}


def test_trim_last_month_stays_within_task_memory_limit(session, long_dir, tmp_path):
    def run_job():
        assert cleaning.trim_last_month(session, long_dir).count() == 334_000

    assert peak_task_memory(session, tmp_path / "log", run_job) < MAX_TASK_BYTES


def test_qualifying_transactions_stays_within_task_memory_limit(
    session, long_dir, tmp_path
):
    def run_job():
        assert cleaning.qualifying_transactions(session, long_dir).count() == 334_000

    assert peak_task_memory(session, tmp_path / "log", run_job) < MAX_TASK_BYTES


@pytest.mark.parametrize(
    ("job", "expected"),
    [(cleaning.trim_last_month, 334_000), (cleaning.exact_dedup, ROWS)],
    ids=["closed", "all"],
)
def test_deduplicating_fully_duplicated_table_stays_within_task_memory_limit(
    session, small_sieve, twice_dir, tmp_path, job, expected
):
    def run_job():
        assert job(session, twice_dir).count() == expected

    assert peak_task_memory(session, tmp_path / "log", run_job) < 2 * MAX_TASK_BYTES


def test_duplicate_key_detection_stays_within_task_memory_limit(
    session, small_sieve, twice_dir, tmp_path
):
    results = []

    def run_job():
        results.append(quality.rows_of_duplicate_keys(session, twice_dir))

    assert peak_task_memory(session, tmp_path / "log", run_job) < 2 * MAX_TASK_BYTES
    assert results[0].count() == 2 * ROWS


def test_snapshot_write_avoids_sorting_full_months_with_sort_based_writer(
    session, long_dir, tmp_path
):
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")

    def run_job():
        assert cleaning.trim_last_month(session, long_dir).count() == 334_000

    assert peak_task_memory(session, tmp_path / "log", run_job) < MAX_TASK_BYTES


def test_qualifying_transactions_builds_missing_snapshot_within_task_memory_limit(
    session, long_dir, tmp_path, out
):
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")

    def run_job():
        assert (
            cleaning.qualifying_transactions(session, long_dir, out).count() == 334_000
        )

    assert peak_task_memory(session, tmp_path / "log", run_job) < MAX_TASK_BYTES
