"""Data skew tests: no task may read an entire group of duplicates, whether their IDs are distinct or identical."""

import pytest

from cardtide.llm.decontamination import drop_contaminated
from cardtide.llm.documents import read_table
from cardtide.llm.line_dedup import dedup_lines
from cardtide.llm.pii import find_personal_data
from cardtide.llm.sharding import write_shards
from cardtide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from cardtide.llm.token_counts import count_tokens
from cardtide.llm.token_files import write_token_files
from cardtide.operators import relational
from tests.events import rows_per_task
from tests.llm.corpus import generate_text, write_benchmark, write_documents

NUM_COPIES = 3000
UNIQUE_DOCUMENTS = [(doc_id, generate_text(doc_id, 24)) for doc_id in range(1, 21)]
BENCHMARK_ITEM = generate_text(50, 5)
# The email address is synthetic. The trailing run of "=" is a single very long pre-token.
DUPLICATED_TEXT = f"{BENCHMARK_ITEM} ada@example.org {'=' * 60}"


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory) -> str:
    duplicates = [(100 + i, DUPLICATED_TEXT) for i in range(NUM_COPIES)] + [
        (99, DUPLICATED_TEXT)
    ] * NUM_COPIES
    data_dir = write_documents(
        tmp_path_factory.mktemp("flooded"), UNIQUE_DOCUMENTS + duplicates, files=12
    )
    write_benchmark(data_dir, [(1, BENCHMARK_ITEM)])
    return data_dir


@pytest.fixture
def spread(spark, flooded_dir, many_slices, configure, monkeypatch, tmp_path):
    """Return a function that runs an action on the skewed data, checks for shuffle skew and returns the result."""
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)

    def run_and_check_skew(action):
        docs, results = read_table(spark, flooded_dir), []
        assert (
            max(
                rows_per_task(
                    spark, tmp_path / "log", lambda: results.append(action(docs))
                )
            )
            < NUM_COPIES
        )
        return results[0]

    return run_and_check_skew


def test_pii_detection_avoids_skew(spread):
    results = spread(lambda docs: find_personal_data(docs).collect())
    assert (
        sum(span.kind == "email" for row in results for span in row.spans)
        == 2 * NUM_COPIES
    )


def test_write_shards_avoids_skew(spread, out):
    assert spread(lambda docs: write_shards(docs, out, 4)) == 2 * NUM_COPIES * (
        len(DUPLICATED_TEXT.encode()) + 8
    )


def test_count_tokens_avoids_skew(spread, ids_of):
    counts = spread(lambda docs: count_tokens(docs).collect())
    assert [row.n_tokens for row in counts if row.doc_id >= 99] == [
        len(ids_of(DUPLICATED_TEXT))
    ] * 2 * NUM_COPIES


def test_write_token_files_avoids_skew(spread, out):
    spread(lambda docs: write_token_files(docs, out, end_id=1))


def test_near_duplicate_grouping_avoids_skew(spread):
    groups = spread(lambda docs: find_near_duplicate_groups(docs).collect())
    assert sum(row.component_id == 99 for row in groups) == 2 * NUM_COPIES


def test_drop_near_duplicates_avoids_skew(spread):
    assert (
        len(spread(lambda docs: drop_near_duplicates(docs).collect()))
        == len(UNIQUE_DOCUMENTS) + 1
    )


def test_line_dedup_avoids_skew(spread):
    cleaned = spread(lambda docs: dedup_lines(docs).collect())
    assert (
        sorted(row.n_dropped for row in cleaned)
        == [0] * len(UNIQUE_DOCUMENTS) + [1] * 2 * NUM_COPIES
    )


def test_line_dedup_avoids_skew_when_duplicates_are_below_threshold(spread):
    cleaned = spread(
        lambda docs: dedup_lines(
            docs, min_documents=2 * NUM_COPIES, batches=1
        ).collect()
    )
    assert [row.n_dropped for row in cleaned] == [0] * (
        len(UNIQUE_DOCUMENTS) + 2 * NUM_COPIES
    )


def test_decontamination_avoids_skew(spark, spread, flooded_dir):
    clean_rows = spread(
        lambda docs: drop_contaminated(
            docs, read_table(spark, flooded_dir, "benchmark")
        ).collect()
    )
    assert sorted((row.doc_id, row.text) for row in clean_rows) == UNIQUE_DOCUMENTS
