import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardtide.llm import queries, queries_sql
from cardtide.llm.line_dedup import dedup_lines, dedup_new_batch
from cardtide.llm.line_runs import LineRuns
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.failures import stopping_at
from tests.llm.corpus import EDGE_CASE_ROWS


def key(line: str) -> bytes:
    return line.encode().strip().lower()


def test_query_matches_reference_sql(spark, sample_dir, many_slices):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir),
        queries_sql.LINES_WITHOUT_BOILERPLATE,
        sample_dir,
    )


def test_drops_lines_at_or_above_threshold_and_preserves_rows(docs_of):
    variants = ["Menu", " MENU\r", "\tmenu\x0b"]
    documents = [
        (20 + n, f"{line}\n\nonly {n}\n{line}\nÉté\n")
        for n, line in enumerate(variants)
    ]
    documents += [
        (30, "twice\ntwice\ntwice\nété"),
        (31, "twice\n menu"),
        (31, "twice\n menu"),
        (None, "menu"),
    ]
    documents += EDGE_CASE_ROWS
    doc_counts = Counter(
        line
        for _, text in set(documents)
        for line in set(map(key, (text or "").split("\n")))
    )

    def build_expected_row(doc_id, text):
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if not key(line) or doc_counts[key(line)] < 3
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            "kept",
            len(lines),
            len(lines) - len(retained_lines),
        )

    result_df = dedup_lines(docs_of(documents), min_documents=3, batches=2)
    actual = rows(
        result_df, "row.doc_id", "row.text", "row.kept", "n_lines", "n_dropped"
    )
    assert_same_rows(actual, [build_expected_row(*document) for document in documents])
    assert {
        (20, "\nonly 0\n", "kept", 6, 3),
        (None, "", "kept", 1, 1),
        (1, None, "kept", 1, 0),
    } < set(actual)


def test_incremental_counts_survive_compaction_failures_and_retries(
    spark, docs_of, out
):
    def open_line_runs() -> LineRuns:
        return LineRuns(spark, f"{out}/lines", min_documents=3, runs_per_level=2)

    def process_batch(batch_id: int) -> str:
        docs = docs_of([(batch_id, f"footer\nbody {batch_id}")])
        return dedup_new_batch(docs, open_line_runs(), str(batch_id)).first().row.text

    assert process_batch(0) == "footer\nbody 0"
    with stopping_at("lines", version=2):
        process_batch(1)
    assert [process_batch(batch_id) for batch_id in (1, 1, 2)] == [
        "footer\nbody 1",
        "footer\nbody 1",
        "body 2",
    ]
    assert list(map(len, open_line_runs().levels)) == [1, 1]

    probe_df = spark.sql(
        "SELECT unhex(md5(line)) AS line_hash, 1L AS documents FROM VALUES 'footer', 'body 0' AS t(line)"
    )
    totals_df = open_line_runs().new_totals(probe_df)
    assert [row.documents for row in totals_df.collect()] == [2]
    plan = (
        totals_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        plan.count("Exchange") == 1
        and len(re.findall("SortMergeJoin .*LeftAnti", plan)) == 2
    )

    assert process_batch(3) == "body 3"
    *lower_levels, (run,) = open_line_runs().levels
    files = [
        pq.read_table(file).to_pydict()
        for file in Path(out, "lines/runs", run).glob("*.parquet")
    ]
    assert lower_levels == [[], []] and all(
        file["line_hash"] == sorted(file["line_hash"]) for file in files
    )
    assert sorted(count for file in files for count in file["documents"]) == [
        1,
        1,
        1,
        1,
        3,
    ]
    assert spark.sql("SHOW TABLES LIKE 'line_run*'").isEmpty()
    with pytest.raises(ValueError, match="counts up to 3"):
        LineRuns(spark, f"{out}/lines", min_documents=4)


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.line_dedup(spark, no_documents_dir)) == []
