import pytest
import regex

from cardtide.llm import decontamination, queries
from cardtide.llm.documents import read_table
from cardtide.operators import relational
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_rows, write_benchmark


def shingles(text: str | None) -> set:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_containment(documents, items) -> list[tuple]:
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in set(documents)]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]


def test_query_matches_brute_force_containment(spark, sample_dir):
    expected = brute_force_containment(
        read_rows(sample_dir), read_rows(sample_dir, "benchmark")
    )
    assert len(expected) > 10
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_injected_items_at_or_above_threshold(
    spark, folder_of, many_slices, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "_MAX_BROADCAST_BYTES", 0)
    item = generate_text(50, 14, per_line=14)
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (None, generate_text(51, 30)),
        (3, None),
        (4, "?!"),
        (5, "Two words"),
    ]
    documents = [
        (20, f"{generate_text(60, 20_000)} {item} {generate_text(61, 500)}"),
        (21, "!!\n".join(words).upper()),
        (22, " ".join(words[:12])),
        (22, " ".join(words[:12])),
        (23, " ".join(words[:11])),
        (24, " ".join(reversed(words))),
        (25, "two words"),
        (26, "more than two words are here"),
        (None, f"{generate_text(51, 30)} {item}"),
        *EDGE_CASE_ROWS,
    ]
    data_dir = folder_of(documents)
    write_benchmark(data_dir, items)
    expected = [
        (20, 1, 1.0),
        (21, 1, 1.0),
        (22, 1, 0.8),
        (25, 5, 1.0),
        (None, 1, 1.0),
        (None, None, 1.0),
    ]
    assert_same_rows(queries.benchmark_leaks(spark, data_dir).collect(), expected)

    docs = read_table(spark, data_dir)
    clean_df = decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        rows(clean_df, "doc_id", "text"),
        [documents[4], documents[5], documents[7], *EDGE_CASE_ROWS],
    )


def test_short_signatures_for_long_items_have_no_false_negatives(spark, folder_of):
    items = [
        (item_id, generate_text(item_id, 150 + 40 * item_id)) for item_id in range(5)
    ]
    documents = [
        (
            doc_id,
            generate_text(100 + doc_id, 30 * doc_id)
            + " "
            + text[: len(text) * (72 + doc_id % 25) // 100],
        )
        for doc_id, (_, text) in enumerate(items * 20)
    ]
    data_dir = folder_of(documents)
    expected = brute_force_containment(documents, items)
    write_benchmark(data_dir, items)
    assert 40 < len(expected) < 80
    assert_same_rows(queries.benchmark_leaks(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_empty_table_returns_no_pairs(spark, folder_of, documents, items):
    data_dir = folder_of(documents)
    write_benchmark(data_dir, items)
    assert rows(queries.benchmark_leaks(spark, data_dir)) == []
