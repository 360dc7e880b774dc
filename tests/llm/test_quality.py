import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from cardtide.llm import queries
from cardtide.llm.documents import read_table
from cardtide.llm.quality import DEFAULT_RULES, assess_texts, drop_low_quality
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

BASE_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str) -> dict:
    """Compute the expected quality metrics in pure Python, directly from their definitions."""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    first_index = {line: i for i, line in reversed(list(enumerate(lines)))}
    dup_lines = [line for i, line in enumerate(lines) if first_index[line] < i]
    word_chars = sum(map(len, words))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
    }
    metrics |= {
        "n_dup_lines": len(dup_lines),
        "line_coverage": len("".join(dup_lines)) / max(len("".join(lines)), 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        if n < 5:
            top_chars = max(
                [
                    count * len("".join(ngram))
                    for ngram, count in counts.items()
                    if count > 1
                ],
                default=0,
            )
            metrics[f"top_share_{n}"] = min(top_chars / max(word_chars, 1), 1)
        else:
            metrics[f"coverage_{n}"] = sum(len(words[i]) for i in covered) / max(
                word_chars, 1
            )
        if n == 8:
            metrics["n_repeat_words"] = len(covered)
    return metrics | {
        "base_failed": len(words) < 20
        or 100 * metrics["n_repeat_words"] > 30 * len(words)
    }


def compute_metrics(*texts: str) -> list[dict]:
    return assess_texts(pa.array(texts, pa.string()), DEFAULT_RULES).to_pylist()


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a b c d ", "é\n", "#", "\r\n", " ", " "])).map(
            "".join
        )
    )
)
def test_metrics_match_reference_and_ngrams_do_not_span_texts(texts):
    for text, metrics in zip(texts, compute_metrics(*texts), strict=True):
        del metrics["kept"]
        assert metrics == approx(reference_metrics(text))


def test_quality_rules_match_reference_on_sample_and_edge_cases(
    spark, mixed_dir, mixed_rows
):
    expected = [
        (doc_id, *map(reference_metrics(text or "").get, BASE_METRICS))
        for doc_id, text in mixed_rows
    ]
    assert_same_rows(
        queries.quality_rules(spark, mixed_dir)
        .select("doc_id", *BASE_METRICS)
        .collect(),
        expected,
    )


def test_base_rule_threshold_boundaries():
    def make_repetitive_text(phrase_length: int, n_unique: int) -> str:
        return " ".join(
            [f"r{n}" for n in range(phrase_length)] * 2
            + [f"word{n}" for n in range(n_unique)]
        )

    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        make_repetitive_text(9, 42),
        make_repetitive_text(9, 41),
    ]
    assert [metrics["base_failed"] for metrics in compute_metrics(*texts)] == [
        True,
        False,
        False,
        True,
    ]


def test_rejects_short_repeats_and_symbols_that_pass_base_rules():
    words = generate_text(2, 60).split()
    # Synthetic spam: a repeated phrase, a repeated line, and symbols after every word.
    texts = [
        spam.join(words)
        for spam in (
            " buy cheap pills online now ",
            "\nSubscribe-to-our-newsletter\n",
            "## ",
        )
    ]
    assert [
        (metrics["base_failed"], metrics["kept"]) for metrics in compute_metrics(*texts)
    ] == [(False, False)] * 3


def test_kept_flag_agrees_with_quality_labels(spark, sample_dir):
    labeled_df = queries.quality_rules(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    counts = Counter(rows(labeled_df.filter("n_words >= 20"), "quality", "kept"))
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.02 * counts[0, False]
    )


def test_drop_low_quality_keeps_full_rows_without_shuffle(docs_of):
    docs = docs_of(EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs)
    assert rows(filtered_df) == rows(docs.filter(f"doc_id IN (4, {2**40})"))
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.quality_rules(spark, no_documents_dir)) == []
