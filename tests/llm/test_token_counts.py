import pytest

from cardtide.llm import queries
from cardtide.llm.documents import read_table
from cardtide.llm.token_counts import count_tokens
from tests.compare import assert_same_rows, collect_by_key, rows


@pytest.mark.parametrize(
    "max_common", [1, 500, 10**9], ids=["all rare", "both", "all common"]
)
def test_counts_match_reference_tokenizer_for_any_max_common(
    spark, mixed_dir, mixed_rows, ids_of, max_common
):
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in mixed_rows
    ]
    assert_same_rows(
        count_tokens(read_table(spark, mixed_dir), max_common=max_common).collect(),
        expected,
    )


def test_over_limit_is_set_above_2048_tokens(spark, folder_of):
    counts_df = queries.token_counts(
        spark, folder_of([(1, "the " * 2048), (2, "the " * 2049), (3, None)])
    )
    assert collect_by_key(counts_df, "n_tokens", "over_limit") == {
        0: False,
        2048: False,
        2049: True,
    }


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.token_counts(spark, no_documents_dir)) == []
