import pytest

import corpus_pipeline
from cardtide.llm.documents import read_table
from tests.compare import collect_by_key, rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_benchmark

BENCHMARK_ITEM = generate_text(900, 25, per_line=25)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder_of, ids_of
):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(12)}
    # Synthetic noise: a shared footer, a duplicate without the footer, spam and a leaked benchmark item.
    documents = [
        (doc_id, f"{text}\nFollow us for more") for doc_id, text in clean_texts.items()
    ]
    documents += [
        (20, clean_texts[3]),
        (21, "buy now " * 50),
        (22, None),
        (23, f"{generate_text(23, 300)} {BENCHMARK_ITEM}"),
    ]
    data_dir = folder_of(documents)
    write_benchmark(data_dir, [(1, BENCHMARK_ITEM)])
    assert collect_by_key(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == {
        n: ids_of(text) for n, text in clean_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", 4),
        ("line_dedup", 12),
        ("simhash_near_dedup", 8),
        ("benchmark_decontamination", 12),
        ("bpe_encode_decode", 12),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, folder_of, name, rows_left
):
    data_dir = folder_of(EDGE_CASE_ROWS)
    write_benchmark(data_dir, [(1, BENCHMARK_ITEM)])
    docs = read_table(spark, data_dir)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    output_rows = rows(result_df)
    assert len(output_rows) == rows_left
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes and set(output_rows) <= set(rows(docs))


def test_removing_lines_updates_n_chars(spark, docs_of):
    docs = docs_of([(doc_id, f"é{doc_id}\nfooter") for doc_id in range(10)])
    assert set(
        rows(corpus_pipeline.remove_common_lines(spark, docs, ""), "n_chars")
    ) == {(2,)}


def test_empty_input_returns_no_rows(spark, folder_of):
    data_dir = folder_of([])
    write_benchmark(data_dir, [])
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
