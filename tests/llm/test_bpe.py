import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardtide.llm import bpe, queries, tokenizer
from cardtide.llm.tokenizer import Codec, read_definition
from tests.compare import assert_same_rows, collect_by_key, rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

# Synthetic fragments, and long repetitions of them, that are hard to tokenize across a split boundary.
FRAGMENTS = [
    "a",
    "ab",
    "the ",
    "É",
    "é",
    "̖",
    "가",
    "'",
    "'s",
    "'ll",
    "!",
    ".",
    "1",
    "µ",
    "ß",
]
FRAGMENTS += [" ", "\n", " ", "\x1c", "😀", "漢", "Σ", "<|endoftext|>", "<|", "ing"]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 37, 150])
)
EDGE_CASE_TEXTS = st.lists(REPEATED_FRAGMENTS | st.text(max_size=5), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    definition = read_definition(str(Path(os.environ["TOKENIZER_DIR"], request.param)))
    return Codec(definition), Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=4))
def test_array_encoding_and_decoding_match_reference_tokenizer(
    codec_and_library, texts
):
    codec, reference = codec_and_library
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@settings(deadline=None, max_examples=400, derandomize=True, database=None)
@given(EDGE_CASE_TEXTS, st.floats(0, 1))
def test_concatenated_chunks_match_full_text_encoding(
    codec_and_library, text, split_fraction
):
    encode_one = codec_and_library[0].encode_one
    split_index = int(split_fraction * len(text))
    left, right = (
        bpe.EncodedText(chunk, encode_one(chunk))
        for chunk in (text[:split_index], text[split_index:])
    )
    assert (
        bpe.concatenate(left, right, encode_one).ids.tolist()
        == encode_one(text).tolist()
    )


def test_concatenating_prose_reencodes_only_a_small_window(codec_and_library):
    encode_one = codec_and_library[0].encode_one
    text = generate_text(1, 4000)
    window_sizes = []
    left, right = (
        bpe.EncodedText(chunk, encode_one(chunk))
        for chunk in (text[:10_001], text[10_001:])
    )
    bpe.concatenate(
        left,
        right,
        lambda window: window_sizes.append(len(window)) or encode_one(window),
    )
    assert max(window_sizes) <= 256


def test_cache_eviction_does_not_change_results(monkeypatch, ids_of):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 4000)
    codec = Codec(read_definition())
    for seed in [1, 2, 1, 3, 3, 2]:
        assert codec.encode(pa.array([generate_text(seed, 80)])).to_pylist() == [
            ids_of(generate_text(seed, 80))
        ]


def test_rejects_non_literal_added_tokens():
    definition = json.loads(read_definition())
    definition["added_tokens"][0]["normalized"] = True
    with pytest.raises(ValueError, match="literally"):
        Codec(json.dumps(definition))


def test_query_digests_match_reference_tokenizer(
    spark, mixed_dir, mixed_rows, library, ids_of
):
    def build_expected_row(doc_id, ids):
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [build_expected_row(doc_id, ids_of(text)) for doc_id, text in mixed_rows]
    assert_same_rows(queries.bpe_round_trip(spark, mixed_dir).collect(), expected)


def test_merge_trees_of_varying_depth_match_full_text_encoding(docs_of, ids_of):
    documents = [(doc_id, text and text[:600]) for doc_id, text in EDGE_CASE_ROWS]
    actual = bpe.encode(docs_of(documents), leaf_bytes=50).collect()
    assert_same_rows(actual, [(doc_id, ids_of(text)) for doc_id, text in documents])


def test_byte_level_tokenizer_round_trip_is_lossless(docs_of):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded_df = bpe.decode(
        bpe.encode(docs_of(EDGE_CASE_ROWS), path, leaf_bytes=150_000), path
    )
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_null_ids_decode_to_empty_string(spark):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(0, NULL, 49407)) AS encoded(doc_id, ids)"
    )
    assert collect_by_key(bpe.decode(encoded_df), "doc_id", "decoded") == {
        1: "",
        2: "! <|endoftext|>",
    }


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.bpe_round_trip(spark, no_documents_dir)) == []
