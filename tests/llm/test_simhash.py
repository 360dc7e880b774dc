import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardtide.llm import queries
from cardtide.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import generate_text


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def pairs_within_hamming_distance(fingerprints, max_bits: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


def test_groups_match_brute_force_pairwise_comparison(
    spark, mixed_rows, folder_of, many_slices
):
    near_duplicates = [
        (500 + i, f"{generate_text(7, 400)} {generate_text(i, 4)}") for i in range(30)
    ]
    documents = mixed_rows + near_duplicates
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 5

    def min_doc_id(fp: int) -> int | None:
        return min(
            {doc_id for doc_id, doc_fp in doc_fingerprints if doc_fp in components[fp]}
            - {None},
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    assert_same_rows(
        queries.simhash_groups(spark, folder_of(documents)).collect(), expected
    )


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_edges_yield_same_components_as_pairwise_hamming_distance(spark, max_bits):
    rng, hashes = random.Random(max_bits), [0, -1]
    for _ in range(150):
        flip_mask = sum(
            1 << bit for bit in rng.sample([*range(12), 63], rng.randint(1, 5))
        )
        hashes.append(((rng.choice(hashes) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    edges = rows(
        find_near_duplicate_edges(
            spark.createDataFrame(zip(hashes), "fingerprint bigint"), max_bits
        )
    )
    assert reference_components(hashes, edges) == reference_components(
        hashes, pairs_within_hamming_distance(set(hashes), max_bits)
    )
    assert len(edges) == len(set(edges))


def test_drop_near_duplicates_keeps_one_full_row_per_group(docs_of):
    dup_text = generate_text(1, 300)
    unique_text = generate_text(2, 50)
    documents = [
        (5, dup_text),
        (3, dup_text),
        (3, dup_text),
        (None, dup_text),
        (6, dup_text.replace(" ", "\t")),
        (3, unique_text),
    ]
    documents += [(None, generate_text(3, 50)), (8, None), (9, ""), (10, " ")]
    docs = docs_of(documents)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        rows(deduped_df, "doc_id", "text"),
        [(3, dup_text), (3, unique_text), (None, generate_text(3, 50)), (8, None)],
    )


def test_texts_are_shuffled_once(docs_of, many_slices):
    deduped_df = drop_near_duplicates(docs_of([(1, "a b c")]))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("FileScan parquet [doc_id")].count("Exchange") == 1


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.simhash_groups(spark, no_documents_dir)) == []
