import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from cardtide.llm import queries
from cardtide.llm.minimax import minimax_partition
from cardtide.llm.sharding import read_shards, write_shards
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import generate_text


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard, using dynamic programming over all contiguous partitions."""
    offsets = list(accumulate(sizes, initial=0))
    dp = offsets
    for _ in range(num_shards - 1):
        dp = [
            min(max(dp[cut], total - offsets[cut]) for cut in range(end + 1))
            for end, total in enumerate(offsets)
        ]
    return dp[-1]


@pytest.mark.parametrize(
    ("sizes", "parts", "cells"),
    [
        ([random.Random(1).randint(1, 9) ** 3 + i % 17 * i for i in range(300)], 5, 16),
        ([8] * 100 + [900] + [9] * 100, 6, 32),
        ([5] * 24, 8, 4096),
        ([3, 4], 5, 4096),
        ([3, 4], 1, 4096),
    ],
    ids=["uneven", "one huge group", "ties", "more parts than groups", "one part"],
)
def test_minimax_partition_minimizes_largest_partition(
    spark, many_slices, sizes, parts, cells
):
    groups_df = spark.range(1).select(
        F.posexplode(F.lit(sizes).cast("array<bigint>")).alias("key", "size")
    )
    capacity, boundaries = minimax_partition(groups_df, parts, cells)
    partition_sizes = [
        sum(sizes[start:end]) for start, end in pairwise([0, *boundaries, len(sizes)])
    ]
    assert capacity == max(partition_sizes) == min_shard_capacity(sizes, parts)
    assert len(partition_sizes) == min(parts, len(sizes)) and all(partition_sizes)


def test_slots_are_contiguous_and_duplicate_texts_share_a_shard(
    spark, mixed_dir, mixed_rows, many_slices
):
    actual = queries.balanced_shards(spark, mixed_dir).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in mixed_rows]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in actual], expected)

    slots_by_shard = defaultdict(list)
    shards_by_crc = defaultdict(set)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_crc[row.text_crc32].add(row.shard)
    assert slots_by_shard.keys() <= set(range(24)) and all(
        len(shards) == 1 for shards in shards_by_crc.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_is_balanced_across_all_shards(spark, large_sample_dir):
    sizes = dict(
        rows(
            queries.balanced_shards(spark, large_sample_dir)
            .groupBy("shard")
            .sum("size")
        )
    )
    assert list(sizes) == list(range(24)) and max(sizes.values()) < 1.1 * min(
        sizes.values()
    )


def test_hot_key_stays_in_one_shard_split_across_files(
    spark, docs_of, out, many_slices
):
    documents = [(i, generate_text(i if i % 2 else 0, 10)) for i in range(2000)]
    capacity = write_shards(docs_of(documents), out, 4)
    manifest_df = spark.read.parquet(f"{out}/manifest")
    assert capacity == 1000 * (len(generate_text(0, 10).encode()) + 8) and max(
        rows(manifest_df, "documents")
    ) < (500,)


def test_custom_group_by_preserves_group_order_and_columns(spark, docs_of, out):
    docs = docs_of([(i, "x") for i in range(8)])
    write_shards(
        docs, out, 2, group_by=F.nullif(F.floor(F.col("doc_id") / 2), F.lit(3))
    )
    shards_df = read_shards(spark, out)
    assert [doc_id for _, _, doc_id in rows(shards_df, "shard", "slot", "doc_id")] == [
        6,
        7,
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert set(shards_df.columns) == set(docs.columns) and set(
        rows(shards_df, "key", "size")
    ) == {("key", 9)}


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.balanced_shards(spark, no_documents_dir)) == []
