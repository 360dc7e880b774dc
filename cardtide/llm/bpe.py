"""Byte-pair encoding (BPE) and decoding, using a tree merge to distribute long texts across tasks.

A long text is recursively halved at arbitrary character positions into short leaves. The leaves are encoded in
parallel, then siblings are merged level by level. Splitting can change the tokens near a boundary, so each merge
re-encodes a window around the boundary, doubling the window until its tokens match those on both sides.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.batches import prepare_workers, split_batches, slice_by_size
from cardtide.llm.documents import select_texts
from cardtide.llm.tokenizer import TOKEN_IDS_TYPE, load_codec, read_definition
from cardtide.operators.relational import union_all
from cardtide.sources.workspace import stage

LEAF_BYTES = 32 << 10

_INITIAL_WINDOW_SIZE = 64
_MIN_MATCHING_TOKENS = 4
_IDS_PER_SLICE = 1 << 20
_LEAF_SCHEMA = "tree bigint, doc_id bigint, depth bigint, place bigint, text string"
_NODE_SCHEMA = "tree bigint, doc_id bigint, place bigint, text string, ids array<int>"

Batches = Iterable[pa.RecordBatch]


class EncodedText(NamedTuple):
    """A text and the token IDs produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:size] != right[:size])
    return int(mismatches[0]) if len(mismatches) else size


def _has_only_combining_marks(text: str) -> bool:
    """Return whether ``text`` contains only Unicode combining marks.

    Normalization can reorder combining marks over any distance, so a window must extend past a run of them.
    """
    return all(unicodedata.category(character).startswith("M") for character in text)


def concatenate(
    left: EncodedText, right: EncodedText, encode_one: Callable[[str], np.ndarray]
) -> EncodedText:
    """Concatenate two encoded texts, re-encoding only a window around the boundary.

    A BPE token sequence is valid if every adjacent pair is valid, so two valid sequences can be spliced where
    they have the same tokens at the same position. Each half of the window is also encoded separately. It shares
    one end with its source text and the other with the window, which aligns the two without character offsets.
    """
    window_size = _INITIAL_WINDOW_SIZE
    while True:
        suffix, prefix = left.text[-window_size:], right.text[:window_size]
        suffix_ids = encode_one(suffix)
        prefix_ids = encode_one(prefix)
        window_ids = encode_one(suffix + prefix)
        start_match_len = _common_prefix_length(window_ids, suffix_ids)
        end_match_len = _common_prefix_length(
            window_ids[start_match_len:][::-1], prefix_ids[::-1]
        )
        stale_left = len(suffix_ids) - start_match_len
        stale_right = len(prefix_ids) - end_match_len
        left_overlap = (
            _common_prefix_length(left.ids[::-1], suffix_ids[::-1]) - stale_left
        )
        right_overlap = _common_prefix_length(right.ids, prefix_ids) - stale_right
        if all(
            window_size >= len(side.text)
            or (
                overlap >= _MIN_MATCHING_TOKENS
                and not _has_only_combining_marks(context)
            )
            for side, context, overlap in (
                (left, suffix, left_overlap),
                (right, prefix, right_overlap),
            )
        ):
            boundary_ids = window_ids[start_match_len : len(window_ids) - end_match_len]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - stale_left],
                    boundary_ids,
                    right.ids[stale_right:],
                ]
            )
            return EncodedText(left.text + right.text, ids)
        window_size *= 2


def _split_into_leaves(leaf_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        leaves = []
        for tree_id, doc_id, text in zip(*batch.to_pydict().values()):
            depth = ((len(text.encode()) - 1) // leaf_bytes).bit_length()
            for leaf_index in range(1 << depth):
                leaf = text[
                    leaf_index * len(text)
                    >> depth : (leaf_index + 1) * len(text)
                    >> depth
                ]
                leaves.append((tree_id, doc_id, depth, leaf_index, leaf))
        *int_columns, leaf_texts = zip(*leaves)
        columns = [
            *(pa.array(column, pa.int64()) for column in int_columns),
            pa.array(leaf_texts),
        ]
        yield pa.record_batch(columns, ["tree", "doc_id", "depth", "place", "text"])


def _encode_texts(definition: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.append_column("ids", load_codec(definition).encode(batch["text"]))


def _merge_siblings(definition: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    def iter_nodes(
        node_texts: pa.Array, node_ids: pa.ListArray
    ) -> Iterator[EncodedText]:
        return (
            EncodedText(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(node_texts, node_ids)
        )

    for batch in split_batches(batches):
        pairs = zip(
            iter_nodes(batch["text"], batch["ids"]),
            iter_nodes(batch["next_text"], batch["next_ids"]),
        )
        encode_one = load_codec(definition).encode_one
        merged = [concatenate(left, right, encode_one) for left, right in pairs]
        parents = batch.select(["tree", "doc_id", "place"])
        parents = parents.append_column(
            "text", pa.array([node.text for node in merged], pa.string())
        )
        yield parents.append_column(
            "ids", pa.array([node.ids for node in merged], TOKEN_IDS_TYPE)
        )


def _pair_siblings(nodes: DataFrame) -> DataFrame:
    """Return one row per parent node, with the text and token IDs of its left and right children."""
    child_columns = [
        F.first(
            F.when(F.col("place") % 2 == side, F.col(name)), ignorenulls=True
        ).alias(prefix + name)
        for side, prefix in enumerate(["", "next_"])
        for name in ("text", "ids")
    ]
    return nodes.groupBy("tree", "doc_id", F.shiftright("place", 1).alias("place")).agg(
        *child_columns
    )


def _finalize_encoding(
    df: DataFrame, encode_step: Callable, definition: str, with_decoded: bool
) -> DataFrame:
    """Run the final encoding step, optionally decoding in the same worker while the token IDs are in memory."""

    def finalize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in encode_step(definition, batches):
            result = batch.select(["doc_id", "ids"])
            yield (
                result.append_column(
                    "decoded", load_codec(definition).decode(result["ids"])
                )
                if with_decoded
                else result
            )

    return df.mapInArrow(
        finalize_batches,
        "doc_id bigint, ids array<int>" + (", decoded string" if with_decoded else ""),
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``ids`` and, if ``with_decoded`` is set, ``decoded``.

    Null and empty texts produce no tokens. Texts larger than ``leaf_bytes`` use the tree merge; the rest are
    encoded without a shuffle. Rows with a null or duplicate ``doc_id`` are encoded independently. Other columns
    are ignored.
    """
    prepare_workers(docs.sparkSession)
    definition = read_definition(tokenizer_path)
    texts = select_texts(docs)
    is_long = F.octet_length("text") > leaf_bytes
    encoded_short = _finalize_encoding(
        texts.filter(~is_long), _encode_texts, definition, with_decoded
    )

    # Materialize the leaves before any shuffle so that a task retry cannot assign different tree IDs.
    long_texts = texts.filter(is_long).select(
        F.monotonically_increasing_id().alias("tree"), "doc_id", "text"
    )
    leaves = stage(
        long_texts.mapInArrow(partial(_split_into_leaves, leaf_bytes), _LEAF_SCHEMA)
    )

    def encode_leaves(depth: int) -> DataFrame:
        repartitioned = (
            leaves.filter(F.col("depth") == depth)
            .drop("depth")
            .repartition("tree", "place")
        )
        return repartitioned.mapInArrow(
            partial(_encode_texts, definition), _NODE_SCHEMA
        )

    # Add shallower trees in later iterations so that the same final merge produces every root.
    max_depth = leaves.agg(F.max("depth")).first()[0] or 1
    nodes = encode_leaves(max_depth)
    for depth in range(max_depth - 1, 0, -1):
        nodes = union_all(
            [
                _pair_siblings(nodes).mapInArrow(
                    partial(_merge_siblings, definition), _NODE_SCHEMA
                ),
                encode_leaves(depth),
            ]
        )
    return union_all(
        [
            encoded_short,
            _finalize_encoding(
                _pair_siblings(nodes), _merge_siblings, definition, with_decoded
            ),
        ]
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded``. IDs must be in the tokenizer's vocabulary.

    Special tokens are kept in the output. A null list decodes to an empty string, and null elements are skipped.
    """
    prepare_workers(encoded.sparkSession)
    definition = read_definition(tokenizer_path)

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["ids"]), _IDS_PER_SLICE
            ):
                decoded = load_codec(definition).decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    ids = F.array_compact(F.coalesce("ids", F.array())).alias("ids")
    return encoded.select(F.col("doc_id").cast("bigint"), ids).mapInArrow(
        decode_batches, "doc_id bigint, decoded string"
    )
