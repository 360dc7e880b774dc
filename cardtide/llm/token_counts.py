"""Count tokens without materialising each document's token ids.

Tokens never span pre-token boundaries, so a document's token count is the sum of frequency times subword piece
count over its distinct pre-tokens. Piece counts are computed once per distinct pre-token in the corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.batches import (
    parent_indices_to_offsets,
    get_parent_indices,
    prepare_workers,
    split_batches,
    sum_by_row,
)
from cardtide.llm.documents import select_texts
from cardtide.llm.tokenizer import load_codec, read_definition
from cardtide.operators.relational import salted_lookup
from cardtide.sources.workspace import stage

MAX_COMMON = 4_000_000

_MAX_COMMON_BYTES = 24
# This byte never occurs in UTF-8, so padding with it cannot make distinct pre-tokens collide.
_PADDING = b"\xff"


def _to_fixed_width(pretokens: pa.Array) -> np.ndarray:
    padded = pc.ascii_rpad(pretokens, _MAX_COMMON_BYTES, _PADDING)
    return np.frombuffer(padded.buffers()[2], f"S{_MAX_COMMON_BYTES}", len(padded))


class _CommonPieceLookup:
    """Piece count lookup for short, common pre-tokens. Keys are sorted once so batches avoid a full table scan."""

    def __init__(self, common: pa.Table) -> None:
        keys = _to_fixed_width(common["pretoken"].combine_chunks())
        sort_indices = np.argsort(keys)
        # Append a sentinel greater than every key so that search results are always in bounds.
        self._keys = np.append(keys[sort_indices], _PADDING * _MAX_COMMON_BYTES)
        self._pieces = np.append(common["pieces"].to_numpy()[sort_indices], 0).astype(
            np.int8
        )

    def of(self, pretokens: pa.Array) -> np.ndarray:
        """Return the piece count for each pre-token, or -1 if it is not in the lookup table."""
        is_short = pc.binary_length(pretokens).to_numpy() <= _MAX_COMMON_BYTES
        keys = _to_fixed_width(pretokens.filter(is_short))
        indices = np.searchsorted(self._keys, keys)
        piece_counts = np.full(len(pretokens), -1)
        piece_counts[is_short] = np.where(
            self._keys[indices] == keys, self._pieces[indices], -1
        )
        return piece_counts


def _count_pretokens(
    definition: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = pc.value_counts(
            load_codec(definition).pretokens(batch["text"]).flatten()
        )
        yield pa.record_batch(counts.flatten(), ["pretoken", "uses"])


def _count_pieces(
    definition: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "pieces",
            pc.list_value_length(load_codec(definition).pieces(batch["pretoken"])),
        )


def _join_common(
    definition: str, common: _CommonPieceLookup, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from ``common`` pre-tokens and the frequencies of its other pre-tokens."""
    for batch in split_batches(batches):
        pretokens = load_codec(definition).pretokens(batch["text"])
        dict_encoded = pretokens.flatten().dictionary_encode()
        packed_keys, counts = np.unique(
            get_parent_indices(pretokens) << 32 | dict_encoded.indices.to_numpy(),
            return_counts=True,
        )
        row_indices = packed_keys >> 32
        codes = packed_keys & 0xFFFFFFFF
        piece_counts = common.of(dict_encoded.dictionary)[codes]
        is_rare = piece_counts < 0
        rare_counts = pa.StructArray.from_arrays(
            [dict_encoded.dictionary.take(codes[is_rare]), counts[is_rare]],
            ["pretoken", "uses"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "common_tokens": sum_by_row(
                    row_indices, counts * piece_counts.clip(0), len(batch)
                ),
                "rare": pa.ListArray.from_arrays(
                    parent_indices_to_offsets(row_indices[is_rare], len(batch)),
                    rare_counts,
                ),
            }
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, max_common: int = MAX_COMMON
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row.

    Short pre-tokens that account for at least 1 / ``max_common`` of all occurrences are broadcast and joined
    map-side; there can be at most ``max_common`` of them. The remaining short pre-tokens use a shuffle join,
    which therefore has no hot keys. Long pre-tokens, such as a line of dashes, may be frequent and use a salted
    join. The result does not depend on ``max_common``.

    Null and empty texts have zero bytes and tokens. Rows with null or duplicate ids are counted separately;
    other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    definition = read_definition(tokenizer_path)
    texts_df = select_texts(docs)
    batch_counts_df = texts_df.mapInArrow(
        partial(_count_pretokens, definition), "pretoken string, uses bigint"
    )
    totals_df = batch_counts_df.groupBy("pretoken").agg(F.sum("uses").alias("uses"))
    vocab_df = stage(
        totals_df.mapInArrow(
            partial(_count_pieces, definition),
            "pretoken string, uses bigint, pieces int",
        )
    )

    total_occurrences = vocab_df.agg(F.sum("uses")).first()[0] or 0
    is_frequent = F.col("uses") >= total_occurrences / max_common
    is_short = F.octet_length("pretoken") <= _MAX_COMMON_BYTES
    common_lookup = _CommonPieceLookup(
        vocab_df.filter(is_short & is_frequent).drop("uses").toArrow()
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_join_common, definition, common_lookup),
        "doc_id bigint, n_bytes bigint, common_tokens bigint, rare array<struct<pretoken: string, uses: bigint>>",
    )
    partial_counts_df = stage(
        partial_counts_df.withColumn("row", F.monotonically_increasing_id())
    )

    rare_df = partial_counts_df.select("row", F.inline("rare"))
    short_df = rare_df.filter(is_short).join(
        vocab_df.filter(is_short & ~is_frequent).drop("uses"), "pretoken"
    )
    long_df = salted_lookup(
        rare_df.filter(~is_short),
        vocab_df.filter(~is_short).drop("uses"),
        ["pretoken"],
        spread_by="row",
    )
    rare_token_sum = F.sum(F.col("uses") * F.col("pieces")).alias("rare_tokens")
    rare_counts_df = short_df.unionByName(long_df).groupBy("row").agg(rare_token_sum)
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return partial_counts_df.join(rare_counts_df, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
