"""Quality filters that reject short, repetitive and symbol-heavy documents.

Repetition is measured as coverage: the fraction of a text's characters that fall within duplicate word n-grams
or lines. The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
Words are split on ASCII whitespace, characters are code points, and matching is case-sensitive.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cardtide.llm.batches import (
    get_parent_indices,
    prepare_workers,
    split_words,
    slice_by_size,
    sum_by_row,
)
from cardtide.llm.documents import text_or_empty

_SYMBOL = "[#*$%&|<>]"
_SLICE_BYTES = 1 << 20
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must satisfy to be kept. All thresholds are inclusive."""

    # Base rules: minimum word count and maximum percentage of words inside repeated word windows.
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    # Keyed by n: maximum fraction of word characters in any single repeated n-gram.
    max_top_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.30, 3: 0.30, 4: 0.30}
    )
    # Keyed by n: maximum fraction of word characters covered by repeated n-grams, including first occurrences.
    max_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}
    )
    max_line_coverage: float = 0.30
    max_symbols_per_word: float = 0.25


DEFAULT_RULES = QualityRules()


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a collision-free mix that removes linear relationships between keys."""
    hashes = keys.astype(np.uint64) + _HASH_BASE
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31


def _find_repeated_ngrams(
    word_hashes: np.ndarray, doc_ends: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n up to ``max_n`` with the start positions and occurrence counts of its repeated n-grams.

    ``word_hashes`` must differ across documents, and ``doc_ends`` holds the end offset of each word's document.
    An n-gram can only repeat if its prefix does, so each pass extends the rolling hash for fewer candidates.
    """
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= doc_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, counts[ngram_ids[is_repeated]]


def _compute_word_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray]:
    words, num_rows = split_words(texts), len(texts)
    dict_encoded = words.flatten().dictionary_encode()
    row_indices = get_parent_indices(words)
    codes = dict_encoded.indices.to_numpy()
    offsets = words.offsets.to_numpy().astype(np.int64)
    char_offsets = np.append(
        0,
        np.cumsum(
            pc.utf8_length(dict_encoded.dictionary).to_numpy()[codes], dtype=np.int64
        ),
    )
    word_chars = np.diff(char_offsets[offsets])
    metrics = {"n_words": np.diff(offsets), "word_chars": word_chars}

    max_n = max([rules.window_words, *rules.max_top_share, *rules.max_coverage])
    for n, starts, counts in _find_repeated_ngrams(
        _splitmix64(row_indices << 32 | codes), offsets[1:][row_indices], max_n
    ):
        # Truncate each n-gram at the start of the next so overlapping words are counted once.
        stops = np.minimum(starts + n, np.append(starts, len(codes))[1:])
        if n == rules.window_words:
            metrics["n_repeat_words"] = sum_by_row(
                row_indices[starts], stops - starts, num_rows
            )
        if n in rules.max_coverage:
            covered_chars = sum_by_row(
                row_indices[starts],
                char_offsets[stops] - char_offsets[starts],
                num_rows,
            )
            metrics[f"coverage_{n}"] = covered_chars / word_chars.clip(1)
        if n in rules.max_top_share:
            top_ngram_chars = np.zeros(num_rows, np.int64)
            np.maximum.at(
                top_ngram_chars,
                row_indices[starts],
                counts * (char_offsets[starts + n] - char_offsets[starts]),
            )
            metrics[f"top_share_{n}"] = (top_ngram_chars / word_chars.clip(1)).clip(
                max=1
            )
    return metrics


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    num_rows = len(texts)
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    nonblank_lines = lines.flatten().filter(is_nonblank)
    row_indices = get_parent_indices(lines)[is_nonblank]
    _, first_indices = np.unique(
        row_indices << 32 | nonblank_lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = np.ones(len(nonblank_lines), bool)
    lengths = pc.utf8_length(nonblank_lines).to_numpy()
    is_duplicate[first_indices] = False
    return {
        "n_dup_lines": sum_by_row(row_indices, is_duplicate, num_rows),
        "line_coverage": sum_by_row(row_indices, lengths * is_duplicate, num_rows)
        / sum_by_row(row_indices, lengths, num_rows).clip(1),
    }


def assess_texts(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    """Compute the quality metrics and pass/fail flags for each text."""
    n_symbols = pc.count_substring_regex(texts, _SYMBOL).to_numpy().astype(np.int64)
    metrics = {
        **_compute_word_metrics(texts, rules),
        **_compute_line_metrics(texts),
        "n_symbols": n_symbols,
    }
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    failures = [
        base_failed,
        metrics["line_coverage"] > rules.max_line_coverage,
        n_symbols > rules.max_symbols_per_word * n_words,
        *(
            metrics[f"top_share_{n}"] > threshold
            for n, threshold in rules.max_top_share.items()
        ),
        *(
            metrics[f"coverage_{n}"] > threshold
            for n, threshold in rules.max_coverage.items()
        ),
    ]
    return pa.record_batch(
        {**metrics, "base_failed": base_failed, "kept": ~np.any(failures, axis=0)}
    ).to_struct_array()


def _assessment_column(docs: DataFrame, rules: QualityRules) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(assess_texts(pa.array([""]), rules).type))
    def assess(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts), _SLICE_BYTES)
        return pa.concat_arrays(
            [assess_texts(texts[row_slice], rules) for row_slice in slices]
        )

    return assess(text_or_empty(docs))


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics, ``base_failed`` and ``kept`` for each row, without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_repeat_words`` (words in repeated windows) and
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line). The fractions are ``top_share_<n>``,
    ``coverage_<n>`` and ``line_coverage`` (characters in duplicate lines). Null or empty text scores zero and
    fails the minimum word count. Null and duplicate ids do not affect the result; other columns are ignored.
    """
    return docs.select("doc_id", _assessment_column(docs, rules).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns."""
    return docs.where(_assessment_column(docs, rules)["kept"])
