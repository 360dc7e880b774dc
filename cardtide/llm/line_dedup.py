"""Line-level deduplication to remove boilerplate shared by many documents.

Text is split on line feeds; null or empty text is treated as one empty line. Lines are compared by a 128-bit
hash after trimming ASCII whitespace and lowercasing A to Z. Blank lines are always kept. Rows with the same id
and text count as one document, and a line is counted once per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.documents import (
    ASCII_WHITESPACE,
    ascii_lower,
    bind,
    document_key,
    text_or_empty,
    join_findings,
)
from cardtide.llm.line_runs import MIN_DOCUMENTS, LineRuns
from cardtide.operators.relational import salted_lookup
from cardtide.sources.workspace import resolve_output_dir, stage

NUM_BATCHES = 4


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's row id (``serial``), ``document``, 0-based ``line_no`` and ``line_hash`` (null if blank)."""
    row_id = F.monotonically_increasing_id().alias("serial")
    keyed_df = docs.select(
        row_id, document_key(docs).alias("document"), text_or_empty(docs).alias("text")
    )
    lines_df = keyed_df.select(
        "serial",
        "document",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE)))
    line_hash = F.when(F.col("line") != "", F.unhex(F.md5(ascii_lower(F.col("line")))))
    return stage(
        trimmed_df.select("serial", "document", "line_no", line_hash.alias("line_hash"))
    )


def _count_documents_per_line(lines_df: DataFrame) -> DataFrame:
    non_blank_df = lines_df.filter(F.col("line_hash").isNotNull())
    return non_blank_df.groupBy("line_hash").agg(
        F.count_distinct("document").alias("documents")
    )


def _select_lines(text: Column, line_numbers: Column) -> Column:
    return bind(
        F.split(text, "\n"),
        lambda lines: F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n"),
    )


def _remove_common_lines(
    docs: DataFrame, lines_df: DataFrame, runs: LineRuns
) -> DataFrame:
    """Remove common lines by joining only the retained line numbers back to the documents.

    Each text is shuffled once and is never split across tasks.
    """
    filtered_df = salted_lookup(
        lines_df,
        runs.common().hint("merge"),
        ["line_hash"],
        spread_by="serial",
        how="left_anti",
    )
    line_numbers_df = filtered_df.groupBy("document").agg(
        F.sort_array(F.collect_set("line_no")).alias("kept")
    )
    first_lines_df = lines_df.filter(F.col("line_no") == 0)
    joined_df = join_findings(docs, line_numbers_df, census=first_lines_df).withColumn(
        "kept", F.coalesce("kept", F.array())
    )

    text = F.coalesce("row.text", F.lit(""))
    counted_df = joined_df.withColumn(
        "n_lines", F.size(F.split(text, "\n")).cast("bigint")
    )
    n_dropped = F.col("n_lines") - F.size("kept")
    cleaned_text = F.when(n_dropped > 0, _select_lines(text, F.col("kept"))).otherwise(
        F.col("row.text")
    )
    row = F.col("row").withField("text", cleaned_text)
    return counted_df.select(row.alias("row"), "n_lines", n_dropped.alias("n_dropped"))


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = NUM_BATCHES
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least ``min_documents`` documents.

    For each input row, returns ``n_lines``, ``n_dropped`` and a ``row`` struct containing all input columns,
    regardless of name, with the cleaned text. If no lines are dropped, the text is unchanged, even if null; if
    all are dropped, it becomes empty. The corpus is counted in ``batches``, which bounds the shuffle size of
    each aggregation and does not affect the result.
    """
    spark = docs.sparkSession
    lines_df = _hash_lines(docs)
    runs = LineRuns(spark, resolve_output_dir(spark), min_documents)
    for batch_id in range(batches):
        runs.add(
            str(batch_id),
            _count_documents_per_line(
                lines_df.filter(
                    F.pmod(F.xxhash64("document"), F.lit(batches)) == batch_id
                )
            ),
        )
    return _remove_common_lines(docs, lines_df, runs)


def dedup_new_batch(docs: DataFrame, runs: LineRuns, batch_id: str) -> DataFrame:
    """Deduplicate a new batch as in ``dedup_lines``, including the counts from all earlier batches in ``runs``.

    Earlier batches are not rewritten. Retrying with the same ``batch_id`` does not double-count.
    """
    lines_df = _hash_lines(docs)
    runs.add(batch_id, _count_documents_per_line(lines_df))
    return _remove_common_lines(docs, lines_df, runs)
