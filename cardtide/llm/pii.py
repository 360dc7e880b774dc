"""PII detection using weak supervision.

Strict base rules detect email addresses, IPv4 addresses, card numbers and international phone numbers. Loose
patterns generate additional candidate spans. Regex, gazetteer and context labelers vote on every span, their
reliabilities are estimated from their agreement across the corpus, and a classifier trained on the resulting
labels accepts or rejects the loose candidates. Document text is read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.llm import pii_labelers as labelers
from cardtide.llm.documents import bind, select_texts
from cardtide.llm.weak_labels import fit_weak_classifier
from cardtide.sources.workspace import stage

MIN_PROBABILITY = 0.6

_CONTEXT_CHARS = 40
_LOOSE = "loose"


def _matches(text: Column, pattern_name: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with context and end offsets relative to the previous match's end.

    Spark does not expose match positions, so they are derived from the gaps left by splitting on the same pattern.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(pattern_name).alias("search"),
                index.alias("number"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                value.alias("value"),
                F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = bind(
            F.split(text, pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _scan_patterns(docs: DataFrame) -> DataFrame:
    """Return a unique ``row`` id, ``doc_id`` and the ``matches`` of all patterns for each input row."""
    text = F.col("text")
    # The email pattern is tried at every word, so skip it for the many texts that contain no "@".
    prefiltered_texts = {"email": F.when(text.contains("@"), text).otherwise("")}
    patterns = labelers.BASE_PATTERNS | {_LOOSE: labelers.ANY_LOOSE_PATTERN}
    matches = F.concat(
        *(
            _matches(prefiltered_texts.get(name, text), name, pattern)
            for name, pattern in patterns.items()
        )
    )
    return select_texts(docs).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")
    )


def _select_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return the valid base matches and any loose matches that do not overlap them."""
    end = F.sum("advance").over(Window.partitionBy("row", "search").orderBy("number"))
    matches_df = (
        scanned_df.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", end)
    )

    is_base = F.col("search") != _LOOSE
    kind = F.when(is_base, F.col("search")).otherwise(labelers.classify_loose_match())
    spans_df = matches_df.withColumns(
        {"start": F.col("end") - F.length("value"), "base": is_base, "kind": kind}
    )
    spans_df = spans_df.filter(
        F.when(is_base, labelers.is_valid()).otherwise(F.col("kind").isNotNull())
    )

    doc_window = Window.partitionBy("row")
    prev_base_end = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_base_end > F.col("start")) | (next_base_start < F.col("end")),
        F.lit(False),
    )
    return spans_df.withColumn("overlaps", overlaps).filter(
        is_base | ~F.col("overlaps")
    )


def find_personal_data(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return each input row's ``doc_id`` and the PII ``spans`` in its full text, ordered by start and then kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``base`` flag for base rule
    matches, and the classifier's ``probability``. Base spans are always kept and may overlap each other. Other
    spans need a positive labeler vote and a score of at least ``min_probability``. Null and empty texts have no
    spans. Rows with null or duplicate ids are scanned independently; other columns are ignored.
    """
    scanned_df = stage(_scan_patterns(docs))
    votes = labelers.labeler_votes()
    features = labelers.features()
    candidates_df = _select_candidates(scanned_df).withColumns(votes | features)
    labeled_df = stage(
        candidates_df.select("row", "kind", "start", "end", "base", *votes, *features)
    )
    scored_df = labeled_df.withColumn(
        "probability",
        fit_weak_classifier(labeled_df, list(votes), list(features)).probability(),
    )
    accepted_df = scored_df.filter(
        F.col("base")
        | ((F.greatest(*votes) > 0) & (F.col("probability") >= min_probability))
    )

    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    sortable_span = F.struct(
        "start", F.array_position(F.lit(labelers.KINDS), F.col("kind")), span
    )
    spans_df = accepted_df.groupBy("row").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )
    return scanned_df.join(spans_df, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
