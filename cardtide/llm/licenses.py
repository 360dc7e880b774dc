"""License detection using the Dice coefficient of word bigrams.

A license may be a whole document or a small part of one, so the full text and each paragraph, line and
sentence are compared with the templates, ignoring case, punctuation and layout. Similar sets must have similar
sizes, so a size filter prunes most templates before any intersection is computed. No shuffle is required.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.documents import bind, plain_words, shingles, text_or_empty
from cardtide.llm.license_templates import CATEGORIES, TEMPLATES, Template

MIN_DICE = 0.85

# Delimiters for paragraphs (a line without letters or digits), lines, and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s|\n")
_PREPARED_TEMPLATES_TYPE = "array<struct<license: string, category: string, bigrams: array<string>, least: int, most: int>>"


def _prepare_template(template: Template, min_dice: float) -> dict:
    """Compute a template's bigrams and the bounds (``least``, ``most``) on a matching passage's bigram count."""
    words = re.findall(r"[^\W_]+", template.text.lower())
    if len(words) < 2 or template.category not in CATEGORIES:
        raise ValueError(
            f"a template of {template.license} needs two words and one of the categories {CATEGORIES}"
        )
    bigrams = sorted({" ".join(pair) for pair in pairwise(words)})
    ratio = Fraction(str(min_dice)) / (2 - Fraction(str(min_dice)))
    bounds = {
        "least": math.ceil(len(bigrams) * ratio),
        "most": math.floor(len(bigrams) / ratio),
    }
    return {
        "license": template.license,
        "category": template.category,
        "bigrams": bigrams,
        **bounds,
    }


def _get_prefilter_words(template: dict) -> list[str]:
    """Return prefilter words, at least one of which must appear in any matching passage.

    The words cover more bigrams than a match can omit. Long words are chosen because they are rare in other prose.
    """
    longer_words = sorted(
        (max(bigram.split(), key=len) for bigram in template["bigrams"]),
        key=len,
        reverse=True,
    )
    return longer_words[: len(longer_words) - template["least"] + 1]


def _best_match(bigrams: Column, templates: Column) -> Column:
    """Return a passage's best match among the templates that pass the size filter, or null if none pass."""

    def score_template(template: Column) -> Column:
        intersection_size = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2 * intersection_size / (F.size(bigrams) + F.size(template["bigrams"]))
        return F.struct(
            (-dice).alias("rank"),
            *(template[name].alias(name) for name in ("license", "category")),
        )

    candidates = F.filter(
        templates,
        lambda template: F.size(bigrams).between(template["least"], template["most"]),
    )
    return F.array_min(F.transform(candidates, score_template))


def _best_match_per_license(ranked: Column) -> Column:
    def format_match(match: Column) -> Column:
        return F.struct(
            *(match[name].alias(name) for name in ("license", "category")),
            (-match["rank"]).alias("dice"),
        )

    def get_top_match(license_id: Column) -> Column:
        return bind(
            F.filter(ranked, lambda match: match["license"] == license_id)[0],
            format_match,
        )

    return F.transform(F.array_distinct(ranked["license"]), get_top_match)


def _detect_licenses(
    text: Column, templates: Sequence[Template], min_dice: float
) -> Column:
    prepared_templates = [
        _prepare_template(template, min_dice) for template in templates
    ]
    templates_col = F.from_json(
        F.lit(json.dumps(prepared_templates)), _PREPARED_TEMPLATES_TYPE
    )
    prefilter_words = sorted(
        {
            word
            for template in prepared_templates
            for word in _get_prefilter_words(template)
        }
    )

    def passes_prefilter(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(prefilter_words))

    def match_passage(words: Column) -> Column:
        return bind(
            F.array_distinct(shingles(words, 2)),
            lambda bigrams: _best_match(bigrams, templates_col),
        )

    passages = F.array_distinct(
        F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in _PASSAGE_DELIMITERS)
        )
    )
    best_matches = F.transform(
        F.filter(F.transform(passages, plain_words), passes_prefilter), match_passage
    )
    ranked = F.sort_array(
        F.filter(best_matches, lambda match: -match["rank"] >= min_dice)
    )
    return F.when(
        passes_prefilter(plain_words(text)), bind(ranked, _best_match_per_license)
    ).otherwise(F.array())


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``licenses`` in its full text, and their most restrictive ``category``.

    Each passage matches its most similar template if the score is at least ``min_dice``; ties are broken
    alphabetically by license. ``licenses`` lists each ``license`` once with its ``category`` and highest ``dice``,
    in descending score order. If nothing matches, as with null or empty text, the list is empty and the category
    is null. Null and duplicate ids do not affect the result; other columns are ignored.
    """
    licenses_df = docs.select(
        "doc_id",
        _detect_licenses(text_or_empty(docs), templates, min_dice).alias("licenses"),
    )
    ranked_categories = F.array_intersect(
        F.lit(list(reversed(CATEGORIES))), F.col("licenses.category")
    )
    return licenses_df.withColumn("category", F.get(ranked_categories, 0))
