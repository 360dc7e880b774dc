import random
from itertools import pairwise

import pytest
import regex

from cardtide.llm import queries
from cardtide.llm.license_templates import MIT_TEXT, TEMPLATES, Template
from cardtide.llm.licenses import MIN_DICE, scan_licenses
from tests.compare import assert_same_rows, collect_by_key, rows
from tests.llm.corpus import generate_text


def bigrams(text: str) -> set:
    return set(pairwise(regex.findall(r"[\p{L}\p{N}\p{M}]+", text.lower())))


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]


def brute_force_license_matches(text: str) -> list[tuple[str, float]]:
    """Compare every passage with every template and return (license, Dice score) matches, best first."""
    separators = [r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s|\n"]
    best_scores = {}
    for passage in map(
        bigrams,
        {
            text,
            *(part for pattern in separators for part in regex.split(pattern, text)),
        },
    ):
        neg_dice, name = min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        )
        if -neg_dice >= MIN_DICE:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def test_pruned_scan_matches_brute_force(docs_of, mixed_rows):
    rng = random.Random(2)

    def perturb_text(text: str) -> str:
        words = text.split()
        return " ".join(
            words[: round(len(words) * rng.uniform(0.7, 1))]
            + ["filler"] * rng.randrange(3)
        )

    documents = mixed_rows[150:] + [
        (1000 + n, perturb_text(template.text)) for n, template in enumerate(TEMPLATES)
    ]
    results = scan_licenses(docs_of(documents)).collect()
    matches = [
        (row.doc_id, [(match.license, match.dice) for match in row.licenses])
        for row in results
    ]
    assert_same_rows(
        matches,
        [
            (doc_id, brute_force_license_matches(text or ""))
            for doc_id, text in documents
        ],
    )
    assert 40 < sum(bool(licenses) for _, licenses in matches) < len(TEMPLATES)


def test_detects_license_notices_and_full_texts_at_any_position(spark, folder_of):
    texts = [
        f"MIT License\n\nCopyright (c) 2024 A Made-up Author\n{MIT_TEXT}",
        f"{generate_text(1, 900)}\n\n"
        + MIT_TEXT.replace("\n", "\n# ").upper()
        + f"\n\n{generate_text(2, 900)}",
        f"{generate_text(3, 50)} Licensed under CC BY-NC 4.0. {generate_text(4, 50)}\nReleased under the MIT License.",
        "This work is licensed under the GNU General Public License, version 2.",
        "(c) 2024 Nobody. All rights reserved.",
        "She is licensed to drive under the old rules, and the MIT campus is near.",
        None,
    ]
    result_df = queries.license_scan(spark, folder_of(list(enumerate(texts))))
    assert collect_by_key(result_df, "doc_id", "all_licenses", "category") == {
        0: ("MIT", "permissive"),
        1: ("MIT", "permissive"),
        2: ("CC-BY-NC-4.0,MIT", "non-commercial"),
        3: ("GPL-2.0", "copyleft"),
        4: ("LicenseRef-All-Rights-Reserved", "proprietary"),
        5: ("", None),
        6: ("", None),
    }
    assert not regex.search(
        "Exchange|Python", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_custom_templates_match_exactly_at_size_bounds(docs_of):
    docs = docs_of(
        [(size, " ".join("abcdefghijklmnop"[: size + 1])) for size in (3, 4, 9, 10)]
    )
    result_df = scan_licenses(
        docs, [Template("own", "copyleft", "a b c d e f g")], min_dice=0.8
    )
    assert collect_by_key(result_df, "doc_id", "category") == {
        3: None,
        4: "copyleft",
        9: "copyleft",
        10: None,
    }
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs, [Template("own", "copyleft", "word")])


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.license_scan(spark, no_documents_dir)) == []
