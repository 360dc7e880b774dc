"""PII detection tests. All names, addresses, numbers and credentials in this module are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pytest import approx

from cardtide.llm import queries
from cardtide.llm.pii import find_personal_data
from cardtide.llm.weak_labels import estimate_reliabilities, fit_weak_classifier
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected_base_row(doc_id, text: str) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in PATTERNS),
        sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, mixed_rows, folder_of):
    parts = [
        "a@b.c",
        "x.y+z@mail-1.example.org",
        "10.0.0.255",
        "1.2.3.256",
        "001.2.3.0004",
        "4111 1111 1111 1111",
    ]
    parts += [
        "4111-1111-1111-1112",
        "+1 (555) 010-9999",
        "+30569309025904",
        "+1 23",
        "😀",
        "é",
        "\n",
        *"@._-+ ( 7",
    ]
    rng = random.Random(1)
    documents = mixed_rows + [
        (1000 + n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(600)
    ]
    actual = queries.personal_data(spark, folder_of(documents)).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [expected_base_row(doc_id, text or "") for doc_id, text in documents],
    )
    assert all(sum(row[1:5]) <= row.spans.count(":") / 2 for row in actual)


def test_long_runs_do_not_cause_regex_stack_overflow_or_hang(docs_of):
    runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "a-" * 100_000,
        "+1" + " " * 200_000,
        "Aa " * 3000,
    ]
    documents = [(doc_id, f"{run} x a@b.c") for doc_id, run in enumerate(runs)] + [
        (9, "a@b" + ".c" * 100_000)
    ]
    for row in find_personal_data(docs_of(documents)).collect():
        assert [span.kind for span in row.spans] == ["email"]


def test_classifier_detects_additional_pii_without_false_positives(docs_of):
    pii_cases = [
        ("Please write to {} soon.", "email", "jane.roe [at] example [dot] org"),
        ("Call {} after noon.", "phone", "(555) 010-4477"),
        ("Her SSN is {} and so on.", "ssn", "219-09-9999"),
        ("Transfer it to {} today.", "iban", "DE89 3704 0044 0532 0130 00"),
        ('token = "{}" was set.', "secret", "0f3a9c1e5b7d2468ace013579bdf02468ace1357"),
        ("He was born on {} in a village.", "birthdate", "1984-02-29"),
        ("She lives at {} now.", "address", "12 Example Street"),
        ("Dear {}, thank you.", "name", "Maria Mustermann"),
        ("The client {} connected.", "ip", "2001:db8::8a2e:370:7334"),
        ("Paid by card {} once.", "card", "4111.1111.1111.1111"),
    ]
    non_pii_texts = [
        "See commit 0f3a9c1e5b7d2468ace013579bdf02468ace1357 for more.",
        "Order 9999 1234 5678 9013 has left.",
        "The release of 2021-03-04 is out, and 1700000000 is a timestamp.",
        "They flew from John Lennon Airport to New York.",
        "ISBN 555-010-4477 is on the shelf at 12:30:45.",
        generate_text(1, 200),
    ]
    texts = [sentence.format(value) for sentence, _, value in pii_cases] + non_pii_texts
    spans_by_doc = dict(
        find_personal_data(docs_of(list(enumerate(texts * 3)))).collect()
    )
    spans = [
        [(span.kind, text[span.start : span.end]) for span in spans_by_doc[n]]
        for n, text in enumerate(texts)
    ]
    assert spans == [[(kind, value)] for _, kind, value in pii_cases] + [[]] * len(
        non_pii_texts
    )


@pytest.fixture(scope="module")
def simulated():
    """Return ground-truth labels, plus the votes and reliabilities of four labelers with a 30% abstain rate."""
    rng = np.random.default_rng(3)
    reliabilities = np.array([0.95, 0.8, 0.62, 0.6])
    labels = rng.choice([-1, 1], 20_000)
    votes = np.where(rng.random((20_000, 4)) < reliabilities, 1, -1) * labels[:, None]
    votes[rng.random((20_000, 4)) <= 0.3] = 0
    return labels, votes, reliabilities


def test_reliabilities_are_recovered_without_labels(simulated):
    _, votes, reliabilities = simulated
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == approx(reliabilities, abs=0.03)


def test_classifier_outperforms_majority_vote_on_holdout_set(spark, simulated):
    labels, votes, _ = simulated
    df = spark.createDataFrame(
        np.c_[np.arange(len(labels)), labels, votes].tolist(), ["id", "truth", *"abcd"]
    )
    classifier = fit_weak_classifier(
        df.filter("id < 15000").drop("truth"), list("abcd"), []
    )
    predictions = rows(
        df.filter("id >= 15000").select("truth", classifier.probability() > 0.5)
    )
    majority_accuracy = np.mean(
        (votes.sum(axis=1) > 0)[15_000:] == (labels > 0)[15_000:]
    )
    assert (
        np.mean([predicted == (label > 0) for label, predicted in predictions])
        > majority_accuracy + 0.03
    )


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.personal_data(spark, no_documents_dir)) == []
