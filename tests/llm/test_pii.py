"""Test PII detection against Python regexes and hand-labelled cases. All people, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from carrel.llm import queries
from carrel.llm.label_model import fit_label_model
from carrel.llm.pii import find_personal_data
from tests.llm.corpora import DOCUMENTS, documents, read_stored_rows
from tests.support import in_order, write_tables


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_summary(text):
    matches = (
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]
    counts = (sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES)
    return (*counts, hashlib.sha256(",".join(spans).encode()).hexdigest()), spans


def test_rule_based_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@@..--++  (_a🎲\n",
        "b.c",
        "1",
        "00",
        "256",
        ".7",
        "1.2.3",
        "4111 1111 ",
        "11111111",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        "1.2.3.4@5.6.7.8",
        None,
        "",
    ]
    texts += [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    data_dir = write_tables(
        tmp_path,
        {
            DOCUMENTS: [
                {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
            ]
        },
    )
    result = sorted(queries.personal_data(spark, data_dir).collect())
    for row, text in zip(result, texts, strict=True):
        summary, spans = reference_pii_summary(text)
        assert row[1:6] == summary, text
        assert [
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_RULES
        ] == spans
    assert all(sum(row[column] for row in result) > 20 for column in range(1, 5))
    assert not any(
        row.spans
        for row, text in zip(result, texts)
        if not re.search("[0-9@]", text or "")
    )


def test_classifier_detects_weakly_labelled_pii_and_ignores_lookalikes(spark):
    expected = {
        "Dear Tavish Okoro, welcome.": [("name", "Tavish Okoro")],
        "We met Maria Schmidt at noon.": [("name", "Maria Schmidt")],
        "She lives at 12 Elm Street now.": [("address", "12 Elm Street")],
        "🎲 call (555) 010-2345 or +1 (555) 010-9999": [
            ("telephone", "(555) 010-2345"),
            ("phone", "+1 (555) 010-9999"),
        ],
        "SSN: 219-09-9999": [("ssn", "219-09-9999")],
        "pay to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "passport no. 123456789": [("account", "123456789")],
        "born on 1990-02-03": [("birthdate", "1990-02-03")],
        "write to jo [at] gmail [dot] com": [("mailbox", "jo [at] gmail [dot] com")],
        'token = "0123456789abcdef0123abcdef"': [
            ("secret", "0123456789abcdef0123abcdef")
        ],
        "commit 0123456789abcdef0123abcdef of 2020-02-03": [],
        "under the General Public License, near Green Valley": [],
        "order 123456789, part 000 00 0000": [],
    }
    texts = list(expected)
    result = find_personal_data(documents(spark, enumerate(texts))).collect()
    for doc_id, spans in result:
        assert [
            (span.kind, texts[doc_id][span.start : span.end]) for span in spans
        ] == expected.pop(texts[doc_id])
    assert not expected


def test_expectation_maximization_recovers_labeler_reliabilities():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    y_true = np.where(rng.random(20_000) < 0.3, 1, -1)
    noisy_labels = y_true[:, None] * np.where(
        rng.random((20_000, 4)) < reliabilities, 1, -1
    )
    votes = noisy_labels * (rng.random((20_000, 4)) < 0.8)
    model = fit_label_model(votes, np.ones(20_000))
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert np.mean((model.posteriors > 0.5) == (y_true > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (y_true > 0)
    )


def test_handles_nulls_duplicates_and_long_repetitive_texts(spark, empty_corpus):
    long_text = (
        "1" * 200_000
        + " x "
        + "a" * 200_000
        + " "
        + "1 " * 100_000
        + "y@z"
        + ".z" * 100_000
    )
    rows = [
        (1, None),
        (None, "a@b.c"),
        (2, "a@b.c"),
        (2, "a@b.c"),
        (3, long_text),
        (4, "a@b.c " * 20_000),
    ]
    result = find_personal_data(documents(spark, rows)).collect()
    assert in_order(
        (doc_id, len(spans), spans[-1].end if spans else None)
        for doc_id, spans in result
    ) == (
        [
            (None, 1, 5),
            (1, 0, None),
            (2, 1, 5),
            (2, 1, 5),
            (3, 1, len(long_text)),
            (4, 20_000, 119_999),
        ]
    )
    assert queries.personal_data(spark, empty_corpus).collect() == []
