"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.identifiers import find_identifiers
from ordermill.llm.label_model import fit_accuracies, compute_posteriors
from ordermill.llm.labelers import find_candidates
from ordermill.llm.personal_data import fit_personal_data_model
from tests.building import collect_sorted
from tests.llm.corpus import make_documents, sorted_rows, edge_case_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "😀 write to ann@mail.example.com or 10.0.0.7": "😀 write to [EMAIL] or [IP]",
    "pay 4111 1111 1111 1111, not 4111 1111 1111 1112": "pay [CARD], not 4111 1111 1111 1112",
    "both +30569309025904 at once": "both [PHONE] at once",
    "please call (212) 555-0187 today": "please call [PHONE] today",
    "mail me: ann [at] example [dot] org": "mail me: [EMAIL]",
    "my ssn is 219-09-9999": "my ssn is [NATIONAL_ID]",
    "bank account DE89 3704 0044 0532 0130 00.": "bank account [IBAN].",
    'token = "q7Lm2Xc9Vb4Nz8Kd1Hs6Tg3"': 'token = "[CREDENTIAL]"',
    "we met Mrs. Maria Quillfeather there": "we met Mrs. [PERSON] there",
    "she lives at 12 Marigold Street now": "she lives at [ADDRESS] now",
}
NON_PII_TEXTS = [
    "upgrade to 300.1.2.3 on 2024-03-14",
    "order 212-555-0187 has shipped",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "the Golden Gate and Thomas Hospital",
]


def is_valid(kind, value):
    digits = [int(char) for char in reversed(value) if char in "0123456789"]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return {
        "email": True,
        "ip": kind == "ip" and all(int(octet) <= 255 for octet in value.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_reference_matches(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [
    *"@.+-_ ()é\n",
    "a",
    "b.c",
    "1",
    "007",
    "256",
    "1.2.",
    "4111111111111111",
    "+1 555 0100",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text) == find_reference_matches(text)


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "Aaa ", "+1 ", "a-1", "f:"])
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    text = unit * 200_000 + " (@ +1: ann@mail.example.com"
    candidates = find_candidates(text, find_identifiers(text))
    assert "ann@mail.example.com" in [candidate.value for candidate in candidates]


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.85, 0.7, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    fitted_accuracies = fit_accuracies(
        *np.unique(votes, axis=0, return_counts=True), np.full(5, 0.7)
    )
    assert fitted_accuracies == pytest.approx(accuracies, abs=0.02)
    weighted_vote = compute_posteriors(votes, fitted_accuracies) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (weighted_vote == (true_labels[:, 0] > 0)).mean() > (
        majority_vote == (true_labels[:, 0] > 0)
    ).mean() + 0.03


def test_redacts_pii_and_preserves_other_content(spark):
    rows = [
        (*row, -1)
        for row in [*enumerate([*REDACTION_CASES, *NON_PII_TEXTS]), *edge_case_rows()]
    ]
    docs_df = make_documents(spark, rows, ", n_chars long")
    redacted_df = fit_personal_data_model(docs_df).redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars") == sorted_rows(
        (
            doc_id,
            REDACTION_CASES.get(text, text),
            len(REDACTION_CASES[text]) if text in REDACTION_CASES else n_chars,
        )
        for doc_id, text, n_chars in rows
    )


def test_detects_rule_based_spans_without_training_data(spark):
    model = fit_personal_data_model(make_documents(spark, []))
    assert model.find(make_documents(spark, [])).isEmpty()
    spans_df = model.find(
        make_documents(spark, [(None, "😀 +30569309025904"), (1, None), (1, None)])
    )
    overlapping_spans = [("phone", 2, 17, True, 1.0), ("card", 3, 17, True, 1.0)]
    assert collect_sorted(spans_df) == [(None, overlapping_spans), (1, []), (1, [])]


def test_query_includes_all_reference_matches(spark, small_data):
    texts = dict(
        collect_sorted(
            spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
        )
    )
    result = queries.personal_data_spans(spark, small_data).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = sorted(
            find_reference_matches(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
