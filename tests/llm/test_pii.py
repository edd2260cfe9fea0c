"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
)
from tradelens.llm import pii
from tradelens.llm.pii_labelers import find_candidates

TRAINING = [
    *(
        f"Please contact Mr Zorvan {surname} today."
        for surname in ("Smith", "Jones", "Weber", "Rossi", "Patel")
    ),
    *(
        f"Dear Zorvan {surname}, welcome."
        for surname in ("Brown", "Chen", "Khan", "Moore", "Wang")
    ),
    *(f"Call 415-555-{1000 + 37 * i} now." for i in range(20)),
    *(f"Your order 000-555-{1000 + 37 * i} has shipped." for i in range(20)),
    "Licensed under the General Public License. The The Grand Hotel.",
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii(documents(spark, TRAINING))


def reference_rule_spans(text):
    """Return email, IP, card and phone spans using a naive implementation of the four rules."""

    def is_luhn_valid(digits):
        weighted = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return sum(map(int, weighted)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return {
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    }


FUZZ_FRAGMENTS = [
    *"a_@.- +(0é٣\n",
    "b.c",
    "1.2",
    "255",
    "256",
    "4111",
    "4242 4242 4242",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference(text):
    assert {
        span[:3] for span in find_candidates(text) if span.by_rule
    } == reference_rule_spans(text)


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.8, 0.6, 0.9])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 4)) < expected, true_labels, -true_labels) * (
        rng.random((40_000, 4)) < 0.6
    )
    estimated = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(estimated, expected, atol=0.02)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "😀 write to jo@mail.example.org or 10.0.0.1",
            [("email", "jo@mail.example.org"), ("ip", "10.0.0.1")],
        ),
        ("ring +1 (980) 555-6268", [("phone", "+1 (980) 555-6268")]),
        ("phone: (212) 555-0187", [("telephone", "(212) 555-0187")]),
        (
            "see 9807915762804490, tracking 9807915762804490",
            [("account", "9807915762804490")],
        ),
        ("SSN 219-09-9871", [("ssn", "219-09-9871")]),
        (
            "pay GB82 WEST 1234 5698 7654 32 soon",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("born on 04/11/1987", [("birthdate", "04/11/1987")]),
        ("lives at 12 Elm Tree Road", [("address", "12 Elm Tree Road")]),
        ("jo [at] example [dot] com", [("mailbox", "jo [at] example [dot] com")]),
        ("Dear Jane Doe, hello", [("person", "Jane Doe")]),
        (
            "published 2019-04-11 under the Apache License, order 111-111-1111, id 000-12-3456",
            [],
        ),
        ("GB83 WEST 1234 5698 7654 32 in Lower Saxony", []),
    ],
)
def test_detects_expected_pii_spans(model, text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end, _ in model.spans(text)
    ] == expected


def test_classifier_learns_name_missing_from_name_lists(model):
    (seen_name,), (unseen_name,) = find_candidates("Zorvan Quill"), find_candidates(
        "Marble Quill"
    )
    assert model.margin(seen_name) > model.margin(unseen_name) + 0.3


def test_adversarial_inputs_are_scanned_in_linear_time(model):
    start_time = time.monotonic()
    for text in (
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1" * 5000 + ".1.1.1",
        "+1 " * 100_000,
    ):
        assert model.spans(text) == []
    assert time.monotonic() - start_time < 20


def test_redaction_replaces_overlapping_spans_once(spark, model):
    docs = documents(
        spark, ["mail 1.2.3.4@example.org, Dear Jane Doe", random_text(1, 50)]
    )
    assert collect_by_id(pii.with_pii_redacted(docs, model), "text") == {
        0: "mail [EMAIL], Dear [PERSON]",
        1: random_text(1, 50),
    }


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert [
        row.pii for row in pii.with_pii(docs, pii.fit_pii(docs)).select("pii").collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    untrained_model = pii.fit_pii(docs.limit(0))
    assert pii.with_pii(docs.limit(0), untrained_model).collect() == []
    assert untrained_model.spans("Mr John Smith") == [("person", 3, 13, False)]
