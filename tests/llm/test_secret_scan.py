"""Tests for secret scanning. All keys and passwords are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    uses_python_udf,
)
from tradelens.llm.secret_scan import (
    ALLOW_LIST,
    ASSIGNMENT_PATTERN,
    peak_entropy,
    with_secrets,
)

FAKE_API_KEY = "q7Rv2XmK9pLw4ZtB8nYc3HdJ"


def literal_rules(text):
    """Return assignment, access key and hex spans using a naive implementation of the three rules."""
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_spans_match_reference(spark):
    parts = [
        "token",
        "API_key",
        "ſecret",
        "secret",
        " : ",
        "abcd",
        "AKIA",
        "ABCDEF",
        "0f" * 8,
        *'="😀 \n',
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(300)]
    texts += ["token=secret: abcdefghij", "ab" * 16, f"{'ab' * 16} 😀" * 3000]
    scanned_df = with_secrets(documents(spark, texts))
    spans_by_id = {
        row.doc_id: [span[:3] for span in row.secrets if span.by_rule]
        for row in scanned_df.collect()
    }
    assert spans_by_id == dict(enumerate(map(literal_rules, texts)))
    assert {kind for spans in spans_by_id.values() for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert not uses_python_udf(scanned_df)


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(1)
    tokens = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 70)))
        for _ in range(100)
    ]
    peaks_df = documents(spark, tokens).withColumn(
        "peak", peak_entropy(F.col("text"), F.lit("abcdefgh"), 12)
    )
    expected = [
        max((entropy(token[i : i + 12]) for i in range(len(token) - 11)), default=0)
        for token in tokens
    ]
    assert collect_by_id(peaks_df, "peak") == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )


def test_detects_random_keys_in_each_character_class(spark):
    rng = random.Random(2)
    alphabets = {
        "entropy_hex": "0123456789ABCDEF",
        "entropy_upper": string.ascii_uppercase + string.digits,
        "entropy_lower": string.ascii_lowercase + string.digits,
        "entropy_mixed": string.ascii_letters + string.digits + "+/",
    }
    kinds = [kind for kind in alphabets for _ in range(200)]
    texts = [f"é {''.join(rng.choices(alphabets[kind], k=32))}." for kind in kinds]
    spans_by_id = collect_by_id(with_secrets(documents(spark, texts)), "secrets")
    hits = Counter(
        kind
        for doc_id, kind in enumerate(kinds)
        if spans_by_id[doc_id] == [(kind, 2, 34, False)]
    )
    assert min(hits[kind] for kind in alphabets) >= 190, hits


def test_entropy_scan_ignores_benign_and_allow_listed_strings(spark):
    benign = [
        "3f2b8c1e-9d4a-4e7f-b6a5-0c1d2e3f4a5b",
        "AbstractSingletonProxyFactoryBean2",
        "docs/2024/quick-brown-foxes-jump-over-42",
        "Donaudampfschifffahrtsgesellschaft",
        "a1" * 15,
        f"sha512-{FAKE_API_KEY}",
        f"{FAKE_API_KEY}EXAMPLE",
        f"test_{FAKE_API_KEY}",
    ]
    docs = documents(
        spark,
        [
            " ".join(benign),
            "A" * 60 + FAKE_API_KEY,
            f"password = {FAKE_API_KEY}EXAMPLE",
        ],
    )
    spans_by_id = collect_by_id(with_secrets(docs, [*ALLOW_LIST, "^test_"]), "secrets")
    assert spans_by_id == {
        0: [],
        1: [("entropy_mixed", 0, 84, False)],
        2: [("assign", 0, 42, True)],
    }


def test_handles_edge_case_rows(spark):
    scanned_df = with_secrets(
        make_edge_case_documents(spark).withColumn("secrets", F.lit(1))
    )
    assert [row.secrets for row in scanned_df.select("secrets").collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert with_secrets(documents(spark, [])).collect() == []
    assert with_secrets(documents(spark, [FAKE_API_KEY * 4000])).first().secrets == [
        ("entropy_mixed", 0, 96_000, False)
    ]
