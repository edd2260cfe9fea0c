"""Tests for text fingerprints, checked against exact generalised Jaccard similarity."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    uses_python_udf,
)
from tradelens.llm.fingerprints import fingerprint_texts, estimate_jaccard


def generalised_jaccard(left, right):
    a, b = (
        {term: 1 + math.log(count) for term, count in Counter(text.split()).items()}
        for text in (left, right)
    )
    weights = [(a.get(term, 0), b.get(term, 0)) for term in a | b]
    return sum(map(min, weights)) / sum(map(max, weights))


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    # Term frequencies of two texts over a shared vocabulary. In the first pair only the weights differ.
    tf_pairs = [
        ([1, 1, 1], [9, 9, 9]),
        ([1, 40, 3], [40, 1, 3]),
        ([1] * 30 + [0] * 10, [0] * 10 + [1] * 30),
        ([2], [3]),
    ]
    trials, samples = 400, 16

    def make_text(counts, trial):
        return " ".join(
            f"t{trial}w{term}"
            for term, count in enumerate(counts)
            for _ in range(count)
        )

    texts = [
        make_text(counts, trial)
        for pair in tf_pairs
        for trial in range(trials)
        for counts in pair
    ]
    fingerprints = collect_by_id(
        fingerprint_texts(documents(spark, texts), samples=samples), "fingerprint"
    )
    hashes = np.array(
        [
            np.frombuffer(bytes.fromhex(fingerprints[doc_id]), np.uint16)
            for doc_id in range(len(texts))
        ]
    )
    collision_rates = (
        (hashes[::2] == hashes[1::2]).reshape(len(tf_pairs), -1).mean(axis=1)
    )
    expected = [
        generalised_jaccard(make_text(left, 0), make_text(right, 0))
        for left, right in tf_pairs
    ]
    np.testing.assert_allclose(
        collision_rates, expected, atol=4 * 0.5 / math.sqrt(trials * samples)
    )


def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = make_edge_case_documents(spark).where("doc_id BETWEEN 1 AND 5")
    with_pruning = collect_by_id(fingerprint_texts(docs, samples=8), "fingerprint")
    monkeypatch.setattr("tradelens.llm.fingerprints._OUT_OF_REACH", 1e30)
    assert (
        collect_by_id(fingerprint_texts(docs, samples=8), "fingerprint") == with_pruning
    )


def test_ignores_word_order_case_and_punctuation(spark):
    fingerprints = fingerprint_texts(
        documents(spark, ["To be, or not to be", "be be to TO not or!", "to be or not"])
    )
    actual = collect_by_id(fingerprints, "fingerprint")
    assert actual[0] == actual[1] != actual[2] and len(actual[0]) == 256
    assert not uses_python_udf(fingerprints)


def test_estimate_jaccard_compares_whole_samples(spark):
    pairs = [("aaaabbbbccccdddd", "aaaabbbbcccc0ddd"), ("abcd", "abcd"), ("abcd", None)]
    row = (
        spark.range(1)
        .select(
            *(
                estimate_jaccard(F.lit(left), F.lit(right).cast("string"))
                for left, right in pairs
            )
        )
        .first()
    )
    assert tuple(row) == (0.75, 1, None)


def test_handles_edge_case_rows(spark):
    rows = fingerprint_texts(
        make_edge_case_documents(spark), ["doc_id", "count"], samples=4
    ).collect()
    actual = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(set(EDGE_CASE_ROWS))
    assert actual[1] == actual[2] == actual[3] != actual[4]
    assert fingerprint_texts(documents(spark, []), samples=4).collect() == []
