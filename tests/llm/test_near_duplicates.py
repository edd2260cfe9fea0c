"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
    replace_words,
    table,
)
from tradelens.llm import near_duplicates
from tradelens.llm.components import find_connected_components
from tradelens.llm.near_duplicates import (
    CirculantMinHash,
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingle_set(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def union_find_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_groups(texts):
    shingle_sets = list(map(shingle_set, texts))
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return dict(
        enumerate(
            zip(map(len, shingle_sets), union_find_roots(len(shingle_sets), edges))
        )
    )


def collect_duplicate_groups(spark, texts, settings=NearDuplicateSettings()):
    return collect_by_id(
        find_near_duplicates(documents(spark, texts), settings),
        "n_shingles",
        "component_id",
    )


def test_matches_brute_force_on_clusters_chains_and_boilerplate(spark, as_if_large):
    rng = random.Random(0)
    base = random_text("base", 120)
    boilerplate = random_text("boilerplate", 90)
    texts = [
        replace_words(base, *rng.sample(range(120), rng.randint(2, 6)), mark=i)
        for i in range(80)
    ]
    texts += [
        f"{boilerplate} {random_text(seed, rng.randint(5, 40))}" for seed in range(60)
    ]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        base.upper(),
        base,
        "one two",
        "One\ttwo",
        "one two three",
        "É",
        "é",
        "",
        "",
    ]
    rng.shuffle(texts)
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)


def test_similarity_threshold_is_exact(spark):
    words = random_text("edge", 105).split()
    texts = [
        " ".join(words[:104]),
        " ".join(words[:79]),
        " ".join(words[::-1]),
        " ".join(words[::-1][:79]),
    ]
    assert collect_duplicate_groups(spark, texts) == {
        0: (100, 0),
        1: (75, 0),
        2: (101, 2),
        3: (75, 3),
    }


@pytest.fixture
def compared(monkeypatch):
    """Record how many candidate pairs have their full shingle sets compared in each verification step."""
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    return pair_counts


def test_clusters_template_variants_without_comparing_all_pairs(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_MEETINGS_WORTH_A_PASS", 0)
    rng = random.Random(2)
    template = random_text("template", 100)
    texts = [
        replace_words(template, *rng.sample(range(5, 95), 2), mark=i)
        for i in range(1200)
    ]
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts)
    assert sum(compared) < len(texts) ** 2 / 10


def test_single_lsh_bucket_finds_all_duplicates_with_few_comparisons(spark, compared):
    originals = [
        f"{random_text('header', 40)} {random_text(seed, 60)}" for seed in range(150)
    ]
    texts = originals + [
        replace_words(text, 70, mark=i) for i, text in enumerate(originals)
    ]
    assert collect_duplicate_groups(
        spark, texts, NearDuplicateSettings(bands=1, band_width=1, universe_bits=1)
    ) == brute_force_groups(texts)
    assert sum(compared) < 2 * len(texts)


def test_minhash_signatures_use_circular_shifts_and_estimate_jaccard():
    hasher = CirculantMinHash(NearDuplicateSettings(universe_bits=16))
    shingles = hasher.shingles(random_text(0, 3000).encode())
    signature = hasher.signature(shingles)
    positions = hasher.scatter[shingles.view(np.uint64) >> 48]
    assert signature.tolist() == [
        np.roll(hasher.shifts[:, 0], -shift)[positions].min() for shift in range(128)
    ]

    unions = [
        np.random.default_rng(seed).integers(-(2**63), 2**63, 100)
        for seed in range(100)
    ]
    matches = [
        hasher.signature(union[:80]) == hasher.signature(union[20:]) for union in unions
    ]
    assert np.mean(matches) == pytest.approx(0.6, abs=0.02)


def test_connected_components_on_long_path_and_star_graphs(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(1).sample(range(300), 200)
    edges = [
        *itertools.pairwise(nodes[:120]),
        *((nodes[120], leaf) for leaf in nodes[120:]),
        (nodes[0], nodes[1]),
    ]
    roots = dict(
        find_connected_components(
            table(spark, edges, one=pa.int64(), other=pa.int64())
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in enumerate(union_find_roots(300, edges))
        if node != root
    }


def test_handles_edge_case_rows(spark):
    groups = find_near_duplicates(make_edge_case_documents(spark))
    actual = collect_by_id(groups, "n_shingles", "component_id")
    assert groups.count() == len(EDGE_CASE_ROWS)
    assert [actual[doc_id] for doc_id in range(1, 7)] == [
        (0, 1),
        (0, 2),
        (0, 3),
        (99_996, 4),
        (56, 5),
        (56, 6),
    ]
    assert actual[None][1] is None
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text("copy", 80)
    unique_text = random_text("other", 80)
    rows = [
        (7, text),
        (3, replace_words(text, 5)),
        (3, replace_words(text, 5)),
        (8, unique_text),
        (None, text),
        (9, None),
        (10, None),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows).selectExpr("*", "1 AS text_hash")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "text_hash"]
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        3,
        8,
        9,
        10,
    ]
