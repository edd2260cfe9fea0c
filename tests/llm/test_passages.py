"""Tests for passage deduplication against a brute-force reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tradelens.llm.passages import _SuffixSampler, with_passages_deduplicated


def brute_force_passages(texts, size):
    tokenized = [text.split() for text in texts]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in enumerate(tokenized):
        for start in range(len(words) - size + 1):
            doc_ids_by_ngram[tuple(words[start : start + size])].add(doc_id)
    for doc_id, words in enumerate(tokenized):
        repeated, removed = set(), set()
        for start in range(len(words) - size + 1):
            other_doc_ids = doc_ids_by_ngram[tuple(words[start : start + size])] - {
                doc_id
            }
            repeated.update(range(start, start + size) if other_doc_ids else ())
            removed.update(
                range(start, start + size)
                if other_doc_ids and min(other_doc_ids) < doc_id
                else ()
            )
        yield sorted(repeated), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


def run_passage_dedup(spark, texts, size, max_sorted_copies):
    result_df = with_passages_deduplicated(
        documents(spark, texts), size, max_sorted_copies
    )
    for row in result_df.orderBy("doc_id").collect():
        yield [
            pos for start, end in row.repeats for pos in range(start, end)
        ], row.n_removed, row.text.split()


@pytest.mark.parametrize(
    "max_sorted_copies", [10_000, 6, 0], ids=["sorted", "both ways", "counted"]
)
def test_matches_brute_force_on_overlapping_passages(spark, max_sorted_copies):
    rng = random.Random(0)
    source_words = random_text("source", 400).split()

    def sample_passage():
        start = rng.randrange(350)
        return " ".join(source_words[start : start + rng.randint(30, 70)])

    texts = [
        f"{random_text(seed, rng.randrange(20))} {sample_passage()} {sample_passage()}"
        for seed in range(50)
    ]
    texts += ["la " * 49, "la " * 50, "la " * 200, "tra la " * 80]
    assert list(run_passage_dedup(spark, texts, 50, max_sorted_copies)) == list(
        brute_force_passages(texts, 50)
    )


@pytest.mark.parametrize("size", [1, 2, 11])
def test_matches_brute_force_on_two_word_vocabulary(spark, as_if_large, size):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(30)]
    assert list(run_passage_dedup(spark, texts, size, 10_000)) == list(
        brute_force_passages(texts, size)
    )


def test_sampled_suffix_count_is_bounded_for_single_repeated_word():
    sampler = _SuffixSampler(50)
    text = b"la " * 30_000
    assert len(sampler.suffixes(text, 1, sampler.seeds(text))) <= 51


def test_preserves_text_outside_duplicate_passages(spark):
    passage = random_text("shared", 50)
    texts = [
        f"first {passage}",
        f" é\t one\n{passage.replace(' ', chr(10))}  two\n",
        passage.upper(),
    ]
    deduped = collect_by_id(
        with_passages_deduplicated(documents(spark, texts)),
        "text",
        "n_words",
        "n_repeated",
        "n_removed",
    )
    assert deduped == {
        0: (texts[0], 51, 50, 0),
        1: (" é\t one\ntwo\n", 53, 50, 50),
        2: (texts[2], 50, 0, 0),
    }


def test_handles_edge_case_rows(spark):
    extra_df = table(
        spark,
        [
            (8, LONG_TEXT),
            (0, random_text("one text", 60)),
            (9, random_text("no id", 60)),
        ],
    )
    rows = with_passages_deduplicated(
        make_edge_case_documents(spark).unionByName(extra_df, allowMissingColumns=True)
    ).collect()
    texts = defaultdict(list)
    for row in rows:
        texts[row.doc_id].append(row.text)
    assert len(rows) == len(EDGE_CASE_ROWS) + 3
    assert (
        texts[1] == texts[2] == texts[8] == [""]
        and texts[4] == [LONG_TEXT]
        and texts[5] == [DUPLICATE_TEXT, DUPLICATE_TEXT]
    )
    assert sorted(texts[6]) == ["", random_text("another text", 60)] and texts[9] == [
        random_text("no id", 60)
    ]
    assert with_passages_deduplicated(documents(spark, [])).collect() == []
