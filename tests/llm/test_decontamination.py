"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    DUPLICATE_TEXT,
    benchmark,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
    replace_words,
    uses_python_udf,
)
from tradelens.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
from tradelens.sources.scratch import materialize


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for ngram in (
            item[start : start + ngram_size]
            for start in range(max(len(item) - ngram_size, 0) + 1)
            if item
        ):
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 4_000], ids=["one block", "several blocks"]
)
def test_matches_brute_force_on_small_vocabulary(spark, broadcast_bytes):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [
        (5 * i, make_text(n_words))
        for i, n_words in enumerate([0, 2, 3, 4, 5, 6, 12, 20, 20])
    ] + [(99, "zz")]
    texts = [make_text(rng.randint(0, 60)) for _ in range(60)] + [
        "zz",
        "a zz",
        items[-2][1],
    ]
    docs = documents(spark, texts)
    report = find_contamination(
        docs, benchmark(spark, items), 5, max_broadcast_bytes=broadcast_bytes
    )
    expected = {
        doc_id: brute_force_contamination(text, items, 5)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(report, "n_words", "hit_words", "item_ids") == expected
    assert not uses_python_udf(report)


def test_max_mismatches_allows_one_substituted_word(spark):
    item = random_text("item", 10)
    texts = [
        *(replace_words(item, i) for i in range(10)),
        replace_words(item, 0, 9),
        " ".join(item.split()[:9]),
    ]
    report = find_contamination(
        documents(spark, texts), benchmark(spark, [(1, item)]), max_mismatches=1
    )
    assert collect_by_id(report, "item_ids") == {
        doc_id: ["1"] if doc_id < 10 else [] for doc_id in range(12)
    }


def test_splitting_on_delimiters_matches_regex_tokenization(spark, capsys):
    # Synthetic input: control characters, punctuation and unusual letters before, inside and after words.
    characters = [*map(chr, range(256)), "İ", "\u212a", "\u2028", "\ufffd", "😀"]
    texts = [None, "", "?!", *(f"{char}A{char}{char}b c{char}" for char in characters)]
    items = list(enumerate(texts))
    report = find_contamination(documents(spark, texts), benchmark(spark, items))
    expected = {
        doc_id: brute_force_contamination(text, items, 10) for doc_id, text in items
    }
    assert collect_by_id(report, "n_words", "hit_words", "item_ids") == expected
    report.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_case_folding_is_unicode_for_frequencies_and_ascii_for_matching(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "tradelens.llm.decontamination.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    texts = [
        "Él da ΟΣ Ña",
        "ÉL DA ΟΣ ÑA",
        "Él da ΟΣ.Ña",
        *["él da ΟΣ"] * 3,
        "él da ΟΣ ña",
        "da ΟΣ Ña",
        None,
    ]
    report = find_contamination(
        documents(spark, texts), benchmark(spark, [(1, texts[0])])
    )
    assert collect_by_id(report, "item_ids") == {
        doc_id: ["1"] if doc_id < 3 else [] for doc_id in range(len(texts))
    }
    _, prefixes = materialized_dfs
    assert [prefix.offset for prefix in prefixes.collect()] == [1]


def test_handles_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-11:])
    items = benchmark(
        spark,
        [
            (1, suffix),
            (1, suffix),
            (None, DUPLICATE_TEXT),
            (2, None),
            (3, "?!"),
            (4, random_text("no id", 60)),
        ],
    )
    docs = make_edge_case_documents(spark)
    actual = collect_by_id(
        find_contamination(docs, items), "n_words", "hit_words", "item_ids"
    )
    assert actual[1] == actual[2] == actual[3] == (0, [], [])
    assert actual[4] == (100_000, list(range(99_989, 100_000)), ["1"])
    assert actual[5] == (60, list(range(60)), [])
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sorted((row.doc_id or 0) for row in clean_df.select("doc_id").collect()) == [
        -(2**63),
        0,
        1,
        2,
        3,
        6,
        6,
    ]


def test_handles_empty_tables(spark):
    report = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert collect_by_id(report, "n_words", "hit_words") == {0: (2, [])}
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
