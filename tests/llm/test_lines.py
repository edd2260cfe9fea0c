"""Tests for line deduplication and its minimal perfect hash."""

import numpy as np
import pytest
from pyspark.sql import functions as F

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
from tradelens.llm.lines import index_lines, with_lines_deduplicated
from tradelens.llm.perfect_hash import PerfectHash

FOOTER = "All rights reserved by the publisher of this page."
BOTH_PLANS = pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast", "by shard"]
)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert sum(array.nbytes for array in perfect_hash) <= 0.7 * count + 200


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@BOTH_PLANS
def test_drops_only_long_frequent_lines(spark, broadcast_bytes):
    short = "é" * 39
    accented = "É" * 40
    rare = random_text("rare", 12)
    texts = [f"{FOOTER}\n{short}\n{accented}\n{rare}\n{rare}\n{FOOTER}"] * 4
    texts += [
        f"\t{FOOTER.upper()} \r\n{short}\n{accented.lower()}\n",
        f"{FOOTER}\n{FOOTER}",
    ]
    docs = documents(spark, texts)
    actual = collect_by_id(
        with_lines_deduplicated(docs, index_lines(docs), broadcast_bytes),
        "text",
        "n_lines",
        "n_dropped",
    )
    assert actual[0] == (f"{short}\n{accented}\n{rare}\n{rare}", 6, 2)
    assert actual[4] == (f"{short}\n{accented.lower()}\n", 4, 1)
    assert actual[5] == (texts[5], 2, 0)


@BOTH_PLANS
def test_matches_brute_force_with_many_shards_and_hot_key(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("tradelens.llm.lines._PROBES_PER_TASK", 100)
    rng = np.random.default_rng(0)
    pages = [
        [FOOTER, *(random_text(seed, 12) for seed in rng.integers(0, 400, 8))]
        for _ in range(200)
    ]
    doc_ids_by_line = {
        line: [i for i, page in enumerate(pages) if line in page]
        for page in pages
        for line in page
    }
    expected = {
        doc_id: "\n".join(
            line
            for line in page
            if len(doc_ids_by_line[line]) < 5 or doc_ids_by_line[line][-1] == doc_id
        )
        for doc_id, page in enumerate(pages)
    }
    docs = documents(spark, ["\n".join(page) for page in pages])
    index = index_lines(docs, min_documents=2, lines_per_shard=20).at_least(5)
    assert index.table.count() > 5
    assert (
        collect_by_id(with_lines_deduplicated(docs, index, broadcast_bytes), "text")
        == expected
    )


@BOTH_PLANS
def test_duplicate_ids_count_once_and_null_ids_never_retain_shared_lines(
    spark, broadcast_bytes
):
    rows = [
        *((doc_id, FOOTER) for doc_id in (-4, -3, -2, -1, 0, None)),
        *[(9, DUPLICATE_TEXT)] * 5,
    ]
    docs = table(spark, rows)
    result = with_lines_deduplicated(docs, index_lines(docs), broadcast_bytes)
    assert sorted(result.where("text != ''").select("doc_id", "text").collect()) == [
        (0, FOOTER),
        *[(9, DUPLICATE_TEXT)] * 5,
    ]


@BOTH_PLANS
def test_handles_edge_case_rows(spark, broadcast_bytes):
    docs = make_edge_case_documents(spark)
    result = with_lines_deduplicated(docs, index_lines(docs), broadcast_bytes)
    actual = collect_by_id(result, "text", "n_lines", "n_dropped")
    assert actual[1] == actual[2] == ("", 1, 0) and actual[4] == (LONG_TEXT, 1, 0)
    assert result.where(F.col("`a.b`") == "a.b").count() == len(EDGE_CASE_ROWS)
    assert (
        with_lines_deduplicated(
            docs.limit(0), index_lines(docs.limit(0)), broadcast_bytes
        ).collect()
        == []
    )
