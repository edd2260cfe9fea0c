"""Tests for language identification and the underlying forward-backward inference."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tradelens.llm import queries
from tradelens.llm.chain import forward_backward
from tradelens.llm.language import fit_languages, with_language
from tradelens.llm.training import balanced_sample
from tradelens.llm.words import split_words


def make_labelled_df(spark, rows, label_col="lang"):
    return table(spark, rows, text=pa.string(), **{label_col: pa.string()})


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(15)
    ]
    return fit_languages(
        make_labelled_df(
            spark, [*rows, (None, "north"), ("", "north"), ("no label", None)]
        )
    )


def brute_force_marginals(scores, transitions):
    """Compute the label and transition marginals of one sequence by summing over all possible labellings."""
    unary = np.zeros_like(scores)
    pairwise = np.zeros_like(transitions)
    for path in itertools.product(range(len(scores)), repeat=scores.shape[1]):
        weight = np.exp(
            scores[path, range(len(path))].sum()
            + transitions[path[:-1], path[1:]].sum()
        )
        unary[path, range(len(path))] += weight
        for transition in itertools.pairwise(path):
            pairwise[transition] += weight
    return unary / unary[:, 0].sum(), pairwise / unary[:, 0].sum()


@pytest.mark.parametrize("width", [1, 2, 5, 64])
def test_forward_backward_matches_brute_force_marginals(width):
    rng = np.random.default_rng(width)
    sequences = [rng.normal(0, 2, (3, length)) for length in (6, 1, 7, 2)]
    transitions = rng.normal(0, 2, (3, 3))
    is_start = np.concatenate([np.arange(scores.shape[1]) == 0 for scores in sequences])
    posterior = forward_backward(np.hstack(sequences), transitions, is_start, width)
    unary, pairwise = zip(
        *(brute_force_marginals(scores, transitions) for scores in sequences)
    )
    np.testing.assert_allclose(posterior.labels, np.hstack(unary), atol=1e-10)
    np.testing.assert_allclose(posterior.steps, sum(pairwise), atol=1e-10)


def test_split_words_finds_letter_sequences_in_any_case_and_script():
    words = split_words(["😀 Été, ÉTÉ1x", "", "да"])
    assert list(zip(words.text, words.start, words.end, words.entry)) == [
        (0, 2, 5, 0),
        (0, 7, 10, 0),
        (0, 11, 12, 1),
        (2, 0, 2, 2),
    ]


def test_detects_language_switch_at_word_boundary(spark, model):
    north = random_text("a", 30)
    south = random_text("b", 10, "south")
    row = with_language(documents(spark, [f"{north} {south} {north}"]), model).first()
    offset = len(north) + len(south) + 2
    spans = [
        ("north", 0, len(north)),
        ("south", len(north) + 1, offset - 1),
        ("north", offset, offset + len(north)),
    ]
    assert row.language_spans == spans
    assert (row.language, row.language_score) == (
        "north",
        pytest.approx(6 / 7, abs=0.02),
    )


def test_unknown_word_inherits_language_from_context(model):
    assert np.all(model.transitions.argmax(axis=1) == np.arange(3))
    for language in SYLLABLES:
        ((predicted, _, spans),) = model.identify(
            [f"{random_text(1, 5, language)} qqq {random_text(2, 5, language)}"]
        )
        assert (predicted, len(spans)) == (language, 1)


def test_handles_edge_case_rows(spark, model):
    result = with_language(
        make_edge_case_documents(spark).withColumn("language", F.lit(7)), model
    )
    actual = collect_by_id(result, "language", "language_score")
    assert result.count() == len(EDGE_CASE_ROWS)
    assert actual[1] == actual[2] == actual[3] == ("und", 0)
    assert actual[4] == ("north", pytest.approx(1, abs=0.01))
    assert [language for language, _, _ in model.identify(["12 + 3", "́"])] == [
        "und",
        "und",
    ]
    assert list(model.identify([""])) == [("und", 0, [])]
    assert with_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([("1 2", "north")], "und"), ([("a b", "east")], "east")],
)
def test_trains_on_empty_or_minimal_data(spark, rows, expected):
    assert (
        next(fit_languages(make_labelled_df(spark, rows)).identify(["word"]))[0]
        == expected
    )


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    df = make_labelled_df(
        spark,
        [
            (random_text(seed, 10), "rare" if seed < 8 else "common")
            for seed in range(2000)
        ],
        "label",
    )
    sample = balanced_sample(df, max_rows=60, max_bytes=4000)
    assert len(sample.texts) <= 60 and sum(map(len, sample.texts)) <= 4000
    assert sample.labels.count("rare") == 8 and sample.population == {
        "rare": 8,
        "common": 1992,
    }
    assert balanced_sample(df.repartition(5), max_rows=60, max_bytes=4000) == sample


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    masked_df = docs.withColumn(
        "lang", F.when(is_held_out, "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(predictions) == docs.where(is_held_out).count()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.97
