"""Tests for the toxicity classifier. The insults are synthetic test data."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tradelens.llm import queries
from tradelens.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, with_toxicity

INSULTS = ("blockhead", "nincompoop", "dunderpate")


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        random_text(doc_id, 60) + f" {INSULTS[doc_id % 3]}" * 2 * (doc_id % 5 == 0)
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (300, 1),
        *label_rows[:10],
    ]
    return fit_toxicity(
        documents(spark, [*texts, None]), labels(spark, label_rows + edge_case_labels)
    )


def test_generalizes_to_unseen_misspellings(model):
    clean_text = random_text("new", 40)
    typo_scores = model.score(
        [
            f"{clean_text} {word} {word}"
            for word in ("blockhed", "NINCOMPOOOP", "dundrpate")
        ]
    )
    assert (
        typo_scores.min()
        > THRESHOLD
        > model.score([clean_text, f"{clean_text} marmalade marmalade"]).max()
    )


def test_scores_long_text_without_truncation(model):
    assert (
        model.score([random_text("start", 20_000) + " blockhead" * 700])[0] > THRESHOLD
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scores = collect_by_id(with_toxicity(docs, model, "score"), "score")
    assert scores[1] == scores[2] == scores[3] and all(
        0 <= score < THRESHOLD for score in scores.values()
    )
    filtered_df = drop_toxic(
        docs.unionByName(docs.limit(1).withColumn("text", F.lit("blockhead"))), model
    )
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert with_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, 0)], [(0, 1), (1, 0), (2, 0), (3, 0), (4, 0)]]
)
def test_keeps_all_documents_when_labels_are_insufficient(spark, marks):
    docs = documents(spark, ["one", "two", "", "4", "five"])
    assert drop_toxic(docs, fit_toxicity(docs, labels(spark, marks))).count() == 5


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    rejection_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert rejection_rates[1] > 0.7 and rejection_rates[0] < 0.03
