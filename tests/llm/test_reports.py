"""Tests for the built-in corpus reports and the corpus pipeline."""

import os

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    benchmark,
    collect_by_id,
    make_edge_case_documents,
    random_text,
    replace_words,
    table,
)
from tradelens.llm import queries
from tradelens.sources.scratch import materialize

QUERIES_WITH_SQL = [
    queries.deduplicated_lines,
    queries.benchmark_overlap,
    queries.near_duplicate_groups,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_span_reports_count_and_hash_rule_matches(spark, tmp_path):
    # The email address and key are synthetic.
    text = "Dear Jane Doe, 1.2.3.4@example.org has token=q7Rv2XmK9pLw4ZtB8nYc3HdJ"
    table(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    digests = spark.sql(
        "SELECT sha2('email:15:34,ip:15:22', 256), sha2('assign:39:69', 256)"
    ).first()
    expected_pii_row = (1, 1, 1, 0, 0, digests[0], "person:5:13,email:15:34,ip:15:22")
    assert queries.personal_data_spans(spark, str(tmp_path)).collect() == [
        expected_pii_row
    ]
    expected_secret_row = (1, 1, 0, 0, digests[1], "assign:39:69,entropy_mixed:45:69")
    assert queries.secret_spans(spark, str(tmp_path)).collect() == [expected_secret_row]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a synthetic corpus: IDs 100-199 are clean, 200-239 toxic, and 300+ cover each later stage."""
    data_dir = tmp_path_factory.mktemp("corpus")
    footer = random_text("footer", 60)
    eval_text = random_text("item", 15)
    rows = [
        (doc_id, random_text(doc_id, 60) + " nincompoop" * 3 * (doc_id >= 200))
        for doc_id in range(100, 240)
    ]
    rows += [
        (doc_id, f"{random_text(doc_id, 60)}\n{footer}") for doc_id in range(301, 306)
    ]
    # Document 300 only becomes a near-duplicate after line deduplication removes its footer.
    rows += [
        (300, f"{replace_words(random_text(100, 60), 59)}\n{footer}"),
        (310, f"{random_text(310, 30)} {eval_text.upper()}"),
    ]
    docs = table(spark, rows).unionByName(
        make_edge_case_documents(spark), allowMissingColumns=True
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    label_rows = [(doc_id, int(doc_id >= 200)) for doc_id in range(100, 235)]
    table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark(spark, [(1, eval_text)]).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs = input_docs = queries.read_table(spark, planted_dir, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = set(collect_by_id(docs, "n_chars"))
        docs = materialize(stage(spark, docs, planted_dir))
        dropped_ids[name] = ids_before - set(collect_by_id(docs, "n_chars"))
        assert docs.dtypes == input_docs.dtypes
    assert dropped_ids == {
        "toxicity": set(range(200, 240)),
        "line_dedup": set(),
        "near_dedup": {300},
        "decontamination": {310},
    }
    rows_by_id = collect_by_id(docs, "text", "n_chars", "n_lines")
    assert (
        rows_by_id[301] == (random_text(301, 60), len(random_text(301, 60)), None)
        and "\n" in rows_by_id[305][0]
    )
    assert rows_by_id[1] == (None, None, "n_lines")
    pieces_df = corpus_pipeline.pack(spark, docs, planted_dir)
    assert (
        pieces_df.where("start = 0").count()
        == docs.count()
        == 100 + 5 + len(set(EDGE_CASE_ROWS))
    )


def test_pipeline_handles_empty_tables(spark, planted_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, planted_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    table(spark, [(doc_id, " a" * 599) for doc_id in range(8)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    stage_calls = []

    def make_filter(condition):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.where(condition)

        return stage

    def run_pipeline(condition):
        stages = [
            ("first", make_filter("doc_id > 0")),
            ("second", make_filter(condition)),
            corpus_pipeline.STAGES[-1],
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.write_training_data(
            spark, str(tmp_path), f"{tmp_path}/out", tokenizer_file
        )

    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline("assert_true(doc_id < 7, 'stopped midway') IS NULL")
    assert run_pipeline("doc_id > 2") == {"first": 7, "second": 5, "sequences": 3}
    assert stage_calls.count("doc_id > 0") == 1
    sequences = (
        spark.read.parquet(f"{tmp_path}/out/sequences").orderBy("sequence_id").collect()
    )
    assert [row.lengths for row in sequences] == [
        [600, 424],
        [176, 600, 248],
        [352, 600],
    ]
    assert [row.doc_ids for row in sequences] == [[3, 4], [4, 5, 6], [6, 7]]
