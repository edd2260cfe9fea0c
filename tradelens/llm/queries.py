"""Predefined corpus reports: functions of `(spark, data_dir)` over the `documents`, `labels` and `benchmark` tables.

Large outputs such as texts and token ids are reported as digests. Where a query can be expressed in SQL, the adjacent
`<NAME>_SQL` constant is a simple reference implementation in DuckDB's dialect.
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (
    decontamination,
    language,
    lines,
    near_duplicates,
    packing,
    passages,
    pii,
    secret_scan,
    spans,
    toxicity,
)
from tradelens.llm.training import is_held_out

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _span_report(docs: DataFrame, column: str, rule_kinds: Sequence[str]) -> DataFrame:
    rule_spans = spans.by_rule(column)
    counts = [
        spans.count_spans(rule_spans, kind).alias(f"n_{kind}") for kind in rule_kinds
    ]
    digest = F.sha2(spans.format_spans(rule_spans), 256).alias("base_sha256")
    return docs.select(
        "doc_id", *counts, digest, spans.format_spans(column).alias("spans")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its monolingual spans. Training excludes the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.with_language(
        docs, language.fit_languages(docs.where(~is_held_out()))
    )
    prediction_cols = F.col("language").alias("lang_pred"), F.col(
        "language_score"
    ).alias("score")
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        *prediction_cols,
        F.size("language_spans").cast("long").alias("n_runs"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line deduplication per document. Long lines shared by five or more documents are kept only in the newest."""
    docs = _read_texts(spark, data_dir)
    deduplicated = lines.with_lines_deduplicated(docs, lines.index_lines(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS number FROM split),
keyed AS (SELECT *, regexp_replace({_ASCII_LOWER}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT keyed.*, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN frequent USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    docs = _read_texts(spark, data_dir)
    return _span_report(pii.with_pii(docs, pii.fit_pii(docs)), "pii", pii.RULE_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    report = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '{decontamination.WORD_PATTERN}') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_ASCII_LOWER}, '{decontamination.WORD_PATTERN}') AS words FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT len(passage) AS size FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + len(passage))) AS word FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the representative to keep."""
    groups = near_duplicates.find_near_duplicates(_read_texts(spark, data_dir))
    return groups.drop("text_hash").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
docs AS (SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS one FROM docs UNION SELECT doc_id, other FROM reachable JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the 25% holdout set."""
    return toxicity.fit_toxicity(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and thresholded prediction."""
    scored = toxicity.with_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir), "score"
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule-based matches."""
    return _span_report(
        secret_scan.with_secrets(_read_texts(spark, data_dir)),
        "secrets",
        list(secret_scan.RULES),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages of 50+ words that each document shares with others, and its text with later copies removed."""
    deduplicated = passages.with_passages_deduplicated(_read_texts(spark, data_dir))
    formatted_spans = F.array_join(
        F.transform(
            "repeats", lambda span: F.concat_ws(":", span["start"], span["end"])
        ),
        ",",
    )
    has_repeat = (F.col("n_repeated") > 0).alias("has_repeat")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_repeated",
        "n_removed",
        has_repeat,
        formatted_spans.alias("spans"),
        "text",
    )


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    return packing.packing_manifest(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for all documents, tokenised and packed into sequences of 1,024 tokens."""
    return packing_report(_read_texts(spark, data_dir))
