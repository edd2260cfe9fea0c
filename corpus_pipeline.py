"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables, and processes the full output of the previous stage. All stages except the last preserve the input
columns. Null and empty texts pass through, as do rows with a null id; duplicate rows are deduplicated. Empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import decontamination, lines, near_duplicates, packing, toxicity
from tradelens.llm.queries import packing_report, read_table, toxicity_model
from tradelens.session import build_session
from tradelens.sources import filesystem
from tradelens.sources.parquet import replace_parquet
from tradelens.sources.scratch import discard_scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents flagged as toxic by a classifier trained on the `labels` table."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` for modified texts. Null texts stay null."""
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cleaned = lines.with_lines_deduplicated(wrapped_df, lines.index_lines(docs))
    updated = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(
        F.when(F.col("n_dropped") > 0, updated).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the position of each chunk in sequences of 1,024 tokens."""
    return packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_training_data(
    spark: SparkSession, sf_dir: str, target: str, tokenizer_file: str
) -> dict[str, int]:
    """Write each cleaning stage's output to `<target>/<stage>` and the packed token ids to `<target>/sequences`.

    An output directory appears only once fully written, and stages with existing output are skipped. An interrupted
    run therefore resumes where it stopped, and new input needs a new target. Returns the row count of each output.
    """

    def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return packing.assemble_sequences(
            packing.with_placement(packing.tokenize_and_split(docs, tokenizer_file))
        )

    df = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in [*STAGES[:-1], ("sequences", build_sequences)]:
        output_dir = f"{target}/{name}"
        if not filesystem.exists(spark, output_dir):
            replace_parquet(stage(spark, df, sf_dir), output_dir)
        df = spark.read.parquet(output_dir)
        row_counts[name] = df.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target",
        help="folder for the results; a stopped run resumes from what it holds",
    )
    parser.add_argument("--tokenizer", required=True, help="the tokenizer's JSON file")
    args = parser.parse_args(argv)
    with build_session("corpus-pipeline") as spark:
        try:
            row_counts = write_training_data(
                spark, args.source, args.target, args.tokenizer
            )
        finally:
            discard_scratch(spark)
    for name, count in row_counts.items():
        print(f"{name}: {count} rows")


if __name__ == "__main__":
    main()
