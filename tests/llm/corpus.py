"""Builders for small test corpora. All text is synthetic, generated from syllables."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "th er on an ing ed st wh ly nd".split(),
    "south": "ci ón ña ez os ar ie ue ll mi".split(),
    "east": "жи да но ст ов ра ки ль ют ча".split(),
}
# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "text_hash count words line node group digest start end length seed spans score row piece rank n_lines".split()


def random_text(seed: object, n_words: int, language: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{mark}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)))


def benchmark(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


LONG_TEXT = random_text("long", 100_000)
DUPLICATE_TEXT = random_text("twice", 60)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, DUPLICATE_TEXT),
    (5, DUPLICATE_TEXT),
    (6, random_text("one text", 60)),
    (6, random_text("another text", 60)),
    (None, random_text("no id", 60)),
    (None, None),
    (-(2**63), "😀 ÀÉ   漢字 \x00 é"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, duplicate rows and ids, and problematic column names."""
    extra_columns = [f"'{name}' AS `{name}`" for name in (*CLASHING_COLUMNS, "a.b")]
    return table(spark, EDGE_CASE_ROWS).selectExpr("*", *extra_columns)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping each `doc_id` to one column's value, or to a tuple for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
