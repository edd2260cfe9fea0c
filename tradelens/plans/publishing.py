"""Helpers for publishing, displaying and summarizing job reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradelens.concurrency import run_concurrently
from tradelens.functions import ColumnOrName
from tradelens.sources.parquet import replace_parquet

_ALL_ROWS = 2**31 - 1


@dataclass(frozen=True)
class Report:
    """A report definition: its build function, sort order and whether it is small enough to print."""

    build: Callable[[], DataFrame]
    order_by: Sequence[ColumnOrName] = ()
    show: bool = False

    def ordered(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.order_by) if self.order_by else df


def show(df: DataFrame, max_rows: int | None = None) -> None:
    """Print up to `max_rows` rows (all by default) without truncating values."""
    df.show(_ALL_ROWS if max_rows is None else max_rows, truncate=False)


def publish_reports(
    spark: SparkSession, reports: Mapping[str, Report], target: str
) -> dict[str, DataFrame]:
    """Overwrite `<target>/<name>` for each report, print those with `show` set and return the published tables."""

    def write_report(name: str, report: Report) -> DataFrame:
        return replace_parquet(report.ordered(report.build()), f"{target}/{name}")

    published = run_concurrently(
        spark,
        {name: partial(write_report, name, report) for name, report in reports.items()},
    )
    for name, report in reports.items():
        if report.show:
            print(name)
            show(report.ordered(published[name]))
    return published


def combine_findings(spark: SparkSession, *findings: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row column-wise into a single row. Empty DataFrames produce nulls."""
    struct_cols = [
        df.selectExpr("struct(*)").scalar().alias(f"part_{i}")
        for i, df in enumerate(findings)
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(*struct_cols)
        .select(*[f"part_{i}.*" for i in range(len(findings))])
    )
