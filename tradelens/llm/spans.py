"""Helpers for span arrays. Each span has a `kind`, `start` and exclusive `end` in code points, and a `by_rule` flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


def by_rule(spans: ColumnOrName) -> Column:
    """Filter to rule-based spans, excluding model-based and statistical detections."""
    return F.filter(spans, lambda span: span["by_rule"])


def count_spans(spans: ColumnOrName, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
