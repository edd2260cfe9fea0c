"""Predicates for codes such as side, status and direction. Matching ignores case but does not trim whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName


def has_code(column: ColumnOrName, *codes: str) -> Column:
    """Return whether `column` matches one of `codes`, ignoring case. Null input returns null."""
    return F.upper(column).isin([code.upper() for code in codes])


def is_deposit() -> Column:
    """Return whether a cash movement is a deposit."""
    return has_code("direction", "DEPOSIT")
