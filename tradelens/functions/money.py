"""Exact decimal arithmetic for money, counts and ratios.

Spark reduces the scale of any decimal result whose precision would exceed 38 digits. Subtracting two totals then
loses the eighth decimal place, and rounding a quotient rounds twice. These helpers keep every intermediate value exact.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,8)"


def total(value: ColumnOrName) -> Column:
    """Return the exact sum, or null if there are no non-null values."""
    return F.sum(value).cast(MONEY_TYPE)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Return the exact sum over rows matching `condition`, or 0 if none match."""
    return zero_if_null(total(F.when(condition, as_column(value))))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def exact_subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left - right`, preserving all eight decimal places."""
    return as_column(left).cast("decimal(37,8)") - as_column(right).cast(
        "decimal(37,8)"
    )


def round_half_up(value: ColumnOrName, scale: int) -> Column:
    """Round to `scale` decimal places, with ties rounded away from zero."""
    return F.round(value, scale).cast(f"decimal(38,{scale})")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the exact quotient rounded once, with ties away from zero, or null if the denominator is 0.

    Subtracting the remainder first makes the division exact and truncates the quotient to `scale + 1` decimal places,
    which is all that rounding needs. The operand type is the widest that keeps each step within 38 digits.
    """
    operand_type = f"decimal({36 - scale},8)"
    dividend = as_column(numerator).cast(operand_type)
    divisor = as_column(denominator).cast(operand_type)
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal(1).scaleb(-scale - 1)))
    return round_half_up(F.try_divide(dividend - remainder, divisor), scale)


def rounded_percent(part: ColumnOrName, whole: ColumnOrName, scale: int = 1) -> Column:
    """Return `part` as a percentage of `whole`, rounded once from the exact ratio, or null if `whole` is 0."""
    return (rounded_ratio(part, whole, scale + 2) * 100).cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is 0."""
    return safe_divide(as_column(part).cast("double") * 100, whole)
