"""Statistical expressions that Spark SQL lacks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName, as_column

# Beyond this z-score the tail probability is below double precision; the series needs this many terms at the cutoff.
_TAIL_CUTOFF = 9.0
_SERIES_TERMS = 150


def two_sided_p_value(z: ColumnOrName) -> Column:
    """Return the two-sided standard normal p-value for `z`, accurate to about 1e-14. Null input returns null.

    Evaluates `Phi(x) = 1/2 + phi(x) * (x + x^3/3 + x^5/(3*5) + ...)` by Horner's rule. See Marsaglia, "Evaluating
    the Normal Distribution", Journal of Statistical Software 11(4), 2004.
    """
    x = F.abs(z)
    odd_numbers = F.sequence(F.lit(2 * _SERIES_TERMS + 1), F.lit(3), F.lit(-2))
    series = x * F.aggregate(
        odd_numbers, F.lit(1.0), lambda acc, n: 1 + acc * x * x / n
    )
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    return F.when(x >= _TAIL_CUTOFF, 0.0).when(
        x < _TAIL_CUTOFF, F.greatest(1 - 2 * density * series, F.lit(0.0))
    )


def mean_and_stddev(value: Column) -> Column:
    """Aggregate to a struct of `mean` and population standard `deviation`, both exact for constant input.

    Merging partial moments gives a constant column a standard deviation of about 1e-17, which would turn
    floating-point error into large z-scores.
    """
    double_value = value.cast("double")
    is_constant = F.min(double_value) == F.max(double_value)
    return F.struct(
        F.when(is_constant, F.min(double_value))
        .otherwise(F.avg(double_value))
        .alias("mean"),
        F.when(is_constant, 0.0)
        .otherwise(F.stddev_pop(double_value))
        .alias("deviation"),
    )


def signed_log(value: Column) -> Column:
    """Apply a signed `log1p` transform, which compresses heavy tails while preserving order."""
    return F.signum(value) * F.log1p(F.abs(value))


def seeded_hash(key: ColumnOrName, seed: int) -> Column:
    """Return a uniform 64-bit hash of `seed` and `key` that is deterministic across retries and reruns."""
    return F.xxhash64(F.lit(seed).cast("bigint"), as_column(key).cast("bigint"))
