"""Exact quantiles and equal-frequency buckets without a global sort.

A histogram locates the narrow bin containing each target rank, and only that bin's rows are sorted. Buckets are then
assigned by comparing every row with the few boundary rows, which requires no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tradelens.functions.stats import signed_log
from tradelens.operators.joins import lookup_join
from tradelens.operators.ranking import with_running_totals
from tradelens.sources.scratch import materialize, materialize_small

# Bins with more rows than this are sorted across multiple tasks.
ROWS_PER_TASK = 500_000

# Maps a group's size to its 1-based target ranks.
RankFunction = Callable[[Column], Sequence[Column]]


def _log_bin(value: Column) -> Column:
    """Map a value to an order-preserving log bin. Each is 1.6% wider than the last, so about 11,000 cover all decimals."""
    return (signed_log(value.cast("double") * 1e8) * 64).cast("int")


def rows_at_ranks(
    df: DataFrame,
    order_by: Sequence[str],
    rank_fn: RankFunction,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's `order_by` values at the target ranks, in ascending order; `cut` indexes those ranks from 0.

    The first `order_by` column must be numeric and finite; rows where it is null are excluded. An out-of-range rank
    yields no row. Bins widen away from zero, so it is much cheaper to order by an age than by a date's day number.
    """
    bin_key = F.struct(*by, _log_bin(F.col(order_by[0])).alias("_no")).alias("_bin")
    binned = df.where(F.isnotnull(order_by[0])).select(bin_key, *order_by)

    window = Window.partitionBy(*[f"_bin.{name}" for name in by])
    row_count = F.col("count")
    counts = {
        "_before": F.sum(row_count).over(window.orderBy("_bin._no")) - row_count,
        "_all": F.sum(row_count).over(window),
    }
    histogram = binned.groupBy("_bin").count().withColumns(counts)
    target_bins = materialize_small(
        histogram.select(
            "*", F.posexplode(F.array(*rank_fn(F.col("_all")))).alias("cut", "_rank")
        )
        .selectExpr("_bin", "cut", "count", "_rank - _before AS _wanted")
        .where("_wanted BETWEEN 1 AND count")
    )

    candidates = lookup_join(binned, target_bins, "_bin").select(
        "_bin.*", "cut", "_wanted", *order_by
    )
    if target_bins.where(row_count > ROWS_PER_TASK).isEmpty():
        row_num = F.row_number().over(Window.partitionBy(*by, "cut").orderBy(*order_by))
        matched = candidates.withColumn("_place", row_num).where("_place = _wanted")
    else:
        value_counts = candidates.groupBy(*candidates.columns).count()
        cumulative_counts = with_running_totals(
            value_counts, order_by, {"_place": row_count}, [*by, "cut"]
        )
        matched = cumulative_counts.where(
            "_wanted BETWEEN _place - count + 1 AND _place"
        )
    return matched.select(*by, "cut", *order_by)


def quantile_rank(size: Column, quantile: float) -> Column:
    """Return ceil(`size` * `quantile`), using decimal arithmetic so that 7% of 100 is exactly 7."""
    return F.ceil(size * F.lit(Decimal(str(quantile)))).cast("bigint")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one column per named quantile q: the value at rank ceil(q * n) among each group's n values."""
    quantile_rows = rows_at_ranks(
        df,
        [value_col],
        lambda size: [quantile_rank(size, q) for q in quantiles.values()],
        by,
    )
    return quantile_rows.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("cut") == index, F.col(value_col))).alias(name)
            for index, name in enumerate(quantiles)
        ]
    )


def with_rank_buckets(
    df: DataFrame, measures: Mapping[str, Column], key: str, rank_fn: RankFunction
) -> DataFrame:
    """Add a 1-based bucket number for each named measure, based on the row's rank.

    Rows are ranked by ascending measure, with ties broken by the unique numeric `key`. `rank_fn` returns the inclusive
    upper rank of every bucket but the last. Rows with a null measure are not ranked and get a null bucket.
    """
    materialized = materialize(df.withColumns(dict(measures)))
    # Unpivot to one row per measure. Each keeps its own typed column, since a common decimal type is far slower to sort.
    stack_args = [
        f"'{name}', double({name}), "
        + ", ".join(other if other == name else "NULL" for other in measures)
        for name in measures
    ]
    stacked = materialized.selectExpr(
        f"stack({len(measures)}, {', '.join(stack_args)}) AS (_measure, _roughly, {', '.join(measures)})",
        key,
    )
    boundaries = rows_at_ranks(
        stacked, ["_roughly", *measures, key], rank_fn, ["_measure"]
    ).collect()

    def to_literal(row: Row, column: str) -> str:
        return f"CAST('{row[column]}' AS {materialized.schema[column].dataType.simpleString()})"

    def assign_bucket(name: str) -> Column:
        increments = [
            f" + int(if({name} = {to_literal(boundary, name)}, {key} > {to_literal(boundary, key)}, {name} > {to_literal(boundary, name)}))"
            for boundary in boundaries
            if boundary["_measure"] == name
        ]
        return F.expr(f"if({name} IS NULL, NULL, 1{''.join(increments)})")

    return materialized.withColumns({name: assign_bucket(name) for name in measures})


def with_ntiles(
    df: DataFrame, measures: Mapping[str, Column], key: str, num_buckets: int
) -> DataFrame:
    """Add SQL's `ntile(num_buckets)` for each named measure: equal-sized buckets, with any remainder in the first ones."""

    def get_boundary_ranks(size: Column) -> list[Column]:
        bucket_size = F.call_function("div", size, F.lit(num_buckets))
        remainder = size % num_buckets
        return [
            bucket_size * bucket + F.least(remainder, F.lit(bucket))
            for bucket in range(1, num_buckets)
        ]

    if num_buckets < 2:
        raise ValueError(f"tiles must be at least 2, not {num_buckets}")
    return with_rank_buckets(df, measures, key, get_boundary_ranks)
