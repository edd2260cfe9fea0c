"""Exact ranks and running totals over groups of any size.

A window function sorts a whole group in one task. Here rows are instead range-partitioned into roughly equal parts.
Each partition is scanned by its own task and then offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName
from tradelens.functions.money import zero_if_null
from tradelens.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each named measure's running total, including the current row, and its group total as `<name>_total`.

    Measures must be non-null integers or decimals with a scale of at most 8. `order_by` must be unique within a group;
    ending it with an id also lets a heavily tied value spread across several partitions.
    """
    ordered = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    # Range boundaries are sampled. Materialize so that both reads below see the same partitions.
    partitioned = materialize(
        ordered.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_group", F.struct(*by) if by else F.lit(0))

    subtotals = partitioned.groupBy("_range", "_group").agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        "_range",
        "_group",
        *[
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    cumulative_window = (
        Window.partitionBy("_range", "_group")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Leave one digit of precision spare so Spark does not reduce the scale when adding two sums.
    sum_types = {
        name: "bigint" if dtype == "bigint" else "decimal(37,8)"
        for name, dtype in subtotals.dtypes
    }
    running_totals = {
        name: F.col(f"_before_{name}").cast(sum_types[name])
        + F.sum(value).over(cumulative_window).cast(sum_types[name])
        for name, value in measures.items()
    }
    with_totals = partitioned.join(offsets, ["_range", "_group"]).withColumns(
        running_totals
    )
    return with_totals.select(
        *df.columns, *measures, *[f"{name}_total" for name in measures]
    )


def with_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "rank"
) -> DataFrame:
    """Add each row's 1-based rank in the given order."""
    return with_running_totals(df, order_by, {output_col: F.lit(1)}).drop(
        f"{output_col}_total"
    )
