"""As-of joins and lag/lead lookups that avoid range joins and handle skewed keys.

Each key's rows are sorted by time, and a window function finds each row's neighbour. A hot key is range-partitioned by
time into roughly equal *slices*, which are sorted by separate tasks. Anything a slice needs from the others, such as
their last event, is computed as a small aggregate and replicated to it beforehand.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.sizing import fits_broadcast, filter_hot_keys, sample_rows
from tradelens.sources.scratch import materialize, materialize_small

# Slices are hash-partitioned and can collide, so a hot key gets several times the slices that its size alone requires.
_SLICE_FACTOR = 8
# Replicated rows grow quadratically with slice count. At this cap, a key with a third of all rows has 0.02% per slice.
_MAX_SLICES = 2048


def _compute_slice_boundaries(
    rows: DataFrame, key: str, at: str
) -> tuple[DataFrame | None, int]:
    """Return each hot key's split points (`_starts`), taken from sample quantiles, and the maximum slice count."""
    if fits_broadcast(rows):
        return None, 1
    sample = materialize(sample_rows(rows.select(key, at)))
    hot_keys = filter_hot_keys(sample.groupBy(key).count(), [key])
    hot_keys = hot_keys.withColumn(
        "_slices", F.least(F.col("_slices") * _SLICE_FACTOR, F.lit(_MAX_SLICES))
    )
    max_slices = hot_keys.agg(F.max("_slices")).first()[0]
    if max_slices is None:
        return None, 1
    probabilities = F.expr(
        f"array({', '.join(f'{i / max_slices}D' for i in range(max_slices))})"
    )
    quantiles = (
        sample.join(F.broadcast(hot_keys), key)
        .groupBy(key, "_slices")
        .agg(F.percentile_approx(at, probabilities))
    )
    boundaries = f"transform(sequence(1, _slices - 1), n -> times[n * {max_slices} div _slices]) AS _starts"
    boundaries = quantiles.toDF(key, "_slices", "times").selectExpr(key, boundaries)
    # Running count of slices that share the same start timestamp.
    tie_counts = F.expr(
        "transform(_starts, (start, n) -> int(n + 2 - array_position(_starts, start)))"
    )
    return materialize_small(boundaries.withColumn("_ties", tie_counts)), max_slices


def _with_slices(rows: DataFrame, key: str, at: str) -> DataFrame:
    """Add `_slices`, the slice count for the row's key, and `_slice`, the zero-based slice index in time order.

    `_burst` flags rows at a timestamp where multiple slices start. These rows are hash-distributed across those slices.
    """
    boundaries, max_slices = _compute_slice_boundaries(rows, key, at)
    if boundaries is None:
        return rows.withColumns(
            {"_slices": F.lit(1), "_slice": F.lit(0), "_burst": F.lit(False)}
        )

    sliced = rows.join(F.broadcast(boundaries), key, "left").withColumn(
        "_slice", F.lit(0)
    )
    # Unroll the binary search so that it stays within Spark's generated code.
    for bit in reversed(range((max_slices - 1).bit_length())):
        at_or_after_boundary = f"get(_starts, _slice + {2**bit - 1}) <= {at}"
        sliced = sliced.withColumn(
            "_slice", F.expr(f"_slice + if({at_or_after_boundary}, {2**bit}, 0)")
        )
    sliced = sliced.withColumn(
        "_choices", F.expr(f"if(get(_starts, _slice - 1) = {at}, _ties[_slice - 1], 1)")
    )
    return sliced.selectExpr(
        *rows.columns,
        "nvl(array_size(_starts), 0) + 1 AS _slices",
        f"_slice - pmod(hash({', '.join(rows.columns)}), _choices) AS _slice",
        "_choices > 1 AS _burst",
    )


def _propagate_slice_aggregates(
    sliced: DataFrame, key: str, agg_exprs: Sequence[Column], forward: bool
) -> DataFrame:
    """Aggregate each slice of a hot key and replicate the result to all of its later (`forward`) or earlier slices.

    A slice's `_burst` rows are aggregated separately and replicated in both directions.
    """
    aggregates = (
        sliced.where("_slices > 1")
        .groupBy(key, "_slices", "_slice", "_burst")
        .agg(*agg_exprs)
    )
    # Filtering rows on `_slice` instead would make Spark inline the binary search, doubling its size at every step.
    is_target = f"if(_burst, other != _slice, other {'>' if forward else '<'} _slice)"
    return aggregates.withColumn(
        "_slice",
        F.explode(F.expr(f"filter(sequence(0, _slices - 1), other -> {is_target})")),
    )


def join_latest(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    at: str,
    order_by: Sequence[str],
    within: timedelta | None = None,
) -> DataFrame:
    """Left-join each row to its key's latest event at or before the row's timestamp `at`, at most `within` earlier.

    `order_by` lists the event timestamp column followed by any tie-breakers. The inputs must share no column name
    except `key`. Large inputs are also scanned for hot keys, so materialize them first if they are costly to compute.
    """
    return _asof_join(rows, events, key, at, order_by, within, forward=True)


def join_next(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    at: str,
    order_by: Sequence[str],
    within: timedelta | None = None,
) -> DataFrame:
    """Like `join_latest`, but match the first event at or after the row's timestamp, at most `within` later."""
    return _asof_join(rows, events, key, at, order_by, within, forward=False)


def _asof_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    at: str,
    order_by: Sequence[str],
    within: timedelta | None,
    forward: bool,
) -> DataFrame:
    """Union rows and events, then forward-fill (`forward`) or backward-fill the nearest event onto each row."""
    event_time = order_by[0]
    event_struct = F.struct(*order_by, *events.drop(key, *order_by).columns)
    event_rows = events.select(
        key, F.col(event_time).alias(at), event_struct.alias("_event")
    )
    sliced = _with_slices(
        rows.unionByName(event_rows, allowMissingColumns=True), key, at
    )

    agg_fn, sort_order = (
        (F.max, F.asc_nulls_last) if forward else (F.min, F.desc_nulls_last)
    )
    boundary_aggs = [agg_fn(name).alias(name) for name in (at, "_event")]
    boundary_events = _propagate_slice_aggregates(
        sliced.where("_event IS NOT NULL"), key, boundary_aggs, forward
    )

    slice_window = Window.partitionBy(key, "_slice").orderBy(
        sort_order(at), sort_order("_event")
    )
    fill_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        sliced.unionByName(boundary_events, allowMissingColumns=True)
        .withColumn("_match", F.last("_event", ignorenulls=True).over(fill_window))
        .where("_event IS NULL")
    )
    if within is not None:
        within_tolerance = F.abs(F.col(at) - F.col("_match")[event_time]) <= F.lit(
            within
        )
        matched = matched.withColumn(
            "_match", F.when(within_tolerance, F.col("_match"))
        )
    return matched.select(*rows.columns, "_match.*")


def with_neighbour(
    rows: DataFrame, key: str, at: str, value_col: str, output_col: str, step: int
) -> DataFrame:
    """Add the per-key lag (`step` -1) or lead (`step` 1) of `value_col` as `output_col`. `at` must be unique per key."""
    if step not in (-1, 1):
        raise ValueError(f"step must be -1 or 1, not {step}")
    sliced = _with_slices(rows, key, at)
    agg_fn = F.max_by if step < 0 else F.min_by
    boundary_aggs = [
        agg_fn(column, at).alias(column) for column in dict.fromkeys((at, value_col))
    ]
    boundary_rows = _propagate_slice_aggregates(
        sliced, key, boundary_aggs, forward=step < 0
    ).withColumn("_guest", F.lit(True))
    return (
        sliced.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.lead(value_col, step).over(Window.partitionBy(key, "_slice").orderBy(at)),
        )
        .where("_guest IS NULL")
        .select(*rows.columns, output_col)
    )
