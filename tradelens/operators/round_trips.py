"""Detect accounts that buy and sell the same asset within a short interval, a sign of inflated turnover.

A trade is reversed if the nearest opposite-side trade, before or after, is within the time limit. This needs only a
sort rather than a self-join, with windows partitioned by user, asset and time bucket (`slot`). Rows with a null amount
are marker rows: they carry the timestamp of an opposite-side trade and are excluded from the aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code
from tradelens.functions.dates import time_bucket
from tradelens.functions.money import percent, total, sum_if
from tradelens.operators.sizing import detect_skewed_keys
from tradelens.sources.schema import SIDES

# Slot width in multiples of the time limit. Only trades within the limit of a boundary add a marker to the adjacent slot.
_LIMITS_PER_SLOT = 20

_SLOT = ["user_id", "base_asset_id", "slot"]


def round_trip_accounts(trades: DataFrame, limit_seconds: int = 60) -> DataFrame:
    """Return users with trades reversed within `limit_seconds`, and those trades' share of the user's turnover."""
    if limit_seconds < 1:
        raise ValueError(f"limit_seconds must be at least 1, not {limit_seconds}")
    limit = F.lit(timedelta(seconds=limit_seconds))
    ts = F.col("ts")
    first_slot, trade_slot, last_slot = (
        time_bucket(t, limit_seconds * _LIMITS_PER_SLOT)
        for t in (ts - limit, ts, ts + limit)
    )
    timeline = (
        trades.where((F.col("amount") > 0) & has_code("side", *SIDES))
        .select(
            "*",
            has_code("side", "BUY").alias("is_buy"),
            F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
        )
        .select(
            *_SLOT,
            ts,
            "is_buy",
            F.when(F.col("slot") == trade_slot, F.col("amount")).alias("amount"),
        )
    )
    slot_window = Window.partitionBy(*_SLOT, "salt").orderBy(ts)

    def has_trade_within_limit(side_predicate: str) -> Column:
        prev_ts = F.expr(f"lag(if({side_predicate}, ts, NULL)) IGNORE NULLS").over(
            slot_window
        )
        next_ts = F.expr(f"lead(if({side_predicate}, ts, NULL)) IGNORE NULLS").over(
            slot_window
        )
        return (prev_ts >= ts - limit) | (next_ts <= ts + limit)

    is_reversed = F.when(
        F.col("is_buy"), has_trade_within_limit("NOT is_buy")
    ).otherwise(has_trade_within_limit("is_buy"))
    accounts = (
        _salt_skewed_slots(timeline, limit_seconds)
        .withColumn("is_reversed", is_reversed)
        .where("amount IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("trades"),
            F.count_if("is_reversed").alias("reversed_trades"),
            sum_if(F.col("is_reversed"), "amount").alias("reversed_gmv"),
            total("amount").alias("gmv"),
        )
    )
    return (
        accounts.where("reversed_trades > 0")
        .withColumn("reversed_pct", percent("reversed_gmv", "gmv"))
        .drop("gmv")
    )


def _salt_skewed_slots(timeline: DataFrame, limit_seconds: int) -> DataFrame:
    """Add a `salt` column that distributes the trades of a skewed slot across multiple tasks.

    Each salt value also gets marker rows for the first and last trade of each side in every `limit_seconds` bucket. If
    any opposite-side trade is within the limit, then so is one of those markers.
    """
    skewed_slots = detect_skewed_keys(timeline, _SLOT)
    if skewed_slots is None:
        return timeline.withColumn("salt", F.lit(0))

    num_slices = F.col("_slices")
    with_slice_counts = timeline.join(F.broadcast(skewed_slots), _SLOT, "left")
    markers = (
        with_slice_counts.where(num_slices.isNotNull())
        .groupBy(*_SLOT, num_slices, "is_buy", time_bucket("ts", limit_seconds))
        .agg(F.array(F.min("ts"), F.max("ts")).alias("ends"))
        .select(*_SLOT, num_slices, "is_buy", F.explode("ends").alias("ts"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_slices - 1)))
    )
    salted = with_slice_counts.withColumn(
        "salt", F.spark_partition_id() % F.coalesce(num_slices, F.lit(1))
    )
    return salted.unionByName(markers, allowMissingColumns=True)
