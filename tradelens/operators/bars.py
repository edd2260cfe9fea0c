"""Open, high, low and close (OHLC) price bars."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of
from tradelens.functions.money import safe_divide, round_half_up, total

PRICE_FLOOR = 1e-6


def ohlc_aggregates(*order_by: str) -> list[Column]:
    """Return OHLC aggregates of `price`. They support partial aggregation, so no task has to sort a whole bar."""
    tick = F.struct(*order_by, "price")
    return [
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
    ]


def daily_bars_from_trades(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate exchange trades into daily bars for known assets, with volume and volume-weighted average price."""
    valid_trades = trades.where("price > 0 AND qty > 0 AND amount > 0")
    bars = valid_trades.groupBy(
        F.col("base_asset_id").alias("asset_id"), date_of("ts").alias("kline_date")
    ).agg(
        *ohlc_aggregates("ts", "trade_id"),
        total("qty").alias("volume"),
        F.count("*").alias("trades"),
        safe_divide(F.sum("amount"), F.sum("qty")).alias("vwap"),
    )
    return bars.join(assets, "asset_id", "left_semi")


def bars_from_returns(
    daily_returns: DataFrame, assets: DataFrame, floor: float = PRICE_FLOOR
) -> DataFrame:
    """Compound daily returns into gapless bars that start at each asset's listing price and never close below `floor`.

    `daily_returns` has `asset_id`, `kline_date`, `volume` and three positive multipliers: `growth` scales the open to
    the close, `up` scales the larger of the two to the high, and `down` scales the smaller to the low.

    Each floored close is the next day's open, but this recurrence has a closed form. The log price is a random walk
    reflected at the floor: the unconstrained walk, shifted up by however far its running minimum is below the floor.
    """
    asset_window = Window.partitionBy("asset_id").orderBy("kline_date")
    cumulative_window = asset_window.rowsBetween(Window.unboundedPreceding, 0)
    with_start_price = daily_returns.join(
        assets.select("asset_id", F.col("start_price").cast("double")), "asset_id"
    )
    with_cumulative_return = with_start_price.withColumn(
        "walk", F.sum(F.log("growth")).over(cumulative_window)
    )
    log_offset = F.greatest(
        F.log("start_price"), math.log(floor) - F.min("walk").over(cumulative_window)
    )
    with_close = with_cumulative_return.withColumn(
        "close_price", F.greatest(F.exp(log_offset + F.col("walk")), F.lit(floor))
    )
    with_open = with_close.withColumn(
        "open_price", F.coalesce(F.lag("close_price").over(asset_window), "start_price")
    )
    return with_open.select(
        "asset_id",
        "kline_date",
        "open_price",
        (F.greatest("open_price", "close_price") * F.col("up")).alias("high_price"),
        (F.least("open_price", "close_price") * F.col("down")).alias("low_price"),
        "close_price",
        round_half_up("volume", 4).alias("volume"),
    )
