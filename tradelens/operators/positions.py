"""FIFO positions and profit and loss (PnL) per trader and asset.

Under FIFO the n-th unit bought always matches the n-th unit sold, whichever came first. The open position therefore
consists of the most recent lots on the larger side, so trades never have to be matched individually.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code
from tradelens.functions.money import exact_subtract, zero_if_null, round_half_up, total
from tradelens.operators.joins import lookup_join
from tradelens.operators.ranking import with_running_totals
from tradelens.sources.schema import AMOUNT, SIDES
from tradelens.sources.scratch import materialize

_POSITION = ["user_id", "base_asset_id"]


def _split_notional(qty: Column, price: Column) -> Column:
    """Split qty * price, which exceeds the maximum decimal precision, into the value of whole `units` and the `rest`."""
    qty_fraction = (qty % 1).cast("decimal(8,8)")
    whole_units = exact_subtract(qty, qty_fraction).cast("decimal(28,0)")
    price_fraction = (price % 1).cast("decimal(8,8)")
    units_notional = exact_subtract(
        whole_units * (price - price_fraction).cast("decimal(12,0)"),
        -whole_units * price_fraction,
    )
    return F.struct(units_notional.alias("units"), (qty_fraction * price).alias("rest"))


def _sum_notional(notional: Column) -> Column:
    return F.struct(
        *[F.sum(notional[field]).alias(field) for field in ("units", "rest")]
    )


def _rounded_gain(proceeds: str, cost: str) -> Column:
    """Subtract two split notionals and round once to two decimal places. Nulls are treated as 0."""
    units = exact_subtract(
        zero_if_null(f"{proceeds}.units"), zero_if_null(f"{cost}.units")
    )
    rest = zero_if_null(f"{proceeds}.rest").cast("decimal(36,16)") - zero_if_null(
        f"{cost}.rest"
    ).cast("decimal(36,16)")
    floored_rest = F.floor(rest, 8)
    floored_gain = exact_subtract(units, -floored_rest)
    # Truncating towards zero at eight decimal places cannot change the rounded result.
    truncated = F.when(
        (floored_gain < 0) & (rest > floored_rest),
        exact_subtract(floored_gain, F.lit(Decimal("-1E-8"))),
    ).otherwise(floored_gain)
    return round_half_up(truncated, 2)


def get_mark_prices(assets: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Return each asset's latest positive close up to `as_of` (highest bar id on a tie), falling back to its start price."""
    valid_bars = bars.where((F.col("close_price") > 0) & (F.col("kline_date") <= as_of))
    closes = valid_bars.groupBy("asset_id").agg(
        F.max_by("close_price", F.struct("kline_date", "id")).alias("close")
    )
    asset_prices = assets.join(closes, "asset_id", "left")
    return asset_prices.selectExpr(
        "asset_id AS base_asset_id", "coalesce(close, start_price) AS mark_price"
    )


def trader_pnl(trades: DataFrame, mark_prices: DataFrame) -> DataFrame:
    """Compute net quantity (negative if short) and realised and unrealised PnL per user and asset in `mark_prices`.

    Uses buys and sells with a positive price and quantity, ordered by time and then id. Fees are reported, not deducted.
    """
    valid_trades = trades.where("price > 0 AND qty > 0").where(has_code("side", *SIDES))
    signed_trades = valid_trades.withColumn(
        "bought", F.when(has_code("side", "BUY"), F.col("qty")).otherwise(-F.col("qty"))
    )
    totals = signed_trades.groupBy(_POSITION).agg(
        F.count("*").alias("trades"),
        total("bought").alias("net_qty"),
        _sum_notional(_split_notional(F.col("bought"), F.col("price"))).alias("paid"),
        total("fee").alias("fee"),
    )
    positions = materialize(totals.join(mark_prices, "base_asset_id"))

    position_trades = lookup_join(
        signed_trades,
        positions.select(*_POSITION, "net_qty", "trades"),
        _POSITION,
        fact_count="trades",
    )
    open_side_trades = position_trades.where(F.signum("bought") == F.signum("net_qty"))
    lots = open_side_trades.select(
        *_POSITION, "ts", "trade_id", "price", "qty", "net_qty"
    )
    cumulative_lots = with_running_totals(
        lots, [F.desc("ts"), F.desc("trade_id")], {"since": F.col("qty")}, _POSITION
    )
    remaining_qty = F.least(
        F.col("qty"), exact_subtract(F.abs("net_qty"), exact_subtract("since", "qty"))
    )
    open_lots = cumulative_lots.withColumn("open_qty", remaining_qty).where(
        "open_qty > 0"
    )
    open_qty = F.expr("if(net_qty > 0, open_qty, -open_qty)").cast(AMOUNT)
    cost_basis = open_lots.groupBy(_POSITION).agg(
        _sum_notional(_split_notional(open_qty, F.col("price"))).alias("open_cost")
    )

    valuations = positions.join(cost_basis, _POSITION, "left").withColumn(
        "worth", _split_notional(F.col("net_qty"), F.col("mark_price"))
    )
    return valuations.select(
        *_POSITION,
        "trades",
        "net_qty",
        _rounded_gain("open_cost", "paid").alias("realised_pnl"),
        "mark_price",
        _rounded_gain("worth", "open_cost").alias("unrealised_pnl"),
        "fee",
    )
