"""Closing prices, the fee schedule, and conversion of raw fills into booked trades."""

from collections.abc import Mapping
from decimal import Decimal
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName, as_column
from tradelens.functions.codes import has_code
from tradelens.functions.dates import date_of
from tradelens.functions.money import rounded_ratio
from tradelens.operators.joins import lookup_join
from tradelens.sources.schema import AMOUNT, PRICE, SIDES

QUOTE_CURRENCY = "USDT"

# Fee rate per VIP level, in basis points of the trade amount.
FEE_SCHEDULE = MappingProxyType({0: 10, 1: 9, 2: 8, 3: 7, 4: 5, 5: 3})


def scheduled_fee(
    amount: ColumnOrName, vip_level: ColumnOrName, schedule: Mapping[int, int | Decimal]
) -> Column:
    """Compute the fee on `amount` for a VIP level, rounded to eight decimal places; null if the level has no rate."""
    rates = [
        F.when(as_column(vip_level) == level, Decimal(str(bps)).scaleb(-4))
        for level, bps in schedule.items()
    ]
    return F.round(as_column(amount) * F.coalesce(*rates), 8)


def attach_close_price(df: DataFrame, bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Add `trade_date`, `close_price` and `price_source` to rows that have `base_asset_id` and `ts`.

    The price is the non-zero close on the same date (`bar`), falling back to the asset's listing price (`start_price`)
    and then to null (`none`). Duplicate vendor bars for a date are resolved by keeping the highest id.
    """
    closes = (
        bars.where("close_price != 0")
        .groupBy(
            F.col("asset_id").alias("base_asset_id"),
            F.col("kline_date").alias("trade_date"),
        )
        .agg(F.max_by("close_price", "id").alias("_bar"))
    )
    listings = assets.select(
        F.col("asset_id").alias("base_asset_id"), F.col("start_price").alias("_listing")
    )
    with_date = df.withColumn("trade_date", date_of("ts"))
    priced = lookup_join(
        lookup_join(with_date, closes, ["base_asset_id", "trade_date"], "left"),
        listings,
        "base_asset_id",
        "left",
    )
    price_source = F.when(F.col("_bar").isNotNull(), "bar").when(
        F.col("_listing").isNotNull(), "start_price"
    )
    return priced.select(
        *with_date.columns,
        F.coalesce("_bar", "_listing").alias("close_price"),
        price_source.otherwise("none").alias("price_source"),
    )


def price_trades(
    fills: DataFrame,
    users: DataFrame,
    assets: DataFrame,
    bars: DataFrame,
    schedule: Mapping[int, int | Decimal] = FEE_SCHEDULE,
) -> DataFrame:
    """Deduplicate fills and book them as trades with a pair symbol, quantity and the fee for the user's VIP level.

    A missing price defaults to the day's close. Fills are dropped for unknown users or assets, stablecoins,
    levels without a rate, non-positive values, or a quantity or fee that overflows the trade table's column types.
    """
    valid_fills = fills.where(
        has_code("side", *SIDES) & F.col("ts").isNotNull() & (F.col("notional") > 0)
    )
    pairs = assets.where(~has_code("category", "stablecoin")).select(
        F.col("asset_id").alias("base_asset_id"),
        F.concat("symbol", F.lit(f"/{QUOTE_CURRENCY}")).alias("symbol"),
    )
    known_user_fills = lookup_join(
        valid_fills.drop("arrived_at"), users.select("user_id", "vip_level"), "user_id"
    )
    tradable = lookup_join(known_user_fills, pairs, "base_asset_id").distinct()
    priced = attach_close_price(tradable, bars, assets).withColumn(
        "price", F.coalesce("price", "close_price")
    )
    booked = priced.where("price > 0").select(
        "fill_id",
        "user_id",
        "base_asset_id",
        "symbol",
        F.upper("side").alias("side"),
        "price",
        rounded_ratio("notional", "price", 8).try_cast(AMOUNT).alias("qty"),
        F.col("notional").alias("amount"),
        scheduled_fee("notional", "vip_level", schedule).try_cast(PRICE).alias("fee"),
        "ts",
    )
    return booked.dropna(subset=["qty", "fee"])
