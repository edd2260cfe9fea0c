"""Risk checks for turnover outliers, duplicate trades, off-market prices and incorrect fees."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of, month_label, to_month_start
from tradelens.functions.money import (
    MONEY_TYPE,
    exact_subtract,
    percent,
    safe_divide,
    round_half_up,
    total,
)
from tradelens.functions.stats import mean_and_stddev
from tradelens.operators.joins import lookup_join
from tradelens.operators.pricing import FEE_SCHEDULE, scheduled_fee
from tradelens.sources.scratch import materialize, materialize_small

FEE_TOLERANCE = Decimal("0.00000001")


def _filter_high_outliers(
    traders: DataFrame, gmv_stats: Column, threshold: float
) -> DataFrame:
    scored = traders.withColumn(
        "z_score", safe_divide(F.col("gmv") - gmv_stats["mean"], gmv_stats["deviation"])
    )
    # The epsilon prevents floating-point error from flagging a z-score that is exactly at the threshold.
    return scored.where(F.col("z_score") > threshold + 1e-12)


def gmv_outliers(
    totals: DataFrame, threshold: float = 3.0, limit: int = 50
) -> DataFrame:
    """Return the top `limit` traders whose turnover z-score (population stddev) exceeds `threshold`."""
    traders = materialize(totals.select("user_id", "gmv", "trades"))
    gmv_stats = traders.agg(mean_and_stddev(F.col("gmv"))).scalar()
    return (
        _filter_high_outliers(traders, gmv_stats, threshold)
        .select(
            "user_id",
            round_half_up("gmv", 2).alias("gmv"),
            "trades",
            F.round("z_score", 2).alias("z_score"),
        )
        .orderBy(F.desc("z_score"), "user_id")
        .limit(limit)
    )


def tier_gmv_outliers(
    users: DataFrame, totals: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return all traders whose turnover z-score (population stddev) within their VIP level exceeds `threshold`."""
    traders = materialize(
        users.join(totals, "user_id").select("user_id", "vip_level", "gmv", "trades")
    )
    tier_stats = traders.groupBy("vip_level").agg(
        F.count("*").alias("tier_traders"),
        mean_and_stddev(F.col("gmv")).alias("spread"),
    )
    enriched = lookup_join(traders, materialize_small(tier_stats), "vip_level")
    return _filter_high_outliers(enriched, F.col("spread"), threshold).select(
        *traders.columns, "tier_traders", "z_score"
    )


def find_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Find trades that are identical except for `trade_id`, with the excess turnover and fees from the duplicates."""
    dedup_cols = [name for name in trades.columns if name != "trade_id"]
    grouped = trades.groupBy(*dedup_cols).agg(
        F.min("trade_id").alias("first_trade_id"), F.count("*").alias("bookings")
    )
    duplicate_count = (F.col("bookings") - 1).cast("decimal(13,0)")
    return grouped.where("bookings > 1").select(
        "first_trade_id",
        "user_id",
        "ts",
        "bookings",
        (F.col("amount") * duplicate_count).cast(MONEY_TYPE).alias("excess_gmv"),
        (F.col("fee") * duplicate_count).cast(MONEY_TYPE).alias("excess_fee"),
    )


def off_market_trades(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Return trades priced outside the high-low range of their asset's bar on the trade date."""
    daily_range = bars.groupBy(
        F.col("asset_id").alias("base_asset_id"),
        F.col("kline_date").alias("trade_date"),
    ).agg(F.max("high_price").alias("high"), F.min("low_price").alias("low"))
    enriched = lookup_join(
        trades.withColumn("trade_date", date_of("ts")),
        daily_range,
        ["base_asset_id", "trade_date"],
    )
    is_above_high = F.col("price") > F.col("high")
    bound = F.when(is_above_high, F.col("high")).otherwise(F.col("low"))
    return enriched.where("price > high OR price < low").select(
        "trade_id",
        "user_id",
        "base_asset_id",
        "trade_date",
        "price",
        F.when(is_above_high, "above").otherwise("below").alias("breach"),
        bound.alias("bound"),
        percent(F.col("price") - bound, bound).alias("deviation_pct"),
    )


def fee_rate_audit(
    trades: DataFrame, users: DataFrame, schedule: Mapping[int, int] = FEE_SCHEDULE
) -> DataFrame:
    """Reconcile fees against `schedule` by month and VIP level, reporting mischarged trades and revenue shortfall."""
    vip_levels = users.where(F.col("vip_level").isin(*schedule)).select(
        "user_id", "vip_level"
    )
    eligible_trades = lookup_join(trades.where("amount > 0"), vip_levels, "user_id")
    fee_diff = F.col("fee") - F.col("expected_fee")
    return (
        eligible_trades.withColumn(
            "expected_fee", scheduled_fee("amount", "vip_level", schedule)
        )
        .groupBy(to_month_start("ts").alias("ym"), "vip_level")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(fee_diff < -FEE_TOLERANCE).alias("undercharged"),
            F.count_if(fee_diff > FEE_TOLERANCE).alias("overcharged"),
            total("fee").alias("fee"),
            total("expected_fee").alias("expected_fee"),
        )
        .withColumns(
            {
                "ym": month_label("ym"),
                "shortfall": exact_subtract("expected_fee", "fee"),
            }
        )
    )
