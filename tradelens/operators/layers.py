"""Warehouse layer models: staging (ODS), cleaned detail (DWD), shared summary (DWS) and reporting marts (ADS)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code
from tradelens.functions.dates import date_of
from tradelens.functions.money import (
    percent,
    round_half_up,
    rounded_ratio,
    total,
    sum_if,
)
from tradelens.operators.activity import trader_totals, user_totals
from tradelens.operators.joins import lookup_join
from tradelens.operators.revenue import rollup_aggregates, trade_aggregates
from tradelens.operators.rfm import rfm_segments


def enrich_valid_trades(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Keep trades with a positive amount and a known asset, and add the trade date, asset symbol and category.

    Reports that need no stored detail aggregate these first and drop unknown users afterwards, to avoid shuffling trades.
    """
    attributes = assets.selectExpr(
        "asset_id AS base_asset_id",
        "symbol AS asset_symbol",
        "category AS asset_category",
    )
    return lookup_join(
        trades.where("amount > 0"), attributes, "base_asset_id"
    ).withColumn("trade_date", date_of("ts"))


def _filter_known_users(totals: DataFrame, users: DataFrame) -> DataFrame:
    # Use an inner join: Spark would push a semi join below the aggregate and shuffle every trade.
    return totals.join(users.select("user_id"), "user_id")


def dwd_trade_detail(
    trades: DataFrame, assets: DataFrame, users: DataFrame
) -> DataFrame:
    """Return trades with a positive amount and a known asset and user, enriched with reporting dimensions."""
    user_attributes = users.select("user_id", "reg_channel", "vip_level", "country")
    enriched = enrich_valid_trades(
        lookup_join(trades.where("amount > 0"), user_attributes, "user_id"), assets
    )
    return enriched.select(
        "trade_id",
        "user_id",
        "base_asset_id",
        "asset_symbol",
        "asset_category",
        "side",
        "price",
        "qty",
        "amount",
        "fee",
        "ts",
        "trade_date",
        F.hour("ts").alias("trade_hour"),
        "reg_channel",
        "vip_level",
        "country",
    )


def dws_user_daily(detail: DataFrame) -> DataFrame:
    """Aggregate exact trading totals per user and date. The result is also a valid `activity` input for any report."""
    return detail.groupBy("user_id", "trade_date").agg(
        F.count("*").alias("trade_cnt"),
        total("amount").alias("gmv"),
        total("fee").alias("fee"),
        sum_if(has_code("side", "BUY"), "amount").alias("buy_amount"),
        sum_if(has_code("side", "SELL"), "amount").alias("sell_amount"),
        # A distinct count would shuffle all the sums twice. The set size is bounded by the number of assets.
        F.size(F.collect_set("base_asset_id")).cast("bigint").alias("asset_variety"),
    )


def clean_user_daily(
    trades: DataFrame, assets: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the `dws_user_daily` summary directly from trades, without building the detail layer."""
    return _filter_known_users(
        dws_user_daily(enrich_valid_trades(trades, assets)), users
    )


def clean_user_totals(
    trades: DataFrame, assets: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the detail layer's `user_totals` directly from trades."""
    return _filter_known_users(
        trader_totals(enrich_valid_trades(trades, assets)), users
    )


def revenue_mart(daily_totals: DataFrame) -> DataFrame:
    """Round exact daily totals (`trade_date, dau, trades, gmv, fee`) for the dashboard, adding fees per trader."""
    return daily_totals.select(
        "trade_date",
        "dau",
        "trades",
        round_half_up("gmv", 2).alias("gmv"),
        round_half_up("fee", 2).alias("fee_revenue"),
        rounded_ratio("fee", "dau", 4).alias("arpu_fee"),
    )


def ads_revenue_daily(user_daily: DataFrame) -> DataFrame:
    """Build the daily revenue mart. The input has one row per user and date, so the daily row count is the DAU."""
    return revenue_mart(
        user_daily.groupBy("trade_date").agg(
            F.count("*").alias("dau"),
            F.sum("trade_cnt").alias("trades"),
            total("gmv").alias("gmv"),
            total("fee").alias("fee"),
        )
    )


def ads_user_rfm(clean_activity: DataFrame, as_of: date) -> DataFrame:
    """Build the customer mart: RFM metrics, scores and segment for every user with a valid trade."""
    return rfm_segments(user_totals(clean_activity), as_of)


def detail_reconciliation(
    trades: DataFrame, assets: DataFrame, users: DataFrame
) -> DataFrame:
    """Summarize the trades kept and dropped by the detail layer, per date and first applicable rejection reason."""
    known_assets = assets.select(
        F.col("asset_id").alias("base_asset_id"), F.lit(True).alias("asset_known")
    )
    known_users = users.select("user_id", F.lit(True).alias("user_known"))
    rejection_reason = F.when(F.col("amount") <= 0, "non_positive_amount").when(
        F.col("asset_known").isNull(), "unknown_asset"
    )
    per_user = (
        lookup_join(trades, known_assets, "base_asset_id", "left")
        .groupBy(
            "user_id", date_of("ts").alias("trade_date"), rejection_reason.alias("flaw")
        )
        .agg(*trade_aggregates())
    )
    outcome = F.coalesce(
        "flaw", F.when(F.col("user_known"), "kept").otherwise("unknown_user")
    ).alias("outcome")
    daily_totals = (
        per_user.join(known_users, "user_id", "left")
        .groupBy("trade_date", outcome)
        .agg(*rollup_aggregates())
    )
    return daily_totals.withColumn(
        "pct_of_day",
        percent("trades", F.sum("trades").over(Window.partitionBy("trade_date"))),
    )
