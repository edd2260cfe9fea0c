"""Turnover and fee revenue by asset, VIP level, channel and device.

Where possible, trades are pre-aggregated by asset or user before being joined to a dimension table.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of, days_until, month_label, to_month_start
from tradelens.functions.money import (
    zero_if_null,
    percent,
    safe_divide,
    round_half_up,
    rounded_percent,
    rounded_ratio,
    total,
)
from tradelens.operators.activity import aggregate_user_days
from tradelens.operators.timeline import join_latest

ALL_VALUES = "*"
NO_LOGIN = "NO_LOGIN"


def trade_aggregates() -> list[Column]:
    """Return the expressions that aggregate individual trades into `trades`, `gmv` and `fee`."""
    return [
        F.count("*").alias("trades"),
        total("amount").alias("gmv"),
        total("fee").alias("fee"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up `trade_aggregates` results to a coarser grain."""
    return [
        F.sum("trades").alias("trades"),
        total("gmv").alias("gmv"),
        total("fee").alias("fee"),
    ]


def asset_totals(trades: DataFrame, assets: DataFrame) -> DataFrame:
    """Return exact totals for each known, traded asset, with their combined fees as `all_fees`."""
    per_asset = trades.groupBy(F.col("base_asset_id").alias("asset_id")).agg(
        *trade_aggregates()
    )
    enriched = per_asset.join(
        assets.select("asset_id", "symbol", "category"), "asset_id"
    )
    return enriched.withColumn("all_fees", F.sum("fee").over(Window.partitionBy()))


def revenue_by_asset(per_asset: DataFrame) -> DataFrame:
    """Format `asset_totals` as a report of trade count, turnover, fees and percentage of total fees."""
    return per_asset.select(
        "symbol",
        "category",
        "trades",
        round_half_up("gmv", 2).alias("gmv"),
        round_half_up("fee", 2).alias("fee"),
        rounded_percent("fee", "all_fees").alias("fee_pct"),
    )


def fee_by_symbol(per_asset: DataFrame) -> DataFrame:
    """Return trade count and fees per symbol, a subset of the `revenue_by_asset` columns."""
    return per_asset.select("symbol", "trades", round_half_up("fee", 2).alias("fee"))


def top_fee_asset(per_asset: DataFrame) -> DataFrame:
    """Return the top asset by fees, with its unrounded fees and percentage of the total. Ties go to the lowest id."""
    return (
        per_asset.orderBy(F.desc("fee"), "asset_id")
        .limit(1)
        .select(
            F.col("symbol").alias("top_symbol"),
            F.col("fee").alias("top_fee"),
            percent("fee", "all_fees").alias("top_fee_pct"),
        )
    )


def _user_group_totals(
    users: DataFrame, totals: DataFrame, group_key: Column
) -> DataFrame:
    user_totals = users.join(totals, "user_id", "left")
    count_exprs = F.count("*").alias("users"), F.count("trades").alias("traders")
    return user_totals.groupBy(group_key).agg(*count_exprs, *rollup_aggregates())


def _channel() -> Column:
    return F.lower("reg_channel").alias("reg_channel")


def revenue_by_vip(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Aggregate users, trades, turnover and fees by VIP level. Monetary columns are null for levels without trades."""
    return _user_group_totals(users, totals, F.col("vip_level")).select(
        "vip_level",
        "users",
        zero_if_null("trades").alias("trades"),
        round_half_up("gmv", 2).alias("gmv"),
        round_half_up("fee", 2).alias("fee"),
        rounded_ratio("fee", "trades", 4).alias("avg_fee_per_trade"),
    )


def channel_roi(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the user-to-trader conversion rate and fees per registered user for each acquisition channel."""
    return _user_group_totals(users, totals, _channel()).select(
        "reg_channel",
        "users",
        "traders",
        rounded_percent("traders", "users").alias("conv_rate"),
        round_half_up(zero_if_null("fee"), 2).alias("fee"),
        rounded_ratio(zero_if_null("fee"), "users", 2).alias("fee_per_user"),
    )


def best_channel(users: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the channel with the highest unrounded fees per registered user, breaking ties alphabetically."""
    channel_fees = _user_group_totals(users, totals, _channel()).select(
        F.col("reg_channel").alias("best_channel"),
        safe_divide(zero_if_null("fee"), "users").alias("best_fee_per_user"),
    )
    # Round before sorting so that floating-point error cannot break a tie between mathematically equal ratios.
    return channel_fees.orderBy(
        F.desc(F.round("best_fee_per_user", 12)), "best_channel"
    ).limit(1)


def channel_fee_curve(
    users: DataFrame,
    activity: DataFrame,
    as_of: date,
    horizons: Sequence[int] = (7, 30, 90, 180),
) -> DataFrame:
    """Return fees per user in their first N days, by channel and horizon N, for accounts at least N days old."""
    reg_dates = users.select("user_id", date_of("reg_time").alias("reg_date"))
    age_days = F.datediff("trade_date", "reg_date")
    horizon_fees = (
        aggregate_user_days(activity)
        .join(reg_dates, "user_id")
        .where(age_days.between(0, max(horizons) - 1))
        .groupBy("user_id")
        .agg(
            F.array(
                *[F.sum(F.when(age_days < days, F.col("fee"))) for days in horizons]
            ).alias("fees")
        )
    )
    eligible_users = (
        users.join(horizon_fees, "user_id", "left")
        .select(
            "*", F.posexplode(F.lit(list(horizons))).alias("horizon_no", "horizon_days")
        )
        .where(F.col("horizon_days") <= days_until(as_of, "reg_time"))
    )
    fee = F.get("fees", "horizon_no")
    curve = eligible_users.groupBy(_channel(), "horizon_days").agg(
        F.count("*").alias("users"),
        F.count(fee).alias("traders"),
        zero_if_null(total(fee)).alias("fee"),
    )
    return curve.withColumn("fee_per_user", rounded_ratio("fee", "users", 4))


def revenue_cube(enriched_trades: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of traders, trades, turnover and fees over month, asset category, channel and country.

    `enriched_trades` must include `trade_date` and `asset_category`. Trades by unknown users are dropped.
    `rolled_up` is a bitmask (8, 4, 2, 1) of the rolled-up dimensions, whose value is then `*`. A user has one channel
    and one country, so distinct trader counts are additive along those dimensions. Only the other two are expanded
    per user, which multiplies user-level rows by 4 instead of 16.
    """
    trade_dims = ["ym", "asset_category"]
    user_dims = ["reg_channel", "country"]
    per_user = (
        enriched_trades.groupBy(
            "user_id", to_month_start("trade_date").alias("ym"), "asset_category"
        )
        .agg(*trade_aggregates())
        .join(users.select("user_id", *user_dims), "user_id")
        .withColumns(
            {
                "asset_category": F.lower("asset_category"),
                "reg_channel": _channel(),
                "country": F.upper("country"),
            }
        )
    )
    user_keys = ["user_id", *user_dims]
    trade_subsets = ([], ["ym"], ["asset_category"], trade_dims)
    cells = (
        per_user.groupingSets(
            [user_keys + subset for subset in trade_subsets], *user_keys, *trade_dims
        )
        .agg(F.grouping_id().alias("trade_bits"), *rollup_aggregates())
        .groupBy("trade_bits", *trade_dims, *user_dims)
        .agg(F.count("*").alias("traders"), *rollup_aggregates())
        .withColumn("ym", month_label("ym"))
    )
    cell_keys = ["trade_bits", *trade_dims]
    user_subsets = ([], ["reg_channel"], ["country"], user_dims)
    cube = cells.groupingSets(
        [cell_keys + subset for subset in user_subsets], *cell_keys, *user_dims
    ).agg(
        F.grouping_id().alias("user_bits"),
        F.sum("traders").alias("traders"),
        *rollup_aggregates(),
    )
    return cube.select(
        (F.col("trade_bits") * 4 + F.col("user_bits")).cast("int").alias("rolled_up"),
        *[
            F.coalesce(name, F.lit(ALL_VALUES)).alias(name)
            for name in trade_dims + user_dims
        ],
        "traders",
        "trades",
        "gmv",
        "fee",
    )


def fee_by_login_device(
    trades: DataFrame, logins: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Attribute each trade to its user's latest login device within `lookback`, and aggregate by month and device."""
    attributed = join_latest(
        trades.select("trade_id", "user_id", "ts", "amount", "fee"),
        logins.select("user_id", "login_ts", "id", F.lower("device").alias("device")),
        key="user_id",
        at="ts",
        order_by=["login_ts", "id"],
        within=lookback,
    )
    return (
        attributed.groupBy(
            to_month_start("ts").alias("ym"),
            F.coalesce("device", F.lit(NO_LOGIN)).alias("device"),
        )
        .agg(F.count_distinct("user_id").alias("traders"), *trade_aggregates())
        .withColumn("ym", month_label("ym"))
    )
