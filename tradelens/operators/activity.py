"""Active trader and trading volume metrics. "Active" always refers to trading, never to logins.

Most reports read *activity*: rows of `user_id, trade_date, trade_cnt, gmv, fee`. `trades_to_activity` converts
individual trades to this schema, and the warehouse's user-day summary already has these columns. The same report can
therefore run on raw trades or, much more cheaply, on a stored summary.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of, month_label, to_month_start
from tradelens.functions.money import (
    zero_if_null,
    safe_divide,
    round_half_up,
    rounded_ratio,
    total,
)

ROLLING_WINDOWS = MappingProxyType({"wau": 7, "mau": 30})


def trades_to_activity(trades: DataFrame) -> DataFrame:
    """Convert each trade to one activity row, without any cleaning."""
    return trades.select(
        "user_id",
        date_of("ts").alias("trade_date"),
        F.lit(1).alias("trade_cnt"),
        F.col("amount").alias("gmv"),
        "fee",
    )


def aggregate_user_days(activity: DataFrame) -> DataFrame:
    """Aggregate activity to one row per user and date, which bounds the row count even for very active users."""
    return activity.groupBy("user_id", "trade_date").agg(
        F.sum("trade_cnt").alias("trade_cnt"),
        total("gmv").alias("gmv"),
        total("fee").alias("fee"),
    )


def user_totals(activity: DataFrame, *extra: Column) -> DataFrame:
    """Compute `last_trade_date`, `trades`, `gmv`, `fee`, `active_days` and any `extra` aggregates per trader."""
    return activity.groupBy("user_id").agg(
        F.max("trade_date").alias("last_trade_date"),
        F.sum("trade_cnt").alias("trades"),
        total("gmv").alias("gmv"),
        total("fee").alias("fee"),
        # A distinct count would shuffle all the sums twice. The set is bounded by the date range and pruned if unused.
        F.size(F.collect_set("trade_date")).cast("bigint").alias("active_days"),
        *extra,
    )


def trader_totals(trades: DataFrame, *extra: Column) -> DataFrame:
    """Compute `user_totals` directly from trades."""
    return user_totals(trades_to_activity(trades), *extra)


def trader_totals_with_dates(trades: DataFrame) -> DataFrame:
    """Return `trader_totals` with each user's distinct `trade_dates`, including a null if any trade has no date."""
    dates = F.collect_set("trade_date")
    all_dates = F.when(
        F.bool_or(F.isnull("trade_date")), F.array_append(dates, None)
    ).otherwise(dates)
    return trader_totals(trades, all_dates.alias("trade_dates"))


def trading_days(totals: DataFrame) -> DataFrame:
    """Explode the output of `trader_totals_with_dates` into distinct `user_id, trade_date` rows."""
    return totals.select("user_id", F.explode("trade_dates").alias("trade_date"))


def platform_overview(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row of total users, trades, turnover and fee revenue. Amounts are null if there are no trades."""
    trade_totals = activity.agg(
        zero_if_null(F.sum("trade_cnt")).alias("total_trades"),
        round_half_up(F.sum("gmv"), 2).alias("total_gmv_usdt"),
        round_half_up(F.sum("fee"), 2).alias("total_fee_revenue"),
    )
    return trade_totals.select(
        users.agg(F.count("*")).scalar().alias("total_users"), "*"
    )


def daily_active_traders(activity: DataFrame) -> DataFrame:
    """Count distinct traders per date `d`. Dates without trades are omitted."""
    return activity.groupBy(F.col("trade_date").alias("d")).agg(
        F.count_distinct("user_id").alias("dau")
    )


def dau_summary(daily_counts: DataFrame) -> DataFrame:
    """Mean and peak of `daily_active_traders`, over the dates present."""
    return daily_counts.agg(
        F.avg("dau").alias("dau_mean"), F.max("dau").alias("dau_peak")
    )


def monthly_active_traders(activity: DataFrame) -> DataFrame:
    """Compute the distinct trader count and mean turnover per trader for each month."""
    monthly_totals = activity.groupBy(to_month_start("trade_date").alias("month")).agg(
        F.count_distinct("user_id").alias("mau"), F.sum("gmv").alias("gmv")
    )
    return monthly_totals.select(
        month_label("month").alias("ym"),
        "mau",
        rounded_ratio("gmv", "mau", 2).alias("gmv_per_user"),
    )


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Count each month's `new`, `retained` and `returned` traders, and those `lost` since the previous month.

    The first three sum to `mau`. Months after the last month with trades are omitted.
    """
    user_months = activity.select(
        "user_id", to_month_start("trade_date").alias("month")
    ).distinct()
    month = F.col("month")
    prev_active_month = F.col("before")
    monthly_counts = (
        user_months.withColumn(
            "before", F.lag(month).over(Window.partitionBy("user_id").orderBy(month))
        )
        .groupBy(month)
        .agg(
            F.count("*").alias("mau"),
            F.count_if(prev_active_month.isNull()).alias("new"),
            F.count_if(prev_active_month == F.add_months(month, -1)).alias("retained"),
        )
    )
    prev_month_counts = monthly_counts.select(
        F.add_months(month, 1).alias("month"), F.col("mau").alias("mau_before")
    )
    joined = (
        monthly_counts.join(prev_month_counts, "month", "full")
        .fillna(0)
        .where(month <= monthly_counts.agg(F.max(month)).scalar())
    )
    return joined.select(
        month_label(month).alias("ym"),
        "mau",
        "new",
        "retained",
        F.expr("mau - new - retained AS returned"),
        F.expr("mau_before - retained AS lost"),
    )


def rolling_active_traders(
    activity: DataFrame, windows: Mapping[str, int] = ROLLING_WINDOWS
) -> DataFrame:
    """Compute exact distinct trader counts for every calendar day and each named trailing window ending on it.

    Each user-day emits +1 on its date and -1 when it leaves the window or the user trades again, whichever is first.
    A running sum of these deltas by date gives the counts, so the cost does not depend on window length.
    `stickiness` is `dau` divided by the longest window's count.
    """
    window_sizes = {"dau": 1, **windows}
    trade_date = F.col("trade_date")
    user_days = activity.select("user_id", trade_date).distinct()
    user_days = user_days.withColumn(
        "next_day",
        F.lead(trade_date).over(Window.partitionBy("user_id").orderBy(trade_date)),
    )
    gap_days = F.least(
        F.datediff("next_day", trade_date), F.lit(max(window_sizes.values()))
    )
    gap_counts = user_days.groupBy(trade_date, gap_days.alias("idle")).agg(
        F.count("*").alias("users")
    )

    event_dates = {"entering": trade_date} | {
        name: F.date_add(trade_date, F.least("idle", F.lit(size)))
        for name, size in window_sizes.items()
    }
    events = gap_counts.withColumns(event_dates).unpivot(
        "users", list(event_dates), "move", "d"
    )
    daily_deltas = events.groupBy("d").agg(
        *[
            F.sum(F.when(F.col("move") == event, F.col("users")).otherwise(0)).alias(
                event
            )
            for event in event_dates
        ]
    )

    # Unpartitioned windows are safe here because there is at most one row per calendar day.
    date_window = Window.orderBy("d")
    last_trade_day = F.max(F.when(F.col("entering") > 0, F.col("d"))).over(
        Window.partitionBy()
    )
    running_counts = daily_deltas.select(
        "d",
        F.least(F.date_sub(F.lead("d").over(date_window), 1), last_trade_day).alias(
            "holds_until"
        ),
        *[
            F.sum(F.col("entering") - F.col(name)).over(date_window).alias(name)
            for name in window_sizes
        ],
    )
    daily_counts = running_counts.where("d <= holds_until").select(
        F.explode(F.sequence("d", "holds_until")).alias("d"), *window_sizes
    )
    return daily_counts.withColumn(
        "stickiness", safe_divide("dau", max(window_sizes, key=window_sizes.get))
    )
