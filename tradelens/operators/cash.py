"""Deposits and withdrawals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code, is_deposit
from tradelens.functions.dates import date_of, seconds_between
from tradelens.functions.money import exact_subtract, sum_if
from tradelens.operators.timeline import join_next
from tradelens.sources.schema import DIRECTIONS

ACTIVATION_WINDOW = timedelta(hours=24)


def net_cash_flow_daily(cash: DataFrame) -> DataFrame:
    """Compute deposits, withdrawals, net cash flow and its running total per user and date."""
    daily_flows = (
        cash.where(has_code("direction", *DIRECTIONS))
        .groupBy("user_id", date_of("ts").alias("flow_date"))
        .agg(
            sum_if(is_deposit(), "amount_usd").alias("deposit_usd"),
            sum_if(~is_deposit(), "amount_usd").alias("withdraw_usd"),
        )
        .withColumn("net_usd", exact_subtract("deposit_usd", "withdraw_usd"))
    )
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("flow_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_flows.withColumn(
        "running_net_usd", F.sum("net_usd").over(cumulative_window)
    )


def select_deposits(cash: DataFrame) -> DataFrame:
    """Filter cash transactions to deposits, returning `deposit_id`, `user_id` and `deposit_ts`."""
    return cash.where(is_deposit()).select(
        F.col("id").alias("deposit_id"), "user_id", F.col("ts").alias("deposit_ts")
    )


def first_trade_after_deposit(
    deposits: DataFrame, trades: DataFrame, window: timedelta = ACTIVATION_WINDOW
) -> DataFrame:
    """Match each deposit to the user's first trade within `window` (end exclusive) and flag whether it converted."""
    matched = join_next(
        deposits.select("deposit_id", "user_id", "deposit_ts"),
        trades.select("user_id", "ts", "trade_id"),
        key="user_id",
        at="deposit_ts",
        order_by=["ts", "trade_id"],
        within=window - timedelta.resolution,
    )
    return matched.select(
        "deposit_id",
        "user_id",
        "deposit_ts",
        F.col("trade_id").isNotNull().alias("converted"),
        F.col("trade_id").alias("first_trade_id"),
        seconds_between("deposit_ts", "ts").alias("seconds_to_trade"),
    )
