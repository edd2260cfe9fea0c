"""Sessionize each user's logins, orders, trades and cash movements by inactivity gap."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import time_bucket
from tradelens.functions.money import zero_if_null, total

SESSION_GAP = timedelta(minutes=30)


def user_sessions(
    logins: DataFrame,
    orders: DataFrame,
    trades: DataFrame,
    cash: DataFrame,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return one row per user session (events at most `gap` apart) with event counts by type, fees and first device.

    Events are pre-aggregated into time buckets too short to contain a session boundary. The number of rows sorted per
    user is then bounded by the time range, regardless of event volume.
    """
    sources = {
        "login_cnt": logins.selectExpr(
            "user_id", "login_ts AS ts", "struct(login_ts, id, device) AS login"
        ),
        "order_cnt": orders.selectExpr("user_id", "create_ts AS ts"),
        "trade_cnt": trades.select("user_id", "ts", "fee"),
        "cash_cnt": cash.select("user_id", "ts"),
    }
    tagged = (
        df.withColumn("kind", F.lit(kind_id))
        for kind_id, df in enumerate(sources.values())
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    buckets = events.groupBy(
        "user_id", time_bucket("ts", max(int(gap.total_seconds()) - 1, 1))
    ).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        *[
            F.count_if(F.col("kind") == kind_id).alias(name)
            for kind_id, name in enumerate(sources)
        ],
        total("fee").alias("fee"),
        F.min("login").alias("login"),
    )

    user_window = Window.partitionBy("user_id").orderBy("first")
    exceeds_gap = F.col("first") - F.lag("last").over(user_window) > F.lit(gap)
    sessionized = buckets.withColumn("paused", exceeds_gap).withColumn(
        "session", F.count_if("paused").over(user_window)
    )
    sessions = sessionized.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        *[F.sum(name).alias(name) for name in sources],
        zero_if_null(total("fee")).alias("fee"),
        F.lower(F.min("login")["device"]).alias("device"),
    )
    return sessions.drop("session")
