"""VIP level history as a Type 2 slowly changing dimension (SCD), and revenue per validity period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of, days_until
from tradelens.functions.money import (
    exact_subtract,
    zero_if_null,
    percent,
    total,
    sum_if,
)
from tradelens.operators.activity import aggregate_user_days
from tradelens.operators.constraints import with_defaults
from tradelens.operators.joins import lookup_join
from tradelens.operators.timeline import join_latest, with_neighbour
from tradelens.sources.schema import DIM_USER
from tradelens.sources.scratch import materialize


def vip_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each user's `vip_level` transitions with `valid_from` and `level_before`, starting at the stored level.

    Changes at or before registration are ignored. Timestamp ties are broken by the highest `change_id`.
    """
    changes_after_registration = lookup_join(
        with_defaults(changes, DIM_USER).select(
            "user_id", "change_id", "changed_ts", "vip_level"
        ),
        users.select("user_id", "reg_time"),
        "user_id",
    ).where("changed_ts > reg_time")
    levels = users.select(
        "user_id", F.col("reg_time").alias("valid_from"), "vip_level"
    ).unionByName(
        changes_after_registration.groupBy(
            "user_id", F.col("changed_ts").alias("valid_from")
        ).agg(F.max_by("vip_level", "change_id").alias("vip_level"))
    )
    with_previous = with_neighbour(
        materialize(levels),
        "user_id",
        "valid_from",
        "vip_level",
        "level_before",
        step=-1,
    )
    return materialize(with_previous.where("level_before IS DISTINCT FROM vip_level"))


def vip_periods(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each user's VIP levels as contiguous `[valid_from, valid_to)` periods."""
    period_starts = vip_changes(users, changes).drop("level_before")
    periods = with_neighbour(
        period_starts, "user_id", "valid_from", "valid_from", "valid_to", step=1
    )
    return periods.select("user_id", "valid_from", "valid_to", "vip_level")


def revenue_by_period(periods: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the user's trade count and total fees to each period from `vip_periods`.

    Periods are contiguous, so an as-of join on `valid_from` is sufficient and avoids a range join.
    """
    periods = materialize(periods)
    period_key = ["user_id", "valid_from"]
    trades = trades.select("trade_id", "user_id", "ts", "fee")
    matched_trades = join_latest(
        trades, periods.select(period_key), "user_id", "ts", ["valid_from"]
    )
    totals = matched_trades.groupBy(period_key).agg(
        F.count("*").alias("trades"), total("fee").alias("fee")
    )
    return periods.join(totals, period_key, "left").withColumns(
        {col: zero_if_null(col) for col in ("trades", "fee")}
    )


def upgrade_effect(
    changes: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    as_of: date,
    days: int = 30,
) -> DataFrame:
    """Compare GMV and fees in the `days` before and after upgrades in `vip_changes`, grouped by level transition.

    Both windows exclude the upgrade date and must fall between registration and `as_of` for the upgrade to be
    included. `paid_off` counts upgrades whose fees increased. Windows are aggregated once per user and date, so the
    work for even the most active user is bounded by the number of calendar days.
    """
    upgrades = changes.where("vip_level > level_before").withColumn(
        "day", date_of("valid_from")
    )
    dates = (
        upgrades.select("user_id", "day")
        .distinct()
        .join(users.select("user_id", "reg_time"), "user_id")
    )
    eligible = dates.where(
        (F.datediff("day", date_of("reg_time")) >= days)
        & (days_until(as_of, "day") >= days)
    )

    user_days = aggregate_user_days(activity).withColumnRenamed("user_id", "trader")
    day_offset = F.datediff("trade_date", "day")
    agg_exprs = {
        f"{measure}_{suffix}": sum_if(condition, measure)
        for measure in ("gmv", "fee")
        for suffix, condition in (("before", day_offset < 0), ("after", day_offset > 0))
    }
    in_window = eligible.join(
        user_days,
        (F.col("user_id") == F.col("trader")) & (F.abs(day_offset) <= days),
        "left",
    )
    window_totals = in_window.groupBy("user_id", "day").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )

    transition_cols = F.col("level_before").alias("from_level"), F.col(
        "vip_level"
    ).alias("to_level")
    upgrade_totals = lookup_join(
        upgrades, materialize(window_totals), ["user_id", "day"]
    )
    effects = upgrade_totals.groupBy(*transition_cols).agg(
        F.count("*").alias("upgrades"),
        F.count_distinct("user_id").alias("users"),
        *[total(name).alias(name) for name in agg_exprs],
        F.count_if(F.col("fee_after") > F.col("fee_before")).alias("paid_off"),
    )
    fee_change_pct = percent(exact_subtract("fee_after", "fee_before"), "fee_before")
    return effects.withColumn(
        "fee_change_pct", F.when(F.col("fee_before") > 0, fee_change_pct)
    )
