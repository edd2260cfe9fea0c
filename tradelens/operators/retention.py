"""Trading retention of registered users, measured in calendar days or weeks since registration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of, to_week_start
from tradelens.functions.money import zero_if_null, percent, rounded_percent
from tradelens.operators.sizing import fits_broadcast


def _cohorts(users: DataFrame) -> DataFrame:
    return users.select("user_id", date_of("reg_time").alias("cohort_day"))


def _cohort_activity(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Return known users' trade dates with `cohort_day` and the days since then (`day_n`). May contain duplicates.

    If the users can be broadcast, callers filter on `day_n` before any shuffle. Otherwise trades are first
    deduplicated by user and date, which limits join skew to one row per day for even the most active account.
    """
    cohorts = _cohorts(users)
    trade_dates = activity.select("user_id", "trade_date")
    if fits_broadcast(cohorts):
        joined = trade_dates.join(F.broadcast(cohorts), "user_id")
    else:
        joined = trade_dates.distinct().join(cohorts, "user_id")
    return joined.withColumn("day_n", F.datediff("trade_date", "cohort_day"))


def with_retained_flag(
    df: DataFrame, users: DataFrame, activity: DataFrame, day: int = 7
) -> DataFrame:
    """Add `d<day>`: 1 if the row's user traded exactly `day` days after registering, else 0."""
    flag_col = f"d{day}"
    retained = (
        _cohort_activity(users, activity)
        .where(F.col("day_n") == day)
        .select("user_id")
        .distinct()
    )
    return df.join(
        retained.withColumn(flag_col, F.lit(1)), "user_id", "left"
    ).withColumn(flag_col, zero_if_null(flag_col))


def retained_on_day(users: DataFrame, activity: DataFrame, day: int = 7) -> DataFrame:
    """Return `user_id` and the flag from `with_retained_flag` for every user."""
    return with_retained_flag(users.select("user_id"), users, activity, day)


def cohort_retention(
    users: DataFrame,
    activity: DataFrame,
    days: Sequence[int] = (1, 7, 30),
    rate_days: Sequence[int] = (1, 7),
) -> DataFrame:
    """Return, per registration date, the cohort size and the number of users who traded on day N for each N in `days`.

    Days that are also in `rate_days` get a retention percentage. The cohort size includes users who never traded.
    """
    retained = (
        _cohort_activity(users, activity)
        .where(F.col("day_n").isin(*days))
        .select("user_id", "cohort_day", "day_n")
    )
    members_and_retained = _cohorts(users).unionByName(
        retained.distinct(), allowMissingColumns=True
    )
    counts = members_and_retained.groupBy("cohort_day").agg(
        F.count_if(F.col("day_n").isNull()).alias("cohort_size"),
        *[F.count_if(F.col("day_n") == day).alias(f"d{day}") for day in days],
    )
    rates = [
        rounded_percent(f"d{day}", "cohort_size").alias(f"d{day}_rate")
        for day in days
        if day in rate_days
    ]
    return counts.select("*", *rates)


def retention_curve(
    users: DataFrame, activity: DataFrame, max_day: int = 14
) -> DataFrame:
    """Return the count and percentage of all users trading on each of days 0 to `max_day`, omitting inactive days."""
    early_activity = _cohort_activity(users, activity).where(
        F.col("day_n").between(0, max_day)
    )
    counts = early_activity.groupBy("day_n").agg(
        F.count_distinct("user_id").alias("cnt")
    )
    return counts.withColumn("rate", percent("cnt", users.agg(F.count("*")).scalar()))


def retention_rate(users: DataFrame, curve: DataFrame, day: int = 7) -> DataFrame:
    """Return one row with `d<day>_rate` from a `retention_curve`: 0 if no user traded that day, null without users."""
    retained = curve.where(F.col("day_n") == day).agg(
        zero_if_null(F.sum("cnt")).alias("cnt")
    )
    return retained.select(
        percent("cnt", users.agg(F.count("*")).scalar()).alias(f"d{day}_rate")
    )


def _weeks_since_cohort(day: Column) -> Column:
    return F.floor(F.datediff(day, "cohort_week") / 7).cast("int")


def weekly_cohort_matrix(
    users: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Build the zero-filled retention triangle: one row per weekly cohort and week, through the week of `as_of`."""
    last_week = _weeks_since_cohort(F.lit(as_of))
    cohorts = users.groupBy(to_week_start("reg_time").alias("cohort_week")).agg(
        F.count("*").alias("cohort_size")
    )
    triangle = cohorts.where(last_week >= 0).withColumn(
        "week_n", F.explode(F.sequence(F.lit(0), last_week))
    )
    weekly_active = (
        _cohort_activity(users, activity)
        .withColumn("cohort_week", to_week_start("cohort_day"))
        .groupBy(
            "cohort_week", _weeks_since_cohort(F.col("trade_date")).alias("week_n")
        )
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    matrix = triangle.join(weekly_active, ["cohort_week", "week_n"], "left").fillna(
        {"active_users": 0}
    )
    return matrix.withColumn("rate", rounded_percent("active_users", "cohort_size"))
