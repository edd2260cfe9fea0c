"""Conversion funnel: registration, deposit, first trade and repeat trade."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import is_deposit
from tradelens.functions.dates import seconds_between
from tradelens.functions.money import zero_if_null, percent, rounded_percent
from tradelens.operators.joins import lookup_join
from tradelens.operators.quantiles import exact_quantiles
from tradelens.sources.scratch import materialize

STEPS = ("registered", "deposited", "traded", "repeat_traded")


def funnel_flags(users: DataFrame, cash: DataFrame, totals: DataFrame) -> DataFrame:
    """Return `has_deposit`, `has_trade` and `trade_cnt` for every user, regardless of event order."""
    depositors = (
        cash.where(is_deposit())
        .select("user_id")
        .distinct()
        .withColumn("deposited", F.lit(1))
    )
    joined = users.join(depositors, "user_id", "left").join(totals, "user_id", "left")
    return joined.select(
        "user_id",
        zero_if_null("deposited").alias("has_deposit"),
        F.col("trades").isNotNull().cast("int").alias("has_trade"),
        zero_if_null("trades").alias("trade_cnt"),
    )


def funnel_summary(flags: DataFrame, repeat_threshold: int = 2) -> DataFrame:
    """Return one row of user counts and conversion rates. Steps are independent, so a count may exceed the previous one."""
    counts = flags.agg(
        F.count("*").alias("registered"),
        F.sum("has_deposit").alias("deposited"),
        F.sum("has_trade").alias("traded"),
        F.sum((F.col("trade_cnt") >= repeat_threshold).cast("int")).alias(
            "repeat_traded"
        ),
    )
    pct_cols = {
        "pct_deposit": "deposited",
        "pct_trade": "traded",
        "pct_repeat": "repeat_traded",
    }
    return counts.withColumns(
        {name: rounded_percent(step, "registered") for name, step in pct_cols.items()}
    )


def _unpivot_steps(summary: DataFrame) -> DataFrame:
    """Unpivot step counts into one row per step, including the counts of the first and previous steps."""
    counts = summary.select(F.array(*STEPS).alias("counts")).select(
        "*", F.posexplode("counts").alias("i", "users")
    )
    return counts.select(
        (F.col("i") + 1).alias("step_no"),
        F.get(F.lit(list(STEPS)), "i").alias("step"),
        zero_if_null("users").alias("users"),
        F.get("counts", 0).alias("first_users"),
        F.get("counts", F.col("i") - 1).alias("previous_users"),
    )


def _percent_of(base_step: str) -> Column:
    return rounded_percent("users", f"{base_step}_users").alias(f"pct_of_{base_step}")


def funnel_steps(summary: DataFrame) -> DataFrame:
    """Unpivot a `funnel_summary` into four numbered rows, each with its conversion rate from the first step."""
    return _unpivot_steps(summary).select(
        "step_no", "step", "users", _percent_of("first")
    )


def weakest_step(summary: DataFrame) -> DataFrame:
    """Return the step with the lowest step-to-step conversion rate: the earliest on a tie, or no row if undefined."""
    conversion_rates = _unpivot_steps(summary).withColumn(
        "weakest_step_pct", percent("users", "previous_users")
    )
    lowest = (
        conversion_rates.dropna(subset="weakest_step_pct")
        .orderBy("weakest_step_pct", "step_no")
        .limit(1)
    )
    return lowest.select(F.col("step").alias("weakest_step"), "weakest_step_pct")


def _step_durations(users: DataFrame, cash: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute the seconds between consecutive steps for each depositor; null if the step was never reached."""
    deposits = lookup_join(
        cash.where(is_deposit()).select("user_id", "ts"),
        users.select("user_id", "reg_time"),
        "user_id",
    )
    first_deposits = materialize(
        deposits.where("ts >= reg_time")
        .groupBy("user_id", "reg_time")
        .agg(F.min("ts").alias("deposit_ts"))
    )

    later_trades = lookup_join(
        trades.select("user_id", "ts"), first_deposits.drop("reg_time"), "user_id"
    ).where("ts >= deposit_ts")
    # Spark also applies the row_number limit before the shuffle, so each task emits at most two trades per user.
    ranked = later_trades.withColumn(
        "nth", F.row_number().over(Window.partitionBy("user_id").orderBy("ts"))
    )
    first_two_trades = (
        ranked.where("nth <= 2")
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max(F.when(F.col("nth") == 2, F.col("ts"))).alias("second_ts"),
        )
    )
    return first_deposits.join(first_two_trades, "user_id", "left").select(
        seconds_between("reg_time", "deposit_ts").alias("deposited"),
        seconds_between("deposit_ts", "first_ts").alias("traded"),
        seconds_between("first_ts", "second_ts").alias("repeat_traded"),
    )


def ordered_funnel(users: DataFrame, cash: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute conversion rates and median time to convert, counting a step only at or after the previous one."""
    durations = materialize(_step_durations(users, cash, trades))
    later_steps = STEPS[1:]
    step_counts = durations.agg(*[F.count(step).alias(step) for step in later_steps])
    steps = _unpivot_steps(
        step_counts.withColumn("registered", users.agg(F.count("*")).scalar())
    )
    medians = exact_quantiles(
        durations.unpivot([], later_steps, "step", "seconds"),
        "seconds",
        {"median_seconds": 0.5},
        by=["step"],
    )
    return steps.join(medians, "step", "left").select(
        "step_no",
        "step",
        "users",
        _percent_of("first"),
        _percent_of("previous"),
        "median_seconds",
    )
