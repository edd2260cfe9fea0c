"""Per-user features and the churn label."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import is_deposit
from tradelens.functions.dates import days_until
from tradelens.functions.money import zero_if_null, percent, total

LABEL = "churned"
IDLE_DAYS = 30
NEVER_TRADED_DAYS = 999

NUMERIC_FEATURES = (
    "kyc_level",
    "vip_level",
    "account_age_days",
    "trades",
    "gmv",
    "fee",
    "active_days",
    "logins",
    "deposit_cnt",
    "deposit_usd",
)

# Ordered mapping of feature names to numeric column expressions.
Features = Mapping[str, Column]


def churn_features(
    users: DataFrame,
    trade_totals: DataFrame,
    logins: DataFrame,
    cash: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build per-user profile, trading, login and deposit features. Missing totals are 0; `as_of` is not a filter."""
    login_counts = logins.groupBy("user_id").agg(F.count("*").alias("logins"))
    deposits = (
        cash.where(is_deposit())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("deposit_cnt"), total("amount_usd").alias("deposit_usd")
        )
    )
    joined = (
        users.join(trade_totals, "user_id", "left")
        .join(login_counts, "user_id", "left")
        .join(deposits, "user_id", "left")
    )
    return joined.select(
        "user_id",
        "kyc_level",
        "vip_level",
        "reg_channel",
        days_until(as_of, "reg_time").alias("account_age_days"),
        *[
            zero_if_null(name).alias(name)
            for name in ("trades", "gmv", "fee", "active_days")
        ],
        F.coalesce(
            days_until(as_of, "last_trade_date"), F.lit(NEVER_TRADED_DAYS)
        ).alias("days_since_last_trade"),
        *[
            zero_if_null(name).alias(name)
            for name in ("logins", "deposit_cnt", "deposit_usd")
        ],
    )


def has_churned(idle_days: int = IDLE_DAYS) -> Column:
    """Return 1 for a `churn_features` row whose user never traded or has been idle for over `idle_days`, else 0."""
    return ((F.col("days_since_last_trade") > idle_days) | (F.col("trades") == 0)).cast(
        "int"
    )


def churn_labels(features: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Add the churn label and drop trade recency to avoid target leakage.

    The other totals still include the idle period, so a model trained on this label detects current churn. To predict
    future churn, see `tradelens.ml.forecast`.
    """
    return features.withColumn(LABEL, has_churned(idle_days)).drop(
        "days_since_last_trade"
    )


def churn_rate(labelled: DataFrame) -> DataFrame:
    """Return a single row with the user count and churn percentage."""
    return labelled.agg(
        F.count("*").alias("samples"),
        percent(F.sum(LABEL), F.count("*")).alias("churn_pct"),
    )


def with_login_baseline(
    df: DataFrame, logins: DataFrame, as_of: date, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Add a rule-based baseline, `predicted`, that marks users without a recent login as churned."""
    recent_users = (
        logins.where(days_until(as_of, "login_ts") <= idle_days)
        .select("user_id")
        .distinct()
    )
    joined = df.join(recent_users.withColumn("predicted", F.lit(0)), "user_id", "left")
    return joined.withColumn("predicted", F.coalesce("predicted", F.lit(1)))


def numeric_inputs() -> Features:
    return {name: F.col(name).cast("double") for name in NUMERIC_FEATURES}
