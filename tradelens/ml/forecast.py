"""Churn forecasting for active traders using point-in-time features."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code, is_deposit
from tradelens.functions.dates import days_until, start_of_day
from tradelens.functions.money import zero_if_null
from tradelens.functions.stats import signed_log
from tradelens.ml.features import IDLE_DAYS, LABEL
from tradelens.ml.inputs import Inputs
from tradelens.ml.models import fit_logistic
from tradelens.operators.activity import aggregate_user_days
from tradelens.sources.scratch import materialize

# Monthly populations are small and the features are highly correlated, so regularise more than the default C of 1.
_FORECAST_C = 0.1


def build_churn_snapshot(
    users: DataFrame,
    user_days: DataFrame,
    logins: DataFrame,
    cash: DataFrame,
    cutoff: date,
    horizon: int = IDLE_DAYS,
) -> DataFrame:
    """Build features and churn labels for users who traded in the `horizon` days before `cutoff`.

    A user has churned if they have no trades in the `horizon` days starting at the cutoff. `user_days` has one activity
    row per user and date. Only the label uses facts dated on or after the cutoff.
    """
    days_ago = days_until(cutoff, "trade_date")
    is_before_cutoff = days_ago >= 1
    is_recent = days_ago.between(1, horizon)
    trade_features = user_days.groupBy("user_id").agg(
        (F.count_if(days_ago.between(1 - horizon, 0)) == 0).cast("int").alias(LABEL),
        F.min(F.when(is_before_cutoff, days_ago)).alias("days_since_last_trade"),
        F.max(F.when(is_before_cutoff, days_ago)).alias("days_since_first_trade"),
        F.count_if(is_before_cutoff).alias("active_days"),
        F.count_if(is_recent).alias("recent_active_days"),
        F.count_if(days_ago.between(1, 3 * horizon)).alias("quarter_active_days"),
        F.sum(F.when(is_before_cutoff, F.col("trade_cnt"))).alias("trades"),
        F.sum(F.when(is_before_cutoff, F.col("fee"))).alias("fee"),
    )
    lookback_start = start_of_day(cutoff - timedelta(days=horizon))
    login_counts = (
        logins.where(
            (F.col("login_ts") >= lookback_start)
            & (F.col("login_ts") < start_of_day(cutoff))
        )
        .groupBy("user_id")
        .agg(F.count("*").alias("recent_logins"))
    )
    cash_counts = (
        cash.where(
            (F.col("ts") >= lookback_start) & (F.col("ts") < start_of_day(cutoff))
        )
        .groupBy("user_id")
        .agg(
            F.count_if(is_deposit()).alias("recent_deposits"),
            F.count_if(has_code("direction", "WITHDRAW")).alias("recent_withdrawals"),
        )
    )
    profiles = users.select(
        "user_id",
        "kyc_level",
        "vip_level",
        days_until(cutoff, "reg_time").alias("account_age_days"),
    )
    active_traders = profiles.join(
        trade_features.where("recent_active_days > 0"), "user_id"
    )
    return active_traders.join(login_counts, "user_id", "left").join(
        cash_counts, "user_id", "left"
    )


def churn_forecast(
    users: DataFrame,
    activity: DataFrame,
    logins: DataFrame,
    cash: DataFrame,
    cutoff: date,
    horizon: int = IDLE_DAYS,
) -> DataFrame:
    """Score traders active before `cutoff` with a model trained on the snapshot from one horizon earlier.

    The training label window ends at the cutoff. If the cutoff is at least one horizon in the past, `churned` is the
    observed outcome and the result is a backtest.
    """
    user_days = materialize(aggregate_user_days(activity).drop("gmv"))
    training_snapshot = build_churn_snapshot(
        users, user_days, logins, cash, cutoff - timedelta(days=horizon), horizon
    )
    scoring_snapshot = build_churn_snapshot(
        users, user_days, logins, cash, cutoff, horizon
    )
    features = {
        name: signed_log(zero_if_null(name).cast("double"))
        for name in training_snapshot.drop("user_id", LABEL).columns
    }
    model = fit_logistic(
        materialize(training_snapshot), Inputs(features), c=_FORECAST_C
    )
    return model.score(scoring_snapshot).select("user_id", LABEL, "probability")
