"""Churn jobs: model training and comparison, batch scoring and the win-back list."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.concurrency import run_concurrently
from tradelens.functions.dates import days_until, start_of_day
from tradelens.ml.evaluation import classification_report, roc_auc
from tradelens.ml.features import LABEL, churn_features, churn_labels, churn_rate
from tradelens.ml.inputs import model_inputs
from tradelens.ml.models import feature_importance, fit_forest, fit_logistic, prediction
from tradelens.ml.preparation import stratified_split
from tradelens.ml.saved import model_table, score_users
from tradelens.ml.winback import winback_list
from tradelens.operators.activity import trader_totals
from tradelens.operators.joins import union_all
from tradelens.plans.publishing import Report, publish_reports
from tradelens.sources.base import Source
from tradelens.sources.parquet import replace_parquet
from tradelens.sources.scratch import materialize

MODELS = {"logistic": fit_logistic, "forest": fit_forest}


def user_features(
    source: Source, as_of: date, totals: DataFrame | None = None
) -> DataFrame:
    """Build `churn_features` for the source's users, computing `trader_totals` unless `totals` is provided."""
    if totals is None:
        totals = trader_totals(source.trades)
    return churn_features(source.users, totals, source.logins, source.cash, as_of)


def _model_metrics(scores: DataFrame) -> DataFrame:
    """Return the sample size, churn rate and test set metrics for the churned class, with one row per model."""
    test_scores = scores.where("is_test")
    auc_by_model = roc_auc(test_scores, list(MODELS)).select(
        F.col("score_name").alias("model"), "auc"
    )
    churned_class_metrics = union_all(
        classification_report(test_scores, prediction(name))
        .where("label = 'churned'")
        .withColumn("model", F.lit(name))
        for name in MODELS
    )
    sample_stats = churn_rate(scores).selectExpr("struct(*)").scalar()
    # AUC is null if and only if the training or test set lacks a class, which also invalidates the other metrics.
    return auc_by_model.join(churned_class_metrics, "model").select(
        "model",
        sample_stats["samples"].alias("samples"),
        sample_stats["churn_pct"].alias("churn_pct"),
        test_scores.agg(F.count("*")).scalar().alias("test_rows"),
        "auc",
        *[
            F.when(F.col("auc").isNotNull(), F.col(name)).alias(name)
            for name in ("precision", "recall", "f1")
        ],
    )


def run_churn_models(
    source: Source, target: str, as_of: date, totals: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Train both models on the same split and publish per-user probabilities, metrics and random forest reports.

    Pass `totals` to reuse precomputed `trader_totals` for the source's trades.
    """
    spark = source.spark
    users = stratified_split(churn_labels(user_features(source, as_of, totals)))
    train_df = users.where("NOT is_test")
    inputs = model_inputs(train_df)
    models = run_concurrently(
        spark, {name: partial(fit, train_df, inputs) for name, fit in MODELS.items()}
    )

    for name, model in models.items():
        users = model.score(users, name)
    scores = replace_parquet(
        users.select("user_id", LABEL, "is_test", *MODELS), f"{target}/churn_scores"
    )
    class_report = classification_report(scores.where("is_test"), prediction("forest"))
    reports = {
        "churn_metrics": Report(lambda: _model_metrics(scores), ["model"], show=True),
        "forest_class_report": Report(
            lambda: class_report, ["support", "label"], show=True
        ),
        "forest_feature_importance": Report(
            lambda: feature_importance(spark, models["forest"]), ["rank"], show=True
        ),
    }
    return {"churn_scores": scores} | publish_reports(spark, reports, target)


def run_winback(source: Source, target: str, as_of: date) -> DataFrame:
    """Publish the win-back list of high-fee users and return the published table."""
    return replace_parquet(
        winback_list(churn_labels(user_features(source, as_of))),
        f"{target}/churn_winback_list",
    )


def train_churn_model(source: Source, model_location: str, as_of: date) -> None:
    """Fit the logistic model on a snapshot of all users at the end of `as_of` and save it as a table."""

    def filter_as_of(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.where(F.col(timestamp_col) < start_of_day(as_of + timedelta(days=1)))

    users = filter_as_of(source.users, "reg_time")
    totals = trader_totals(filter_as_of(source.trades, "ts"))
    logins = filter_as_of(source.logins, "login_ts")
    cash = filter_as_of(source.cash, "ts")
    train_df = materialize(
        churn_labels(churn_features(users, totals, logins, cash, as_of))
    )
    replace_parquet(
        model_table(fit_logistic(train_df, model_inputs(train_df)), as_of),
        model_location,
    )


def score_churn(
    source: Source, model_location: str, target: str, as_of: date
) -> DataFrame:
    """Score every user with a saved model, publish the scores as `<target>/churn_batch_scores` and return them.

    `in_training` tells whether the user had registered by the model's training date.
    """
    model = source.spark.read.parquet(model_location)
    model_age_days = days_until(as_of, model.agg(F.max("trained_on")).scalar())
    in_training = F.coalesce(
        F.col("account_age_days") >= model_age_days, F.lit(False)
    ).alias("in_training")
    scored_users = score_users(model, user_features(source, as_of))
    scores = scored_users.select(
        "user_id", in_training, "unseen_channel", "probability", "predicted"
    )
    return replace_parquet(scores, f"{target}/churn_batch_scores")
