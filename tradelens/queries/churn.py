"""Churn queries. A user has churned after more than 30 days without a trade, or if they never traded."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.defaults import FORECAST_CUTOFF, QUARTER_START, REPORTING_DATE
from tradelens.ml import evaluation, features, forecast, models, preparation
from tradelens.ml.features import LABEL, NUMERIC_FEATURES
from tradelens.ml.inputs import model_inputs
from tradelens.operators.activity import trades_to_activity
from tradelens.plans.churn import (
    run_churn_models,
    run_winback,
    score_churn,
    train_churn_model,
    user_features,
)
from tradelens.queries.sql_parts import AS_OF
from tradelens.sources.parquet import Folder
from tradelens.sources.scratch import materialize, scratch_path

CANDIDATE_SCORES = (
    "days_since_last_trade",
    "trades",
    "fee",
    "active_days",
    "logins",
    "deposit_usd",
)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile, trading, login and deposit features for each user."""
    return user_features(Folder(spark, data_dir), REPORTING_DATE)


CHURN_FEATURES_SQL = f"""
SELECT user_id, kyc_level, vip_level, reg_channel, ({AS_OF} - reg_time::DATE)::INT AS account_age_days,
       trading.*, visits.*, deposits.*
FROM dim_user u,
LATERAL (SELECT count(*) AS trades, coalesce(sum(amount), 0) AS gmv, coalesce(sum(fee), 0) AS fee,
                count(DISTINCT ts::DATE) AS active_days,
                coalesce({AS_OF} - max(ts)::DATE, 999)::INT AS days_since_last_trade
         FROM fact_trade t WHERE t.user_id = u.user_id) trading,
LATERAL (SELECT count(*) AS logins FROM fact_login l WHERE l.user_id = u.user_id) visits,
LATERAL (SELECT count(*) AS deposit_cnt, coalesce(sum(amount_usd), 0) AS deposit_usd
         FROM fact_deposit_withdraw c WHERE c.user_id = u.user_id AND upper(direction) = 'DEPOSIT') deposits"""

_LABELLED = f"(SELECT *, (days_since_last_trade > 30)::INT AS churned FROM ({CHURN_FEATURES_SQL}))"


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the churn label to the features and drop trade recency to prevent target leakage."""
    return features.churn_labels(churn_features(spark, data_dir))


CHURN_LABELS_SQL = f"SELECT * EXCLUDE (days_since_last_trade) FROM {_LABELLED}"


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and churn percentage."""
    return features.churn_rate(churn_labels(spark, data_dir))


CHURN_RATE_SQL = (
    f"SELECT count(*) AS samples, 100 * avg(churned) AS churn_pct FROM {_LABELLED}"
)


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs in long format: each user's numeric features and one-hot encoded channel."""
    labelled = materialize(churn_labels(spark, data_dir))
    return model_inputs(labelled).long_form(labelled)


CHURN_FEATURE_MATRIX_SQL = f"""
WITH labelled AS {_LABELLED},
channels AS (
    SELECT channel, (9 + row_number() OVER (ORDER BY channel))::INT AS position
    FROM (SELECT DISTINCT lower(reg_channel) AS channel FROM dim_user))
SELECT user_id, unnest(range(10))::INT AS position, unnest({list(NUMERIC_FEATURES)}) AS feature,
       unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]) AS feature_value, churned
FROM labelled
UNION ALL
SELECT user_id, position, 'ch_' || channel, (channel = lower(reg_channel))::DOUBLE, churned FROM labelled, channels"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users 75/25 into training and test sets, stratified by churn label."""
    return preparation.stratified_split(
        churn_labels(spark, data_dir).select("user_id", LABEL)
    )


def churn_scaling_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised features and class weights, fitted on users who registered before the last quarter."""
    is_train = F.col("account_age_days") > (REPORTING_DATE - QUARTER_START).days
    users = materialize(churn_labels(spark, data_dir).withColumn("is_train", is_train))
    return preparation.scaled_and_weighted(users, features.numeric_inputs())


_Z_SCORES = ", ".join(
    f"""({name}::DOUBLE - avg({name}::DOUBLE) FILTER (is_train) OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (is_train) OVER (), 0), 1) AS z_{name}"""
    for name in NUMERIC_FEATURES
)
CHURN_SCALING_WEIGHTS_SQL = f"""
SELECT user_id, is_train, churned,
       CASE WHEN is_train THEN count(*) OVER (PARTITION BY is_train)
            / (count(DISTINCT churned) OVER (PARTITION BY is_train) * count(*) OVER (PARTITION BY is_train, churned))
       END AS weight,
       {_Z_SCORES}
FROM (SELECT *, {AS_OF} - account_age_days < DATE '{QUARTER_START}' AS is_train FROM {_LABELLED})"""


def _train_model(
    spark: SparkSession, data_dir: str, fit: Callable
) -> tuple[models.ChurnModel, DataFrame]:
    users = preparation.stratified_split(churn_labels(spark, data_dir))
    train = users.where("NOT is_test")
    return fit(train, model_inputs(train)), users


def _predict(model: models.ChurnModel, users: DataFrame) -> DataFrame:
    prediction_col = models.prediction("probability").alias("predicted")
    return model.score(users).select(
        "user_id", LABEL, "is_test", "probability", prediction_col
    )


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's churn probability with a class-weighted logistic regression."""
    return _predict(*_train_model(spark, data_dir, models.fit_logistic))


def churn_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's test-set lift by score decile, showing how many churners a campaign would reach."""
    return evaluation.lift_by_decile(
        churn_logistic(spark, data_dir).where("is_test"), "probability"
    )


def churn_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's churn probability with a class-weighted random forest."""
    return _predict(*_train_model(spark, data_dir, models.fit_forest))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top eight features in descending order of importance."""
    forest, _ = _train_model(spark, data_dir, models.fit_forest)
    return models.feature_importance(spark, forest)


def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each candidate feature to identify weak predictors and target leakage."""
    labelled = churn_features(spark, data_dir).withColumn(LABEL, features.has_churned())
    return evaluation.roc_auc(labelled, CANDIDATE_SCORES)


# Compute AUC with the Mann-Whitney rank-sum formula; tied scores get their mean rank.
CHURN_ROC_AUC_SQL = f"WITH labelled AS {_LABELLED} " + " UNION ALL ".join(
    f"""SELECT '{score}' AS score_name, count(*) FILTER (churned = 1) AS positives,
               count(*) FILTER (churned = 0) AS negatives,
               (sum(churned * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (SELECT churned, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
              FROM labelled WINDOW by_score AS (ORDER BY {score}))"""
    for score in CANDIDATE_SCORES
)


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 for a baseline that predicts churn for users with no recent login."""
    logins = Folder(spark, data_dir).logins
    users = features.with_login_baseline(
        churn_labels(spark, data_dir), logins, REPORTING_DATE
    )
    return evaluation.classification_report(users, "predicted")


CHURN_CLASSIFICATION_REPORT_SQL = f"""
WITH users AS (
    SELECT if(churned = 1, 'churned', 'retained') AS truth,
           if(user_id IN (SELECT user_id FROM fact_login WHERE login_ts >= {AS_OF} - 30), 'retained', 'churned')
               AS guess
    FROM {_LABELLED}),
classes AS (
    SELECT label, (SELECT coalesce(avg((truth = guess)::INT), 0) FROM users WHERE guess = label) AS p,
           (SELECT coalesce(avg((truth = guess)::INT), 0) FROM users WHERE truth = label) AS r,
           (SELECT count(*) FROM users WHERE truth = label) AS n
    FROM (VALUES ('retained'), ('churned')) c (label)),
scored AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM classes)
SELECT *, (SELECT coalesce(avg((truth = guess)::INT), 0) FROM users) AS accuracy
FROM (SELECT label, p AS precision, r AS recall, f AS f1, n AS support FROM scored
      UNION ALL
      SELECT 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scored
      UNION ALL
      SELECT 'weighted_avg', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
             sum(f * n) / greatest(sum(n), 1), sum(n)::BIGINT FROM scored)"""


def churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both churn models and compare them on held-out users."""
    source = Folder(spark, data_dir, verify=True)
    return run_churn_models(source, scratch_path(spark, "churn"), REPORTING_DATE)[
        "churn_metrics"
    ]


def churn_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model as of a month earlier, then score users on the reporting date without refitting."""
    source = Folder(spark, data_dir)
    output_dir = scratch_path(spark, "scoring")
    train_churn_model(source, f"{output_dir}/model", FORECAST_CUTOFF)
    return score_churn(source, f"{output_dir}/model", output_dir, REPORTING_DATE)


def churn_winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top quintile of users by fees, prioritising likely churners for win-back outreach."""
    return run_winback(
        Folder(spark, data_dir), scratch_path(spark, "winback"), REPORTING_DATE
    )


def churn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a churn forecast for active traders, made as of a month earlier, against actual outcomes."""
    source = Folder(spark, data_dir)
    return forecast.churn_forecast(
        source.users,
        trades_to_activity(source.trades),
        source.logins,
        source.cash,
        FORECAST_CUTOFF,
    )
