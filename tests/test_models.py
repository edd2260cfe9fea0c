"""Validate the ML models against a reference implementation, simple baselines and held-out users."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tests.exchange import AS_OF, trade, make_user
from tradelens.defaults import FORECAST_CUTOFF
from tradelens.functions.dates import start_of_day
from tradelens.ml import evaluation, features, forecast
from tradelens.operators.activity import trades_to_activity
from tradelens.plans.churn import run_churn_models
from tradelens.queries import churn, segments
from tradelens.sources.parquet import Folder


def collect_by_user(df) -> pd.DataFrame:
    return (
        pd.DataFrame(df.collect(), columns=df.columns).set_index("user_id").sort_index()
    )


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    scores = scores.loc[labels.index].astype(float)
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def reference_logistic_probabilities(
    matrix: np.ndarray, labels: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Fit class-weighted logistic regression (C = 1) with damped Newton steps and return probabilities for all rows."""
    std = matrix[is_train].std(axis=0)
    scaled = (matrix - matrix[is_train].mean(axis=0)) / np.where(std == 0, 1, std)
    design = np.column_stack([scaled, np.ones(len(scaled))])
    x, y = design[is_train], labels[is_train]
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([1.0] * matrix.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(200):
        p = (1 + np.tanh(x @ beta / 2)) / 2
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        beta -= 0.5 * np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + penalty @ beta
        )
    return (1 + np.tanh(design @ beta / 2)) / 2


def feature_table(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(churn.CHURN_FEATURE_MATRIX_SQL, data_dir)
    return pd.DataFrame(rows, columns=columns).pivot(
        index="user_id", columns="feature", values="feature_value"
    )


@pytest.fixture(scope="module")
def inputs(sample_dir):
    return feature_table(sample_dir)


@pytest.fixture(scope="module")
def job_outputs(spark, sample_dir, tmp_path_factory):
    return run_churn_models(
        Folder(spark, sample_dir), str(tmp_path_factory.mktemp("churn")), AS_OF
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_logistic_model_matches_reference_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = collect_by_user(churn.churn_logistic(spark, data_dir))
    matrix = feature_table(data_dir).to_numpy()
    expected = reference_logistic_probabilities(
        matrix, scored.churned.to_numpy(), ~scored.is_test.to_numpy()
    )
    assert np.abs(scored.probability - expected).max() < 0.005
    assert scored.predicted.eq(scored.probability > 0.5).all()


def test_models_meet_baseline_auc_and_metrics_match_scores(job_outputs, inputs):
    scores = collect_by_user(job_outputs["churn_scores"])
    held_out = scores[scores.is_test]
    metrics = job_outputs["churn_metrics"].collect()
    assert sorted(row.model for row in metrics) == ["forest", "logistic"]
    for row in metrics:
        predicted = held_out[row.model] > 0.5
        precision = held_out.churned[predicted].mean()
        recall = predicted[held_out.churned == 1].mean()
        assert row[1:4] == pytest.approx(
            (len(scores), 100 * scores.churned.mean(), len(held_out))
        )
        assert row.auc == pytest.approx(
            pairwise_auc(held_out.churned, held_out[row.model])
        )
        assert row[5:] == pytest.approx(
            (precision, recall, 2 * precision * recall / (precision + recall))
        )
        assert row.auc >= pairwise_auc(held_out.churned, -inputs.active_days)


def test_job_outputs_forest_feature_importance_and_classification_report(
    job_outputs, inputs
):
    top_features = job_outputs["forest_feature_importance"].orderBy("rank").collect()
    importances = [row.importance for row in top_features]
    assert (
        len(top_features) == 8
        and importances == sorted(importances, reverse=True)
        and 0.5 < sum(importances) <= 1
    )
    assert {row.feature for row in top_features} <= set(inputs.columns)
    report = {row.label: row for row in job_outputs["forest_class_report"].collect()}
    assert report["weighted_avg"].recall == pytest.approx(report["churned"].accuracy)


def test_lift_and_cumulative_gain_by_decile(spark):
    users = spark.range(100).selectExpr(
        "id AS user_id", "id / 100 AS score", "int(id >= 85 OR id < 5) AS churned"
    )
    deciles = evaluation.lift_by_decile(users, "score").orderBy("decile")
    assert deciles.select("users", "churners", "lift", "captured_pct").collect() == [
        (10, 10, 5.0, 50.0),
        (10, 5, 2.5, 75.0),
        *[(10, 0, 0.0, 75.0)] * 7,
        (10, 5, 2.5, 100.0),
    ]


def test_winback_list_ranks_top_fee_payers(spark, sample_dir, inputs):
    winback = collect_by_user(churn.churn_winback_list(spark, sample_dir))
    users = collect_by_user(churn.churn_labels(spark, sample_dir))
    traders = users[users.trades > 0].sort_values("fee", ascending=False, kind="stable")
    assert set(winback.index) == set(traders.index[: math.ceil(len(traders) / 5)])
    assert (
        winback.contact.eq(winback.probability > 0.5).all()
        and winback.priority.isna().eq(~winback.contact).all()
    )

    contacts = winback[winback.contact]
    fees_at_risk = (contacts.probability * contacts.fee.astype(float)).sort_values(
        ascending=False, kind="stable"
    )
    assert list(contacts.priority[fees_at_risk.index]) == list(
        range(1, len(contacts) + 1)
    )
    labels = users.churned[winback.index]
    assert pairwise_auc(labels, winback.probability) >= pairwise_auc(
        labels, -inputs.active_days
    )


def test_single_class_data_skips_model_training(spark, exchange):
    data_dir = exchange(
        dim_user=[make_user(i) for i in range(8)],
        fact_trade=[trade(1, 1, "05-02 00:00")],
    ).location
    for query in (churn.churn_logistic, churn.churn_forest):
        assert (
            query(spark, data_dir).select("probability", "predicted").collect()
            == [(None, None)] * 8
        )
    assert {row[1:] for row in churn.churn_model_job(spark, data_dir).collect()} == {
        (8, 100.0, 2, *[None] * 4)
    }
    assert churn.churn_winback_list(spark, data_dir).drop("fee").collect() == [
        (1, 1.0, True, 1)
    ]


def test_forecast_backtest_meets_baseline_auc_within_tolerance(spark, sample_dir):
    statement = f"""
        SELECT user_id, (count(*) FILTER (day BETWEEN 0 AND 29) = 0)::INT AS churned,
               count(DISTINCT day) FILTER (day < 0) AS active_days
        FROM (SELECT user_id, ts::DATE - DATE '{FORECAST_CUTOFF}' AS day FROM fact_trade JOIN dim_user USING (user_id))
        GROUP BY user_id HAVING bool_or(day BETWEEN -30 AND -1)"""
    columns, rows = run_sql(statement, sample_dir)
    truth = pd.DataFrame(rows, columns=columns).set_index("user_id").sort_index()
    scored = collect_by_user(churn.churn_forecast_backtest(spark, sample_dir))
    assert scored.churned.equals(truth.churned)
    assert (
        pairwise_auc(truth.churned, scored.probability)
        >= pairwise_auc(truth.churned, -truth.active_days) - 0.03
    )


def test_forecast_ignores_data_on_or_after_cutoff(spark, sample_dir):
    source = Folder(spark, sample_dir)
    cutoff = start_of_day(FORECAST_CUTOFF)

    def perturb(df, ts_col):
        backdated_df = df.where(F.col(ts_col) >= cutoff).withColumn(ts_col, cutoff)
        return df.where(F.col(ts_col) < cutoff + timedelta(days=3)).unionByName(
            backdated_df
        )

    trades = perturb(source.trades, "ts")
    logins = perturb(source.logins, "login_ts")
    cash = perturb(source.cash, "ts")
    perturbed = collect_by_user(
        forecast.churn_forecast(
            source.users, trades_to_activity(trades), logins, cash, FORECAST_CUTOFF
        )
    )
    original = collect_by_user(churn.churn_forecast_backtest(spark, sample_dir))
    assert perturbed.probability.to_numpy() == pytest.approx(
        original.probability.to_numpy(), abs=1e-9
    )


def test_clusters_converge_deterministically_with_inertia_at_most_rfm_baseline(
    spark, sample_dir
):
    clustered = collect_by_user(segments.trader_clusters(spark, sample_dir))
    segmented = collect_by_user(segments.rfm_segments(spark, sample_dir))
    points = clustered.drop(columns="cluster")
    unscaled = np.column_stack(
        [
            segmented.recency,
            np.log1p(segmented.frequency),
            np.log1p(segmented.monetary.astype(float).clip(lower=0)),
        ]
    )
    assert points.to_numpy() == pytest.approx(
        (unscaled - unscaled.mean(axis=0)) / unscaled.std(axis=0)
    )

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(clustered.cluster).mean()
    nearest = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and np.mean(nearest == clustered.cluster) >= 0.98
    )
    assert compute_inertia(clustered.cluster) <= compute_inertia(segmented.segment)
    assert collect_by_user(segments.trader_clusters(spark, sample_dir)).cluster.equals(
        clustered.cluster
    )


@pytest.mark.parametrize("fees", [[1], [1, 1, 1], [1, 2], [1, 1, 2, 3]])
def test_fewer_than_k_distinct_points_each_form_a_cluster(spark, exchange, fees):
    data_dir = exchange(
        fact_trade=[trade(i, i, fee=fee) for i, fee in enumerate(fees)]
    ).location
    clustered = collect_by_user(segments.trader_clusters(spark, data_dir))
    assert len(clustered) == len(fees) and (clustered.z_recency == 0).all()
    assert set(clustered.cluster) == set(range(len(set(fees))))


@pytest.fixture
def mixed_users(spark):
    """Return users whose churn depends on numeric features and channel. Some ids >= 600 have unseen channels."""
    numeric_exprs = [
        f"pmod(hash(id, '{name}'), if(id < 600, 9, 18)) AS {name}"
        for name in features.NUMERIC_FEATURES
    ]
    channel_expr = (
        "if(id % 50 = 0, NULL, concat('C', id % if(id < 600, 20, 25))) AS reg_channel"
    )
    users = spark.range(800).selectExpr("id AS user_id", channel_expr, *numeric_exprs)
    # Halving puts values for ids >= 600 exactly on the split thresholds, midway between the values for lower ids.
    halved = {
        name: F.expr(f"{name} / if(user_id < 600, 1, 2)")
        for name in features.NUMERIC_FEATURES
    }
    return users.withColumns(
        {
            **halved,
            "churned": F.expr(
                "int(user_id % 20 < 3 OR trades + logins < user_id % 11)"
            ),
        }
    )


def test_held_out_users_do_not_leak_into_forest_training(
    spark, sample_dir, inputs, tmp_path
):
    scored = collect_by_user(churn.churn_forest(spark, sample_dir))
    held_out = scored[scored.is_test]
    assert pairwise_auc(held_out.churned, held_out.probability) >= pairwise_auc(
        held_out.churned, -inputs.active_days
    )

    source = Folder(spark, sample_dir)
    is_test = F.expr(f"user_id IN {tuple(map(int, held_out.index))}")
    overrides = {"kyc_level": 77, "reg_channel": "a channel of held-out users"}
    perturbed_cols = {
        name: F.when(is_test, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    source.users.withColumns(perturbed_cols).write.parquet(
        f"{tmp_path}/dim_user.parquet"
    )
    for table in ("fact_trade", "fact_login", "fact_deposit_withdraw"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    rescored = collect_by_user(churn.churn_forest(spark, str(tmp_path)))
    assert rescored[~rescored.is_test].equals(scored[~scored.is_test])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_batch_scoring_matches_reference_model_trained_at_cutoff(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    ts_cols = {
        "dim_user": "reg_time",
        "fact_trade": "ts",
        "fact_login": "login_ts",
        "fact_deposit_withdraw": "ts",
    }
    # Shift the cutoff snapshot forward a month to reproduce the training features at the current reporting date.
    for table, ts_col in ts_cols.items():
        df = spark.read.parquet(f"{data_dir}/{table}.parquet").where(
            F.col(ts_col).cast("date") <= FORECAST_CUTOFF
        )
        df.withColumn(ts_col, F.col(ts_col) + (AS_OF - FORECAST_CUTOFF)).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    train = feature_table(str(tmp_path))
    current = feature_table(data_dir)
    labels = collect_by_user(
        churn.churn_labels(spark, str(tmp_path))
    ).churned.to_numpy()
    matrix = np.vstack([train, current[train.columns]])
    expected = reference_logistic_probabilities(
        matrix, np.pad(labels, (0, len(current))), np.arange(len(matrix)) < len(train)
    )

    scored = collect_by_user(churn.churn_batch_scoring(spark, data_dir))
    assert np.abs(scored.probability - expected[len(train) :]).max() < 0.005
    assert list(scored.index[scored.in_training]) == list(train.index)


def test_batch_scoring_flags_unseen_channels_with_single_class_training_data(
    spark, exchange
):
    users = [
        make_user(1),
        make_user(2, "06-01 23:59"),
        make_user(3, "06-02 00:00", reg_channel="ORGANIC"),
    ]
    users.append(make_user(4, "06-02 00:00", reg_channel="ads"))
    scores = churn.churn_batch_scoring(spark, exchange(dim_user=users).location)
    expected = [(1, True, False), (2, True, False), (3, False, False), (4, False, True)]
    assert sorted(scores.collect()) == [(*row, None, None) for row in expected]
