"""Tests for warehouse publishing, the data quality gate and the nightly run."""

from pathlib import Path

import pytest

from tests.comparing import ORACLE_SQL, assert_matches_sql, assert_same_rows
from tests.exchange import AS_OF, make_asset, make_feed_row, trade, make_user
from tradelens.operators import activity
from tradelens.plans import churn, loads, nightly, publishing, reports
from tradelens.plans.nightly import NightlyRun
from tradelens.sources.parquet import Folder
from tradelens.sources.schema import FACT_TRADE
from tradelens.sources.scratch import materialize, unique_name

DIMENSIONS = {
    "dim_user": [make_user(1), make_user(2)],
    "dim_asset": [make_asset(1, "AAA")],
}


@pytest.fixture
def new_run(tmp_path):
    """Create runs with unique catalog names to simulate separate applications without a shared metastore."""
    return lambda source: NightlyRun(
        source, str(tmp_path), AS_OF, "starter_bonus", unique_name("nightly")
    )


@pytest.fixture
def source(exchange):
    return exchange(
        **DIMENSIONS,
        fact_trade=[trade(1)],
        trade_feed=[make_feed_row(trade(2, 2), seq=1)],
    )


def make_flaky(func, times):
    """Wrap `func` so that its first `times` calls raise `OSError`."""
    failures = iter(range(times))

    def wrapper(*args):
        if next(failures, None) is not None:
            raise OSError("storage is unavailable")
        return func(*args)

    return wrapper


def test_small_report_is_shown_without_truncation(spark, tmp_path, capsys):
    report = publishing.Report(lambda: spark.range(1500), ["id"], show=True)
    publishing.publish_reports(spark, {"days": report}, str(tmp_path))
    assert "1499" in capsys.readouterr().out


def test_nightly_rerun_runs_all_stages_without_duplicating_rows(new_run, source):
    counts = []
    for _ in range(2):
        run = new_run(source)
        assert run.run() == list(nightly.STAGES)
        counts.append(
            {row.output: row.row_count for row in run.output_counts().collect()}
        )
    assert (
        counts[0] == counts[1]
        and counts[0]["fact_trade"] == counts[0]["dwd_trade_detail"] == 2
    )


@pytest.mark.parametrize(
    "trades",
    [
        [],
        [
            trade(1),
            trade(1),
            trade(2, ts=None),
            trade(3, 2, None),
            trade(4, None),
            trade(5, 1, "05-08 00:00"),
        ],
    ],
    ids=["none", "undated, unowned and repeated"],
)
def test_days_and_features_from_shared_totals_match_raw_trades(exchange, trades):
    data = exchange(
        dim_user=[
            make_user(1),
            make_user(1),
            make_user(2),
            make_user(3),
            make_user(None),
        ],
        fact_trade=trades,
    )
    totals = materialize(activity.trader_totals_with_dates(data.trades))
    expected_days = (
        activity.trades_to_activity(data.trades)
        .select("user_id", "trade_date")
        .distinct()
    )
    assert_same_rows(activity.trading_days(totals).collect(), expected_days.collect())
    assert_same_rows(
        churn.user_features(data, AS_OF, totals).collect(),
        churn.user_features(data, AS_OF).collect(),
    )


def test_reused_run_analyses_newly_loaded_trades(
    spark, new_run, source, exchange, tmp_path
):
    run = new_run(source)
    run.run(stop_after="analysis")
    assert new_run(source).run() == ["churn"]
    run.source = exchange(**DIMENSIONS, trade_feed=[make_feed_row(trade(3, 3), seq=2)])
    run.run(stop_after="analysis")
    assert (
        spark.read.parquet(f"{tmp_path}/analysis/daily_active_traders").first().dau == 3
    )


def test_failed_stage_is_retried_once(new_run, source, monkeypatch):
    monkeypatch.setattr(
        loads, "load_trade_feed", make_flaky(loads.load_trade_feed, times=1)
    )
    assert new_run(source).run(stop_after="load") == ["load"]


def test_business_suite_reports_match_reference_sql(
    spark, awkward_dir, tmp_path, capsys
):
    published = reports.run_business_suite(
        Folder(spark, awkward_dir), str(tmp_path), AS_OF
    )
    assert "x" * 21 in capsys.readouterr().out
    assert len(published) == 12
    for name in published:
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), ORACLE_SQL[name], awkward_dir
        )
