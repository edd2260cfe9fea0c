"""Scalability tests for the queries: large-table code paths and physical plans."""

import re
from functools import partial

import pytest

from tests.comparing import QUERIES, ORACLE_SQL, assert_matches_sql
from tests.exchange import AS_OF, make_asset, trade, make_user
from tradelens.concurrency import run_concurrently
from tradelens.operators.activity import trader_totals
from tradelens.operators.layers import dws_user_daily, enrich_valid_trades
from tradelens.plans.nightly import NightlyRun
from tradelens.sources.parquet import Folder
from tradelens.sources.scratch import materialize, unique_name

# Queries that switch strategy once a table is too large to broadcast or to sort in a single task.
SIZE_DEPENDENT = {
    "lookups": (
        "attach_close_price",
        "channel_fee_curve",
        "cohort_retention",
        "detail_reconciliation",
        "dwd_trade_detail",
        "fee_rate_audit",
        "off_market_trades",
        "price_trades",
        "stored_constraint_audit",
        "tier_gmv_outliers",
        "vip_upgrade_effect",
    ),
    "ranks": (
        "churn_roc_auc",
        "fee_concentration",
        "order_fill_rate",
        "ordered_funnel",
        "rfm_segments",
        "whale_retail_profile",
    ),
    "timelines": (
        "fee_by_login_device",
        "round_trip_accounts",
        "stream_deposit_to_trade",
        "vip_level_history",
    ),
    "feeds": (
        "stream_revenue_daily",
        "stream_trade_detail",
        "trade_feed_load",
        "user_daily_incremental",
    ),
    "referrals": ("referral_downline_fees", "referral_roots"),
}


@pytest.fixture
def plan_of(spark, awkward_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        QUERIES[name](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, configure, monkeypatch):
    """Capture the physical plans of a function's intermediate writes and actions, followed by that of its result."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    df_class, plans = type(spark.range(0)), []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(
            df_class,
            name,
            lambda df, action=getattr(df_class, name): action(record_plan(df)),
        )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df, writer=df_class.write.fget: writer(record_plan(df))),
    )

    def capture_plans(func, *args):
        record_plan(func(*args))
        return "\n".join(plans)

    return capture_plans


def find_unpartitioned_window_inputs(plans):
    """Return the input plan nodes of unpartitioned windows, excluding those aggregated to one row per range."""
    input_nodes = re.findall(
        r"Window .*\n(?:.*Sort .*\n)?.*Exchange SinglePartition.*\n(.*)", plans
    )
    return [node for node in input_nodes if "HashAggregate(keys=[_range" not in node]


@pytest.mark.parametrize("kind", SIZE_DEPENDENT)
def test_large_table_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_large, kind
):
    def check_query(name):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), ORACLE_SQL[name], awkward_dir
        )

    run_concurrently(
        spark, {name: partial(check_query, name) for name in SIZE_DEPENDENT[kind]}
    )


@pytest.mark.parametrize(
    "name",
    [
        "churn_feature_matrix",
        "churn_roc_auc",
        "fee_by_login_device",
        "fee_concentration",
        "gmv_outliers",
        "order_log",
        "retention_curve",
        "rfm_segments",
        "round_trip_accounts",
        "stratified_split",
        "trader_pnl",
        "user_sessions",
        "vip_level_history",
        "weekly_cohort_matrix",
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, awkward_dir, plans_run_by, name
):
    plans = plans_run_by(QUERIES[name], spark, awkward_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plans)
    assert not find_unpartitioned_window_inputs(plans)


def test_detects_unpartitioned_window_upstream_of_materialization(spark, plans_run_by):
    ranked = spark.range(0, 10, numPartitions=2).selectExpr(
        "ntile(5) OVER (ORDER BY -id) AS tile"
    )
    assert find_unpartitioned_window_inputs(plans_run_by(materialize, ranked))


@pytest.mark.parametrize(
    "name",
    [
        "ads_revenue_daily",
        "ads_user_rfm",
        "channel_fee_curve",
        "detail_reconciliation",
        "dws_user_daily",
        "revenue_dashboard_cube",
    ],
)
def test_trades_are_scanned_once_and_preaggregated_before_shuffle(
    spark, sample_dir, configure, plans_run_by, name
):
    # High enough to broadcast the asset dimension, but not the user dimension.
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    plan_above_scan, _ = plans_run_by(QUERIES[name], spark, sample_dir).split(
        "fact_trade.parquet"
    )
    assert re.search(
        r"HashAggregate.*partial_",
        plan_above_scan.rpartition("Exchange hashpartitioning")[2],
    )


@pytest.mark.parametrize(
    "name", ["fee_by_login_device", "vip_level_history", "whale_retail_profile"]
)
def test_trades_are_scanned_at_most_twice(
    spark, awkward_dir, as_if_large, plans_run_by, name
):
    assert (
        plans_run_by(QUERIES[name], spark, awkward_dir).count("fact_trade.parquet") <= 2
    )


def test_nightly_analyses_and_models_share_user_and_asset_aggregates(
    exchange, tmp_path, plans_run_by
):
    source = exchange(
        dim_user=[make_user(1)], dim_asset=[make_asset(1, "AAA")], fact_trade=[trade(1)]
    )
    nightly_run = NightlyRun(
        source, str(tmp_path), AS_OF, "starter_bonus", unique_name("nightly")
    )

    def run_through(step):
        nightly_run.run(stop_after=step)
        return source.users

    cumulative_scans = {
        step: plans_run_by(run_through, step).count("store/fact_trade")
        for step in ("test", "churn")
    }
    assert cumulative_scans["churn"] - cumulative_scans["test"] == 2


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("daily_active_traders", "user_id ts"),
        ("funnel_summary", "user_id"),
        ("rfm_metrics", "user_id fee ts"),
        ("fee_by_symbol", "base_asset_id fee"),
    ],
)
def test_trade_scan_prunes_unused_columns(plan_of, name, columns):
    (scan,) = [
        line for line in plan_of(name).splitlines() if "fact_trade.parquet" in line
    ]
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()


def test_totals_without_active_days_use_single_shuffle(plan_of):
    assert plan_of("rfm_metrics").count("Exchange") == 1


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(amount,0", plan_of("revenue_dashboard_cube")
    )


def test_distinct_day_and_asset_counts_avoid_extra_shuffle(
    spark, awkward_dir, plans_run_by
):
    source = Folder(spark, awkward_dir)
    assert (
        plans_run_by(trader_totals, source.trades).count("Exchange hashpartitioning")
        == 1
    )
    both_plans = plans_run_by(
        dws_user_daily, enrich_valid_trades(source.trades, source.assets)
    )
    assert both_plans.count("Exchange hashpartitioning") == 2
