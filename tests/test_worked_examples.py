"""Tests against hand-calculated results, independent of the reference SQL."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.exchange import (
    AS_OF,
    make_asset,
    make_fill,
    make_cash_movement,
    order,
    trade,
    make_user,
    write_source_tables,
)
from tradelens.operators import (
    activity,
    bars,
    calendar,
    experiments,
    orders,
    pricing,
    referrals,
    rfm,
    risk,
)
from tradelens.operators.activity import trades_to_activity, trader_totals
from tradelens.queries import all_queries, trading


@pytest.fixture(scope="module")
def four_users(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("four_users"),
        dim_user=[
            make_user(1, "05-01 23:50"),
            make_user(2, "05-01 08:00", reg_channel="referral", vip_level=5),
            make_user(3, "05-02 12:00", reg_channel="creator", vip_level=1),
            make_user(4, "05-02 09:00"),
        ],
        dim_asset=[make_asset(1, "AAA"), make_asset(2, "BBB")],
        fact_deposit_withdraw=[
            make_cash_movement(1, 1),
            make_cash_movement(2, 1),
            make_cash_movement(3, 3, direction="WITHDRAW"),
            make_cash_movement(4, 4),
        ],
        fact_trade=[
            trade(1, 1, "05-02 00:10", amount=1000, fee=1),
            trade(2, 1, "05-02 15:00", amount=500, fee="0.5", base_asset_id=2),
            trade(3, 1, "05-31 10:00", amount=2000, fee=2),
            trade(4, 2, "05-08 09:00", amount=10000, fee=3),
            trade(5, 2, "06-01 09:00", amount=5000, fee="1.5", base_asset_id=2),
            trade(6, 4, "05-02 07:00", amount=0, fee=0),
        ],
    )


EXPECTED = {
    "platform_overview": [(4, 6, 18500, 8)],
    "funnel_summary": [(4, 2, 3, 2, 50.0, 75.0, 50.0)],
    "cohort_retention": [
        (date(2026, 5, 1), 2, 1, 1, 1, 50.0, 50.0),
        (date(2026, 5, 2), 2, 0, 0, 0, 0.0, 0.0),
    ],
    "retention_curve": [(0, 1, 25.0), (1, 1, 25.0), (7, 1, 25.0)],
    "rfm_segments": [
        (1, 31, 3, 3.5, 2, 3, 2, "lapsed"),
        (2, 30, 2, 4.5, 3, 2, 3, "regular_active"),
        (4, 60, 1, 0, 1, 1, 1, "lapsed"),
    ],
    "revenue_by_asset": [
        ("AAA", "major", 4, 13000, 6, 75.0),
        ("BBB", "major", 2, 5500, 2, 25.0),
    ],
    "revenue_by_vip": [
        (0, 2, 4, 3500, 3.5, 0.875),
        (1, 1, 0, None, None, None),
        (5, 1, 2, 15000, 4.5, 2.25),
    ],
    "channel_roi": [
        ("creator", 1, 0, 0.0, 0, 0),
        ("organic", 2, 2, 100.0, 3.5, 1.75),
        ("referral", 1, 1, 100.0, 4.5, 4.5),
    ],
    "churn_rate": [(4, 75.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_on_four_users(spark, four_users, name):
    assert sorted(all_queries()[name](spark, four_users).collect()) == EXPECTED[name]


def outcomes(spark, *arms):
    rows = [
        (arm, int(i < successes))
        for arm, (successes, size) in enumerate(arms)
        for i in range(size)
    ]
    return spark.createDataFrame(rows, "arm int, success int").withColumn(
        "experiment", F.lit("offer")
    )


def test_ztest_for_ten_vs_thirteen_percent(spark):
    result = experiments.two_proportion_ztest(
        outcomes(spark, (100, 1000), (130, 1000)), by=()
    ).first()
    assert (result.lift_pp, result.z) == pytest.approx((3.0, 2.1027), abs=1e-4)
    assert (result.p_value, result.significant) == (0.0355, True)


def test_readout_for_ten_vs_thirteen_percent_with_unequal_arms(spark):
    ztest_df = experiments.two_proportion_ztest(
        outcomes(spark, (100, 1000), (143, 1100))
    )
    result = experiments.experiment_readout(ztest_df).first()
    assert (result.lift_low_pp, result.lift_high_pp) == pytest.approx(
        (0.2784, 5.7216), abs=1e-4
    )
    assert (result.users_per_arm, result.split_p_value) == (1772, 0.0291)


@pytest.mark.parametrize("arms", [[(0, 0), (3, 9)], [(0, 5), (0, 9)], [(5, 5), (9, 9)]])
def test_ztest_is_null_for_empty_arm_or_zero_variance(spark, arms):
    result = experiments.two_proportion_ztest(outcomes(spark, *arms), by=()).first()
    assert (result.z, result.p_value, result.significant) == (None, None, None)


def test_arms_are_balanced_stable_and_independent_between_seeds(spark):
    users = spark.range(2**32, 2**32 + 20_000).toDF("user_id")
    arms = dict(experiments.assign_arms(users).collect())
    reseeded_arms = dict(experiments.assign_arms(users, seed=8).collect())
    ids = sorted(arms)
    for group in (ids, ids[::2], ids[:10_000]):
        for draws in (
            [arms[i] for i in group],
            [arms[i] ^ reseeded_arms[i] for i in group],
        ):
            assert abs(sum(draws) - len(group) / 2) <= 2 * math.sqrt(len(group))
    subset_arms = dict(
        experiments.assign_arms(users.where("user_id % 7 = 0").repartition(3)).collect()
    )
    assert subset_arms.items() <= arms.items()


@pytest.mark.parametrize(
    ("amounts", "scores"),
    [([100] * 10 + [1200], [3.16]), ([100] * 11, []), (["0.1"] * 9 + ["0.7"], [])],
)
def test_outliers_strictly_exceed_three_population_stddevs(exchange, amounts, scores):
    data = exchange(
        fact_trade=[trade(i, i, amount=amount) for i, amount in enumerate(amounts)]
    )
    assert [
        row.z_score for row in risk.gmv_outliers(trader_totals(data.trades)).collect()
    ] == scores


def test_core_ends_at_first_trader_reaching_cumulative_fee_threshold(exchange):
    data = exchange(
        fact_trade=[trade(i, i, fee=fee) for i, fee in enumerate([50, 30, 25, 0, -5])]
    )
    ranked_df = rfm.fee_concentration(trader_totals(data.trades)).orderBy("fee_rank")
    assert [(row.cum_pct, row.in_core) for row in ranked_df.collect()] == [
        (50.0, True),
        (80.0, True),
        (105.0, False),
        (105.0, False),
        (100.0, False),
    ]


def test_rfm_segments_are_configurable(exchange):
    data = exchange(fact_trade=[trade(i, i, fee=i) for i in range(5)])
    segments = [rfm.Segment("大户", "{m} = 5"), rfm.Segment("others", "true")]
    segmented_df = rfm.rfm_segments(
        trader_totals(data.trades), AS_OF, segments
    ).orderBy("user_id")
    assert [row.segment for row in segmented_df.collect()] == ["others"] * 4 + ["大户"]


def test_rolling_windows_are_configurable(exchange):
    data = exchange(
        fact_trade=[
            trade(1, 1, "06-01 00:00"),
            trade(2, 1, "06-02 00:00"),
            trade(3, 2, "06-06 00:00"),
        ]
    )
    rolling_df = activity.rolling_active_traders(
        trades_to_activity(data.trades), {"three_day": 3}
    ).orderBy("d")
    assert [row.three_day for row in rolling_df.collect()] == [1, 1, 1, 1, 0, 1]


def test_date_dimension_uses_iso_week_and_calendar_year(spark):
    days = calendar.date_dimension(spark, date(2025, 12, 28), date(2025, 12, 29)).drop(
        "date_id"
    )
    assert days.collect() == [(2025, 12, 28, 52, 4, 1), (2025, 12, 29, 1, 4, 0)]


def test_close_clamped_to_price_floor_carries_into_next_bar(spark, exchange):
    growth_factors = [0.1, 2.0, 3.0, 0.01, 1.5]
    returns = spark.createDataFrame(
        [
            (1, AS_OF + timedelta(days=day), growth)
            for day, growth in enumerate(growth_factors)
        ],
        "asset_id bigint, kline_date date, growth double",
    ).withColumns({"up": F.lit(1.1), "down": F.lit(0.9), "volume": F.lit(Decimal(1))})
    assets = exchange(dim_asset=[make_asset(1, "AAA", start_price="0.000002")]).assets
    series = bars.bars_from_returns(returns, assets).orderBy("kline_date").collect()
    assert [bar.close_price for bar in series] == pytest.approx(
        [1e-6, 2e-6, 6e-6, 1e-6, 1.5e-6], rel=1e-12, abs=0
    )
    assert series[0][2:5] == pytest.approx((2e-6, 2.2e-6, 0.9e-6), rel=1e-12, abs=0)


def test_fills_are_priced_with_custom_fee_schedule(exchange):
    data = exchange(
        dim_user=[make_user(1, vip_level=7), make_user(2)],
        dim_asset=[make_asset(1, "AAA", start_price=3)],
        fill_feed=[
            make_fill(1, price=None, notional=200),
            make_fill(1, price=None, notional=200),
            make_fill(2, user_id=2),
            make_fill(3, price="0.00000001", notional=10**8),
        ],
    )
    priced_df = pricing.price_trades(
        data.fill_feed, data.users, data.assets, data.bars, {7: Decimal("2.5")}
    )
    assert priced_df.select("fill_id", "symbol", "price", "qty", "fee").collect() == [
        (1, "AAA/USDT", 3, Decimal("66.66666667"), Decimal("0.05"))
    ]


@pytest.mark.parametrize("ids", [[-1, 0, 1, 2], [-(2**63), -1, 0, 2**63 - 1]])
def test_order_log_ids_are_unique_and_deterministic(exchange, ids):
    data = exchange(
        fact_trade=[trade(i) for i in ids], fact_order=[order(i) for i in ids]
    )
    log_rows = orders.order_log(data.trades, data.orders).collect()
    assert len({row.order_id for row in log_rows} - {None}) == 2 * len(ids)
    assert sorted(
        orders.order_log(data.trades.repartition(3), data.orders).collect()
    ) == sorted(log_rows)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_order_log_contains_trades_and_unfilled_orders(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        trading.order_log(spark, data_dir).drop("order_id"),
        trading.UNNUMBERED_ORDER_LOG_SQL,
        data_dir,
    )


def test_adding_large_id_preserves_existing_order_log_ids(exchange):
    original, extended = (
        exchange(fact_trade=[trade(i) for i in ids])
        for ids in ([10, 20], [10, 20, 2**62])
    )
    before, after = (
        set(orders.order_log(data.trades, data.orders).collect())
        for data in (original, extended)
    )
    assert before < after


def test_referral_traversal_handles_long_chain_and_cycle(exchange):
    length = 70
    chain = [
        make_user(i, referrer_id=i - 1 if i else None, reg_channel=f"C{i}")
        for i in range(length)
    ]
    cycle = [
        make_user(i, referrer_id=referrer)
        for i, referrer in {100: 101, 101: 102, 102: 100, 103: 100}.items()
    ]
    data = exchange(
        dim_user=chain + cycle, fact_trade=[trade(i, i, fee=1) for i in range(length)]
    )

    expected_chain = [(i, 0, i, "c0", False) for i in range(length)]
    expected_cycle = [(i, None, None, None, True) for i in range(100, 104)]
    assert (
        sorted(referrals.referral_roots(data.users).collect())
        == expected_chain + expected_cycle
    )

    downlines = referrals.referral_downlines(data.users, trader_totals(data.trades))
    assert sorted(downlines.collect()) == [
        (i, 1, *[length - 1 - i] * 3) for i in range(length - 1)
    ]
