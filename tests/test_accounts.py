"""Tests for FIFO P&L, sessionization, VIP upgrades, the constraint audit and planned experiment allocations."""

from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.comparing import run_sql
from tests.exchange import (
    AS_OF,
    make_asset,
    parse_ts,
    make_cash_movement,
    trade,
    make_user,
)
from tradelens.plans.audit import audit_constraints
from tradelens.queries import ab_tests, engagement, trading, warehousing


def reference_fifo_pnl(trades, mark_price):
    """Return trade count, net quantity, realised P&L, mark price, unrealised P&L and fees, closing lots FIFO."""
    lots, realised = deque(), Decimal(0)
    for qty, price, _ in trades:
        while qty and lots and lots[0][0] * qty < 0:
            lot_qty, lot_price = lots.popleft()
            closed_qty = min(abs(lot_qty), abs(qty)).copy_sign(lot_qty)
            realised, qty = (
                realised + closed_qty * (price - lot_price),
                qty + closed_qty,
            )
            if lot_qty != closed_qty:
                lots.appendleft((lot_qty - closed_qty, lot_price))
        if qty:
            lots.append((qty, price))
    unrealised = sum(
        (lot_qty * (mark_price - lot_price) for lot_qty, lot_price in lots), Decimal(0)
    )
    pnl = [
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in (realised, unrealised)
    ]
    return (
        len(trades),
        sum(lot_qty for lot_qty, _ in lots),
        pnl[0],
        mark_price,
        pnl[1],
        sum(fee for _, _, fee in trades),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_pnl_matches_fifo_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    if folder == "awkward_dir":
        request.getfixturevalue("as_if_large")
    sql = f"""
        SELECT user_id, base_asset_id,
               coalesce((SELECT last(close_price ORDER BY kline_date, id) FROM fact_kline k
                         WHERE k.asset_id = a.asset_id AND close_price > 0 AND kline_date <= '{AS_OF}'), start_price),
               if(upper(side) = 'BUY', qty, -qty), price, fee
        FROM fact_trade JOIN dim_asset a ON asset_id = base_asset_id
        WHERE price > 0 AND qty > 0 AND upper(side) IN ('BUY', 'SELL') ORDER BY ts, trade_id"""
    positions = defaultdict(list)
    for row in run_sql(sql, data_dir)[1]:
        positions[row[:3]].append(row[3:])
    with localcontext(prec=80):
        expected = [
            (*key, *reference_fifo_pnl(trades, mark_price))
            for (*key, mark_price), trades in positions.items()
        ]
    result_df = trading.trader_pnl(spark, data_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    decimal_types = [
        "decimal(38,8)",
        "decimal(38,2)",
        "decimal(20,8)",
        "decimal(38,2)",
        "decimal(38,8)",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 3 + decimal_types


def test_pnl_avoids_double_rounding(spark, exchange):
    def round_trip(user_id, qty, buy_price, sell_price):
        buy = trade(2 * user_id, user_id, qty=qty, price=buy_price)
        return [
            buy,
            trade(2 * user_id + 1, user_id, side="SELL", qty=qty, price=sell_price),
        ]

    # 0.00499999 * 1.000002 = 0.00499999999998, which would become 0.01 if first rounded to eight decimal places.
    trades = round_trip(1, "0.00499999", 1, "2.000002") + round_trip(
        2, "0.00499999", "2.000002", 1
    )
    data_dir = exchange(
        dim_asset=[make_asset(1, "AAA")],
        fact_trade=trades + round_trip(3, "0.005", 2, 1),
    ).location
    pnl_df = trading.trader_pnl(spark, data_dir).select("user_id", "realised_pnl")
    assert dict(pnl_df.collect()) == {1: 0, 2: 0, 3: Decimal("-0.01")}


def test_session_ends_only_when_gap_exceeds_30_minutes(spark, exchange):
    times = ["06-01 23:40", "06-02 00:10", "06-02 00:40:00.000001"]
    logins = [
        {"id": i, "user_id": 1, "login_ts": times[1], "device": device}
        for i, device in ((2, "ios"), (1, "Web"))
    ]
    source = exchange(
        fact_trade=[trade(i, ts=time) for i, time in enumerate(times)],
        fact_login=logins,
    )
    assert sorted(engagement.user_sessions(spark, source.location).collect()) == [
        (1, parse_ts(times[0]), parse_ts(times[1]), 2, 0, 2, 0, Decimal("0.2"), "web"),
        (1, parse_ts(times[2]), parse_ts(times[2]), 0, 0, 1, 0, Decimal("0.1"), None),
    ]


def test_vip_upgrade_effect_compares_30_days_before_and_after(spark, exchange):
    fees = {
        "04-30 23:59": 1000,
        "05-01 00:00": 2,
        "05-31 23:00": 1000,
        "06-30 23:59": 3,
        "07-01 00:00": 1000,
    }
    source = exchange(
        dim_user=[make_user(1), make_user(2, "05-02 00:00")],
        user_feed=[
            {**make_user(i, vip_level=2), "change_id": i, "changed_ts": "05-31 12:00"}
            for i in (1, 2)
        ],
        fact_trade=[
            trade(i, ts=time, fee=fee) for i, (time, fee) in enumerate(fees.items())
        ],
    )
    assert warehousing.vip_upgrade_effect(spark, source.location).collect() == [
        (0, 2, 1, 1, 100, 100, 2, 3, 1, 50.0)
    ]


def test_audit_reports_unique_enum_and_orphan_violations(spark, exchange, tmp_path):
    source = exchange(
        dim_user=[make_user(1)],
        dim_asset=[make_asset(1, "ETA"), make_asset(2, "éta"), make_asset(3, "ETA ")],
        fact_deposit_withdraw=[
            make_cash_movement(1, direction="deposit"),
            make_cash_movement(2, 9, direction="TRANSFER"),
        ],
    )
    report = audit_constraints(source, str(tmp_path)).collect()
    assert len(report) == 22 and sorted(
        row.column_name for row in report if not row.passed
    ) == ["direction", "symbol"]
    assert sorted(
        spark.read.parquet(f"{tmp_path}/constraint_violations").collect()
    ) == [
        ("dim_asset", "symbol", "unique", 1, "ETA"),
        ("dim_asset", "symbol", "unique", 2, "éta"),
        ("fact_deposit_withdraw", "direction", "enum", 2, "TRANSFER"),
        ("fact_deposit_withdraw", "user_id", "orphan", 2, "9"),
    ]


def test_planned_share_comes_from_latest_valid_plan(spark, awkward_dir):
    shares = dict(
        ab_tests.experiment_readout(spark, awkward_dir)
        .select("experiment", "planned_share")
        .collect()
    )
    assert shares == {"starter_bonus": 0.25, "Starter_Bonus": 0.5, "no_control": 0.5}
