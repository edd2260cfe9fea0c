"""Tests that loads and merges are idempotent and recover from partial failures."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.exchange import make_asset, make_feed_row, order, trade, make_user
from tradelens.plans import incremental, loads
from tradelens.plans.incremental import IncrementalUserDaily
from tradelens.queries import warehousing
from tradelens.queries.sql_parts import LOADED_TRADES
from tradelens.sources import schema
from tradelens.sources.parquet import Folder, append_missing, append_parquet


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash(*_arguments):
    raise SimulatedCrash


@pytest.fixture
def awkward(spark, awkward_dir):
    return Folder(spark, awkward_dir)


def test_invalid_records_are_quarantined_unchanged_exactly_once(exchange, tmp_path):
    records = [
        trade(1, fee=None, side="?"),
        trade(1, side="BUY "),
        trade(1, symbol="A" * 21),
        trade(1, side="sell"),
    ]
    source = exchange(
        trade_feed=[make_feed_row(row, seq=seq) for seq, row in enumerate(records)]
    )
    for feed in (source.trade_feed, source.trade_feed, source.trade_feed.limit(0)):
        result = loads.load_trade_feed(feed, source.trades, str(tmp_path))
        quarantine = result.quarantine.orderBy("seq")
        assert [row.reason for row in quarantine.collect()] == [
            "missing_value",
            "bad_side",
            "symbol_too_long",
        ]
        assert (
            quarantine.drop("reason").collect()
            == source.trade_feed.where("seq < 3").collect()
        )
        assert result.trades.select("trade_id", "side").collect() == [(1, "SELL")]


def test_quarantine_avoids_join_and_keeps_null_and_duplicate_ids(
    exchange, tmp_path, monkeypatch, capsys
):
    # Synthetic data: a misspelled side, delivered twice for a new trade and once for an existing one.
    records = {
        1: trade(None),
        2: trade(2, side="BYU"),
        3: trade(1, side="BYU"),
        4: trade(2),
    }
    source = exchange(
        fact_trade=[trade(1)],
        trade_feed=[make_feed_row(records[seq], seq=seq) for seq in (1, 2, 2, 3, 4)],
    )
    monkeypatch.setattr(
        loads,
        "append_missing",
        lambda df, *args: df.explain() or append_missing(df, *args),
    )
    quarantine = loads.load_trade_feed(
        source.trade_feed, source.trades, str(tmp_path)
    ).quarantine
    assert quarantine.columns == [*source.trade_feed.columns, "reason"]
    expected_reasons = [
        (1, "missing_value"),
        (2, "bad_side"),
        (2, "bad_side"),
        (3, "bad_side"),
    ]
    assert sorted(quarantine.select("seq", "reason").collect()) == expected_reasons
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_rerun_completes_partial_trade_load(awkward, tmp_path, monkeypatch):
    def crash_after_partial_append(df, path):
        append_parquet(df.limit(20), path)
        crash()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loads, "append_parquet", crash_after_partial_append)
        loads.load_trade_feed(awkward.trade_feed, awkward.trades, str(tmp_path))
    result = loads.load_trade_feed(awkward.trade_feed, awkward.trades, str(tmp_path))
    assert_matches_sql(result.trades, f"FROM {LOADED_TRADES}", awkward.location)


@pytest.mark.parametrize(
    ("merge", "feed", "table", "statement"),
    [
        (
            loads.merge_order_feed,
            schema.ORDER_FEED,
            schema.FACT_ORDER,
            warehousing.ORDER_STATUS_UPSERT_SQL,
        ),
        (
            loads.merge_user_feed,
            schema.USER_FEED,
            schema.DIM_USER,
            warehousing.USER_DIMENSION_UPSERT_SQL,
        ),
    ],
    ids=["orders", "users"],
)
def test_out_of_order_and_replayed_batches_match_single_merge(
    awkward, tmp_path, merge, feed, table, statement
):
    feed_df = awkward.read(feed)
    id_col = feed.columns[0]
    for remainder in (2, 0, 1, 2):
        merged = merge(
            feed_df.where(f"{id_col} % 3 = {remainder}"),
            awkward.read(table),
            f"{tmp_path}/pieces",
        )
    assert_matches_sql(merged.table.drop("changed_ts"), statement, awkward.location)
    single_merge = merge(feed_df, awkward.read(table), f"{tmp_path}/at_once")
    assert_same_rows(merged.quarantine.collect(), single_merge.quarantine.collect())


def test_failed_merge_preserves_previous_state(exchange, tmp_path, monkeypatch):
    events = [
        make_feed_row(order(1, "filled", "06-02 00:00"), event_id=1),
        make_feed_row(order(1, "LOST"), event_id=2),
    ]
    source = exchange(fact_order=[order(1)], order_feed=events)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            loads,
            "merge_latest",
            lambda target_df, *_: target_df.where("raise_error('disk full') IS NULL"),
        )
        loads.merge_order_feed(source.order_feed, source.orders, str(tmp_path))
    assert (
        loads.merge_order_feed(source.order_feed.limit(0), source.orders, str(tmp_path))
        .table.first()
        .status
        == "OPEN"
    )

    merged = loads.merge_order_feed(source.order_feed, source.orders, str(tmp_path))
    assert merged.table.select("status", "event_id").collect() == [("FILLED", 1)]
    assert merged.quarantine.select("event_id", "reason").collect() == [
        (2, "bad_status")
    ]


def test_incremental_update_rewrites_only_affected_partitions(exchange, tmp_path):
    source = exchange(
        dim_user=[make_user(1)],
        dim_asset=[make_asset(1, "AAA"), make_asset(2, "BBB")],
        fact_trade=[
            trade(1, ts="05-01 10:00"),
            trade(2, ts="05-02 10:00"),
            trade(3, ts="05-03 10:00"),
        ],
        trade_feed=[
            make_feed_row(trade(4, ts="05-01 11:00"), seq=1),
            make_feed_row(trade(5, ts="05-03 11:00", base_asset_id=2), seq=2),
        ],
    )
    summary = IncrementalUserDaily(source, str(tmp_path))

    def list_parquet_files():
        return set(Path(summary.summary_path).rglob("*.parquet"))

    summary.update(source.trade_feed.limit(0))
    initial_files = list_parquet_files()
    summary.update(source.trade_feed)
    updated_files = list_parquet_files()
    assert {path.parent.name for path in initial_files & updated_files} == {
        "trade_date=2026-05-02"
    }
    assert sorted(
        summary.read().select("trade_date", "trade_cnt", "asset_variety").collect()
    ) == [
        (date(2026, 5, 1), 2, 1),
        (date(2026, 5, 2), 1, 1),
        (date(2026, 5, 3), 2, 2),
    ]

    summary.update(source.trade_feed)
    summary.apply(source.trade_feed)
    assert list_parquet_files() == updated_files and summary.progress() == 2


def test_interrupted_update_resumes_with_different_batch_boundaries(
    awkward, tmp_path, monkeypatch
):
    summary = IncrementalUserDaily(awkward, str(tmp_path))
    summary.update(awkward.trade_feed.where("seq < 300"))
    high_watermark = summary.progress()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental, "overwrite_partitions", crash)
        summary.update(awkward.trade_feed)
    assert summary.progress() == high_watermark

    restarted = IncrementalUserDaily(awkward, str(tmp_path))
    restarted.update(awkward.trade_feed, batches=2)
    assert_matches_sql(
        restarted.read(), warehousing.USER_DAILY_INCREMENTAL_SQL, awkward.location
    )
