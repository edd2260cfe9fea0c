"""Tests for streaming jobs with late data, duplicates and failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.comparing import assert_matches_sql
from tests.exchange import (
    make_asset,
    parse_ts,
    make_feed_row,
    make_fill,
    make_cash_movement,
    trade,
    make_user,
)
from tradelens.operators.feeds import split_into_batches, filter_by_batch_ids
from tradelens.queries import streams
from tradelens.sources.parquet import Folder, OverlaySource
from tradelens.sources.schema import DIM_ASSET, DIM_USER, FILL_FEED, TRADE_FEED
from tradelens.streaming.deposits import DepositActivationStream
from tradelens.streaming.fills import HourlyBarStream, TurnoverAlertStream
from tradelens.streaming.orders import OrderStatusMixStream
from tradelens.streaming.trades import (
    RevenueDailyStream,
    RfmMetricsStream,
    TradeDetailStream,
)

# (job class, reference SQL for its final table, whether it accepts input in arbitrary order)
JOBS = [
    (TradeDetailStream, streams.STREAM_TRADE_DETAIL_SQL, False),
    (RevenueDailyStream, streams.STREAM_REVENUE_DAILY_SQL, True),
    (
        RfmMetricsStream,
        f"SELECT * EXCLUDE (recency) FROM ({streams.STREAM_RFM_METRICS_SQL})",
        True,
    ),
    (TurnoverAlertStream, streams.STREAM_TURNOVER_ALERTS_SQL, True),
    (HourlyBarStream, streams.STREAM_HOURLY_BARS_SQL, True),
    (OrderStatusMixStream, streams.STREAM_ORDER_STATUS_MIX_SQL, True),
    (DepositActivationStream, streams.STREAM_DEPOSIT_TO_TRADE_SQL, True),
]


@pytest.fixture
def open_job(tmp_path):
    return lambda job_cls, source, **options: job_cls(
        source, f"{tmp_path}/landing", f"{tmp_path}/tables", **options
    )


def crash_after_writing(monkeypatch):
    """Make every batch fail after it has written its output but before its checkpoint is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("the application was killed")

        return original_foreach_batch(writer, write_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(
    ("job", "statement", "any_order"), JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_batch_replay_is_idempotent(
    spark, awkward_dir, open_job, monkeypatch, job, statement, any_order
):
    source = Folder(spark, awkward_dir)
    for batch_id in range(3):
        stream = open_job(job, source)
        for table, order_by in job.inputs.items():
            df = source.read(table)
            unordered_df = df.where(F.pmod(F.xxhash64(*df.columns), 3) == batch_id)
            stream.land(
                table,
                (
                    unordered_df
                    if any_order
                    else split_into_batches(df, order_by, 3)[batch_id]
                ),
            )
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="killed"
            ):
                crash_after_writing(patch)
                stream.drain()
        else:
            stream.drain()
    assert_matches_sql(open_job(job, source).result(), statement, awkward_dir)


def test_duplicate_does_not_replace_filtered_first_delivery(exchange, open_job):
    deliveries = [trade(1, amount=0), trade(2, side="?"), trade(1), trade(2)]
    source = exchange(
        dim_user=[make_user(1)],
        dim_asset=[make_asset(1, "AAA")],
        trade_feed=[make_feed_row(row, seq=seq) for seq, row in enumerate(deliveries)],
    )
    stream = open_job(TradeDetailStream, source)
    for batch_filter in ("seq < 2", "seq >= 2"):
        stream.land(TRADE_FEED, source.trade_feed.where(batch_filter))
        stream.drain()
    assert [row.trade_id for row in stream.result().collect()] == [2]
    assert stream.quarantine().select("seq", "reason").collect() == [(1, "bad_side")]


def test_user_dimension_is_refreshed_between_batches(exchange, open_job, tmp_path):
    source = exchange(
        dim_user=[make_user(1), make_user(2)],
        dim_asset=[make_asset(1, "AAA")],
        trade_feed=[make_feed_row(trade(i, i), seq=i) for i in (1, 2)],
    )
    stream = open_job(
        TradeDetailStream, source.with_table(DIM_USER, f"{tmp_path}/users")
    )
    for user_filter in ("user_id = 1", "user_id = 2"):
        source.users.where(user_filter).write.mode("append").parquet(
            f"{tmp_path}/users"
        )
        stream.land(TRADE_FEED, source.trade_feed.where(user_filter))
        stream.drain()
    assert stream.result().count() == 2


def test_late_fills_are_quarantined_and_future_timestamp_drops_no_rows(
    exchange, open_job
):
    late_fill = make_fill(2, "06-01 10:00", arrived_at="06-01 11:00:01")
    batches = [
        [make_fill(1, "12-31 00:00", arrived_at="06-01 10:00"), late_fill],
        [late_fill, make_fill(3, "06-01 12:00")],
        [
            make_fill(3, "06-01 12:00"),
            make_fill(4, "06-01 12:30", arrived_at="06-01 13:30"),
        ],
    ]
    stream = open_job(HourlyBarStream, exchange())
    for fills in batches:
        stream.land(FILL_FEED, exchange(fill_feed=fills).fill_feed)
        stream.drain()
    bars = stream.result().select("hour_start", "fills")
    assert sorted(bars.collect()) == [
        (parse_ts("06-01 12:00"), 2),
        (parse_ts("12-31 00:00"), 1),
    ]
    assert [row.fill_id for row in stream.late_fills().collect()] == [2]


@pytest.mark.parametrize(
    ("job", "statement"), [job[:2] for job in JOBS[:2]], ids=["detail", "revenue"]
)
def test_trades_join_late_arriving_dimensions(
    exchange, open_job, tmp_path, job, statement
):
    trades = [
        trade(1, 2, "05-01 10:00"),
        trade(2, 1, "05-02 10:00", base_asset_id=2),
        trade(3),
        trade(4),
    ]
    full_source = exchange(
        dim_user=[make_user(1), make_user(2)],
        dim_asset=[make_asset(1, "AAA"), make_asset(2, "BBB")],
        fact_trade=trades,
        trade_feed=[make_feed_row(row, seq=seq) for seq, row in enumerate(trades)],
    )
    overlay = OverlaySource(
        full_source.with_table(DIM_USER, f"{tmp_path}/users"),
        DIM_ASSET,
        f"{tmp_path}/assets",
    )
    stream = open_job(job, overlay)
    for new_id, batch_filter in ((1, "trade_id < 4"), (2, "trade_id = 4")):
        full_source.users.where(F.col("user_id") == new_id).write.mode(
            "append"
        ).parquet(f"{tmp_path}/users")
        full_source.assets.where(F.col("asset_id") == new_id).write.mode(
            "append"
        ).parquet(f"{tmp_path}/assets")
        for table in job.inputs:
            stream.land(table, full_source.read(table).where(batch_filter))
        stream.drain()
    assert_matches_sql(stream.result(), statement, full_source.location)


@pytest.mark.parametrize(
    ("job", "statement"),
    [JOBS[index][:2] for index in (1, 3, 4, 6)],
    ids=["revenue", "alerts", "bars", "deposits"],
)
def test_late_row_recomputes_only_its_date_partition(
    exchange, open_job, job, statement
):
    def make_source(events):
        return exchange(
            dim_user=[make_user(1)],
            dim_asset=[make_asset(1, "AAA")],
            fact_trade=[trade(i, ts=ts) for i, ts in events],
            fact_deposit_withdraw=[make_cash_movement(i, ts=ts) for i, ts in events],
            fill_feed=[make_fill(i, ts, notional=6000) for i, ts in events],
        )

    events = list(
        enumerate(
            ["03-01 23:58", "04-01 10:00", "06-01 10:00", "03-02 00:01", "06-01 10:01"]
        )
    )
    stream = open_job(job, make_source(events))
    for batch in (make_source(events[:3]), make_source(events[3:])):
        # Corrupt the intermediate date partition so that a read fails and a rewrite is detectable.
        corrupted_files = list(
            Path(stream.target).glob("*/event_date=2026-04-01/*/*.parquet")
        )
        for path in corrupted_files:
            path.write_bytes(b"damaged on purpose")
        for table in job.inputs:
            stream.land(table, batch.read(table))
        stream.drain()
    assert corrupted_files and all(
        path.read_bytes() == b"damaged on purpose" for path in corrupted_files
    )
    assert_matches_sql(stream.result(), statement, stream.source.location)


def test_old_id_does_not_widen_id_range_filter(spark, tmp_path):
    spark.range(100_000).write.parquet(f"{tmp_path}/ids")
    batch_df = spark.range(99_990, 100_010).union(spark.range(5, 6))
    matched_df = filter_by_batch_ids(
        spark.read.parquet(f"{tmp_path}/ids"), batch_df, "id"
    )
    assert sorted(row.id for row in matched_df.collect()) == [
        5,
        *range(99_990, 100_000),
    ]
    assert "<= 5)" in matched_df._jdf.queryExecution().optimizedPlan().toString()


def test_backlog_is_processed_in_bounded_batches(spark, awkward_dir, open_job):
    stream = open_job(HourlyBarStream, Folder(spark, awkward_dir), max_batch_bytes=1)
    stream.land(FILL_FEED, stream.source.fill_feed.repartition(3))
    stream.drain()
    assert len(list(Path(stream.target, "late_fills").iterdir())) == 3
    assert_matches_sql(stream.result(), streams.STREAM_HOURLY_BARS_SQL, awkward_dir)
