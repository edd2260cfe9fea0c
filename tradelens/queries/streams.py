"""Queries that backfill a streaming job from the stored tables, in three batches with a restart after each."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.defaults import REPORTING_DATE
from tradelens.functions.dates import days_until
from tradelens.queries.sql_parts import (
    AS_OF,
    FIRST_DELIVERIES,
    clean_trades,
    exact_percent,
    revenue_daily,
)
from tradelens.sources.parquet import Folder
from tradelens.sources.scratch import scratch_path
from tradelens.streaming.deposits import DepositActivationStream
from tradelens.streaming.fills import HourlyBarStream, TurnoverAlertStream
from tradelens.streaming.job import StreamJob
from tradelens.streaming.orders import OrderStatusMixStream
from tradelens.streaming.trades import (
    RevenueDailyStream,
    RfmMetricsStream,
    TradeDetailStream,
)

_ON_TIME_FILLS = "(SELECT DISTINCT * FROM fill_feed WHERE notional > 0 AND arrived_at <= ts + INTERVAL 1 HOUR)"


def _backfill(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    scratch_dir = scratch_path(spark, "stream")
    return job_cls(
        Folder(spark, data_dir), f"{scratch_dir}/landing", f"{scratch_dir}/tables"
    ).backfill()


def stream_trade_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail layer by validating, deduplicating and enriching the trade stream."""
    return _backfill(TradeDetailStream, spark, data_dir)


STREAM_TRADE_DETAIL_SQL = f"SELECT * FROM {clean_trades(FIRST_DELIVERIES)}"


def stream_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily revenue dashboard from the trade stream."""
    return _backfill(RevenueDailyStream, spark, data_dir)


STREAM_REVENUE_DAILY_SQL = revenue_daily()


def stream_rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each trader's RFM metrics from the trade stream."""
    recency = days_until(REPORTING_DATE, "last_trade_ts").alias("recency")
    trader_metrics = _backfill(RfmMetricsStream, spark, data_dir)
    return trader_metrics.select(
        "user_id", "last_trade_ts", recency, "frequency", "monetary"
    )


STREAM_RFM_METRICS_SQL = f"""
SELECT user_id, max(ts) AS last_trade_ts, ({AS_OF} - max(ts)::DATE)::INT AS recency, count(*) AS frequency,
       sum(fee) AS monetary
FROM fact_trade GROUP BY user_id"""


def stream_turnover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for accounts whose turnover reaches the threshold within a ten-minute sliding window."""
    return _backfill(TurnoverAlertStream, spark, data_dir)


STREAM_TURNOVER_ALERTS_SQL = f"""
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS fills,
       sum(notional) AS notional
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start FROM {_ON_TIME_FILLS})
WHERE user_id IS NOT NULL GROUP BY user_id, window_start HAVING sum(notional) >= 10000"""


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fill stream into hourly OHLC bars."""
    return _backfill(HourlyBarStream, spark, data_dir)


STREAM_HOURLY_BARS_SQL = f"""
SELECT base_asset_id, date_trunc('hour', ts) AS hour_start, first(price ORDER BY ts, fill_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY ts, fill_id) AS close_price,
       sum(notional) AS notional, count(*) AS fills
FROM {_ON_TIME_FILLS} WHERE base_asset_id IS NOT NULL AND price > 0 GROUP BY ALL"""


def stream_order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the distribution of current order statuses from the order event stream."""
    return _backfill(OrderStatusMixStream, spark, data_dir)


STREAM_ORDER_STATUS_MIX_SQL = f"""
WITH orders AS (
    SELECT last(upper(status) ORDER BY update_ts, event_id) AS status FROM order_feed
    WHERE order_id IS NOT NULL AND update_ts IS NOT NULL AND upper(status) IN ('FILLED', 'PARTIAL', 'CANCELED', 'OPEN')
    GROUP BY order_id)
SELECT status, count(*) AS cnt, {exact_percent("count(*)", "SELECT count(*) FROM orders")} AS pct
FROM orders GROUP BY status"""


def stream_deposit_to_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed deposit to the user's first trade in the following 24 hours, if any."""
    return _backfill(DepositActivationStream, spark, data_dir)


STREAM_DEPOSIT_TO_TRADE_SQL = """
SELECT id AS deposit_id, d.user_id, d.ts AS deposit_ts, trade_id IS NOT NULL AS converted, trade_id AS first_trade_id,
       (epoch_us(t.ts) - epoch_us(d.ts)) // 1000000 AS seconds_to_trade
FROM fact_deposit_withdraw d
LEFT JOIN fact_trade t ON t.user_id = d.user_id AND t.ts >= d.ts AND t.ts < d.ts + INTERVAL 24 HOUR
WHERE upper(direction) = 'DEPOSIT'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY t.ts, trade_id) = 1"""
