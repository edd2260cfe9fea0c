"""Queries on orders, cash flow, positions, prices and the date dimension."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.defaults import REPORTING_DATE
from tradelens.operators import bars, calendar, cash, orders, positions, pricing
from tradelens.queries.sql_parts import FEE_RATE, exact_percent, exact_ratio
from tradelens.sources.parquet import Folder


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of orders in each status."""
    return orders.order_status_mix(Folder(spark, data_dir).orders)


ORDER_STATUS_MIX_SQL = f"""
SELECT upper(status) AS status, count(*) AS cnt, {exact_percent("count(*)", "SELECT count(*) FROM fact_order")} AS pct
FROM fact_order GROUP BY 1"""


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return liquidity metrics per asset and month: fill rate and time-to-fill percentiles."""
    source = Folder(spark, data_dir)
    return orders.order_fill_rate(source.orders, source.assets)


ORDER_FILL_RATE_SQL = f"""
SELECT * EXCLUDE (waits), {exact_percent("filled", "order_cnt")} AS fill_pct,
       waits[(len(waits) + 1) // 2] AS p50_seconds, waits[(95 * len(waits) + 99) // 100] AS p95_seconds
FROM (SELECT symbol, strftime(create_ts, '%Y-%m') AS ym, count(*) AS order_cnt,
             count(*) FILTER (upper(status) = 'FILLED') AS filled,
             count(*) FILTER (upper(status) = 'CANCELED') AS canceled,
             list_sort(list((epoch_us(update_ts) - epoch_us(create_ts)) // 1000000)
                       FILTER (upper(status) = 'FILLED' AND update_ts >= create_ts)) AS waits
      FROM fact_order JOIN dim_asset ON asset_id = base_asset_id GROUP BY ALL)"""


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union executed trades with cancelled and open orders into a single order log."""
    source = Folder(spark, data_dir)
    return orders.order_log(source.trades, source.orders)


# The order log without its generated IDs, whose values are arbitrary.
UNNUMBERED_ORDER_LOG_SQL = """
SELECT 'trade' AS source, trade_id AS source_id, user_id, base_asset_id, side, price, qty,
       'FILLED' AS status, ts AS create_ts, ts AS update_ts
FROM fact_trade
UNION ALL
SELECT 'order', order_id, user_id, base_asset_id, side, price, qty,
       upper(status), create_ts, update_ts
FROM fact_order WHERE upper(status) IN ('CANCELED', 'OPEN')"""


def net_cash_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily deposits, withdrawals and cumulative net cash flow."""
    return cash.net_cash_flow_daily(Folder(spark, data_dir).cash)


NET_CASH_FLOW_DAILY_SQL = """
SELECT *, sum(net_usd) OVER (PARTITION BY user_id ORDER BY flow_date) AS running_net_usd
FROM (SELECT user_id, ts::DATE AS flow_date,
             coalesce(sum(amount_usd) FILTER (upper(direction) = 'DEPOSIT'), 0) AS deposit_usd,
             coalesce(sum(amount_usd) FILTER (upper(direction) = 'WITHDRAW'), 0) AS withdraw_usd,
             deposit_usd - withdraw_usd AS net_usd
      FROM fact_deposit_withdraw WHERE upper(direction) IN ('DEPOSIT', 'WITHDRAW') GROUP BY 1, 2)"""


def attach_close_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with the daily close price, falling back to the asset's listing price."""
    source = Folder(spark, data_dir)
    priced_trades = pricing.attach_close_price(
        source.trades, source.bars, source.assets
    )
    return priced_trades.select(
        "trade_id", "base_asset_id", "trade_date", "close_price", "price_source"
    )


_DAY_CLOSE = """(
    SELECT arg_max(k.close_price, k.id) FROM fact_kline k
    WHERE k.asset_id = base_asset_id AND k.kline_date = ts::DATE AND k.close_price <> 0)"""

ATTACH_CLOSE_PRICE_SQL = f"""
SELECT trade_id, base_asset_id, ts::DATE AS trade_date, coalesce(day_close, start_price) AS close_price,
       CASE WHEN day_close IS NOT NULL THEN 'bar' WHEN start_price IS NOT NULL THEN 'start_price' ELSE 'none' END
           AS price_source
FROM (SELECT *, {_DAY_CLOSE} AS day_close FROM fact_trade) LEFT JOIN dim_asset ON asset_id = base_asset_id"""


def price_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw fills to trades, deriving the pair symbol, quantity and fee for the user's VIP level."""
    source = Folder(spark, data_dir)
    return pricing.price_trades(
        source.fill_feed, source.users, source.assets, source.bars
    )


PRICE_TRADES_SQL = f"""
WITH fills AS (
    SELECT DISTINCT fill_id, user_id, base_asset_id, symbol || '/USDT' AS symbol, upper(side) AS side,
           coalesce(price, {_DAY_CLOSE}, start_price) AS price, notional, vip_level, ts
    FROM fill_feed JOIN dim_user USING (user_id) JOIN dim_asset ON asset_id = base_asset_id
    WHERE vip_level BETWEEN 0 AND 5 AND lower(category) <> 'stablecoin' AND ts IS NOT NULL),
booked AS (
    SELECT fill_id, user_id, base_asset_id, symbol, side, price, {exact_ratio("notional", "price", 8)} AS qty,
           notional AS amount, round(notional * {FEE_RATE}, 8) AS fee, ts
    FROM fills WHERE side IN ('BUY', 'SELL') AND price > 0 AND notional > 0)
SELECT * REPLACE (qty::DECIMAL(24, 8) AS qty, fee::DECIMAL(20, 8) AS fee)
FROM booked WHERE qty < 10000000000000000 AND fee < 1000000000000"""


def daily_bars_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the exchange's trades into daily OHLCV bars."""
    source = Folder(spark, data_dir)
    return bars.daily_bars_from_trades(source.trades, source.assets)


DAILY_BARS_FROM_TRADES_SQL = """
SELECT asset_id, ts::DATE AS kline_date, first(price ORDER BY ts, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, trade_id) AS close_price, sum(qty) AS volume,
       count(*) AS trades, sum(amount) / sum(qty) AS vwap
FROM fact_trade JOIN dim_asset ON asset_id = base_asset_id
WHERE price > 0 AND qty > 0 AND amount > 0 GROUP BY ALL"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering the full trade history."""
    return calendar.date_dimension_covering(Folder(spark, data_dir).trades, "ts")


DATE_DIMENSION_SQL = """
SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month, day(date_id)::INT AS day,
       week(date_id)::INT AS week, quarter(date_id)::INT AS quarter, (isodow(date_id) > 5)::INT AS is_weekend
FROM (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS date_id FROM fact_trade)"""


def trader_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trader's position and PnL per asset, using FIFO cost basis."""
    source = Folder(spark, data_dir)
    return positions.trader_pnl(
        source.trades,
        positions.get_mark_prices(source.assets, source.bars, REPORTING_DATE),
    )
