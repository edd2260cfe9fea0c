"""Trade surveillance queries that flag activity for risk review."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import estimates, risk, round_trips
from tradelens.operators.activity import trader_totals
from tradelens.queries.sql_parts import FEE_RATE
from tradelens.sources.parquet import Folder

_TURNOVER = "(SELECT user_id, sum(amount) AS gmv, count(*) AS trades FROM fact_trade GROUP BY ALL)"


def gmv_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 turnover outliers, ranked by z-score across all traders."""
    return risk.gmv_outliers(trader_totals(Folder(spark, data_dir).trades))


GMV_OUTLIERS_SQL = f"""
SELECT user_id, round(gmv, 2) AS gmv, trades, round(z, 2) AS z_score
FROM (SELECT *, (gmv - avg(gmv) OVER ()) / nullif(stddev_pop(gmv) OVER (), 0) AS z FROM {_TURNOVER})
WHERE z > 3 ORDER BY z_score DESC, user_id LIMIT 50"""


def tier_gmv_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that are high-turnover outliers within their VIP level."""
    source = Folder(spark, data_dir)
    return risk.tier_gmv_outliers(source.users, trader_totals(source.trades))


TIER_GMV_OUTLIERS_SQL = f"""
SELECT user_id, vip_level, gmv, trades, count(*) OVER tier AS tier_traders,
       (gmv - avg(gmv) OVER tier) / nullif(stddev_pop(gmv) OVER tier, 0) AS z_score
FROM dim_user JOIN {_TURNOVER} USING (user_id)
WINDOW tier AS (PARTITION BY vip_level) QUALIFY z_score > 3"""


def round_trip_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that buy and sell the same asset within a minute, a possible sign of wash trading."""
    return round_trips.round_trip_accounts(Folder(spark, data_dir).trades)


ROUND_TRIP_ACCOUNTS_SQL = """
WITH used AS (FROM fact_trade WHERE amount > 0 AND upper(side) IN ('BUY', 'SELL')),
marked AS (
    SELECT *, EXISTS (
        FROM used o WHERE o.user_id = t.user_id AND o.base_asset_id = t.base_asset_id AND upper(o.side) <> upper(t.side)
        AND o.ts BETWEEN t.ts - INTERVAL 60 SECOND AND t.ts + INTERVAL 60 SECOND) AS is_reversed
    FROM used t)
SELECT user_id, count(*) AS trades, count(*) FILTER (is_reversed) AS reversed_trades,
       sum(amount) FILTER (is_reversed) AS reversed_gmv, 100 * reversed_gmv / sum(amount) AS reversed_pct
FROM marked GROUP BY user_id HAVING reversed_trades > 0"""


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trades booked under different IDs, with the resulting excess turnover and fees."""
    return risk.find_duplicate_trades(Folder(spark, data_dir).trades)


DOUBLE_BOOKINGS_SQL = """
SELECT min(trade_id) AS first_trade_id, user_id, ts, count(*) AS bookings,
       sum(amount) - amount AS excess_gmv, sum(fee) - fee AS excess_fee
FROM fact_trade GROUP BY user_id, base_asset_id, symbol, side, price, qty, amount, fee, ts HAVING bookings > 1"""


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades priced outside the asset's daily high-low range."""
    source = Folder(spark, data_dir)
    return risk.off_market_trades(source.trades, source.bars)


OFF_MARKET_TRADES_SQL = """
SELECT trade_id, user_id, base_asset_id, kline_date AS trade_date, price, if(price > high, 'above', 'below') AS breach,
       if(price > high, high, low) AS bound, 100 * (price - bound) / nullif(bound, 0) AS deviation_pct
FROM fact_trade
JOIN (SELECT asset_id, kline_date, max(high_price) AS high, min(low_price) AS low FROM fact_kline GROUP BY ALL)
    ON asset_id = base_asset_id AND kline_date = ts::DATE
WHERE price > high OR price < low"""


def fee_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile charged fees against the VIP fee schedule and report the revenue shortfall."""
    source = Folder(spark, data_dir)
    return risk.fee_rate_audit(source.trades, source.users)


FEE_RATE_AUDIT_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS ym, vip_level, count(*) AS trades,
       count(*) FILTER (fee < due - 0.00000001) AS undercharged,
       count(*) FILTER (fee > due + 0.00000001) AS overcharged,
       sum(fee) AS fee, sum(due) AS expected_fee, sum(due - fee) AS shortfall
FROM (SELECT *, round(amount * {FEE_RATE}, 8) AS due FROM fact_trade JOIN dim_user USING (user_id)
      WHERE amount > 0 AND vip_level BETWEEN 0 AND 5)
GROUP BY ALL"""


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trade size quantiles per asset and month, for setting whale and risk thresholds."""
    source = Folder(spark, data_dir)
    return estimates.approx_trade_size_quantiles(source.trades, source.assets)
