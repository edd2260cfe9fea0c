"""Revenue breakdown and attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.defaults import REPORTING_DATE
from tradelens.operators import referrals, revenue
from tradelens.operators.activity import trades_to_activity, trader_totals
from tradelens.operators.layers import enrich_valid_trades
from tradelens.queries.sql_parts import AS_OF, clean_trades, exact_percent, exact_ratio
from tradelens.sources.parquet import Folder


def _asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    source = Folder(spark, data_dir)
    return revenue.asset_totals(source.trades, source.assets)


_ASSET_TOTALS = """(
    SELECT asset_id, a.symbol, category, count(*) AS trades, sum(amount) AS turnover, sum(fee) AS fees,
           sum(sum(fee)) OVER () AS all_fees
    FROM dim_asset a JOIN fact_trade ON base_asset_id = asset_id GROUP BY asset_id, a.symbol, category)"""


def revenue_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover and fee revenue for each traded asset."""
    return revenue.revenue_by_asset(_asset_totals(spark, data_dir))


REVENUE_BY_ASSET_SQL = f"""
SELECT symbol, category, trades, round(turnover, 2) AS gmv, round(fees, 2) AS fee,
       {exact_percent("fees", "all_fees")} AS fee_pct
FROM {_ASSET_TOTALS}"""


def fee_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count and total fees for each traded asset."""
    return revenue.fee_by_symbol(_asset_totals(spark, data_dir))


FEE_BY_SYMBOL_SQL = f"SELECT symbol, trades, round(fees, 2) AS fee FROM {_ASSET_TOTALS}"


def top_fee_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset with the highest fee revenue and its share of total fees."""
    return revenue.top_fee_asset(_asset_totals(spark, data_dir))


TOP_FEE_ASSET_SQL = f"""
SELECT symbol AS top_symbol, fees AS top_fee, 100 * fees / nullif(all_fees, 0) AS top_fee_pct
FROM {_ASSET_TOTALS} ORDER BY fees DESC, asset_id LIMIT 1"""


def revenue_by_vip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, turnover and fee revenue for each VIP level."""
    source = Folder(spark, data_dir)
    return revenue.revenue_by_vip(source.users, trader_totals(source.trades))


REVENUE_BY_VIP_SQL = f"""
SELECT vip_level, count(DISTINCT user_id) AS users, count(trade_id) AS trades, round(sum(amount), 2) AS gmv,
       round(sum(fee), 2) AS fee, {exact_ratio("sum(fee)", "trades", 4)} AS avg_fee_per_trade
FROM dim_user LEFT JOIN fact_trade USING (user_id) GROUP BY vip_level"""


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acquisition channels by conversion rate and fees per registered user."""
    source = Folder(spark, data_dir)
    return revenue.channel_roi(source.users, trader_totals(source.trades))


CHANNEL_ROI_SQL = f"""
SELECT lower(reg_channel) AS reg_channel, count(DISTINCT u.user_id) AS users, count(DISTINCT t.user_id) AS traders,
       {exact_percent("traders", "users")} AS conv_rate, round(coalesce(sum(fee), 0), 2) AS fee,
       {exact_ratio("coalesce(sum(fee), 0)", "users", 2)} AS fee_per_user
FROM dim_user u LEFT JOIN fact_trade t USING (user_id) GROUP BY 1"""


def channel_fee_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acquisition channels by cumulative fees per user at the same account age."""
    source = Folder(spark, data_dir)
    return revenue.channel_fee_curve(
        source.users, trades_to_activity(source.trades), REPORTING_DATE
    )


CHANNEL_FEE_CURVE_SQL = f"""
SELECT lower(reg_channel) AS reg_channel, horizon_days, count(DISTINCT u.user_id) AS users,
       count(DISTINCT t.user_id) AS traders, coalesce(sum(fee), 0) AS fee,
       {exact_ratio("coalesce(sum(fee), 0)", "users", 4)} AS fee_per_user
FROM (SELECT *, unnest([7, 30, 90, 180]) AS horizon_days FROM dim_user) u
LEFT JOIN fact_trade t ON t.user_id = u.user_id AND ts::DATE - reg_time::DATE BETWEEN 0 AND horizon_days - 1
WHERE reg_time::DATE + horizon_days <= {AS_OF} GROUP BY 1, 2"""


def revenue_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean trades into a dashboard cube over month, asset category, channel and country."""
    source = Folder(spark, data_dir)
    return revenue.revenue_cube(
        enrich_valid_trades(source.trades, source.assets), source.users
    )


REVENUE_DASHBOARD_CUBE_SQL = f"""
SELECT grouping(m, a, ch, co)::INT AS rolled_up, coalesce(m, '*') AS ym, coalesce(a, '*') AS asset_category,
       coalesce(ch, '*') AS reg_channel, coalesce(co, '*') AS country,
       count(DISTINCT user_id) AS traders, count(*) AS trades, sum(amount) AS gmv, sum(fee) AS fee
FROM (SELECT user_id, amount, fee, strftime(ts, '%Y-%m') AS m, lower(asset_category) AS a,
             lower(reg_channel) AS ch, upper(country) AS co
      FROM {clean_trades()})
GROUP BY CUBE (m, a, ch, co) HAVING count(*) > 0"""


def fee_by_login_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute trades and revenue to the device of the trader's most recent login."""
    source = Folder(spark, data_dir)
    return revenue.fee_by_login_device(source.trades, source.logins)


FEE_BY_LOGIN_DEVICE_SQL = """
WITH attributed AS (
    SELECT t.*, device FROM fact_trade t
    LEFT JOIN fact_login l ON l.user_id = t.user_id AND login_ts BETWEEN ts - INTERVAL 24 HOUR AND ts
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY login_ts DESC, id DESC) = 1)
SELECT strftime(ts, '%Y-%m') AS ym, coalesce(lower(device), 'NO_LOGIN') AS device,
       count(DISTINCT user_id) AS traders, count(*) AS trades, sum(amount) AS gmv, sum(fee) AS fee
FROM attributed GROUP BY 1, 2"""


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each user to the acquisition channel at the root of their referral chain, flagging cycles."""
    return referrals.referral_roots(Folder(spark, data_dir).users)


# Each user reachable from a root, with their referrers ordered from the root down.
_CHAINS = """RECURSIVE chains AS (
    SELECT user_id, []::BIGINT[] AS inviters, lower(reg_channel) AS root_channel FROM dim_user u
    WHERE NOT EXISTS (FROM dim_user p WHERE p.user_id = u.referrer_id)
    UNION ALL
    SELECT u.user_id, list_append(inviters, c.user_id), root_channel
    FROM chains c JOIN dim_user u ON u.referrer_id = c.user_id)"""

REFERRAL_ROOTS_SQL = f"""
WITH {_CHAINS}
SELECT u.user_id, coalesce(inviters[1], c.user_id) AS root_id, len(inviters)::INT AS depth, root_channel,
       c.user_id IS NULL AS looped
FROM dim_user u LEFT JOIN chains c ON c.user_id = u.user_id"""


def referral_downline_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and total fees across each referrer's direct and indirect referrals."""
    source = Folder(spark, data_dir)
    return referrals.referral_downlines(source.users, trader_totals(source.trades))


REFERRAL_DOWNLINE_FEES_SQL = f"""
WITH {_CHAINS},
pairs AS (
    SELECT unnest(inviters) AS inviter, len(inviters) + 1 - generate_subscripts(inviters, 1) AS steps,
           (SELECT coalesce(sum(fee), 0) FROM fact_trade t WHERE t.user_id = chains.user_id) AS fee
    FROM chains)
SELECT inviter AS user_id, count(*) FILTER (steps = 1) AS direct_invites, count(*) AS downline_users,
       max(steps)::INT AS downline_depth, sum(fee) AS downline_fee
FROM pairs GROUP BY inviter"""
