"""SQL fragments shared across queries."""

from decimal import Decimal

from tradelens.defaults import REPORTING_DATE

AS_OF = f"DATE '{REPORTING_DATE}'"
TRADE_COLUMNS = (
    "trade_id, user_id, base_asset_id, symbol, side, price, qty, amount, fee, ts"
)
FEE_RATE = "([10, 9, 8, 7, 5, 3][vip_level + 1] * 0.0001)"

SEGMENT = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'core_whale'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'new_potential'
    WHEN r_score <= 2 AND m_score >= 4 THEN 'high_value_at_risk'
    WHEN r_score <= 2 THEN 'lapsed'
    ELSE 'regular_active' END"""


def any_null(columns: str) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns.split(", ")) + ")"


def exact_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio rounded once to `scale` decimal places, with ties rounded away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    n, d = (
        f"(({value})::DECIMAL(38, 8) * 100000000)::HUGEINT"
        for value in (numerator, denominator)
    )
    unscaled = f"sign({n}) * sign({d}) * ((2 * {10**scale} * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0))"
    return f"(({unscaled})::DECIMAL(38, 0) * {Decimal(1).scaleb(-scale):f})::DECIMAL(38, {scale})"


def exact_percent(numerator: str, denominator: str) -> str:
    return f"{exact_ratio(f'100 * ({numerator})', denominator, 1)}::DOUBLE"


def clean_trades(trades: str = "fact_trade") -> str:
    return f"""(
    SELECT t.trade_id, t.user_id, t.base_asset_id, a.symbol AS asset_symbol, a.category AS asset_category, t.side,
           t.price, t.qty, t.amount, t.fee, t.ts, t.ts::DATE AS trade_date, hour(t.ts)::INT AS trade_hour,
           u.reg_channel, u.vip_level, u.country
    FROM {trades} t JOIN dim_user u USING (user_id) JOIN dim_asset a ON t.base_asset_id = a.asset_id
    WHERE t.amount > 0)"""


def user_daily(trades: str = "fact_trade") -> str:
    return f"""
    SELECT user_id, trade_date, count(*) AS trade_cnt, sum(amount) AS gmv, sum(fee) AS fee,
           coalesce(sum(amount) FILTER (upper(side) = 'BUY'), 0) AS buy_amount,
           coalesce(sum(amount) FILTER (upper(side) = 'SELL'), 0) AS sell_amount,
           count(DISTINCT base_asset_id) AS asset_variety
    FROM {clean_trades(trades)} GROUP BY ALL"""


def revenue_daily(trades: str = "fact_trade") -> str:
    return f"""
    SELECT trade_date, count(DISTINCT user_id) AS dau, count(*) AS trades, round(sum(amount), 2) AS gmv,
           round(sum(fee), 2) AS fee_revenue, {exact_ratio("sum(fee)", "count(DISTINCT user_id)", 4)} AS arpu_fee
    FROM {clean_trades(trades)} GROUP BY trade_date"""


def segmented_traders(trades: str = "fact_trade") -> str:
    return f"""(
    SELECT *, {SEGMENT} AS segment
    FROM (SELECT user_id, ({AS_OF} - max(ts)::DATE)::INT AS recency, count(*) AS frequency, sum(fee) AS monetary,
                 ntile(5) OVER (ORDER BY max(ts)::DATE, user_id)::INT AS r_score,
                 ntile(5) OVER (ORDER BY count(*), user_id)::INT AS f_score,
                 ntile(5) OVER (ORDER BY sum(fee), user_id)::INT AS m_score
          FROM {trades} GROUP BY user_id))"""


TRADE_REJECTION = f"""CASE
    WHEN {any_null(TRADE_COLUMNS)} THEN 'missing_value'
    WHEN upper(side) NOT IN ('BUY', 'SELL') THEN 'bad_side'
    WHEN length(symbol) > 20 THEN 'symbol_too_long' END"""

FIRST_DELIVERIES = f"""(
    SELECT * EXCLUDE (seq, arrived_at) REPLACE (upper(side) AS side) FROM trade_feed
    WHERE {TRADE_REJECTION} IS NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY trade_id))"""

LOADED_TRADES = f"""(
    FROM fact_trade
    UNION ALL BY NAME
    FROM {FIRST_DELIVERIES} WHERE trade_id NOT IN (SELECT trade_id FROM fact_trade))"""

# One row per user, with funnel flags and a day-7 trading retention flag.
USER_FLAGS = """(
    SELECT u.*,
           (EXISTS (FROM fact_deposit_withdraw c WHERE c.user_id = u.user_id AND upper(direction) = 'DEPOSIT'))::INT
               AS has_deposit,
           (SELECT count(*) FROM fact_trade t WHERE t.user_id = u.user_id) AS trade_cnt,
           (EXISTS (FROM fact_trade t WHERE t.user_id = u.user_id AND ts::DATE = reg_time::DATE + 7))::INT AS d7
    FROM dim_user u)"""
