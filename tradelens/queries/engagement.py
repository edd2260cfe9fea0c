"""Activity, funnel and retention queries over raw, uncleaned trades."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.defaults import REPORTING_DATE
from tradelens.operators import activity, estimates, funnel, retention, sessions
from tradelens.operators.activity import trades_to_activity, trader_totals
from tradelens.queries.sql_parts import AS_OF, USER_FLAGS, exact_percent, exact_ratio
from tradelens.sources.parquet import Folder, overwrite_parquet
from tradelens.sources.scratch import scratch_path


def platform_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform totals for users, trades, turnover and fee revenue."""
    source = Folder(spark, data_dir)
    return activity.platform_overview(source.users, trades_to_activity(source.trades))


PLATFORM_OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM dim_user) AS total_users, count(*) AS total_trades,
       round(sum(amount), 2) AS total_gmv_usdt, round(sum(fee), 2) AS total_fee_revenue
FROM fact_trade"""


def daily_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct traders on each date with trades."""
    return activity.daily_active_traders(
        trades_to_activity(Folder(spark, data_dir).trades)
    )


DAILY_ACTIVE_TRADERS_SQL = (
    "SELECT ts::DATE AS d, count(DISTINCT user_id) AS dau FROM fact_trade GROUP BY ALL"
)


def dau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and peak daily active trader counts."""
    return activity.dau_summary(daily_active_traders(spark, data_dir))


DAU_SUMMARY_SQL = f"SELECT avg(dau) AS dau_mean, max(dau) AS dau_peak FROM ({DAILY_ACTIVE_TRADERS_SQL})"


def monthly_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trader count and mean turnover per trader for each month."""
    return activity.monthly_active_traders(
        trades_to_activity(Folder(spark, data_dir).trades)
    )


MONTHLY_ACTIVE_TRADERS_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS ym, count(DISTINCT user_id) AS mau,
       {exact_ratio("sum(amount)", "mau", 2)} AS gmv_per_user
FROM fact_trade GROUP BY ym"""


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained and reactivated traders, and those lost since the previous month."""
    return activity.growth_accounting(
        trades_to_activity(Folder(spark, data_dir).trades)
    )


GROWTH_ACCOUNTING_SQL = """
WITH months AS (
    SELECT user_id, date_trunc('month', ts) AS month, min(month) OVER (PARTITION BY user_id) AS first_month
    FROM fact_trade GROUP BY user_id, month),
carried AS (SELECT user_id, month + INTERVAL 1 MONTH AS month, true AS was_active FROM months)
SELECT strftime(month, '%Y-%m') AS ym, count(first_month) AS mau, count(*) FILTER (month = first_month) AS new,
       count(first_month) FILTER (was_active) AS retained,
       count(*) FILTER (month > first_month AND was_active IS NULL) AS returned,
       count(*) FILTER (first_month IS NULL) AS lost
FROM months FULL JOIN carried USING (user_id, month)
WHERE month <= (SELECT max(month) FROM months) GROUP BY ym"""


def rolling_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active trader counts and stickiness (DAU/MAU) per calendar day."""
    return activity.rolling_active_traders(
        trades_to_activity(Folder(spark, data_dir).trades)
    )


ROLLING_ACTIVE_TRADERS_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS d FROM fact_trade)
SELECT d, count(DISTINCT user_id) FILTER (ts::DATE = d) AS dau,
       count(DISTINCT user_id) FILTER (ts::DATE > d - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN fact_trade ON ts::DATE BETWEEN d - 29 AND d
GROUP BY d"""


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct traders per day, week, month and quarter from stored daily sketches."""
    sketches = estimates.daily_trader_sketches(
        trades_to_activity(Folder(spark, data_dir).trades)
    )
    return estimates.active_traders_from_sketches(
        overwrite_parquet(sketches, scratch_path(spark, "trader_sketches"))
    )


def funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deposit, trade and day-7 retention flags for each user."""
    source = Folder(spark, data_dir)
    flags = funnel.funnel_flags(source.users, source.cash, trader_totals(source.trades))
    return retention.with_retained_flag(
        flags, source.users, trades_to_activity(source.trades)
    )


FUNNEL_FLAGS_SQL = f"SELECT user_id, has_deposit, (trade_cnt > 0)::INT AS has_trade, trade_cnt, d7 FROM {USER_FLAGS}"


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered users who deposited, traded and traded again, regardless of event order."""
    source = Folder(spark, data_dir)
    return funnel.funnel_summary(
        funnel.funnel_flags(source.users, source.cash, trader_totals(source.trades))
    )


FUNNEL_SUMMARY_SQL = f"""
SELECT count(*) AS registered, sum(has_deposit)::BIGINT AS deposited, sum((trade_cnt > 0)::INT)::BIGINT AS traded,
       sum((trade_cnt > 1)::INT)::BIGINT AS repeat_traded,
       {exact_percent("deposited", "registered")} AS pct_deposit,
       {exact_percent("traded", "registered")} AS pct_trade,
       {exact_percent("repeat_traded", "registered")} AS pct_repeat
FROM {USER_FLAGS}"""


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the funnel summary into four numbered rows for charting."""
    return funnel.funnel_steps(funnel_summary(spark, data_dir))


FUNNEL_STEPS_SQL = f"""
SELECT step_no, step, coalesce(users, 0) AS users, {exact_percent("users", "registered")} AS pct_of_first
FROM (SELECT registered, unnest([1, 2, 3, 4]) AS step_no,
             unnest(['registered', 'deposited', 'traded', 'repeat_traded']) AS step,
             unnest([registered, deposited, traded, repeat_traded]) AS users
      FROM ({FUNNEL_SUMMARY_SQL}))"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-ordered funnel with conversion rates and median time to convert at each step."""
    source = Folder(spark, data_dir)
    return funnel.ordered_funnel(source.users, source.cash, source.trades)


ORDERED_FUNNEL_SQL = f"""
WITH funded AS (
    SELECT user_id, reg_time, min(ts) AS deposit_ts FROM dim_user JOIN fact_deposit_withdraw USING (user_id)
    WHERE upper(direction) = 'DEPOSIT' AND ts >= reg_time GROUP BY ALL),
waits AS (
    SELECT 1 AS step_no, NULL::BIGINT AS micros FROM dim_user
    UNION ALL
    SELECT 2, epoch_us(deposit_ts) - epoch_us(reg_time) FROM funded
    UNION ALL
    SELECT 2 + row_number() OVER by_time, epoch_us(ts) - epoch_us(coalesce(lag(ts) OVER by_time, deposit_ts))
    FROM funded JOIN fact_trade USING (user_id) WHERE ts >= deposit_ts
    WINDOW by_time AS (PARTITION BY user_id ORDER BY ts, trade_id)),
steps AS (
    SELECT s.step_no, step, count(w.step_no) AS users, quantile_disc(micros // 1000000, 0.5) AS median_seconds,
           first(count(w.step_no)) OVER by_step AS first_users, lag(count(w.step_no)) OVER by_step AS previous_users
    FROM (VALUES (1, 'registered'), (2, 'deposited'), (3, 'traded'), (4, 'repeat_traded')) s (step_no, step)
    LEFT JOIN waits w ON w.step_no = s.step_no GROUP BY s.step_no, step
    WINDOW by_step AS (ORDER BY s.step_no))
SELECT step_no, step, users, {exact_percent("users", "first_users")} AS pct_of_first,
       {exact_percent("users", "previous_users")} AS pct_of_previous, median_seconds
FROM steps"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-1, day-7 and day-30 trading retention for each daily registration cohort."""
    source = Folder(spark, data_dir)
    return retention.cohort_retention(source.users, trades_to_activity(source.trades))


COHORT_RETENTION_SQL = f"""
SELECT reg_time::DATE AS cohort_day, count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (ts::DATE = reg_time::DATE + 1) AS d1,
       count(DISTINCT user_id) FILTER (ts::DATE = reg_time::DATE + 7) AS d7,
       count(DISTINCT user_id) FILTER (ts::DATE = reg_time::DATE + 30) AS d30,
       {exact_percent("d1", "cohort_size")} AS d1_rate, {exact_percent("d7", "cohort_size")} AS d7_rate
FROM dim_user LEFT JOIN fact_trade USING (user_id) GROUP BY cohort_day"""


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all users who traded on each of days 0 to 14 after registration."""
    source = Folder(spark, data_dir)
    return retention.retention_curve(source.users, trades_to_activity(source.trades))


RETENTION_CURVE_SQL = """
SELECT (ts::DATE - reg_time::DATE)::INT AS day_n, count(DISTINCT user_id) AS cnt,
       100 * count(DISTINCT user_id) / (SELECT count(*) FROM dim_user) AS rate
FROM dim_user JOIN fact_trade USING (user_id) WHERE day_n BETWEEN 0 AND 14 GROUP BY day_n"""


def retained_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user traded exactly seven days after registration."""
    source = Folder(spark, data_dir)
    return retention.retained_on_day(source.users, trades_to_activity(source.trades))


RETAINED_ON_DAY_SQL = f"SELECT user_id, d7 FROM {USER_FLAGS}"


def weekly_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full retention matrix for weekly registration cohorts."""
    source = Folder(spark, data_dir)
    return retention.weekly_cohort_matrix(
        source.users, trades_to_activity(source.trades), REPORTING_DATE
    )


WEEKLY_COHORT_MATRIX_SQL = f"""
WITH user_weeks AS (
    SELECT user_id, date_trunc('week', reg_time)::DATE AS cohort_week,
           unnest(generate_series(date_trunc('week', reg_time), {AS_OF}, INTERVAL 7 DAY))::DATE AS monday
    FROM dim_user)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_n, count(DISTINCT w.user_id) AS cohort_size,
       count(DISTINCT t.user_id) AS active_users, {exact_percent("active_users", "cohort_size")} AS rate
FROM user_weeks w LEFT JOIN fact_trade t ON t.user_id = w.user_id AND date_trunc('week', ts)::DATE = monday
GROUP BY cohort_week, monday"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's logins, orders, trades and cash movements, splitting on gaps of over 30 minutes."""
    source = Folder(spark, data_dir)
    return sessions.user_sessions(
        source.logins, source.orders, source.trades, source.cash
    )


USER_SESSIONS_SQL = """
WITH events AS (
    SELECT user_id, login_ts AS ts, 'login' AS kind, id, device FROM fact_login
    UNION ALL BY NAME SELECT user_id, create_ts AS ts, 'order' AS kind FROM fact_order
    UNION ALL BY NAME SELECT user_id, ts, 'trade' AS kind, fee FROM fact_trade
    UNION ALL BY NAME SELECT user_id, ts, 'cash' AS kind FROM fact_deposit_withdraw),
pauses AS (SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS paused FROM events),
numbered AS (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM pauses)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) FILTER (kind = 'login') AS login_cnt,
       count(*) FILTER (kind = 'order') AS order_cnt, count(*) FILTER (kind = 'trade') AS trade_cnt,
       count(*) FILTER (kind = 'cash') AS cash_cnt, coalesce(sum(fee), 0) AS fee,
       first(lower(device) ORDER BY ts, id) FILTER (kind = 'login') AS device
FROM numbered GROUP BY user_id, visit"""
