"""Queries that load, build and maintain the warehouse tables. Results are read back from storage after writing."""

from pyspark.sql import DataFrame, SparkSession

from tradelens.defaults import CALENDAR_START, REPORTING_DATE
from tradelens.operators import layers, vip_history
from tradelens.operators.activity import trades_to_activity
from tradelens.operators.rfm import rfm_segments
from tradelens.plans import loads, star_schema, warehouse
from tradelens.plans.incremental import IncrementalUserDaily
from tradelens.queries.sql_parts import (
    AS_OF,
    LOADED_TRADES,
    TRADE_COLUMNS,
    TRADE_REJECTION,
    any_null,
    clean_trades,
    revenue_daily,
    segmented_traders,
    user_daily,
)
from tradelens.sources.catalog import Namespace
from tradelens.sources.parquet import Folder
from tradelens.sources.schema import FACT_TRADE
from tradelens.sources.scratch import scratch_path, unique_name


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the eight-table star schema, reload it in place, and return a load summary."""
    source = Folder(spark, data_dir, verify=True)
    database = Namespace(spark, unique_name("star"), scratch_path(spark, "star"))
    star_schema.load_star_schema(source, database, CALENDAR_START, REPORTING_DATE)
    tables = star_schema.load_star_schema(
        source, database, CALENDAR_START, REPORTING_DATE, replace=True
    )
    return star_schema.load_summary(tables)


STAR_SCHEMA_LOAD_SQL = f"""
WITH dim_date AS (SELECT unnest(generate_series(DATE '{CALENDAR_START}', {AS_OF}, INTERVAL 1 DAY))::DATE AS date_id)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, min({key})::VARCHAR AS min_key,
               max({key})::VARCHAR AS max_key, sum({control_col})::DECIMAL(38, 8) AS control_total FROM {table}"""
    for table, key, control_col in (
        ("dim_user", "user_id", "NULL"),
        ("dim_asset", "asset_id", "NULL"),
        ("dim_date", "date_id", "NULL"),
        ("fact_trade", "trade_id", "amount"),
        ("fact_order", "order_id", "qty"),
        ("fact_deposit_withdraw", "id", "amount_usd"),
        ("fact_login", "id", "NULL"),
        ("fact_kline", "id", "volume"),
    )
)


def trade_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trade feed into a copy of the trade table and return the load outcome of each feed record."""
    source = Folder(spark, data_dir, verify=True)
    return loads.load_trade_feed(
        source.trade_feed, source.trades, scratch_path(spark, "store")
    ).outcomes


TRADE_FEED_LOAD_SQL = f"""
SELECT seq, trade_id,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN trade_id IN (SELECT trade_id FROM fact_trade) THEN 'already_stored'
            WHEN seq > min(seq) OVER (PARTITION BY trade_id, reason) THEN 'repeated'
            ELSE 'loaded' END AS outcome
FROM (SELECT *, {TRADE_REJECTION} AS reason FROM trade_feed)"""


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order events into a copy of the order table."""
    source = Folder(spark, data_dir, verify=True)
    return loads.merge_order_feed(
        source.order_feed, source.orders, scratch_path(spark, "store")
    ).table


ORDER_STATUS_UPSERT_SQL = f"""
SELECT * EXCLUDE (arrived_at) REPLACE (upper(side) AS side, upper(status) AS status)
FROM (FROM fact_order
      UNION ALL BY NAME
      FROM order_feed
      WHERE NOT {any_null("order_id, user_id, base_asset_id, price, qty, create_ts, update_ts")}
        AND upper(side) IN ('BUY', 'SELL') AND upper(status) IN ('FILLED', 'PARTIAL', 'CANCELED', 'OPEN'))
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_ts DESC, event_id DESC NULLS FIRST) = 1"""


def user_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sign-ups and profile changes into a copy of the user dimension."""
    source = Folder(spark, data_dir, verify=True)
    return loads.merge_user_feed(
        source.user_feed, source.users, scratch_path(spark, "store")
    ).table.drop("changed_ts")


USER_DIMENSION_UPSERT_SQL = """
SELECT * EXCLUDE (changed_ts) REPLACE (coalesce(kyc_level, 0) AS kyc_level, coalesce(vip_level, 0) AS vip_level)
FROM (FROM dim_user
      UNION ALL BY NAME
      FROM user_feed
      WHERE user_id IS NOT NULL AND reg_time IS NOT NULL AND length(country) <= 4 AND length(reg_channel) <= 20)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_ts DESC NULLS LAST, change_id DESC) = 1"""


def vip_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's VIP level history (SCD Type 2), with trade counts and fees per validity period."""
    source = Folder(spark, data_dir)
    return vip_history.revenue_by_period(
        vip_history.vip_periods(source.users, source.user_feed), source.trades
    )


VIP_LEVEL_HISTORY_SQL = """
WITH settings AS (
    SELECT user_id, reg_time AS valid_from, vip_level FROM dim_user
    UNION ALL
    SELECT user_id, changed_ts, arg_max(coalesce(f.vip_level, 0), change_id)
    FROM user_feed f JOIN dim_user u USING (user_id) WHERE changed_ts > u.reg_time GROUP BY ALL),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
    FROM (FROM settings
          QUALIFY vip_level IS DISTINCT FROM lag(vip_level) OVER (PARTITION BY user_id ORDER BY valid_from)))
SELECT p.user_id, valid_from, valid_to, vip_level, count(trade_id) AS trades, coalesce(sum(fee), 0) AS fee
FROM periods p
LEFT JOIN fact_trade t ON t.user_id = p.user_id AND ts >= valid_from AND ts < coalesce(valid_to, 'infinity')
GROUP BY ALL"""


def vip_upgrade_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare turnover and fees in the 30 days before and after each VIP upgrade.

    Shows whether the additional volume offsets the lower fee rate.
    """
    source = Folder(spark, data_dir)
    changes = vip_history.vip_changes(source.users, source.user_feed)
    return vip_history.upgrade_effect(
        changes, source.users, trades_to_activity(source.trades), REPORTING_DATE
    )


VIP_UPGRADE_EFFECT_SQL = f"""
WITH upgrades AS (
    SELECT user_id, valid_from, valid_from::DATE AS day, vip_level AS to_level,
           lag(vip_level) OVER (PARTITION BY user_id ORDER BY valid_from) AS from_level
    FROM ({VIP_LEVEL_HISTORY_SQL}) QUALIFY to_level > from_level),
compared AS (
    SELECT user_id, valid_from, from_level, to_level,
           coalesce(sum(amount) FILTER (day - ts::DATE BETWEEN 1 AND 30), 0) AS gmv_then,
           coalesce(sum(amount) FILTER (ts::DATE - day BETWEEN 1 AND 30), 0) AS gmv_now,
           coalesce(sum(fee) FILTER (day - ts::DATE BETWEEN 1 AND 30), 0) AS fee_then,
           coalesce(sum(fee) FILTER (ts::DATE - day BETWEEN 1 AND 30), 0) AS fee_now
    FROM upgrades JOIN dim_user USING (user_id) LEFT JOIN fact_trade USING (user_id)
    WHERE day - 30 >= reg_time::DATE AND day + 30 <= {AS_OF} GROUP BY 1, 2, 3, 4)
SELECT from_level, to_level, count(*) AS upgrades, count(DISTINCT user_id) AS users, sum(gmv_then) AS gmv_before,
       sum(gmv_now) AS gmv_after, sum(fee_then) AS fee_before, sum(fee_now) AS fee_after,
       count(*) FILTER (fee_now > fee_then) AS paid_off,
       if(fee_before > 0, 100 * (fee_after - fee_before)::DOUBLE / fee_before::DOUBLE, NULL) AS fee_change_pct
FROM compared GROUP BY 1, 2"""


def user_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily user summary, then incrementally update it from the trade feed in three batches."""
    source = Folder(spark, data_dir, verify=True)
    summary = IncrementalUserDaily(source, scratch_path(spark, "incremental"))
    summary.update(source.trade_feed, batches=3)
    return summary.read()


USER_DAILY_INCREMENTAL_SQL = user_daily(LOADED_TRADES)


def scratch_warehouse(spark: SparkSession) -> warehouse.Warehouse:
    """Create an empty, isolated warehouse in the shared checkpoint directory."""
    return warehouse.Warehouse(
        spark, scratch_path(spark, "warehouse"), unique_name("trial")
    )


def _load_star_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    source = Folder(spark, data_dir)
    return source.trades, source.assets, source.users


def ods_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging layer: a pass-through view of the trade table."""
    return scratch_warehouse(spark).stage(Folder(spark, data_dir).path(FACT_TRADE))


ODS_TRADE_SQL = f"SELECT {TRADE_COLUMNS} FROM fact_trade"


def dwd_trade_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the detail layer: valid trades enriched with asset, user and time attributes."""
    return scratch_warehouse(spark).publish(
        warehouse.DETAIL, layers.dwd_trade_detail(*_load_star_tables(spark, data_dir))
    )


DWD_TRADE_DETAIL_SQL = f"SELECT * FROM {clean_trades()}"


def dws_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary layer: valid trades aggregated by user and date."""
    return scratch_warehouse(spark).publish(
        warehouse.USER_DAILY,
        layers.clean_user_daily(*_load_star_tables(spark, data_dir)),
    )


DWS_USER_DAILY_SQL = user_daily()


def ads_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard mart: active traders, turnover and fee revenue per date."""
    mart = layers.ads_revenue_daily(
        layers.clean_user_daily(*_load_star_tables(spark, data_dir))
    )
    return scratch_warehouse(spark).publish(warehouse.REVENUE_MART, mart)


ADS_REVENUE_DAILY_SQL = revenue_daily()


def ads_user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer mart: RFM scores and a segment for each user with a valid trade."""
    mart = rfm_segments(
        layers.clean_user_totals(*_load_star_tables(spark, data_dir)), REPORTING_DATE
    )
    return scratch_warehouse(spark).publish(warehouse.CUSTOMER_MART, mart)


ADS_USER_RFM_SQL = f"SELECT * FROM {segmented_traders(clean_trades())}"


def _build_warehouse(spark: SparkSession, data_dir: str) -> warehouse.Warehouse:
    source = Folder(spark, data_dir, verify=True)
    target = scratch_warehouse(spark)
    warehouse.build_warehouse(target, source, REPORTING_DATE)
    return target


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four layers, each from its published upstream layer, and reconcile their totals."""
    return warehouse.layer_totals(_build_warehouse(spark, data_dir))


WAREHOUSE_BUILD_SQL = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, '{model[:3]}' AS layer, count(*) AS row_count,
               coalesce(sum({count_expr}), 0)::BIGINT AS trades, coalesce(sum({fee_col}), 0)::DECIMAL(38, 8) AS fee
        FROM ({model_sql})"""
    for model, model_sql, count_expr, fee_col in (
        ("ods_trade", ODS_TRADE_SQL, "1", "fee"),
        ("dwd_trade_detail", DWD_TRADE_DETAIL_SQL, "1", "fee"),
        ("dws_user_daily", DWS_USER_DAILY_SQL, "trade_cnt", "fee"),
        ("ads_revenue_daily", ADS_REVENUE_DAILY_SQL, "trades", "fee_revenue"),
        ("ads_user_rfm", ADS_USER_RFM_SQL, "frequency", "monetary"),
    )
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the stored trades and run its nine data quality checks."""
    return warehouse.check_warehouse(_build_warehouse(spark, data_dir))


def warehouse_checks_sql(trades: str) -> str:
    """Return SQL that runs the nine data quality checks on a warehouse built from `trades`."""
    duplicates_sql = (
        "SELECT {column} FROM {model} GROUP BY 1 HAVING count({column}) > 1"
    )
    nulls_sql = "FROM {model} WHERE {column} IS NULL"
    invalid_segments_sql = """SELECT DISTINCT segment FROM {model}
        WHERE segment NOT IN ('core_whale', 'new_potential', 'high_value_at_risk', 'lapsed', 'regular_active')"""
    results_sql = " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name, count(*) AS failures
            FROM ({violations_sql.format(model=model, column=column)})"""
        for model, column, check, violations_sql in (
            ("dwd_trade_detail", "trade_id", "unique", duplicates_sql),
            ("dwd_trade_detail", "trade_id", "not_null", nulls_sql),
            ("dwd_trade_detail", "user_id", "not_null", nulls_sql),
            (
                "dwd_trade_detail",
                "amount",
                "accepted_range",
                "FROM {model} WHERE amount <= 0",
            ),
            ("ads_user_rfm", "user_id", "unique", duplicates_sql),
            ("ads_user_rfm", "user_id", "not_null", nulls_sql),
            ("ads_user_rfm", "segment", "accepted_values", invalid_segments_sql),
            ("ads_revenue_daily", "trade_date", "unique", duplicates_sql),
            ("ads_revenue_daily", "trade_date", "not_null", nulls_sql),
        )
    )
    return f"""
    WITH dwd_trade_detail AS {clean_trades(trades)},
         ads_user_rfm AS {segmented_traders("dwd_trade_detail")},
         ads_revenue_daily AS ({revenue_daily(trades)})
    SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_open FROM ({results_sql})"""


QUALITY_REPORT_SQL = warehouse_checks_sql("fact_trade")
