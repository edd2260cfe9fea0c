"""Data quality checks for incoming data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import layers, quality
from tradelens.operators.joins import union_all
from tradelens.plans.audit import audit_constraints
from tradelens.queries.sql_parts import TRADE_COLUMNS, any_null
from tradelens.sources import schema
from tradelens.sources.parquet import Folder
from tradelens.sources.scratch import scratch_path

UNIQUE_KEYS = (
    (schema.TRADE_FEED, ("trade_id",)),
    (schema.ORDER_FEED, ("event_id",)),
    (schema.EXPERIMENT_EXPOSURE, ("experiment", "user_id")),
)

RANGES = (
    (schema.TRADE_FEED, "amount", {"low": 0, "inclusive": False}),
    (schema.TRADE_FEED, "price", {"low": 0, "inclusive": False}),
    (schema.TRADE_FEED, "fee", {"low": 0}),
    (schema.DIM_USER, "kyc_level", {"low": 0, "high": 2}),
    (schema.DIM_USER, "vip_level", {"low": 0, "high": 5}),
)

ACCEPTED_CODES = (
    (schema.ORDER_FEED, "status", schema.ORDER_STATUSES),
    (schema.ORDER_FEED, "side", schema.SIDES),
    (schema.TRADE_FEED, "side", schema.SIDES),
    (schema.FACT_LOGIN, "device", schema.DEVICES),
)

FEED_TARGETS = (
    (schema.USER_FEED, schema.DIM_USER),
    (schema.TRADE_FEED, schema.FACT_TRADE),
    (schema.ORDER_FEED, schema.FACT_ORDER),
)


def _with_table_name(table: schema.Table, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(table.name).alias("table_name"), "*")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate single-column and composite keys in the feeds."""
    source = Folder(spark, data_dir)

    def find_duplicate_keys(
        table: schema.Table, key_columns: tuple[str, ...]
    ) -> DataFrame:
        duplicates = quality.check_unique(source.read(table), *key_columns)
        return _with_table_name(
            table,
            duplicates.select(
                F.concat_ws("|", *key_columns).alias("key_value"), "occurrences"
            ),
        )

    return union_all(find_duplicate_keys(*rule) for rule in UNIQUE_KEYS)


CHECK_UNIQUE_SQL = """
SELECT table_name, key_value, count(*) AS occurrences
FROM (SELECT 'trade_feed' AS table_name, trade_id::VARCHAR AS key_value FROM trade_feed
      UNION ALL SELECT 'order_feed', event_id::VARCHAR FROM order_feed
      UNION ALL SELECT 'experiment_exposure', experiment || '|' || user_id FROM experiment_exposure)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING occurrences > 1"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null value in the trade feed's required columns."""
    violations = quality.check_not_null(
        Folder(spark, data_dir).trade_feed, *schema.FACT_TRADE.required_columns
    )
    return violations.select("seq", "column_name", "trade_id")


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT seq, '{name}' AS column_name, trade_id FROM trade_feed WHERE {name} IS NULL"
    for name in TRADE_COLUMNS.split(", ")
)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range amounts, prices, fees, KYC levels and VIP levels."""
    source = Folder(spark, data_dir)

    def find_range_violations(
        table: schema.Table, column: str, bounds: dict
    ) -> DataFrame:
        violations = quality.check_range(source.read(table), column, **bounds).select(
            F.lit(column).alias("column_name"),
            F.col(table.key[0]).alias("row_id"),
            F.col(column).cast(schema.AMOUNT).alias("bad_value"),
        )
        return _with_table_name(table, violations)

    return union_all(find_range_violations(*rule) for rule in RANGES)


CHECK_RANGE_SQL = """
SELECT 'trade_feed' AS table_name, 'amount' AS column_name, seq AS row_id, amount AS bad_value
FROM trade_feed WHERE amount <= 0
UNION ALL SELECT 'trade_feed', 'price', seq, price FROM trade_feed WHERE price <= 0
UNION ALL SELECT 'trade_feed', 'fee', seq, fee FROM trade_feed WHERE fee < 0
UNION ALL SELECT 'dim_user', 'kyc_level', user_id, kyc_level FROM dim_user WHERE kyc_level NOT BETWEEN 0 AND 2
UNION ALL SELECT 'dim_user', 'vip_level', user_id, vip_level FROM dim_user WHERE vip_level NOT BETWEEN 0 AND 5"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each status, side and device that is not an accepted value."""
    source = Folder(spark, data_dir)

    def find_invalid_values(
        table: schema.Table, column: str, accepted_values: tuple[str, ...]
    ) -> DataFrame:
        violations = quality.check_accepted_values(
            source.read(table), column, accepted_values, any_case=True
        )
        return _with_table_name(
            table, violations.select(F.lit(column).alias("column_name"), "*")
        )

    return union_all(find_invalid_values(*rule) for rule in ACCEPTED_CODES)


CHECK_ACCEPTED_VALUES_SQL = """
SELECT table_name, column_name, upper(code) AS bad_value, count(*) AS occurrences
FROM (SELECT 'order_feed' AS table_name, 'status' AS column_name, status AS code,
             ['FILLED', 'PARTIAL', 'CANCELED', 'OPEN'] AS accepted FROM order_feed
      UNION ALL SELECT 'order_feed', 'side', side, ['BUY', 'SELL'] FROM order_feed
      UNION ALL SELECT 'trade_feed', 'side', side, ['BUY', 'SELL'] FROM trade_feed
      UNION ALL SELECT 'fact_login', 'device', device, ['WEB', 'IOS', 'ANDROID'] FROM fact_login)
WHERE NOT list_contains(accepted, upper(code)) GROUP BY ALL"""


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows that violate their target table's constraints, and bars with a duplicate asset and date."""
    source = Folder(spark, data_dir)
    feed_results = [
        _with_table_name(feed, quality.check_table_contract(source.read(feed), target))
        for feed, target in FEED_TARGETS
    ]
    bar_results = quality.check_table_contract(
        source.bars, schema.FACT_KLINE, schema.FACT_KLINE.natural_key
    )
    return union_all(
        [
            *feed_results,
            _with_table_name(schema.FACT_KLINE, bar_results.where("rule = 'key'")),
        ]
    )


_BAD_SIDE = "upper(side) NOT IN ('BUY', 'SELL')"
CHECK_TABLE_CONTRACT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows,
               count(*) FILTER (broken) AS violating_rows
        FROM (SELECT {violation_expr} AS broken FROM {table})"""
    for table, rule, violation_expr in (
        ("user_feed", "key", "count(user_id) OVER (PARTITION BY user_id) > 1"),
        ("user_feed", "required", any_null("user_id, reg_time, country, reg_channel")),
        ("user_feed", "length", "length(country) > 4 OR length(reg_channel) > 20"),
        ("trade_feed", "key", "count(trade_id) OVER (PARTITION BY trade_id) > 1"),
        ("trade_feed", "required", any_null(TRADE_COLUMNS)),
        ("trade_feed", "enum", _BAD_SIDE),
        ("trade_feed", "length", "length(symbol) > 20"),
        ("order_feed", "key", "count(order_id) OVER (PARTITION BY order_id) > 1"),
        ("order_feed", "required", any_null(", ".join(schema.FACT_ORDER.columns))),
        (
            "order_feed",
            "enum",
            f"{_BAD_SIDE} OR upper(status) NOT IN ('FILLED', 'PARTIAL', 'CANCELED', 'OPEN')",
        ),
        ("fact_kline", "key", "count(*) OVER (PARTITION BY asset_id, kline_date) > 1"),
    )
)


def detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw trades with the cleaned warehouse by date and exclusion reason."""
    source = Folder(spark, data_dir)
    return layers.detail_reconciliation(source.trades, source.assets, source.users)


DETAIL_RECONCILIATION_SQL = """
SELECT ts::DATE AS trade_date,
       CASE WHEN amount <= 0 THEN 'non_positive_amount'
            WHEN base_asset_id NOT IN (SELECT asset_id FROM dim_asset) THEN 'unknown_asset'
            WHEN user_id NOT IN (SELECT user_id FROM dim_user) THEN 'unknown_user'
            ELSE 'kept' END AS outcome,
       count(*) AS trades, sum(amount) AS gmv, sum(fee) AS fee,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ts::DATE) AS pct_of_day
FROM fact_trade GROUP BY 1, 2"""


def stored_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each natural key, enum, length and referential integrity constraint."""
    return audit_constraints(Folder(spark, data_dir), scratch_path(spark, "audit"))


_NO_USER = "{0} NOT IN (SELECT user_id FROM dim_user)"
_NO_ASSET = "{0} NOT IN (SELECT asset_id FROM dim_asset)"
STORED_CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS checked_rows,
               count(*) FILTER (broken) AS violating_rows, violating_rows = 0 OR {rule == "orphan"} AS passed
        FROM (SELECT {violation_expr.format(column)} AS broken FROM {table})"""
    for table, column, rule, violation_expr in (
        ("dim_user", "country", "length", "length({0}) > 4"),
        ("dim_user", "reg_channel", "length", "length({0}) > 20"),
        ("dim_user", "referrer_id", "orphan", _NO_USER),
        (
            "dim_asset",
            "symbol",
            "unique",
            "count(*) OVER (PARTITION BY strip_accents(lower({0}))) > 1",
        ),
        ("dim_asset", "symbol", "length", "length({0}) > 16"),
        ("dim_asset", "asset_name", "length", "length({0}) > 32"),
        ("dim_asset", "category", "length", "length({0}) > 16"),
        ("fact_trade", "user_id", "orphan", _NO_USER),
        ("fact_trade", "base_asset_id", "orphan", _NO_ASSET),
        ("fact_trade", "symbol", "length", "length({0}) > 20"),
        ("fact_trade", "side", "enum", "upper({0}) NOT IN ('BUY', 'SELL')"),
        ("fact_order", "user_id", "orphan", _NO_USER),
        ("fact_order", "base_asset_id", "orphan", _NO_ASSET),
        ("fact_order", "side", "enum", "upper({0}) NOT IN ('BUY', 'SELL')"),
        (
            "fact_order",
            "status",
            "enum",
            "upper({0}) NOT IN ('FILLED', 'PARTIAL', 'CANCELED', 'OPEN')",
        ),
        ("fact_deposit_withdraw", "user_id", "orphan", _NO_USER),
        (
            "fact_deposit_withdraw",
            "direction",
            "enum",
            "upper({0}) NOT IN ('DEPOSIT', 'WITHDRAW')",
        ),
        ("fact_deposit_withdraw", "asset_id", "orphan", _NO_ASSET),
        ("fact_login", "user_id", "orphan", _NO_USER),
        ("fact_login", "device", "length", "length({0}) > 10"),
        (
            "fact_kline",
            "asset_id,kline_date",
            "unique",
            "count(*) OVER (PARTITION BY {0}) > 1",
        ),
        ("fact_kline", "asset_id", "orphan", _NO_ASSET),
    )
)
