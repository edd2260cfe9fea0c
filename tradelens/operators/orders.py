"""Order lifecycle reports: status breakdown, fill rates and times, and a unified order log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import has_code
from tradelens.functions.dates import month_label, to_month_start, seconds_between
from tradelens.functions.money import rounded_percent
from tradelens.operators.joins import lookup_join
from tradelens.operators.quantiles import exact_quantiles

_ORDER_TERMS = ("user_id", "base_asset_id", "side", "price", "qty")
_ID_BUCKETS = 2**20


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of orders in each status."""
    return status_shares(
        orders.groupBy(F.upper("status").alias("status")).agg(F.count("*").alias("cnt"))
    )


def status_shares(counts: DataFrame) -> DataFrame:
    """Add the percentage of all orders to each (`status`, `cnt`) row."""
    with_total = counts.withColumn("orders", F.sum("cnt").over(Window.partitionBy()))
    return with_total.select(
        "status", "cnt", rounded_percent("cnt", "orders").alias("pct")
    )


def order_fill_rate(orders: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute filled and cancelled counts, fill rate, and exact p50 and p95 time to fill per known asset and month."""
    is_filled = has_code("status", "FILLED")
    fill_seconds = F.when(
        is_filled & (F.col("update_ts") >= F.col("create_ts")),
        seconds_between("create_ts", "update_ts"),
    )
    symbols = assets.select(F.col("asset_id").alias("base_asset_id"), "symbol")
    enriched = lookup_join(orders, symbols, "base_asset_id").withColumns(
        {"ym": to_month_start("create_ts"), "wait": fill_seconds}
    )

    group_keys = ["symbol", "ym"]
    counts = enriched.groupBy(*group_keys).agg(
        F.count("*").alias("order_cnt"),
        F.count_if(is_filled).alias("filled"),
        F.count_if(has_code("status", "CANCELED")).alias("canceled"),
    )
    fill_time_quantiles = exact_quantiles(
        enriched, "wait", {"p50_seconds": 0.5, "p95_seconds": 0.95}, by=group_keys
    )
    rates = counts.withColumn("fill_pct", rounded_percent("filled", "order_cnt"))
    return rates.join(fill_time_quantiles, group_keys, "left").withColumn(
        "ym", month_label("ym")
    )


def order_log(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Union one filled order per trade with the cancelled and open orders, and assign deterministic surrogate keys."""
    executed = trades.select(
        F.lit("trade").alias("source"),
        F.col("trade_id").alias("source_id"),
        *_ORDER_TERMS,
        F.lit("FILLED").alias("status"),
        F.col("ts").alias("create_ts"),
        F.col("ts").alias("update_ts"),
    )
    unfilled = orders.where(has_code("status", "CANCELED", "OPEN")).select(
        F.lit("order").alias("source"),
        F.col("order_id").alias("source_id"),
        *_ORDER_TERMS,
        F.upper("status").alias("status"),
        "create_ts",
        "update_ts",
    )
    all_orders = executed.unionByName(unfilled)

    # Number rows within hash buckets, which works for any source ids and avoids a global sort.
    bucket = F.pmod(F.xxhash64("source", "source_id"), F.lit(_ID_BUCKETS))
    row_num = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("source", "source_id"))
        .cast("bigint")
    )
    return all_orders.select((row_num * _ID_BUCKETS + bucket).alias("order_id"), "*")
