"""Approximate reports: distinct trader counts from mergeable sketches, and RFM scores and trade sizes from quantiles.

Spark's quantile sketch operates on doubles, which lose precision on large decimals. Quantiles therefore use the
histogram-based selection in `quantiles`, which sorts only a narrow bin and is exact.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import month_label, to_month_start
from tradelens.operators.joins import lookup_join
from tradelens.operators.quantiles import (
    exact_quantiles,
    quantile_rank,
    with_rank_buckets,
)
from tradelens.operators.rfm import NUM_SCORE_BUCKETS, score_measures

GRAINS = ("day", "week", "month", "quarter")
TRADE_SIZE_SHARES = MappingProxyType({"p50": 0.5, "p90": 0.9, "p99": 0.99})


def daily_trader_sketches(activity: DataFrame, precision: int = 14) -> DataFrame:
    """Return each date's exact `trades` count and a HyperLogLog `sketch` of its traders (16 kB, 0.8% error by default)."""
    return activity.groupBy("trade_date").agg(
        F.sum("trade_cnt").alias("trades"),
        F.hll_sketch_agg("user_id", precision).alias("sketch"),
    )


def active_traders_from_sketches(
    sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Roll up daily sketches into trade counts and estimated distinct traders per period at each grain."""
    periods = sketches.withColumn("grain", F.explode(F.lit(list(grains))))
    period_start = F.when(F.col("grain") == "day", F.col("trade_date")).otherwise(
        F.expr("trunc(trade_date, grain)")
    )
    return periods.groupBy("grain", period_start.alias("period_start")).agg(
        F.sum("trades").alias("trades"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("traders"),
    )


def approx_rfm_scores(
    metrics: DataFrame, num_buckets: int = NUM_SCORE_BUCKETS
) -> DataFrame:
    """Add RFM scores from quantile boundaries. Tied values get the same score, so bucket sizes are only roughly equal."""
    keyed = metrics.withColumn("_tie", F.lit(0))
    quantiles = [bucket / num_buckets for bucket in range(1, num_buckets)]
    return with_rank_buckets(
        keyed,
        score_measures(),
        "_tie",
        lambda size: [quantile_rank(size, q) for q in quantiles],
    ).drop("_tie")


def approx_trade_size_quantiles(
    trades: DataFrame,
    assets: DataFrame,
    quantiles: Mapping[str, float] = TRADE_SIZE_SHARES,
) -> DataFrame:
    """Compute the trade count and amount quantiles per known asset and month, for trades with a positive amount."""
    symbols = assets.select(F.col("asset_id").alias("base_asset_id"), "symbol")
    positive_trades = trades.where("amount > 0").select(
        "base_asset_id", "amount", to_month_start("ts").alias("ym")
    )
    sizes = lookup_join(positive_trades, symbols, "base_asset_id")
    group_keys = ["symbol", "ym"]
    counts = sizes.groupBy(*group_keys).agg(F.count("*").alias("trades"))
    return counts.join(
        exact_quantiles(sizes, "amount", quantiles, group_keys), group_keys
    ).withColumn("ym", month_label("ym"))
