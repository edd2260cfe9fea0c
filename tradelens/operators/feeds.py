"""Incremental loading of late, duplicate and out-of-order feed records into existing tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators.constraints import with_rejection_reason, with_canonical_codes
from tradelens.operators.joins import lookup_join
from tradelens.sources.schema import FACT_TRADE

LOADED = "loaded"
ALREADY_STORED = "already_stored"
REPEATED = "repeated"


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches of roughly equal size by a non-null numeric or time column."""
    if num_batches < 2:
        return [df]
    order_col = F.col(order_by)
    quantiles = [batch / num_batches for batch in range(1, num_batches)]
    # Collect boundaries as strings so they round-trip through Python without float or time zone conversion.
    raw_boundaries = (
        df.agg(
            F.percentile_approx(order_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        F.lit(text).cast(df.schema[order_by].dataType) for text in raw_boundaries
    ]
    lower_filters = [F.lit(True), *[order_col > boundary for boundary in boundaries]]
    upper_filters = [*[order_col <= boundary for boundary in boundaries], F.lit(True)]
    return [
        df.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def filter_by_batch_ids(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the existing rows whose integer `key` appears in the batch.

    Ids are assigned in arrival order, so a batch holds a block of new ids and a few old ones. They are grouped into up
    to 65 ranges by log2 distance from the highest id, which lets the scan skip the data between those ranges.
    """
    ids = batch.select(key).dropna()
    distance = ids.agg(F.max(key)).scalar().cast("double") - F.col(key)
    ranges = (
        ids.withColumn("age", F.floor(F.log2(distance + 1)))
        .groupBy("age")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    range_predicate = " OR ".join(
        f"({key} >= {low}L AND {key} <= {high}L)" for _, low, high in ranges
    )
    return (
        existing.where(range_predicate or "false")
        .join(ids.distinct(), key, "left_semi")
        .select(*existing.columns)
    )


def new_trade_ids(feed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each `trade_id` in the feed's valid rows that is not in `existing`, with its first valid `seq` as `first_seq`."""
    valid = with_rejection_reason(feed, FACT_TRADE).where("reason IS NULL")
    first_deliveries = valid.groupBy("trade_id").agg(F.min("seq").alias("first_seq"))
    return first_deliveries.join(
        filter_by_batch_ids(existing.select("trade_id"), feed, "trade_id"),
        "trade_id",
        "left_anti",
    )


def classify_deliveries(feed: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Add an `outcome` to each trade feed row, and a rejection `reason` if it violates a trade table constraint.

    The outcome is that reason, `already_stored` for a trade not in `new_trade_ids`, `loaded` for a new trade's first
    valid delivery, or `repeated`. Materialize `new_ids` first if the table they were compared with is about to change.
    """
    deliveries = with_rejection_reason(feed, FACT_TRADE)
    first_seq = F.col("first_seq")
    load_outcome = (
        F.when(first_seq.isNull(), ALREADY_STORED)
        .when(first_seq == F.col("seq"), LOADED)
        .otherwise(REPEATED)
    )
    joined = lookup_join(deliveries, new_ids, "trade_id", "left")
    return joined.select(
        *deliveries.columns, F.coalesce("reason", load_outcome).alias("outcome")
    )


def select_new_trades(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    """Select new trades from classified deliveries, in the trade table's schema plus any `extra_cols` from the feed."""
    loaded = deliveries.where(F.col("outcome") == LOADED).select(
        *FACT_TRADE.columns, *extra_cols
    )
    return with_canonical_codes(loaded, FACT_TRADE)


def select_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Select invalid feed rows, with their `reason`, from the output of `classify_deliveries` or `with_rejection_reason`."""
    return deliveries.where("reason IS NOT NULL").drop("outcome")


def latest_per_key(df: DataFrame, keys: Sequence[str], precedence: Column) -> DataFrame:
    """Keep the row with the highest `precedence` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), precedence).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def merge_latest(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str], precedence: Column
) -> DataFrame:
    """Return the row with the highest `precedence` for each changed key, from either `existing` or `changes`.

    Unaffected rows are not shuffled as long as the changed keys can be broadcast.
    """
    matched = existing.join(changes.select(*keys).distinct(), list(keys), "left_semi")
    return latest_per_key(
        changes.select(*existing.columns).unionByName(matched), keys, precedence
    )
