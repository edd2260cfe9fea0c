"""Load the trade, order and user feeds into stored tables. Invalid rows are quarantined with a rejection reason.

Each table is stored in a directory under `store` and is initialized from the source table on the first run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.concurrency import run_concurrently
from tradelens.operators.constraints import (
    with_rejection_reason,
    split_valid,
    with_canonical_codes,
)
from tradelens.operators.feeds import (
    classify_deliveries,
    select_new_trades,
    merge_latest,
    new_trade_ids,
    select_rejected_deliveries,
)
from tradelens.operators.quality import check_unique
from tradelens.sources import filesystem
from tradelens.sources.parquet import (
    append_missing,
    append_parquet,
    read_with_schema_of,
    replace_parquet,
)
from tradelens.sources.schema import DIM_USER, FACT_ORDER, FACT_TRADE, ID, TIME, Table
from tradelens.sources.scratch import materialize
from tradelens.sources.versioned import VersionedTable

_KEY_CHECKED = "_KEY_CHECKED"


@dataclass(frozen=True)
class TradeLoadResult:
    """The outcome of each feed row, plus the trade and quarantine tables after the load."""

    outcomes: DataFrame
    trades: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class MergeResult:
    """The target and quarantine tables after a merge."""

    table: DataFrame
    quarantine: DataFrame


def trades_path(store: str) -> str:
    return f"{store}/{FACT_TRADE.name}"


def quarantine_path(store: str, table: Table) -> str:
    return f"{store}/quarantine/{table.name}"


def _copy_history(history: DataFrame, path: str) -> None:
    """Initialize the stored table from the source, marking the copy complete only if its primary key is valid.

    A copy with null or duplicate IDs is left for the data tests to report, and the next load copies the source again.
    Trades with a valid key that exist only in the stored table, such as those loaded since the last copy, are kept.
    """
    spark = history.sparkSession
    marker_path = f"{path}/{_KEY_CHECKED}"
    if filesystem.exists(spark, marker_path):
        return
    if filesystem.exists(spark, path):
        existing_df = read_with_schema_of(history, path).dropna(subset=["trade_id"])
        excluded_ids = history.select("trade_id").union(
            check_unique(existing_df, "trade_id").select("trade_id")
        )
        history = history.unionByName(
            existing_df.join(excluded_ids, "trade_id", "left_anti")
        )
    if (
        replace_parquet(history, path)
        .agg(F.count("*") == F.count_distinct("trade_id"))
        .first()[0]
    ):
        filesystem.touch(spark, marker_path)


def load_trade_feed(feed: DataFrame, history: DataFrame, store: str) -> TradeLoadResult:
    """Append each new trade in the feed exactly once.

    The feed is deduplicated against the stored table, so no separate checkpoint is needed: a rerun after an
    interrupted load appends only the missing trades.
    """
    path = trades_path(store)
    _copy_history(history, path)
    results = classify_deliveries(
        feed, materialize(new_trade_ids(feed, read_with_schema_of(history, path)))
    )
    # Validation does not depend on stored data, so rejected rows need no join with the new IDs.
    rejected = select_rejected_deliveries(with_rejection_reason(feed, FACT_TRADE))
    quarantine = append_missing(rejected, quarantine_path(store, FACT_TRADE), "seq")
    append_parquet(select_new_trades(results), path)
    return TradeLoadResult(
        results.select("seq", "trade_id", "outcome"),
        read_with_schema_of(history, path),
        quarantine,
    )


def _merge_feed(
    feed: DataFrame,
    delivery_id_col: str,
    initial: DataFrame,
    table: Table,
    precedence: Column,
    store: str,
) -> MergeResult:
    spark = feed.sparkSession
    target_table = VersionedTable(spark, f"{store}/{table.name}", table.key)
    valid_df, invalid_df = split_valid(feed, table)

    def upsert_valid_rows() -> DataFrame:
        target_table.upsert(
            merge_latest(target_table.read(), valid_df, table.key, precedence)
        )
        return target_table.read()

    def quarantine_invalid_rows() -> DataFrame:
        return append_missing(
            invalid_df.distinct(), quarantine_path(store, table), delivery_id_col
        )

    if not target_table.exists():
        target_table.replace(initial)
    return MergeResult(
        **run_concurrently(
            spark, {"table": upsert_valid_rows, "quarantine": quarantine_invalid_rows}
        )
    )


def merge_order_feed(feed: DataFrame, orders: DataFrame, store: str) -> MergeResult:
    """Upsert each order's latest state. Timestamp ties prefer the source row, then the highest `event_id`.

    The applied `event_id` is stored with each row, so the result is independent of event order and batching.
    """
    initial = with_canonical_codes(orders, FACT_ORDER).withColumn(
        "event_id", F.lit(None).cast(ID)
    )
    precedence = F.struct("update_ts", F.isnull("event_id"), "event_id")
    return _merge_feed(feed, "event_id", initial, FACT_ORDER, precedence, store)


def merge_user_feed(feed: DataFrame, users: DataFrame, store: str) -> MergeResult:
    """Upsert each user's latest valid change. Timestamp ties are broken by the highest `change_id`.

    Each row stores its `change_id` and `changed_ts`, so a late-arriving change cannot overwrite a newer one.
    """
    initial = users.withColumns(
        {"change_id": F.lit(None).cast(ID), "changed_ts": F.lit(None).cast(TIME)}
    )
    return _merge_feed(
        feed, "change_id", initial, DIM_USER, F.struct("changed_ts", "change_id"), store
    )
