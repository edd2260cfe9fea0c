"""Streaming versions of the warehouse's trade models.

These jobs have no watermark because a trade may arrive any number of days late and must still update the aggregates
for its date or user. Dimension tables are reloaded for every micro-batch. A trade whose user or asset is missing from
the dimensions stays pending and is included from the first batch in which both exist.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.functions.dates import date_of
from tradelens.functions.money import total
from tradelens.operators.activity import aggregate_user_days
from tradelens.operators.feeds import (
    classify_deliveries,
    select_new_trades,
    new_trade_ids,
    select_rejected_deliveries,
)
from tradelens.operators.joins import lookup_join
from tradelens.operators.layers import ads_revenue_daily, dwd_trade_detail
from tradelens.operators.revenue import trade_aggregates
from tradelens.sources.event_log import EventLog
from tradelens.sources.schema import DIM_ASSET, DIM_USER, FACT_TRADE, TRADE_FEED, Table
from tradelens.streaming.job import StreamJob, UpsertJob


def _with_known_flag(df: DataFrame, assets: DataFrame, users: DataFrame) -> DataFrame:
    """Add a `known` column that is true when both the row's asset and user exist in the dimension tables."""
    joined = lookup_join(
        df, users.selectExpr("user_id", "true AS has_user"), "user_id", "left"
    )
    joined = lookup_join(
        joined,
        assets.selectExpr("asset_id AS base_asset_id", "true AS listed"),
        "base_asset_id",
        "left",
    )
    return joined.selectExpr(*df.columns, "(has_user AND listed) IS TRUE AS known")


class TradeDetailStream(StreamJob):
    """Validates, deduplicates and enriches the trade feed into the detail layer, and quarantines invalid rows.

    Each batch writes its own partition of the detail, quarantine and accepted trade id tables. A replayed batch
    overwrites those partitions, so no row is lost or duplicated. A trade's deliveries must arrive in `seq` order.
    """

    inputs = {TRADE_FEED: "seq"}

    def sinks(self) -> list[DataStreamWriter]:
        return [
            self._writer(self._stream(TRADE_FEED), "detail").foreachBatch(self._append)
        ]

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/dwd_trade_detail").drop("batch")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/quarantine").drop("batch")

    def _stage(self, table: Table, df: DataFrame) -> str:
        # Keep each trade's rows in one file, since a large delivery's files may be split across batches in any order.
        return super()._stage(table, df.repartition(F.coalesce("trade_id", "seq")))

    def _append(self, feed: DataFrame, batch_id: int) -> None:
        new_ids = new_trade_ids(
            feed, self._earlier_batches("accepted", feed.select("trade_id"), batch_id)
        )
        classified = classify_deliveries(
            feed,
            self._add_batch(
                "accepted", new_ids.sortWithinPartitions("trade_id"), batch_id
            ),
        )
        self._add_batch("quarantine", select_rejected_deliveries(classified), batch_id)

        assets = self.source.read(DIM_ASSET)
        users = self.source.read(DIM_USER)
        new_trades = select_new_trades(classified).where("amount > 0")
        candidates = self._working_copy(
            "due",
            _with_known_flag(
                new_trades.union(self._carried("waiting", new_trades, batch_id)),
                assets,
                users,
            ),
        )
        self._add_batch(
            "dwd_trade_detail",
            dwd_trade_detail(candidates.where("known"), assets, users),
            batch_id,
        )
        self._carry("waiting", candidates.where("NOT known").drop("known"), batch_id)


class RevenueDailyStream(UpsertJob):
    """Incrementally updates the daily revenue mart from totals per date, user and asset, which keep `dau` exact.

    Totals are also stored for keys missing from the dimensions. Each batch recomputes the dates of any incoming or
    pending keys that now match both dimensions.
    """

    inputs = {FACT_TRADE: "trade_id"}
    output_name, output_key = "ads_revenue_daily", ("trade_date",)

    def sinks(self) -> list[DataStreamWriter]:
        trades = (
            self._stream(FACT_TRADE)
            .where("amount > 0")
            .withColumn("trade_date", date_of("ts"))
        )
        return [self._writer(trades, self.output_name).foreachBatch(self._refresh_days)]

    def _refresh_days(self, trades: DataFrame, batch_id: int) -> None:
        key_cols = ["user_id", "base_asset_id", "trade_date"]
        totals = (
            trades.groupBy(key_cols)
            .agg(*trade_aggregates())
            .withColumnRenamed("trades", "trade_cnt")
        )
        totals = self._working_copy("totals", totals)
        totals_log = EventLog(f"{self.target}/totals", totals, "trade_date")
        totals_log.add(totals, batch_id)

        assets = self.source.read(DIM_ASSET)
        users = self.source.read(DIM_USER)
        keys = totals.select(key_cols).union(
            self._carried("waiting", totals.select(key_cols), batch_id)
        )
        candidates = self._working_copy("due", _with_known_flag(keys, assets, users))
        self._carry(
            "waiting",
            candidates.where("NOT known").select(key_cols).distinct(),
            batch_id,
        )

        affected_dates = (
            candidates.where("known")
            .agg(F.collect_set(F.col("trade_date").cast("string")))
            .first()[0]
        )
        known_asset_totals = lookup_join(
            totals_log.on(affected_dates),
            assets.selectExpr("asset_id AS base_asset_id"),
            "base_asset_id",
        )
        self.output.upsert(
            ads_revenue_daily(
                aggregate_user_days(known_asset_totals).join(
                    users.select("user_id"), "user_id"
                )
            )
        )


class RfmMetricsStream(UpsertJob):
    """Incrementally updates each user's RFM metrics: last trade time, trade count and total fees."""

    inputs = {FACT_TRADE: "trade_id"}
    output_name, output_key = "rfm_metrics", ("user_id",)

    def sinks(self) -> list[DataStreamWriter]:
        user_metrics = (
            self._stream(FACT_TRADE)
            .groupBy("user_id")
            .agg(
                F.max("ts").alias("last_trade_ts"),
                F.count("*").alias("frequency"),
                total("fee").alias("monetary"),
            )
        )
        # Updated rows hold running totals, not deltas, so the upsert is idempotent when a batch is replayed.
        writer = self._writer(user_metrics, self.output_name).outputMode("update")
        return [
            writer.foreachBatch(lambda updates, _batch_id: self.output.upsert(updates))
        ]
