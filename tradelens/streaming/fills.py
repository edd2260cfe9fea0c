"""Streaming alerts and OHLC bars from the matching engine's at-least-once fill feed.

Files may arrive out of order, so no watermark is used to drop data. Fills are stored partitioned by date, and each
micro-batch recomputes only the windows that contain new fills.
"""

from abc import abstractmethod
from datetime import timedelta
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.functions.money import total
from tradelens.operators.bars import ohlc_aggregates
from tradelens.sources.event_log import EventLog
from tradelens.sources.schema import FILL_FEED
from tradelens.streaming.job import UpsertJob

ALLOWED_LATENESS = timedelta(hours=1)


def is_late() -> Column:
    """Flag late fills by comparing arrival time with event time, so the result is independent of batch boundaries."""
    return F.col("arrived_at") > F.col("ts") + ALLOWED_LATENESS


class _FillWindowStream(UpsertJob):
    """Deduplicates and aggregates valid, on-time fills by `subject` and window. Late fills are stored separately."""

    inputs = {FILL_FEED: "arrived_at"}
    subject: ClassVar[str]
    usable: ClassVar[str]
    window: ClassVar[timedelta]
    slide: ClassVar[timedelta]

    def sinks(self) -> list[DataStreamWriter]:
        fills = (
            self._stream(FILL_FEED)
            .dropna(subset=[self.subject, "ts"])
            .where(self.usable)
        )
        return [
            self._writer(fills, self.output_name).foreachBatch(self._refresh_windows)
        ]

    def late_fills(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/late_fills").drop("batch")

    def _measures(self) -> list[Column]:
        return [total("notional").alias("notional"), F.count("*").alias("fills")]

    @abstractmethod
    def _published(self, windows: DataFrame) -> DataFrame:
        """Build output rows from window aggregates containing the `subject` column, `window` and the measures."""

    def _refresh_windows(self, batch_df: DataFrame, batch_id: int) -> None:
        log = EventLog(f"{self.target}/fills", batch_df, "ts")
        prior_df = (
            log.around(batch_df, "ts", self.window, self.window)
            .where(F.col("batch") < batch_id)
            .drop("batch")
        )
        deduplicated_df = batch_df.distinct().join(prior_df, "fill_id", "left_anti")
        new_df = self._working_copy("new_fills", deduplicated_df)
        log.add(new_df, batch_id)
        self._add_batch("late_fills", new_df.where(is_late()), batch_id)

        window = F.window(
            "ts",
            *(
                f"{duration.total_seconds():.0f} seconds"
                for duration in (self.window, self.slide)
            ),
        )
        on_time_df = (
            new_df.withColumn("is_new", F.lit(True))
            .unionByName(prior_df, allowMissingColumns=True)
            .where(~is_late())
        )
        windows = on_time_df.groupBy(self.subject, window).agg(
            F.max("is_new").alias("touched"), *self._measures()
        )
        self.output.upsert(self._published(windows.where("touched").drop("touched")))


class TurnoverAlertStream(_FillWindowStream):
    """Emits one alert per user and sliding window as soon as the total fill notional reaches the threshold."""

    output_name, output_key = "alerts", ("user_id", "window_start")
    subject, usable = "user_id", "notional > 0"
    window, slide = timedelta(minutes=10), timedelta(minutes=5)
    threshold = Decimal(10_000)

    def _published(self, windows: DataFrame) -> DataFrame:
        bounds = "window.start AS window_start", "window.end AS window_end"
        return windows.where(F.col("notional") >= self.threshold).selectExpr(
            "user_id", *bounds, "fills", "notional"
        )


class HourlyBarStream(_FillWindowStream):
    """Builds hourly OHLC bars per asset, including the current, incomplete hour."""

    output_name, output_key = "bars", ("base_asset_id", "hour_start")
    subject, usable = "base_asset_id", "price > 0 AND notional > 0"
    window = slide = timedelta(hours=1)

    def _measures(self) -> list[Column]:
        return [*ohlc_aggregates("ts", "fill_id"), *super()._measures()]

    def _published(self, windows: DataFrame) -> DataFrame:
        return windows.selectExpr(
            "base_asset_id", "window.start AS hour_start", *windows.columns[2:]
        )
