"""Incrementally update the user-day summary without a full rebuild."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of, start_of_day
from tradelens.operators.feeds import (
    split_into_batches,
    classify_deliveries,
    select_new_trades,
    new_trade_ids,
)
from tradelens.operators.joins import lookup_join
from tradelens.operators.layers import clean_user_daily
from tradelens.sources import filesystem
from tradelens.sources.base import Source
from tradelens.sources.parquet import (
    append_parquet,
    overwrite_partitions,
    read_with_schema_of,
)
from tradelens.sources.schema import ID
from tradelens.sources.scratch import materialize

_HISTORY_DONE = "history"
_SEQ_DONE = "through_seq_"


class IncrementalUserDaily:
    """A user-day summary of source trades and trades appended from a feed, partitioned by date.

    Each batch recomputes the affected user-days from the underlying trades instead of incrementing stored totals.
    This keeps distinct counts exact and prevents double counting when a batch is replayed after a crash.
    """

    def __init__(self, source: Source, target: str):
        self.spark = source.spark
        self.source = source
        self.summary_path = f"{target}/dws_user_daily"
        self._added_path = f"{target}/added_trades"
        self._progress_path = f"{target}/progress"
        self._no_added_trades = source.trades.limit(0).withColumn(
            "seq", F.lit(None).cast(ID)
        )

    def update(self, feed: DataFrame, batches: int = 1) -> None:
        """Backfill history on the first run, then apply feed rows above the high-water mark in `seq` order."""
        if _HISTORY_DONE not in filesystem.list_names(self.spark, self._progress_path):
            self._publish(self._summarize(self.source.trades))
            append_parquet(self._no_added_trades, self._added_path)
            filesystem.touch(self.spark, f"{self._progress_path}/{_HISTORY_DONE}")
        for batch in split_into_batches(self._beyond_progress(feed), "seq", batches):
            self.apply(batch)

    def apply(self, batch: DataFrame) -> None:
        """Append the next batch's new trades and refresh their date partitions. This operation is idempotent."""
        last_seq = batch.agg(F.max("seq")).first()[0]
        if last_seq is None:
            return
        needs_recovery = not self._beyond_progress(self._added()).isEmpty()
        new_ids = new_trade_ids(batch, self._all_trades())
        append_parquet(
            select_new_trades(classify_deliveries(batch, new_ids), "seq"),
            self._added_path,
        )

        # Select by high-water mark rather than by batch to include trades appended by an interrupted attempt.
        affected = (
            self._beyond_progress(self._added())
            .select("user_id", date_of("ts").alias("trade_date"))
            .distinct()
        )
        self._refresh(materialize(affected), whole_dates=needs_recovery)
        filesystem.touch(self.spark, f"{self._progress_path}/{_SEQ_DONE}{last_seq}")

    def progress(self) -> int | None:
        """Return the high-water mark: the highest fully applied `seq`, or None if there is none."""
        markers = filesystem.list_names(self.spark, self._progress_path)
        return max(
            (
                int(name.removeprefix(_SEQ_DONE))
                for name in markers
                if name.startswith(_SEQ_DONE)
            ),
            default=None,
        )

    def read(self) -> DataFrame:
        """Read the stored summary."""
        schema_df = self._summarize(self._no_added_trades)
        return read_with_schema_of(schema_df, self.summary_path).select(
            *schema_df.columns
        )

    def _beyond_progress(self, df: DataFrame) -> DataFrame:
        high_water_mark = self.progress()
        return (
            df if high_water_mark is None else df.where(F.col("seq") > high_water_mark)
        )

    def _added(self) -> DataFrame:
        return read_with_schema_of(self._no_added_trades, self._added_path)

    def _all_trades(self) -> DataFrame:
        return self.source.trades.unionByName(self._added().drop("seq"))

    def _summarize(self, trades: DataFrame) -> DataFrame:
        return clean_user_daily(trades, self.source.assets, self.source.users)

    def _refresh(self, user_days: DataFrame, whole_dates: bool) -> None:
        """Recompute `user_days`. Set `whole_dates` to rebuild their full partitions after a possible partial write."""
        dates = sorted(
            row.trade_date
            for row in user_days.select("trade_date").distinct().collect()
        )
        if not dates:
            return
        ts = F.col("ts")
        ts_filter = (ts >= start_of_day(dates[0])) & (
            ts < start_of_day(dates[-1]) + timedelta(days=1)
        )
        date_filter = F.col("trade_date").isin(dates)
        trades = (
            self._all_trades()
            .withColumn("trade_date", date_of(ts))
            .where(ts_filter & date_filter)
        )
        if whole_dates:
            self._publish(self._summarize(trades))
        else:
            unchanged = (
                self.read()
                .where(date_filter)
                .join(user_days, user_days.columns, "left_anti")
            )
            self._publish(
                self._summarize(
                    lookup_join(trades, user_days, user_days.columns)
                ).unionByName(unchanged)
            )

    def _publish(self, summary: DataFrame) -> None:
        overwrite_partitions(summary, self.summary_path, "trade_date")
