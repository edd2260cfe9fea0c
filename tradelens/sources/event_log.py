"""Log of streamed events, partitioned by event date so each batch reads and writes only the affected partitions."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of
from tradelens.sources import filesystem
from tradelens.sources.parquet import overwrite_partitions

_DATE, _BATCH = "event_date", "batch"


class EventLog:
    """Event log with the schema of `template_df`, partitioned by the date of `time_col` and by batch ID.

    Writes are idempotent: a replayed batch overwrites its own partitions. Reads include the `batch` column.
    """

    def __init__(self, location: str, template_df: DataFrame, time_col: str):
        self.spark = template_df.sparkSession
        self.location = location
        self.time = time_col
        self._no_rows = self._filed(template_df, 0).limit(0)

    def add(self, df: DataFrame, batch_id: int) -> None:
        overwrite_partitions(self._filed(df, batch_id), self.location, _DATE, _BATCH)

    def on(self, dates: Iterable[str]) -> DataFrame:
        """Read the partitions for `dates` (yyyy-mm-dd) without listing the files in other partitions."""
        existing_names = set(filesystem.list_names(self.spark, self.location))
        partition_paths = [
            f"{self.location}/{name}"
            for name in existing_names & {f"{_DATE}={day}" for day in dates}
        ]
        reader = self.spark.read.schema(self._no_rows.schema).option(
            "basePath", self.location
        )
        return (
            reader.parquet(*partition_paths) if partition_paths else self._no_rows
        ).drop(_DATE)

    def around(
        self, df: DataFrame, time_col: str, lookback: timedelta, lookahead: timedelta
    ) -> DataFrame:
        """Return a superset of the logged events within [t - lookback, t + lookahead] for any t in `df[time_col]`."""
        intervals = df.select(
            (F.col(time_col) - lookback).alias("start"),
            (F.col(time_col) + lookahead).alias("end"),
        )
        days = intervals.withColumn(
            "day", F.explode(F.sequence(date_of("start"), date_of("end")))
        )
        # Collect timestamps as strings to avoid time zone conversion on the round trip through Python.
        aggs = (
            F.collect_set("day").cast("array<string>"),
            F.min("start").cast("string"),
            F.max("end").cast("string"),
        )
        dates, *bounds = days.agg(*aggs).first()
        return self.on(dates).where(
            F.col(self.time).between(
                *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
            )
        )

    def _filed(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns(
            {
                _DATE: date_of(self.time).cast("string"),
                _BATCH: F.lit(batch_id).cast("bigint"),
            }
        )
