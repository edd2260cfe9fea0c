"""Base classes for streaming jobs, covering file sources, checkpoints, triggers and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradelens.concurrency import run_concurrently
from tradelens.operators.feeds import split_into_batches
from tradelens.sources import filesystem
from tradelens.sources.base import Source
from tradelens.sources.parquet import overwrite_parquet, read_with_schema_of
from tradelens.sources.schema import Table
from tradelens.sources.scratch import is_single_process, unique_name
from tradelens.sources.versioned import VersionedTable

MAX_BATCH_BYTES = 64 * 2**30

# Applied unless already set on the session. RocksDB keeps state on disk, since it is retained for every user ever seen.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job waits for the watermark to emit rows, so an empty micro-batch has nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query keeps the settings it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from `<landing>/<table>/`.

    Tables and checkpoints are stored under `target`, so a new job on the same directories resumes where the last one
    stopped. `source` supplies the dimension tables. A backlog is processed in micro-batches of about `max_batch_bytes`.
    """

    # Maps each streaming input table to the column that defines its arrival order.
    inputs: ClassVar[Mapping[Table, str]]

    def __init__(
        self,
        source: Source,
        landing: str,
        target: str,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ):
        self.spark = source.spark
        self.source = source
        self.landing = landing
        self.target = target
        self.max_batch_bytes = max_batch_bytes

    @abstractmethod
    def sinks(self) -> list[DataStreamWriter]:
        """Return the job's stream writers, fully configured except for the trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the job's main output table."""

    def start(self, **trigger_options: str | bool) -> list[StreamingQuery]:
        """Start the job's queries, passing `trigger_options` to `DataStreamWriter.trigger`."""
        settings = dict(STREAM_DEFAULTS)
        if is_single_process(self.spark):
            # Streaming never coalesces small partitions, and local mode gains nothing from the default 200 state stores.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _temporary_session_defaults(self.spark, settings):
            return [sink.trigger(**trigger_options).start() for sink in self.sinks()]

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def land(self, table: Table, df: DataFrame) -> None:
        """Write `df` to an input table's landing directory. The files become visible together, once all are written."""
        self._reveal(table, self._stage(table, df))

    def backfill(self, num_batches: int = 3) -> DataFrame:
        """Replay the source tables through a new job in arrival order, and return the result.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        staging_tasks = {
            (batch_id, table): partial(self._stage, table, df)
            for table, order_column in self.inputs.items()
            for batch_id, df in enumerate(
                split_into_batches(self.source.read(table), order_column, num_batches)
            )
        }
        staged_dirs = run_concurrently(self.spark, staging_tasks)
        for current_batch_id in sorted({batch_id for batch_id, _ in staged_dirs}):
            for (batch_id, table), dir_name in staged_dirs.items():
                if batch_id == current_batch_id:
                    self._reveal(table, dir_name)
            self.drain()
        return self.result()

    def _stage(self, table: Table, df: DataFrame) -> str:
        """Stage `df` in an underscore-prefixed directory, which the stream ignores, and return its unprefixed name."""
        dir_name = unique_name("delivery")
        df.write.parquet(f"{self.landing}/{table.name}/_{dir_name}")
        return dir_name

    def _reveal(self, table: Table, dir_name: str) -> None:
        table_dir = f"{self.landing}/{table.name}"
        filesystem.rename(
            self.spark, f"{table_dir}/_{dir_name}", f"{table_dir}/{dir_name}"
        )

    def _stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.struct).option(
            "recursiveFileLookup", "true"
        )
        return reader.option("maxBytesPerTrigger", self.max_batch_bytes).parquet(
            f"{self.landing}/{table.name}"
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.target}/checkpoints/{name}"
        )

    def _add_batch(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite this batch's partition of `table` with `df`, so that retries are idempotent."""
        return overwrite_parquet(df, f"{self.target}/{table}/batch={batch_id}")

    def _earlier_batches(
        self, table: str, schema_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Read the rows that earlier batches wrote to `table`, using the schema of `schema_df`."""
        if batch_id == 0:
            return schema_df.limit(0)
        return (
            read_with_schema_of(schema_df, f"{self.target}/{table}")
            .where(F.col("batch") < batch_id)
            .drop("batch")
        )

    def _working_copy(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize data that a batch reads more than once. Batches reuse the path, so copies do not accumulate."""
        return overwrite_parquet(df, f"{self.target}/working/{name}")

    def _carry(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Save state for the next batch, alternating between two directories to keep a retried batch's input intact."""
        return overwrite_parquet(df, f"{self.target}/carried/{name}/{batch_id % 2}")

    def _carried(self, name: str, schema_df: DataFrame, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch, using the schema of `schema_df`."""
        return (
            read_with_schema_of(
                schema_df, f"{self.target}/carried/{name}/{(batch_id - 1) % 2}"
            )
            if batch_id
            else schema_df.limit(0)
        )


class UpsertJob(StreamJob):
    """A streaming job whose main output table, `<target>/<output_name>`, has one row per `output_key`."""

    output_name: ClassVar[str]
    output_key: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        source: Source,
        landing: str,
        target: str,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ):
        super().__init__(source, landing, target, max_batch_bytes)
        self.output = VersionedTable(
            self.spark, f"{target}/{self.output_name}", self.output_key
        )

    def result(self) -> DataFrame:
        return self.output.read()
