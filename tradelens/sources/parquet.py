"""Read and write Parquet tables."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tradelens.sources import filesystem
from tradelens.sources.base import Source
from tradelens.sources.schema import Table
from tradelens.sources.scratch import unique_name

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_FOLDER = "_superseded"


class Folder(Source):
    """Reads each table from the file or directory at `<location>/<table>.parquet`.

    Tables are read with their declared schemas. Spark would fill a missing column with nulls, so jobs that publish
    results pass `verify=True`, which reads a file footer first and fails on a missing column or type mismatch.
    """

    def __init__(self, spark: SparkSession, location: str, verify: bool = False):
        super().__init__(spark)
        self.location = location
        self.verify = verify

    def with_table(self, table: Table, path: str) -> Source:
        """Return a source that reads `table` from `path` and all other tables from this source."""
        return OverlaySource(self, table, path)

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        if self.verify:
            table.verify(self.spark.read.parquet(self.path(table)).schema)
        return self.spark.read.schema(table.struct).parquet(self.path(table))


class OverlaySource(Source):
    """Wraps a source, overriding one table with the Parquet files at `path`."""

    def __init__(self, base: Source, table: Table, path: str):
        super().__init__(base.spark)
        self.base = base
        self.table = table
        self.path = path

    def read(self, table: Table) -> DataFrame:
        return (
            self.spark.read.schema(table.struct).parquet(self.path)
            if table == self.table
            else self.base.read(table)
        )


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    return df.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read `path` with the schema of `df`, which avoids reading a footer and works for an empty table."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` in place and read it back. Intended for intermediate data with no other readers."""
    _writer(df, "overwrite").parquet(path)
    return read_with_schema_of(df, path)


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the published table at `path` and read it back.

    Data is written to a sibling staging directory and swapped in once complete, so a failed write leaves the old table
    intact and `df` may be derived from it. The old files are kept in the sibling `_superseded` directory.
    """
    spark = df.sparkSession
    parent, _, name = filesystem.qualified(spark, path).rpartition("/")
    staging_path = f"{parent}/{unique_name(f'_{name}')}"
    _writer(df, "error").parquet(staging_path)
    if filesystem.exists(spark, path):
        filesystem.rename(
            spark, path, f"{parent}/{SUPERSEDED_FOLDER}/{unique_name(name)}"
        )
    filesystem.rename(spark, staging_path, path)
    return read_with_schema_of(df, path)


def next_version(spark: SparkSession, location: str) -> str:
    """Return the next version number in `location`, counting uncommitted versions. Zero-padded so names sort."""
    prefixes = [
        name.partition("-")[0] for name in filesystem.list_names(spark, location)
    ]
    return f"{1 + max((int(prefix) for prefix in prefixes if prefix.isdigit()), default=0):010d}"


def list_committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Return the names of the directories in `location` that have a success marker, oldest first."""
    return filesystem.list_folders_with_marker(spark, location, SUCCESS_MARKER)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in `df`, leaving all others untouched."""
    # Rebalance to avoid small files while still splitting partitions that are too large for one task.
    writer = _writer(df.hint("rebalance", *partition_columns), "overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    ).parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to the table at `path`, creating it if needed."""
    _writer(df, "append").parquet(path)


def append_missing(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows whose key is not yet in the table and read it back. Idempotent, even after a partial failure."""
    missing_df = df
    if filesystem.exists(df.sparkSession, path):
        missing_df = df.join(
            read_with_schema_of(df, path).select(key), key, "left_anti"
        ).select(*df.columns)
    append_parquet(missing_df, path)
    return read_with_schema_of(df, path)
