"""Scratch files stored in the cluster's shared checkpoint directory, so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
INLINE_ROWS = 20_000

# Maps each checkpoint directory used by this process to the process's scratch subdirectory.
_own_folders: dict[str, str] = {}


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _get_process_scratch_dir(spark: SparkSession) -> str:
    if not _get_checkpoint_dir(spark):
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradelens-"))
    checkpoint_dir = _get_checkpoint_dir(spark)
    return _own_folders.setdefault(
        checkpoint_dir, f"{checkpoint_dir.rstrip('/')}/{unique_name('tradelens')}"
    )


def unique_name(label: str) -> str:
    """Generate a unique name that is valid for a directory or a database."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory, under the shared checkpoint directory."""
    return f"{_get_process_scratch_dir(spark)}/{unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to scratch storage and read them back.

    This truncates lineage like `checkpoint()`. Parquet also enables downstream column pruning and gives the optimiser
    accurate size statistics for broadcast decisions.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_small(rows: DataFrame) -> DataFrame:
    """Inline a result of up to `INLINE_ROWS` rows in the query plan, falling back to `materialize` if it is larger."""
    head = rows.limit(INLINE_ROWS + 1).toArrow()
    return (
        materialize(rows)
        if head.num_rows > INLINE_ROWS
        else rows.sparkSession.createDataFrame(head, rows.schema)
    )


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call only once the results that depend on it are no longer needed."""
    if scratch_dir := _own_folders.pop(_get_checkpoint_dir(spark), None):
        fs, path = filesystem.resolve(spark, scratch_dir)
        fs.delete(path, True)
