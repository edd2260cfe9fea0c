"""DataFrame size estimation and skew detection, used by operators to choose an execution strategy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.sources.scratch import materialize_small

# Fraction of rows sampled to detect hot keys. The sample only affects partitioning, never the results.
HOT_KEY_SAMPLE = 0.01


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: exact file sizes for scans, and an overestimate after filters and joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(HOT_KEY_SAMPLE, seed=0)


def filter_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Return the keys whose row count exceeds a quarter of an average shuffle partition.

    `_slices` is the key's size in quarter partitions, rounded up. There are at most four hot keys per shuffle
    partition regardless of table size, so the result can be broadcast.
    """
    row_fraction = F.col(count_col) / key_counts.agg(F.sum(count_col)).scalar()
    num_slices = F.ceil(
        row_fraction * 4 * shuffle_partitions(key_counts.sparkSession)
    ).cast("int")
    return materialize_small(
        key_counts.select(*keys, num_slices.alias("_slices")).where("_slices > 1")
    )


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate hot keys by applying `filter_hot_keys` to the key counts of a sample of `df`."""
    return filter_hot_keys(sample_rows(df).groupBy(*keys).count(), keys)


def detect_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the result of `estimate_hot_keys`, or None if it is empty or `df` is too small for skew to matter."""
    if fits_broadcast(df):
        return None
    hot_keys = estimate_hot_keys(df, keys)
    return None if hot_keys.isEmpty() else hot_keys
