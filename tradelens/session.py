"""SparkSession setup for the command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Cluster size, shuffle partitions and the checkpoint directory are deployment-specific, so they are not set here.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job generates more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs several JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tradelens", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's default settings. `overrides` takes precedence."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
