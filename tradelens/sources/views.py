"""Run ad hoc SQL over temporary views of tables and intermediate results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    view_queries: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register `tables` and then each of `view_queries`, in order, as temporary views, and run `statement`.

    The views are lazily evaluated and remain available to later statements in the session.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, query in (view_queries or {}).items():
        spark.sql(query).createOrReplaceTempView(name)
    return spark.sql(statement)
