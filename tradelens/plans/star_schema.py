"""Create and load the star schema database."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.concurrency import run_concurrently
from tradelens.functions.money import MONEY_TYPE, total
from tradelens.operators.calendar import date_dimension
from tradelens.operators.joins import union_all
from tradelens.operators.quality import check_not_null, check_unique
from tradelens.sources import schema
from tradelens.sources.base import Source
from tradelens.sources.catalog import Namespace

# The column summed as each table's control total, for reconciliation after the load.
CONTROL_COLUMNS = {
    schema.FACT_TRADE.name: "amount",
    schema.FACT_ORDER.name: "qty",
    schema.FACT_CASH.name: "amount_usd",
    schema.FACT_KLINE.name: "volume",
}


class ConstraintViolation(ValueError):
    """Raised when a source table has a duplicate primary key or a null in a required column."""


def _enforce_constraints(df: DataFrame, table: schema.Table) -> None:
    nulls = check_not_null(df, *table.required_columns).selectExpr(
        "'a null in ' || column_name AS problem"
    )
    duplicates = check_unique(df, *table.key).select(
        F.concat_ws(" ", F.lit("a repeat of key"), *table.key)
    )
    if violation := nulls.union(duplicates).agg(F.min("problem")).first()[0]:
        raise ConstraintViolation(f"{table.name} has {violation}")


def load_star_schema(
    source: Source,
    database: Namespace,
    start_date: date,
    end_date: date,
    replace: bool = False,
) -> dict[str, DataFrame]:
    """Load the seven source tables unchanged, plus a date dimension, into `database` as typed tables.

    Nothing is written unless every table satisfies its primary key and not-null constraints. Existing tables are
    overwritten only if `replace` is set.
    """
    spark = source.spark
    if not replace and (
        existing := [
            table.name for table in schema.STAR_SCHEMA if database.holds(table.name)
        ]
    ):
        raise FileExistsError(
            f"{database.name} already holds {', '.join(existing)}; ask for replacement to load again"
        )

    def read_and_validate(table: schema.Table) -> DataFrame:
        df = (
            date_dimension(spark, start_date, end_date)
            if table is schema.DIM_DATE
            else source.read(table)
        )
        _enforce_constraints(df, table)
        return df

    tables = run_concurrently(
        spark,
        {table.name: partial(read_and_validate, table) for table in schema.STAR_SCHEMA},
    )
    database.create()
    return run_concurrently(
        spark,
        {
            name: partial(database.replace_table, name, df)
            for name, df in tables.items()
        },
    )


def load_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, the min and max of its first column, and its control total."""
    control_totals = {name: total(column) for name, column in CONTROL_COLUMNS.items()}
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(df.columns[0]).cast("string").alias("min_key"),
            F.max(df.columns[0]).cast("string").alias("max_key"),
            control_totals.get(name, F.lit(None).cast(MONEY_TYPE)).alias(
                "control_total"
            ),
        )
        for name, df in tables.items()
    )
