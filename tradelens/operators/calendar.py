"""Date dimension builders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import date_of

_SATURDAY = 5


def _build_date_dimension(date_range: DataFrame) -> DataFrame:
    days = date_range.where("first_day <= last_day").select(
        F.explode(F.sequence("first_day", "last_day")).alias("date_id")
    )
    return days.withColumns(
        {
            "year": F.year("date_id"),
            "month": F.month("date_id"),
            "day": F.dayofmonth("date_id"),
            "week": F.weekofyear("date_id"),
            "quarter": F.quarter("date_id"),
            "is_weekend": (F.weekday("date_id") >= _SATURDAY).cast("int"),
        }
    )


def date_dimension(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from `start_date` to `end_date` inclusive.

    `week` is the ISO week, while `year` is the calendar year.
    """
    return _build_date_dimension(
        spark.sql(
            "SELECT :first AS first_day, :last AS last_day",
            {"first": start_date, "last": end_date},
        )
    )


def date_dimension_covering(df: DataFrame, time_col: str) -> DataFrame:
    """Build a `date_dimension` from the earliest to the latest date in `time_col`. Empty input gives no rows."""
    start_date = date_of(F.min(time_col))
    end_date = date_of(F.max(time_col))
    return _build_date_dimension(
        df.agg(start_date.alias("first_day"), end_date.alias("last_day"))
    )
