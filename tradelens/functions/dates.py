"""Date arithmetic on timestamps without a time zone.

Event times are `timestamp_ntz`. Several built-ins (`date_trunc`, `date_format`, `timestampdiff`) first convert these
values using the session time zone, which shifts them at daylight-saving transitions. These helpers avoid that.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp, without time zone conversion."""
    return as_column(timestamp).cast("date")


def to_week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(date_of(timestamp), "week")


def to_month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month, a cheap grouping key to format after aggregation."""
    return F.trunc(date_of(timestamp), "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(day, "yyyy-MM")


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a timestamp literal, which allows predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def days_until(as_of: date, timestamp: ColumnOrName) -> Column:
    """Return the calendar days from `timestamp` to `as_of`, negative if its date is after `as_of`."""
    return F.datediff(F.lit(as_of), date_of(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window of length `seconds` that contains `timestamp`."""
    return F.floor(seconds_between(F.expr(_EPOCH), timestamp) / seconds)
