"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    month,
    timestamp_seconds,
    unix_date,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def utc_date_sql(timestamp_col: str) -> str:
    """Build a Spark SQL expression for the UTC date of a timestamp column."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return timestamp_seconds(unix_date(lit(day)).cast("long") * SECONDS_PER_DAY)


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def month_index(day: Column) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return year(day) * 12 + month(day)
