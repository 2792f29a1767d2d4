"""Date and timestamp functions. Timestamps are always interpreted in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    month,
    quarter,
    timestamp_micros,
    trunc,
    try_add,
    try_multiply,
    unix_date,
    unix_seconds,
    weekofyear,
    when,
    year,
)

from tillhouse.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: ColumnOrName) -> Column:
    """Return a sequential month index. Subtracting two indexes gives the difference in calendar months."""
    return year(date) * 12 + month(date)


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (
        year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)
    ).try_cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def timestamp_within_day(date: ColumnOrName, micros: Column) -> Column:
    """Return the timestamp ``micros`` microseconds after midnight UTC on ``date``."""
    return timestamp_micros(
        try_add(try_multiply(unix_date(date), lit(MICROS_PER_DAY)), micros)
    )


def null_if_before_start(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the end date, or null if it is before the start date."""
    return when(as_column(end) >= as_column(start), as_column(end))


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes. Weeks are ISO weeks; weekdays run from 1 (Sunday) to 7."""
    return {
        "date_key": date_key(date),
        "calendar_year": year(date),
        "calendar_quarter": quarter(date),
        "calendar_month": month(date),
        "month_name": date_format(date, "MMMM"),
        "week_of_year": weekofyear(date),
        "day_of_month": dayofmonth(date),
        "day_of_week": dayofweek(date),
        "day_name": date_format(date, "EEEE"),
        "is_weekend": dayofweek(date).isin(1, 7),
    }
