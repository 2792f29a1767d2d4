"""The calendar dimension."""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import calendar_parts
from tillhouse.operators.sets import distinct_values


def observed_calendar(silver: DataFrame) -> DataFrame:
    """Build a calendar with one row per distinct order or ship date. Gaps between dates are not filled."""
    dates = distinct_values(silver, ["order_date", "ship_date"], "calendar_date")
    return dates.withColumns(calendar_parts("calendar_date"))
