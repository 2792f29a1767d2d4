"""Point-in-time lookup of the SCD Type 2 version that was valid on a fact's date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    struct,
    unix_date,
    when,
)

from tillhouse.operators.ranking import latest_per_key
from tillhouse.operators.runs import END, START

# Day numbers are shifted into 0.._OPEN_END_DAY. The upper bound is beyond any date, so it can end open versions.
_EPOCH_DAY_OFFSET = 2**31
_OPEN_END_DAY = 2**32
_BIN_DAYS = (16, 512, _OPEN_END_DAY)


def valid_versions(
    facts: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    date_column: str,
    surrogate_key: str,
    output_column: str,
) -> DataFrame:
    """Return the valid version, as a struct column, for each distinct key and date in ``facts`` that has one.

    The history may have gaps and overlaps. Overlaps are resolved by latest start, then by greatest surrogate key,
    so joining the result to the facts never causes fan-out.

    To avoid pairing a key's facts with all of its versions, each distinct (key, date) is looked up once through an
    equi-join on time bins. A version is assigned to the one or two bins it overlaps at the smallest width that fits
    its duration, and each date probes its own bin at every width.
    """
    versions = _resolve_same_start_overlaps(history, on, surrogate_key)
    duration = col("_until") - col("_from")
    binned_versions = versions.withColumn(
        "_width", coalesce(*(when(duration <= days, days) for days in _BIN_DAYS))
    ).withColumn(
        "_bin", explode(expr("sequence(_from div _width, (_until - 1) div _width)"))
    )
    binned_dates = (
        facts.select(*on, date_column)
        .dropna()
        .distinct()
        .select(
            "*",
            _day_number(date_column).alias("_day"),
            explode(lit(list(_BIN_DAYS))).alias("_width"),
        )
        .withColumn("_bin", expr("_day div _width"))
    )
    matches = binned_dates.join(binned_versions, [*on, "_width", "_bin"]).filter(
        "_from <= _day AND _day < _until"
    )
    return latest_per_key(matches, [*on, date_column], [START]).select(
        *on, date_column, struct(*history.columns).alias(output_column)
    )


def _resolve_same_start_overlaps(
    history: DataFrame, on: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Trim each version to the days ``[_from, _until)`` not covered by a same-start version with a greater surrogate key."""
    intervals = latest_per_key(history, [*on, START, END], [surrogate_key]).withColumn(
        "_until", coalesce(_day_number(END), lit(_OPEN_END_DAY))
    )
    higher_priority_window = (
        Window.partitionBy(*on, START)
        .orderBy(desc(surrogate_key))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_day = greatest(
        _day_number(START), F.max("_until").over(higher_priority_window)
    )
    return intervals.withColumn("_from", first_day).filter("_from < _until")


def _day_number(date_column: str) -> Column:
    return unix_date(date_column) + lit(_EPOCH_DAY_OFFSET)
