"""Type casting for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.columns import quoted
from tillhouse.functions.parsing import parse, parse_iso_date, parse_or_fail


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast columns to the given types. Invalid values become null, or fail the job if ``strict`` is set."""
    parser = parse_or_fail if strict else parse
    return df.withColumns(
        {
            name: parser(quoted(name), data_type)
            for name, data_type in column_types.items()
        }
    )


def parse_dates(
    df: DataFrame, columns: Sequence[str], iso_only: bool = False
) -> DataFrame:
    """Parse string columns as dates in any format Spark supports, or only yyyy-MM-dd if ``iso_only`` is set."""
    return df.withColumns(
        {
            name: parse_iso_date(name) if iso_only else parse(name, "date")
            for name in columns
        }
    )
