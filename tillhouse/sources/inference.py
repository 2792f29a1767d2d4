"""Schema inference for landed CSV files, based on a full scan of their values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from tillhouse.functions.parsing import is_integer, is_number, parse, parse_iso_date
from tillhouse.operators.casting import cast_columns
from tillhouse.sources.landing import LandedFiles, ColumnLayout, column_name
from tillhouse.sources.scratch import pin

# One bit per candidate type, narrowest first. ANDing the values' masks gives the types compatible with all of them.
_TYPE_BITS = {"BIGINT": 1, "DOUBLE": 2, "DATE": 4}


def infer_types(
    files: LandedFiles, hints: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer the narrowest type of each column per file (``file_type``) and across all files (``table_type``).

    Lines whose field count differs from their header's are ignored. Values are not trimmed, a column with no values
    defaults to STRING, and a hint overrides the inferred type.
    """
    value_stats_df = (
        files.records({"width": size("names")})
        .select(
            "source_file",
            posexplode(when(size("fields") == col("width"), col("fields"))),
        )
        .filter("col != ''")
        .groupBy("source_file", "pos")
        .agg(
            count("*").alias("value_count"),
            bit_and(_compatible_types_mask(col("col"))).alias("fits"),
        )
    )
    columns_df = (
        files.headers.select(
            "source_file", posexplode("names").alias("pos", "column_name")
        )
        .groupBy("source_file", "column_name")
        .agg(F.min("pos").alias("pos"))
    )
    file_stats_df = pin(columns_df.join(value_stats_df, ["source_file", "pos"], "left"))
    table_stats_df = file_stats_df.groupBy("column_name").agg(
        bit_and("fits").alias("all_fit")
    )
    return file_stats_df.join(table_stats_df, "column_name").select(
        "source_file",
        "column_name",
        (col("pos") + 1).alias("column_position"),
        zeroifnull("value_count").alias("value_count"),
        _narrowest_type(col("fits"), hints or {}).alias("file_type"),
        _narrowest_type(col("all_fit"), hints or {}).alias("table_type"),
    )


def apply_inferred_types(files: LandedFiles, inferred_types_df: DataFrame) -> DataFrame:
    """Cast the files' rows to the table types from :func:`infer_types`. Malformed lines are kept as rescued data."""
    raw_df = files.rows(ColumnLayout(columns=(), evolve=True, rescue=True))
    column_types = (
        inferred_types_df.select("column_name", "table_type").distinct().collect()
    )
    return cast_columns(
        raw_df, {column_name(name): data_type for name, data_type in column_types}
    )


def _compatible_types_mask(value: Column) -> Column:
    # Numbers and dates start with a sign, a decimal point or a digit. Check that first so most text skips the regexes.
    return (
        when(~F.ascii(value).between(ord("+"), ord("9")), 0)
        .when(
            is_integer(value) & parse(value, "bigint").isNotNull(),
            _TYPE_BITS["BIGINT"] | _TYPE_BITS["DOUBLE"],
        )
        .when(is_number(value), _TYPE_BITS["DOUBLE"])
        .when(parse_iso_date(value).isNotNull(), _TYPE_BITS["DATE"])
        .otherwise(0)
    )


def _narrowest_type(type_mask: Column, hints: Mapping[str, str]) -> Column:
    hinted_types = [
        when(col("column_name") == name, data_type.upper())
        for name, data_type in hints.items()
    ]
    compatible_types = [
        when(type_mask.bitwiseAND(bit) != 0, data_type)
        for data_type, bit in _TYPE_BITS.items()
    ]
    return coalesce(*hinted_types, *compatible_types, lit("STRING"))
