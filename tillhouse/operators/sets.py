"""Set operations across DataFrames and columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit


def union_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def union_with_labels(
    results: Mapping[object, DataFrame], label_column: str
) -> DataFrame:
    """Like :func:`union_results`, with each DataFrame's mapping key in a leading ``label_column``."""
    return union_results(
        df.select(lit(label).alias(label_column), "*") for label, df in results.items()
    )


def distinct_values(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Return the distinct non-null values across ``columns`` in a single scan."""
    return df.select(explode(array(*columns)).alias(output_column)).dropna().distinct()
