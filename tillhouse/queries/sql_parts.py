"""Shared DuckDB SQL builders for the ``_sql`` modules.

They reproduce Spark's behavior where DuckDB's defaults differ: string parsing, whitespace trimming and the
rounding of averages.
"""

from collections.abc import Iterable

from tillhouse.feed import RAW_FIELDS

FIELDS = ", ".join(RAW_FIELDS)


def trimmed(text: str) -> str:
    """Trim only ASCII spaces; DuckDB's default trim also removes non-breaking spaces."""
    return f"trim({text}, ' ')"


def title_case(text: str) -> str:
    """Capitalize the first letter of each space-separated word and lowercase the rest."""
    return f"array_to_string([upper(w[1]) || lower(w[2:]) for w in string_split({text}, ' ')], ' ')"


def integer(text: str, sql_type: str = "INT") -> str:
    """Parse an optionally signed integer, returning null if invalid."""
    return rf"TRY_CAST(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS {sql_type})"


def decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal with an optional fraction and exponent, returning null if invalid."""
    number = (
        rf"regexp_extract({text}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    )
    return try_cast_decimal(f"TRY_CAST({number} AS DECIMAL(38, 20))", precision, scale)


def date(text: str) -> str:
    """Parse a date with optional month and day, ignoring any suffix that starts with a space or T after a full date."""
    date_text = rf"regexp_replace({text}, '(?s)^\s*(\d{{4}}-\d\d?-\d\d?)[ T].*', '\1')"
    padded_date = (
        rf"regexp_extract({date_text}, '^\s*(\d{{4}}(-\d\d?){{0,2}})\s*$', 1) || '-1-1'"
    )
    return rf"TRY_CAST(regexp_extract({padded_date}, '^\d+-\d+-\d+') AS DATE)"


def exact_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return rf"TRY_CAST(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def try_cast_decimal(amount: str, precision: int, scale: int) -> str:
    """Round half away from zero and cast to decimal, returning null on overflow."""
    return f"TRY_CAST(round({amount}, {scale}) AS DECIMAL({precision}, {scale}))"


def total(amount: str, scale: int) -> str:
    """Sum an amount as a decimal with the given scale."""
    return try_cast_decimal(f"sum({amount})", 38, scale)


def rounded_quotient(dividend: str, count: str, precision: int, scale: int) -> str:
    """Divide and round half away from zero, using integer arithmetic because DuckDB divides decimals as doubles."""
    scaled_dividend = f"CAST(({dividend}) * 1000000 AS HUGEINT)"
    divisor = f"nullif(CAST({count} AS HUGEINT) * {10 ** (6 - scale)}, 0)"
    scaled_quotient = f"sign({scaled_dividend}) * ((2 * abs({scaled_dividend}) + {divisor}) // (2 * {divisor}))"
    return try_cast_decimal(
        f"CAST({scaled_quotient} AS DECIMAL(32, 0)) * {10**-scale:.{scale}f}",
        precision,
        scale,
    )


def mean(value: str, precision: int, scale: int) -> str:
    """Compute the rounded mean of the non-null values."""
    return rounded_quotient(f"sum({value})", f"count({value})", precision, scale)


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"CAST(date_trunc('month', {date_expr}) AS DATE)"


def date_key(date_expr: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INT)"


def latest(query: str, keys: str, order_by: str) -> str:
    """Select the latest row per key, sorting by ``order_by`` descending with nulls last."""
    descending = ", ".join(
        f"{name.strip()} DESC NULLS LAST" for name in order_by.split(",")
    )
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {descending}) = 1"


def runs(query: str, key: str, order_by: str, tracked_columns: str) -> str:
    """Build SCD Type 2 versions: keep the first of consecutive unchanged rows and add ``start_at`` and ``end_at``."""
    start_column = order_by.split(",")[0]
    return f"""
        SELECT * EXCLUDE (opens), {start_column} AS start_at,
               lead({start_column}) OVER (PARTITION BY {key} ORDER BY {order_by}) AS end_at
        FROM (SELECT *, row({tracked_columns}, 0) IS DISTINCT FROM
                        lag(row({tracked_columns}, 0)) OVER (PARTITION BY {key} ORDER BY {order_by}) AS opens
              FROM ({query}))
        WHERE opens"""


def substitute_feed(feed_query: str, query: str) -> str:
    """Wrap a query so that its references to ``order_feed`` read from ``feed_query`` instead."""
    return f"WITH other_feed AS ({feed_query}) FROM (WITH order_feed AS MATERIALIZED (FROM other_feed) FROM ({query}))"


def union(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({query})" for query in queries)
