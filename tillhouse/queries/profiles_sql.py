"""The results of :mod:`tillhouse.queries.profiles`, in DuckDB's SQL; for estimates, what they estimate."""

from collections.abc import Iterable
from itertools import combinations

from tillhouse.feed import (
    CATEGORICAL_FIELDS,
    DATE_FIELDS,
    NUMERIC_FIELDS,
    RAW_FIELDS,
    TEXT_FIELDS,
)
from tillhouse.queries.cleaning_sql import TYPED_FEED
from tillhouse.queries.sql_parts import FIELDS, union


def _union_over_typed_feed(queries: Iterable[str]) -> str:
    return f"WITH typed AS MATERIALIZED ({TYPED_FEED}) {union(queries)}"


PROFILE_COLUMNS = union(
    f"""WITH top AS (SELECT {name} AS v, count(*) AS n FROM order_feed WHERE v IS NOT NULL
                     GROUP BY v ORDER BY n DESC, v LIMIT 1)
        SELECT '{name}' AS column_name, count({name}) AS value_count, count(*) - count({name}) AS null_count,
               count(DISTINCT {name}) AS distinct_count, (SELECT v FROM top) AS top_value,
               coalesce((SELECT n FROM top), 0) AS top_count
        FROM order_feed"""
    for name in RAW_FIELDS
)

PROFILE_NUMERIC = _union_over_typed_feed(
    f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_dev,
               min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
               quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT CAST({name} {"- DATE '1970-01-01'" if name in DATE_FIELDS else ""} AS DOUBLE) AS v FROM typed)"""
    for name in (*NUMERIC_FIELDS, *DATE_FIELDS)
)

EXACT_DISTINCT_BY_LOAD_YEAR = union(
    f"""SELECT coalesce(load_year, 'all') AS load_period, '{name}' AS column_name, count({name}) AS value_count,
               count(DISTINCT {name}) AS exact_distinct
        FROM (SELECT *, strftime(timezone('UTC', ingested_at), '%Y') AS load_year FROM order_feed)
        GROUP BY ROLLUP (load_year)"""
    for name in RAW_FIELDS
)

PROFILE_VALUE_COUNTS = union(
    f"""SELECT '{name}' AS column_name, {name} AS column_value, count(*) AS row_count,
               count(*) / sum(count(*)) OVER () AS row_share
        FROM order_feed GROUP BY {name}""" for name in CATEGORICAL_FIELDS
)

PROFILE_HISTOGRAMS = _union_over_typed_feed(
    f"""SELECT '{name}' AS column_name, bin_no, lower_bound, upper_bound, count({name}) AS row_count
        FROM (SELECT CAST(k + 1 AS INT) AS bin_no, high,
                     CAST(low + (high - low) * k * 0.02 AS DECIMAL(24, 6)) AS lower_bound,
                     CAST(low + (high - low) * (k + 1) * 0.02 AS DECIMAL(24, 6)) AS upper_bound
              FROM (SELECT *, CAST(unnest(range(if(low < high, 50, 1))) AS TINYINT) AS k
                    FROM (SELECT min({name})::DECIMAL(24, 4) AS low, max({name})::DECIMAL(24, 4) AS high FROM typed)
                    WHERE low IS NOT NULL))
        LEFT JOIN typed ON {name} >= lower_bound AND {name} < upper_bound + if(upper_bound = high, 1, 0)
        GROUP BY ALL"""
    for name in NUMERIC_FIELDS
)

PROFILE_CORRELATIONS = _union_over_typed_feed(
    f"""SELECT '{x}' AS first_column, '{y}' AS second_column, count(*) AS pair_count,
               if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL) AS correlation
        FROM typed WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in combinations(NUMERIC_FIELDS, 2)
)


def _spearman(x: str, y: str) -> str:
    ranks = (
        f"rank() OVER (ORDER BY {name}) + count(*) OVER (PARTITION BY {name}) / 2"
        for name in (x, y)
    )
    return f"""
        SELECT 'spearman' AS method, count(*) AS pair_count,
               if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS association
        FROM (SELECT {", ".join(ranks)} FROM typed WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS ranks(a, b)"""


def _class_of(name: str) -> str:
    if name in CATEGORICAL_FIELDS:
        return name
    scaled = f"CAST(CAST({name} AS DECIMAL(30, 4)) * 10000 AS HUGEINT)"
    bucket = f"({scaled} - min({scaled}) OVER ()) * 10 // nullif(max({scaled}) OVER () - min({scaled}) OVER (), 0)"
    return f"if({name} IS NULL, NULL, least({bucket}, 9))"


def _cramers_v(x: str, y: str) -> str:
    return f"""
        WITH cells AS (
            SELECT a, b, count(*) AS seen, sum(count(*)) OVER (PARTITION BY a) * sum(count(*)) OVER (PARTITION BY b)
                                           / sum(count(*)) OVER () AS expected
            FROM (SELECT {_class_of(x)}, {_class_of(y)} FROM typed) AS classes(a, b)
            WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b)
        SELECT 'cramers_v', n, sqrt(greatest(chi * (n - 1) / nullif(n, 0) - (r - 1) * (k - 1), 0)
                                    / nullif(least((r - 1) * (n - r), (k - 1) * (n - k)), 0))
        FROM (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS k,
                     sum(seen * seen / expected) - n AS chi FROM cells)"""


PROFILE_ASSOCIATIONS = _union_over_typed_feed(
    f"""SELECT '{x}' AS first_column, '{y}' AS second_column, *
        FROM ({_spearman(x, y) if y in NUMERIC_FIELDS else _cramers_v(x, y)})"""
    for x, y in combinations((*NUMERIC_FIELDS, *CATEGORICAL_FIELDS), 2)
)

PROFILE_DUPLICATE_ROWS = f"""
    SELECT {FIELDS}, count(*) AS copy_count, count(DISTINCT source_file) AS file_count,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM order_feed GROUP BY ALL HAVING count(*) > 1"""

_NAMES_IF_NULL = ", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in RAW_FIELDS)

PROFILE_MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {_NAMES_IF_NULL}) AS missing_columns,
           CAST(list_count([{_NAMES_IF_NULL}]) AS INT) AS missing_count,
           count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
    FROM order_feed GROUP BY 1, 2"""

PROFILE_TEXT_STATISTICS = rf"""
    SELECT column_name, min(length(v))::INT AS min_length, avg(length(v)) AS mean_length,
           max(length(v))::INT AS max_length,
           sum(len(regexp_extract_all(v, '[^\s\pZ]+')))::BIGINT AS word_count,
           sum(len(regexp_extract_all(v, '\p{{Lu}}')))::BIGINT AS upper_case_letters,
           sum(len(regexp_extract_all(v, '\p{{Ll}}')))::BIGINT AS lower_case_letters,
           sum(len(regexp_extract_all(v, '\p{{Nd}}')))::BIGINT AS digits,
           sum(len(regexp_extract_all(v, '\pP')))::BIGINT AS punctuation_marks,
           count(*) FILTER (regexp_full_match(v, ' *')) AS blank_values,
           count(*) FILTER (regexp_matches(v, '^ | $') AND regexp_matches(v, '[^ ]')) AS padded_values,
           count(*) FILTER (regexp_matches(v, '[^[:ascii:]]')) AS non_ascii_values
    FROM (UNPIVOT order_feed ON {", ".join(TEXT_FIELDS)} INTO NAME column_name VALUE v) GROUP BY column_name"""
