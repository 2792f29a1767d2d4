"""The results of :mod:`tillhouse.queries.ingestion`, in DuckDB's SQL."""

from collections.abc import Iterable

from tillhouse.feed import RAW_FIELDS
from tillhouse.queries.sql_parts import exact_date

_SPLIT_LINES = """
    SELECT file_name, modified_at, size_bytes,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            for f in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines JOIN landing_files USING (file_name)
    WHERE trim(line_text, ' ') <> ''"""
_HEADERS = f"""
    SELECT file_name, modified_at, [lower(trim(f, ' ')) for f in fields] AS names
    FROM ({_SPLIT_LINES}) WHERE is_header"""
_RECORDS = f"SELECT * FROM ({_SPLIT_LINES}) JOIN ({_HEADERS}) USING (file_name, modified_at) WHERE NOT is_header"
_LINEAGE = """file_name AS source_file, modified_at AS source_file_modified_at, size_bytes AS source_file_size,
              modified_at AS ingested_at"""
_EXPECTED = str(list(RAW_FIELDS))


def _select_by_header(column_names: Iterable[str]) -> str:
    return ", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in column_names
    )


BRONZE_EVOLVING_INGEST = f"""
    SELECT {_select_by_header([*RAW_FIELDS, "sales_channel", "loyalty_points", "gift_note"])}, {_LINEAGE} FROM ({_RECORDS})"""

BRONZE_WITH_RESCUE_FLAG = f"""
    SELECT {_select_by_header(RAW_FIELDS)}, {_LINEAGE},
           len(fields) <> len(names)
               OR len([n for n, i in names if NOT list_contains({_EXPECTED}, n) AND fields[i] <> '']) > 0 AS is_rescued
    FROM ({_RECORDS})"""

_NARROWEST_TYPE = """CASE WHEN column_name = 'customer_age' THEN 'STRING' WHEN {0}(integers) {1} THEN 'BIGINT'
                     WHEN {0}(numbers) {1} THEN 'DOUBLE' WHEN {0}(dates) {1} THEN 'DATE' ELSE 'STRING' END"""

BRONZE_INFERRED_SCHEMA = rf"""
    WITH named AS (
        SELECT DISTINCT file_name, name AS column_name, CAST(list_position(names, name) AS INT) AS column_position
        FROM (SELECT *, unnest(names) AS name FROM ({_HEADERS}))),
    cells AS (
        SELECT named.*, nullif(fields[column_position], '') AS v
        FROM named LEFT JOIN (FROM ({_RECORDS}) WHERE len(fields) = len(names)) USING (file_name)),
    per_file AS (
        SELECT file_name AS source_file, column_name, column_position, count(v) AS value_count,
               bool_and(regexp_full_match(v, '[+-]?\d+') AND (v IS NULL OR TRY_CAST(v AS BIGINT) IS NOT NULL))
                   AS integers,
               bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS numbers,
               bool_and({exact_date("v")} IS NOT NULL) FILTER (v IS NOT NULL) AS dates
        FROM cells GROUP BY ALL)
    SELECT source_file, column_name, column_position, value_count, {_NARROWEST_TYPE.format("", "")} AS file_type,
           {_NARROWEST_TYPE.format("bool_and", "OVER (PARTITION BY column_name)")} AS table_type
    FROM per_file"""

INGESTION_AUDIT = f"""
    SELECT count(*) AS row_count, count(DISTINCT source_file) AS source_file_count,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
           count(*) FILTER (is_rescued) AS rescued_count
    FROM ({BRONZE_WITH_RESCUE_FLAG})"""

HEADER_DRIFT = f"""
    SELECT array_to_string(names, ',') AS header,
           array_to_string([n for n in firsts if NOT list_contains({_EXPECTED}, n)], ',') AS added_columns,
           array_to_string([n for n in {_EXPECTED} if NOT list_contains(names, n)], ',') AS missing_columns,
           [n for n in firsts if list_contains({_EXPECTED}, n)] <> [n for n in {_EXPECTED} if list_contains(names, n)]
               AS is_reordered,
           file_count, first_seen_at, last_seen_at
    FROM (SELECT *, [n for n, i in names if list_position(names, n) = i] AS firsts
          FROM (SELECT names, count(*) AS file_count, min(modified_at) AS first_seen_at,
                       max(modified_at) AS last_seen_at
                FROM ({_HEADERS}) GROUP BY names))"""

NOT_NULL_GUARDED_LOAD = f"""
    SELECT source_file, count(*) AS row_count,
           count(*) FILTER (customer_id IS NULL OR product_id IS NULL) AS null_key_rows,
           null_key_rows = 0 AS accepted, if(accepted, row_count, 0) AS stored_rows
    FROM ({BRONZE_EVOLVING_INGEST}) GROUP BY source_file"""

STREAM_NEW_FILES = f"""
    SELECT file_name AS source_file,
           CASE WHEN count(b.source_file) = 0 THEN NULL
                WHEN modified_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
           count(b.source_file) AS row_count, count(sales_channel) AS channel_rows
    FROM landing_files LEFT JOIN ({BRONZE_EVOLVING_INGEST}) AS b ON b.source_file = file_name
    GROUP BY file_name, modified_at"""
