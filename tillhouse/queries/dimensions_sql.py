"""The results of :mod:`tillhouse.queries.dimensions`, in DuckDB's SQL. Freely chosen surrogate keys are left out."""

from tillhouse.queries.cleaning_sql import (
    SILVER_CLAMP,
    SILVER_KEYED,
    SILVER_LENIENT,
    SILVER_NULLIFY,
    SILVER_STANDARD,
    SILVER_STRICT,
)
from tillhouse.queries.sql_parts import date_key, latest, runs

_CUSTOMER = "customer_age, gender, city, state"
_LOAD_ORDER = "ingested_at, transaction_id, row_hash"
_EFFECTIVE = "start_at AS effective_start_ts, end_at AS effective_end_ts, end_at IS NULL AS is_current"


def history(
    source_sql: str,
    key: str,
    sequence_by: str,
    tracked_columns: str,
    tie_break: str = "row_hash",
) -> str:
    """Return SQL for the SCD Type 2 history of the tracked columns, deduplicating by key and sequence first."""
    deduplicated_sql = latest(
        f"FROM ({source_sql}) WHERE {key} IS NOT NULL",
        f"{key}, {sequence_by}",
        tie_break,
    )
    return f"SELECT {key}, {tracked_columns}, start_at, end_at FROM ({runs(deduplicated_sql, key, sequence_by, tracked_columns)})"


def lineage_history(key: str, *attributes: str) -> str:
    """Return SQL for an SCD Type 2 history under the strict policy, also tracking ingestion time and source file."""
    tracked_columns = ", ".join([*attributes, "ingested_at", "source_file"])
    return history(
        SILVER_STRICT,
        key,
        "sequence_at",
        tracked_columns,
        "row_hash, ingested_at, source_file",
    )


def calendar(silver_sql: str) -> str:
    """Return SQL for the distinct order and ship dates in ``silver_sql``, with their calendar attributes."""
    return f"""
        SELECT d AS calendar_date, {date_key("d")} AS date_key, year(d)::INT AS calendar_year,
               quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month, monthname(d) AS month_name,
               week(d)::INT AS week_of_year, day(d)::INT AS day_of_month, (dayofweek(d) + 1)::INT AS day_of_week,
               dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
        FROM (SELECT DISTINCT unnest([order_date, ship_date]) AS d FROM ({silver_sql}))"""


def _first_seen_dimension(columns: str, keys: str) -> str:
    return f"""
        SELECT DISTINCT ON ({keys}) {columns}, order_date AS valid_from, transaction_id AS first_transaction_id,
               CAST(NULL AS DATE) AS valid_to
        FROM ({SILVER_NULLIFY}) WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys.split(","))}
        ORDER BY order_date, transaction_id"""


DIM_CUSTOMER_CURRENT = f"""
    SELECT customer_id, customer_age_clean, gender_clean, age_band
    FROM ({latest(SILVER_STANDARD, "customer_id", "order_date, row_hash")}) WHERE customer_id IS NOT NULL"""

DIM_PRODUCT_CURRENT = f"""
    SELECT product_id, product_category, unit_price AS latest_unit_price, order_date AS last_sold_date
    FROM ({latest(SILVER_NULLIFY, "product_id", "order_date, transaction_id, row_hash")})"""

CUSTOMER_VERSIONS = history(SILVER_KEYED, "customer_id", "order_date", _CUSTOMER)

PRODUCT_VERSIONS = history(SILVER_KEYED, "product_id", "order_date", "product_category")

_WITH_ATTRIBUTE_HASH = f"""
    SELECT *, sha256(array_to_string(
               [coalesce(a, 'NULL') for a in [CAST(customer_age AS VARCHAR), gender, city, state, payment_type]], '||'
           )) AS attribute_hash
    FROM ({SILVER_CLAMP})"""

DIM_CUSTOMER_CHANGE_LOG = f"""
    SELECT customer_id, {_CUSTOMER}, payment_type, attribute_hash, {_EFFECTIVE}
    FROM ({runs(_WITH_ATTRIBUTE_HASH, "customer_id", _LOAD_ORDER, "attribute_hash")})"""

DIM_PRODUCT_PRICE_LOG = f"""
    SELECT product_id, product_category, unit_price, {_EFFECTIVE}
    FROM ({runs(SILVER_CLAMP, "product_id", _LOAD_ORDER, "product_category, unit_price")})"""

DIM_CUSTOMER_MOVES = f"""
    WITH counted AS ({latest(SILVER_LENIENT, "customer_id, ingested_at", "row_hash")})
    SELECT v.customer_id, v.city, v.state, c.customer_age, c.gender_normalized, v.start_at, v.end_at
    FROM ({runs("FROM counted", "customer_id", "ingested_at", "city, state")}) AS v
    ASOF JOIN counted AS c
      ON v.customer_id = c.customer_id AND coalesce(v.end_at, TIMESTAMPTZ '9999-12-31') > c.ingested_at"""

USER_STATE_HISTORY = history(
    "FROM events WHERE ts IS NOT NULL",
    "user_id",
    "ts",
    "event_type",
    "event_id, event_type",
)

MERGED_CUSTOMER_VERSIONS = f"""
    WITH accepted AS (
        SELECT u.*, c.customer_key AS replaces
        FROM ({latest(SILVER_KEYED.replace("order_feed", "order_arrivals"), "customer_id", "order_date, row_hash")}) u
        LEFT JOIN ({latest("FROM customer_versions WHERE end_at IS NULL", "customer_id", "start_at, customer_key")}) c
            USING (customer_id)
        WHERE c.customer_key IS NULL
           OR u.order_date > c.start_at
              AND (u.customer_age, u.gender, u.city, u.state) IS DISTINCT FROM
                  (c.customer_age, c.gender, c.city, c.state))
    SELECT v.customer_key AS stored_key, v.* EXCLUDE (customer_key, end_at),
           coalesce(a.order_date, v.end_at) AS end_at, if(a.replaces IS NULL, 'kept', 'closed') AS action
    FROM customer_versions v LEFT JOIN accepted a ON a.replaces = v.customer_key
    UNION ALL
    SELECT NULL, customer_id, {_CUSTOMER}, order_date, NULL, 'inserted' FROM accepted"""

CUSTOMERS_AS_OF = """
    SELECT *, end_at IS NULL AS is_current FROM customer_versions
    WHERE DATE '2024-06-01' BETWEEN start_at AND coalesce(end_at - 1, DATE '9999-12-31')"""

DIM_LOCATION_HISTORY = _first_seen_dimension(
    """city, state,
       coalesce(MAP {'CA': 'West', 'AZ': 'West', 'TX': 'South', 'IL': 'Midwest', 'NY': 'Northeast', 'PA': 'Northeast'}
                [state], 'Other') AS region""",
    "city, state",
)

DIM_PAYMENT_HISTORY = _first_seen_dimension(
    """payment_type,
       coalesce(MAP {'Card': 'Digital', 'UPI': 'Digital', 'Crypto': 'Digital', 'COD': 'Cash on Delivery'}
                [payment_type], 'Unknown') AS payment_group""",
    "payment_type",
)

DIM_LOCATION_NUMBERED = f"""
    SELECT CAST(dense_rank() OVER (ORDER BY state, city) AS INT) AS location_key, city, state
    FROM ({SILVER_KEYED}) WHERE city || state IS NOT NULL GROUP BY city, state"""

DIM_CATEGORY_HISTORY = f"""
    SELECT product_category, min(order_date) AS start_at, CAST(NULL AS DATE) AS end_at
    FROM ({SILVER_STANDARD}) WHERE product_category IS NOT NULL GROUP BY product_category"""

DIM_STATUS_HISTORY = lineage_history("order_status")

DIM_CALENDAR = calendar(SILVER_LENIENT)
