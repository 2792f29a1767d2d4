"""The results of :mod:`tillhouse.queries.audits`, in DuckDB's SQL."""

from tillhouse.feed import ID_FIELDS
from tillhouse.queries import cleaning_sql
from tillhouse.queries.aggregates_sql import (
    CUSTOMER_LIFETIME_VALUE,
    DAILY_CATEGORY_SALES,
)
from tillhouse.queries.cleaning_sql import SILVER_KEYED, TYPED_FEED
from tillhouse.queries.facts_sql import FACTS_WITH_CURRENT_VERSIONS
from tillhouse.queries.sql_parts import rounded_quotient, total, trimmed, union

POLICY_PASS_RATES = union(
    f"""SELECT '{policy}' AS policy, bronze_count, silver_count,
               {rounded_quotient("100 * silver_count", "bronze_count", 5, 2)} AS pass_rate_pct, net_total
        FROM (SELECT (SELECT count(*) FROM order_feed) AS bronze_count, count(*) AS silver_count,
                     {total(net_col, 6)} AS net_total
              FROM ({silver_query}))"""
    for policy, silver_query, net_col in [
        ("standard", cleaning_sql.SILVER_STANDARD, "net_amount"),
        ("nullify", cleaning_sql.SILVER_NULLIFY, "net_amount"),
        ("clamp", cleaning_sql.SILVER_CLAMP, "net_amount"),
        ("lenient", cleaning_sql.SILVER_LENIENT, "net_sales_amount"),
        ("strict", cleaning_sql.STRICT_BEFORE_SEQUENCING, "net_amount"),
        ("flag", cleaning_sql.SILVER_FLAG, "net_amount"),
        ("keyed", SILVER_KEYED, "net_amount"),
    ]
)

KEY_UNIQUENESS = union(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(k) AS null_key_rows,
               count(DISTINCT k) AS distinct_keys, count(DISTINCT k) FILTER (copies > 1) AS repeated_keys,
               row_count = distinct_keys AS is_unique
        FROM (SELECT {key} AS k, count(*) OVER (PARTITION BY {key}) AS copies FROM {table} WHERE {predicate})"""
    for table, key, predicate in [
        ("order_feed", "transaction_id", "true"),
        ("posted_orders", "transaction_id", "true"),
        ("customer_versions", "customer_id", "end_at IS NULL"),
        ("product_versions", "product_id", "end_at IS NULL"),
    ]
)

NULL_AUDIT = f"WITH bronze AS (FROM order_feed), silver AS ({SILVER_KEYED}) " + union(
    f"""SELECT '{layer}' AS layer, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, 100 * null_count / nullif(row_count, 0) AS null_pct
        FROM {layer}""" for layer in ("bronze", "silver") for name in ID_FIELDS
)

ORPHAN_AUDIT = union(
    f"""SELECT '{name}' AS dimension, count(*) AS total_facts, count(*) - count(f.{name}_key) AS missing_key,
               count(f.{name}_key) - count(d.{name}_key) AS unmatched_key, count({end_expr}) AS closed_version,
               count(d.{name}_key) - count({end_expr}) AS resolved
        FROM posted_orders f LEFT JOIN {table} d ON f.{name}_key = d.{name}_key"""
    for name, table, end_expr in [
        ("customer", "customer_versions", "end_at"),
        ("product", "product_versions", "end_at"),
        ("location", "ship_locations", "NULL"),
    ]
)

VERSION_COUNTS = union(
    f"""SELECT '{name}' AS dimension, {name}_id AS business_id, count(*) AS version_count,
               CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INT) AS count_rank
        FROM {name}_versions GROUP BY {name}_id HAVING count(*) > 1"""
    for name in ("customer", "product")
)

SCD_INTEGRITY = union(
    f"""SELECT '{name}' AS dimension, count(*) AS version_count, count(DISTINCT id) AS id_count,
               count(*) - count(end_at) AS current_count, count(end_at) AS historical_count,
               count(DISTINCT id) FILTER (open = 0) AS ids_without_open,
               count(DISTINCT id) FILTER (open > 1) AS ids_with_many_open,
               count(*) FILTER (gap) AS gap_count, count(*) FILTER (overlap) AS overlap_count,
               count(*) FILTER (empty) AS empty_count,
               id_count - count(DISTINCT id) FILTER (open <> 1 OR gap OR overlap OR empty) AS sound_ids
        FROM (SELECT {name}_id AS id, end_at, count(*) FILTER (end_at IS NULL) OVER (PARTITION BY id) AS open,
                     lead(start_at) OVER (PARTITION BY id ORDER BY start_at, {name}_key) AS next_start,
                     end_at < next_start AS gap, coalesce(end_at, 'infinity') > next_start AS overlap,
                     end_at <= start_at AS empty
              FROM {name}_versions)"""
    for name in ("customer", "product")
)

_TOTALS = union(
    f"""SELECT '{name}' AS table_name, CAST(coalesce(sum({order_count_expr}), 0) AS BIGINT) AS order_count,
               coalesce({total(net_col, 6)}, 0) AS net_total FROM ({query})"""
    for name, query, order_count_expr, net_col in [
        ("silver_keyed", SILVER_KEYED, "1", "net_amount"),
        ("fact_keyed", FACTS_WITH_CURRENT_VERSIONS, "1", "net_amount"),
        (
            "daily_category_sales",
            DAILY_CATEGORY_SALES,
            "transaction_count",
            "total_net_sales",
        ),
        (
            "customer_lifetime_value",
            CUSTOMER_LIFETIME_VALUE,
            "total_transactions",
            "lifetime_value",
        ),
    ]
)

RECONCILE_TOTALS = f"""
    WITH totals AS ({_TOTALS}), silver AS (FROM totals WHERE table_name = 'silver_keyed')
    SELECT *, net_total - (SELECT net_total FROM silver) AS net_difference,
           (order_count, net_total) IN (SELECT (order_count, net_total) FROM silver) AS matches_silver
    FROM totals"""

_ORPHAN_COUNT = """
    SELECT count(*) FROM posted_orders
    WHERE (customer_key IN (SELECT customer_key FROM customer_versions)
           AND product_key IN (SELECT product_key FROM product_versions)
           AND location_key IN (SELECT location_key FROM ship_locations)) IS NOT TRUE"""
_INVALID_PCT = f"SELECT 100 * (count(*) - (SELECT count(*) FROM ({SILVER_KEYED}))) / nullif(count(*), 0) FROM order_feed"
_NULL_ID_PCT = f"SELECT avg(if(transaction_id || customer_id || product_id IS NULL, 100, 0)) FROM ({SILVER_KEYED})"
_SCD_INTEGRITY_PCT = (
    f"SELECT 100 * sum(sound_ids) / nullif(sum(id_count), 0) FROM ({SCD_INTEGRITY})"
)

QUALITY_GATES = union(
    f"""SELECT *, coalesce(observed {comparison} threshold, false) AS passed
        FROM (SELECT '{gate}' AS gate, CAST(({metric_query}) AS DOUBLE) AS observed, {threshold}::DOUBLE AS threshold)"""
    for gate, metric_query, comparison, threshold in [
        ("record_count", "SELECT count(*) FROM order_feed", ">", 0),
        ("invalid_pct", _INVALID_PCT, "<", 10),
        ("critical_null_pct", _NULL_ID_PCT, "<", 1),
        ("orphan_facts", _ORPHAN_COUNT, "=", 0),
        ("scd_intact_pct", _SCD_INTEGRITY_PCT, "=", 100),
    ]
)

DEFECT_COUNTS = f"WITH typed AS ({TYPED_FEED}) " + union(
    f"SELECT '{defect}' AS defect, {count_expr} AS row_count, row_count / nullif(count(*), 0) AS row_share FROM typed"
    for defect, count_expr in {
        "duplicate_id": "count(transaction_id) - count(DISTINCT transaction_id)",
        "null_age": "count(*) - count(customer_age)",
        "null_gender": "count(*) - count(gender)",
        "null_price": "count(*) - count(unit_price)",
        "null_discount": "count(*) - count(discount_pct)",
        "null_payment": "count(*) - count(payment_type)",
        "bad_age": "count(*) FILTER (customer_age < 0 OR customer_age > 120)",
        "bad_quantity": "count(*) FILTER (quantity <= 0)",
        "bad_price": "count(*) FILTER (unit_price <= 0)",
        "bad_discount": "count(*) FILTER (discount_pct < 0 OR discount_pct > 100)",
        "short_gender": "count(*) FILTER (gender = 'M' OR gender = 'F')",
        "ship_before_order": "count(*) FILTER (ship_date < order_date)",
        "future_order": "count(*) FILTER (order_date > CAST(timezone('UTC', ingested_at) AS DATE))",
    }.items()
)

DIMENSION_SIZING = union(
    f"""SELECT '{name}' AS dimension, count(*) AS distinct_keys, if(count(*) > 1000, 1, 2) AS scd_type
        FROM (SELECT DISTINCT {", ".join(map(trimmed, keys))} FROM order_feed WHERE {" || ".join(keys)} IS NOT NULL)"""
    for name, keys in {
        "customer": ["customer_id"],
        "product": ["product_id"],
        "location": ["city", "state"],
        "category": ["product_category"],
    }.items()
)
