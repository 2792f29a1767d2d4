"""The results of :mod:`tillhouse.queries.facts`, in DuckDB's SQL. Freely chosen surrogate keys are left out."""

from tillhouse.queries.cleaning_sql import SILVER_CLAMP, SILVER_KEYED, SILVER_STANDARD
from tillhouse.queries.dimensions_sql import (
    CUSTOMER_VERSIONS,
    DIM_LOCATION_NUMBERED,
    PRODUCT_VERSIONS,
)
from tillhouse.queries.sql_parts import date_key, latest

FACT_LINES = f"""
    SELECT transaction_id, order_status, payment_type, customer_id, product_id, product_category,
           md5(coalesce(city || '|' || state, city, state, '')) AS location_id,
           order_date, ship_date, order_year, order_month,
           quantity, unit_price, discount_pct_clean, gross_amount, net_amount, shipping_delay_days
    FROM ({SILVER_STANDARD})"""

FACT_LATEST = f"""
    SELECT * EXCLUDE (quantity_raw, unit_price_raw, discount_pct_raw, row_hash)
    FROM ({latest(SILVER_CLAMP, "transaction_id", "ingested_at, row_hash, source_file")})"""

FACTS_WITH_CURRENT_VERSIONS = f"""
    SELECT transaction_id, customer_id, c.start_at AS customer_start_at, product_id, p.start_at AS product_start_at,
           {date_key("order_date")} AS order_date_key, {date_key("ship_date")} AS ship_date_key, location_key,
           quantity, unit_price, discount_pct, gross_amount, discount_amount, net_amount, days_to_ship,
           payment_type, order_status, order_date, ship_date
    FROM ({SILVER_KEYED})
    JOIN ({DIM_LOCATION_NUMBERED}) USING (city, state)
    JOIN (SELECT customer_id, start_at FROM ({CUSTOMER_VERSIONS}) WHERE end_at IS NULL) c USING (customer_id)
    JOIN (SELECT product_id, start_at FROM ({PRODUCT_VERSIONS}) WHERE end_at IS NULL) p USING (product_id)"""
