"""The results of :mod:`tillhouse.queries.aggregates`, in DuckDB's SQL."""

from tillhouse.queries.cleaning_sql import (
    SILVER_FLAG,
    SILVER_KEYED,
    SILVER_LENIENT,
    SILVER_NULLIFY,
    SILVER_STANDARD,
    SILVER_STRICT,
)
from tillhouse.queries.facts_sql import FACT_LATEST
from tillhouse.queries.sql_parts import (
    latest,
    mean,
    month_start,
    rounded_quotient,
    total,
)

_UNITS = "CAST(sum(quantity) AS BIGINT)"


def _orders(status: str) -> str:
    return f"count(*) FILTER (order_status = '{status}')"


def _outcome_counts(*statuses: str) -> str:
    return ", ".join(
        f"{_orders(status)} AS {status.lower()}_orders" for status in statuses
    )


def _with_latest_attributes(
    facts: str, silver: str, key: str, order_by: str, attributes: str
) -> str:
    """Build SQL that replaces the facts' ``attributes`` with values from the latest silver record per join key."""
    return f"""
        SELECT * FROM (SELECT * EXCLUDE ({attributes}) FROM ({facts}))
        JOIN (SELECT {key}, {attributes} FROM ({latest(silver, key, order_by)})) USING ({key})"""


NULLIFY_FACTS = latest(SILVER_NULLIFY, "transaction_id", "order_date, row_hash")
STRICT_FACTS = latest(SILVER_STRICT, "transaction_id", "sequence_at, row_hash")
FLAG_FACTS = latest(
    f"FROM ({SILVER_FLAG}) WHERE transaction_id IS NOT NULL",
    "transaction_id",
    "ingested_at, row_hash",
)
KEYED_FACTS = f"FROM ({SILVER_KEYED}) WHERE city IS NOT NULL AND state IS NOT NULL"

SALES_BY_CATEGORY_MONTH = f"""
    SELECT product_category, order_year, order_month, count(*) AS order_count, {_UNITS} AS total_units,
           {total("gross_amount", 2)} AS total_gross, {total("net_amount", 2)} AS total_net,
           {mean("discount_pct_clean", 9, 2)} AS avg_discount_pct, {mean("net_amount", 18, 2)} AS avg_order_value,
           count(DISTINCT customer_id) AS distinct_customers
    FROM ({SILVER_STANDARD}) GROUP BY ALL"""

SALES_BY_STATE_STATUS = f"""
    SELECT state, order_status, count(*) AS order_count, {_UNITS} AS total_units,
           {total("net_amount", 2)} AS total_net, {mean("net_amount", 18, 2)} AS avg_order_value,
           count(DISTINCT customer_id) AS distinct_customers
    FROM ({SILVER_STANDARD}) WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL"""

MONTHLY_SALES_OUTCOMES = f"""
    SELECT order_year, order_month, product_category, state, count(*) AS total_orders, {_UNITS} AS total_quantity,
           {total("gross_amount", 2)} AS gross_revenue, {total("discount_amount", 2)} AS total_discount,
           {total("net_amount", 2)} AS net_revenue, {mean("net_amount", 18, 2)} AS avg_order_value,
           {mean("discount_pct", 9, 2)} AS avg_discount_pct, {_outcome_counts("Delivered", "Cancelled", "Returned")},
           {mean("days_to_ship", 12, 1)} AS avg_days_to_ship
    FROM ({NULLIFY_FACTS}) GROUP BY ALL"""

_WITH_PROFILE = _with_latest_attributes(
    NULLIFY_FACTS,
    SILVER_NULLIFY,
    "customer_id",
    "order_date, transaction_id, row_hash",
    "gender, customer_age",
)

CUSTOMER_DEMOGRAPHICS = f"""
    SELECT state, coalesce(gender, 'Unknown') AS gender,
           CASE WHEN customer_age >= 65 THEN '65+' WHEN customer_age >= 50 THEN '50-64'
                WHEN customer_age >= 35 THEN '35-49' WHEN customer_age >= 25 THEN '25-34'
                WHEN customer_age >= 18 THEN '18-24' ELSE 'Unknown' END AS age_band,
           count(DISTINCT customer_id) AS distinct_customers, count(*) AS total_orders,
           {total("net_amount", 2)} AS net_revenue, {mean("net_amount", 18, 2)} AS avg_order_value,
           {rounded_quotient("100 * " + _orders("Returned"), "count(*)", 5, 2)} AS return_rate_pct,
           {rounded_quotient("100 * " + _orders("Cancelled"), "count(*)", 5, 2)} AS cancellation_rate_pct
    FROM ({_WITH_PROFILE}) GROUP BY ALL"""

DAILY_STATE_SALES = f"""
    SELECT order_date, state, count(*) AS total_orders, {_UNITS} AS total_units,
           {total("gross_amount", 2)} AS gross_revenue, {total("discount_amount", 2)} AS total_discount,
           {total("net_amount", 2)} AS net_revenue, {mean("net_amount", 38, 2)} AS avg_order_value,
           {mean("ship_lag_days", 12, 2)} AS avg_ship_lag_days
    FROM ({FACT_LATEST}) GROUP BY ALL"""

CATEGORY_PAYMENT_PRICES = f"""
    SELECT state, product_category, payment_type, order_status, count(*) AS txn_count, {_UNITS} AS units_sold,
           {total("net_amount", 2)} AS net_revenue, {mean("discount_pct", 9, 2)} AS avg_discount_pct,
           {mean("unit_price", 18, 2)} AS avg_unit_price
    FROM ({FACT_LATEST}) GROUP BY ALL"""

DAILY_STATE_CATEGORY_SALES = f"""
    SELECT order_date, state, product_category, count(*) AS transaction_count,
           count(DISTINCT customer_id) AS distinct_customer_count, {_UNITS} AS units_sold,
           {total("gross_sales_amount", 4)} AS gross_sales_amount, {total("discount_amount", 4)} AS discount_amount,
           {total("net_sales_amount", 4)} AS net_sales_amount,
           {_orders("CANCELLED")} AS cancelled_transaction_count, {_orders("RETURNED")} AS returned_transaction_count
    FROM ({SILVER_LENIENT}) GROUP BY ALL"""

MONTHLY_SEGMENT_SALES = f"""
    SELECT {month_start("order_date")} AS order_month, customer_age_band, gender_normalized,
           payment_type AS payment_type_code, count(*) AS transaction_count,
           count(DISTINCT customer_id) AS distinct_customer_count,
           {total("s.net_sales_amount", 4)} AS net_sales_amount,
           {mean("s.net_sales_amount", 18, 4)} AS avg_transaction_value,
           {mean("discount_pct", 9, 2)} AS avg_discount_pct
    FROM ({SILVER_LENIENT}) s GROUP BY ALL"""

MONTHLY_STATE_CATEGORY_SALES = f"""
    SELECT {month_start("order_date")} AS sales_month, state, product_category, count(*) AS transaction_count,
           count(DISTINCT customer_id) AS distinct_customer_count, {_UNITS} AS total_units,
           {total("s.net_sales_amount", 2)} AS net_sales_amount,
           {mean("s.net_sales_amount", 18, 2)} AS avg_transaction_amount
    FROM ({_with_latest_attributes(SILVER_LENIENT, SILVER_LENIENT, "product_id", "ingested_at, row_hash", "product_category")}) s
    GROUP BY ALL"""

_REACH = f"""
    count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT product_id) AS product_count, {_UNITS} AS units_sold,
    {total("gross_amount", 6)} AS gross_sales_amount, {total("discount_amount", 6)} AS discount_amount,
    {total("net_amount", 6)} AS net_sales_amount"""

DAILY_STATUS_SALES = f"""
    SELECT order_date, order_status, {_REACH}, avg(net_amount) AS average_transaction_amount
    FROM ({STRICT_FACTS}) GROUP BY ALL"""

_WITH_CATEGORY = _with_latest_attributes(
    STRICT_FACTS,
    SILVER_STRICT,
    "product_id",
    "sequence_at, row_hash",
    "product_category",
)

CATEGORY_STATE_REACH = f"""
    SELECT product_category, state, payment_type, order_status, {_REACH}
    FROM ({_with_latest_attributes(_WITH_CATEGORY, SILVER_STRICT, "location_key", "sequence_at, row_hash", "state")})
    GROUP BY ALL"""

CATEGORY_MONTHLY_OUTCOMES = f"""
    SELECT {month_start("order_date")} AS order_month, product_category, count(*) AS order_count,
           {_UNITS} AS total_quantity, {total("net_amount", 2)} AS total_revenue,
           {mean("discount_pct", 9, 2)} AS avg_discount_pct, {_outcome_counts("Cancelled", "Returned", "Delivered")}
    FROM ({_with_latest_attributes(FLAG_FACTS, SILVER_FLAG, "product_id", "ingested_at, row_hash", "product_category")})
    GROUP BY ALL"""

_WITH_CUSTOMER = _with_latest_attributes(
    FLAG_FACTS,
    SILVER_FLAG,
    "customer_id",
    "ingested_at, row_hash",
    "customer_age, gender, city, state",
)
_SPEND = f"""
    count(*) AS order_count, count(DISTINCT customer_id) AS distinct_customers,
    {total("net_amount", 2)} AS total_revenue, {mean("net_amount", 24, 2)} AS avg_order_value"""

CUSTOMER_SEGMENT_SALES = f"""
    SELECT gender,
           CASE WHEN customer_age BETWEEN 0 AND 24 THEN 'Under 25' WHEN customer_age BETWEEN 25 AND 39 THEN '25-39'
                WHEN customer_age BETWEEN 40 AND 59 THEN '40-59' WHEN customer_age BETWEEN 60 AND 110 THEN '60+'
                ELSE 'Unknown' END AS age_bracket,
           state, {_SPEND}, {_outcome_counts("Returned")}
    FROM ({_WITH_CUSTOMER}) GROUP BY ALL"""

GEO_SALES = f"""
    SELECT state, city, {_SPEND}, {_outcome_counts("Cancelled", "Returned", "Delivered")}
    FROM ({_WITH_CUSTOMER}) GROUP BY ALL"""

DAILY_CATEGORY_SALES = f"""
    SELECT order_date AS date_value, product_category, count(*) AS transaction_count, {_UNITS} AS total_quantity,
           {total("gross_amount", 2)} AS total_gross_sales, {total("discount_amount", 6)} AS total_discounts,
           {total("net_amount", 6)} AS total_net_sales, avg(net_amount) AS avg_transaction_value
    FROM ({_with_latest_attributes(KEYED_FACTS, SILVER_KEYED, "product_id", "order_date, row_hash", "product_category")})
    GROUP BY ALL"""

_CUSTOMER = "customer_age, gender, city, state"

CUSTOMER_LIFETIME_VALUE = f"""
    SELECT customer_id, {_CUSTOMER}, count(*) AS total_transactions, {_UNITS} AS total_items_purchased,
           {total("net_amount", 6)} AS lifetime_value, avg(net_amount) AS avg_order_value,
           min(order_date) AS first_purchase_date, max(order_date) AS last_purchase_date,
           CAST(max(order_date) - min(order_date) AS INT) AS customer_tenure_days
    FROM ({_with_latest_attributes(KEYED_FACTS, SILVER_KEYED, "customer_id", "order_date, row_hash", _CUSTOMER)})
    GROUP BY ALL"""

GENDER_SUMMARY = f"""
    SELECT gender, count(*) AS row_count, avg(net_amount) AS avg_order_value FROM ({SILVER_KEYED}) GROUP BY ALL"""

TOP_CUSTOMERS = f"""
    SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id) AS INT) AS value_rank,
           customer_id, {_CUSTOMER}, total_transactions, lifetime_value, last_purchase_date
    FROM ({CUSTOMER_LIFETIME_VALUE}) QUALIFY value_rank <= 20"""

LATEST_DAILY_SALES = f"""
    SELECT CAST(row_number() OVER (ORDER BY date_value DESC, total_net_sales DESC NULLS LAST,
                                            product_category NULLS FIRST) AS INT) AS report_position, *
    FROM ({DAILY_CATEGORY_SALES}) QUALIFY report_position <= 20"""

_POSTED_GROSS = "CAST(quantity AS DECIMAL(20, 0)) * unit_price"

SALES_BY_MONTH_NAME = f"""
    SELECT *, CAST(row_number() OVER (ORDER BY order_year DESC, total_sales DESC NULLS LAST, month_name,
                                               product_category NULLS FIRST) AS INT) AS report_position
    FROM (SELECT year(order_date)::INT AS order_year, monthname(order_date) AS month_name, product_category,
                 {total(f"{_POSTED_GROSS} * (100 - discount_pct) * 0.01", 6)} AS total_sales,
                 count(DISTINCT transaction_id) AS transaction_count
          FROM posted_orders JOIN product_versions USING (product_key) WHERE end_at IS NULL GROUP BY ALL)"""


def _valid_version(name: str) -> str:
    return f"""
        SELECT DISTINCT ON (line) line, v.*
        FROM lines JOIN {name}_versions own USING ({name}_key)
        JOIN {name}_versions v ON v.{name}_id = own.{name}_id AND v.start_at <= order_date
                              AND order_date < coalesce(v.end_at, 'infinity')
        ORDER BY v.start_at DESC, v.{name}_key DESC"""


POINT_IN_TIME_SALES = f"""
    WITH lines AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM posted_orders)
    SELECT year(order_date)::INT AS order_year, state, product_category, count(*) AS order_count,
           {total(_POSTED_GROSS, 2)} AS gross_amount,
           count(*) FILTER (c.customer_key <> lines.customer_key OR p.product_key <> lines.product_key)
               AS restated_count
    FROM lines
    LEFT JOIN ({_valid_version("customer")}) c USING (line)
    LEFT JOIN ({_valid_version("product")}) p USING (line)
    GROUP BY ALL"""

CUSTOMER_COHORTS = f"""
    WITH orders AS (
        SELECT *, {month_start("min(order_date) OVER (PARTITION BY customer_id)")} AS cohort_month
        FROM ({SILVER_STANDARD}) WHERE customer_id IS NOT NULL)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, {total("net_amount", 2)} AS net_revenue
    FROM orders
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL) USING (cohort_month)
    GROUP BY ALL"""

EXECUTIVE_KPIS = f"""
    WITH months AS (
        SELECT {month_start("order_date")} AS order_month, count(*) AS order_count,
               {total("net_amount", 2)} AS net_revenue, avg(net_amount) AS avg_order_value,
               (sum(gross_amount) - sum(net_amount)) / nullif(sum(gross_amount), 0) AS discount_share,
               {_orders("Delivered")} / count(*) AS delivered_rate, {_orders("Cancelled")} / count(*) AS cancelled_rate,
               {_orders("Returned")} / count(*) AS returned_rate
        FROM ({SILVER_STANDARD}) GROUP BY ALL)
    SELECT m.*, (m.net_revenue - earlier.net_revenue) / nullif(earlier.net_revenue, 0) AS revenue_growth
    FROM months m LEFT JOIN months earlier ON earlier.order_month + INTERVAL 1 MONTH = m.order_month"""

REVENUE_FORECAST = f"""
    WITH sales AS (
        SELECT product_category, date_diff('month', min(order_date) OVER (), order_date) AS t, net_amount,
               date_diff('month', min(order_date) OVER (), DATE '2026-01-01') AS months
        FROM ({SILVER_STANDARD}) WHERE order_date < DATE '2026-01-01'),
    series AS (
        SELECT product_category, t, months, CAST(sum(net_amount) AS DOUBLE) AS net
        FROM (FROM sales UNION ALL
              SELECT product_category, unnest(range(months)), 0, months
              FROM (SELECT DISTINCT product_category, months FROM sales))
        GROUP BY ALL),
    lines AS (
        SELECT product_category, months, if(months > 1, regr_slope(net, t), 0) AS slope,
               avg(net) - slope * avg(t) AS intercept
        FROM series GROUP BY product_category, months)
    SELECT product_category, make_date(2026, ahead + 1, 1) AS forecast_month, slope, intercept,
           intercept + slope * (months + ahead) AS forecast_net
    FROM (SELECT *, unnest(range(6)) AS ahead FROM lines)"""

HELD_OUT_REVENUE_AND_BASELINE = f"""
    WITH sales AS (SELECT order_date AS d, net_amount FROM ({SILVER_STANDARD})),
    days AS (
        SELECT d, d - DATE '2025-01-01' AS t, {total("net_amount", 2)} AS net, d < DATE '2025-10-01' AS training
        FROM (FROM sales UNION ALL
              SELECT CAST(unnest(generate_series(min(d), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE), 0 FROM sales)
        WHERE d <= DATE '2025-12-31' GROUP BY d)
    SELECT d AS forecast_date, net AS actual_net,
           (SELECT regr_intercept(net, t) FROM days WHERE training)
               + (SELECT regr_slope(net, t) FROM days WHERE training) * t AS baseline_net
    FROM days WHERE NOT training AND (SELECT count(*) FROM days WHERE training) > 1"""
