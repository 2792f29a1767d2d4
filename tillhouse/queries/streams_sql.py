"""The results of :mod:`tillhouse.queries.streams`, in DuckDB's SQL: the same as one batch over all rows."""

from tillhouse.queries.aggregates_sql import DAILY_STATE_SALES, NULLIFY_FACTS
from tillhouse.queries.cleaning_sql import (
    PARSED_WITH_EXACT_DATES,
    SILVER_FLAG,
    SILVER_KEYED,
    SILVER_STANDARD,
)
from tillhouse.queries.dimensions_sql import CUSTOMER_VERSIONS, history
from tillhouse.queries.sql_parts import date_key, latest, substitute_feed, union

FEED_AND_ARRIVALS = "FROM order_feed UNION ALL FROM order_arrivals"

STREAM_SILVER_APPEND = substitute_feed(FEED_AND_ARRIVALS, SILVER_STANDARD)

STREAM_EXPECTATION_METRICS = f"WITH parsed AS ({PARSED_WITH_EXACT_DATES}) " + union(
    f"""SELECT ingested_at, 'valid_{field}' AS rule_name, count(*) FILTER ({field} {condition}) AS passed_rows,
               count(*) - passed_rows AS failed_rows
        FROM parsed GROUP BY ingested_at"""
    for field, condition in {
        **dict.fromkeys(
            ["transaction_id", "customer_id", "product_id", "order_date", "ship_date"],
            "IS NOT NULL",
        ),
        "quantity": ">= 0",
        "unit_price": "> 0",
        "customer_age": "BETWEEN 0 AND 120",
    }.items()
)

STREAM_FACT_UPSERT = f"""
    SELECT transaction_id, order_date, ship_date, customer_id, product_id, product_category, city, state,
           payment_type, order_status, quantity, unit_price, discount_pct, gross_amount, discount_amount, net_amount,
           days_to_ship, order_year, order_month
    FROM ({NULLIFY_FACTS})"""

CUSTOMER_VERSIONS_AFTER_ARRIVALS = substitute_feed(FEED_AND_ARRIVALS, CUSTOMER_VERSIONS)

CUSTOMER_CHANGES_BY_RUN = f"""
    WITH earlier AS MATERIALIZED ({CUSTOMER_VERSIONS}), later AS MATERIALIZED ({CUSTOMER_VERSIONS_AFTER_ARRIVALS})
    SELECT 1 AS run_no, 'insert' AS change_type, * FROM earlier
    UNION ALL SELECT 2, 'insert', * FROM later ANTI JOIN earlier USING (customer_id, start_at)
    UNION ALL SELECT 2, 'delete', * FROM earlier ANTI JOIN later USING (customer_id, start_at)
    UNION ALL SELECT 2, 'update_preimage', *
              FROM (FROM earlier EXCEPT FROM later) SEMI JOIN later USING (customer_id, start_at)
    UNION ALL SELECT 2, 'update_postimage', *
              FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (customer_id, start_at)"""

STREAM_PRODUCT_HISTORY = substitute_feed(
    FEED_AND_ARRIVALS,
    history(SILVER_FLAG, "product_id", "ingested_at", "product_category"),
)


def _current_keys(entity: str) -> str:
    latest_query = latest(
        f"FROM {entity}_versions WHERE end_at IS NULL",
        f"{entity}_id",
        f"start_at, {entity}_key",
    )
    return f"SELECT {entity}_id, {entity}_key FROM ({latest_query})"


STREAM_ENRICH_FACTS = f"""
    SELECT transaction_id, customer_key, product_key,
           {date_key("order_date")} AS order_date_key, {date_key("ship_date")} AS ship_date_key, location_key,
           quantity, unit_price, discount_pct, gross_amount, discount_amount, net_amount, days_to_ship,
           payment_type, order_status, ingested_at
    FROM ({substitute_feed("FROM order_arrivals", SILVER_KEYED)})
    LEFT JOIN ({_current_keys("customer")}) USING (customer_id)
    LEFT JOIN ({_current_keys("product")}) USING (product_id)
    LEFT JOIN ({latest("FROM ship_locations", "city, state", "location_key")}) USING (city, state)"""

STREAM_GOLD_REFRESH = substitute_feed(FEED_AND_ARRIVALS, DAILY_STATE_SALES)
