"""The results of :mod:`tillhouse.queries.warehouses`, and the tables that they count, in DuckDB's SQL."""

from tillhouse.queries import aggregates_sql as aggregates
from tillhouse.queries import dimensions_sql as dimensions
from tillhouse.queries import facts_sql as facts
from tillhouse.queries.cleaning_sql import (
    SILVER_CLAMP,
    SILVER_FLAG,
    SILVER_KEYED,
    SILVER_LENIENT,
    SILVER_NULLIFY,
    SILVER_STANDARD,
    SILVER_STRICT,
)
from tillhouse.queries.ingestion_sql import (
    BRONZE_EVOLVING_INGEST,
    BRONZE_WITH_RESCUE_FLAG,
)
from tillhouse.queries.sql_parts import (
    latest,
    substitute_feed,
    title_case,
    total,
    union,
)
from tillhouse.queries.streams_sql import FEED_AND_ARRIVALS, STREAM_FACT_UPSERT

_LOAD_ORDER = "ingested_at, row_hash"
_NULL_AMOUNT = "CAST(NULL AS DECIMAL)"


def _current(silver_query: str, key: str, order_by: str, attributes: str) -> str:
    return f"SELECT {key}, {attributes} FROM ({latest(silver_query, key, order_by)}) WHERE {key} IS NOT NULL"


def _first_seen_history(query: str, columns: str, sequence_by: str) -> str:
    return f"""
        SELECT *, nullif(start_at, start_at) AS end_at
        FROM (SELECT {columns}, min({sequence_by}) AS start_at FROM ({query}) GROUP BY ALL)"""


def _codes(field: str) -> str:
    return _first_seen_history(
        SILVER_LENIENT,
        f"{field} AS {field}_code, {title_case(field)} AS {field}_name",
        "ingested_at",
    )


def _without_attributes(query: str, extra_exclusions: str) -> str:
    return f"SELECT * EXCLUDE (customer_age, gender, product_category, row_hash, {extra_exclusions}) FROM ({query})"


# Dimension and fact queries over ``order_feed`` for each design. Arbitrarily assigned surrogate keys are omitted.
STAR_TABLES = {
    "standard": {
        "dim_customer": dimensions.DIM_CUSTOMER_CURRENT,
        "dim_product": _current(
            SILVER_STANDARD, "product_id", "order_date, row_hash", "product_category"
        ),
        "dim_category": dimensions.DIM_CATEGORY_HISTORY,
        "dim_location": _first_seen_history(
            f"FROM ({SILVER_STANDARD}) WHERE city || state IS NOT NULL",
            "md5(city || '|' || state) AS location_id, city, state",
            "order_date",
        ),
        "fact_sales": facts.FACT_LINES,
    },
    "nullify": {
        "dim_customer": _current(
            SILVER_NULLIFY,
            "customer_id",
            "order_date, transaction_id, row_hash",
            "customer_age, gender, city, state, order_date AS last_order_date",
        ),
        "dim_product": dimensions.DIM_PRODUCT_CURRENT,
        "dim_location": dimensions.DIM_LOCATION_HISTORY,
        "dim_payment_type": dimensions.DIM_PAYMENT_HISTORY,
        "fact_sales": STREAM_FACT_UPSERT,
    },
    "clamp": {
        "dim_customer": dimensions.DIM_CUSTOMER_CHANGE_LOG,
        "dim_product": dimensions.DIM_PRODUCT_PRICE_LOG,
        "fact_sales": facts.FACT_LATEST,
    },
    "lenient": {
        "dim_customer": _current(
            SILVER_LENIENT,
            "customer_id",
            _LOAD_ORDER,
            "customer_age, customer_age_band, gender_normalized, city, state, location_key",
        ),
        "dim_product": _current(
            SILVER_LENIENT,
            "product_id",
            _LOAD_ORDER,
            "product_category, unit_price AS last_known_unit_price, discount_pct AS last_known_discount_pct",
        ),
        "dim_location": dimensions.history(
            SILVER_LENIENT, "location_key", "ingested_at", "city, state"
        ),
        "dim_payment_type": _codes("payment_type"),
        "dim_order_status": _codes("order_status"),
        "dim_calendar": dimensions.DIM_CALENDAR,
        "fact_sales": f"""
            SELECT * EXCLUDE (customer_age, row_hash)
                     RENAME (payment_type AS payment_type_code, order_status AS order_status_code)
            FROM ({SILVER_LENIENT})""",
    },
    "strict": {
        "dim_customer": dimensions.lineage_history(
            "customer_id", "customer_age", "gender"
        ),
        "dim_product": dimensions.lineage_history("product_id", "product_category"),
        "dim_location": dimensions.lineage_history("location_key", "city", "state"),
        "dim_payment_type": dimensions.lineage_history("payment_type"),
        "dim_order_status": dimensions.DIM_STATUS_HISTORY,
        "fact_sales": _without_attributes(
            latest(
                SILVER_STRICT,
                "transaction_id",
                "sequence_at, row_hash, ingested_at, source_file",
            ),
            "city, state",
        ),
    },
    "flag": {
        "dim_product": dimensions.history(
            SILVER_FLAG, "product_id", "ingested_at", "product_category"
        ),
        "dim_customer": _current(
            SILVER_FLAG,
            "customer_id",
            _LOAD_ORDER,
            "if(is_valid_age, customer_age, NULL) AS customer_age, gender, city, state",
        ),
        "fact_sales": _without_attributes(
            aggregates.FLAG_FACTS, "ingested_at, source_file"
        ),
    },
    "keyed": {
        "dim_customer": dimensions.CUSTOMER_VERSIONS,
        "dim_product": dimensions.PRODUCT_VERSIONS,
        "dim_location": dimensions.DIM_LOCATION_NUMBERED,
        "dim_date": dimensions.calendar(SILVER_KEYED),
        "fact_sales": facts.FACTS_WITH_CURRENT_VERSIONS,
    },
}


def _totals(
    table_name: str, query: str, net: str = _NULL_AMOUNT, current: str = "true"
) -> str:
    layer = table_name if table_name in ("bronze", "silver") else "gold"
    return f"""
        SELECT '{layer}' AS layer, '{table_name}' AS table_name, count(*) AS row_count,
               count(*) FILTER ({current}) AS current_count, {total(net, 6)} AS net_total
        FROM ({query})"""


def _is_current(dim_query: str) -> str:
    return (
        "is_current"
        if "is_current" in dim_query
        else "end_at IS NULL" if "end_at" in dim_query else "true"
    )


def _silver_and_gold_totals(
    design: str, silver_query: str, net: str = "net_amount", **revenue_columns: str
) -> str:
    """Build a query for the row counts and revenue totals of a design's silver and gold tables."""
    star_totals = [
        (
            _totals(name, query, net)
            if name == "fact_sales"
            else _totals(name, query, current=_is_current(query))
        )
        for name, query in STAR_TABLES[design].items()
    ]
    agg_totals = [
        _totals(name, getattr(aggregates, name.upper()), column)
        for name, column in revenue_columns.items()
    ]
    return union([_totals("silver", silver_query, net), *star_totals, *agg_totals])


def _totals_from_files(
    totals_query: str, accepted: str = BRONZE_EVOLVING_INGEST
) -> str:
    return union(
        [
            _totals("bronze", BRONZE_EVOLVING_INGEST),
            substitute_feed(accepted, totals_query),
        ]
    )


def _report_per_run(*sources: str) -> str:
    totals_query = union([_totals("bronze", "FROM order_feed"), _STANDARD])
    return union(
        f"""SELECT {run_no} AS run_no, table_name, row_count, CAST(net_total AS DECIMAL(38, 2)) AS net_total
            FROM ({substitute_feed(source, totals_query)})"""
        for run_no, source in enumerate(sources, start=1)
    )


_STANDARD = _silver_and_gold_totals(
    "standard",
    SILVER_STANDARD,
    sales_by_category_month="total_net",
    sales_by_state_status="total_net",
)

MEDALLION_STANDARD = _totals_from_files(_STANDARD)

MEDALLION_NULLIFY = _totals_from_files(
    _silver_and_gold_totals(
        "nullify",
        SILVER_NULLIFY,
        monthly_sales_outcomes="net_revenue",
        customer_demographics="net_revenue",
    )
)

MEDALLION_CLAMP = _totals_from_files(
    _silver_and_gold_totals(
        "clamp",
        SILVER_CLAMP,
        daily_state_sales="net_revenue",
        category_payment_prices="net_revenue",
    )
)

MEDALLION_LENIENT = _totals_from_files(
    _silver_and_gold_totals(
        "lenient",
        SILVER_LENIENT,
        net="net_sales_amount",
        daily_state_category_sales="net_sales_amount",
        monthly_segment_sales="net_sales_amount",
        monthly_state_category_sales="net_sales_amount",
    ),
    accepted=f"FROM ({BRONZE_WITH_RESCUE_FLAG}) WHERE NOT is_rescued",
)

MEDALLION_STRICT = _totals_from_files(
    _silver_and_gold_totals(
        "strict",
        SILVER_STRICT,
        daily_status_sales="net_sales_amount",
        category_state_reach="net_sales_amount",
    )
)

MEDALLION_FLAG = _totals_from_files(
    _silver_and_gold_totals(
        "flag",
        SILVER_FLAG,
        category_monthly_outcomes="total_revenue",
        customer_segment_sales="total_revenue",
    )
)

MEDALLION_KEYED = _totals_from_files(
    _silver_and_gold_totals(
        "keyed",
        SILVER_KEYED,
        daily_category_sales="total_net_sales",
        customer_lifetime_value="lifetime_value",
    )
)

MEDALLION_INCREMENTAL_UPDATE = _report_per_run(
    "FROM order_feed", FEED_AND_ARRIVALS, FEED_AND_ARRIVALS
)

MEDALLION_FULL_REFRESH = _report_per_run("FROM order_arrivals", "FROM order_feed")

# Use the run number in place of the ingestion timestamp.
_LOADED_LATE = f"""
    SELECT * REPLACE (if(source_file_modified_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', 2, 1) AS ingested_at)
    FROM ({BRONZE_EVOLVING_INGEST})"""

MEDALLION_LATE_FILES = substitute_feed(
    _LOADED_LATE,
    f"""SELECT transaction_id, customer_id, product_id, order_date, ship_date, quantity, unit_price, discount_pct,
               net_amount, payment_type, order_status, f.city, f.state, is_valid_amount, is_valid_age,
               c.state AS customer_state, product_category AS current_category, start_at AS category_run_no
        FROM ({STAR_TABLES["flag"]["fact_sales"]}) AS f
        LEFT JOIN ({STAR_TABLES["flag"]["dim_customer"]}) AS c USING (customer_id)
        LEFT JOIN (FROM ({STAR_TABLES["flag"]["dim_product"]}) WHERE end_at IS NULL) USING (product_id)""",
)


def _describe_columns(table_name: str, query: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, column_name,
               replace(replace(lower(figures.kind), 'integer', 'int'), 'varchar', 'string') AS data_type,
               figures.n AS row_count, figures.n - figures.filled AS null_count
        FROM (UNPIVOT (SELECT {{'kind': typeof(first(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*))}}
                       AS '\\0' FROM ({query}))
              ON COLUMNS(*) INTO NAME column_name VALUE figures)"""


_NULLIFY_GOLD = {
    **STAR_TABLES["nullify"],
    "monthly_sales_outcomes": aggregates.MONTHLY_SALES_OUTCOMES,
    "customer_demographics": aggregates.CUSTOMER_DEMOGRAPHICS,
}

_NULLIFY_COLUMNS = union(
    _describe_columns(name, query) for name, query in _NULLIFY_GOLD.items()
)

GOLD_DATA_DICTIONARY = union(
    f"SELECT {run_no} AS run_no, * FROM ({substitute_feed(source, _NULLIFY_COLUMNS)})"
    for run_no, source in enumerate(("FROM order_feed", FEED_AND_ARRIVALS), start=1)
)
