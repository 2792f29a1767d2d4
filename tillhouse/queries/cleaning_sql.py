"""The results of :mod:`tillhouse.queries.cleaning`, in DuckDB's SQL.

DuckDB has no XXH64. Statements that involve the content sequence call ``xxh64(text)``, which must be registered.
"""

from tillhouse.feed import DATE_FIELDS, NUMERIC_FIELDS, RAW_FIELDS, TEXT_FIELDS
from tillhouse.queries.sql_parts import (
    FIELDS,
    date,
    decimal,
    exact_date,
    try_cast_decimal,
    integer,
    title_case,
    trimmed,
    union,
)

_ROW_HASH = (
    "md5(concat_ws('|', "
    + ", ".join(f"coalesce(raw.{name}, '~')" for name in RAW_FIELDS)
    + "))"
)
_CONTENT_HASH = (
    "xxh64(concat_ws('|', "
    + ", ".join(trimmed(f"raw.{name}") for name in RAW_FIELDS)
    + "))"
)
_SEQUENCE = (
    f"timezone('UTC', CAST(order_date AS TIMESTAMP)"
    f" + to_microseconds(({_CONTENT_HASH} % 86400000000 + 86400000000) % 86400000000))"
)
_GROSS = "CAST(quantity AS DECIMAL(20, 0)) * unit_price"
_PROVENANCE = "ingested_at, source_file, row_hash"


def _parsed(
    price_type: tuple[int, int],
    discount_type: tuple[int, int],
    trim: bool = False,
    exact_dates: bool = False,
) -> str:
    date_columns = ", ".join(
        f"{(exact_date if exact_dates else date)(f'raw.{name}')} AS {name}"
        for name in DATE_FIELDS
    )
    text_columns = ", ".join(
        f"{trimmed(f'raw.{name}') if trim else f'raw.{name}'} AS {name}"
        for name in TEXT_FIELDS
    )
    return f"""
        SELECT raw, {integer("raw.transaction_id", "BIGINT")} AS transaction_id, {date_columns}, {text_columns},
               {integer("raw.customer_age")} AS customer_age, {integer("raw.quantity")} AS quantity,
               {decimal("raw.unit_price", *price_type)} AS unit_price,
               {decimal("raw.discount_pct", *discount_type)} AS discount_pct,
               raw.ingested_at, raw.source_file, {_ROW_HASH} AS row_hash
        FROM order_feed AS raw"""


def _gender(male: str, female: str, other: str) -> str:
    return f"""CASE WHEN lower({trimmed("gender")}) IN ('m', 'male') THEN {male}
                    WHEN lower({trimmed("gender")}) IN ('f', 'female') THEN {female} ELSE {other} END"""


_CAST_FAILURE_COUNT = " + ".join(
    f"CAST(raw.{name} IS NOT NULL AND {name} IS NULL AS INT)"
    for name in ("transaction_id", *NUMERIC_FIELDS, *DATE_FIELDS)
)

TYPED_FEED = f"SELECT {FIELDS}, {_CAST_FAILURE_COUNT} AS failed_fields, {_PROVENANCE} FROM ({_parsed((18, 4), (9, 4))})"

CONTENT_SEQUENCE = f"""
    SELECT transaction_id, order_date, row_hash, {_SEQUENCE} AS sequence_at FROM ({_parsed((18, 4), (9, 4))})"""

SILVER_STANDARD = f"""
    SELECT transaction_id, order_date, ship_date, customer_id, product_id, product_category, quantity, unit_price,
           city, state, payment_type, order_status, ingestion_date,
           coalesce(MAP {{'M': 'Male', 'Male': 'Male', 'F': 'Female', 'Female': 'Female'}}[gender], 'Unknown')
               AS gender_clean,
           if(customer_age BETWEEN 0 AND 120, customer_age, NULL) AS customer_age_clean,
           CASE WHEN customer_age_clean >= 60 THEN '60+' WHEN customer_age_clean >= 45 THEN '45-59'
                WHEN customer_age_clean >= 30 THEN '30-44' WHEN customer_age_clean >= 18 THEN '18-29'
                WHEN customer_age_clean >= 0 THEN '<18' ELSE 'Unknown' END AS age_band,
           {try_cast_decimal("if(discount_pct BETWEEN 0 AND 100, discount_pct, 0)", 6, 2)} AS discount_pct_clean,
           {try_cast_decimal(_GROSS, 14, 2)} AS gross_amount,
           {try_cast_decimal(f"{_GROSS} * (100 - discount_pct_clean) * 0.01", 14, 2)} AS net_amount,
           CAST(ship_date - order_date AS INT) AS shipping_delay_days,
           CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month, {_PROVENANCE}
    FROM ({_parsed((12, 2), (6, 2), trim=True)})
    WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0"""

_NULLIFIED = f"""
    SELECT * REPLACE (
               if(ship_date >= order_date, ship_date, NULL) AS ship_date,
               if(customer_age BETWEEN 18 AND 95, customer_age, NULL) AS customer_age,
               {_gender("'M'", "'F'", "NULL")} AS gender,
               {try_cast_decimal("if(discount_pct NOT BETWEEN 0 AND 100, NULL, coalesce(discount_pct, 0))", 5, 2)}
                   AS discount_pct,
               coalesce(payment_type, 'Unknown') AS payment_type)
    FROM ({_parsed((12, 2), (5, 2), trim=True)})"""

SILVER_NULLIFY = f"""
    SELECT {FIELDS}, {try_cast_decimal(_GROSS, 14, 2)} AS gross_amount,
           {try_cast_decimal(f"{_GROSS} * coalesce(discount_pct, 0.00) * 0.01", 14, 2)} AS discount_amount,
           {try_cast_decimal(f"{_GROSS} * (100 - coalesce(discount_pct, 0.00)) * 0.01", 14, 2)} AS net_amount,
           CAST(ship_date - order_date AS INT) AS days_to_ship,
           CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month, {_PROVENANCE}
    FROM ({_NULLIFIED})
    WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND customer_id <> '' AND product_id <> ''
      AND quantity > 0 AND unit_price > 0"""

SILVER_CLAMP = f"""
    SELECT transaction_id, order_date, ship_date, customer_id,
           if(customer_age BETWEEN 0 AND 120, customer_age, NULL) AS customer_age,
           {_gender("'Male'", "'Female'", "'Unknown'")} AS gender,
           product_id, {title_case("product_category")} AS product_category,
           quantity_raw, greatest(coalesce(quantity_raw, 0), 0) AS quantity,
           unit_price_raw, if(unit_price_raw < 0, NULL, unit_price_raw) AS unit_price,
           discount_pct_raw,
           {try_cast_decimal("if(discount_pct_raw BETWEEN 0 AND 100, discount_pct_raw, 0)", 9, 4)} AS discount_pct,
           city, state, coalesce(payment_type, 'Unknown') AS payment_type, order_status, ingestion_date,
           {try_cast_decimal(f"coalesce({_GROSS}, 0)", 38, 6)} AS gross_amount,
           {try_cast_decimal("gross_amount * discount_pct * 0.01", 38, 6)} AS discount_amount,
           gross_amount - discount_amount AS net_amount,
           CAST(ship_date - order_date AS INT) AS ship_lag_days,
           CAST(date_trunc('month', order_date) AS DATE) AS order_month, {_PROVENANCE}
    FROM (SELECT * RENAME (quantity AS quantity_raw, unit_price AS unit_price_raw, discount_pct AS discount_pct_raw)
          FROM ({_parsed((18, 4), (9, 4))}))
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND ingestion_date IS NOT NULL"""

_FILLED = ", ".join(
    [
        *(
            f"coalesce(nullif({name}, ''), 'UNKNOWN') AS {name}"
            for name in ("product_category", "city", "state")
        ),
        *(
            f"upper(coalesce(nullif({name}, ''), 'UNKNOWN')) AS {name}"
            for name in ("payment_type", "order_status")
        ),
    ]
)

SILVER_LENIENT = f"""
    SELECT transaction_id, order_date, ship_date, customer_id, if(age BETWEEN 0 AND 120, age, NULL) AS customer_age,
           CASE WHEN age >= 65 THEN '65_PLUS' WHEN age >= 55 THEN '55_64' WHEN age >= 45 THEN '45_54'
                WHEN age >= 35 THEN '35_44' WHEN age >= 25 THEN '25_34' WHEN age >= 18 THEN '18_24'
                WHEN age >= 0 THEN 'UNDER_18' ELSE 'UNKNOWN' END AS customer_age_band,
           {_gender("'MALE'", "'FEMALE'", "'UNKNOWN'")} AS gender_normalized,
           product_id, product_category, quantity, unit_price,
           {try_cast_decimal("coalesce(discount_pct, 0)", 9, 2)} AS discount_pct,
           city, state, city || '|' || state AS location_key, payment_type, order_status, ingestion_date,
           {try_cast_decimal(_GROSS, 18, 4)} AS gross_sales_amount,
           {try_cast_decimal(f"{_GROSS} * percent_off * 0.01", 18, 4)} AS discount_amount,
           {try_cast_decimal(f"{_GROSS} * (100 - percent_off) * 0.01", 18, 4)} AS net_sales_amount,
           CAST(ship_date - order_date AS INT) AS shipping_lead_days,
           order_status = 'CANCELLED' AS is_cancelled, order_status = 'RETURNED' AS is_returned, {_PROVENANCE}
    FROM (SELECT * REPLACE ({_FILLED}), customer_age AS age,
                 coalesce({decimal("raw.discount_pct", 9, 4)}, 0.0) AS percent_off
          FROM ({_parsed((18, 4), (9, 2), trim=True)}))
    WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL
      AND customer_id <> '' AND product_id <> '' AND quantity >= 0 AND unit_price >= 0
      AND (raw.discount_pct IS NULL OR discount_pct BETWEEN 0 AND 100)"""

_TITLE_CASE_FIELDS = ", ".join(
    f"{title_case(name)} AS {name}"
    for name in ("gender", "product_category", "city", "payment_type", "order_status")
)

STRICT_BEFORE_SEQUENCING = f"""
    SELECT transaction_id, order_date, ship_date, customer_id, customer_age,
           CASE coalesce(gender, '') WHEN '' THEN 'Unknown' WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE gender END
               AS gender,
           product_id, coalesce(nullif(product_category, ''), 'Unknown') AS product_category,
           quantity, unit_price, discount_pct,
           coalesce(nullif(t.city, ''), 'Unknown') AS city, coalesce(nullif(t.state, ''), 'Unknown') AS state,
           coalesce(nullif(payment_type, ''), 'Unknown') AS payment_type,
           coalesce(nullif(order_status, ''), 'Unknown') AS order_status, ingestion_date,
           {try_cast_decimal(_GROSS, 38, 6)} AS gross_amount,
           {try_cast_decimal(f"{_GROSS} * discount_pct * 0.01", 38, 6)} AS discount_amount,
           {try_cast_decimal(f"{_GROSS} * (100 - discount_pct) * 0.01", 38, 6)} AS net_amount,
           sha256(coalesce(t.city, 'Unknown') || '|' || coalesce(t.state, 'Unknown')) AS location_key,
           raw, {_PROVENANCE}
    FROM (SELECT * REPLACE ({_TITLE_CASE_FIELDS}, upper(state) AS state,
                            {try_cast_decimal("coalesce(discount_pct, 0)", 9, 4)} AS discount_pct)
          FROM ({_parsed((18, 4), (9, 4), trim=True)})) AS t
    WHERE transaction_id IS NOT NULL AND order_date IS NOT NULL AND customer_id <> '' AND product_id <> ''
      AND quantity > 0 AND unit_price >= 0 AND discount_pct BETWEEN 0 AND 100
      AND (raw.customer_age IS NULL OR {trimmed("raw.customer_age")} = '' OR customer_age BETWEEN 0 AND 120)"""

SILVER_STRICT = f"""
    SELECT * EXCLUDE (raw, {_PROVENANCE}), {_SEQUENCE} AS sequence_at, {_PROVENANCE}
    FROM ({STRICT_BEFORE_SEQUENCING})"""

SILVER_FLAG = f"""
    SELECT {FIELDS}, {try_cast_decimal(f"{_GROSS} * (100 - coalesce(discount_pct, 0.00)) * 0.01", 24, 2)} AS net_amount,
           (unit_price IS NULL OR unit_price < 0 OR quantity <= 0) IS NOT TRUE AS is_valid_amount,
           (customer_age BETWEEN 0 AND 110) IS TRUE AS is_valid_age,
           NOT is_valid_amount OR NOT is_valid_age OR customer_id IS NULL OR product_id IS NULL
               AS has_data_quality_issue,
           {_PROVENANCE}
    FROM (SELECT * REPLACE ({_gender("'M'", "'F'", "'Unknown'")} AS gender,
                            {trimmed("city")} AS city, upper({trimmed("state")}) AS state)
          FROM ({_parsed((10, 2), (5, 2))}))"""

PARSED_WITH_EXACT_DATES = _parsed((10, 2), (5, 2), exact_dates=True)

SILVER_KEYED = f"""
    SELECT transaction_id, order_date, ship_date, customer_id, customer_age,
           {_gender("'Male'", "'Female'", "'Unknown'")} AS gender,
           product_id, product_category, quantity, unit_price, discount_pct,
           {try_cast_decimal(_GROSS, 21, 2)} AS gross_amount,
           {try_cast_decimal("gross_amount * discount_pct * 0.01", 38, 6)} AS discount_amount,
           {try_cast_decimal("gross_amount - discount_amount", 38, 6)} AS net_amount,
           CAST(ship_date - order_date AS INT) AS days_to_ship,
           city, state, coalesce(payment_type, 'Unknown') AS payment_type, order_status, ingestion_date, {_PROVENANCE}
    FROM ({PARSED_WITH_EXACT_DATES})
    WHERE raw.transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND order_date IS NOT NULL AND ship_date IS NOT NULL AND quantity >= 0 AND unit_price > 0
      AND customer_age BETWEEN 0 AND 120"""

EXPECTATION_REPORT = f"WITH cleaned AS ({_NULLIFIED}) " + union(
    f"""SELECT '{name}' AS rule_name, '{action}' AS action, count(*) FILTER ({condition}) AS passed_rows,
               count(*) - passed_rows AS failed_rows FROM cleaned"""
    for name, action, condition in [
        ("valid_transaction_id", "drop", "transaction_id IS NOT NULL"),
        ("valid_order_date", "drop", "order_date IS NOT NULL"),
        ("valid_customer_id", "drop", "length(customer_id) > 0"),
        ("valid_product_id", "drop", "length(product_id) > 0"),
        ("positive_quantity", "drop", "quantity > 0"),
        ("positive_unit_price", "drop", "unit_price > 0"),
        ("plausible_age", "warn", "coalesce(customer_age BETWEEN 18 AND 95, true)"),
        ("known_gender", "warn", "gender IS NOT NULL"),
        (
            "valid_ship_sequence",
            "warn",
            "coalesce(ship_date >= order_date, ship_date IS NULL)",
        ),
    ]
)

QUARANTINE_REJECTS = f"""
    SELECT raw.*,
           concat_ws(',', if(transaction_id IS NULL, 'valid_transaction', NULL),
                          if(order_date IS NULL, 'valid_order_date', NULL),
                          if(quantity > 0, NULL, 'positive_quantity'),
                          if(unit_price > 0, NULL, 'positive_price')) AS broken_rules
    FROM ({_parsed((12, 2), (6, 2))})
    WHERE broken_rules <> ''"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in (*TEXT_FIELDS, "source_file")
    if name != "gender"
)

EXPORT_SILVER_SAMPLE = f"""
    SELECT * REPLACE ({_EMPTY_AS_NULL})
    FROM (FROM ({SILVER_STANDARD}) ORDER BY row_hash, ingested_at, source_file LIMIT 1000)"""

FEED_VALUE_DOMAINS = f"""
    WITH silver AS ({SILVER_STANDARD})
    SELECT 'product' AS domain_name, product_id AS first_value, product_category AS second_value FROM silver
    UNION SELECT 'location', city, state FROM silver
    UNION SELECT 'payment_type', payment_type, NULL FROM silver WHERE payment_type IS NOT NULL
    UNION SELECT 'order_status', order_status, NULL FROM silver WHERE order_status IS NOT NULL
    UNION SELECT 'max_transaction_id', CAST(max(transaction_id) AS VARCHAR), NULL FROM silver HAVING count(*) > 0"""
