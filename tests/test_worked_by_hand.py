"""Tests for every aggregate and audit against hand-computed results for six test orders and a small star schema."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.support import order, collect_row_multiset
from tillhouse.queries import aggregates, audits
from tillhouse.sources.tables import SCHEMAS

JANUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 3, 4))
MAR5, APR2 = date(2024, 3, 5), date(2024, 4, 2)

APRIL_FIELDS = {
    "order_date": "2024-04-02",
    "ship_date": "2024-04-03",
    "ingested_at": datetime(2024, 4, 10, tzinfo=UTC),
}
SECOND_ORDER_FIELDS = {
    "transaction_id": "2",
    "customer_id": "CUST2",
    "customer_age": "70",
    "gender": "M",
}
SECOND_ORDER_FIELDS |= {
    "product_id": "PROD2",
    "product_category": "Fashion",
    "quantity": "1",
    "unit_price": "5.00",
}
THIRD_ORDER_FIELDS = {
    "transaction_id": "3",
    "customer_age": "35",
    "city": "Zurel",
    "state": "TX",
    "product_category": "Grocery",
}

INPUT_TABLES = {
    "order_feed": [
        # Duplicate order. Net amount per row: 2 x 10.00 less 10% = 18.
        *[order(transaction_id="1")] * 2,
        # Arrives with a null discount and city, then is updated to a return.
        order(**SECOND_ORDER_FIELDS, discount_pct=None, city=None),
        order(
            **SECOND_ORDER_FIELDS,
            **APRIL_FIELDS,
            discount_pct="0",
            order_status="Returned",
        ),
        # CUST1 has a new age and location, and PROD1 has a new category. Net amount: 3 x 10.00 less 50% = 15.
        order(
            **THIRD_ORDER_FIELDS,
            **APRIL_FIELDS,
            quantity="3",
            discount_pct="50",
            order_status="Cancelled",
        ),
        order(transaction_id=None, customer_id=None, product_id=None, quantity="0"),
    ],
    "customer_versions": [
        (1, "CUST1", 34, "Female", "Mossvane", "CA", JANUARY, APRIL),
        (2, "CUST1", 35, "Female", "Zurel", "TX", APRIL, None),
        # Two open versions for the same customer.
        (3, "CUST2", 70, "Male", "Mossvane", "CA", JANUARY, None),
        (4, "CUST2", 70, "Male", "Zurel", "TX", APRIL, None),
    ],
    # PROD1 has a validity gap in March, and PROD2 has a zero-length version.
    "product_versions": [
        (1, "PROD1", "Sports", JANUARY, MARCH),
        (2, "PROD1", "Grocery", APRIL, None),
        (3, "PROD2", "Fashion", MARCH, MARCH),
    ],
    "ship_locations": [(1, "Mossvane", "CA")],
    "posted_orders": [
        *[(1, 2, 2, 1, MAR5, MAR5, 2, Decimal(10), Decimal(10), "Card", None)] * 2,
        (2, 1, 1, None, APR2, APR2, 1, Decimal(5), None, "Card", None),
        (None, 9, 2, 1, APR2, APR2, 3, Decimal(10), Decimal(50), "Card", None),
    ],
}

DAILY_CATEGORY_ROWS = [
    (APR2, "Grocery", 1, 3, 30, 15, 15, 15),
    (APR2, "Fashion", 1, 1, 5, 0, 5, 5),
    (MAR5, "Grocery", 2, 4, 40, 4, 36, 18),
]
ID_COLUMNS = ("transaction_id", "customer_id", "product_id")
DEFECT_COUNTS = {
    **dict.fromkeys(
        [
            "null_age",
            "null_gender",
            "null_price",
            "null_payment",
            "bad_age",
            "bad_price",
        ],
        0,
    ),
    **dict.fromkeys(["bad_discount", "ship_before_order", "future_order"], 0),
    **{"duplicate_id": 2, "null_discount": 1, "bad_quantity": 1, "short_gender": 6},
}

EXPECTED = {
    aggregates.sales_by_category_month: [
        ("Sports", 2024, 3, 2, 4, 40, 36, 10, 18, 1),
        ("Fashion", 2024, 3, 1, 1, 5, 5, 0, 5, 1),
        ("Fashion", 2024, 4, 1, 1, 5, 5, 0, 5, 1),
        ("Grocery", 2024, 4, 1, 3, 30, 15, 50, 15, 1),
    ],
    aggregates.sales_by_state_status: [
        ("CA", "Delivered", 2, 4, 36, 18, 1),
        ("CA", "Returned", 1, 1, 5, 5, 1),
        ("TX", "Cancelled", 1, 3, 15, 15, 1),
    ],
    aggregates.monthly_sales_outcomes: [
        (2024, 3, "Sports", "CA", 1, 2, 20, 2, 18, 18, 10, 1, 0, 0, 3),
        (2024, 4, "Fashion", "CA", 1, 1, 5, 0, 5, 5, 0, 0, 0, 1, 1),
        (2024, 4, "Grocery", "TX", 1, 3, 30, 15, 15, 15, 50, 0, 1, 0, 1),
    ],
    aggregates.customer_demographics: [
        ("CA", "F", "35-49", 1, 1, 18, 18, 0, 0),
        ("TX", "F", "35-49", 1, 1, 15, 15, 0, 100),
        ("CA", "M", "65+", 1, 1, 5, 5, 100, 0),
    ],
    aggregates.daily_state_sales: [
        (MAR5, "CA", 1, 2, 20, 2, 18, 18, 3),
        (APR2, "CA", 1, 1, 5, 0, 5, 5, 1),
        (APR2, "TX", 1, 3, 30, 15, 15, 15, 1),
    ],
    aggregates.category_payment_prices: [
        ("CA", "Sports", "Card", "Delivered", 1, 2, 18, 10, 10),
        ("CA", "Fashion", "Card", "Returned", 1, 1, 5, 0, 5),
        ("TX", "Grocery", "Card", "Cancelled", 1, 3, 15, 50, 10),
    ],
    aggregates.daily_state_category_sales: [
        (MAR5, "CA", "Sports", 2, 1, 4, 40, 4, 36, 0, 0),
        (MAR5, "CA", "Fashion", 1, 1, 1, 5, 0, 5, 0, 0),
        (APR2, "CA", "Fashion", 1, 1, 1, 5, 0, 5, 0, 1),
        (APR2, "TX", "Grocery", 1, 1, 3, 30, 15, 15, 1, 0),
    ],
    aggregates.monthly_segment_sales: [
        (MARCH, "25_34", "FEMALE", "CARD", 2, 1, 36, 18, 10),
        (MARCH, "65_PLUS", "MALE", "CARD", 1, 1, 5, 5, 0),
        (APRIL, "65_PLUS", "MALE", "CARD", 1, 1, 5, 5, 0),
        (APRIL, "35_44", "FEMALE", "CARD", 1, 1, 15, 15, 50),
    ],
    aggregates.monthly_state_category_sales: [
        (MARCH, "CA", "Grocery", 2, 1, 4, 36, 18),
        (MARCH, "CA", "Fashion", 1, 1, 1, 5, 5),
        (APRIL, "CA", "Fashion", 1, 1, 1, 5, 5),
        (APRIL, "TX", "Grocery", 1, 1, 3, 15, 15),
    ],
    aggregates.daily_status_sales: [
        (MAR5, "Delivered", 1, 1, 1, 2, 20, 2, 18, 18),
        (APR2, "Returned", 1, 1, 1, 1, 5, 0, 5, 5),
        (APR2, "Cancelled", 1, 1, 1, 3, 30, 15, 15, 15),
    ],
    aggregates.category_state_reach: [
        ("Grocery", "CA", "Card", "Delivered", 1, 1, 1, 2, 20, 2, 18),
        ("Fashion", "CA", "Card", "Returned", 1, 1, 1, 1, 5, 0, 5),
        ("Grocery", "TX", "Card", "Cancelled", 1, 1, 1, 3, 30, 15, 15),
    ],
    aggregates.category_monthly_outcomes: [
        (MARCH, "Grocery", 1, 2, 18, 10, 0, 0, 1),
        (APRIL, "Fashion", 1, 1, 5, 0, 0, 1, 0),
        (APRIL, "Grocery", 1, 3, 15, 50, 1, 0, 0),
    ],
    aggregates.customer_segment_sales: [
        ("F", "25-39", "TX", 2, 1, 33, 16.5, 0),
        ("M", "60+", "CA", 1, 1, 5, 5, 1),
    ],
    aggregates.geo_sales: [
        ("TX", "Zurel", 2, 1, 33, 16.5, 1, 0, 1),
        ("CA", "Mossvane", 1, 1, 5, 5, 0, 1, 0),
    ],
    aggregates.daily_category_sales: DAILY_CATEGORY_ROWS,
    aggregates.latest_daily_sales: [
        (position, *row) for position, row in enumerate(DAILY_CATEGORY_ROWS, 1)
    ],
    aggregates.customer_lifetime_value: [
        ("CUST1", 35, "Female", "Zurel", "TX", 3, 7, 51, 17, MAR5, APR2, 28),
        ("CUST2", 70, "Male", "Mossvane", "CA", 1, 1, 5, 5, APR2, APR2, 0),
    ],
    aggregates.top_customers: [
        (1, "CUST1", 35, "Female", "Zurel", "TX", 3, 51, APR2),
        (2, "CUST2", 70, "Male", "Mossvane", "CA", 1, 5, APR2),
    ],
    aggregates.gender_summary: [("Female", 3, 17), ("Male", 2, 5)],
    aggregates.customer_cohorts: [(MARCH, 0, 2, 2, 41), (MARCH, 1, 2, 2, 20)],
    aggregates.executive_kpis: [
        (MARCH, 3, 41, 41 / 3, 4 / 45, 1, 0, 0, None),
        (APRIL, 2, 20, 10, 15 / 35, 0, 0.5, 0.5, -21 / 41),
    ],
    aggregates.sales_by_month_name: [
        (2024, "March", "Grocery", 36, 1, 1),
        (2024, "April", "Grocery", 15, 0, 2),
    ],
    aggregates.point_in_time_sales: [
        (2024, "CA", None, 2, 40, 2),
        (2024, "TX", "Grocery", 1, 5, 1),
        (2024, None, "Grocery", 1, 30, 0),
    ],
    audits.policy_pass_rates: [
        *(
            (policy, 6, 5, 83.33, 61)
            for policy in ("standard", "nullify", "clamp", "lenient", "strict")
        ),
        ("flag", 6, 6, 100, 61),
        ("keyed", 6, 5, 83.33, 56),
    ],
    audits.key_uniqueness: [
        ("order_feed", 6, 1, 3, 2, False),
        ("posted_orders", 4, 1, 2, 1, False),
        ("customer_versions", 3, 0, 2, 1, False),
        ("product_versions", 1, 0, 1, 0, True),
    ],
    audits.null_audit: [
        *(("bronze", column, 6, 1, 100 / 6) for column in ID_COLUMNS),
        *(("silver", column, 5, 0, 0) for column in ID_COLUMNS),
    ],
    audits.orphan_audit: [
        ("customer", 4, 0, 1, 1, 2),
        ("product", 4, 0, 0, 1, 3),
        ("location", 4, 1, 0, 0, 3),
    ],
    audits.version_counts: [
        ("customer", "CUST1", 2, 1),
        ("customer", "CUST2", 2, 1),
        ("product", "PROD1", 2, 1),
    ],
    audits.scd_integrity: [
        ("customer", 4, 2, 3, 1, 0, 1, 0, 1, 0, 1),
        ("product", 3, 2, 1, 2, 1, 0, 1, 0, 1, 0),
    ],
    audits.reconcile_totals: [
        ("silver_keyed", 5, 56, 0, True),
        *(
            (table, 4, 56, 0, False)
            for table in (
                "fact_keyed",
                "daily_category_sales",
                "customer_lifetime_value",
            )
        ),
    ],
    audits.quality_gates: [
        ("record_count", 6, 0, True),
        ("invalid_pct", 100 / 6, 10, False),
        ("critical_null_pct", 0, 1, True),
        ("orphan_facts", 2, 0, False),
        ("scd_intact_pct", 25, 100, False),
    ],
    audits.defect_census: [
        (defect, row_count, row_count / 6)
        for defect, row_count in DEFECT_COUNTS.items()
    ],
    audits.dimension_sizing: [
        ("customer", 2, 2),
        ("product", 2, 2),
        ("location", 2, 2),
        ("category", 3, 2),
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    for name, rows in INPUT_TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def normalize_rows(rows):
    """Convert numeric values to rounded floats and sort the rows for comparison."""
    normalized = [
        [
            round(float(x), 9) + 0.0 if isinstance(x, int | float | Decimal) else x
            for x in row
        ]
        for row in rows
    ]
    return sorted(normalized, key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_rows(spark, tables, job):
    assert normalize_rows(job(spark, tables).collect()) == normalize_rows(EXPECTED[job])


def test_revenue_forecast_extrapolates_linear_trend(spark, tables):
    coefficients = {"Sports": (-36, 36), "Fashion": (0, 5), "Grocery": (15, 0)}
    expected = [
        (
            category,
            date(2024, 3 + month_index, 1),
            slope,
            intercept,
            intercept + slope * month_index,
        )
        for category, (slope, intercept) in coefficients.items()
        for month_index in range(2, 8)
    ]
    assert normalize_rows(
        collect_row_multiset(
            aggregates.revenue_forecast(spark, tables, date(2024, 5, 1))
        )
    ) == normalize_rows(expected)
