"""Tests for the differences between the seven cleaning policies, using individual synthetic orders."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql.functions import col, lit

from tests.support import create_feed_df, order, collect_row_multiset
from tillhouse.operators.expectations import Expectation, expect_warn, require_not_null
from tillhouse.plans.designs import DESIGNS, lenient, standard, strict

# Each case introduces at most one data quality issue and lists the policies that accept the row.
ROW_FILTER_CASES = [
    ({}, "standard nullify clamp lenient strict flag keyed"),
    ({"transaction_id": None}, "flag"),
    ({"transaction_id": "TX-1"}, "flag keyed"),
    ({"order_date": "soon"}, "clamp flag"),
    ({"order_date": "2024-3-5"}, "standard nullify clamp lenient strict flag"),
    ({"ship_date": None}, "standard nullify clamp strict flag"),
    ({"customer_id": None}, "standard flag"),
    ({"product_id": "  "}, "standard clamp flag keyed"),
    ({"customer_age": None}, "standard nullify clamp lenient strict flag"),
    ({"customer_age": "29.0"}, "standard nullify clamp lenient flag"),
    ({"quantity": "0"}, "clamp lenient flag keyed"),
    ({"quantity": "-1"}, "clamp flag"),
    ({"unit_price": "0.004"}, "clamp lenient strict flag"),
    ({"discount_pct": "10%"}, "standard nullify clamp strict flag keyed"),
    ({"discount_pct": "100.01"}, "standard nullify clamp flag keyed"),
    ({"ingestion_date": None}, "standard nullify lenient strict flag keyed"),
]

CLEANING_CASES = {
    "standard": [
        ({"gender": "male"}, {"gender_clean": "Unknown"}),
        ({"customer_age": "121"}, {"customer_age_clean": None, "age_band": "Unknown"}),
        ({"discount_pct": "140"}, {"discount_pct_clean": 0, "net_amount": 20}),
        (
            {"quantity": "8", "unit_price": "36.93", "discount_pct": "76.76"},
            {"net_amount": Decimal("68.66")},
        ),
        ({"ship_date": "2024-03-01"}, {"shipping_delay_days": -4}),
    ],
    "nullify": [
        (
            {"quantity": "1", "unit_price": "0.05", "discount_pct": "50"},
            {
                "gross_amount": Decimal("0.05"),
                "discount_amount": Decimal("0.03"),
                "net_amount": Decimal("0.03"),
            },
        ),
        (
            {"ship_date": "2024-03-01", "customer_age": "17"},
            {"days_to_ship": None, "customer_age": None},
        ),
        (
            {"discount_pct": "140", "gender": "x"},
            {"discount_pct": None, "net_amount": 20, "gender": None},
        ),
    ],
    "clamp": [
        (
            {"quantity": "-3"},
            {"quantity_raw": -3, "quantity": 0, "order_month": date(2024, 3, 1)},
        ),
        (
            {"unit_price": "-1"},
            {"unit_price_raw": -1, "unit_price": None, "net_amount": 0},
        ),
        (
            {"product_category": " home  DÉCOR-kit"},
            {"product_category": " Home  Décor-kit"},
        ),
    ],
    "lenient": [
        (
            {"customer_age": "133"},
            {"customer_age": None, "customer_age_band": "65_PLUS"},
        ),
        (
            {"city": " ", "order_status": " returned"},
            {"location_key": "UNKNOWN|CA", "is_returned": True},
        ),
        (
            {"discount_pct": "12.3456"},
            {"discount_pct": Decimal("12.35"), "discount_amount": Decimal("2.4691")},
        ),
    ],
    "strict": [
        (
            {"payment_type": "COD", "gender": "non binary"},
            {"payment_type": "Cod", "gender": "Non Binary"},
        ),
        (
            {"state": " ", "discount_pct": "none"},
            {"state": "Unknown", "discount_pct": 0},
        ),
    ],
    "flag": [
        (
            {"unit_price": "0", "quantity": None},
            {"is_valid_amount": True, "has_data_quality_issue": False},
        ),
        ({"quantity": "-2"}, {"is_valid_amount": False, "net_amount": -18}),
        (
            {"customer_age": "111"},
            {
                "customer_age": 111,
                "is_valid_age": False,
                "has_data_quality_issue": True,
            },
        ),
    ],
    "keyed": [
        ({"discount_pct": None}, {"gross_amount": 20, "net_amount": None}),
        ({"discount_pct": "150", "city": " a "}, {"net_amount": -10, "city": " a "}),
    ],
}


def create_numbered_feed_df(spark, row_overrides):
    return create_feed_df(
        spark,
        *(
            order(**overrides, source_file=str(i))
            for i, overrides in enumerate(row_overrides)
        )
    )


@pytest.mark.parametrize("name", DESIGNS)
def test_each_row_is_either_accepted_or_rejected(spark, name):
    bronze_df = create_numbered_feed_df(
        spark, [overrides for overrides, _ in ROW_FILTER_CASES]
    )
    policy = DESIGNS[name].policy
    accepted_ids = {
        i
        for i, (_, policies) in enumerate(ROW_FILTER_CASES)
        if name in policies.split()
    }
    assert {
        int(row.source_file) for row in policy.silver(bronze_df).collect()
    } == accepted_ids
    assert {int(row.source_file) for row in policy.rejects(bronze_df).collect()} == set(
        range(len(ROW_FILTER_CASES))
    ) - accepted_ids


@pytest.mark.parametrize("name", DESIGNS)
def test_cleaned_values(spark, name):
    silver_df = DESIGNS[name].policy.silver(
        create_numbered_feed_df(
            spark, [overrides for overrides, _ in CLEANING_CASES[name]]
        )
    )
    rows = {int(row.source_file): row for row in silver_df.collect()}
    for i, (_, expected) in enumerate(CLEANING_CASES[name]):
        assert {column: rows[i][column] for column in expected} == expected


def test_rejected_row_preserves_raw_values_and_lists_all_failed_rules(spark):
    (rejected_row,) = standard.POLICY.rejects(
        create_feed_df(spark, order(transaction_id=" x ", unit_price="0.004"))
    ).collect()
    assert (rejected_row.transaction_id, rejected_row.broken_rules) == (
        " x ",
        "valid_transaction,positive_price",
    )


def test_lenient_excludes_rescued_rows(spark):
    assert lenient.POLICY.silver(
        create_feed_df(spark, order()).withColumn("is_rescued", lit(True))
    ).isEmpty()


def test_strict_distinguishes_blank_and_null_city_only_in_location_key(spark):
    silver_df = strict.POLICY.silver(
        create_feed_df(spark, order(city=" "), order(city=None))
    )
    assert (
        len(collect_row_multiset(silver_df, "city")),
        len(collect_row_multiset(silver_df, "location_key")),
    ) == (1, 2)


def test_expect_warn_keeps_all_rows_and_counts_nulls_as_violations(spark):
    observation = Observation()
    df = spark.createDataFrame([(1,), (0,), (None,)], "n int")
    assert (
        len(
            expect_warn(
                df, [Expectation("positive", col("n") > 0, "warn")], observation
            ).collect()
        )
        == 3
    )
    assert observation.get == {"positive": 2}


def test_required_column_fails_on_null(spark):
    with pytest.raises(PySparkException, match="n must not be null"):
        require_not_null(
            spark.createDataFrame([(1,), (None,)], "n int"), ["n"]
        ).collect()
