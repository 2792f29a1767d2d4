"""Tests for column expressions against hand-computed values and Python reference results."""

import csv
import hashlib
import io
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit, struct, unix_micros, upper

from tests.support import create_feed_df, order, signed_xxh64, using_settings
from tillhouse.functions.cleansing import (
    Bands,
    clamp_min,
    clean_text,
    default_outside,
    normalize_codes,
    null_outside,
)
from tillhouse.functions.dates import calendar_parts, utc_date
from tillhouse.functions.keys import (
    attribute_hash,
    composite_key,
    hash_sequence_timestamp,
    row_hash,
)
from tillhouse.functions.money import line_amounts, rounded_quotient
from tillhouse.functions.parsing import parse_csv_fields, parse, parse_iso_date
from tillhouse.plans.policy import cast_feed


def evaluate(spark, values, value_type, expression):
    """Load the values into column ``v`` and return the result of the expression for each row."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"v {value_type}"
    ).select(expression)
    return [result for (result,) in df.collect()]


def round_half_up(number, scale):
    return number.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                " +7\t": 7,
                "007": 7,
                "29.0": None,
                "1e1": None,
                "2147483648": None,
                "": None,
                None: None,
            },
        ),
        (
            "decimal(5,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.25e2": 125,
                "999.995": None,
            },
        ),
        ("decimal(5,2)", {"0.004": 0, "NaN": None, "$5.00": None, "1,299": None}),
        (
            "decimal(5,2)",
            {
                "1e2147483647": None,
                "1e-999999999": 0,
                "1e-9999999": 0,
                "0e100": 0,
                "1e99999999999": None,
            },
        ),
        (
            "decimal(5,2)",
            {
                "\x015": None,
                "5\x00": None,
                "\t.5e1\n": 5,
                "5.": 5,
                "1d": None,
                "0" * 60 + "1": 1,
            },
        ),
        (
            "decimal(5,2)",
            {
                "-0.0e5": 0,
                "0.05e+00002": 5,
                "1e-9999": 0,
                "1e9999": None,
                ".e5": None,
                "0.0.e1": None,
            },
        ),
        (
            "bigint",
            {"\x015": None, "5\x00": None, "5\x7f": None, "\v5\f": 5, "- 5": None},
        ),
        (
            "date",
            {
                "2024-03-05\x01": None,
                "\x012024": None,
                "\t2024\r": date(2024, 1, 1),
                "2024-03-05x": None,
            },
        ),
        (
            "date",
            {
                "2024-3-5": date(2024, 3, 5),
                "2024-03": date(2024, 3, 1),
                "2024-03-05T23:59": date(2024, 3, 5),
            },
        ),
        ("date", {"2024-02-30": None, "03/05/2024": None, "2024-03 noon": None}),
    ],
)
def test_parse_returns_value_or_null_without_raising(spark, ansi, data_type, cases):
    with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, cases, "string", parse("v", data_type)) == list(
            cases.values()
        )


def test_parse_iso_date_requires_exact_format(spark):
    date_strings = [
        "2024-03-05",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05 10:00",
        "2023-02-29",
    ]
    assert evaluate(spark, date_strings, "string", parse_iso_date("v")) == [
        date(2024, 3, 5),
        *[None] * 5,
    ]


def test_strict_cast_allows_nulls_and_reports_invalid_value(spark):
    assert (
        len(
            cast_feed(
                create_feed_df(spark, order(quantity=None)), strict=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(PySparkException, match="quantity` is not a valid int: two"):
        cast_feed(create_feed_df(spark, order(quantity="two")), strict=True).collect()


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\t'), min_size=1, max_size=6), min_size=30, max_size=60
    )
)
def test_parse_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, buffer.getvalue().splitlines(), "string", parse_csv_fields("v"))
        == records
    )


def test_parse_csv_fields_handles_long_lines_and_unclosed_quotes(spark):
    long_field = 'a "b", ' * 50_000
    lines = ['1,"' + long_field.replace('"', '""') + '",', '1,"never closed,2']
    assert evaluate(spark, lines, "string", parse_csv_fields("v")) == [
        ["1", long_field, ""],
        ["1", '"never closed', "2"],
    ]


def test_numeric_cleansing(spark):
    cleaned = array(
        null_outside("v", 0, 100),
        default_outside("v", 0, 100, 0, None),
        clamp_min("v", 0),
    )
    assert evaluate(spark, [None, -1, 0, 100, 101], "int", cleaned) == [
        [None, 0, 0],
        [None, None, 0],
        [0, 0, 0],
        [100, 100, 100],
        [None, None, 101],
    ]


def test_text_cleansing(spark):
    codes = {"Male": ["M"]}
    case_insensitive = normalize_codes("v", codes, "?", ignore_case=True)
    cleaned = array(
        clean_text("v", upper, "?"), normalize_codes("v", codes), case_insensitive
    )
    assert evaluate(spark, [None, "  ", "m", " m\t"], "string", cleaned) == [
        ["?", None, "?"],
        ["?", None, "?"],
        ["M", None, "Male"],
        ["M\t", None, "?"],
    ]


def test_band_lower_bounds_are_inclusive(spark):
    label = Bands({"child": 0, "adult": 18}).label("v")
    assert evaluate(spark, [None, -1, 0, 17, 18], "int", label) == [
        "Unknown",
        "Unknown",
        "child",
        "child",
        "adult",
    ]


def test_rounded_quotient_avoids_double_rounding(spark):
    rng = random.Random(3)
    just_under_half_a_cent = (Decimal("4999.99"), 1_000_000)
    cases = [just_under_half_a_cent, (Decimal("-0.01"), 2), (Decimal(10**30), 7)]
    cases += [
        (Decimal(rng.randint(-(10**12), 10**12)).scaleb(-6), rng.randint(1, 400))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [*cases, (Decimal(1), 0)], "amount decimal(38,6), n bigint"
    )
    actual = [
        mean
        for (mean,) in df.select(
            rounded_quotient(col("amount"), col("n"), 38, 2)
        ).collect()
    ]
    with localcontext(prec=60):
        assert actual == [
            *(round_half_up(amount / count, 2) for amount, count in cases),
            None,
        ]


def test_line_amounts_preserve_precision_and_return_null_on_overflow(spark):
    line = (2**31 - 1, Decimal("99999999999999.9999"), Decimal("33.3333"))
    amounts = line_amounts("quantity", "price", "pct")
    df = spark.createDataFrame(
        [line], "quantity int, price decimal(18,4), pct decimal(9,4)"
    )
    net, rounded_net = df.select(
        amounts.net, amounts.rounded_to("decimal(14,2)").net
    ).first()
    with localcontext(prec=60):
        assert (net, rounded_net) == (line[0] * line[1] * (1 - line[2] / 100), None)


def test_composite_keys_and_hashes(spark):
    columns = ["v", lit(None).cast("string"), lit("é")]
    keys = array(
        composite_key(columns),
        composite_key(columns, "md5"),
        row_hash(columns),
        attribute_hash(columns),
    )
    assert evaluate(spark, ["a"], "string", keys)[0] == [
        "a|é",
        hashlib.md5("a|é".encode()).hexdigest(),
        hashlib.md5("a|~|é".encode()).hexdigest(),
        hashlib.sha256("a||NULL||é".encode()).hexdigest(),
    ]


def test_timestamp_functions_ignore_session_time_zone(spark):
    midnight = int(datetime(2024, 3, 10, tzinfo=UTC).timestamp()) * 10**6
    sequence = unix_micros(hash_sequence_timestamp(lit(date(2024, 3, 10)), ["v"]))
    with using_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert (
            evaluate(spark, ["a", " a "], "string", sequence)
            == [midnight + signed_xxh64("a") % 86_400_000_000] * 2
        )
        assert evaluate(
            spark, [datetime(2025, 1, 1, 2, tzinfo=UTC)], "timestamp", utc_date("v")
        ) == [date(2025, 1, 1)]


def test_calendar_parts_for_sunday_in_previous_iso_year(spark):
    (parts,) = evaluate(
        spark, [date(2023, 1, 1)], "date", struct(*calendar_parts("v").values())
    )
    assert tuple(parts) == (20230101, 2023, 1, 1, "January", 52, 1, 1, "Sunday", True)
