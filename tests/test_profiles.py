"""Tests for approximate and exploratory statistics, compared with exact counts and pandas reference results."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support import create_feed_df, order, collect_row_multiset, run_sql
from tillhouse.operators.associations import (
    correlations,
    cramers_v,
    pair_counts,
    rank_correlations,
)
from tillhouse.operators.distributions import histograms, numeric_profile
from tillhouse.plans.profile_report import exploratory_report
from tillhouse.queries import profiles
from tillhouse.queries.cleaning_sql import TYPED_FEED
from tillhouse.queries.profiles_sql import EXACT_DISTINCT_BY_LOAD_YEAR


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, sample_dir, built_tables):
    return built_tables.get(request.param, sample_dir)


def test_distinct_estimates_are_within_five_percent(spark, tables):
    estimates = {
        row[:3]: row.approx_distinct
        for row in profiles.profile_approx_distinct(spark, tables).collect()
    }
    exact = [
        tuple(row.values())
        for row in run_sql(tables, EXACT_DISTINCT_BY_LOAD_YEAR).to_pylist()
    ]
    assert estimates == {row[:3]: pytest.approx(row[3], rel=0.05) for row in exact}


def test_approximate_quartiles_are_input_values_within_rank_tolerance(spark, tables):
    typed_feed = run_sql(tables, TYPED_FEED)
    quartiles = profiles.profile_approx_quartiles(spark, tables).collect()
    assert len(quartiles) == 12
    for name, quartile, count, value in quartiles:
        values = sorted(typed_feed[name].drop_null().to_pylist())
        assert count == len(values) and (value is None) == (count == 0)
        if values:
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= count * quartile / 4 <= max_rank + tolerance
            )


def test_profiles_constant_single_value_and_all_null_columns(spark):
    df = spark.range(7).selectExpr(
        "0.1 AS same", "if(id = 0, 5, NULL) AS single", "int(NULL) AS none", "id"
    )
    std_devs = dict(
        numeric_profile(df, df.columns).select("column_name", "std_dev").collect()
    )
    assert std_devs == {
        "same": 0,
        "single": None,
        "none": None,
        "id": pytest.approx(np.std(range(7), ddof=1)),
    }
    constant = Decimal("0.1")
    assert collect_row_multiset(histograms(df, ["same", "none"])) == {
        ("same", 1, constant, constant, 7): 1
    }
    assert collect_row_multiset(
        histograms(df, ["id"], bins=3), "lower_bound", "row_count"
    ) == {(0, 2): 1, (2, 2): 1, (4, 3): 1}
    assert collect_row_multiset(correlations(df, df.columns), "correlation") == {
        (None,): 6
    }


def test_associations_match_brute_force(spark):
    rng = random.Random(2)
    pairs = [
        (x, rng.choice([x**5, rng.randrange(4)])) for x in rng.choices(range(6), k=400)
    ]
    df = spark.createDataFrame(pairs, "x bigint, y bigint")
    pandas_df = pd.DataFrame(pairs, columns=["x", "y"])
    spearman = rank_correlations(df, ["x", "y"]).first()
    assert spearman.correlation == pytest.approx(pandas_df.rank().corr().x.y)

    observed = pd.crosstab(pandas_df.x, pandas_df.y).to_numpy()
    n = len(pairs)
    expected = np.outer(observed.sum(1), observed.sum(0)) / n
    r, k = observed.shape
    phi_squared = ((observed - expected) ** 2 / expected).sum() / n - (r - 1) * (
        k - 1
    ) / (n - 1)
    levels = min(r - (r - 1) ** 2 / (n - 1), k - (k - 1) ** 2 / (n - 1))
    with_nulls_df = df.union(
        spark.createDataFrame([(1, None), (None, None)], df.schema)
    )
    actual = cramers_v(pair_counts(with_nulls_df, ["x", "y"])).first()
    assert (actual.pair_count, actual.cramers_v) == (
        n,
        pytest.approx((phi_squared / (levels - 1)) ** 0.5),
    )


def test_report_detects_injected_patterns_and_defects(spark):
    orders = [
        order(
            transaction_id=str(n),
            customer_age=None if n % 10 == 0 else str(20 + n % 7),
            gender=None if n % 10 == 0 else "F",
            quantity="two" if n == 1 else str(n),
            unit_price=str(n * n),
            state=["CA", "TX"][n % 2],
            city=["Mossvane", " Álamo Zurel"][n % 2],
        )
        for n in range(100)
    ]
    findings = exploratory_report(create_feed_df(spark, *orders)).collect()
    report = {row[:5]: row.value for row in findings}
    assert len(report) == len(findings)

    column_types = {
        row.column_name: row.detail for row in findings if row.section == "variable"
    }
    assert [column_types[name] for name in ("quantity", "order_date", "state")] == [
        "numeric",
        "date",
        "categorical",
    ]
    assert report["text", "city", None, "padded_values", None] == 50
    assert report["missing", None, None, "row_count", "customer_age,gender"] == 10
    assert report[
        "association", "quantity", "unit_price", "spearman", None
    ] == pytest.approx(1, abs=1e-3)
    assert report[
        "alert", "city", "state", "high_association", "cramers_v"
    ] == pytest.approx(1)
    assert report["alert", "quantity", None, "mixed_types", None] == pytest.approx(0.01)
    alerts = {
        (row.column_name, row.metric) for row in findings if row.section == "alert"
    }
    assert {
        ("transaction_id", "unique"),
        ("payment_type", "constant"),
        ("gender", "missing"),
    } <= alerts
    assert ("state", "missing") not in alerts
    assert (
        sum(
            value
            for key, value in report.items()
            if key[:3] == ("interaction", "quantity", "unit_price")
        )
        == 99
    )


def test_report_on_empty_input_has_no_metric_values(spark, built_tables):
    assert (
        profiles.profile_full_report(spark, built_tables["empty"])
        .dropna(subset="value")
        .isEmpty()
    )
