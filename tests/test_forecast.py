"""Test forecasts on synthetic time series with known future values."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tillhouse.plans.forecast import daily_backtest, monthly_trend_forecast
from tillhouse.queries.aggregates import revenue_forecast_backtest

HOLDOUT_PERIOD = (date(2025, 10, 1), date(2025, 12, 31))


def create_sales_df(spark, revenue):
    rows = [("Sports", day, Decimal(round(net))) for day, net in revenue.items()]
    return spark.createDataFrame(
        rows, "product_category string, order_date date, net_amount decimal(14,2)"
    )


def rmse_ratio(backtest_rows):
    """Return the ratio of the forecast's RMSE to the linear baseline's RMSE."""
    _, actual, baseline, forecast = zip(*backtest_rows)
    return math.dist(forecast, actual) / math.dist(baseline, actual)


def test_seasonality_is_fitted_on_training_data_only(spark):
    days = [date(2023, 1, 1) + timedelta(n) for n in range(1096)]
    seasonal_factors = {
        day: (1.5 if day.weekday() > 4 else 1) * (2 if day.month == 12 else 1)
        for day in days
    }
    revenue = {day: (1000 + n) * seasonal_factors[day] for n, day in enumerate(days)}
    forecast = sorted(
        daily_backtest(create_sales_df(spark, revenue), *HOLDOUT_PERIOD).collect()
    )
    assert len(forecast) == 92 and rmse_ratio(forecast) < 0.3

    train_revenue = {
        day: net for day, net in revenue.items() if day < HOLDOUT_PERIOD[0]
    }
    train_only_forecast = sorted(
        daily_backtest(
            create_sales_df(spark, train_revenue).repartition(3), *HOLDOUT_PERIOD
        ).collect()
    )
    assert [row.forecast_net for row in train_only_forecast] == [
        row.forecast_net for row in forecast
    ]
    assert {row.actual_net for row in train_only_forecast} == {0}


def test_forecast_outperforms_linear_baseline_on_sample_data(spark, sample_dir):
    assert rmse_ratio(revenue_forecast_backtest(spark, sample_dir).collect()) < 0.9


def test_backtest_requires_two_training_days_and_clamps_forecast_at_zero(spark):
    assert daily_backtest(
        create_sales_df(spark, {date(2025, 9, 30): 5}), *HOLDOUT_PERIOD
    ).isEmpty()
    downtrend_rows = daily_backtest(
        create_sales_df(spark, {date(2025, 9, 29): 5}), *HOLDOUT_PERIOD
    ).collect()
    assert len(downtrend_rows) == 92 and all(
        row.baseline_net < 0 == row.forecast_net for row in downtrend_rows
    )


@pytest.mark.parametrize(
    ("revenue", "slope", "january"),
    [
        ({date(2025, 12, 9): 7, date(2026, 1, 1): 99}, 0, 7),
        ({date(2025, 10, 31): 6}, -3, -4),
    ],
    ids=["one month", "idle months count as zero"],
)
def test_monthly_trend(spark, revenue, slope, january):
    row = monthly_trend_forecast(
        create_sales_df(spark, revenue), date(2026, 1, 1), months=1
    ).first()
    assert (row.forecast_month, row.slope, row.forecast_net) == (
        date(2026, 1, 1),
        slope,
        january,
    )
