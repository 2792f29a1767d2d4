"""Revenue forecasts built from order lines cleaned by the standard policy."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    dayofweek,
    explode,
    expr,
    greatest,
    lead,
    lit,
    month,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import month_number
from tillhouse.functions.money import total
from tillhouse.sources.scratch import pin


def monthly_trend_forecast(
    sales_df: DataFrame, start_month: date, months: int = 6
) -> DataFrame:
    """Forecast monthly net revenue per category from ``start_month`` onward using a least-squares linear trend.

    Every training series runs from the earliest month with any sale (index 0) up to the forecast period. Months
    without sales count as zero. They do not affect the regression sums, so no gap filling is needed.
    """
    start_month = start_month.replace(day=1)
    sums_df = pin(
        sales_df.filter(col("order_date") < start_month)
        .groupBy("product_category", month_number("order_date").alias("month"))
        .agg(zeroifnull(F.sum("net_amount")).alias("net"))
        .groupBy("product_category")
        .agg(
            F.sum("net").alias("net"),
            expr("sum(net * month) AS weighted"),
            F.min("month").alias("earliest"),
        )
    )
    origin = col("origin")
    n_months = month_number(lit(start_month)).cast("bigint") - col("origin")
    twice_covariation = (
        col("weighted") * 2 - col("net") * (2 * origin + n_months - 1)
    ).cast("double")
    slope = when(
        n_months > 1, 6 * twice_covariation / (n_months * (n_months * n_months - 1))
    ).otherwise(0.0)
    intercept = col("net").cast("double") / n_months - slope * (n_months - 1) / 2
    return (
        sums_df.withColumn("origin", sums_df.agg(F.min("earliest")).scalar())
        .withColumn("ahead", explode(lit(list(range(months)))))
        .select(
            "product_category",
            add_months(lit(start_month), "ahead").alias("forecast_month"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            (intercept + slope * (n_months + col("ahead"))).alias("forecast_net"),
        )
    )


def daily_backtest(sales_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return actual revenue, a linear baseline and a seasonal forecast for each day of the holdout period.

    The forecast is the baseline multiplied by month-of-year and day-of-week factors, all fitted on the days before
    ``start_date``. Orders are aggregated first, so the fit uses one row per day regardless of order volume. At least
    two training days are required.
    """
    train_net = when(col("day") < start_date, col("actual_net").cast("double"))
    daily_df = _daily_revenue(sales_df, end_date).withColumns(
        {"known": train_net, "t": datediff("day", lit(start_date))}
    )

    global_window = _with_unbounded_frame(Window.partitionBy())
    slope, intercept = (
        regr_fn("known", "t").over(global_window)
        for regr_fn in (regr_slope, regr_intercept)
    )
    fitted_df = daily_df.withColumn(
        "baseline_net", intercept + slope * col("t")
    ).dropna(subset="baseline_net")
    fitted_df = fitted_df.withColumn("forecast_net", greatest("baseline_net", lit(0.0)))
    for season in (month("day"), dayofweek("day")):
        factor = _seasonal_factor(season, col("known"), col("forecast_net"))
        fitted_df = fitted_df.withColumn("forecast_net", col("forecast_net") * factor)

    holdout_df = fitted_df.filter(col("day") >= start_date)
    return holdout_df.select(
        col("day").alias("forecast_date"), "actual_net", "baseline_net", "forecast_net"
    )


def _daily_revenue(sales_df: DataFrame, end_date: date) -> DataFrame:
    """Return daily net revenue from the first order through ``end_date``, filling days without sales with zero."""
    totals_df = (
        sales_df.filter(col("order_date") <= end_date)
        .groupBy("order_date")
        .agg(total("net_amount", 2).alias("net"))
    )
    fill_until = coalesce(
        lead("order_date").over(Window.orderBy("order_date")) - 1, lit(end_date)
    )
    filled_df = totals_df.withColumn("until", fill_until).withColumn(
        "day", explode(sequence("order_date", "until"))
    )
    net = zeroifnull(when(col("day") == col("order_date"), col("net")))
    return filled_df.select("day", net.alias("actual_net"))


def _seasonal_factor(season: Column, actual: Column, expected: Column) -> Column:
    """Return the ratio of actual to expected revenue over a season's training days, shrunk towards 1 for noise.

    A lift no larger than its standard error is ignored, so a sparse series or single outlier does not skew the forecast.
    """
    window = _with_unbounded_frame(Window.partitionBy(season))
    residual = actual - expected
    residual_sum = F.sum(residual).over(window)
    weight = greatest(
        1
        - try_divide(
            F.sum(residual * residual).over(window), residual_sum * residual_sum
        ),
        lit(0.0),
    )
    lift = try_divide(
        residual_sum, F.sum(when(actual.isNotNull(), expected)).over(window)
    )
    return greatest(1 + zeroifnull(weight * lift), lit(0.0))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the whole partition, ordered by date to keep floating-point sums deterministic."""
    return window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
