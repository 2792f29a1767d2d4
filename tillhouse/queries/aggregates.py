"""Sales aggregates and reports, each computed directly from the raw feed or the stored star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_first, desc, desc_nulls_last

from tillhouse.feed import DATE_FIELDS, LINEAGE_FIELDS
from tillhouse.operators.ranking import top_k
from tillhouse.plans import dashboard, forecast, star
from tillhouse.plans.designs import (
    clamp,
    flag,
    keyed,
    lenient,
    nullify,
    standard,
    strict,
)
from tillhouse.queries.inputs import silver
from tillhouse.sources.scratch import checkpoint_concurrently, self_contained


def sales_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by product category."""
    return standard.sales_by_category_month(silver(spark, data_dir, standard.POLICY))


def sales_by_state_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by state and order status."""
    return standard.sales_by_state_status(silver(spark, data_dir, standard.POLICY))


def monthly_sales_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue, outcomes and shipping time by category and state over deduplicated transactions."""
    return nullify.monthly_sales_outcomes(
        nullify.SALES.build(silver(spark, data_dir, nullify.POLICY))
    )


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, return rate and cancellation rate by state and the customer's latest gender and age band."""
    silver_df = silver(spark, data_dir, nullify.POLICY)
    return nullify.customer_demographics(
        nullify.SALES.build(silver_df), nullify.CUSTOMERS.current(silver_df)
    )


def daily_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue and shipping lag by state, using the latest record for each transaction."""
    return clamp.DAILY_STATE_SALES.build(
        clamp.SALES.build(silver(spark, data_dir, clamp.POLICY))
    )


def category_payment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, revenue, mean discount and mean price by state, category, payment type and status."""
    return clamp.category_payment_prices(
        clamp.SALES.build(silver(spark, data_dir, clamp.POLICY))
    )


def daily_state_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales, customers, cancellations and returns by state and category."""
    return lenient.daily_state_category_sales(
        lenient.SALES.build(silver(spark, data_dir, lenient.POLICY))
    )


def monthly_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the age band, gender and payment type recorded on each order."""
    return lenient.monthly_segment_sales(
        lenient.SALES.build(silver(spark, data_dir, lenient.POLICY))
    )


def monthly_state_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by state and each product's latest category."""
    silver_df = silver(spark, data_dir, lenient.POLICY)
    return lenient.monthly_state_category_sales(
        lenient.SALES.build(silver_df), lenient.PRODUCTS.build(silver_df)
    )


def daily_status_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales and distinct customer and product counts by status over deduplicated transactions."""
    return strict.daily_status_sales(
        strict.SALES.build(silver(spark, data_dir, strict.POLICY))
    )


@self_contained
def category_state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and distinct customers and products by current category, current state, payment type and status."""
    silver_df = silver(spark, data_dir, strict.POLICY)
    tables = (
        strict.SALES.build(silver_df),
        strict.PRODUCTS.current(silver_df),
        strict.LOCATIONS.current(silver_df),
    )
    unused_cols = (
        *DATE_FIELDS,
        *LINEAGE_FIELDS,
        "transaction_id",
        "sequence_at",
        "unit_price",
        "discount_pct",
    )
    return strict.category_state_reach(
        *checkpoint_concurrently(*(table.drop(*unused_cols) for table in tables))
    )


def category_monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue and order outcomes by each product's current category, including flagged rows."""
    silver_df = silver(spark, data_dir, flag.POLICY)
    return flag.category_monthly_outcomes(
        flag.SALES.build(silver_df), flag.PRODUCTS.current(silver_df)
    )


def customer_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct customers, revenue and returns by the customer's current gender, age bracket and state."""
    silver_df = silver(spark, data_dir, flag.POLICY)
    return flag.customer_segment_sales(
        flag.SALES.build(silver_df), flag.CUSTOMERS.current(silver_df)
    )


def geo_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct customers, revenue and order outcomes by the customer's current state and city."""
    silver_df = silver(spark, data_dir, flag.POLICY)
    return flag.geo_sales(
        flag.SALES.build(silver_df), flag.CUSTOMERS.current(silver_df)
    )


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by each product's current category."""
    silver_df = silver(spark, data_dir, keyed.POLICY)
    return keyed.daily_category_sales(
        keyed.filter_with_location(silver_df), keyed.PRODUCTS.current(silver_df)
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value, order count, tenure and current attributes."""
    silver_df = silver(spark, data_dir, keyed.POLICY)
    return keyed.customer_lifetime_value(
        keyed.filter_with_location(silver_df), keyed.CUSTOMERS.current(silver_df)
    )


def gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count and mean order value by normalized gender."""
    return keyed.gender_summary(silver(spark, data_dir, keyed.POLICY))


def top_customers(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the customers with the highest lifetime value."""
    customers_df = customer_lifetime_value(spark, data_dir).select(
        "customer_id",
        *keyed.CUSTOMER_ATTRIBUTES,
        "total_transactions",
        "lifetime_value",
        "last_purchase_date"
    )
    return top_k(
        customers_df,
        [desc_nulls_last("lifetime_value"), asc("customer_id")],
        count,
        "value_rank",
    )


def latest_daily_sales(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most recent daily category totals, ranked by descending net sales within each day."""
    order_by = [
        desc("date_value"),
        desc_nulls_last("total_net_sales"),
        asc_nulls_first("product_category"),
    ]
    return top_k(
        daily_category_sales(spark, data_dir), order_by, count, "report_position"
    )


@self_contained
def sales_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked sales totals from the stored star schema by year, month name and current category."""
    return star.sales_by_month_name(star.Star.read(spark, data_dir))


@self_contained
def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts by customer state and product category as of each order date."""
    return star.point_in_time_sales(star.Star.read(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer cohort retention and revenue by months since first purchase."""
    return dashboard.customer_cohorts(silver(spark, data_dir, standard.POLICY))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, order value, discount share, outcome rates and growth."""
    return dashboard.executive_kpis(silver(spark, data_dir, standard.POLICY))


@self_contained
def revenue_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2026, 1, 1)
) -> DataFrame:
    """Forecast six months of net revenue per category using a linear trend."""
    return forecast.monthly_trend_forecast(
        silver(spark, data_dir, standard.POLICY), first_month
    )


def revenue_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 10, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Backtest a seasonal daily revenue forecast on a holdout quarter against actuals and a linear baseline."""
    return forecast.daily_backtest(
        silver(spark, data_dir, standard.POLICY), first_day, last_day
    )
