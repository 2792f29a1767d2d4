"""Executive dashboard metrics, computed from order lines cleaned by the standard policy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.money import ratio, total, unrounded_mean
from tillhouse.operators.ranking import KEY_HASH, with_key_hash
from tillhouse.plans.measures import (
    CANCELLED,
    DELIVERED,
    RETURNED,
    count_orders_with_status,
)


def executive_kpis(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, average order value, discount share, status rates and growth over the prior calendar month."""
    order_count = count("*")
    gross_revenue = F.sum("gross_amount")
    monthly = sales.groupBy(month_start("order_date").alias("order_month")).agg(
        order_count.alias("order_count"),
        total("net_amount", 2).alias("net_revenue"),
        unrounded_mean("net_amount").alias("avg_order_value"),
        ratio(gross_revenue - F.sum("net_amount"), gross_revenue).alias(
            "discount_share"
        ),
        *(
            ratio(count_orders_with_status(status), order_count).alias(
                f"{status.lower()}_rate"
            )
            for status in (DELIVERED, CANCELLED, RETURNED)
        ),
    )
    # The aggregate has only one row per month, so an unpartitioned window is safe.
    prior_month_window = Window.orderBy(month_number("order_month")).rangeBetween(
        -1, -1
    )
    prior_revenue = F.max("net_revenue").over(prior_month_window)
    return monthly.withColumn(
        "revenue_growth", ratio(col("net_revenue") - prior_revenue, prior_revenue)
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers and net revenue for cohorts defined by first order month.

    Orders are pre-aggregated by customer and month, so the window sees at most one row per month for any customer.
    """
    activity = (
        sales.dropna(subset="customer_id")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("net_amount").alias("net"))
    )
    first_month = F.min("month").over(Window.partitionBy(KEY_HASH, "customer_id"))
    activity = with_key_hash(activity, ["customer_id"]).withColumn(
        "cohort_month", first_month
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), total("net", 2).alias("net_revenue")
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "net_revenue",
    )
