"""Revenue trends. All windows run over daily or monthly aggregates, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.money import MONEY, safe_divide
from ordersieve.functions.times import month_index, parse_date, utc_date, utc_month
from ordersieve.reports.revenue import revenue

TRAILING_DAYS = 28


def compute_monthly_growth(clean_orders: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per country, with month-over-month and year-over-year ratios."""
    monthly_revenue = clean_orders.groupBy(
        "country", utc_month(F.col("ts")).alias("order_month")
    ).agg(revenue())
    country_window = Window.partitionBy("country").orderBy(
        month_index(F.col("order_month"))
    )
    ytd_window = Window.partitionBy("country", F.year("order_month")).orderBy(
        "order_month"
    )

    def growth_ratio(lag_months: int) -> Column:
        return safe_divide(
            F.col("revenue"),
            F.max("revenue").over(
                country_window.rangeBetween(-lag_months, -lag_months)
            ),
        )

    return monthly_revenue.withColumns(
        {
            "year_to_date": F.sum("revenue").over(ytd_window).cast(MONEY),
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
        }
    )


def compute_trailing_metrics_by_category(catalogued_orders: DataFrame) -> DataFrame:
    """Compute daily revenue per category, with trailing 28-day revenue and exact distinct buyers.

    Each buyer emits +1 on a purchase date and -1 on their next purchase date or 28 days later, whichever
    comes first. A running sum of these deltas avoids a distinct count for every window.
    """
    order_date = F.col("order_date")
    purchases = catalogued_orders.groupBy(
        "category", "customer_id", utc_date(F.col("ts")).alias("order_date")
    ).agg(revenue())
    next_order_date = F.lead(order_date).over(
        Window.partitionBy("customer_id", "category").orderBy(order_date)
    )
    buyer_deltas = purchases.withColumn(
        "exit_date", F.least(next_order_date, F.date_add(order_date, TRAILING_DAYS))
    ).withColumn("move", F.explode(F.lit([1, -1])))
    is_entry = F.col("move") == 1
    daily_totals = buyer_deltas.groupBy(
        "category",
        F.when(is_entry, order_date).otherwise(F.col("exit_date")).alias("order_date"),
    ).agg(
        revenue(F.when(is_entry, F.col("revenue"))),
        F.sum("move").alias("net_buyers"),
        F.max(is_entry).alias("has_orders"),
    )
    category_window = Window.partitionBy("category").orderBy(F.unix_date(order_date))
    trailing_metrics = daily_totals.withColumns(
        {
            "revenue_28d": F.sum("revenue")
            .over(category_window.rangeBetween(1 - TRAILING_DAYS, 0))
            .cast(MONEY),
            "buyers_28d": F.sum("net_buyers").over(category_window),
        }
    )
    return trailing_metrics.filter("has_orders").drop("net_buyers", "has_orders")


def compute_cohort_retention(
    valid_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute active customers, revenue and retention by signup-month cohort and months since signup."""
    cohort_month = F.trunc(parse_date(F.col("signup_date")), "month").alias(
        "cohort_month"
    )
    cohort_members = customers.select("customer_id", cohort_month).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_revenue = valid_orders.groupBy(
        "customer_id", month_index(utc_date(F.col("ts"))).alias("month")
    ).agg(revenue())
    cohort_activity = (
        monthly_revenue.join(cohort_members, "customer_id")
        .withColumn("months_since", F.col("month") - month_index(F.col("cohort_month")))
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"), revenue("revenue"))
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )
