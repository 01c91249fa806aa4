"""Standard revenue reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import MONEY, rounded_mean, total, wide_total
from ordersieve.functions.times import parse_date, utc_date, utc_midnight, utc_month
from ordersieve.operators.ranking import first_per_key

REPORT_YEAR = 2025
RECENT_SINCE = date(2025, 1, 1)

CLEAN_ORDERS_VIEW = "clean_orders"
REVENUE_BY_COUNTRY_STATEMENT = f"""
    SELECT country, CAST(sum(amount) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders
    FROM {CLEAN_ORDERS_VIEW}
    GROUP BY ALL
"""


def revenue(amount: Column | str = "amount") -> Column:
    """Return an aggregate expression for the exact sum of ``amount``, aliased as ``revenue``."""
    return total(amount).alias("revenue")


def wide_revenue(amount: str = "amount") -> Column:
    """Return ``revenue`` at wider precision, for groups that may be filtered out later. See ``cast_revenue_to_money``."""
    return wide_total(amount).alias("revenue")


def cast_revenue_to_money(totals: DataFrame) -> DataFrame:
    """Cast the ``revenue`` column produced by ``wide_revenue`` to ``MONEY``."""
    return totals.withColumn("revenue", F.col("revenue").cast(MONEY))


def order_count() -> Column:
    """Return an aggregate expression for the row count, aliased as ``orders``."""
    return F.count("*").alias("orders")


def run_sql(clean_orders: DataFrame, statement: str) -> DataFrame:
    """Register the orders as the ``clean_orders`` temp view and run a SQL statement."""
    clean_orders.createOrReplaceTempView(CLEAN_ORDERS_VIEW)
    return clean_orders.sparkSession.sql(statement)


def by_country(clean_orders: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by order country."""
    return clean_orders.groupBy("country").agg(revenue(), order_count())


def by_category(catalogued_orders: DataFrame) -> DataFrame:
    """Aggregate revenue by product category."""
    return catalogued_orders.groupBy("category").agg(revenue())


def by_month(clean_orders: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Aggregate revenue by month of ``year``, omitting months with no orders."""
    orders_in_year = filter_orders_since(clean_orders, date(year, 1, 1)).filter(
        F.col("ts") < utc_midnight(date(year + 1, 1, 1))
    )
    return orders_in_year.groupBy(_month_of_year().alias("month")).agg(revenue())


def best_category_per_country(catalogued_orders: DataFrame) -> DataFrame:
    """Return the highest-revenue category per order country, breaking ties by ascending category."""
    totals = catalogued_orders.groupBy("country", "category").agg(revenue())
    return first_per_key(
        totals, ["country"], [F.desc("revenue"), F.asc_nulls_last("category")]
    )


def aggregate_revenue_by_customer(
    valid_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the record of each customer who has ordered, with their ``revenue`` and ``orders``.

    Aggregating before the join reduces each hot key to one row. The inner join drops orphan orders,
    so they need not be filtered first. ``cast_revenue_to_money`` has not been applied to the result.
    """
    return (
        valid_orders.groupBy("customer_id")
        .agg(wide_revenue(), order_count())
        .join(customers, "customer_id")
    )


def top_customers(customer_totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of ``aggregate_revenue_by_customer`` by revenue, breaking ties by lowest id."""
    top_rows = (
        customer_totals.select("customer_id", "name", "revenue")
        .orderBy(F.desc("revenue"), "customer_id")
        .limit(count)
    )
    return cast_revenue_to_money(top_rows)


def aggregate_revenue_by_customer_country(customer_totals: DataFrame) -> DataFrame:
    """Sum the revenue from ``aggregate_revenue_by_customer`` by the customer's home country."""
    return customer_totals.groupBy(F.col("country").alias("customer_country")).agg(
        revenue("revenue")
    )


def average_order_value_by_signup_year(customer_totals: DataFrame) -> DataFrame:
    """Compute average order value per signup year from ``aggregate_revenue_by_customer`` output.

    Unparseable signup dates are grouped under a null year.
    """
    signup_year = F.year(parse_date(F.col("signup_date"))).alias("signup_year")
    return customer_totals.groupBy(signup_year).agg(
        rounded_mean(F.sum("revenue"), F.sum("orders")).alias("avg_order_value")
    )


def filter_orders_since(
    orders: DataFrame, start_date: date = RECENT_SINCE
) -> DataFrame:
    """Return orders placed on or after ``start_date`` (UTC)."""
    return orders.filter(F.col("ts") >= utc_midnight(start_date))


def count_by_month(orders: DataFrame, keep_years_apart: bool = False) -> DataFrame:
    """Count orders by month of the year, or by month start date if ``keep_years_apart`` is set."""
    month = utc_month(F.col("ts")) if keep_years_apart else _month_of_year()
    return orders.groupBy(month.alias("month")).count()


def _month_of_year() -> Column:
    return F.month(utc_date(F.col("ts")))
