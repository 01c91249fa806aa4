"""Streaming queries that process all available feed data in ``data_dir`` and return the stored result.

Each query writes its tables and checkpoint under ``output_dir`` and resumes from them when rerun
with the same folder. If ``output_dir`` is omitted, it starts from scratch in a new folder in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.sources.tables import read_table, stream_table
from ordersieve.sources.workspace import new_workspace_folder
from ordersieve.streaming.cleaning import CleanOrders, QualityCounts
from ordersieve.streaming.holding import AwaitCustomers
from ordersieve.streaming.revenue import HourlyRevenue, TopCustomers
from ordersieve.streaming.visits import CustomerVisits


def stream_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming orders, writing each exactly once and quarantining orphans."""
    job = CleanOrders(
        read_table(spark, data_dir, "raw_customers"),
        output_dir or new_workspace_folder(spark, "stream"),
    )
    job.catch_up(stream_table(spark, data_dir, "order_feed"))
    return job.clean.read()


def stream_quality_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly data quality counts for the order feed, including a count of late orders."""
    job = QualityCounts(
        read_table(spark, data_dir, "raw_customers"),
        output_dir or new_workspace_folder(spark, "stream"),
    )
    job.catch_up(stream_table(spark, data_dir, "order_feed"))
    return job.counts.read()


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain revenue and order counts by country and by the hour in which the orders were placed."""
    job = HourlyRevenue(
        read_table(spark, data_dir, "raw_customers"),
        output_dir or new_workspace_folder(spark, "stream"),
    )
    job.catch_up(stream_table(spark, data_dir, "order_feed"))
    return job.figures.read()


def stream_top_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten customers by revenue in the order feed."""
    job = TopCustomers(
        read_table(spark, data_dir, "raw_customers"),
        output_dir or new_workspace_folder(spark, "stream"),
    )
    job.catch_up(stream_table(spark, data_dir, "order_feed"))
    return job.leaders.read()


def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: float = 30,
) -> DataFrame:
    """Sessionize each customer's incoming orders into visits and compute the revenue per visit."""
    customers = read_table(spark, data_dir, "raw_customers")
    job = CustomerVisits(
        customers, output_dir or new_workspace_folder(spark, "stream"), gap_minutes
    )
    job.catch_up(stream_table(spark, data_dir, "order_feed"))
    return job.visits.read()


def stream_await_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wait_hours: float = 24,
) -> DataFrame:
    """Hold orders from unknown customers, marking them as orphans only if no customer record arrives in time."""
    customers = read_table(spark, data_dir, "raw_customers")
    job = AwaitCustomers(
        customers, output_dir or new_workspace_folder(spark, "stream"), wait_hours
    )
    job.catch_up(
        stream_table(spark, data_dir, "order_feed"),
        stream_table(spark, data_dir, "customer_feed"),
    )
    return job.status()
