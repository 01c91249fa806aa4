"""Cleaning queries over the Parquet tables in ``data_dir``.

Queries that write output accept an ``output_dir``, which defaults to a new directory in shared storage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.cleaning import accounting, customers, orders
from ordersieve.cleaning.quarantine import quarantine_orphans
from ordersieve.cleaning.shop import Shop
from ordersieve.functions.times import utc_date
from ordersieve.operators.as_of import join_as_of
from ordersieve.operators.id_set import count_ids
from ordersieve.plans.together import run_together
from ordersieve.sources import schemas
from ordersieve.sources.csv_lines import parse_lines
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import new_workspace_folder, stage


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order id, chosen deterministically even when duplicates differ."""
    return orders.deduplicate(read_table(spark, data_dir, "raw_orders"))


def rejected_bad_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders rejected for an invalid amount, with the reason, so they can be fixed upstream."""
    return orders.get_bad_amount_orders(dedup_orders(spark, data_dir))


def rejected_bad_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders rejected for an unparseable timestamp, preserving the original string."""
    return orders.get_bad_timestamp_orders(dedup_orders(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed orders that pass every rule and feed all downstream reports."""
    return Shop.from_parquet(spark, data_dir).clean_orders


def orphan_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine valid orders with no matching customer as CSV and return the quarantined rows."""
    orphans = Shop.from_parquet(spark, data_dir).orphan_orders
    return quarantine_orphans(
        orphans, output_dir or new_workspace_folder(spark, "quarantine")
    )


def tag_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every raw order row with its cleaning outcome, so counts can be traced back to rows."""
    return Shop.from_parquet(spark, data_dir).tagged_orders


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record with the latest signup date for each customer."""
    return Shop.from_parquet(spark, data_dir).customers


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's dated records as a version history, including those dropped by cleaning."""
    return customers.build_customer_history(
        read_table(spark, data_dir, "raw_customers")
    )


def customer_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean orders to customer details as of the order date, so later signups do not change past orders."""
    shop = Shop.from_parquet(spark, data_dir)
    customer_country = F.col("country").alias("customer_country")
    versions_df = customers.build_customer_history(shop.raw_customers).select(
        "customer_id", "valid_from", "name", customer_country
    )
    orders_df = shop.clean_orders.select("order_id", "customer_id", "amount", "ts")
    return join_as_of(
        orders_df,
        versions_df,
        "customer_id",
        utc_date(F.col("ts")),
        "order_id",
        shaped_like=shop.raw_orders,
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of input, removed and remaining row counts. Raises if they do not reconcile."""
    shop = Shop.from_parquet(spark, data_dir)
    metrics = accounting.quality_figures(shop, shop.judged_orders)
    report_df = create_dataframe(
        spark, [tuple(metrics.values())], ", ".join(f"{name} long" for name in metrics)
    )
    return report_df.withColumn("reconciled", F.lit(True))


def waterfall_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and amount removed by each rule, per country. Raises if the counts do not reconcile."""
    shop = Shop.from_parquet(spark, data_dir)
    return accounting.build_cleaning_waterfall(
        shop.raw_orders, shop.judged_orders, "country"
    )


def ingest_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into typed order rows without dropping malformed records."""
    return parse_lines(
        read_table(spark, data_dir, "order_csv_lines"), schemas.ORDERS_SCHEMA
    )


def ingest_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into typed customer rows, preserving names exactly as written."""
    return parse_lines(
        read_table(spark, data_dir, "customer_csv_lines"), schemas.CUSTOMERS_SCHEMA
    )


def csv_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw CSV data, quarantine orphan orders and return reconciled row counts."""
    shop = Shop.from_frames(
        raw_orders=ingest_order_csv(spark, data_dir),
        raw_customers=ingest_customer_csv(spark, data_dir).select("customer_id"),
    ).staged(["raw_orders", "raw_customers"])
    classified_orders = stage(orders.typed(shop.judged_orders), "judged-orders")
    order_counts, customer_counts = run_together(
        spark,
        partial(accounting.count_orders, shop.raw_orders, classified_orders),
        partial(count_ids, shop.raw_customers, "customer_id"),
    )
    quarantine_orphans(
        orders.filter_by_outcome(classified_orders, orders.ORPHAN),
        output_dir or new_workspace_folder(spark, "quarantine"),
    )
    metrics = {
        "orders_start": order_counts.start,
        **{outcome: getattr(order_counts, outcome) for outcome in orders.OUTCOMES},
        "customers_start": customer_counts.rows,
        "customer_dupes": customer_counts.repeats,
        "clean_customers": customer_counts.distinct,
    }
    return create_dataframe(spark, metrics.items(), "item string, n long")
