"""Denormalized table of clean orders that downstream queries can use without cleaning or joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.shop import Shop
from ordersieve.functions.times import utc_month
from ordersieve.sources.partitioned import overwrite_table

ENRICHED_FOLDER = "enriched_orders"


def enrich_orders(shop: Shop) -> DataFrame:
    """Return one row per clean order, with its month, customer attributes and product category, if any."""
    orders_df = shop.clean_orders_with(
        "name", F.col("country").alias("customer_country"), "signup_date"
    )
    return shop.join_products(orders_df, "left", "category").select(
        *shop.raw_orders.columns,
        utc_month(F.col("ts")).alias("order_month"),
        "name",
        "customer_country",
        "signup_date",
        "category",
    )


def publish_by_month(enriched_orders: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the table under ``output_dir``, partitioned by month, and read it back."""
    path = f"{output_dir}/{ENRICHED_FOLDER}"
    overwrite_table(enriched_orders, path, "order_month")
    return (
        enriched_orders.sparkSession.read.schema(enriched_orders.schema)
        .parquet(path)
        .select(*enriched_orders.columns)
    )
