"""Data quality queries over the Parquet tables in ``data_dir``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordersieve.cleaning.orders import deduplicate, get_bad_timestamp_orders
from ordersieve.cleaning.shop import Shop
from ordersieve.operators.frequent import find_frequent_values
from ordersieve.quality import (
    anomalies,
    drift,
    gate,
    identity,
    lateness,
    profiles,
    rejects,
    repairs,
)
from ordersieve.sources import schemas
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import new_workspace_folder

MATCH_KEYS = ("customer_id", "product_id", "country")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and the maximum string length for every column of the three raw tables."""
    table_profiles = [
        profiles.profile_columns(read_table(spark, data_dir, name), name)
        for name in schemas.RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, table_profiles)


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew on the grouping and join keys of the raw orders."""
    return profiles.profile_skew(
        read_table(spark, data_dir, "raw_orders"), ["order_id", *MATCH_KEYS]
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find approximate hot keys among customers, products and countries, as a cheap check before a large run."""
    return find_frequent_values(
        read_table(spark, data_dir, "raw_orders"), MATCH_KEYS, share, error=share / 10
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and field counts of each input CSV file before it is loaded."""
    orders_df = profiles.audit_files(
        read_table(spark, data_dir, "order_csv_lines"), "orders", schemas.ORDERS_SCHEMA
    )
    customers_df = profiles.audit_files(
        read_table(spark, data_dir, "customer_csv_lines"),
        "customers",
        schemas.CUSTOMERS_SCHEMA,
    )
    return orders_df.unionByName(customers_df)


def conflicting_order_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids with conflicting duplicates, where deduplication loses information."""
    return rejects.find_conflicting_duplicates(
        read_table(spark, data_dir, "raw_orders")
    )


def daily_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's reject rate with the preceding four weeks to detect upstream failures."""
    shop = Shop.from_parquet(spark, data_dir)
    return rejects.compute_daily_reject_rates(shop.raw_orders, shop.clean_orders)


def missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown customer ids in quarantined orders, with the quarantined revenue for each."""
    return rejects.find_missing_customers(
        Shop.from_parquet(spark, data_dir).orphan_orders
    )


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean revenue excluded from category reports because the product is not in the catalogue."""
    shop = Shop.from_parquet(spark, data_dir)
    return rejects.find_unknown_products(
        shop.of_known_customers(shop.join_products(shop.valid_orders, "left_anti"))
    )


def orders_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who ordered before their cleaned signup date, which distorts signup-year reports."""
    shop = Shop.from_parquet(spark, data_dir)
    return anomalies.find_orders_before_signup(
        shop.valid_orders, shop.raw_customers, shaped_like=shop.raw_orders
    )


def suspected_double_orders(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find orders likely submitted twice under different ids, which deduplication cannot detect."""
    shop = Shop.from_parquet(spark, data_dir)
    candidates_df = anomalies.find_double_submissions(
        shop.valid_orders, within_seconds, shaped_like=shop.rough_orders
    )
    return shop.of_known_customers(candidates_df)


def amount_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10
) -> DataFrame:
    """Find amounts that are implausibly high for their product, such as cents entered as whole currency units."""
    return anomalies.amount_outliers(
        Shop.from_parquet(spark, data_dir).clean_orders, factor
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that belong to one person by transitively matching registration details."""
    return identity.resolve_identities(read_table(spark, data_dir, "raw_customers"))


def partition_balance(
    spark: SparkSession, data_dir: str, partitions: int = 200
) -> DataFrame:
    """Report the median and maximum partition sizes that shuffling the raw orders by each key would produce."""
    return profiles.profile_partitions(
        read_table(spark, data_dir, "raw_orders"), ["order_id", *MATCH_KEYS], partitions
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lower-case and padded country codes, with the revenue recorded under each variant."""
    return repairs.country_spellings(Shop.from_parquet(spark, data_dir).clean_orders)


def repairable_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders rejected for a timestamp that parses in another format, with the proposed correction."""
    return repairs.find_repairable_timestamps(
        get_bad_timestamp_orders(deduplicate(read_table(spark, data_dir, "raw_orders")))
    )


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's revenue completeness at each lag threshold, to decide when a metric can be published."""
    feed_df = read_table(spark, data_dir, "order_feed")
    return lateness.compute_completeness(
        Shop.from_parquet(spark, data_dir).clean_deliveries(feed_df)
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the feed's amount, product and country distributions relative to the export."""
    return drift.build_drift_report(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "order_feed"),
    )


def input_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: list[gate.Rule] | None = None,
) -> DataFrame:
    """Validate the export against ``rules`` or the standard rules, and persist the results and violating rows."""
    tables = {name: read_table(spark, data_dir, name) for name in schemas.RAW_TABLES}
    quality_gate = gate.QualityGate(
        spark, output_dir or new_workspace_folder(spark, "gate")
    )
    return quality_gate.check(
        data_dir, tables, gate.standard_rules() if rules is None else rules
    )
