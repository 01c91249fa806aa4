"""Summaries of records excluded by cleaning or from the standard reports, to help fix the source data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.orders import VALUE_COLUMNS
from ordersieve.functions.money import safe_divide, total
from ordersieve.functions.times import parse_timestamp, utc_date

PRIOR_DAYS = 28


def find_conflicting_duplicates(raw_orders: DataFrame) -> DataFrame:
    """Return the order ids with conflicting duplicate rows, along with the columns that differ."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    versions_df = (
        raw_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", *VALUE_COLUMNS)
        .count()
    )
    return (
        versions_df.groupBy("order_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(
                ",", *[F.when(has_conflict(name), name) for name in VALUE_COLUMNS]
            ).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def compute_daily_reject_rates(
    raw_orders: DataFrame, clean_orders: DataFrame
) -> DataFrame:
    """Compute each day's reject rate alongside the rate for the preceding 28 days.

    A day's reject count is its raw rows minus its clean orders. Rows with an unparseable timestamp are
    grouped under a null date. Daily counts are exploded onto the following days, which avoids an
    unpartitioned window over all dates.
    """
    row_count = F.count("*")
    raw_counts_df = raw_orders.groupBy(utc_date(parse_timestamp(F.col("ts")))).agg(
        row_count, row_count
    )
    clean_counts_df = clean_orders.groupBy(utc_date(F.col("ts"))).agg(
        F.lit(0), -row_count
    )
    daily_df = raw_counts_df.union(clean_counts_df).toDF("day", "rows", "rejects")
    is_same_day = F.col("days_later") == 0

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    return (
        daily_df.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(PRIOR_DAYS)))
        )
        .filter(is_same_day | F.col("day").isNotNull())
        .groupBy(F.date_add("day", "days_later").alias("order_date"))
        .agg(
            sum_if("rows", is_same_day).alias("row_count"),
            sum_if("rejects", is_same_day).alias("rejected"),
            safe_divide(
                sum_if("rejects", is_same_day), sum_if("rows", is_same_day)
            ).alias("reject_rate"),
            safe_divide(
                sum_if("rejects", ~is_same_day), sum_if("rows", ~is_same_day)
            ).alias("prior_rate"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def find_missing_customers(orphan_orders: DataFrame) -> DataFrame:
    """Return the quarantined order count and revenue for each unknown customer id."""
    return orphan_orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        total("amount").alias("held_revenue"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def find_unknown_products(uncatalogued_orders: DataFrame) -> DataFrame:
    """Return the order count, distinct customer count and revenue for each product id missing from the catalogue."""
    return uncatalogued_orders.groupBy("product_id").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        total("amount").alias("revenue"),
    )
