"""Multidimensional revenue breakdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.bitmaps import bitmap_agg, block_index
from ordersieve.functions.money import from_cents, safe_divide, to_cents
from ordersieve.functions.times import utc_date
from ordersieve.reports.revenue import order_count, revenue

# The bit each dimension sets in the ``total_level`` grouping id when it is rolled up.
CUBE_LEVELS = {"order_year": 4, "country": 2, "category": 1}


def build_revenue_cube(catalogued_orders: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and distinct customers by year, country and category, with all subtotals.

    ``DataFrame.cube`` would shuffle each customer once per grouping set for the distinct count. Instead,
    customer ids are encoded as bitmaps and the small partial aggregates are repartitioned by block
    first, so all eight grouping sets are computed within each partition.
    """
    base_df = catalogued_orders.groupBy(
        block_index("customer_id").alias("block"),
        F.year(utc_date(F.col("ts"))).alias("order_year"),
        "country",
        "category",
    ).agg(
        F.sum(to_cents(F.col("amount"))).alias("cents"),
        order_count(),
        bitmap_agg("customer_id").alias("buyers"),
    )
    level = F.col("total_level")
    grouping_columns = {
        name: F.when(level.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_LEVELS.items()
    }
    block_totals_df = (
        base_df.repartition("block")
        .withColumn("total_level", F.explode(F.lit(list(range(2 ** len(CUBE_LEVELS))))))
        .withColumns(grouping_columns)
        .groupBy("block", level, *CUBE_LEVELS)
        .agg(
            F.sum("cents").alias("cents"),
            F.sum("orders").alias("orders"),
            F.bit_or("buyers").alias("buyers"),
        )
    )
    return block_totals_df.groupBy(level, *CUBE_LEVELS).agg(
        from_cents(F.sum("cents")).alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum(F.bit_count("buyers")).alias("customers"),
    )


def cross_border(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by customer and order country, with each pair's share of the ``customer_country`` total."""
    pairs_df = orders.groupBy(
        "customer_country", F.col("country").alias("order_country")
    ).agg(order_count(), revenue())
    customer_country_revenue = F.sum("revenue").over(
        Window.partitionBy("customer_country")
    )
    return pairs_df.withColumn(
        "share", safe_divide(F.col("revenue"), customer_country_revenue)
    )
