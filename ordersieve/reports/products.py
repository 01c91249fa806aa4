"""Product reports, computed from clean orders enriched with their catalogue ``category``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.cleaning.orders import chronological_ordering
from ordersieve.functions.money import from_cents, safe_divide, to_cents
from ordersieve.functions.times import utc_date, utc_month
from ordersieve.operators.clipping import sigma_clip
from ordersieve.operators.cooccurrence import count_pairs
from ordersieve.operators.ordered_scan import scan_in_order
from ordersieve.operators.pagerank import pagerank
from ordersieve.operators.ranking import top_per_group
from ordersieve.reports.revenue import revenue
from ordersieve.sources.workspace import stage


def top_per_category(catalogued_orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` products by revenue for each month and category, with their share of the group's revenue."""
    group_keys = ["order_month", "category"]
    totals_df = catalogued_orders.groupBy(
        utc_month(F.col("ts")).alias("order_month"), "category", "product_id"
    ).agg(revenue())
    shares_df = totals_df.withColumn(
        "share",
        safe_divide(
            F.col("revenue"), F.sum("revenue").over(Window.partitionBy(*group_keys))
        ),
    )
    top_df = top_per_group(
        shares_df, group_keys, [F.desc("revenue"), F.asc("product_id")], top_n
    )
    return top_df.select(*group_keys, "place", "product_id", "revenue", "share")


def find_copurchased_pairs(
    catalogued_orders: DataFrame, min_baskets: int = 2
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A basket is the set of products one customer bought on one day, so its size is bounded by the catalogue size.
    """
    baskets_df = stage(
        catalogued_orders.groupBy(
            "customer_id", utc_date(F.col("ts")).alias("order_date")
        ).agg(F.sort_array(F.collect_set("product_id")).alias("items")),
        "baskets",
    )
    pairs_df = (
        count_pairs(baskets_df)
        .toDF("product_a", "product_b", "baskets")
        .filter(F.col("baskets") >= min_baskets)
    )
    item_counts_df = stage(
        baskets_df.select(F.explode("items").alias("item")).groupBy("item").count(),
        "basket-counts",
    )
    lift = (
        F.col("baskets") / F.col("baskets_a") * baskets_df.count() / F.col("baskets_b")
    )
    return (
        pairs_df.join(item_counts_df.toDF("product_a", "baskets_a"), "product_a")
        .join(item_counts_df.toDF("product_b", "baskets_b"), "product_b")
        .select(*pairs_df.columns, lift.alias("lift"))
    )


def compute_product_pagerank(
    catalogued_orders: DataFrame,
    products: DataFrame,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Compute PageRank for every product, using edges from each purchase to the same customer's next purchase."""
    transitions_df = scan_in_order(
        catalogued_orders.select("order_id", "customer_id", "ts", "product_id"),
        keys=["customer_id"],
        order_by=chronological_ordering(),
        previous={"source": F.col("product_id")},
        shaped_like=shaped_like,
    )
    edges_df = (
        transitions_df.filter(F.col("source") != F.col("product_id"))
        .groupBy("source", F.col("product_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(products.select("product_id"), edges_df).withColumnRenamed(
        "node", "product_id"
    )


def clipped_order_value(
    catalogued_orders: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Compute the mean amount per category after iterative sigma clipping has removed all outliers."""
    amounts_df = catalogued_orders.select(
        "category", to_cents(F.col("amount")).alias("cents")
    )
    return sigma_clip(amounts_df, "category", "cents", num_stddevs).select(
        "category",
        F.col("rows").alias("orders"),
        F.col("kept").alias("kept_orders"),
        (F.col("mean") / 100).alias("clipped_mean"),
        from_cents(F.col("largest")).alias("max_kept"),
    )
