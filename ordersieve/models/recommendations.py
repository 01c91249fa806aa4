"""Recommend products based on each customer's category affinity.

A product's score is the probability that the customer's next new product comes from its category,
times its share of that category's buyers. Each customer's history is smoothed with a global prior,
so that a short history still gives sensible recommendations.

To avoid a cross join of customers with the catalogue, products are ranked by popularity in candidate
pools: one per category and one global pool. Under this score, the best products are always among
the top-ranked unpurchased products in the pools that the customer has bought from.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.times import utc_midnight
from ordersieve.operators.lookup import join_dimension
from ordersieve.operators.ordered_scan import scan_in_order
from ordersieve.operators.ranking import top_per_group
from ordersieve.sources.workspace import pin, stage

CANDIDATE_POOL_COLUMNS = ("whole_shop", "first_slot", "last_slot")
# Weight of the global prior, as a pseudocount of products in the customer's history.
PRIOR_PRODUCTS = 2
CANDIDATES_PER_TASK = 2_000_000


def recommend(catalogued_orders: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, using only orders before ``cutoff``."""
    training_orders = catalogued_orders.filter(F.col("ts") < utc_midnight(cutoff))
    purchases = stage(
        training_orders.select("customer_id", "product_id", "category").distinct(),
        "purchases",
    )
    purchase_count = purchases.count()
    slots = stage(_slots(purchases, purchase_count), "shelf-slots")

    # Each purchase generates up to ``count`` candidates from each of two pools, but only after the shuffle.
    # Adaptive execution would size partitions by the purchases alone, so set the partition count explicitly.
    num_partitions = max(
        2 * count * purchase_count // CANDIDATES_PER_TASK + 1,
        purchases.sparkSession.sparkContext.defaultParallelism,
    )
    # The catalogue size bounds a customer's distinct products, so all later steps can share one partitioning.
    purchase_slots = join_dimension(
        purchases, slots, "product_id", "inner", spread_by="customer_id"
    ).repartition(num_partitions, "customer_id")
    customer_pools = purchase_slots.groupBy("customer_id", *CANDIDATE_POOL_COLUMNS).agg(
        F.collect_list("slot").alias("bought")
    )
    num_purchased = F.size("bought")
    weight = F.when(F.col("whole_shop"), PRIOR_PRODUCTS).otherwise(num_purchased)
    total_weight = F.sum(weight).over(Window.partitionBy("customer_id"))
    top_slots = F.sequence(
        "first_slot",
        F.least("last_slot", F.col("first_slot") + num_purchased + (count - 1)),
    )
    affinities = customer_pools.withColumns(
        {
            "own_taste": F.when(F.col("whole_shop"), 0).otherwise(num_purchased)
            / total_weight,
            "shop_taste": PRIOR_PRODUCTS / total_weight,
        }
    )
    unpurchased_slot = F.explode(
        F.slice(F.array_except(top_slots, "bought"), 1, count)
    ).alias("slot")
    candidate_slots = affinities.select(
        "customer_id", "own_taste", "shop_taste", unpurchased_slot
    )

    product_lookup = slots.drop(*CANDIDATE_POOL_COLUMNS)
    candidates = join_dimension(
        candidate_slots, product_lookup, "slot", "inner", spread_by="customer_id"
    )
    score = F.col("own_taste") * F.col("shelf_share") + F.col("shop_taste") * F.col(
        "shop_share"
    )
    scored = candidates.groupBy("customer_id", "product_id").agg(
        F.max(score).alias("score")
    )
    recommendations = top_per_group(
        scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], count
    )
    return recommendations.select("customer_id", "place", "product_id", "score")


def _slots(purchases: DataFrame, total: int) -> DataFrame:
    """Rank each purchased product in its category pool and the global pool, numbering slots across all pools."""
    products = purchases.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    exploded = products.withColumn("whole_shop", F.explode(F.lit([False, True])))
    pool_entries = pin(
        exploded.withColumn(
            "shelf",
            F.struct("whole_shop", F.when(~F.col("whole_shop"), F.col("category"))),
        )
    )
    sort_keys = [F.col("shelf"), -F.col("buyers"), F.col("product_id")]
    ranked = scan_in_order(pool_entries, [], sort_keys, totals={"slot": F.lit(1)})
    pool_stats = ranked.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    return ranked.join(pool_stats, "shelf").select(
        "slot",
        "product_id",
        *CANDIDATE_POOL_COLUMNS,
        (F.col("buyers") / F.col("shelf_buyers")).alias("shelf_share"),
        (F.col("buyers") / total).alias("shop_share"),
    )
