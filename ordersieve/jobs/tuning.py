"""Five tuning benchmarks on a shop's orders: join strategy, partition count, skew, caching and UDFs.

The same variants are compared at every data size. Only the partition counts scale with the input.
"""

from pyspark.sql import DataFrame

from ordersieve.cleaning.shop import Shop
from ordersieve.functions.labels import make_size_rule
from ordersieve.jobs.relief import CustomerJoinInputs, fixed_shuffle_config
from ordersieve.operators.lookup import LookupJoin
from ordersieve.operators.skew import SAMPLE_SEED
from ordersieve.plans.comparison import Variant
from ordersieve.plans.sizing import fits_broadcast
from ordersieve.reports import revenue, sizes
from ordersieve.sources.workspace import stage

ORDERS_PER_TASK = 2_000_000
# Over-partitioned variants use this multiple of the partition count that the input needs.
OVERPARTITION_FACTOR = 8
# This many orders are enough to compile a variant's code, regardless of dataset size.
WARM_UP_ORDERS = 600_000

Variants = dict[str, Variant]


def build_standard_comparisons(shop: Shop) -> dict[str, Variants]:
    """Build ``before`` and ``after`` variants for each tuning option, plus a ``broadcast`` variant for joins.

    Only the caching comparison starts from the raw tables, because it measures the cost of repeated cleaning.
    """
    join_inputs = CustomerJoinInputs.prepare(shop)
    num_partitions = max(
        join_inputs.orders.sparkSession.sparkContext.defaultParallelism,
        join_inputs.orders.count() // ORDERS_PER_TASK,
    )
    joins = join_inputs.plain_and_spread(num_partitions * OVERPARTITION_FACTOR)
    customer_totals = revenue.aggregate_revenue_by_customer(
        join_inputs.orders,
        join_inputs.homes.withColumnRenamed("customer_country", "country"),
    )
    preaggregated = revenue.aggregate_revenue_by_customer_country(customer_totals)
    return {
        "joining": _build_join_variants(
            join_inputs, joins["after"], preaggregated, num_partitions
        ),
        "partition_count": _build_partition_variants(preaggregated, num_partitions),
        "skew": _build_skew_variants(joins, num_partitions * OVERPARTITION_FACTOR),
        "reuse": _build_cache_variants(shop),
        "custom_code": _build_udf_variants(join_inputs.orders),
    }


def build_warm_up_comparisons(shop: Shop) -> dict[str, Variants] | None:
    """Build the same variants on a sample of about ``WARM_UP_ORDERS`` orders, for untimed runs only.

    Returns None if the dataset has at most ``WARM_UP_ORDERS`` orders.
    """
    row_count = shop.raw_orders.count()
    if row_count <= WARM_UP_ORDERS:
        return None
    orders = stage(
        shop.raw_orders.sample(fraction=WARM_UP_ORDERS / row_count, seed=SAMPLE_SEED),
        "warm-up-orders",
    )
    customers = stage(
        shop.raw_customers.join(orders, "customer_id", "left_semi"), "warm-up-customers"
    )
    return build_standard_comparisons(
        shop.from_frames(
            raw_orders=orders, raw_customers=customers, products=shop.products
        )
    )


def _revenue_by_customer_country(joined: DataFrame) -> list[DataFrame]:
    return [joined.groupBy("customer_country").agg(revenue.revenue())]


def _build_join_variants(
    match: CustomerJoinInputs,
    salted: DataFrame,
    preaggregated: DataFrame,
    num_partitions: int,
) -> Variants:
    settings = fixed_shuffle_config(num_partitions)
    broadcast_join = match.joined(LookupJoin("customer_id", broadcast=True))
    broadcast_queries = (
        _revenue_by_customer_country(broadcast_join)
        if fits_broadcast(match.homes)
        else []
    )
    return {
        "before": Variant(
            "salted sort-merge join of every order",
            _revenue_by_customer_country(salted),
            settings,
        ),
        "after": Variant(
            "sort-merge join of totals per customer", [preaggregated], settings
        ),
        "broadcast": Variant(
            "broadcast join of every order", broadcast_queries, settings
        ),
    }


def _build_partition_variants(query: DataFrame, num_partitions: int) -> Variants:
    overpartition_count = num_partitions * OVERPARTITION_FACTOR
    return {
        "before": Variant(
            f"{overpartition_count} shuffle partitions",
            [query],
            fixed_shuffle_config(overpartition_count),
        ),
        "after": Variant(
            f"{num_partitions} shuffle partitions, to fit the input and the cores",
            [query],
            fixed_shuffle_config(num_partitions),
        ),
    }


def _build_skew_variants(joins: dict[str, DataFrame], num_partitions: int) -> Variants:
    descriptions = {
        "before": "each customer's orders in one task",
        "after": "the busiest accounts salted over many tasks",
    }
    return {
        name: Variant(
            descriptions[name],
            _revenue_by_customer_country(joined),
            fixed_shuffle_config(num_partitions),
            shuffled=joined,
        )
        for name, joined in joins.items()
    }


def _build_cache_variants(shop: Shop) -> Variants:
    recent_orders = revenue.filter_orders_since(shop.catalogued_orders).select(
        "category", "ts", "amount"
    )
    queries = [
        revenue.by_category(recent_orders),
        revenue.count_by_month(recent_orders),
    ]
    return {
        "before": Variant("two answers, each cleaning the orders", queries),
        "after": Variant("two answers from one cache", queries, cached=recent_orders),
    }


def _build_udf_variants(orders: DataFrame) -> Variants:
    labelled_orders = sizes.label_orders(orders, make_size_rule())
    return {
        "before": Variant(
            "size labels from a Python rule", [labelled_orders.groupBy("size").count()]
        ),
        "after": Variant(
            "size labels from a built-in expression",
            [sizes.count_orders_by_size(orders)],
        ),
    }
