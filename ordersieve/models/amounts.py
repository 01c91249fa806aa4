"""Estimate an order's amount from its product and customer.

The estimate is the list price multiplied by a product factor and a customer factor. Each factor is
the median residual from the preceding steps, shrunk towards 1 when there are few orders. Medians
minimise the absolute error and are robust to outliers such as mistyped amounts.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.cleaning.orders import deduplicate, typed
from ordersieve.cleaning.shop import Shop
from ordersieve.functions.money import is_valid_amount, to_money
from ordersieve.functions.times import is_valid_timestamp, utc_midnight
from ordersieve.operators.lookup import LookupJoin
from ordersieve.sources.workspace import stage

# Residuals are bucketed in 1% steps. Amounts span a few thousand buckets, which bounds each window's size.
LOG_STEP = 0.01
PRIOR_ORDERS = 2


def estimate_amounts(shop: Shop, cutoff: date) -> DataFrame:
    """Train on clean orders before ``cutoff`` and estimate amounts for missing and holdout orders.

    ``missing`` orders have a null amount but are otherwise clean. ``holdout`` orders are the clean
    orders on or after the cutoff; their actual amounts are used to evaluate the estimates.
    """
    orders = stage(_select_candidate_orders(shop, cutoff), "orders")
    is_training = (F.col("kind") == "training") & (F.col("amount") > 0)
    baseline = _compute_median_residuals(
        orders.filter(is_training).withColumn("log_estimate", F.lit(0.0)), "kind"
    ).first()
    log_list_price = F.log(to_money(F.col("unit_price")))
    fitted = orders.withColumn(
        "log_estimate",
        F.coalesce(log_list_price, F.lit(baseline.median if baseline else 0.0)),
    )

    for key in ("product_id", "customer_id"):
        effect = (
            F.col("median") * F.col("examples") / (F.col("examples") + PRIOR_ORDERS)
        )
        effects = stage(
            _compute_median_residuals(fitted.filter(is_training), key).select(
                key, effect.alias("effect")
            ),
            "effects",
        )
        joined = LookupJoin.measure(orders, effects, key).join(
            fitted, effects, "left", spread_by="order_id"
        )
        adjusted_estimate = F.col("log_estimate") + F.coalesce("effect", F.lit(0.0))
        fitted = joined.withColumn("log_estimate", adjusted_estimate).drop("effect")
    predictions = fitted.filter(F.col("kind") != "training")
    return predictions.select(
        "order_id", "kind", "amount", F.exp("log_estimate").alias("estimate")
    )


def _select_candidate_orders(shop: Shop, cutoff: date) -> DataFrame:
    amount = F.col("amount")
    eligible = deduplicate(shop.raw_orders).filter(
        (amount.isNull() | is_valid_amount(amount)) & is_valid_timestamp(F.col("ts"))
    )
    kind = (
        F.when(amount.isNull(), "missing")
        .when(F.col("ts") >= utc_midnight(cutoff), "holdout")
        .otherwise("training")
    )
    orders = typed(eligible).select(
        "order_id", "customer_id", "product_id", "amount", kind.alias("kind")
    )
    return shop.join_products(shop.of_known_customers(orders), "left", "unit_price")


def _compute_median_residuals(training_df: DataFrame, key: str) -> DataFrame:
    residual_bucket = (
        F.rint((F.log("amount") - F.col("log_estimate")) / LOG_STEP)
        .cast("int")
        .alias("step")
    )
    cumulative_window = Window.partitionBy(key).orderBy("step")
    partition_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        training_df.groupBy(key, residual_bucket)
        .count()
        .withColumns(
            {
                "reached": F.sum("count").over(cumulative_window),
                "examples": F.sum("count").over(partition_window),
            }
        )
        .filter(F.col("reached") * 2 >= F.col("examples"))
        .groupBy(key, "examples")
        .agg((F.min("step") * LOG_STEP).alias("median"))
    )
