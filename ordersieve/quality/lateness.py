"""Delivery lag between order placement and arrival in the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import from_cents, safe_divide, to_cents

LAG_THRESHOLDS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
    "month": timedelta(days=30),
    "year": timedelta(days=365),
}


def compute_completeness(deliveries: DataFrame) -> DataFrame:
    """Return the count and revenue of clean feed orders sent within each lag threshold, with their shares of the total."""
    lags_df = deliveries.select(
        (F.unix_micros("sent_at") - F.unix_micros("ts")).alias("lag"),
        to_cents(F.col("amount")).alias("cents"),
    )
    threshold_metrics = []
    for name, threshold in LAG_THRESHOLDS.items():
        is_on_time = F.col("lag") <= threshold // timedelta(microseconds=1)
        orders = F.count_if(is_on_time)
        cents = F.coalesce(F.sum(F.when(is_on_time, F.col("cents"))), F.lit(0))
        threshold_metrics.append(
            F.struct(
                F.lit(name).alias("wait"),
                orders.alias("orders"),
                from_cents(cents).alias("revenue"),
                safe_divide(orders, F.count("*")).alias("order_share"),
                safe_divide(cents, F.sum("cents")).alias("revenue_share"),
            )
        )
    return lags_df.agg(F.array(*threshold_metrics).alias("lines")).select(
        F.inline("lines")
    )
