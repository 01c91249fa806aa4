"""Approximate aggregates from mergeable sketches. Only the sketches are shuffled, not the underlying orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.times import utc_month
from ordersieve.reports.revenue import order_count

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_buyers(clean_orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country and month, merging the monthly sketches for year-to-date counts."""
    monthly_df = clean_orders.groupBy(
        "country", utc_month(F.col("ts")).alias("order_month")
    ).agg(
        order_count(),
        F.hll_sketch_agg("customer_id", SKETCH_LOG_REGISTERS).alias("sketch"),
    )
    ytd_window = Window.partitionBy("country", F.year("order_month")).orderBy(
        "order_month"
    )
    return monthly_df.withColumns(
        {
            "buyers": F.hll_sketch_estimate("sketch"),
            "buyers_year_to_date": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(ytd_window)
            ),
        }
    ).drop("sketch")


def estimate_amount_quantiles(clean_orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per country. Each estimate is an observed amount."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles_df = clean_orders.groupBy("country").agg(
        order_count(), estimates.alias("estimates")
    )
    return quantiles_df.select(
        "country",
        "orders",
        *[
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(QUANTILES)
        ],
    )
