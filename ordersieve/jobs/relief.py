"""Benchmark the effect of salting hot keys on skew in the order-customer join."""

import time
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.shop import Shop
from ordersieve.errors import ReconciliationError
from ordersieve.operators.lookup import LookupJoin
from ordersieve.operators.skew import SLICES_PER_PARTITION
from ordersieve.plans.comparison import compute_task_skew
from ordersieve.plans.together import run_together
from ordersieve.reports.revenue import order_count, revenue
from ordersieve.session import job_label, scoped_settings
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.workspace import pin, stage

SKEW_BENCHMARK_PARTITIONS = 200
RUN_METRICS_SCHEMA = "run string, orders long, revenue decimal(18,2), median_rows double, max_rows long, seconds double"


def fixed_shuffle_config(num_partitions: int) -> dict[str, int | bool]:
    """Return Spark settings that force every join to shuffle into exactly ``num_partitions`` partitions."""
    return {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


@dataclass(frozen=True)
class CustomerJoinInputs:
    """Clean ``orders`` and customer countries (``homes``), staged so that cleaning does not dominate the timings."""

    orders: DataFrame
    homes: DataFrame
    preparation_seconds: float

    @classmethod
    def prepare(cls, shop: Shop) -> Self:
        """Clean and stage both sides of the join once."""
        start_time = time.perf_counter()
        countries = shop.customers.select(
            "customer_id", F.col("country").alias("customer_country")
        )
        jobs = partial(
            stage, shop.clean_orders.drop("product_id", "ts"), "orders"
        ), partial(stage, countries, "homes")
        return cls(
            *run_together(countries.sparkSession, *jobs),
            time.perf_counter() - start_time,
        )

    def joined(self, lookup: LookupJoin) -> DataFrame:
        """Join each order to its ``customer_country`` using the given join strategy."""
        return lookup.join(self.orders, self.homes, "inner", spread_by="order_id")

    def plain_and_spread(self, num_partitions: int) -> dict[str, DataFrame]:
        """Return the join ``before`` and ``after`` salting keys that would fill a large share of a partition.

        Hot keys are found by exact counts. There are fewer than ``SLICES_PER_PARTITION`` of them per partition.
        """
        rows_per_bucket = (
            self.orders.count() // (num_partitions * SLICES_PER_PARTITION) + 1
        )
        salt_buckets = (
            F.ceil(F.count("*") / rows_per_bucket).cast("int").alias("slices")
        )
        hot_keys = pin(
            self.orders.groupBy("customer_id")
            .agg(salt_buckets)
            .filter(F.col("slices") > 1)
        )
        unsalted = LookupJoin("customer_id")
        salted = LookupJoin("customer_id", hot_keys=hot_keys)
        return {"before": self.joined(unsalted), "after": self.joined(salted)}


def measure_skew_mitigation(
    join_inputs: CustomerJoinInputs, num_partitions: int = SKEW_BENCHMARK_PARTITIONS
) -> DataFrame:
    """Return ``RUN_METRICS_SCHEMA`` rows for the join before and after salting.

    Joined orders are counted per task. Each variant runs twice, and only the second run is timed.
    Raises ``ReconciliationError`` if the variants differ in revenue per customer country.
    """
    spark = join_inputs.orders.sparkSession
    rows = []
    results = []
    for run, joined in join_inputs.plain_and_spread(num_partitions).items():
        task_id = F.spark_partition_id().alias("task")
        by_task = joined.groupBy(task_id, "customer_country").agg(
            order_count(), revenue()
        )
        with job_label(spark, f"relief, {run}"), scoped_settings(
            spark, fixed_shuffle_config(num_partitions)
        ):
            by_task.write.format("noop").mode("append").save()
            start_time = time.perf_counter()
            totals = stage(
                by_task.coalesce(spark.sparkContext.defaultParallelism), "task-totals"
            )
            seconds = time.perf_counter() - start_time
        total_orders, total_revenue = totals.agg(
            F.sum("orders"), revenue("revenue")
        ).first()
        rows.append(
            (
                run,
                total_orders or 0,
                total_revenue,
                *compute_task_skew(
                    totals.groupBy("task").sum("orders"), num_partitions
                ),
                seconds,
            )
        )
        results.append(totals.groupBy("customer_country").agg(revenue("revenue")))
    before, after = results
    if not before.exceptAll(after).union(after.exceptAll(before)).isEmpty():
        raise ReconciliationError(
            "spreading the busiest accounts has changed the revenue of a customer country"
        )
    return create_dataframe(spark, rows, RUN_METRICS_SCHEMA)
