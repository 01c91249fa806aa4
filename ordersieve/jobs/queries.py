"""Jobs that read the Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.cleaning.shop import Shop, ColumnarShopDataset
from ordersieve.jobs.generate import DEFAULT_SEED, generate_messy_shop
from ordersieve.jobs.relief import (
    SKEW_BENCHMARK_PARTITIONS,
    CustomerJoinInputs,
    measure_skew_mitigation,
)
from ordersieve.jobs.tuning import build_standard_comparisons, build_warm_up_comparisons
from ordersieve.plans.comparison import compare
from ordersieve.reports.publish import publish
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import new_workspace_folder


def generate_messy_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a synthetic CSV export the size of the real one for load testing, and return its raw orders."""
    shop = generate_messy_shop(
        spark, read_table(spark, data_dir, "raw_orders").count(), seed
    )
    shop.to_csv(output_dir or new_workspace_folder(spark, "export"))
    return shop.raw_orders


def tuning_comparison(spark: SparkSession, data_dir: str, runs: int = 1) -> DataFrame:
    """Benchmark five tuning options on the clean orders and verify that none changes the results."""
    shop = ColumnarShopDataset.from_parquet(spark, data_dir)
    return compare(
        spark, build_standard_comparisons(shop), runs, build_warm_up_comparisons(shop)
    )


def hot_customer_relief(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: int = SKEW_BENCHMARK_PARTITIONS,
) -> DataFrame:
    """Measure rows per task in the order-customer join, before and after salting hot keys.

    The output CSV also includes the time spent preparing the clean orders, which is done once for both runs.
    """
    join_inputs = CustomerJoinInputs.prepare(Shop.from_parquet(spark, data_dir))
    metrics = measure_skew_mitigation(join_inputs, tasks)
    metrics_with_prep_time = metrics.withColumn(
        "preparation_seconds", F.lit(join_inputs.preparation_seconds)
    )
    publish(
        "hot_customer_relief",
        metrics_with_prep_time,
        output_dir or new_workspace_folder(spark, "answers"),
    )
    return metrics
