"""Order report job: read a CSV export, quarantine orphans, reconcile counts and publish the standard reports."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.cleaning import accounting
from ordersieve.cleaning.orders import CLEAN, ORPHAN, typed, filter_by_outcome
from ordersieve.cleaning.quarantine import ORPHAN_FOLDER, quarantine_orphans
from ordersieve.cleaning.shop import Shop
from ordersieve.functions.money import to_money, total
from ordersieve.plans.together import run_together
from ordersieve.reports import revenue
from ordersieve.reports.publish import (
    ACCOUNTING_FOLDER,
    publish,
    publish_standard_answers,
    stage_buyers,
)
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.workspace import stage

MONEY_COLUMNS = {"amount", "revenue", "avg_order_value"}


@dataclass(frozen=True)
class Report:
    """A run's reconciled metrics (``figures``) and the contents of its output ``folders``."""

    figures: dict[str, int]
    folders: dict[str, DataFrame]

    def control_totals(self) -> DataFrame:
        """Return the row count and monetary total of the data written to each output folder."""
        return reduce(
            DataFrame.unionByName,
            [_compute_control_total(name, df) for name, df in self.folders.items()],
        )


def run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    year: int = revenue.REPORT_YEAR,
    multi_line: bool = False,
) -> Report:
    """Run the full job on the CSV export in ``input_dir``, overwriting the job's folders in ``output_dir``.

    Orders are classified and cast once, then staged as a single copy partitioned by outcome.
    A second pass over the CSV counts order ids as an independent check. Nothing is published unless
    the counts reconcile; they are then written to ``ACCOUNTING_FOLDER`` alongside the reports.
    """
    shop = Shop.from_csv(spark, input_dir, multi_line).staged(
        ["raw_customers", "products"]
    )
    classified_orders = stage(
        typed(shop.judged_orders), "judged-orders", partition_by="outcome"
    )
    clean_orders = filter_by_outcome(classified_orders.filter("valid"), CLEAN)
    customer_totals = stage_buyers(clean_orders, shop.customers)
    metrics = accounting.quality_figures(
        shop,
        _build_weighted_orders(classified_orders, customer_totals),
        weight="orders",
    )
    orphans, reports, _ = run_together(
        spark,
        partial(
            quarantine_orphans, filter_by_outcome(classified_orders, ORPHAN), output_dir
        ),
        partial(
            publish_standard_answers,
            clean_orders,
            shop.customers,
            shop.products,
            output_dir,
            year,
            customer_totals,
        ),
        partial(
            publish,
            ACCOUNTING_FOLDER,
            create_dataframe(spark, metrics.items(), accounting.METRICS_SCHEMA),
            output_dir,
        ),
    )
    return Report(metrics, {ORPHAN_FOLDER: orphans} | reports)


def _build_weighted_orders(
    classified_orders: DataFrame, customer_totals: DataFrame
) -> DataFrame:
    """Return outcome rows weighted by an ``orders`` count.

    Each valid, clean order is counted exactly once in ``customer_totals``, so those orders need no rescan.
    """
    rejected_orders = classified_orders.filter(F.col("outcome") != CLEAN).select(
        "valid", "outcome", F.lit(1).alias("orders")
    )
    return rejected_orders.union(
        customer_totals.select(F.lit(True), F.lit(CLEAN), "orders")
    )


def _compute_control_total(folder: str, df: DataFrame) -> DataFrame:
    (money_column,) = MONEY_COLUMNS.intersection(df.columns)
    return df.agg(
        F.lit(folder).alias("folder"),
        F.count("*").alias("row_count"),
        total(to_money(F.col(money_column))).alias("total"),
    )
