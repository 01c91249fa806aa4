"""Restate published monthly totals for late-arriving and corrected orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.customers import known
from ordersieve.functions.money import total, wide_total
from ordersieve.functions.times import utc_month
from ordersieve.loads.store import ShopStore
from ordersieve.sources.stored_table import STARTING_VERSION, StoredTable, upsert_totals

MONTH_KEY = ("order_month", "country")
MONTHLY_TOTALS_SCHEMA = (
    "order_month date, country string, orders long, revenue decimal(18,2)"
)


def update_monthly_totals(store: ShopStore) -> StoredTable:
    """Incrementally update order counts and revenue per month and country to the latest orders version.

    Orders written since the last update are added, and the rows they replaced are looked up and
    subtracted. Unaffected months are not rewritten, and merging an order again has no net effect.
    The totals are fully recomputed if their orders version has been removed by compaction.
    """
    orders = store.orders
    monthly_totals = store.side_table(
        "monthly_figures", MONTHLY_TOTALS_SCHEMA, *MONTH_KEY
    )
    monthly_totals.create(_aggregate_monthly(orders.read(STARTING_VERSION), sign=1))
    processed_version = monthly_totals.version()
    latest_version = orders.version()
    if processed_version == latest_version:
        return monthly_totals
    if orders.has_version(processed_version):
        orders_to_add = orders.read_changes(after=processed_version)
        retractions = _aggregate_monthly(
            orders.read(processed_version, matching=orders_to_add), sign=-1
        )
    else:
        orders_to_add = orders.read()
        retractions = monthly_totals.read().withColumns(
            {"orders": -F.col("orders"), "revenue": -F.col("revenue")}
        )
    upsert_totals(
        monthly_totals,
        latest_version,
        _aggregate_monthly(orders_to_add, sign=1).unionByName(retractions),
    )
    return monthly_totals


def build_restatement_report(monthly_totals: StoredTable) -> DataFrame:
    """Compare the originally published totals with the current ones, flagging differences in ``changed``."""
    is_current = F.col("is_now")
    snapshots = (
        monthly_totals.read(STARTING_VERSION)
        .withColumn("is_now", F.lit(False))
        .unionByName(monthly_totals.read().withColumn("is_now", F.lit(True)))
    )
    comparison = (
        snapshots.filter(F.col("orders") > 0)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum(F.when(~is_current, F.col("orders")).otherwise(0)).alias(
                "orders_before"
            ),
            F.sum(F.when(is_current, F.col("orders")).otherwise(0)).alias(
                "orders_after"
            ),
            total(F.when(~is_current, F.col("revenue"))).alias("revenue_before"),
            total(F.when(is_current, F.col("revenue"))).alias("revenue_after"),
        )
    )
    has_changed = (F.col("orders_before") != F.col("orders_after")) | (
        F.col("revenue_before") != F.col("revenue_after")
    )
    return comparison.withColumn("changed", has_changed)


def _aggregate_monthly(orders: DataFrame, sign: int) -> DataFrame:
    return (
        known(orders)
        .groupBy(utc_month(F.col("ts")).alias("order_month"), "country")
        .agg(
            (F.count("*") * sign).alias("orders"),
            (wide_total("amount") * sign).alias("revenue"),
        )
    )
