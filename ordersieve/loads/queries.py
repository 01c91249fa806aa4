"""Load jobs that read the Parquet tables in ``data_dir``.

All jobs maintain the same ``ShopStore`` under ``output_dir`` and resume from it when rerun with that
folder. If ``output_dir`` is omitted, they start from scratch in a new folder in shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordersieve.cleaning.shop import Shop, ColumnarShopDataset
from ordersieve.loads import restate, retention, upserts
from ordersieve.loads.append import append_feed
from ordersieve.loads.daily import DailyRefresh
from ordersieve.loads.feed import DEFAULT_MAX_LOADS
from ordersieve.loads.store import ShopStore
from ordersieve.reports.publish import (
    ACCOUNTING_FOLDER,
    publish,
    publish_standard_answers,
)
from ordersieve.reports.revenue import REPORT_YEAR
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import new_workspace_folder

ACTIVE_SINCE = date(2024, 7, 1)


def append_order_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = DEFAULT_MAX_LOADS,
) -> DataFrame:
    """Append new feed orders without reprocessing history, and return outcome counts per load date."""
    shop, store = _open_shop_and_store(spark, data_dir, output_dir)
    return append_feed(shop, read_table(spark, data_dir, "order_feed"), store, loads)


def upsert_order_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = DEFAULT_MAX_LOADS,
) -> DataFrame:
    """Upsert new and corrected orders into the stored clean orders, and return them with their change status."""
    shop, store = _open_shop_and_store(spark, data_dir, output_dir)
    upserts.upsert_orders(shop, read_table(spark, data_dir, "order_feed"), store, loads)
    return upserts.get_order_change_status(store)


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = DEFAULT_MAX_LOADS,
) -> DataFrame:
    """Upsert customers from a feed of new, duplicate and stale rows, keeping the record with the latest signup."""
    shop, store = _open_shop_and_store(spark, data_dir, output_dir)
    upserts.upsert_customers(
        shop, read_table(spark, data_dir, "customer_feed"), store, loads
    )
    return upserts.get_customer_change_status(store)


def recover_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release quarantined orders whose customer has arrived, and return every orphan with its status."""
    shop, store = _open_shop_and_store(spark, data_dir, output_dir)
    store.start_orders(shop)
    store.release(read_table(spark, data_dir, "customer_feed"))
    return store.orphan_status()


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 1
) -> DataFrame:
    """Restate monthly revenue for late-arriving and corrected orders, and report which totals changed."""
    shop, store = _open_shop_and_store(spark, data_dir, output_dir)
    upserts.upsert_orders(shop, read_table(spark, data_dir, "order_feed"), store, loads)
    return restate.build_restatement_report(restate.update_monthly_totals(store))


def daily_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = DEFAULT_MAX_LOADS,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Refresh the store from both feeds, publish the standard reports and return daily load metrics."""
    shop, store = _open_shop_and_store(spark, data_dir, output_dir)
    refresh = DailyRefresh(store)
    refresh.start_from(shop)
    refresh.catch_up(
        read_table(spark, data_dir, "order_feed"),
        read_table(spark, data_dir, "customer_feed"),
        loads,
    )
    daily_metrics = refresh.days()
    reports_dir = f"{store.folder}/answers"
    publish_standard_answers(
        store.clean_orders(), store.customers.read(), shop.products, reports_dir, year
    )
    publish(ACCOUNTING_FOLDER, refresh.export_figures.read(), reports_dir)
    publish("daily_accounting", daily_metrics, reports_dir)
    return daily_metrics


def purge_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    active_since: date = ACTIVE_SINCE,
) -> DataFrame:
    """Purge inactive customers, and return order totals for each remaining customer and for detached orders."""
    shop, store = _open_shop_and_store(spark, data_dir, output_dir)
    store.start_orders(shop)
    store.customers.create(shop.customers)
    retention.purge_inactive(store, shop.raw_customers, active_since)
    return retention.totals_per_customer(store)


def _open_shop_and_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Shop, ShopStore]:
    return ColumnarShopDataset.from_parquet(spark, data_dir), ShopStore(
        spark, output_dir or new_workspace_folder(spark, "tables")
    )
