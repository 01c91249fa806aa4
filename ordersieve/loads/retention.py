"""Purge inactive customers from the store and detach their orders without changing revenue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.errors import ReconciliationError, IncompletePurgeError
from ordersieve.functions.money import total, wide_total
from ordersieve.functions.times import parse_date
from ordersieve.loads.store import ShopStore
from ordersieve.operators.id_set import IdSet
from ordersieve.reports.revenue import filter_orders_since
from ordersieve.sources.literals import create_dataframe


def purge_inactive(
    store: ShopStore, customer_rows: DataFrame, active_since: date
) -> None:
    """Delete customers with neither a clean order nor a valid signup on or after ``active_since``.

    Signups come from the stored records and from ``customer_rows``, which may include rows dropped by
    deduplication. Each table is rewritten atomically, orders first, so an interrupted purge leaves both
    readable and can be rerun. If the order count or revenue changes, ``ReconciliationError`` is raised
    with all previous versions still on disk.

    Superseded versions written by this run are then removed. The library never deletes data written by
    another run: if such folders remain, ``IncompletePurgeError`` lists them for their owner to delete.
    """
    columns = ["customer_id", "signup_date"]
    signups = customer_rows.select(columns).union(
        store.customers.read().select(columns)
    )
    recent_signups = signups.filter(
        parse_date(F.col("signup_date")) >= active_since
    ).select("customer_id")
    active_ids = IdSet(
        filter_orders_since(store.clean_orders(), active_since)
        .select("customer_id")
        .union(recent_signups),
        "customer_id",
    )

    totals_before = _control_totals(store)
    orders = active_ids.flag(store.orders.read(), "active", spread_by="order_id")
    keep_customer_id = F.col("active") | ~F.col("known_customer")
    updated_orders = orders.withColumn(
        "customer_id", F.when(keep_customer_id, F.col("customer_id"))
    )
    store.orders.start_anew(updated_orders, unshuffled=active_ids.flags_in_place)
    if (totals_after := _control_totals(store)) != totals_before:
        raise ReconciliationError(
            f"the purge has changed the orders and their revenue from {totals_before} to {totals_after}"
        )
    active_customers = active_ids.flag(
        store.customers.read(), "active", spread_by="customer_id"
    ).filter("active")
    store.customers.start_anew(active_customers, unshuffled=active_ids.flags_in_place)

    if (
        remaining_folders := store.orders.discard_superseded()
        + store.customers.discard_superseded()
    ):
        raise IncompletePurgeError(remaining_folders)


def totals_per_customer(store: ShopStore) -> DataFrame:
    """Return clean ``orders`` and ``revenue`` per stored customer, plus a null-id row for detached orders."""
    customer_ids = (
        store.customers.read()
        .select("customer_id")
        .union(create_dataframe(store.spark, [(None,)], "customer_id long"))
    )
    rows = (
        store.clean_orders()
        .select("customer_id", "amount")
        .unionByName(customer_ids, allowMissingColumns=True)
    )
    return rows.groupBy("customer_id").agg(
        F.count("amount").alias("orders"), total("amount").alias("revenue")
    )


def _control_totals(store: ShopStore) -> tuple:
    return tuple(store.orders.read().agg(F.count("*"), wide_total("amount")).first())
