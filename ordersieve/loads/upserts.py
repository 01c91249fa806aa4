"""Upsert the feeds into the stored orders and customers. Each load reads and writes only the affected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.shop import Shop
from ordersieve.loads.feed import DEFAULT_MAX_LOADS, merge_in_loads
from ordersieve.loads.store import ShopStore
from ordersieve.operators.id_set import IdSet
from ordersieve.sources.schemas import CLEAN_ORDERS_SCHEMA
from ordersieve.sources.stored_table import STARTING_VERSION, StoredTable


def upsert_orders(
    shop: Shop,
    order_feed: DataFrame,
    store: ShopStore,
    max_loads: int = DEFAULT_MAX_LOADS,
) -> None:
    """Initialise the orders table from the export, then upsert the clean feed orders by id."""

    def merge_batch(batch_df: DataFrame) -> None:
        store.merge_orders(
            shop.clean_deliveries(batch_df).withColumn("known_customer", F.lit(True))
        )

    store.start_orders(shop)
    merge_in_loads(order_feed, store.orders, merge_batch, max_loads)


def upsert_customers(
    shop: Shop,
    customer_feed: DataFrame,
    store: ShopStore,
    max_loads: int = DEFAULT_MAX_LOADS,
) -> None:
    """Initialise the customers table, then upsert the feed, keeping the latest record for each customer."""
    store.customers.create(shop.customers)
    merge_in_loads(customer_feed, store.customers, store.merge_customers, max_loads)


def get_order_change_status(store: ShopStore) -> DataFrame:
    """Return the clean orders, labelled ``inserted``, ``updated`` or ``unchanged`` relative to the export."""
    return _with_change_status(
        store.orders, CLEAN_ORDERS_SCHEMA.names, among="known_customer"
    )


def get_customer_change_status(store: ShopStore) -> DataFrame:
    """Return the customers, labelled ``inserted``, ``updated`` or ``unchanged`` relative to the export."""
    return _with_change_status(
        store.customers, store.customers.schema.names, among="true"
    )


def _with_change_status(
    table: StoredTable, columns: list[str], among: str
) -> DataFrame:
    """Add a change ``status`` to the rows matching the SQL predicate ``among``.

    Only keys written by a load are compared with the initial snapshot. Loads never delete rows.
    """
    (key,) = table.key
    changes = table.read_changes()
    initial_snapshot = IdSet(changes, key).flag(
        table.read(STARTING_VERSION).filter(among), "rewritten", spread_by=key
    )
    unchanged = initial_snapshot.filter(~F.col("rewritten")).select(
        *columns, F.lit("unchanged").alias("status")
    )

    before = initial_snapshot.filter("rewritten").select(
        key, F.struct(*columns).alias("before")
    )
    status = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != F.struct(*columns), "updated")
        .otherwise("unchanged")
    )
    return unchanged.union(
        changes.filter(among).join(before, key, "left").select(*columns, status)
    )
