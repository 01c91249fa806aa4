"""Append new feed orders to the store and record outcome counts per load date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.accounting import outcome_counts
from ordersieve.cleaning.customers import KnownCustomers
from ordersieve.cleaning.orders import CLEAN, ORPHAN, outcome, typed
from ordersieve.cleaning.shop import Shop
from ordersieve.functions.money import to_money, total
from ordersieve.loads.feed import (
    DEFAULT_MAX_LOADS,
    LOADED_DAYS_SCHEMA,
    get_pending_loads,
)
from ordersieve.loads.store import ShopStore
from ordersieve.operators.id_set import IdSet
from ordersieve.sources.workspace import pin, stage

OUTCOME_COLUMNS = ("duplicates", "bad_amounts", "bad_timestamps", "orphans", "appended")
LEDGER_SCHEMA = ", ".join(
    [
        LOADED_DAYS_SCHEMA,
        *[f"{name} long" for name in OUTCOME_COLUMNS],
        "appended_revenue decimal(18,2)",
    ]
)


def append_feed(
    shop: Shop,
    order_feed: DataFrame,
    store: ShopStore,
    max_loads: int = DEFAULT_MAX_LOADS,
) -> DataFrame:
    """Load the feed's pending days and return the ledger of all days loaded so far.

    Accepted orders are added to the store's clean orders, and orphans are quarantined. Duplicates of an
    order share the same ``sent_at``, so each day can be validated and rewritten independently.
    Only the ids of historical orders are read, and they are reused across loads.
    """
    ledger = store.side_table("append_ledger", LEDGER_SCHEMA, "load_date")
    pending_loads = get_pending_loads(order_feed, ledger, max_loads)
    if not pending_loads:
        return ledger.read()
    exported_ids = IdSet(shop.raw_orders, "order_id")
    for load in pending_loads:
        tagged_orders = stage(
            _tag_outcomes(load.rows, exported_ids, shop.known_customers), "deliveries"
        )
        ledger_rows = pin(_build_ledger_rows(tagged_orders))
        load.reconcile(ledger_rows, *OUTCOME_COLUMNS)
        store.merge_orders(
            typed(tagged_orders.filter(F.col("outcome").isin(CLEAN, ORPHAN)))
        )
        ledger.write_changes(ledger.version() + 1, ledger_rows)
    return ledger.read()


def _tag_outcomes(
    orders: DataFrame, exported_ids: IdSet, customers: KnownCustomers
) -> DataFrame:
    """Deduplicate rows, adding the number of ``copies`` and the ``outcome`` of the first occurrence."""
    distinct_orders = orders.groupBy(*orders.columns).agg(F.count("*").alias("copies"))
    flagged_orders = customers.flag(
        exported_ids.flag(distinct_orders, "exported", "order_id", shaped_like=orders),
        shaped_like=orders,
    )
    return flagged_orders.select(
        "*", outcome(F.col("exported"), F.col("known_customer"))
    )


def _build_ledger_rows(tagged_orders: DataFrame) -> DataFrame:
    appended_amount = F.when(F.col("outcome") == CLEAN, to_money(F.col("amount")))
    daily_totals = tagged_orders.groupBy("load_date").agg(
        F.sum("copies").alias("rows_in"),
        *outcome_counts(clean_name="appended"),
        total(appended_amount).alias("appended_revenue"),
        F.sum(F.col("copies") - 1).alias("redeliveries"),
    )
    return daily_totals.withColumn(
        "duplicates", F.col("duplicates") + F.col("redeliveries")
    ).drop("redeliveries")
