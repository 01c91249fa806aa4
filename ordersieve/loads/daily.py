"""Refresh the store from the order and customer feeds, and report daily load metrics.

End-of-day totals come from a small journal of each day's inserts and replacements, not from scanning
the store. An entry counts as clean from its load date or its customer's arrival date, whichever is
later. The metrics therefore do not depend on how days are batched or on late-arriving rows.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.cleaning.accounting import METRICS_SCHEMA, quality_figures
from ordersieve.cleaning.customers import KnownCustomers
from ordersieve.cleaning.orders import CLEAN, ORPHAN, is_valid_order, typed, validate
from ordersieve.cleaning.shop import Shop
from ordersieve.errors import ReconciliationError
from ordersieve.functions.money import MONEY, wide_total
from ordersieve.loads.feed import (
    DEFAULT_MAX_LOADS,
    LOADED_DAYS_SCHEMA,
    Load,
    get_pending_loads,
)
from ordersieve.loads.store import ShopStore
from ordersieve.operators.id_set import LookupIds, match_ids
from ordersieve.plans.together import run_together
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA
from ordersieve.sources.stored_table import STARTING_VERSION
from ordersieve.sources.workspace import pin, stage, staged_briefly

OUTCOMES = ("duplicates", "rejected", "accepted")
LEDGER_SCHEMA = f"{LOADED_DAYS_SCHEMA}, duplicates long, rejected long, accepted long, customer_rows long, load long"
# load_date is null for export entries. customer_id is null if the customer was known by the load date.
JOURNAL_SCHEMA = "load long, load_date date, known_customer boolean, customer_id long, orders long, revenue decimal(38,2)"
# First-seen date of each customer who is not in the export.
ARRIVALS_SCHEMA = "customer_id long, arrived_on date"


class DailyRefresh:
    """Daily loads into a store, tracked by a ledger and a journal. A load is committed once it is in the ledger."""

    def __init__(self, store: ShopStore) -> None:
        self.store = store
        self.export_figures = store.side_table("export_figures", METRICS_SCHEMA)
        self.ledger = store.side_table("daily_ledger", LEDGER_SCHEMA, "load_date")
        self.journal = store.side_table("daily_journal", JOURNAL_SCHEMA)
        self.arrivals = store.side_table(
            "daily_arrivals", ARRIVALS_SCHEMA, "customer_id"
        )

    def start_from(self, shop: Shop) -> None:
        """Bootstrap the store with the cleaned export and its reconciled counts, unless already done."""
        if self.export_figures.exists():
            return
        orders_existed = self.store.orders.exists()
        with staged_briefly(
            typed(shop.judged_orders), "judged-orders"
        ) as tagged_orders:
            totals = pin(_aggregate_outcomes(tagged_orders))
            metrics, *_ = run_together(
                self.store.spark,
                partial(quality_figures, shop, totals, weight="orders"),
                partial(self.store.create_orders, _flag_known_customers(tagged_orders)),
                partial(self.store.customers.create, shop.customers),
            )
        # The journal must match the store, and orders stored by a previous run may differ from this export.
        initial_deltas = (
            _to_signed_deltas(self.store.orders.read(STARTING_VERSION), 1)
            if orders_existed
            else _flag_known_customers(totals)
        )
        self.journal.create(
            _build_journal_entries(
                initial_deltas.withColumn("load_date", F.lit(None).cast("date")),
                STARTING_VERSION,
            )
        )
        self.export_figures.create(
            create_dataframe(self.store.spark, metrics.items(), METRICS_SCHEMA)
        )

    def catch_up(
        self,
        order_feed: DataFrame,
        customer_feed: DataFrame,
        loads: int = DEFAULT_MAX_LOADS,
    ) -> None:
        """Load the pending days from both feeds. A load that fails reconciliation makes no changes."""
        pending_loads = get_pending_loads(
            order_feed.unionByName(customer_feed, allowMissingColumns=True),
            self.ledger,
            loads,
        )
        if not pending_loads:
            return
        order_batches = [
            stage(_deduplicate_orders(load), "deliveries") for load in pending_loads
        ]
        superseded_orders = self._corrected_by(order_batches)
        for load, orders in zip(pending_loads, order_batches, strict=True):
            self._apply(load, orders, superseded_orders)

    def days(self) -> DataFrame:
        """Return daily outcome counts and end-of-day totals. Raise if the final totals do not match the store."""
        # An unpartitioned window is fine here, as there is only one row per day.
        running_window = Window.orderBy("load_date")
        delta_columns = ("new", "stored", "clean", "revenue")
        customer_count, stored_count, clean_count, revenue = (
            F.sum(name).over(running_window) for name in delta_columns
        )
        changes_by_day = (
            self._bookings()
            .unionByName(self.ledger.read(), allowMissingColumns=True)
            .groupBy("load_date")
        )
        sums = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in (*OUTCOMES, *delta_columns)
        ]
        daily_metrics = pin(
            changes_by_day.agg(*sums).select(
                "load_date",
                sum(map(F.col, OUTCOMES)).alias("rows_in"),
                *OUTCOMES,
                customer_count.alias("customers"),
                clean_count.alias("clean_orders"),
                (stored_count - clean_count).alias("quarantined"),
                revenue.cast(MONEY).alias("revenue"),
            )
        )
        journal_totals = (
            daily_metrics.orderBy(F.desc("load_date"))
            .select("clean_orders", "quarantined", "revenue")
            .first()
        )
        is_clean = F.col("known_customer")
        aggregations = (
            F.count_if(is_clean),
            F.count_if(~is_clean),
            wide_total(F.when(is_clean, F.col("amount"))),
        )
        if tuple(journal_totals) != (
            store_totals := tuple(self.store.orders.read().agg(*aggregations).first())
        ):
            raise ReconciliationError(
                f"the journal ends at {journal_totals}, but the store holds {store_totals}"
            )
        return daily_metrics.filter(F.col("load_date").isNotNull())

    def _corrected_by(self, order_batches: list[DataFrame]) -> DataFrame:
        """Return the exported orders superseded by any of the batches.

        Corrections can affect any part of the export. It is immutable, so one scan covers all loads.
        """
        accepted_ids = LookupIds(
            validate(reduce(DataFrame.union, order_batches)), "order_id"
        )
        exported_orders = self.store.orders.read(
            STARTING_VERSION, matching=accepted_ids
        )
        return stage(
            exported_orders.select("order_id", "customer_id", "amount"),
            "corrected-orders",
        )

    def _apply(
        self, load: Load, orders: DataFrame, superseded_orders: DataFrame
    ) -> None:
        customer_rows = stage(_select_customer_rows(load), "customer-rows")
        load_id = self.journal.version() + 1
        ledger_rows = pin(_build_ledger_rows(orders, customer_rows))
        load.reconcile(ledger_rows, *OUTCOMES, "customer_rows")
        accepted_orders = validate(orders)
        run_concurrently = partial(run_together, self.store.spark)
        feed_customer_ids = LookupIds(customer_rows, "customer_id")
        deltas, *_ = run_concurrently(
            partial(pin, _compute_deltas(accepted_orders, superseded_orders)),
            partial(self.store.merge_customers, customer_rows, feed_customer_ids),
            partial(self._record_arrivals, customer_rows, feed_customer_ids),
        )
        # The deltas include every customer in the accepted orders, so one lookup covers both.
        order_customer_ids = LookupIds(deltas, "customer_id")
        known_customers = self._known_among(order_customer_ids)
        run_concurrently(
            partial(
                self._store_orders, known_customers.flag(accepted_orders), customer_rows
            ),
            partial(
                self._book,
                known_customers.flag(deltas, spread_by="load_date"),
                order_customer_ids,
                load_id,
            ),
        )
        self.ledger.write_changes(
            self.ledger.version() + 1, ledger_rows.withColumn("load", F.lit(load_id))
        )

    def _store_orders(
        self, flagged_orders: DataFrame, customer_rows: DataFrame
    ) -> None:
        self.store.merge_orders(flagged_orders)
        self.store.release(customer_rows)

    def _book(
        self, flagged_deltas: DataFrame, customer_ids: LookupIds, load_id: int
    ) -> None:
        deltas = flagged_deltas.join(
            self.arrivals.read(matching=customer_ids), "customer_id", "left"
        )
        known_by_load_date = F.coalesce(
            F.col("arrived_on") <= F.col("load_date"), F.col("known_customer")
        )
        self.journal.write_changes(
            load_id,
            _build_journal_entries(
                deltas.withColumn("known_customer", known_by_load_date), load_id
            ),
        )

    def _known_among(self, customer_ids: LookupIds) -> KnownCustomers:
        return KnownCustomers(
            stage(
                self.store.customers.read(matching=customer_ids).select("customer_id"),
                "known-customers",
            )
        )

    def _record_arrivals(
        self, customer_rows: DataFrame, customer_ids: LookupIds
    ) -> None:
        exported_customers = self.store.customers.read(
            STARTING_VERSION, matching=customer_ids
        )
        arrivals = customer_rows.select("customer_id", "load_date").union(
            self.arrivals.read(matching=customer_ids)
        )
        first_arrivals = arrivals.groupBy("customer_id").agg(
            F.min("load_date").alias("arrived_on")
        )
        self.arrivals.write_changes(
            self.arrivals.version() + 1,
            first_arrivals.join(exported_customers, "customer_id", "left_anti"),
        )

    def _bookings(self) -> DataFrame:
        """Return deltas by ``load_date`` for customers (``new``), ``stored`` and ``clean`` orders, and ``revenue``."""
        committed_entries = self.journal.read_changes().join(
            self.ledger.read(), ["load_date", "load"], "left_semi"
        )
        entries = self.journal.read(STARTING_VERSION).unionByName(committed_entries)
        arrivals = self.arrivals.read()
        clean_deltas = (
            entries.join(arrivals, "customer_id", "left")
            .filter(F.col("known_customer") | F.col("arrived_on").isNotNull())
            .select(
                F.greatest("load_date", "arrived_on").alias("load_date"),
                F.col("orders").alias("clean"),
                "revenue",
            )
        )
        return (
            entries.select("load_date", F.col("orders").alias("stored"))
            .unionByName(clean_deltas, True)
            .unionByName(
                arrivals.groupBy("arrived_on").count().toDF("load_date", "new"), True
            )
            .unionByName(
                self.store.customers.read(STARTING_VERSION).agg(
                    F.count("customer_id").alias("new")
                ),
                True,
            )
        )


def _aggregate_outcomes(tagged_orders: DataFrame) -> DataFrame:
    """Aggregate the export by outcome, and orphans also by customer, for the quality metrics and the journal."""
    with_orphan_customer_ids = tagged_orders.withColumn(
        "customer_id", F.when(F.col("outcome") == ORPHAN, F.col("customer_id"))
    )
    return _sum_deltas(
        _to_signed_deltas(with_orphan_customer_ids, 1),
        "valid",
        "outcome",
        "customer_id",
    )


def _flag_known_customers(tagged_orders: DataFrame) -> DataFrame:
    return tagged_orders.filter("valid").withColumn(
        "known_customer", F.col("outcome") == CLEAN
    )


def _deduplicate_orders(load: Load) -> DataFrame:
    return (
        load.rows.filter(F.col("order_id").isNotNull())
        .groupBy(*ORDERS_SCHEMA.names, "load_date")
        .count()
    )


def _select_customer_rows(load: Load) -> DataFrame:
    return load.rows.filter(F.col("order_id").isNull()).select(
        *CUSTOMERS_SCHEMA.names, "sent_at", "load_date"
    )


def _build_ledger_rows(
    distinct_orders: DataFrame, customer_rows: DataFrame
) -> DataFrame:
    order_counts = distinct_orders.groupBy("load_date").agg(
        F.sum(F.col("count") - 1).alias("duplicates"),
        F.count_if(~is_valid_order()).alias("rejected"),
        F.count_if(is_valid_order()).alias("accepted"),
    )
    customer_counts = customer_rows.groupBy("load_date").agg(
        F.count("*").alias("customer_rows")
    )
    ledger_rows = order_counts.join(customer_counts, "load_date", "full").fillna(0)
    return ledger_rows.withColumn(
        "rows_in", sum(map(F.col, (*OUTCOMES, "customer_rows")))
    )


def _compute_deltas(
    accepted_orders: DataFrame, superseded_orders: DataFrame
) -> DataFrame:
    """Compute net changes per day and customer: accepted orders minus the exported orders they replace."""
    matched_orders = match_ids(
        superseded_orders, accepted_orders, "order_id", "left_semi"
    )
    replaced_orders = matched_orders.join(
        accepted_orders.select("order_id", "load_date"), "order_id"
    )
    deltas = _to_signed_deltas(accepted_orders, 1).unionByName(
        _to_signed_deltas(replaced_orders, -1), allowMissingColumns=True
    )
    return _sum_deltas(deltas, "load_date", "customer_id")


def _to_signed_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.withColumns(
        {"orders": F.lit(sign), "revenue": F.col("amount") * sign}
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    return deltas.groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def _build_journal_entries(deltas: DataFrame, load_id: int) -> DataFrame:
    with_orphan_customer_ids = deltas.withColumn(
        "customer_id", F.when(~F.col("known_customer"), F.col("customer_id"))
    )
    return _sum_deltas(
        with_orphan_customer_ids, "load_date", "known_customer", "customer_id"
    ).withColumn("load", F.lit(load_id))
