"""The shared orders and customers store, updated by all loads and read by queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.cleaning.customers import known, get_latest_records, unknown
from ordersieve.cleaning.shop import Shop
from ordersieve.operators.id_set import LookupIds
from ordersieve.operators.lookup import LookupJoin
from ordersieve.sources.schemas import (
    CLEAN_ORDERS_SCHEMA,
    CUSTOMERS_SCHEMA,
    with_timestamp_fields,
)
from ordersieve.sources.stored_table import StoredTable
from ordersieve.sources.workspace import pin, staged_briefly

STORED_ORDERS_SCHEMA = with_timestamp_fields(CLEAN_ORDERS_SCHEMA, "recovered_at").add(
    "known_customer", "boolean"
)


class ShopStore:
    """The ``orders`` and ``customers`` tables stored under one directory.

    ``orders`` is partitioned by ``known_customer`` into clean and quarantined orders. An order moves
    between the partitions in a single write, so it is always in exactly one of them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.orders = StoredTable(
            spark,
            f"{folder}/orders",
            STORED_ORDERS_SCHEMA,
            ["order_id"],
            ["known_customer"],
        )
        self.customers = StoredTable(
            spark, f"{folder}/customers", CUSTOMERS_SCHEMA, ["customer_id"]
        )

    def clean_orders(self) -> DataFrame:
        """Return the stored orders whose customer is known."""
        return known(self.orders.read()).drop("recovered_at")

    def quarantine(self) -> DataFrame:
        """Return the stored orders that have no matching customer yet."""
        return unknown(self.orders.read()).drop("recovered_at")

    def side_table(self, name: str, schema: str, *key_columns: str) -> StoredTable:
        """Return an auxiliary table stored alongside the orders, such as a load's ledger."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key_columns)

    def start_orders(self, shop: Shop) -> None:
        """Load the export's clean and orphan orders in one pass, unless the table already exists."""
        if not self.orders.exists():
            with staged_briefly(shop.flagged_orders, "flagged-orders") as staged_orders:
                self.create_orders(staged_orders)

    def create_orders(self, flagged_orders: DataFrame) -> None:
        """Create the orders table. Materialise the input first, as computing file key ranges takes an extra pass."""
        self.orders.create(flagged_orders.withColumn("recovered_at", F.lit(None)))

    def merge_orders(self, flagged_orders: DataFrame) -> None:
        """Upsert orders by id. The input must be valid, deduplicated and have a ``known_customer`` column."""
        self.orders.write_changes(
            self.orders.version() + 1,
            flagged_orders.withColumn("recovered_at", F.lit(None)),
        )

    def merge_customers(
        self, updates: DataFrame, customer_ids: LookupIds | None = None
    ) -> None:
        """Upsert customers, keeping the latest record for each. Only the affected records are read.

        Pass ``customer_ids`` if the ids in ``updates`` have already been computed.
        """
        existing = self.customers.read(
            matching=updates if customer_ids is None else customer_ids
        )
        latest_records = get_latest_records(
            existing.unionByName(updates.select(*existing.columns))
        )
        self.customers.write_changes(self.customers.version() + 1, latest_records)

    def release(self, customer_updates: DataFrame) -> None:
        """Release these customers' orders from quarantine, as of each customer's earliest ``sent_at``.

        In the clean partition, only the Parquet pages around the affected orders are read.
        """
        ever_quarantined = unknown(self.orders.read_unmerged())
        customer_events = customer_updates.select("customer_id", "sent_at")
        recovery_times = customer_events.groupBy("customer_id").agg(
            F.min("sent_at").alias("recovered_at")
        )
        lookup = LookupJoin.measure(ever_quarantined, customer_events, "customer_id")
        affected_ids = pin(
            lookup.join(
                ever_quarantined, recovery_times, "left_semi", "order_id"
            ).select("order_id")
        )
        quarantined = unknown(self.orders.read(matching=affected_ids)).drop(
            "recovered_at"
        )
        recovered = lookup.join(quarantined, recovery_times, "inner", "order_id")
        self.orders.write_changes(
            self.orders.version() + 1,
            recovered.withColumn("known_customer", F.lit(True)),
        )

    def orphan_status(self) -> DataFrame:
        """Return every order that has been quarantined, with a status of ``recovered`` or ``waiting``."""
        recovered = known(self.orders.read_changes()).filter(
            F.col("recovered_at").isNotNull()
        )
        quarantined = self.quarantine().withColumn("status", F.lit("waiting"))
        return quarantined.unionByName(
            recovered.withColumn("status", F.lit("recovered")), allowMissingColumns=True
        )
