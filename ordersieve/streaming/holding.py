"""Hold orders from unknown customers for a grace period to handle late-arriving customer records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.customers import unknown
from ordersieve.cleaning.orders import validate
from ordersieve.functions.times import SECONDS_PER_HOUR, add_seconds
from ordersieve.operators.lookup import join_dimension
from ordersieve.plans.reuse import reused
from ordersieve.sources.schemas import CLEAN_ORDERS_SCHEMA, with_timestamp_fields
from ordersieve.sources.stored_table import StoredTable
from ordersieve.streaming.runner import StreamJob

HELD_ORDERS_SCHEMA = with_timestamp_fields(CLEAN_ORDERS_SCHEMA, "sent_at", "held_until")
RELEASED_ORDERS_SCHEMA = with_timestamp_fields(HELD_ORDERS_SCHEMA, "released_at")
# Key held orders by customer first, so that a batch reads only the orders of customers that arrive in it.
CUSTOMER_ORDER_KEY = ("customer_id", "order_id")
ARRIVALS_SCHEMA = "customer_id long, arrived_at timestamp"


class AwaitCustomers(StreamJob):
    """Reads both feeds and routes each valid order from an unknown customer to ``released`` or ``quarantine``.

    An order is released if its customer record was first sent at or before ``held_until``. This depends
    only on ``sent_at``, not on processing time: whenever a customer's arrival time moves earlier,
    their orders are re-evaluated. The tables are keyed by order, so redeliveries are idempotent.
    """

    def __init__(
        self, raw_customers: DataFrame, output_dir: str, wait_hours: float = 24
    ) -> None:
        super().__init__(raw_customers, output_dir)
        self.wait_seconds = wait_hours * SECONDS_PER_HOUR
        self.arrivals = StoredTable(
            self.spark, f"{output_dir}/arrivals", ARRIVALS_SCHEMA, key=["customer_id"]
        )
        self.quarantine = StoredTable(
            self.spark,
            f"{output_dir}/quarantine",
            HELD_ORDERS_SCHEMA,
            CUSTOMER_ORDER_KEY,
        )
        self.released = StoredTable(
            self.spark,
            f"{output_dir}/released",
            RELEASED_ORDERS_SCHEMA,
            CUSTOMER_ORDER_KEY,
        )

    def prepare(self, order_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
        """Union both feeds into one stream, in which rows with a null ``order_id`` are customer events."""
        return validate(order_feed).unionByName(
            customer_feed.select("customer_id", "sent_at"), True
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self._record_arrivals(batch_df.filter(F.col("order_id").isNull()), version)
        is_on_time = F.coalesce(
            F.col("arrived_at") <= F.col("held_until"), F.lit(False)
        )
        with reused(
            self._to_judge(batch_df.filter(F.col("order_id").isNotNull()), version)
        ) as orders:
            arrivals = self.arrivals.read(version, matching=orders)
            joined = join_dimension(
                orders, arrivals, "customer_id", "left", spread_by="order_id"
            )
            released = joined.filter(is_on_time).withColumn(
                "released_at", F.greatest("sent_at", "arrived_at")
            )
            self.released.write_changes(version, released)
            self.quarantine.write_changes(
                version,
                joined.filter(~is_on_time),
                deleted=self.released.read_changes(version - 1, version),
            )

    def status(self, as_of: datetime | None = None) -> DataFrame:
        """Return every held order with its status: ``released``, ``waiting`` or ``orphan``.

        ``as_of`` is the time up to which the customer feed is complete. If omitted, the feeds are
        treated as finished and no order is ``waiting``.
        """
        is_waiting = (
            F.lit(False) if as_of is None else F.col("held_until") > F.lit(as_of)
        )
        unreleased = self.quarantine.read().withColumn(
            "status", F.when(is_waiting, "waiting").otherwise("orphan")
        )
        orders = (
            self.released.read()
            .withColumn("status", F.lit("released"))
            .unionByName(unreleased, True)
        )
        return orders.select(
            "order_id", "customer_id", "amount", "status", "released_at"
        )

    def _record_arrivals(self, customer_events: DataFrame, version: int) -> None:
        earliest = customer_events.groupBy("customer_id").agg(
            F.min("sent_at").alias("arrived_at")
        )
        stored = self.arrivals.read(
            version - 1, matching=customer_events
        ).withColumnRenamed("arrived_at", "stored_at")
        is_earlier = F.col("stored_at").isNull() | (
            F.col("arrived_at") < F.col("stored_at")
        )
        self.arrivals.write_changes(
            version, earliest.join(stored, "customer_id", "left").filter(is_earlier)
        )

    def _to_judge(self, orders: DataFrame, version: int) -> DataFrame:
        """Return new orders from unknown customers, plus stored orders whose customer's arrival time just changed."""
        new_orders = unknown(
            self.known_customers.flag(orders.distinct(), shaped_like=orders)
        )
        changes = self.arrivals.read_changes(version - 1, version)
        held, released = (
            table.read(version - 1, matching=changes)
            for table in (self.quarantine, self.released)
        )
        affected_orders = held.unionByName(released.drop("released_at"))
        held_until = add_seconds(F.col("sent_at"), self.wait_seconds)
        return (
            new_orders.withColumn("held_until", held_until)
            .unionByName(affected_orders)
            .distinct()
        )
