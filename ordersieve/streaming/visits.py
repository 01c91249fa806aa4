"""Sessionize each customer's orders into visits separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.cleaning.customers import known
from ordersieve.cleaning.orders import validate
from ordersieve.plans.reuse import reused
from ordersieve.reports.revenue import order_count, revenue
from ordersieve.sources.stored_table import StoredTable
from ordersieve.streaming.runner import StreamJob, first_deliveries

VISITS_SCHEMA = "customer_id long, first_ts timestamp, last_ts timestamp, orders long, revenue decimal(18,2)"


class CustomerVisits(StreamJob):
    """Maintains all visits, open or closed, in ``visits``. A late order can extend a visit or merge two.

    Spark's session windows require a watermark, which would drop late orders. Instead, new orders are
    pre-aggregated into time buckets too short to contain a session gap, then merged with the customer's
    stored visits. The row count per customer is therefore bounded by the time range, even for hot keys.
    """

    def __init__(
        self, raw_customers: DataFrame, output_dir: str, gap_minutes: float = 30
    ) -> None:
        super().__init__(raw_customers, output_dir)
        self.gap_seconds = round(gap_minutes * 60)
        self.visits = StoredTable(
            self.spark,
            f"{output_dir}/visits",
            VISITS_SCHEMA,
            key=["customer_id", "first_ts"],
        )

    def prepare(self, order_feed: DataFrame) -> DataFrame:
        return first_deliveries(
            validate(order_feed).select("order_id", "customer_id", "ts", "amount")
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        stored_visits = self.visits.read(version - 1, matching=batch_df)
        new_intervals = self._pieces_of(known(self.known_customers.flag(batch_df)))
        intervals = stored_visits.withColumn("is_new", F.lit(False)).unionByName(
            new_intervals
        )
        with reused(
            intervals.withColumn("visit_start", self._visit_start())
        ) as sessionized:
            visits = sessionized.groupBy(
                "customer_id", F.col("visit_start").alias("first_ts")
            ).agg(
                F.max("last_ts").alias("last_ts"),
                F.sum("orders").alias("orders"),
                revenue("revenue"),
                F.max("is_new").alias("changed"),
            )
            superseded_visits = sessionized.filter(
                ~F.col("is_new") & (F.col("first_ts") != F.col("visit_start"))
            )
            self.visits.write_changes(
                version, visits.filter("changed"), deleted=superseded_visits
            )

    def _pieces_of(self, orders: DataFrame) -> DataFrame:
        time_bucket = F.floor(F.unix_seconds("ts") / (self.gap_seconds + 1)).alias(
            "slot"
        )
        intervals = orders.groupBy("customer_id", time_bucket).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            order_count(),
            revenue(),
        )
        return intervals.drop("slot").withColumn("is_new", F.lit(True))

    def _visit_start(self) -> Column:
        window = Window.partitionBy("customer_id").orderBy("first_ts")
        prev_end_ts = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.unix_seconds("first_ts") - F.unix_seconds(prev_end_ts)
        return F.max(
            F.when(gap.isNull() | (gap > self.gap_seconds), F.col("first_ts"))
        ).over(window)
