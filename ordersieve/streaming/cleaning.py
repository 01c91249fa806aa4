"""Streaming jobs for order cleaning and data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.accounting import outcome_counts
from ordersieve.cleaning.customers import known, unknown
from ordersieve.cleaning.orders import CLEAN, outcome, validate
from ordersieve.functions.times import (
    SECONDS_PER_HOUR,
    parse_validated_timestamp,
    add_seconds,
    utc_hour,
)
from ordersieve.plans.reuse import reused
from ordersieve.sources.schemas import CLEAN_ORDERS_SCHEMA, with_timestamp_fields
from ordersieve.sources.stored_table import StoredTable, upsert_totals
from ordersieve.streaming.runner import StreamJob, first_deliveries

LATE_AFTER_SECONDS = 24 * SECONDS_PER_HOUR
HOURLY_COUNTS_SCHEMA = (
    "sent_hour timestamp, rows_in long, duplicates long, bad_amounts long, bad_timestamps long, "
    "orphans long, clean long, late long"
)


class CleanOrders(StreamJob):
    """Writes clean orders to ``clean`` and orphan orders to ``quarantine``, each exactly once."""

    def __init__(self, raw_customers: DataFrame, output_dir: str) -> None:
        super().__init__(raw_customers, output_dir)
        schema = with_timestamp_fields(CLEAN_ORDERS_SCHEMA, "sent_at")
        self.clean = StoredTable(self.spark, f"{output_dir}/clean_orders", schema)
        self.quarantine = StoredTable(self.spark, f"{output_dir}/quarantine", schema)

    def prepare(self, order_feed: DataFrame) -> DataFrame:
        return first_deliveries(validate(order_feed))

    def store(self, batch_df: DataFrame, version: int) -> None:
        with reused(self.known_customers.flag(batch_df)) as flagged_orders:
            self.clean.write_changes(version, known(flagged_orders))
            self.quarantine.write_changes(version, unknown(flagged_orders))


class QualityCounts(StreamJob):
    """Maintains ``counts`` of each validation outcome and of late clean orders, per hour of ``sent_at``."""

    def __init__(self, raw_customers: DataFrame, output_dir: str) -> None:
        super().__init__(raw_customers, output_dir)
        self.counts = StoredTable(
            self.spark,
            f"{output_dir}/quality_counts",
            HOURLY_COUNTS_SCHEMA,
            key=["sent_hour"],
        )

    def prepare(self, order_feed: DataFrame) -> DataFrame:
        """Union the deduplicated orders with one marker row per input row, containing only ``sent_at``."""
        return first_deliveries(order_feed).unionByName(
            order_feed.select("sent_at"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        """Count deduplicated orders by outcome. The duplicate count is marker rows minus deduplicated orders."""
        sent_hour = utc_hour(F.col("sent_at")).alias("sent_hour")
        is_marker = F.col("order_id").isNull()
        input_counts = (
            batch_df.filter(is_marker)
            .groupBy(sent_hour)
            .agg(F.count("*").alias("rows_in"))
        )

        is_late = F.col("sent_at") > add_seconds(
            parse_validated_timestamp(F.col("ts")), LATE_AFTER_SECONDS
        )
        hourly_outcomes = (
            self.known_customers.flag(batch_df.filter(~is_marker))
            .withColumn("outcome", outcome(F.lit(False), F.col("known_customer")))
            .groupBy(sent_hour)
            .agg(
                *outcome_counts(),
                F.count_if((F.col("outcome") == CLEAN) & is_late).alias("late"),
                F.count("*").alias("first_deliveries"),
            )
        )
        increments = input_counts.join(hourly_outcomes, "sent_hour", "left").fillna(0)
        duplicates = F.col("rows_in") - F.col("first_deliveries")
        upsert_totals(
            self.counts,
            version,
            increments.withColumn("duplicates", duplicates).drop("first_deliveries"),
        )
