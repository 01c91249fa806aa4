"""Shared infrastructure for streaming jobs: exactly-once micro-batch writes and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordersieve.cleaning.customers import KnownCustomers
from ordersieve.plans.reuse import reused
from ordersieve.session import scoped_settings

# State holds every order ID ever seen, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


class StreamJob(ABC):
    """Base class for streaming jobs that write each micro-batch as a new table version under ``output_dir``.

    Each version is derived from the previous version and the batch's rows. Spark replays an
    uncommitted batch with the same batch ID, so a restart neither loses nor duplicates rows.
    """

    def __init__(self, raw_customers: DataFrame, output_dir: str) -> None:
        self.spark = raw_customers.sparkSession
        self.raw_customers = raw_customers
        self.output_dir = output_dir

    @cached_property
    def known_customers(self) -> KnownCustomers:
        """The customer ID lookup, built once and reused across batches."""
        return KnownCustomers(self.raw_customers)

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame, including any stateful operators."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch of the ``prepare`` output to the job's tables."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        With a trigger interval such as ``"1 minute"``, it runs indefinitely. Otherwise it stops
        after processing all available data.
        """
        writer = (
            self.prepare(*feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with scoped_settings(self.spark, STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.output_dir}/progress")

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all data currently available in the feeds, blocking until done."""
        query = self.start(*feeds)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the batch queries here benefit from it.
        # Materializing the batch runs the stateful operator exactly once, even if every write is skipped on a replay.
        with scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}
        ), reused(batch_df):
            self.store(batch_df, batch_id + 1)


def first_deliveries(order_feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``order_id``, no matter how late a duplicate arrives.

    Spark shuffles all rows for a key to one task, so each Arrow batch is deduplicated before
    the shuffle to limit skew. A hot key then sends that task only one row per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["order_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return order_feed.mapInArrow(deduplicate_batches, order_feed.schema).dropDuplicates(
        ["order_id"]
    )
