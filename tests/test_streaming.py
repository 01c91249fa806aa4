"""Test that streaming jobs produce the same tables regardless of arrival order, batch size, or restarts."""

from datetime import UTC, datetime

import pytest

from ordersieve.catalog import get_package_queries
from ordersieve.definitions import get_query_sql, with_cleaning_ctes
from ordersieve.sources.tables import read_table, stream_table
from ordersieve.streaming import queries
from ordersieve.streaming.cleaning import CleanOrders
from ordersieve.streaming.holding import AwaitCustomers
from ordersieve.streaming.revenue import HourlyRevenue
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.shops import (
    generate_edge_case_tables,
    customer,
    order,
    with_sent_at,
    write_tables,
)

STREAMING_QUERIES = get_package_queries("streaming")
NUM_BATCHES = 3


def write_feed_batch(data_dir, batch_index):
    """Append one random subset of both feeds, so that duplicates and late rows span batches."""
    tables = generate_edge_case_tables()
    feed_batches = {
        feed: tables[feed][batch_index::NUM_BATCHES]
        for feed in ("order_feed", "customer_feed")
    }
    return write_tables(
        data_dir,
        raw_customers=[] if batch_index else tables["raw_customers"],
        **feed_batches,
    )


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_sql_after_each_batch_and_recovers_from_failure(
    spark, tmp_path, stop_at_write, name
):
    output_dir = str(tmp_path / "tables")
    last_write = {"stream_clean_orders": 2, "stream_await_customers": 3}.get(name, 1)
    for batch_index in range(NUM_BATCHES):
        data_dir = write_feed_batch(tmp_path / "data", batch_index)
        if batch_index == 1:
            with stop_at_write(last_write):
                STREAMING_QUERIES[name](spark, data_dir, output_dir)
        assert_tables_equal(
            STREAMING_QUERIES[name](spark, data_dir, output_dir),
            run_sql(data_dir, get_query_sql("streaming", name)),
        )


def test_replaying_written_but_uncommitted_batch_is_idempotent(spark, tmp_path):
    class FailAfterStore(HourlyRevenue):
        def store(self, batch, version):
            super().store(batch, version)
            raise InterruptedError("stopped by the test")

    data_dir = write_feed_batch(tmp_path / "data", 0)
    output_dir = str(tmp_path / "tables")
    job = FailAfterStore(read_table(spark, data_dir, "raw_customers"), output_dir)
    with pytest.raises(Exception, match="stopped by the test"):
        job.catch_up(stream_table(spark, data_dir, "order_feed"))
    write_feed_batch(tmp_path / "data", 1)
    expected = run_sql(data_dir, get_query_sql("streaming", "stream_hourly_revenue"))
    assert_tables_equal(
        queries.stream_hourly_revenue(spark, data_dir, output_dir), expected
    )


def test_running_stream_quarantines_each_orphan_once(spark, tmp_path):
    data_dir = write_feed_batch(tmp_path / "data", 0)
    job = CleanOrders(
        read_table(spark, data_dir, "raw_customers"), str(tmp_path / "tables")
    )
    query = job.start(
        stream_table(spark, data_dir, "order_feed", files_per_batch=1),
        every="100 milliseconds",
    )
    try:
        for batch_index in range(1, NUM_BATCHES):
            write_feed_batch(tmp_path / "data", batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    orphans_sql = with_cleaning_ctes(
        "SELECT * EXCLUDE (outcome) FROM tagged_feed WHERE outcome = 'orphan'"
    )
    assert job.quarantine.version() == NUM_BATCHES
    assert_tables_equal(job.quarantine.read(), run_sql(data_dir, orphans_sql))


def test_late_order_merges_two_visits(spark, tmp_path):
    def ingest_and_get_visits(*times):
        rows = [
            with_sent_at(
                order(int(time.replace(":", "")), ts=f"2026-07-01 {time}"), "2026-09-01"
            )
            for time in times
        ]
        data_dir = write_tables(
            tmp_path / "data", raw_customers=[customer(1)], order_feed=rows
        )
        return queries.stream_customer_visits(
            spark, data_dir, str(tmp_path / "tables")
        ).select("orders")

    assert_rows_equal(
        ingest_and_get_visits("10:00:00", "11:00:00", "11:30:01"), [(1,), (1,), (1,)]
    )
    assert_rows_equal(ingest_and_get_visits("10:30:00"), [(3,), (1,)])


def test_order_times_out_after_one_day_but_is_released_if_customer_was_sent_in_time(
    spark, tmp_path
):
    orders = [
        with_sent_at(order(1, 7), "2026-07-01 12:00"),
        with_sent_at(order(2, 8), "2026-07-01 12:00"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_customers=[customer(1)],
        order_feed=orders,
        customer_feed=[],
    )
    job = AwaitCustomers(
        read_table(spark, data_dir, "raw_customers"), str(tmp_path / "tables")
    )

    def ingest_and_get_statuses(as_of):
        job.catch_up(
            stream_table(spark, data_dir, "order_feed"),
            stream_table(spark, data_dir, "customer_feed"),
        )
        return job.status(as_of).select("order_id", "status")

    assert_rows_equal(
        ingest_and_get_statuses(datetime(2026, 7, 2, 11, tzinfo=UTC)),
        [(1, "waiting"), (2, "waiting")],
    )
    assert_rows_equal(
        ingest_and_get_statuses(datetime(2026, 7, 2, 13, tzinfo=UTC)),
        [(1, "orphan"), (2, "orphan")],
    )
    late_customers = [
        with_sent_at(customer(7), "2026-07-02 12:00:00"),
        with_sent_at(customer(8), "2026-07-02 12:00:00.000001"),
    ]
    write_tables(tmp_path / "data", customer_feed=late_customers)
    assert_rows_equal(ingest_and_get_statuses(None), [(1, "released"), (2, "orphan")])
