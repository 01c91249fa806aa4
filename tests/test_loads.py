"""Tests that loads produce the same tables regardless of batching, interruptions and reruns."""

from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersieve.catalog import get_package_queries
from ordersieve.cleaning.shop import Shop
from ordersieve.definitions import get_query_sql, with_cleaning_ctes
from ordersieve.errors import ReconciliationError, IncompletePurgeError
from ordersieve.loads import queries, retention
from ordersieve.loads.daily import DailyRefresh
from ordersieve.loads.feed import Load
from ordersieve.loads.restate import update_monthly_totals
from ordersieve.loads.store import ShopStore
from ordersieve.plans import sizing
from ordersieve.plans.costs import count_scanned_rows
from ordersieve.reports import revenue
from ordersieve.session import scoped_settings
from ordersieve.sources import storage
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.schemas import TABLE_SCHEMAS
from ordersieve.sources.stored_table import StoredTable
from ordersieve.sources.tables import read_table
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.shops import (
    generate_edge_case_tables,
    customer,
    order,
    with_sent_at,
    write_tables,
)

LOAD_QUERIES = get_package_queries("loads")
FEED_LOAD_NAMES = [
    name
    for name in LOAD_QUERIES
    if name not in ("recover_orphans", "purge_inactive_customers")
]
# Write numbers at which to interrupt each load. Unlisted loads default to their first three writes.
INTERRUPTION_POINTS = {
    "recover_orphans": [1, 2],
    "purge_inactive_customers": [3, 4],
    "daily_refresh_job": [8, 10],
}
HISTORY_ROWS = 20_000


@pytest.mark.parametrize(
    ("name", "write"),
    [
        (name, n)
        for name in LOAD_QUERIES
        for n in INTERRUPTION_POINTS.get(name, [1, 2, 3])
    ],
)
def test_load_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_at_write, name, write
):
    with stop_at_write(write):
        LOAD_QUERIES[name](spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_tables_equal(
            LOAD_QUERIES[name](spark, awkward_dir, str(tmp_path)),
            run_sql(awkward_dir, get_query_sql("loads", name)),
        )


@pytest.mark.parametrize("name", FEED_LOAD_NAMES)
def test_load_ingests_late_arriving_rows(spark, tmp_path, name):
    tables = generate_edge_case_tables()
    feeds = {feed: tables.pop(feed) for feed in ("order_feed", "customer_feed")}
    write_tables(tmp_path / "data", **tables)
    for offset in (0, 1):
        data_dir = write_tables(
            tmp_path / "data", **{feed: rows[offset::2] for feed, rows in feeds.items()}
        )
        result_df = LOAD_QUERIES[name](
            spark, data_dir, str(tmp_path / "tables"), loads=2 - offset
        )
        assert_tables_equal(result_df, run_sql(data_dir, get_query_sql("loads", name)))


def test_appended_orders_and_orphans_are_stored_once(
    spark, awkward_dir, tmp_path, stop_at_write
):
    with stop_at_write(2):
        queries.append_order_feed(spark, awkward_dir, str(tmp_path))
    queries.append_order_feed(spark, awkward_dir, str(tmp_path), loads=1)
    store = ShopStore(spark, str(tmp_path))
    for outcome, stored_df in {
        "clean": store.clean_orders(),
        "orphan": store.quarantine(),
    }.items():
        expected_sql = f"""
            SELECT * EXCLUDE (outcome, sent_at)
            FROM tagged_feed ANTI JOIN raw_orders USING (order_id) WHERE outcome = '{outcome}'
        """
        assert_tables_equal(
            stored_df, run_sql(awkward_dir, with_cleaning_ctes(expected_sql))
        )


def test_reconciliation_fails_when_load_loses_rows(spark):
    counts_df = create_dataframe(
        spark, [(date(1970, 1, 8), 2, 3)], "load_date date, kept long, dropped long"
    )
    Load(None, {7: 5}).reconcile(counts_df, "kept", "dropped")
    with pytest.raises(ReconciliationError):
        Load(None, {7: 6}).reconcile(counts_df, "kept", "dropped")


def test_interrupted_orphan_recovery_stores_each_order_exactly_once(
    spark, awkward_dir, tmp_path, stop_at_write
):
    store = ShopStore(spark, str(tmp_path))
    valid_orders = run_sql(
        awkward_dir,
        with_cleaning_ctes("FROM clean_orders UNION ALL FROM orphan_orders"),
    )
    with stop_at_write(2):
        queries.recover_orphans(spark, awkward_dir, store.folder)
    assert_tables_equal(store.clean_orders().union(store.quarantine()), valid_orders)
    queries.recover_orphans(spark, awkward_dir, store.folder)
    assert_tables_equal(store.clean_orders().union(store.quarantine()), valid_orders)


def test_small_batch_cost_does_not_scale_with_store_size(spark, tmp_path):
    def measure_batch_cost(num_rows):
        store = ShopStore(spark, str(tmp_path / str(num_rows)))
        original_write = StoredTable._write
        costs = []
        initial_df = spark.range(num_rows).selectExpr(
            *[
                "id AS order_id",
                "id AS customer_id",
                "id != 7 AS known_customer",
                "1 AS amount",
                "'XA' AS country",
            ],
            "timestamp_seconds(0) AS ts",
        )
        store.orders.create(initial_df)
        store.customers.create(initial_df)
        update_monthly_totals(store)

        def measure_and_write(table, first, last, changes_df):
            costs.append((len(changes_df.collect()), count_scanned_rows([changes_df])))
            original_write(table, first, last, changes_df)

        batch_df = create_dataframe(
            spark,
            [with_sent_at(customer(7), "2026-07-01")],
            TABLE_SCHEMAS["customer_feed"],
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "_write", measure_and_write)
            store.merge_customers(batch_df)
            store.release(batch_df)
            update_monthly_totals(store)
        return tuple(map(sum, zip(*costs, strict=True)))

    (written_small, read_small), (written_large, read_large) = measure_batch_cost(
        200_000
    ), measure_batch_cost(2_000_000)
    assert (
        written_small == written_large == 3
        and 0 < read_large <= 1.5 * read_small < 150_000
    )


@pytest.fixture
def three_orders(tmp_path):
    """Write a dataset where order 1 is corrected, order 2 has a late-arriving customer and order 3 is new.

    The late customer and the new order are both sent on the sentinel date 9999-12-31.
    """
    return write_tables(
        tmp_path / "data",
        raw_orders=[order(1), order(2, 7, amount=20.0, country="XB")],
        raw_customers=[customer(1)],
        products=[(1, "audio", 1.0)],
        order_feed=[
            with_sent_at(order(1, amount=11.0), "2026-07-01"),
            with_sent_at(order(3, amount=4.0), "9999-12-31 23:59:59"),
        ],
        customer_feed=[with_sent_at(customer(7), "9999-12-31")],
    )


def test_loads_share_orders_table_and_handle_max_date(spark, tmp_path, three_orders):
    def run_load(name):
        return LOAD_QUERIES[name](spark, three_orders, str(tmp_path))

    appended_df = run_load("append_order_feed").select("load_date", "appended")
    assert_rows_equal(appended_df, [(date(2026, 7, 1), 0), (date.max, 1)])
    assert_rows_equal(
        run_load("upsert_order_corrections").select("order_id", "status"),
        [(1, "updated"), (3, "inserted")],
    )
    assert_rows_equal(
        run_load("restate_monthly_revenue").select("revenue_before", "revenue_after"),
        [(10, 15)],
    )
    assert_rows_equal(
        run_load("upsert_customers").select("customer_id", "status"),
        [(1, "unchanged"), (7, "inserted")],
    )
    assert_rows_equal(
        run_load("recover_orphans").select("order_id", "status"), [(2, "recovered")]
    )

    clean_df = ShopStore(spark, str(tmp_path)).clean_orders()
    assert_rows_equal(clean_df.select("order_id"), [(1,), (2,), (3,)])
    assert_rows_equal(revenue.by_country(clean_df), [("XA", 15, 2), ("XB", 20, 1)])


def test_stale_monthly_totals_are_recomputed_after_compaction(
    spark, tmp_path, three_orders
):
    store = ShopStore(spark, str(tmp_path))
    queries.restate_monthly_revenue(spark, three_orders, store.folder)
    while store.orders.has_version(1):
        store.merge_orders(
            store.orders.read().selectExpr(
                "* EXCEPT (known_customer)", "true AS known_customer"
            )
        )
    restated_df = queries.restate_monthly_revenue(spark, three_orders, store.folder)
    assert_rows_equal(
        restated_df.select("country", "revenue_before", "revenue_after"),
        [("XA", 10, 15), ("XB", 0, 20)],
    )


def test_daily_job_publishes_reports_and_metrics_from_final_store_state(
    spark, tmp_path, three_orders
):
    def read_report_lines(name):
        (file,) = (tmp_path / "answers" / name).glob("*.csv")
        return file.read_text().splitlines()

    queries.daily_refresh_job(spark, three_orders, str(tmp_path))
    assert read_report_lines("daily_accounting")[1:] == [
        "2026-07-01,1,0,0,1,1,1,1,11.00",
        "9999-12-31,1,0,0,1,2,3,0,35.00",
    ]
    assert read_report_lines("revenue_by_country") == [
        "country,revenue,orders",
        "XB,20.00,1",
        "XA,15.00,2",
    ]
    assert read_report_lines("top_ten_customers")[1:] == ["7,Ann,20.00", "1,Ann,15.00"]
    assert (
        "orphans_set_aside,1" in read_report_lines("cleaning_accounting")
        and len(list(tmp_path.glob("answers/*"))) == 9
    )


def test_daily_job_cleans_export_once_for_counts_and_store(
    spark, tmp_path, three_orders
):
    export = Shop.from_parquet(spark, three_orders)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(amount):
        rows_read.add(1)
        return amount

    orders_df = export.raw_orders.withColumn("amount", count_reads("amount"))
    store = ShopStore(spark, str(tmp_path))
    shop = Shop.from_frames(
        raw_orders=orders_df,
        raw_customers=export.raw_customers,
        products=export.products,
    )
    DailyRefresh(store).start_from(shop)
    assert rows_read.value == 2
    assert_rows_equal(
        store.orders.read().select("order_id", "known_customer"),
        [(1, True), (2, False)],
    )


def test_daily_job_aggregates_export_once_and_shares_one_scan_across_loads(
    spark, tmp_path, work_of
):
    updated_ids = range(0, HISTORY_ROWS, 500)
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[
            *map(order, range(HISTORY_ROWS)),
            order(0),
            order(None),
            order(None, 7),
            order(-1, None),
            order(-2, 7),
        ],
        raw_customers=[customer(1), customer(1), customer(None)],
        products=[],
        order_feed=[
            with_sent_at(
                order(n, [1, 7, None, 8][n // 500 % 4]), f"2026-07-0{1 + n % 3}"
            )
            for n in [*updated_ids, 0]
        ],
        customer_feed=[with_sent_at(customer(7), "2026-07-02")] * 2,
    )
    refresh = DailyRefresh(ShopStore(spark, str(tmp_path / "store")))
    feeds = [
        read_table(spark, data_dir, name) for name in ("order_feed", "customer_feed")
    ]
    initial_io = work_of(lambda: refresh.start_from(Shop.from_parquet(spark, data_dir)))
    incremental_io = work_of(lambda: refresh.catch_up(*feeds, loads=3))
    assert_tables_equal(
        refresh.days(), run_sql(data_dir, get_query_sql("loads", "daily_refresh_job"))
    )
    # Two scans of the raw orders, two for the range-partitioned write, and one for the metrics and the journal.
    assert (
        round(initial_io["read"] / HISTORY_ROWS),
        round(incremental_io["read"] / HISTORY_ROWS),
    ) == (5, 1)


def test_daily_journal_initializes_from_previously_loaded_orders(
    spark, tmp_path, three_orders
):
    previous_dir = write_tables(
        tmp_path / "earlier",
        raw_orders=[order(5, amount=3.0)],
        raw_customers=[customer(1)],
    )
    refresh = DailyRefresh(ShopStore(spark, str(tmp_path / "store")))
    refresh.store.start_orders(Shop.from_parquet(spark, previous_dir))
    refresh.start_from(Shop.from_parquet(spark, three_orders))
    assert_rows_equal(
        refresh.journal.read().select("known_customer", "orders", "revenue"),
        [(True, 1, 3)],
    )


def test_purge_removes_ids_from_all_files_or_reports_remaining_folders(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[
            order(1, 7, ts="2024-06-30 23:59:59"),
            order(2, 8, ts="2024-07-01 00:00:00"),
        ],
        raw_customers=[
            *map(customer, [7, 8, None]),
            *[customer(9, signup_date=day) for day in ("2024-07-01", "x")],
        ],
    )
    retained_df = queries.purge_inactive_customers(
        spark, data_dir, str(tmp_path / "store")
    )
    assert_rows_equal(retained_df, [(None, 1, 10), (8, 1, 10), (9, 0, 0)])
    ids_on_disk = duckdb.sql(
        f"SELECT DISTINCT customer_id FROM '{tmp_path}/store/**/*.parquet'"
    ).fetchall()
    assert set(ids_on_disk) == {(None,), (8,), (9,)}

    previous_run_dirs = {f"file:{folder}" for folder in tmp_path.glob("store/*/*")}
    monkeypatch.setattr(storage, "_own_names", set())
    with pytest.raises(IncompletePurgeError) as exc_info:
        queries.purge_inactive_customers(
            spark, data_dir, str(tmp_path / "store"), active_since=date(2025, 1, 1)
        )
    assert set(exc_info.value.folders) == previous_run_dirs
    assert ShopStore(spark, str(tmp_path / "store")).customers.read().isEmpty()


@pytest.fixture
def long_history(spark, tmp_path, monkeypatch):
    """Create an export where every other customer is inactive and load it into a multi-file store."""
    # Force ID sets to be materialized, as they are for production-sized tables.
    monkeypatch.setattr(sizing, "TINY_FILE_BYTES", 0)
    timestamps = ["2024-06-30 23:59:59", "2024-07-01 00:00:00"]
    edge_cases = [
        order(1, 1),
        order(None, 2, ts=timestamps[0]),
        order(None, 3),
        order(-1, None),
        order(-2, 99),
        order(-3, ts=""),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[
            *(
                order(n * 7919 % HISTORY_ROWS, n % 20, ts=timestamps[n % 2])
                for n in range(HISTORY_ROWS)
            ),
            *edge_cases,
        ],
        raw_customers=[
            *map(customer, [*range(20), 1, None]),
            customer(20, signup_date=None),
        ],
    )
    shop = Shop.from_parquet(spark, data_dir)
    store = ShopStore(spark, str(tmp_path / "store"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        store.start_orders(shop)
        store.customers.create(shop.customers)
    return data_dir, shop, store


def assert_in_key_ranges(folder, key_column):
    ids_per_file = [
        pq.read_table(file)[key_column].drop_null().to_pylist()
        for file in folder.glob("*.parquet")
    ]
    ids = [value for file_ids in sorted(ids_per_file) for value in file_ids]
    assert ids and ids == sorted(set(ids))


def test_purge_preserves_key_ranges_without_sampling_or_shuffling_orders(
    spark, tmp_path, long_history, work_of
):
    data_dir, shop, store = long_history
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        original_conf = spark.conf.getAll
        io_metrics = work_of(
            lambda: retention.purge_inactive(
                store, shop.raw_customers, queries.ACTIVE_SINCE
            )
        )
        assert spark.conf.getAll == original_conf
    expected = run_sql(data_dir, get_query_sql("loads", "purge_inactive_customers"))
    assert_tables_equal(retention.totals_per_customer(store), expected)
    assert_rows_equal(
        store.quarantine().select("order_id", "customer_id"), [(-1, None), (-2, 99)]
    )
    assert_in_key_ranges(
        *tmp_path.glob("store/orders/*/known_customer=true"), "order_id"
    )
    assert_in_key_ranges(*tmp_path.glob("store/customers/*"), "customer_id")
    # One scan finds the active customers, one rewrites the orders, and two compute the totals before and after.
    assert (
        round(io_metrics["read"] / HISTORY_ROWS) == 4
        and io_metrics["shuffled"] < HISTORY_ROWS / 100
    )


@pytest.mark.parametrize("cause", ["changes", "no_broadcast"])
def test_purge_sorts_orders_when_range_partitioning_is_lost(
    spark, tmp_path, long_history, request, cause
):
    data_dir, shop, store = long_history
    if cause == "changes":
        store.merge_orders(store.orders.read().filter("order_id % 1000 = 0"))
    else:
        request.getfixturevalue(cause)
    retention.purge_inactive(store, shop.raw_customers, queries.ACTIVE_SINCE)
    expected = run_sql(data_dir, get_query_sql("loads", "purge_inactive_customers"))
    assert_tables_equal(retention.totals_per_customer(store), expected)
    assert_in_key_ranges(
        *tmp_path.glob("store/orders/*/known_customer=true"), "order_id"
    )


def test_correction_rewrites_only_affected_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_orders=[
            order(1, ts="2025-01-05 10:00:00"),
            order(2, ts="2025-02-05 10:00:00"),
        ],
        raw_customers=[customer(1)],
        order_feed=[
            with_sent_at(order(2, amount=7.0, ts="2025-03-05 10:00:00"), "2026-07-01")
        ],
    )
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    assert_rows_equal(
        queries.restate_monthly_revenue(spark, data_dir, str(tmp_path)),
        [
            (january, "XA", 1, 1, 10, 10, False),
            (february, "XA", 1, 0, 10, 0, True),
            (march, "XA", 0, 1, 0, 7, True),
        ],
    )
    written_df = spark.read.parquet(str(tmp_path / "monthly_figures" / "layer=1-*"))
    assert_rows_equal(written_df.select("order_month"), [(february,), (march,)])
