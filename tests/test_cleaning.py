"""Tests for the cleaning rules, using rows whose outcomes can be verified by hand."""

import random
from dataclasses import replace
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from ordersieve.cleaning import accounting, orders
from ordersieve.cleaning.accounting import OrderCounts
from ordersieve.cleaning.customers import get_latest_records
from ordersieve.cleaning.shop import Shop
from ordersieve.errors import ReconciliationError
from ordersieve.functions.money import CENT, to_money
from ordersieve.plans.costs import measure_shuffle_cost
from ordersieve.session import scoped_settings
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.schemas import ORDERS_SCHEMA
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    largest_partition_fraction,
)
from tests.shops import customer, order, make_shop


def select_outcomes(shop):
    return shop.tagged_orders.select("order_id", "outcome")


def test_row_is_tagged_with_first_failed_rule(spark):
    invalid_fields = {"customer_id": 9, "amount": None, "ts": "never"}
    rows = [
        order(1, **invalid_fields),
        order(1, **invalid_fields),
        order(2, 9, ts="never"),
        order(3, 9),
        order(4),
    ]
    expected = [
        (1, "duplicate"),
        (1, "bad_amount"),
        (2, "bad_timestamp"),
        (3, "orphan"),
        (4, "clean"),
    ]
    assert_rows_equal(select_outcomes(make_shop(spark, rows)), expected)


def test_deduplicate_keeps_first_sorted_row_intact_even_if_invalid(spark):
    shop = make_shop(
        spark, [order(1, amount=5.0, country="XA"), order(1, amount=-5.0, country="XZ")]
    )
    assert_rows_equal(
        orders.deduplicate(shop.raw_orders), [order(1, amount=-5.0, country="XZ")]
    )
    assert shop.clean_orders.isEmpty()


def test_deduplicate_ranks_numbers_before_nan_before_null(spark):
    rows = [order(1, amount=amount) for amount in (None, nan, inf)]
    rows += [order(2, amount=amount) for amount in (None, nan)]
    assert_rows_equal(
        orders.deduplicate(make_shop(spark, rows).raw_orders),
        [order(1, amount=inf), order(2, amount=nan)],
    )


def test_null_order_ids_are_deduplicated_as_one_key(spark):
    assert_rows_equal(
        select_outcomes(make_shop(spark, [order(None), order(None, 2)])),
        [(None, "clean"), (None, "duplicate")],
    )


def test_order_with_null_customer_id_is_orphan(spark):
    assert_rows_equal(
        select_outcomes(make_shop(spark, [order(1, None)], [customer(None)])),
        [(1, "orphan")],
    )


def test_amounts_are_validated_before_rounding_half_up(spark):
    valid_amounts = {
        0.004: "0.00",
        1.005: "1.01",
        2.675: "2.68",
        9999999999999998.0: "9999999999999998.00",
    }
    invalid_amounts = [None, nan, inf, -inf, 0.0, -0.0, -1.0, 1e16]
    shop = make_shop(
        spark,
        [
            order(n, amount=amount)
            for n, amount in enumerate([*valid_amounts, *invalid_amounts])
        ],
    )
    assert_rows_equal(
        shop.clean_orders.select("amount"),
        [(Decimal(text),) for text in valid_amounts.values()],
    )


def test_to_money_matches_decimal_rounding_across_magnitudes(spark):
    rng = random.Random(8)
    amounts = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(16), rng.randrange(5))
        for _ in range(20_000)
    ]
    rounded_df = create_dataframe(
        spark, enumerate(amounts), "n long, amount double"
    ).select("n", to_money(F.col("amount")))
    assert_rows_equal(
        rounded_df,
        enumerate(
            Decimal(str(amount)).quantize(CENT, ROUND_HALF_UP) for amount in amounts
        ),
    )


def test_accepts_only_valid_timestamps_in_exact_format(spark):
    valid_timestamps = [
        "0001-01-01 00:00:00",
        "1582-10-10 08:00:00",
        "2024-02-29 23:59:59",
        "2025-03-09 02:30:00",
    ]
    invalid_timestamps = [
        None,
        "",
        "2025-02-01",
        "2025-02-29 00:00:00",
        "2025-02-01 24:00:00",
        "2025-02-01 23:59:60",
    ]
    invalid_timestamps += [
        "2025-2-1 1:2:3",
        "2025-02-01T00:00:00",
        " 2025-02-01 00:00:00",
        "2025-02-01 00:00:00\n",
    ]
    shop = make_shop(
        spark,
        [
            order(n, ts=text)
            for n, text in enumerate(valid_timestamps + invalid_timestamps)
        ],
    )
    assert_rows_equal(
        shop.clean_orders.select("ts"),
        [(datetime.fromisoformat(text),) for text in valid_timestamps],
    )
    assert_rows_equal(
        orders.get_bad_timestamp_orders(shop.raw_orders).select("ts"),
        [(text,) for text in invalid_timestamps],
    )


def test_customer_deduplication_keeps_max_signup_string_and_is_idempotent(spark):
    latest_rows = [
        customer(1, "Zed", signup_date="2021-01-01"),
        customer(2, "Ann"),
        customer(3, signup_date="unknown"),
    ]
    duplicate_rows = [
        customer(1),
        customer(1, signup_date=None),
        customer(2, "Bo"),
        customer(2, None),
        customer(3),
    ]
    cleaned_df = make_shop(spark, [], duplicate_rows + latest_rows).customers
    assert_rows_equal(cleaned_df, latest_rows)
    assert_tables_equal(get_latest_records(cleaned_df), cleaned_df)


def test_reconcile_raises_on_inconsistent_counts():
    counts = OrderCounts(
        start=15, valid=9, duplicate=1, bad_amount=2, bad_timestamp=3, orphan=4, clean=5
    )
    counts.reconcile()
    with pytest.raises(ReconciliationError, match="at the start"):
        replace(counts, start=16).reconcile()
    with pytest.raises(ReconciliationError, match="valid orders"):
        replace(counts, valid=10).reconcile()


@pytest.mark.parametrize("copies", [0, 2])
def test_dropped_or_duplicated_order_fails_reconciliation(spark, copies):
    shop = make_shop(spark, [order(1), order(2), order(2)])
    repeat_count = F.when(F.col("order_id") == 2, copies).otherwise(1)
    corrupted_df = shop.judged_orders.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), repeat_count))
    )
    with pytest.raises(ReconciliationError):
        accounting.count_orders(shop.raw_orders, corrupted_df)
    with pytest.raises(ReconciliationError, match="rows=3, distinct=2"):
        accounting.build_cleaning_waterfall(shop.raw_orders, corrupted_df, "country")


@pytest.fixture
def flooded_shop(spark):
    """Build a skewed dataset in which half of the rows are duplicates of one order."""
    order_id = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    orders_df = spark.range(0, 40_000, numPartitions=80).select(
        order_id, order_id % 50_021, *map(F.lit, order(0)[2:])
    )
    return Shop.from_frames(
        raw_orders=orders_df.toDF(*ORDERS_SCHEMA.names),
        raw_customers=spark.range(30_000).toDF("customer_id"),
    )


def test_classification_does_not_shuffle_hot_key_duplicates(flooded_shop):
    counts_df = flooded_shop.judged_orders.groupBy("outcome").count()
    assert dict(counts_df.collect()) == {"clean": 15_001, "orphan": 5_000}
    assert measure_shuffle_cost([counts_df]).rows < 21_000


def test_tagging_distributes_hot_key_duplicates_across_partitions(
    spark, flooded_shop, no_broadcast
):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert largest_partition_fraction(flooded_shop.tagged_orders) < 0.2
