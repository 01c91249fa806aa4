"""Test that deduplication keeps the same rows whether it shuffles only candidate duplicates or all orders."""

import random

import pytest

from ordersieve.cleaning.shop import Shop, ColumnarShopDataset
from ordersieve.operators import repeats
from ordersieve.plans.costs import measure_shuffle_cost
from tests.compare import assert_tables_equal
from tests.shops import order, write_tables


@pytest.mark.parametrize(
    ("bitmaps", "nulls"), [(repeats.MAX_BITMAPS, 1), (repeats.MAX_BITMAPS, 3), (3, 2)]
)
def test_columnar_deduplication_matches_full_shuffle(
    spark, tmp_path, monkeypatch, bitmaps, nulls
):
    rng = random.Random(nulls)
    unique_ids = [
        *range(-300, 300),
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(63) for _ in range(200)),
    ]
    order_ids = [
        key
        for key in unique_ids
        for _ in range(rng.choices([1, 2, 3, 4, 5], [180, 17, 1, 1, 1])[0])
    ]
    order_ids += [None] * nulls + [1_000] * 3 + [2_000] * 4
    orders = [
        order(key, rng.choice([1, 2, None]), amount=rng.choice([1.0, -1.0, None]))
        for key in order_ids
    ]
    data_dir = write_tables(tmp_path, raw_orders=rng.sample(orders, len(orders)))
    monkeypatch.setattr(repeats, "MAX_BITMAPS", bitmaps)
    assert_tables_equal(
        ColumnarShopDataset.from_parquet(spark, data_dir).kept_orders,
        Shop.from_parquet(spark, data_dir).kept_orders,
    )


def test_orders_without_duplicates_are_not_shuffled(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_orders=[order(n) for n in [*range(5_000), *range(0, 5_000, 50)]]
    )
    deduplicated_df = ColumnarShopDataset.from_parquet(spark, data_dir).kept_orders
    assert (
        len(deduplicated_df.collect()) == 5_000
        and measure_shuffle_cost([deduplicated_df]).rows == 100
    )
