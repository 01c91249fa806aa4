"""Test data quality diagnostics against hand-computed or observed Spark results. All malformed input is synthetic."""

import statistics
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from ordersieve.quality import queries, repairs
from ordersieve.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.shops import customer, order, with_sent_at, make_shop, write_tables


def test_predicted_partition_balance_matches_actual_shuffle(spark, awkward_dir):
    expected = []
    for key in ("order_id", *queries.MATCH_KEYS):
        shuffled_df = read_table(spark, awkward_dir, "raw_orders").repartition(16, key)
        sizes = list(
            Counter(collect_rows(shuffled_df.select(F.spark_partition_id()))).values()
        )
        skew_ratio = max(sizes) / (sum(sizes) / 16)
        expected.append(
            (
                key,
                len(sizes),
                16 - len(sizes),
                statistics.median(sizes),
                max(sizes),
                skew_ratio,
            )
        )
    assert_rows_equal(
        queries.partition_balance(spark, awkward_dir, partitions=16), expected
    )


def test_timestamp_repair_requires_full_match_and_valid_date(spark):
    repairable = {
        " 2025-03-04 05:06:07 ": ("padded", datetime(2025, 3, 4, 5, 6, 7)),
        "2025-03-04T05:06:07.5Z": ("iso_8601", datetime(2025, 3, 4, 5, 6, 7)),
        "2025-03-04 05:06:07.999": ("fraction", datetime(2025, 3, 4, 5, 6, 7)),
        "2025-03-04": ("date_only", datetime(2025, 3, 4)),
        "04/03/2025 05:06": ("day_first", datetime(2025, 3, 4, 5, 6)),
    }
    unrepairable = [
        None,
        "soon",
        "2025-02-30",
        "03/13/2025 05:06",
        "2025-03-04T05:06:07+01:00",
        "2025-03-04 or so",
    ]
    shop = make_shop(
        spark,
        [order(n, ts=raw_ts) for n, raw_ts in enumerate([*repairable, *unrepairable])],
    )
    repairs_df = repairs.find_repairable_timestamps(shop.raw_orders).drop("order_id")
    assert_rows_equal(
        repairs_df, [(raw_ts, *repair) for raw_ts, repair in repairable.items()]
    )


def test_delivery_lag_revenue_share_is_cumulative(spark, tmp_path):
    early = with_sent_at(order(1), "2025-03-01 11:59:00")
    one_hour_late = with_sent_at(order(2), "2025-03-01 13:00:00")
    over_one_day_late = with_sent_at(
        order(3, amount=20.0), "2025-03-02 12:00:00.000001"
    )
    data_dir = write_tables(
        tmp_path,
        raw_customers=[customer(1)],
        order_feed=[early, one_hour_late, over_one_day_late, over_one_day_late],
    )
    shares = dict(
        queries.feed_delivery_lag(spark, data_dir)
        .select("wait", "revenue_share")
        .collect()
    )
    assert shares == {
        "minute": 0.25,
        "hour": 0.5,
        "day": 0.5,
        "week": 1,
        "month": 1,
        "year": 1,
    }
