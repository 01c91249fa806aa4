"""Test generic operators against brute-force results and verify their handling of data skew."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersieve.functions.draws import RowSampler
from ordersieve.operators.clipping import sigma_clip
from ordersieve.operators.components import connected_components
from ordersieve.operators.cooccurrence import count_pairs
from ordersieve.operators.frequent import find_frequent_values
from ordersieve.operators.id_set import IdSet
from ordersieve.operators.lookup import LookupJoin, join_dimension
from ordersieve.operators.ordered_scan import scan_in_order
from ordersieve.operators.pagerank import pagerank
from ordersieve.operators.quantiles import exact_quantiles
from ordersieve.operators.ranking import first_per_key, flag_repeats, top_per_group
from ordersieve.operators.sampling import stratified_sample
from ordersieve.operators.skew import find_hot_keys
from ordersieve.plans.costs import measure_shuffle_cost
from ordersieve.plans.sizing import fits_broadcast
from ordersieve.session import scoped_settings
from ordersieve.settings import MIN_SLICE_ROWS
from ordersieve.sources.literals import create_dataframe
from tests.brute_force import clipped, pagerank_scores
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    largest_partition_fraction,
    collect_rows,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where keys 0 and null each have a third of the rows. AQE is off to keep eight shuffle partitions."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 5_000 + 1
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield spark.range(0, NUM_ROWS, numPartitions=40).select(
            "id", key.alias("key"), (F.col("id") % 7).alias("value")
        )


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    assert {row.hot_key for row in find_hot_keys(skewed, "key").collect()} == {0, None}
    assert find_hot_keys(skewed, "id") is None


def test_find_hot_keys_ignores_keys_below_min_slice_rows(spark, skewed):
    with scoped_settings(spark, {MIN_SLICE_ROWS.name: NUM_ROWS // 2}):
        assert find_hot_keys(skewed, "key") is None


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    ids_df = spark.range(1_000)
    assert fits_broadcast(ids_df.withColumn("text", F.lit("short")))
    assert not fits_broadcast(ids_df.withColumn("text", F.repeat(F.lit("x"), 100_000)))
    assert not fits_broadcast(spark.range(10_000_000))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_strategies_match_plain_join(spark, skewed, no_broadcast, how):
    dimension_df = create_dataframe(
        spark,
        [(key, f"row {key}") for key in [None, *range(3_000)]],
        "key long, detail string",
    )
    for lookup in (
        LookupJoin("key", broadcast=True),
        LookupJoin("key"),
        LookupJoin.measure(skewed, dimension_df, "key"),
    ):
        joined_df = lookup.join(skewed, dimension_df, how, spread_by="id")
        assert_tables_equal(
            joined_df, skewed.join(dimension_df, "key", how).select(*joined_df.columns)
        )


def test_shuffle_lookup_spreads_hot_keys_across_partitions(spark, skewed, no_broadcast):
    dimension_df = spark.range(3_000).selectExpr("id AS key", "id AS detail")
    assert largest_partition_fraction(skewed.join(dimension_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(
            join_dimension(skewed, dimension_df, "key", "left", spread_by="id")
        )
        < 0.2
    )


@pytest.mark.parametrize("threshold", ["10MB", -1])
def test_id_set_membership_is_exact_across_int64_range(spark, threshold):
    members = [None, -(2**63), -65, -1, 0, 63, 63, 64, 2**40, 2**63 - 1]
    probes = [*members, -(2**63) + 1, -64, -2, 1, 62, 65, 127, 2**40 + 64, 2**63 - 2]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        id_set = IdSet(
            create_dataframe(spark, [(key,) for key in members], "key long"), "key"
        )
        flagged_df = id_set.flag(
            create_dataframe(spark, enumerate(probes), "id long, key long"),
            "held",
            spread_by="id",
        )
        assert_rows_equal(
            flagged_df,
            [
                (n, key, key is not None and key in members)
                for n, key in enumerate(probes)
            ],
        )


def test_id_set_spreads_hot_keys_without_broadcast(spark, skewed, no_broadcast):
    id_set = IdSet(spark.range(3_000).toDF("key"), "key")
    assert largest_partition_fraction(id_set.flag(skewed, "held", spread_by="id")) < 0.2


def test_first_per_key_reduces_hot_key_before_shuffle(skewed):
    first_df = first_per_key(skewed.filter("key = 0"), ["key"], [F.desc("id")])
    assert [row.id for row in first_df.collect()] == [NUM_ROWS - 3]
    assert measure_shuffle_cost([first_df]).rows == 40


@pytest.mark.parametrize("count", [3, 1_200])
def test_top_per_group_handles_small_and_large_limits(spark, count):
    df = spark.range(0, NUM_ROWS, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_per_group(df, ["key"], [F.asc("id")], count)
    assert_rows_equal(top_df, [(n, n % 2, n // 2 + 1) for n in range(2 * count)])


def test_flag_repeats_spreads_exact_duplicates_across_partitions(skewed):
    duplicates_df = skewed.drop("id")
    flagged_df = flag_repeats(duplicates_df, "key", [F.asc("value")])
    assert_tables_equal(flagged_df.drop("repeated"), duplicates_df)
    assert_tables_equal(
        flagged_df.filter("NOT repeated").drop("repeated"),
        first_per_key(duplicates_df, ["key"], [F.asc("value")]),
    )
    assert largest_partition_fraction(flagged_df) < 0.2


@pytest.mark.parametrize("keys", [["key"], ["key", "value"], []])
def test_ordered_scan_matches_window_functions(skewed, plan_of, keys):
    order_by = [F.col("value"), -F.col("id")]
    nullable_value = F.nullif("value", F.lit(3))
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = skewed.withColumns(
        {
            "sum": F.coalesce(F.sum(nullable_value).over(window), F.lit(0)),
            "before": F.lag("id").over(window),
        }
    )
    scanned_df = scan_in_order(
        skewed,
        keys,
        order_by,
        totals={"sum": nullable_value},
        previous={"before": F.col("id")},
    )
    assert_tables_equal(scanned_df, expected_df)
    assert largest_partition_fraction(scanned_df) < 0.2
    assert "NestedLoop" not in plan_of(scanned_df)


def test_ordered_scan_shuffles_rows_once(spark, skewed):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": True}):
        scanned_df = scan_in_order(
            skewed, ["key"], [F.col("id")], totals={"sum": F.col("value")}
        ).agg(F.max("sum"))
        scanned_df.collect()
    assert NUM_ROWS <= measure_shuffle_cost([scanned_df]).rows < 1.1 * NUM_ROWS


def test_ordered_scan_plan_stays_small_with_many_partitions(spark, plan_of):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": 1_000}):
        scanned_df = scan_in_order(
            spark.range(400_000), [], [F.col("id")], totals={"number": F.lit(1)}
        )
        assert len(plan_of(scanned_df)) < 20_000


def test_ordered_scan_is_correct_with_unrepresentative_slice_boundaries(skewed):
    subset_df = skewed.filter("id % 997 < 2")
    scanned_df = scan_in_order(
        subset_df,
        ["key"],
        [F.col("id")],
        previous={"before": F.col("id")},
        shaped_like=skewed,
    )
    assert_tables_equal(
        scanned_df,
        subset_df.withColumn(
            "before", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
        ),
    )


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(1)
    groups = {
        key: sorted(rng.randrange(size) for _ in range(size))
        for key, size in enumerate([1, 2, 5, 6, 3_000])
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (0, None),
        (None, 1),
    ]
    quantiles = {"fifth": Fraction(1, 5), "half": Fraction(1, 2), "all": Fraction(1)}
    assert_rows_equal(
        exact_quantiles(
            create_dataframe(spark, rows, "key long, value long"),
            "key",
            "value",
            quantiles,
        ),
        [
            (key, *[group[math.ceil(q * len(group)) - 1] for q in quantiles.values()])
            for key, group in groups.items()
        ],
    )


def test_count_pairs_handles_small_and_large_baskets(spark):
    rng = random.Random(2)
    sizes = [1, 2, 2, 3, 32, 33, 90, 400, 700] + [4] * 200
    baskets = [
        sorted(rng.sample(range(-20, 30 if size < 10 else 1_200), size))
        for size in sizes
    ]
    expected_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    pairs_df = count_pairs(
        create_dataframe(spark, [(basket,) for basket in baskets], "items array<long>")
    )
    assert {(a, b): n for a, b, n in collect_rows(pairs_df)} == expected_counts


def test_connected_components_handles_long_chains_and_star_graphs(spark, no_broadcast):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(2_000, leaf) for leaf in range(1_000, 1_400)],
        (5_000, 5_000),
        (-1, -2),
        (-2, -1),
    ]
    expected = (
        [(n, 0) for n in chain]
        + [(n, 1_000) for n in [*range(1_000, 1_400), 2_000]]
        + [(-1, -2), (-2, -2)]
    )
    assert_rows_equal(
        connected_components(create_dataframe(spark, edges, "a long, b long")), expected
    )


def test_pagerank_converges_on_cycles_chains_and_dangling_nodes(spark):
    edges = {(0, 1): 1, (1, 0): 1, (2, 0): 1, (2, 3): 9} | {
        (n, n + 1): 1 for n in range(3, 20)
    }
    nodes = list(range(25))
    edges_df = create_dataframe(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        "source long, target long, weight long",
    )
    scores = dict(pagerank(spark.range(len(nodes)), edges_df).collect())
    np.testing.assert_allclose(
        [scores[node] for node in nodes], pagerank_scores(nodes, edges), rtol=5e-4
    )


def test_sigma_clip_is_exact_at_threshold_and_for_large_values(spark):
    rng = random.Random(5)
    groups = {
        "exactly three deviations out": [1_010] * 9 + [7_777],
        "just beyond": [1_010] * 10 + [7_777],
        "low outlier": [10**17 + n for n in range(300)] + [5],
        "single": [4],
        None: [round(rng.lognormvariate(7, 1.2)) for _ in range(2_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    inliers_by_key = {key: clipped(values) for key, values in groups.items()}
    assert [
        len(inliers_by_key["exactly three deviations out"]),
        len(inliers_by_key["just beyond"]),
    ] == [10, 10]
    assert_rows_equal(
        sigma_clip(
            create_dataframe(spark, rows, "key string, value long"), "key", "value"
        ),
        [
            (
                key,
                len(groups[key]),
                len(inliers),
                sum(inliers) / len(inliers),
                max(inliers),
            )
            for key, inliers in inliers_by_key.items()
        ],
    )


def test_frequent_values_are_found_whether_clustered_or_scattered(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id < 0.02 * NUM_ROWS, -1)
        .when(row_id % 49 == 0, None)
        .when(row_id % 101 == 1, -3)
        .otherwise(row_id)
    )
    df = spark.range(0, NUM_ROWS, numPartitions=7).select(value.alias("value"))
    exact_counts = Counter(
        None if row[0] is None else str(row[0]) for row in collect_rows(df)
    )
    estimates = {
        row.key_value: row.est_rows
        for row in find_frequent_values(df, ["value"], 0.02, 0.002).collect()
    }
    assert set(estimates) == {"-1", None}
    assert all(
        0 <= estimate - exact_counts[key] <= 0.002 * NUM_ROWS
        for key, estimate in estimates.items()
    )


def test_prefiltering_large_strata_keeps_rows_with_lowest_random_values(skewed):
    strata_df = skewed.withColumn("key", F.col("key") % 100)
    expected_df = top_per_group(
        strata_df, ["key"], [RowSampler(F.col("id"), 9).uniform("lot")], 50
    ).drop("place")
    assert_tables_equal(
        stratified_sample(strata_df, "key", "id", 50, seed=9).drop("weight"),
        expected_df,
    )
