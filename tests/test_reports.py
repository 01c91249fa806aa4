"""Test reports that have no SQL definition, non-default parameters, and output files."""

import csv
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersieve.cleaning.shop import Shop
from ordersieve.definitions import with_cleaning_ctes
from ordersieve.errors import ReconciliationError
from ordersieve.functions.labels import apply_label_rule, size_label, make_size_rule
from ordersieve.operators.sampling import stratified_sample
from ordersieve.quality.queries import approx_hot_keys
from ordersieve.reports import queries, revenue, sizes
from ordersieve.sources.literals import create_dataframe
from tests.brute_force import clipped, pagerank_scores
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows, run_sql
from tests.shops import customer, order, make_shop, write_tables


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_cleaned_rows(data_dir, sql):
    return collect_rows(run_sql(data_dir, with_cleaning_ctes(sql)))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_report_writes_single_sorted_csv_and_overwrites_on_rerun(spark, tmp_path):
    rows = [
        order(1, amount=0.5),
        order(2, amount=47_000_000.3, country="XB"),
        order(3, amount=7.0, country=None),
    ]
    data_dir = write_tables(
        tmp_path / "data", raw_orders=rows, raw_customers=[customer(1)]
    )
    for _ in range(2):
        queries.revenue_by_country(spark, data_dir, str(tmp_path))
    (csv_path,) = (tmp_path / "revenue_by_country").glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["country", "revenue", "orders"],
        ["XB", "47000000.30", "1"],
        ["", "7.00", "1"],
        ["XA", "0.50", "1"],
    ]


def test_enriched_orders_table_is_partitioned_by_month(spark, tiny_dir, tmp_path):
    for _ in range(2):
        enriched_df = queries.enriched_orders_table(spark, tiny_dir, str(tmp_path))
    march_df = spark.read.parquet(
        str(tmp_path / "enriched_orders" / "order_month=2025-03-01")
    )
    assert_tables_equal(
        march_df, enriched_df.filter("order_month = '2025-03-01'").drop("order_month")
    )
    assert_rows_equal(
        enriched_df.select("order_id"),
        query_cleaned_rows(tiny_dir, "SELECT order_id FROM clean_orders"),
    )


def test_average_order_value_rounds_half_up(spark):
    shop = make_shop(spark, [order(1, amount=1.0), order(2, amount=1.01)])
    customer_revenue_df = revenue.aggregate_revenue_by_customer(
        shop.valid_orders, shop.customers
    )
    assert_rows_equal(
        revenue.average_order_value_by_signup_year(customer_revenue_df), [(2020, 1.01)]
    )


def test_monthly_reports_support_custom_year_and_cutoff_date(spark):
    timestamps = [
        "2023-12-31 23:59:59",
        "2024-01-01 00:00:00",
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
    ]
    orders_df = make_shop(
        spark, [order(n, ts=ts) for n, ts in enumerate(timestamps)]
    ).clean_orders
    recent_df = revenue.filter_orders_since(orders_df, date(2024, 1, 1))
    assert_rows_equal(revenue.by_month(orders_df, 2024), [(1, 10), (12, 10)])
    assert_rows_equal(revenue.count_by_month(recent_df), [(1, 2), (12, 1)])
    months = [date(2024, 1, 1), date(2024, 12, 1), date(2025, 1, 1)]
    assert_rows_equal(
        revenue.count_by_month(recent_df, keep_years_apart=True),
        [(month, 1) for month in months],
    )


def test_udf_and_builtin_size_labels_match_at_boundaries(spark):
    labels = {
        None: None,
        "0.10": "small",
        "0.11": "medium",
        "200.00": "medium",
        "200.01": "large",
    }
    expected = [
        (text and Decimal(text), label, label) for text, label in labels.items()
    ]
    amounts_df = create_dataframe(
        spark, [row[:1] for row in expected], "amount decimal(18,2)"
    )
    amount = F.col("amount")
    assert_rows_equal(
        amounts_df.select(
            amount,
            size_label(amount, 0.1),
            apply_label_rule(amount, make_size_rule(0.1)),
        ),
        expected,
    )


def test_custom_rule_labels_orders_but_fails_size_validation(spark, tiny_dir):
    labelled_df = queries.label_orders_custom_rule(
        spark, tiny_dir, lambda amount: "odd" if amount % 1 else "whole"
    )
    expected_sql = (
        "SELECT order_id, amount, if(amount % 1 = 0, 'whole', 'odd') FROM clean_orders"
    )
    assert_rows_equal(labelled_df, query_cleaned_rows(tiny_dir, expected_sql))
    with pytest.raises(ReconciliationError):
        sizes.validate_size_counts(labelled_df)


def test_product_pagerank_converges_to_fixed_point(spark, data_dir):
    products_by_customer = group_by_key(
        query_cleaned_rows(
            data_dir,
            "SELECT customer_id, product_id FROM catalogued_orders ORDER BY ts, order_id",
        )
    )
    edges = Counter(
        (a, b)
        for sequence in products_by_customer.values()
        for a, b in pairwise(sequence)
        if a != b
    )
    product_ids = [
        product_id
        for (product_id,) in query_cleaned_rows(
            data_dir, "SELECT product_id FROM products ORDER BY product_id"
        )
    ]
    scored_ids, scores = zip(
        *sorted(queries.product_pagerank(spark, data_dir).collect()), strict=True
    )
    assert list(scored_ids) == product_ids and sum(scores) == pytest.approx(1)
    np.testing.assert_allclose(scores, pagerank_scores(product_ids, edges), rtol=1e-3)


def test_clipped_order_value_matches_brute_force(spark, data_dir):
    cents_by_category = group_by_key(
        query_cleaned_rows(
            data_dir,
            "SELECT category, CAST(amount * 100 AS BIGINT) FROM catalogued_orders",
        )
    )
    inliers_by_category = {
        category: clipped(values) for category, values in cents_by_category.items()
    }
    assert_rows_equal(
        queries.clipped_order_value(spark, data_dir),
        [
            (
                category,
                len(cents_by_category[category]),
                len(inliers),
                sum(inliers) / len(inliers) / 100,
                Decimal(max(inliers)) / 100,
            )
            for category, inliers in inliers_by_category.items()
        ],
    )


def test_approx_distinct_buyers_is_within_tolerance(spark, data_dir):
    orders = query_cleaned_rows(
        data_dir,
        "SELECT country, CAST(date_trunc('month', ts) AS DATE), customer_id FROM clean_orders",
    )
    buyers = group_by_key(((country, month), buyer) for country, month, buyer in orders)
    estimates = queries.approx_distinct_buyers(spark, data_dir).collect()
    assert {(row.country, row.order_month): row.orders for row in estimates} == {
        k: len(v) for k, v in buyers.items()
    }
    for country, month, _, monthly_estimate, ytd_estimate in estimates:
        ytd_buyers = {
            buyer
            for n in range(month.month)
            for buyer in buyers.get((country, month.replace(month=n + 1)), [])
        }
        assert monthly_estimate == pytest.approx(
            len(set(buyers[country, month])), rel=0.05
        )
        assert ytd_estimate == pytest.approx(len(ytd_buyers), rel=0.05)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts = group_by_key(
        query_cleaned_rows(
            data_dir, "SELECT country, amount FROM clean_orders ORDER BY amount"
        )
    )
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.country: row.orders for row in estimates} == {
        key: len(values) for key, values in amounts.items()
    }
    for country, order_count, *values in estimates:
        for q, value in zip((0.5, 0.9, 0.99), values, strict=True):
            ranks = range(
                bisect_left(amounts[country], value) + 1,
                bisect_right(amounts[country], value) + 1,
            )
            assert any(
                abs(rank - q * order_count) <= 0.001 * order_count + 1 for rank in ranks
            )


def test_all_hot_keys_are_reported_with_counts_within_tolerance(spark, data_dir):
    columns = ("customer_id", "product_id", "country")
    rows = query_cleaned_rows(
        data_dir, f"SELECT CAST(COLUMNS({list(columns)}) AS VARCHAR) FROM raw_orders"
    )
    exact_counts = Counter(
        cell for row in rows for cell in zip(columns, row, strict=True)
    )
    estimates = {
        (column, value): estimate
        for column, value, estimate in approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, n in exact_counts.items() if n >= 0.02 * len(rows)} <= set(
        estimates
    )
    assert all(
        exact_counts[key] >= 0.01 * len(rows)
        and abs(exact_counts[key] - n) <= 0.005 * len(rows)
        for key, n in estimates.items()
    )


def test_stratified_sample_has_expected_size_weights_and_distribution(spark, data_dir):
    orders_by_country = group_by_key(
        (row[-1], row)
        for row in query_cleaned_rows(
            data_dir, "SELECT * FROM clean_orders ORDER BY ts"
        )
    )
    sample_by_country = group_by_key(
        (row[-2], row)
        for row in collect_rows(queries.stratified_order_sample(spark, data_dir))
    )
    for country, rows in orders_by_country.items():
        size = min(len(rows), 200)
        sampled_rows = {row[:-1] for row in sample_by_country[country]}
        assert len(sampled_rows) == size and sampled_rows <= set(rows)
        assert [row[-1] for row in sample_by_country[country]] == [
            len(rows) / size
        ] * size
        assert len(sampled_rows & set(rows[: len(rows) // 2])) / size == pytest.approx(
            0.5, abs=5 * 0.5 / size**0.5
        )


def test_stratified_sample_depends_on_seed_not_row_order(spark, tiny_dir):
    orders_df = Shop.from_parquet(spark, tiny_dir).clean_orders

    def sample_order_ids(df, seed):
        return {
            row.order_id
            for row in stratified_sample(df, "country", "order_id", 20, seed).collect()
        }

    assert (
        sample_order_ids(orders_df, 1)
        == sample_order_ids(orders_df.repartition(5).sortWithinPartitions("amount"), 1)
        != sample_order_ids(orders_df, 2)
    )
