"""Test that the standard reports use physical plans that scale."""

import re

import pytest

from ordersieve.cleaning.shop import Shop
from ordersieve.jobs.tuning import build_standard_comparisons
from ordersieve.plans.costs import measure_shuffle_cost
from ordersieve.plans.reuse import reused
from ordersieve.plans.sizing import fits_broadcast, is_tiny
from ordersieve.reports import revenue
from ordersieve.reports.enriched import enrich_orders
from ordersieve.session import scoped_settings
from ordersieve.sources.workspace import stage
from tests.shops import customer, order, write_tables


@pytest.fixture
def shop(spark, small_dir):
    return Shop.from_parquet(spark, small_dir)


def test_cleaning_shuffles_orders_once_and_prunes_customer_columns(shop, plan_of):
    report_df = revenue.by_country(shop.clean_orders)
    assert "ReadSchema: struct<customer_id:bigint>" in plan_of(report_df)
    report_df.collect()
    assert measure_shuffle_cost([report_df]).rows <= shop.raw_orders.count()


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    long_name = "x" * 40_000
    customers = [customer(n, long_name) for n in range(2_000)]
    data_dir = write_tables(
        tmp_path, raw_orders=[order(1)], raw_customers=customers, products=[]
    )
    compressed_shop = Shop.from_parquet(spark, data_dir)
    assert is_tiny(compressed_shop.raw_customers) and not fits_broadcast(
        compressed_shop.raw_customers
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        plan = (
            enrich_orders(compressed_shop)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "SortMergeJoin [customer_id" in plan
        and "BroadcastHashJoin [customer_id" not in plan
    )


def test_customer_reports_aggregate_before_join(shop, no_broadcast, plan_of):
    report_df = revenue.top_customers(
        revenue.aggregate_revenue_by_customer(shop.valid_orders, shop.customers)
    )
    assert "TakeOrderedAndProject" in plan_of(report_df)
    report_df.collect()
    assert measure_shuffle_cost([report_df]).rows < 1.5 * shop.raw_orders.count()


def test_year_filter_is_pushed_down_to_staged_orders_scan(shop, plan_of):
    plan = plan_of(revenue.by_month(stage(shop.clean_orders, "clean-orders")))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)


def test_tuning_variants_use_expected_physical_plans(spark, shop, plan_of):
    def get_variant_plan(variant):
        with scoped_settings(spark, variant.settings):
            return plan_of(variant.answers[0].select("*"))

    comparisons = build_standard_comparisons(shop)
    shuffle_plan, preaggregated_plan, broadcast_plan = map(
        get_variant_plan, comparisons["joining"].values()
    )
    assert (
        "SortMergeJoin" in shuffle_plan
        and "SortMergeJoin" in preaggregated_plan
        and "SortMergeJoin" not in broadcast_plan
    )
    udf_plan, builtin_plan = map(get_variant_plan, comparisons["custom_code"].values())
    assert "ArrowEvalPython" in udf_plan and "Python" not in builtin_plan
    uncached_variant, cached_variant = comparisons["reuse"].values()
    assert "InMemoryTableScan" not in get_variant_plan(uncached_variant)
    with reused(cached_variant.cached):
        assert "InMemoryTableScan" in get_variant_plan(cached_variant)
