"""Tests that each query with a SQL definition returns exactly the same result as that SQL."""

from importlib.resources import files

import pytest

from ordersieve.catalog import PACKAGES, get_all_queries, get_package_queries
from ordersieve.definitions import get_query_sql
from ordersieve.reports.queries import revenue_by_country_sql
from tests.compare import assert_tables_equal, run_sql

QUERY_DEFINITIONS = {
    name: get_query_sql(package, name)
    for package in PACKAGES
    for name in get_package_queries(package)
    if files(f"ordersieve.{package}").joinpath("sql", f"{name}.sql").is_file()
}
EMPTY_INPUT_ROW_COUNTS = {
    "csv_quality_report": 9,
    "tuning_comparison": 11,
    "hot_customer_relief": 2,
}


def check(spark, data_dir, name):
    assert_tables_equal(
        get_all_queries()[name](spark, data_dir),
        run_sql(data_dir, QUERY_DEFINITIONS[name]),
    )


@pytest.mark.parametrize("name", QUERY_DEFINITIONS)
def test_matches_sql_on_realistic_data(spark, small_dir, name):
    check(spark, small_dir, name)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", QUERY_DEFINITIONS)
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, awkward_dir, name):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "dedup_orders",
        "tag_orders",
        "conflicting_order_copies",
        "customer_order_sequence",
    ],
)
def test_matches_sql_on_edge_cases_with_broadcast_joins(spark, awkward_dir, name):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize("name", QUERY_DEFINITIONS)
def test_matches_sql_on_empty_input(spark, empty_dir, name):
    check(spark, empty_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if name not in QUERY_DEFINITIONS]
)
def test_queries_without_sql_definition_handle_empty_input(spark, empty_dir, name):
    assert len(
        get_all_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_sql_definition_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name
        for name, statement in QUERY_DEFINITIONS.items()
        if run_sql(awkward_dir, statement).num_rows == 0
    ] == []


def test_revenue_by_country_sql_matches_definition_and_registers_view(
    spark, awkward_dir
):
    assert_tables_equal(
        revenue_by_country_sql(spark, awkward_dir),
        run_sql(awkward_dir, QUERY_DEFINITIONS["revenue_by_country"]),
    )
    assert_tables_equal(
        spark.table("clean_orders"),
        run_sql(awkward_dir, QUERY_DEFINITIONS["clean_orders"]),
    )
