"""Tests that job results are unchanged when shuffle files and cached data are lost between steps."""

import pytest

from ordersieve.catalog import get_package_queries
from ordersieve.definitions import get_query_sql
from tests.compare import assert_tables_equal, run_sql


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("quality", "customer_identity_groups"),
        ("reports", "customer_order_sequence"),
        ("loads", "recover_orphans"),
        ("streaming", "stream_quality_counts"),
        ("streaming", "stream_top_customers"),
    ],
)
def test_job_recovers_from_executor_loss(spark, awkward_dir, losses, package, name):
    assert_tables_equal(
        get_package_queries(package)[name](spark, awkward_dir),
        run_sql(awkward_dir, get_query_sql(package, name)),
    )
    assert losses
