"""Tests for the quality gate with user-defined rules."""

import pytest
from pyspark.sql import functions as F

from ordersieve.quality.gate import QualityGate, ReferenceRule, RowRule, UniqueRule
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal


def make_rules(max_failure_pct):
    return [
        UniqueRule("once", "sales", 25, "id"),
        RowRule("small", "sales", max_failure_pct, F.col("units") < 10),
        ReferenceRule("listed", "sales", 25, "shop", "shops"),
    ]


@pytest.fixture
def tables(spark):
    sales = [(1, "a", 1), (1, "x", 50), (2, "a", None), (3, "a", 2)]
    shops_df = create_dataframe(spark, [("a",), ("a",), (None,)], "shop string")
    return {
        "sales": create_dataframe(spark, sales, "id long, shop string, units int"),
        "shops": shops_df,
    }


def test_persists_failed_rows_per_run_and_gates_on_latest_result(
    spark, tmp_path, tables, stop_at_write
):
    gate = QualityGate(spark, str(tmp_path))
    assert not gate.is_fit_to_publish("march")
    results_df = gate.check("march", tables, make_rules(50))
    assert_rows_equal(
        results_df,
        [
            ("once", 4, 1, True, True),
            ("small", 4, 2, True, True),
            ("listed", 4, 1, True, True),
        ],
    )
    assert gate.is_fit_to_publish("march") and not gate.is_fit_to_publish("april")

    assert_rows_equal(
        gate.check("march", tables, make_rules(49.9)).filter("NOT passed"),
        [("small", 4, 2, False, False)],
    )
    with stop_at_write(1):
        gate.check("march", tables, make_rules(100))
    assert not gate.is_fit_to_publish("march")

    evidence_paths_by_run = dict(
        gate.results.read().select("run", "evidence").collect()
    )
    assert sorted(evidence_paths_by_run) == [1, 2]
    for evidence_path in evidence_paths_by_run.values():
        expected = [
            (1, "x", 50, ["once", "small", "listed"]),
            (2, "a", None, ["small"]),
        ]
        assert_rows_equal(spark.read.parquet(f"{evidence_path}/sales"), expected)


def test_rejects_duplicate_rule_names(spark, tmp_path, tables):
    with pytest.raises(ValueError, match="name of its own"):
        QualityGate(spark, str(tmp_path)).check("march", tables, make_rules(1) * 2)
