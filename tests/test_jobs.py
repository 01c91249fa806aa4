"""Tests for the report job, data generator, tuning comparison and CLI."""

import math
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ordersieve.catalog import get_all_queries
from ordersieve.cleaning.accounting import METRICS_SCHEMA, OrderCounts
from ordersieve.cleaning.shop import Shop
from ordersieve.cli import main
from ordersieve.definitions import get_query_sql, with_cleaning_ctes
from ordersieve.errors import ReconciliationError
from ordersieve.jobs import generate, queries, tuning
from ordersieve.jobs.report import run_report
from ordersieve.jobs.tuning import build_standard_comparisons
from ordersieve.plans import comparison as measuring
from ordersieve.plans.comparison import Variant, compare
from ordersieve.reports.publish import ACCOUNTING_FOLDER
from ordersieve.session import scoped_settings
from ordersieve.sources.workspace import get_shared_folder
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows, run_sql
from tests.shops import customer, order, write_tables


def test_report_writes_all_outputs_and_overwrites_on_rerun(spark, small_dir, tmp_path):
    Shop.from_parquet(spark, small_dir).to_csv(str(tmp_path / "in"))
    stale_file = tmp_path / "out" / "monthly_revenue" / "part-stale.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("month,revenue\n1,1.00\n")
    (tmp_path / "out" / "notes.txt").write_text("not the job's")

    report = run_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    (expected_metrics,) = run_sql(
        small_dir, get_query_sql("cleaning", "data_quality_report")
    ).to_pylist()
    assert report.figures | {"reconciled": True} == expected_metrics
    stored_metrics_df = spark.read.csv(
        str(tmp_path / "out" / ACCOUNTING_FOLDER), METRICS_SCHEMA, header=True
    )
    assert_rows_equal(stored_metrics_df, report.figures.items())
    assert len(report.folders) == 8 and (tmp_path / "out" / "notes.txt").exists()
    for name, output_df in report.folders.items():
        package = "cleaning" if name == "orphan_orders" else "reports"
        assert_tables_equal(
            output_df,
            run_sql(small_dir, get_query_sql(package, name.removesuffix("_sql"))),
        )
    totals = collect_rows(report.control_totals())
    assert_rows_equal(
        run_report(spark, str(tmp_path / "in"), str(tmp_path / "out")).control_totals(),
        totals,
    )


def test_report_materializes_orders_once_and_prunes_to_clean_partition(
    spark, tiny_dir, tmp_path, plan_of
):
    Shop.from_parquet(spark, tiny_dir).to_csv(str(tmp_path / "in"))
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_dirs = set(scratch_dir.iterdir())
    run_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    tables = {
        folder.name.rpartition("-")[0]
        for folder in set(scratch_dir.iterdir()) - existing_dirs
    }
    assert tables - {"rdd"} == {"raw_customers", "products", "buyers", "judged-orders"}
    assert re.search(
        r"PartitionFilters: .*outcome#\d+ = clean", plan_of(spark.table("clean_orders"))
    )


def test_report_is_not_published_when_counts_do_not_reconcile(
    spark, tiny_dir, tmp_path, monkeypatch
):
    classify = Shop.judged_orders.func
    monkeypatch.setattr(
        Shop,
        "judged_orders",
        property(lambda shop: classify(shop).where("outcome != 'orphan'")),
    )
    Shop.from_parquet(spark, tiny_dir).to_csv(str(tmp_path / "in"))
    with pytest.raises(ReconciliationError, match=OrderCounts.__name__):
        run_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_report_is_not_published_when_clean_order_is_invalid(
    spark, tmp_path, monkeypatch
):
    classify = Shop.judged_orders.func
    valid = F.col("order_id") != 2
    monkeypatch.setattr(
        Shop,
        "judged_orders",
        property(lambda shop: classify(shop).withColumn("valid", valid)),
    )
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order(1), order(2)],
        raw_customers=[customer(1)],
        products=[],
    )
    Shop.from_parquet(spark, data_dir).to_csv(str(tmp_path / "in"))
    with pytest.raises(ReconciliationError):
        run_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("plain", [0, 5_000])
def test_report_counts_clean_orders_without_extra_scan(spark, tmp_path, work_of, plain):
    edge_cases = [
        order(None, 7),
        order(None, 8),
        order(-1, None),
        order(-2, amount=None),
        order(-3, ts=""),
        order(-4, 7),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            *(order(n, 1 + n % 2) for n in [*range(plain), *range(0, plain, 1_000)]),
            *edge_cases,
        ],
        raw_customers=[
            customer(1),
            customer(1),
            customer(2, None, None, None),
            customer(3),
            customer(None),
        ],
        products=[(1, "audio", 1.0)] * 2,
    )
    Shop.from_parquet(spark, data_dir).to_csv(str(tmp_path / "in"))
    io_metrics = work_of(
        lambda: run_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    (expected,) = (
        run_sql(data_dir, get_query_sql("cleaning", "data_quality_report"))
        .drop_columns("reconciled")
        .to_pylist()
    )
    assert_rows_equal(
        spark.read.csv(
            str(tmp_path / "out" / ACCOUNTING_FOLDER), METRICS_SCHEMA, header=True
        ),
        expected.items(),
    )
    # Two scans of the CSV input, plus three to compute the report outputs.
    assert 0 < io_metrics["read"] < 5 * plain + 500


def assert_proportion(mask, expected):
    assert mask.mean() == pytest.approx(
        expected, abs=5 * math.sqrt(expected * (1 - expected) / len(mask))
    )


def assert_uniform(values, low, high):
    assert low <= values.min() and values.max() <= high
    assert values.mean() == pytest.approx((low + high) / 2, abs=5 * values.sem())


def test_generated_orders_have_expected_defect_rates_and_distributions(spark):
    raw_orders = (
        generate.generate_messy_shop(spark, 200_000).raw_orders.toArrow().to_pandas()
    )
    orders = raw_orders.drop_duplicates()
    assert sorted(orders.order_id) == list(range(1, 200_001))
    assert set(raw_orders.order_id.value_counts()) == {1, 2}
    assert_proportion(raw_orders.order_id.value_counts() == 2, 0.02)
    assert_proportion(orders.customer_id > 2_000, 0.01)
    assert_proportion(orders.amount <= 0, 0.01)
    assert_proportion(orders.amount.isna(), 0.005)
    assert_proportion(orders.ts == generate.INVALID_TIMESTAMP, 0.005)
    for country, percentage in generate.COUNTRY_PERCENTAGES.items():
        assert_proportion(orders.country == country, percentage / 100)

    assert_uniform(orders.customer_id[orders.customer_id <= 2_000], 1, 2_000)
    assert_uniform(orders.customer_id[orders.customer_id > 2_000], 2_001, 2_500)
    assert_uniform(orders.product_id, 1, 500)
    assert_uniform(orders.amount[orders.amount <= 0], -200, 0)
    valid_ts = orders.ts[orders.ts != generate.INVALID_TIMESTAMP]
    parsed_ts = valid_ts.map(lambda text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    assert_uniform(
        (parsed_ts - datetime(2023, 1, 1)).dt.total_seconds(), 0, 1_276 * 86_400
    )
    valid_amounts = orders.amount[orders.amount > 0]
    assert valid_amounts.min() >= 1 and valid_amounts.mean() == pytest.approx(
        81, abs=5 * valid_amounts.sem()
    )
    assert (valid_amounts == valid_amounts.round(2)).all()


def test_generated_customers_and_products_have_expected_distributions(spark):
    shop = generate.generate_messy_shop(spark, 2_000_001)
    customers = shop.raw_customers.toArrow().to_pandas()
    products = shop.products.toArrow().to_pandas()
    assert sorted(
        customers.drop(columns="signup_date").drop_duplicates().customer_id
    ) == list(range(1, 20_002))
    assert_proportion(customers.groupby("customer_id").signup_date.nunique() == 2, 0.03)
    assert (customers.signup_date.min(), customers.signup_date.max()) == (
        "2020-01-01",
        "2025-06-30",
    )
    assert (
        sorted(products.product_id) == list(range(1, 501))
        and products.category.nunique() == 8
    )
    assert_uniform(products.unit_price, 1, 500)


def test_generated_rows_depend_only_on_seed(spark, monkeypatch):
    baseline_df = generate.generate_messy_shop(spark, 3_000).raw_orders
    monkeypatch.setattr(generate, "ROWS_PER_PARTITION", 70)
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_tables_equal(
            generate.generate_messy_shop(spark, 3_000).raw_orders, baseline_df
        )
    assert (
        generate.generate_messy_shop(spark, 3_000, seed=43)
        .raw_orders.intersect(baseline_df)
        .isEmpty()
    )


def test_generated_export_matches_returned_orders(spark, tiny_dir, tmp_path):
    orders_df = queries.generate_messy_dataset(spark, tiny_dir, str(tmp_path))
    assert_tables_equal(Shop.from_csv(spark, str(tmp_path)).raw_orders, orders_df)
    assert (
        orders_df.agg(F.max("order_id")).first()[0]
        == Shop.from_parquet(spark, tiny_dir).raw_orders.count()
    )


def test_generator_does_not_overwrite_existing_export(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("order_id\n1\n")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        generate.generate_messy_shop(spark, 10).to_csv(str(tmp_path))
    assert (tmp_path / "orders.csv").read_text() == "order_id\n1\n"


def test_tuning_reduces_costs_and_restores_session_config(spark, small_dir):
    original_conf = spark.conf.getAll
    result = {
        (row.comparison, row.variant): row
        for row in queries.tuning_comparison(spark, small_dir).collect()
    }
    assert spark.conf.getAll == original_conf
    assert len(result) == 11 and all(
        row.same_answer and row.answer_rows > 0 for row in result.values()
    )
    cost_metrics = {
        "joining": "shuffle_bytes",
        "partition_count": "shuffle_tasks",
        "skew": "max_task_rows",
        "reuse": "shuffle_rows",
    }
    for comparison, metric in cost_metrics.items():
        assert (
            0
            < result[comparison, "after"][metric]
            < result[comparison, "before"][metric]
        ), comparison
    assert (
        0
        < result["reuse", "after"].scanned_rows
        < result["reuse", "before"].scanned_rows
    )
    assert (
        result["reuse", "after"].cache_fill_seconds > 0
        and result["skew", "after"].median_task_rows > 0
    )


def test_tuning_computes_each_full_result_once_for_large_dataset(
    spark, tmp_path, monkeypatch
):
    orders = [
        order(n, n % 50, amount=1.0 + n % 300, ts="2025-03-01 12:00:00")
        for n in range(2_000)
    ]
    customers = [customer(n) for n in range(50)]
    products = [(1, "audio", 1.0)]
    data_dir = write_tables(
        tmp_path,
        raw_orders=orders + orders[:9],
        raw_customers=customers,
        products=products,
    )
    comparisons = build_standard_comparisons(Shop.from_parquet(spark, data_dir))
    expected = {
        name: measuring.measure(spark, comparisons[name]["after"], name).answer_checksum
        for name in comparisons
    }
    original_digest = measuring._digest
    reads_export = []

    def digest_spy(df):
        reads_export.append(
            any("raw_orders.parquet" in path for path in df.inputFiles())
        )
        return original_digest(df)

    monkeypatch.setattr(measuring, "_digest", digest_spy)
    monkeypatch.setattr(tuning, "WARM_UP_ORDERS", 200, raising=False)
    result = queries.tuning_comparison(spark, data_dir).collect()
    assert len(result) == 11 and all(
        row.answer_checksum == expected[row.comparison] for row in result
    )
    # Each of the 13 queries has a warm-up run and a timed run. Only the four timed "reuse" runs read the export.
    assert (len(reads_export), sum(reads_export)) == (26, 4)


def test_tuning_compares_same_variants_when_customers_cannot_be_broadcast(
    spark, awkward_dir
):
    comparisons = build_standard_comparisons(Shop.from_parquet(spark, awkward_dir))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = queries.tuning_comparison(spark, awkward_dir).select(
            "comparison", "variant", "setup", "applicable"
        )
    variants = [
        (name, label, variant)
        for name in comparisons
        for label, variant in comparisons[name].items()
    ]
    assert_rows_equal(
        result_df,
        [
            (name, label, variant.setup, label != "broadcast")
            for name, label, variant in variants
        ],
    )


def test_skew_mitigation_halves_max_task_rows(spark, small_dir, tmp_path):
    totals_sql = "SELECT count(*) AS n, sum(amount) AS paid FROM clean_orders GROUP BY customer_id"
    expected = run_sql(
        small_dir,
        with_cleaning_ctes(f"SELECT sum(n), sum(paid), max(n) FROM ({totals_sql})"),
    )
    ((order_count, revenue, hot_key_rows),) = collect_rows(expected)
    before, after = queries.hot_customer_relief(
        spark, small_dir, str(tmp_path)
    ).collect()
    assert [before[:3], after[:3]] == [
        ("before", order_count, revenue),
        ("after", order_count, revenue),
    ]
    assert (
        0
        < before.median_rows
        < after.median_rows
        < after.max_rows
        <= hot_key_rows / 2
        <= before.max_rows / 2
    )
    stored_df = spark.read.csv(
        str(tmp_path / "hot_customer_relief"), header=True, inferSchema=True
    )
    assert stored_df.where("seconds > 0 AND preparation_seconds > 0").count() == 2


def test_compare_raises_when_variant_results_differ(spark):
    variants = {
        "before": Variant("right", [spark.range(3)]),
        "after": Variant("wrong", [spark.range(1, 4)]),
    }
    with pytest.raises(ReconciliationError, match="wrong"):
        compare(spark, {"made up": variants})


def test_cli_runs_generate_report_and_sql_commands(spark, tmp_path, capsys):
    export_dir = str(tmp_path / "export")
    main(["generate", export_dir, "--orders", "2000"], spark)
    main(["report", export_dir, str(tmp_path / "report"), "--year", "2024"], spark)
    main(
        [
            "sql",
            export_dir,
            "SELECT count(DISTINCT country) AS countries FROM clean_orders",
        ],
        spark,
    )
    stdout = capsys.readouterr().out
    assert (
        "orphans_set_aside" in stdout
        and "best_category_per_country" in stdout
        and "|8        |" in stdout
    )
    main(
        [
            "sql",
            export_dir,
            "SELECT * FROM clean_orders",
            "--output-dir",
            str(tmp_path / "rows"),
        ],
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "rows")).count()
        == spark.table("clean_orders").count()
        > 1_900
    )


def test_cli_lists_queries_and_writes_results(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    for name in ("order_size_counts", "monthly_revenue"):
        main(["query", name, tiny_dir, "--output-dir", str(tmp_path)], spark)
    assert spark.read.parquet(str(tmp_path / "order_size_counts")).count() == 3
    assert spark.read.csv(str(tmp_path / "monthly_revenue"), header=True).count() == 12
