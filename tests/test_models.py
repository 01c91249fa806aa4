"""Tests that evaluate the models on holdout orders and check for data leakage."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordersieve.definitions import with_cleaning_ctes
from ordersieve.models import queries, recommendations
from ordersieve.session import scoped_settings
from tests.compare import assert_tables_equal, run_sql
from tests.shops import customer, order, write_tables

CUTOFF = datetime(2026, 1, 1)


def query_cleaned_data(data_dir, statement):
    return run_sql(data_dir, with_cleaning_ctes(statement))


def to_pandas(df):
    return df.toArrow().to_pandas()


def copy_with_later_orders_changed(data_dir, output_dir, cutoff, replacements):
    """Copy the dataset, applying SQL ``replacements`` to the deduplicated orders on or after ``cutoff``."""
    tables = {name: f"SELECT * FROM {name}" for name in ("raw_customers", "products")}
    tables["raw_orders"] = f"""
        SELECT * EXCLUDE (copy_no) FROM numbered_orders WHERE copy_no = 1 AND ts < '{cutoff}'
        UNION ALL
        SELECT * EXCLUDE (copy_no) REPLACE ({replacements}) FROM numbered_orders WHERE copy_no = 1 AND ts >= '{cutoff}'
    """
    for name, statement in tables.items():
        pq.write_table(
            query_cleaned_data(data_dir, statement), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_imputation_covers_all_missing_and_holdout_amounts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates_df = queries.impute_missing_amounts(spark, data_dir)
    expected_sql = f"""
        SELECT order_id, 'holdout' AS kind, amount FROM clean_orders WHERE ts >= '{CUTOFF}'
        UNION ALL
        SELECT order_id, 'missing', NULL FROM judged_orders SEMI JOIN raw_customers USING (customer_id)
        WHERE copy_no = 1 AND amount IS NULL AND instant IS NOT NULL
    """
    assert_tables_equal(
        estimates_df.drop("estimate"), query_cleaned_data(data_dir, expected_sql)
    )
    assert (
        to_pandas(estimates_df).estimate.between(0, np.inf, inclusive="neither").all()
    )


def test_imputation_beats_median_baseline_without_leakage(spark, small_dir, tmp_path):
    estimates_df = queries.impute_missing_amounts(spark, small_dir)
    holdout = to_pandas(estimates_df.where("kind = 'holdout'")).astype(
        {"amount": float}
    )
    median = float(
        query_cleaned_data(
            small_dir, f"SELECT median(amount) FROM clean_orders WHERE ts < '{CUTOFF}'"
        )[0][0].as_py()
    )
    assert (holdout.amount - holdout.estimate).abs().mean() < 0.6 * (
        holdout.amount - median
    ).abs().mean()
    changed_dir = copy_with_later_orders_changed(
        small_dir, tmp_path, CUTOFF, "amount * 7 AS amount"
    )
    assert_tables_equal(
        queries.impute_missing_amounts(spark, changed_dir).drop("amount"),
        estimates_df.drop("amount"),
    )


def test_segments_are_compact_converged_and_deterministic(spark, small_dir):
    segments_df = queries.customer_segments(spark, small_dir)
    customers = to_pandas(segments_df)
    log_rfm = np.log1p(customers[["recency_days", "orders", "revenue"]].astype(float))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.35 * (features**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    ):
        assert_tables_equal(queries.customer_segments(spark, small_dir), segments_df)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_repeat_purchase_model_scores_all_customers_with_past_orders(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    predictions_df = queries.repeat_purchase_model(spark, data_dir)
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (ts < '{CUTOFF}') AS past_orders,
            bool_or(ts >= '{CUTOFF}' AND ts < '2026-07-01') AS ordered_again
        FROM clean_orders GROUP BY customer_id HAVING past_orders > 0
    """
    assert_tables_equal(
        predictions_df.drop("probability"), query_cleaned_data(data_dir, expected_sql)
    )
    assert to_pandas(predictions_df).probability.between(0, 1).all()


def test_repeat_purchase_model_has_high_auc_without_leakage(spark, small_dir, tmp_path):
    predictions_df = queries.repeat_purchase_model(spark, small_dir)
    rows = to_pandas(predictions_df)
    positives = rows.probability[rows.ordered_again].to_numpy()
    negatives = rows.probability[~rows.ordered_again].to_numpy()
    assert (positives[:, None] > negatives).mean() > 0.85
    changed_dir = copy_with_later_orders_changed(
        small_dir, tmp_path, CUTOFF, "NULL AS customer_id"
    )
    rerun_df = queries.repeat_purchase_model(spark, changed_dir)
    assert_tables_equal(
        rerun_df.drop("ordered_again"), predictions_df.drop("ordered_again")
    )


def build_purchase_matrix(data_dir):
    purchases_sql = f"SELECT DISTINCT customer_id, product_id, category FROM catalogued_orders WHERE ts < '{CUTOFF}'"
    purchases = (
        query_cleaned_data(data_dir, purchases_sql)
        .to_pandas()
        .fillna({"category": "(none)"})
    )
    return (
        pd.crosstab(purchases.customer_id, purchases.product_id),
        purchases.groupby("product_id").category.first(),
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    purchase_matrix, categories = build_purchase_matrix(data_dir)
    popularity = purchase_matrix.sum()
    category_counts = purchase_matrix.T.groupby(categories).transform("sum").T
    affinity = (
        category_counts * popularity / popularity.groupby(categories).transform("sum")
        + 2 * popularity / popularity.sum()
    )
    scores = affinity.div(purchase_matrix.sum(axis=1) + 2, axis=0).where(
        purchase_matrix == 0
    )

    recs = to_pandas(queries.product_recommendations(spark, data_dir)).sort_values(
        "place"
    )
    for customer_id, candidate_scores in scores.iterrows():
        customer_recs = recs[recs.customer_id == customer_id]
        top_scores = candidate_scores.dropna().nlargest(10)
        assert (
            list(customer_recs.place) == list(range(1, len(top_scores) + 1))
            and customer_recs.product_id.is_unique
        )
        np.testing.assert_allclose(customer_recs.score, top_scores)
        np.testing.assert_allclose(
            customer_recs.score, candidate_scores[customer_recs.product_id]
        )


def test_recommendation_partition_size_does_not_scale_with_customer_count(
    spark, monkeypatch
):
    def get_max_partition_size(num_customers):
        orders_df = spark.range(3 * num_customers).selectExpr(
            "id div 3 AS customer_id",
            "id % 40 AS product_id",
            "id % 2 AS category",
            "timestamp_seconds(0) AS ts",
        )
        recs_df = recommendations.recommend(orders_df, CUTOFF)
        partition_sizes = [
            size
            for _, size in recs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 10 * num_customers
        return max(partition_sizes)

    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 30_000, raising=False)
    num_customers = 500 * spark.sparkContext.defaultParallelism
    assert get_max_partition_size(4 * num_customers) < 1.5 * get_max_partition_size(
        num_customers
    )


def test_recommendations_beat_popularity_baseline(spark, small_dir):
    purchase_matrix, _ = build_purchase_matrix(small_dir)
    popularity = (1 - purchase_matrix) * purchase_matrix.sum()
    baseline = {
        (buyer, product)
        for buyer, row in popularity.iterrows()
        for product in row.nlargest(10).index
    }
    recs = {
        (row.customer_id, row.product_id)
        for row in queries.product_recommendations(spark, small_dir).collect()
    }
    holdout = query_cleaned_data(
        small_dir,
        f"SELECT customer_id, product_id FROM clean_orders WHERE ts >= '{CUTOFF}'",
    ).to_pydict()
    purchases = set(zip(holdout["customer_id"], holdout["product_id"], strict=True))
    assert len(recs & purchases) >= 2 * len(baseline & purchases)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_forecast_covers_all_categories_and_days_without_leakage(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    forecasts_df = queries.revenue_forecast(spark, data_dir)
    expected_sql = """
        SELECT grid.*, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS revenue
        FROM (
            SELECT category, DATE '2026-06-01' + CAST(unnest(range(30)) AS INTEGER) AS order_date
            FROM (SELECT DISTINCT category FROM catalogued_orders WHERE ts < '2026-06-01')
        ) grid
        LEFT JOIN catalogued_orders o ON grid.category IS NOT DISTINCT FROM o.category AND order_date = CAST(ts AS DATE)
        GROUP BY ALL
    """
    assert_tables_equal(
        forecasts_df.drop("forecast"), query_cleaned_data(data_dir, expected_sql)
    )
    assert to_pandas(forecasts_df).forecast.between(0, np.inf, inclusive="left").all()
    changed_dir = copy_with_later_orders_changed(
        data_dir, tmp_path, "2026-06-01", "amount * 7 AS amount"
    )
    assert_tables_equal(
        queries.revenue_forecast(spark, changed_dir).drop("revenue"),
        forecasts_df.drop("revenue"),
    )


def test_forecast_beats_trailing_four_week_mean(spark, medium_dir):
    baseline_sql = """
        SELECT category, sum(amount) / 28 AS mean FROM catalogued_orders
        WHERE ts >= '2026-05-04' AND ts < '2026-06-01' GROUP BY category
    """
    forecasts = to_pandas(queries.revenue_forecast(spark, medium_dir)).merge(
        query_cleaned_data(medium_dir, baseline_sql).to_pandas()
    )
    actual = forecasts.revenue.astype(float)
    assert (actual - forecasts.forecast).abs().sum() < 0.9 * (
        actual - forecasts["mean"]
    ).abs().sum()


@pytest.mark.parametrize("buyers", [1, 3])
def test_models_handle_cold_start(spark, tmp_path, buyers):
    orders = [order(n, n, ts="2025-12-30 09:00:00") for n in range(buyers)] + [
        order(9, 0, 77, amount=None)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=orders,
        raw_customers=[customer(n) for n in range(buyers)],
        products=[(1, "audio", None)],
    )
    assert [
        row.segment for row in queries.customer_segments(spark, data_dir).collect()
    ] == [0] * buyers
    assert [
        row.probability
        for row in queries.repeat_purchase_model(spark, data_dir).collect()
    ] == [0.5] * buyers
    assert queries.impute_missing_amounts(
        spark, data_dir
    ).first().estimate == pytest.approx(10, rel=0.01)
    assert queries.product_recommendations(spark, data_dir).isEmpty()
    assert (
        to_pandas(queries.revenue_forecast(spark, data_dir))
        .forecast.between(0, 1)
        .sum()
        == 30
    )


def test_segmentation_warns_when_training_does_not_converge(spark, tiny_dir):
    with pytest.warns(RuntimeWarning, match="stopped after 1 iterations"):
        assert not queries.customer_segments(
            spark, tiny_dir, max_iterations=1
        ).isEmpty()
