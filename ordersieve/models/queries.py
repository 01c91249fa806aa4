"""Run models on the Parquet tables in ``data_dir``. Predictions include actual outcomes for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordersieve.cleaning.shop import Shop
from ordersieve.models.amounts import estimate_amounts
from ordersieve.models.forecast import forecast_month
from ordersieve.models.recommendations import recommend
from ordersieve.models.repeat_purchase import predict_repeat_purchase
from ordersieve.models.segments import MAX_ITERATIONS, segment_buyers
from ordersieve.reports.buyers import buyer_totals

TRAINING_CUTOFF = date(2026, 1, 1)
FORECAST_START = date(2026, 6, 1)


def impute_missing_amounts(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing order amounts, and estimate amounts for later holdout orders for evaluation."""
    return estimate_amounts(Shop.from_parquet(spark, data_dir), cutoff)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 5,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    shop = Shop.from_parquet(spark, data_dir)
    return segment_buyers(
        buyer_totals(shop.valid_orders, shop.raw_customers),
        num_segments,
        max_iterations=max_iterations,
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which customers will order again within six months and which are likely to churn."""
    shop = Shop.from_parquet(spark, data_dir)
    return predict_repeat_purchase(shop.valid_orders, shop.raw_customers, cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet purchased."""
    return recommend(Shop.from_parquet(spark, data_dir).catalogued_orders, cutoff)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast a month's daily revenue for each product category, alongside the actual revenue."""
    return forecast_month(
        Shop.from_parquet(spark, data_dir).catalogued_orders, start_date
    )
