"""Predict the probability that a customer orders again within a given horizon.

Training features are computed as of one horizon before the cutoff, so the labels do not leak any
later orders. The same features are then computed as of the cutoff for scoring.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.customers import get_distinct_customer_ids
from ordersieve.functions.times import utc_date
from ordersieve.models.features import feature_vector, repartition_deterministically
from ordersieve.sources.workspace import stage

RECENT_DAYS = (90, 365)
# Days added to a customer's active span, so that a single visit does not inflate the order rate.
SPAN_PRIOR_DAYS = 90
REGULARISATION = 0.001
PROBABILITY_DIGITS = 6


def predict_repeat_purchase(
    valid_orders: DataFrame, customers: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Return the repeat purchase ``probability`` and actual outcome for each buyer before ``cutoff``."""
    training_date = F.add_months(F.lit(cutoff), -horizon_months)
    histories = _build_customer_histories(
        valid_orders, F.array(training_date, F.lit(cutoff)), horizon_months
    )
    histories = stage(
        histories.join(get_distinct_customer_ids(customers), "customer_id"), "histories"
    )
    training_df = histories.filter(F.col("as_of") < cutoff)
    scoring_df = histories.filter(F.col("as_of") == cutoff)

    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if 0 < positive_count < row_count:
        label = F.col("ordered_again").cast("int").alias("label")
        examples = repartition_deterministically(training_df, row_count).select(
            _build_features(), label
        )
        model = LogisticRegression(regParam=REGULARISATION, probabilityCol="odds").fit(
            examples
        )
        scoring_df = model.transform(scoring_df.select("*", _build_features()))
        probability = F.round(vector_to_array(F.col("odds"))[1], PROBABILITY_DIGITS)
    else:
        # Fall back to a smoothed base rate when the training data has fewer than two classes.
        probability = F.lit((positive_count + 1) / (row_count + 2))
    return scoring_df.select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def _build_customer_histories(
    orders: DataFrame, as_of_dates: Column, horizon_months: int
) -> DataFrame:
    """Aggregate each customer's orders before each as-of date, and flag whether they reordered within the horizon."""
    order_date, age_days = F.col("day"), F.col("age")
    return (
        orders.select("customer_id", utc_date(F.col("ts")).alias("day"))
        .withColumn("as_of", F.explode(as_of_dates))
        .withColumn(
            "age", F.when(order_date < F.col("as_of"), F.datediff("as_of", order_date))
        )
        .filter(order_date < F.add_months("as_of", horizon_months))
        .groupBy("customer_id", "as_of")
        .agg(
            F.count(age_days).alias("past_orders"),
            F.min(age_days).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            *[
                F.count_if(age_days <= lookback).alias(f"orders_in_{lookback}_days")
                for lookback in RECENT_DAYS
            ],
            F.bool_or(age_days.isNull()).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )


def _build_features() -> Column:
    active_days = F.col("days_since_first") - F.col("days_since_last") + SPAN_PRIOR_DAYS
    expected_orders_since_last = (
        F.col("past_orders") / active_days * F.col("days_since_last")
    )
    recent_order_columns = [f"orders_in_{lookback}_days" for lookback in RECENT_DAYS]
    count_columns = [
        "past_orders",
        "days_since_last",
        "days_since_first",
        *recent_order_columns,
    ]
    return feature_vector(
        [F.log1p(column) for column in [*count_columns, expected_orders_since_last]]
    )
