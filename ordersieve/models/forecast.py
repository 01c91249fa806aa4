"""Forecast each category's daily revenue for one month, using all earlier history.

A single category's daily revenue is too noisy to estimate seasonality. Weekday effects, yearly
seasonality and trend are therefore fitted once, to the log of shop-wide daily revenue, and the curve
is scaled to each category's sales. Old days are down-weighted by exponential decay rather than
excluded, which also stops timestamps from unset clocks from distorting the trend.
"""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import MONEY, coalesce_zero, wide_total
from ordersieve.functions.times import utc_date
from ordersieve.models.features import feature_vector
from ordersieve.sources.workspace import pin

HALF_LIFE_DAYS = 540
# Weight multiplier for the forecast month in earlier years, used when estimating a category's level.
SAME_MONTH_WEIGHT = 3
DAYS_PER_YEAR = 365.25
YEARLY_HARMONICS = (1, 2)
RIDGE_PENALTY = 0.001
EPOCH = date(1970, 1, 1)


def forecast_month(
    catalogued_orders: DataFrame,
    start_date: date,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the daily ``forecast`` and actual ``revenue`` per category, from ``start_date`` to month end."""
    order_date = F.col("order_date")
    revenue = wide_total("amount").alias("revenue")
    daily_revenue = pin(
        catalogued_orders.groupBy(
            "category", utc_date(F.col("ts")).alias("order_date")
        ).agg(revenue)
    )
    history = daily_revenue.filter(order_date < start_date)
    demand_curve = _fit_demand_curve(history, start_date, half_life_days)

    seasonal_weight = F.when(
        F.month(order_date) == start_date.month, SAME_MONTH_WEIGHT
    ).otherwise(1)
    weight = seasonal_weight * _decay_weight((start_date - EPOCH).days, half_life_days)
    past_demand = (
        demand_curve.filter(order_date < start_date)
        .agg(F.sum(weight * F.col("demand")))
        .scalar()
    )
    forecasts = (
        history.groupBy("category")
        .agg(F.sum(weight * F.col("revenue")).alias("past_revenue"))
        .withColumn(
            "order_date",
            F.explode(_days_until_month_end(F.lit(start_date), start_date)),
        )
        .join(demand_curve, "order_date")
        .select(
            "category",
            order_date,
            F.round(F.col("past_revenue") * F.col("demand") / past_demand, 2).alias(
                "forecast"
            ),
        )
    )
    return (
        forecasts.unionByName(
            daily_revenue.filter(order_date >= start_date), allowMissingColumns=True
        )
        .groupBy("category", order_date)
        .agg(F.max("revenue").alias("revenue"), F.max("forecast").alias("forecast"))
        .filter(F.col("forecast").isNotNull())
        .withColumn("revenue", coalesce_zero(F.col("revenue").cast(MONEY)))
    )


def _decay_weight(reference_epoch_day: int, half_life_days: float) -> Column:
    return F.pow(
        0.5, (reference_epoch_day - F.unix_date("order_date")) / half_life_days
    )


def _days_until_month_end(start: Column, month: date) -> Column:
    return F.sequence(start, F.last_day(F.lit(month)))


def _fit_demand_curve(
    history: DataFrame, start_date: date, half_life_days: float
) -> DataFrame:
    """Return expected shop-wide daily ``demand`` from the first order onwards; constant if there is no training data.

    Dates are collected as epoch days because an order date may be outside Python's supported range.
    """
    epoch_day = F.unix_date("order_date")
    label = F.col("label")
    daily_totals = history.groupBy("order_date").agg(
        F.log(F.sum("revenue")).alias("label")
    )
    first_order_day, last_labelled_day, min_label, max_label = daily_totals.agg(
        F.min(epoch_day),
        F.max(F.when(label.isNotNull(), epoch_day)),
        F.min(label),
        F.max(label),
    ).first()
    dates = _days_until_month_end(
        F.least(F.date_from_unix_date(F.lit(first_order_day)), F.lit(start_date)),
        start_date,
    )
    calendar = history.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(dates).alias("order_date")
    )
    if last_labelled_day is None:
        return calendar.withColumn("demand", F.lit(1.0))
    features = _calendar_features(start_date)
    estimator = LinearRegression(
        solver="normal",
        regParam=RIDGE_PENALTY,
        standardization=False,
        weightCol="weight",
    )
    model = estimator.fit(
        daily_totals.dropna().select(
            features,
            label,
            _decay_weight(last_labelled_day, half_life_days).alias("weight"),
        )
    )
    # Clamp predictions to the observed range, since extrapolating the trend over centuries would overflow.
    demand = F.exp(
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    )
    return model.transform(calendar.select("*", features)).select(
        "order_date", demand.alias("demand")
    )


def _calendar_features(start_date: date) -> Column:
    years = F.datediff("order_date", F.lit(start_date)) / DAYS_PER_YEAR
    weekday_indicators = [
        (F.weekday("order_date") == weekday).cast("double") for weekday in range(7)
    ]
    fourier_terms = [
        trig_fn(years * 2 * math.pi * harmonic)
        for harmonic in YEARLY_HARMONICS
        for trig_fn in (F.sin, F.cos)
    ]
    return feature_vector([years, *weekday_indicators, *fourier_terms])
