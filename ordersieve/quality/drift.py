"""Measure distribution drift between each day of the order feed and the baseline export.

Both sides are first aggregated to counts per value. Proportions are compared exactly by
cross-multiplying integer counts, with division deferred to the final step.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import safe_divide
from ordersieve.functions.times import utc_date
from ordersieve.operators.lookup import join_dimension
from ordersieve.operators.ordered_scan import scan_in_order
from ordersieve.plans.together import run_together
from ordersieve.sources.workspace import pin, stage

DRIFT_COLUMNS = ("amount", "product_id", "country")


def build_drift_report(
    baseline: DataFrame, feed: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS
) -> DataFrame:
    """Return the feed and baseline sample sizes and their ``distance`` (0 to 1) per UTC load date and column.

    Double columns use the Kolmogorov-Smirnov distance; all others use the total variation distance.
    Nulls, NaN and infinities are excluded. The distance is null if either side has no remaining values.
    """
    reports = run_together(
        feed.sparkSession,
        *[partial(_compute_column_drift, baseline, feed, name) for name in columns]
    )
    return reduce(DataFrame.unionByName, reports)


def _compute_column_drift(baseline: DataFrame, feed: DataFrame, name: str) -> DataFrame:
    is_continuous = dict(baseline.dtypes)[name] == "double"
    value = (
        F.when(F.abs(name) < float("inf"), F.col(name))
        if is_continuous
        else F.col(name)
    ).alias("value")
    baseline_counts = stage(
        baseline.groupBy(value).agg(F.count("*").alias("expected")).dropna(),
        "baseline-counts",
    )
    load_date = utc_date(F.col("sent_at")).alias("load_date")
    feed_counts = stage(
        feed.groupBy(load_date, value).agg(F.count("*").alias("seen")),
        "delivery-counts",
    )

    non_null_count = F.sum(
        F.when(F.col("value").isNotNull(), F.col("seen")).otherwise(0)
    ).alias("n_values")
    daily_totals = pin(feed_counts.groupBy("load_date").agg(non_null_count))
    baseline_total = baseline_counts.agg(F.sum("expected")).first()[0] or 0
    baseline_values = F.lit(baseline_total).cast("long")
    common_denominator = _multiply_as_decimal(F.col("n_values"), baseline_values)

    def cross_multiply(
        feed_count: Column, baseline_count: Column
    ) -> tuple[Column, Column]:
        return _multiply_as_decimal(feed_count, baseline_values), _multiply_as_decimal(
            baseline_count, F.col("n_values")
        )

    feed_freq, baseline_freq = cross_multiply(F.col("seen"), F.col("expected"))
    if is_continuous:
        joined_counts = _with_running_counts(feed_counts.dropna(), baseline_counts)
        feed_cdf, baseline_cdf = cross_multiply(
            F.col("seen_so_far"), F.col("expected_so_far")
        )
        # The feed CDF is furthest above the baseline CDF at a feed value, and furthest below it just before one.
        scaled_distance = F.max(
            F.greatest(
                feed_cdf - baseline_cdf,
                (baseline_cdf - baseline_freq) - (feed_cdf - feed_freq),
            )
        )
    else:
        joined_counts = (
            feed_counts.dropna()
            .join(baseline_counts, "value", "left")
            .fillna({"expected": 0})
        )
        scaled_distance = F.sum(F.greatest(feed_freq - baseline_freq, F.lit(0)))
    with_totals = join_dimension(
        stage(joined_counts, "drift"),
        daily_totals,
        "load_date",
        "inner",
        spread_by="value",
    )
    daily_distances = with_totals.groupBy("load_date").agg(scaled_distance.alias("gap"))
    return daily_totals.join(daily_distances, "load_date", "left").select(
        "load_date",
        F.lit(name).alias("column_name"),
        "n_values",
        baseline_values.alias("baseline_values"),
        safe_divide(F.col("gap"), common_denominator).alias("distance"),
    )


def _with_running_counts(
    feed_counts: DataFrame, baseline_counts: DataFrame
) -> DataFrame:
    """Add cumulative counts. The baseline's are computed once for all days, over the union of both sides' values."""
    all_values = baseline_counts.unionByName(
        feed_counts.select("value", F.lit(0).alias("expected"))
    )
    padded_baseline = stage(
        all_values.groupBy("value").agg(F.sum("expected").alias("expected")),
        "value-scale",
    )
    baseline_cumulative = scan_in_order(
        padded_baseline,
        [],
        [F.col("value")],
        totals={"expected_so_far": F.col("expected")},
    )
    feed_cumulative = scan_in_order(
        feed_counts,
        ["load_date"],
        [F.col("value")],
        totals={"seen_so_far": F.col("seen")},
    )
    return feed_cumulative.join(baseline_cumulative, "value")


def _multiply_as_decimal(left: Column, right: Column) -> Column:
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
