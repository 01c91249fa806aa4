"""Compute exact quantiles without collecting a group's values in a single task."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.lookup import LookupJoin
from ordersieve.operators.ordered_scan import scan_in_order
from ordersieve.sources.workspace import stage


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row per non-null ``key``, with a column for each entry in ``quantiles``.

    Quantile q of a group's n non-null values is the value at position ceil(q * n) in ascending
    order (the nearest-rank method). Values are never interpolated.
    """
    value_counts = stage(
        df.dropna(subset=[key, value_col]).groupBy(key, value_col).count(),
        "value-counts",
    )
    group_sizes = stage(
        value_counts.groupBy(key).agg(F.sum("count").alias("size")), "group-sizes"
    )
    running_counts = scan_in_order(
        value_counts, [key], [F.col(value_col)], totals={"reached": F.col("count")}
    )
    joined = LookupJoin.measure(value_counts, group_sizes, key).join(
        running_counts, group_sizes, "inner", spread_by=value_col
    )
    return joined.groupBy(key).agg(
        *[
            F.min(
                F.when(
                    F.col("reached") * q.denominator >= F.col("size") * q.numerator,
                    F.col(value_col),
                )
            ).alias(name)
            for name, q in quantiles.items()
        ]
    )
