"""Find frequent values in one scan with a guaranteed error bound. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's frequent-items sketch overcounts by at most this factor times (total rows / tracked items).
SKETCH_ERROR_FACTOR = 3.5


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float, error: float
) -> DataFrame:
    """Return ``key_column``, ``key_value`` (as a string) and ``est_rows`` for each frequent value.

    Estimates never undercount, and overcount by at most ``error`` times the total row count. Every
    value with a relative frequency of at least ``min_support`` is therefore returned, and none below
    ``min_support - error``. Null counts as a value.
    """
    if not 0 < 2 * error < min_support <= 1:
        raise ValueError("error and share must satisfy 0 < 2 * error < share <= 1")
    top_k = math.ceil(1 / (min_support - error))
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR / error)

    def estimate_top_values(column: str) -> Column:
        top_values = F.call_function(
            "approx_top_k", F.col(column), F.lit(top_k), F.lit(max_items_tracked)
        )
        return top_values.cast(
            "array<struct<key_value: string, est_rows: long>>"
        ).alias(column)

    return (
        df.agg(F.count("*").alias("_rows"), *map(estimate_top_values, columns))
        .unpivot("_rows", list(columns), "key_column", "commonest")
        .select("_rows", "key_column", F.inline("commonest"))
        .filter(F.col("est_rows") >= F.col("_rows") * Decimal(str(min_support)))
        .drop("_rows")
    )
