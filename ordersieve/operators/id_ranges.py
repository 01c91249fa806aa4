"""Build id range predicates for data skipping when scanning sorted Parquet files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 128


def build_id_range_filter(ids: DataFrame, column: str) -> Column:
    """Return a predicate matching every integer or null in ``column`` of ``ids``, with few false positives.

    The predicate is made of literal ranges, which are widened until at most ``MAX_RANGES`` are needed.
    """
    # A 58-bit shift leaves only 64 possible buckets, so the last iteration always fits within MAX_RANGES.
    for shift in range(10, 64, 6):
        buckets = ids.groupBy(F.shiftright(column, shift))
        ranges = (
            buckets.agg(F.min(column), F.max(column)).limit(MAX_RANGES + 1).collect()
        )
        if len(ranges) <= MAX_RANGES:
            break
    quoted_name = f"`{column}`"
    predicates = [
        (
            f"{quoted_name} IS NULL"
            if low is None
            else f"{quoted_name} >= {low} AND {quoted_name} <= {high}"
        )
        for _, low, high in ranges
    ]
    return F.expr(" OR ".join(["false", *predicates]))
