"""Detect hot keys that cause data skew.

Load is measured in slices: equal fractions of a table, several per shuffle partition. A key is hot if
it has more than one slice of rows. Estimates come from a fixed-size sample and only affect
partitioning, so a poor estimate can hurt performance but never changes a result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.settings import MIN_SLICE_ROWS, get_shuffle_partitions
from ordersieve.sources.workspace import pin

SLICES_PER_PARTITION = 4
MIN_SLICES = 256
MAX_SLICES = 100_000
SAMPLE_ROWS_PER_SLICE = 100
SAMPLE_SEED = 17


def sample_distribution(df: DataFrame) -> DataFrame | None:
    """Sample ``df`` so that every ``SAMPLE_ROWS_PER_SLICE`` sampled rows represent one slice.

    Return None if the whole DataFrame fits in a single slice.
    """
    spark, row_count = df.sparkSession, df.count()
    num_slices = min(
        max(get_shuffle_partitions(spark) * SLICES_PER_PARTITION, MIN_SLICES),
        MAX_SLICES,
    )
    rows_per_slice = max(
        row_count / num_slices, MIN_SLICE_ROWS.value(spark), SAMPLE_ROWS_PER_SLICE
    )
    return (
        df.sample(fraction=SAMPLE_ROWS_PER_SLICE / rows_per_slice, seed=SAMPLE_SEED)
        if row_count > rows_per_slice
        else None
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return each hot value of ``key`` (``hot_key``) and its slice count (``slices``), or None if there are none.

    Each hot key spans more than one slice, so the result has at most about ``MAX_SLICES`` rows and is
    always safe to broadcast. Null counts as a value.
    """
    sample = sample_distribution(df.select(F.col(key).alias("hot_key")))
    if sample is None:
        return None
    num_slices = (
        F.ceil(F.count("*") / SAMPLE_ROWS_PER_SLICE).cast("int").alias("slices")
    )
    hot_keys = pin(
        sample.groupBy("hot_key").agg(num_slices).filter(F.col("slices") > 1)
    )
    return None if hot_keys.isEmpty() else hot_keys


def origin(row_id: str) -> Column:
    """Build an ``origin`` column for salting rows that may be exact duplicates.

    Exact duplicates differ only in their input partition id, which is stable across retries.
    """
    return F.xxhash64(row_id, F.spark_partition_id()).alias("origin")
