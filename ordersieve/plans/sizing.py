"""DataFrame size checks. Data that grows with the input must pass one before an operator broadcasts it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ordersieve.settings import MIN_SLICE_ROWS, get_shuffle_partitions

MIB = 1024 * 1024
BROADCAST_LIMIT_BYTES = 64 * MIB
TINY_FILE_BYTES = MIB
ROW_OVERHEAD_BYTES = 16
FIELD_BYTES = 8


def estimate_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``. For stored tables, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is file-backed and so small that computing it twice is cheaper than materializing it."""
    return estimate_bytes(df) <= TINY_FILE_BYTES and bool(df.inputFiles())


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``df`` is within ``BROADCAST_LIMIT_BYTES`` uncompressed.

    The data is always measured because file size is unreliable: Parquet can compress repeated values 1000x.
    """
    return (
        is_broadcast_enabled(df.sparkSession)
        and measure_bytes(df) <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(
    df: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. This is sufficient for joins on unique keys.

    ``no_larger_than`` is a cheaper DataFrame to measure instead, as an upper bound on the size of ``df``.
    """
    return (
        F.broadcast(df)
        if fits_broadcast(df if no_larger_than is None else no_larger_than)
        else df
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Choose a partition count for caching a stored DataFrame, as Spark does not coalesce small cached partitions."""
    spark = df.sparkSession
    return min(
        df.count() // max(MIN_SLICE_ROWS.value(spark), 1) + 1,
        get_shuffle_partitions(spark),
    )


def measure_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of ``df`` in one pass over its variable-width columns. Maps are not supported."""
    column_sizes = [_value_bytes(df[field.name], field.dataType) for field in df.schema]
    return df.agg(F.sum(sum(column_sizes, F.lit(ROW_OVERHEAD_BYTES)))).first()[0] or 0


def _value_bytes(value: Column, kind: DataType) -> Column:
    payload_bytes = zero = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _value_bytes(x, kind.elementType)
        )
    return F.coalesce(payload_bytes, zero) + FIELD_BYTES
