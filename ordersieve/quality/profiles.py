"""Data profiling for raw tables, before any cleaning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ordersieve.functions.bitmaps import bitmap_agg, block_index
from ordersieve.sources.csv_lines import count_cells, is_blank


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the row count, null count, exact distinct count and maximum string length of every column.

    Each column is scanned and aggregated separately. Multiple distinct counts in one aggregation would
    make Spark duplicate every row, at full width, once per column.
    """
    profiles_df = reduce(
        DataFrame.unionByName, [_profile_column(df, field) for field in df.schema]
    )
    return profiles_df.select(F.lit(table_name).alias("table_name"), "*")


def profile_skew(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key column's cardinality, maximum and exact median rows per value, and most frequent value."""
    histogram_df = reduce(
        DataFrame.unionByName, [_group_size_histogram(df, key) for key in keys]
    )
    key_window = Window.partitionBy("key_column")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("keys").over(key_window.orderBy("rows")),
            "n_keys": F.sum("keys").over(key_window),
        }
    )
    lower_median = F.min(F.when(F.col("reached") * 2 >= F.col("n_keys"), F.col("rows")))
    upper_median = F.min(F.when(F.col("reached") * 2 > F.col("n_keys"), F.col("rows")))
    median = (lower_median + upper_median) / 2
    return cumulative_df.groupBy("key_column", "n_keys").agg(
        F.max("rows").alias("max_rows"),
        median.alias("median_rows"),
        (F.max("rows") / median).alias("skew_ratio"),
        (F.max("rows") / F.sum(F.col("rows") * F.col("keys"))).alias("top_share"),
        F.max_by("least_key", "rows").alias("top_key"),
    )


def profile_partitions(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Compute the partition sizes that hash partitioning by each key would produce, without running that shuffle.

    ``median_rows`` covers non-empty partitions only. ``slowdown`` is the largest partition size divided by the mean.
    """
    partition_ids_df = df.select(
        *[F.pmod(F.hash(key), num_partitions).alias(key) for key in keys]
    )
    sizes_df = (
        partition_ids_df.unpivot([], list(keys), "key_column", "task")
        .groupBy("key_column", "task")
        .count()
    )
    return sizes_df.groupBy("key_column").agg(
        F.count("*").alias("busy_tasks"),
        (num_partitions - F.count("*")).alias("idle_tasks"),
        F.median("count").alias("median_rows"),
        F.max("count").alias("max_rows"),
        (F.max("count") / F.sum("count") * num_partitions).alias("slowdown"),
    )


def audit_files(lines: DataFrame, source: str, schema: StructType) -> DataFrame:
    """Validate each CSV file's header against ``schema`` and count its records and malformed lines."""
    text = F.col("line_text")
    is_first = F.col("line_no") == 1
    is_header = text.eqNullSafe(",".join(schema.names))
    is_record = ~is_first & ~is_blank(text)
    return (
        lines.withColumn("cells", count_cells(text))
        .groupBy(F.lit(source).alias("source"), "file_name")
        .agg(
            F.bool_or(is_first & is_header).alias("header_ok"),
            F.count_if(is_record).alias("records"),
            F.count_if(~is_first & is_blank(text)).alias("blank_lines"),
            F.count_if(is_record & is_header).alias("repeated_headers"),
            F.count_if(is_record & (F.col("cells") < len(schema))).alias(
                "short_records"
            ),
            F.count_if(is_record & (F.col("cells") > len(schema))).alias(
                "long_records"
            ),
        )
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    if field.dataType == LongType():
        group_key = block_index(field.name)
        distinct_count = F.bit_count(bitmap_agg(field.name))
    else:
        group_key = F.col(field.name)
        distinct_count = F.lit(1)
    groups_df = df.groupBy(group_key.alias("group")).agg(
        F.count("*").alias("rows"), distinct_count.alias("values")
    )
    is_null = F.col("group").isNull()
    counts = {
        "row_count": F.col("rows"),
        "null_count": F.when(is_null, F.col("rows")),
        "distinct_count": F.when(~is_null, F.col("values")),
    }
    max_length = (
        F.max(F.length("group"))
        if field.dataType == StringType()
        else F.lit(None).cast("int")
    )
    return groups_df.agg(
        F.lit(field.name).alias("column_name"),
        *[
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        ],
        max_length.alias("max_length"),
    )


def _group_size_histogram(df: DataFrame, key: str) -> DataFrame:
    """Count the ``keys`` for each group size (``rows``). N rows yield fewer than sqrt(2N) distinct sizes."""
    group_sizes_df = df.groupBy(key).agg(F.count("*").alias("rows"))
    return group_sizes_df.groupBy(F.lit(key).alias("key_column"), "rows").agg(
        F.count("*").alias("keys"), F.min(key).cast("string").alias("least_key")
    )
