"""Rank rows within groups to select the top N, deduplicate or flag duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.operators.skew import find_hot_keys
from ordersieve.settings import get_shuffle_partitions


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``. Null keys form a group.

    Spark's window group limit reduces each input partition to ``n`` rows per group before the shuffle,
    so no single task receives all of a large group. That optimization only applies to small ``n``, so
    larger values get the same pre-filter explicitly.
    """
    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _filter_top_n(
            df.withColumn("_source", F.spark_partition_id()),
            [*keys, "_source"],
            order_by,
            n,
        )
    return _filter_top_n(df.drop("_source"), keys, order_by, n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return _filter_top_n(df, keys, order_by, 1, "_place").drop("_place")


def flag_repeats(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add a ``repeated`` column that is true for every row that ``first_per_key`` would drop.

    All rows are retained, so hot keys cannot be reduced before the shuffle. Instead, their rows are
    ranked within each input partition, and only each partition's first row goes to a single task for
    the final ranking. This also distributes exact duplicates, which a content hash cannot separate.
    ``shaped_like`` is a cheaper DataFrame to use for hot key detection.
    """

    def is_duplicate(*partition_cols: str | Column) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            > 1
        )

    hot_keys = find_hot_keys(df if shaped_like is None else shaped_like, key)
    if hot_keys is None:
        return df.withColumn("repeated", is_duplicate(key))
    is_hot = F.col(key).eqNullSafe(F.col("hot_key"))
    non_hot_df = df.join(F.broadcast(hot_keys), is_hot, "left_anti").withColumn(
        "repeated", is_duplicate(key)
    )
    # Set the partition count explicitly: duplicates compress so well that AQE would otherwise coalesce their partitions.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_df = (
        df.join(F.broadcast(hot_keys), is_hot, "left_semi")
        .withColumn("_source", F.spark_partition_id())
        .repartition(num_partitions, key, "_source")
        .withColumn("_lost_in", F.when(is_duplicate(key, "_source"), F.col("_source")))
        .repartition(num_partitions, key, "_lost_in")
        .withColumn(
            "repeated", F.col("_lost_in").isNotNull() | is_duplicate(key, "_lost_in")
        )
    )
    return non_hot_df.unionByName(hot_df.drop("_source", "_lost_in"))


def _filter_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
