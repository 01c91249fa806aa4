"""Parquet tables partitioned by day or month to enable partition pruning."""

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, folder: str, partition_col: str) -> None:
    """Overwrite the entire table, partitioned by ``partition_col``."""
    # Rebalancing avoids small files while still splitting a skewed partition across many tasks.
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, mode="overwrite", partitionBy=partition_col)
