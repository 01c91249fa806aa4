"""Readers for the shop's Parquet tables at ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.sources.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a streaming DataFrame that picks up new files as they arrive."""
    # The file source requires a folder or a glob; the braces form a glob that also matches a single file.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
