"""Spark tuning settings used by the operators. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark configuration."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# A key or group with at most this many rows is processed by a single task.
MIN_SLICE_ROWS = Setting("spark.ordersieve.minSliceRows", 100_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
