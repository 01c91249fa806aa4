"""Prepare per-customer rows for Spark ML."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMERS_PER_PARTITION = 250_000
MAX_PARTITIONS = 20_000


def feature_vector(columns: Sequence[Column]) -> Column:
    """Assemble ``columns`` into the ``features`` vector that Spark ML estimators expect."""
    return array_to_vector(F.array(*columns)).alias("features")


def repartition_deterministically(customers: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by ``customer_id`` so that seeded training is reproducible on any cluster."""
    num_partitions = min(
        max(math.ceil(row_count / CUSTOMERS_PER_PARTITION), 1), MAX_PARTITIONS
    )
    return customers.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
