"""Deterministic exact-size sampling, based on Meng, "Scalable Simple Random Sampling" (2013)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.draws import RowSampler
from ordersieve.operators.ranking import top_per_group

# Only this many of the largest strata are pre-filtered before sorting. The rest are sorted in full.
MAX_PREFILTERED_STRATA = 1_000
# The probability that the pre-filter drops a row belonging in a stratum's sample is below exp(-margin).
PREFILTER_SAFETY_MARGIN = 60


def stratified_sample(
    df: DataFrame, stratum_col: str, row_key: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, adding a ``weight`` with the number of rows each one represents.

    Each row gets a pseudorandom sort key derived from its unique ``row_key``, and the lowest keys are
    selected. The sample therefore depends only on the seed, not on row order or partitioning.
    """
    random_key = RowSampler(F.col(row_key), seed).uniform("lot")
    stratum_sizes = df.groupBy(F.col(stratum_col).alias("_stratum")).agg(
        F.count("*").alias("_rows")
    )
    same_stratum = F.col(stratum_col).eqNullSafe(F.col("_stratum"))

    largest_strata = F.broadcast(
        stratum_sizes.orderBy(F.desc("_rows")).limit(MAX_PREFILTERED_STRATA)
    )
    expected_candidates = (
        size
        + PREFILTER_SAFETY_MARGIN
        + math.sqrt(PREFILTER_SAFETY_MARGIN * (PREFILTER_SAFETY_MARGIN + 2 * size))
    )
    candidates = df.join(
        largest_strata,
        same_stratum & (random_key * F.col("_rows") > expected_candidates),
        "left_anti",
    )

    sample = top_per_group(
        candidates, [stratum_col], [random_key, F.col(row_key)], size
    )
    weight = F.col("_rows") / F.least("_rows", F.lit(size))
    return sample.join(stratum_sizes, same_stratum).select(
        *df.columns, weight.alias("weight")
    )
