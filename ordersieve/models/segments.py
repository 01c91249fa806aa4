"""Segment customers with k-means on recency, frequency and revenue."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.models.features import feature_vector, repartition_deterministically

MEASURES = ("recency_days", "orders", "revenue")
# Training has converged once no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 200


def segment_buyers(
    buyers: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a ``segment`` column to the output of ``buyer_totals``, numbered by ascending revenue.

    Features are log-transformed and standardised so that a few very large accounts do not form their
    own clusters. If k-means has not converged after ``max_iterations``, training stops with a
    ``RuntimeWarning`` and each buyer is assigned to the nearest current centroid.
    """
    log_features = [F.log1p(name) for name in MEASURES]
    summary = buyers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    )
    row_count, means, stddevs = summary.first()
    if row_count == 0:
        return buyers.withColumn("segment", F.lit(0))
    standardised = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features = feature_vector(standardised)
    # The default block solver fails when there are fewer customers than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=max_iterations,
        solver="row",
    )
    model = kmeans.fit(
        repartition_deterministically(buyers, row_count).select(features)
    )
    if model.summary.numIter >= max_iterations:
        warnings.warn(
            f"k-means was stopped after {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )

    cluster_revenues = [
        (centroid[MEASURES.index("revenue")], cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    segment_by_cluster = F.lit(
        [sorted(cluster_revenues).index(entry) for entry in cluster_revenues]
    )
    clustered = model.transform(buyers.select("*", features))
    return clustered.select(
        *buyers.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )
