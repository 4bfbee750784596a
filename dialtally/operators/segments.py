"""Agent segmentation by working style, using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.columns import lookup, sum_columns
from dialtally.functions.text import UNKNOWN_AGENT
from dialtally.operators import funnel
from dialtally.operators.conform import FUNNEL_COUNTS
from dialtally.storage.folders import checkpoint

FEATURES = ("pace", "contact_rate", "commit_rate")

# The fit has converged when no centroid moves more than this many standard deviations.
TOLERANCE = 1e-3
FIRST_ITERATIONS = 200
MAX_ATTEMPTS = 10

# Clusters with a smaller share of agents represent outliers rather than a working style.
LEAST_SHARE = 0.02


def build_agent_features(activity: DataFrame) -> DataFrame:
    """Compute attempts per shift hour and both conversion rates for each known agent.

    Agents without positive hours, attempts and contacts are excluded. The shift unit is inferred
    per row as the largest one that keeps the shift within a day. With a single global unit, one
    row in a different unit would make that agent's pace an extreme outlier.
    """
    shift = F.col("shift")
    units_per_hour = (
        F.when(shift <= 24, 1).when(shift <= 86_400, 3_600).otherwise(3_600_000)
    )
    has_positive_totals = F.least("hours", "attempts", "contacts") > 0
    return (
        activity.groupBy("agent")
        .agg(F.sum(shift / units_per_hour).alias("hours"), *sum_columns(*FUNNEL_COUNTS))
        .filter(has_positive_totals & (F.col("agent") != UNKNOWN_AGENT))
        .withColumn("pace", F.col("attempts") / F.col("hours"))
        .withColumns(funnel.conversion_rates())
        .select("agent", *FEATURES)
    )


def segment(features: DataFrame, max_segments: int = 4) -> DataFrame:
    """Add a ``segment``, numbered from 1 by ascending pace, to ``build_agent_features`` output.

    Segments are never empty, so fewer are returned if there are too few distinct feature vectors.
    """
    features = checkpoint(features)
    points = features.withColumn("point", _standardize_features(features))
    num_clusters = points.select("point").distinct().limit(max_segments).count()
    if num_clusters < 2:
        return features.withColumn("segment", F.lit(1))

    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    model = _fit_kmeans(vectors, num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_by_cluster = {
        centroids.index(centroid): rank
        for rank, centroid in enumerate(sorted(centroids), 1)
    }
    return model.transform(vectors).select(
        *features.columns,
        lookup(F.col("prediction"), segment_by_cluster).alias("segment"),
    )


def _standardize_features(features: DataFrame) -> Column:
    """Return an array column of feature z-scores, using 0 for constant features."""
    stats = features.agg(
        *(
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in FEATURES
        )
    ).first()
    return F.array(
        *(
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        )
    )


def _fit_kmeans(vectors: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the first converged model whose clusters all reach ``LEAST_SHARE``.

    If none qualifies, return the converged model with the largest minimum cluster share.
    """
    # Initialisation samples the points and can yield too few centroids when outliers dominate.
    # Each retry adds an initialisation step, by which time those outliers are already centroids.
    best_model = None
    best_min_share = 0.0
    max_iter = FIRST_ITERATIONS
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=attempt,
            initSteps=2 + attempt,
            tol=TOLERANCE,
            maxIter=max_iter,
        )
        model = kmeans.fit(vectors)
        cluster_sizes = model.summary.clusterSizes
        if model.summary.numIter >= max_iter:
            max_iter *= 2
        elif min(cluster_sizes) / sum(cluster_sizes) > best_min_share:
            best_model = model
            best_min_share = min(cluster_sizes) / sum(cluster_sizes)
            if best_min_share >= LEAST_SHARE:
                break
    if best_model is None:
        raise RuntimeError(
            f"k-means didn't converge on {num_clusters} segments in any attempt"
        )
    return best_model
