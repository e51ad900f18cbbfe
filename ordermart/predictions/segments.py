"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit

from ordermart.reports.customers import rfm_metrics
from ordermart.sources.scratch import checkpoint

# Log-transform the features so that a few very large customers don't form singleton clusters.
CLUSTER_FEATURES = (
    "log1p(recency_days)",
    "log1p(orders)",
    "log1p(greatest(revenue, 0))",
)


def customer_segments(
    fact: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardized recency, order count and revenue.

    Segments are numbered from 1 in descending order of centroid revenue.
    """
    customers = checkpoint(rfm_metrics(fact))
    feature_stats = customers.selectExpr(
        *(
            f"struct(avg({sql}) AS mean, stddev_pop({sql}) AS spread)"
            for sql in CLUSTER_FEATURES
        )
    ).first()
    if feature_stats[0].mean is None:
        return customers.withColumn("segment", lit(1))

    scaled = [
        (expr(sql) - stats.mean) / (stats.spread or 1.0)
        for sql, stats in zip(CLUSTER_FEATURES, feature_stats)
    ]
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    # Use one initialization step per segment to find rare points even among many duplicates.
    model = KMeans(
        k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=0.01
    ).fit(features)

    centers = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centers)), key=lambda cluster: -centers[cluster][-1]
    )
    segment = array_position(lit(clusters_by_revenue), col("prediction")).cast("int")
    return model.transform(features).select(
        *customers.columns, segment.alias("segment")
    )
