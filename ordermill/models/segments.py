"""Behavioural segmentation of buyers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.stats import sample_variance
from ordermill.metrics.buyers import compute_rfm_metrics
from ordermill.operators.concurrent import map_concurrently
from ordermill.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "spend")

# Grid cell width in standard deviations. Buyers in the same cell form one weighted training point.
GRID_STEP = 0.05


def segment_buyers(
    purchases: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Cluster buyers by k-means on the standardised logarithms of recency, frequency and spend.

    Centroids are fitted on a fine grid whose size does not grow with the number of buyers, and
    the lowest-cost restart is kept. Each buyer is then assigned to the nearest centroid. Segments
    are numbered in ascending order of centroid spend.
    """
    buyers = compute_rfm_metrics(purchases)
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    moments = buyers.agg(
        *(
            F.struct(F.avg(feature), sample_variance(feature))
            for feature in log_features
        )
    ).first()
    scaled_features = [
        (feature - mean) / variance**0.5 if variance else F.lit(0.0)
        for feature, (mean, variance) in zip(log_features, moments)
    ]
    if not any(variance for _, variance in moments):
        return buyers.withColumn("segment", F.lit(0))
    grid = materialize(
        buyers.groupBy(
            F.array([F.floor(feature / GRID_STEP) for feature in scaled_features])
        ).agg(
            array_to_vector(
                F.array([F.avg(feature) for feature in scaled_features])
            ).alias("features"),
            F.count("*").alias("weight"),
        )
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            k=num_segments, weightCol="weight", solver="row", maxIter=60, tol=0.01
        )
        return kmeans.setSeed(seed).fit(grid)

    models = map_concurrently(purchases.sparkSession, fit_kmeans, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = F.array(
        [
            sum(
                (feature - float(value)) ** 2
                for feature, value in zip(scaled_features, centroid)
            )
            for centroid in sorted(
                best_model.clusterCenters(), key=lambda centroid: centroid[-1]
            )
        ]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return buyers.withColumn("segment", nearest_index.cast("int"))
