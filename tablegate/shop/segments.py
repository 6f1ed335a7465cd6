"""Customer segmentation by order frequency and average order value."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.core.scratch import ScratchSpace, keep

FEATURE_COLUMNS = ("order_count", "avg_spent")

# k-means can converge to a poor local optimum, so restart while the unexplained share of variance exceeds the
# threshold. Random initialisation always yields k centroids, which k-means|| does not guarantee.
INIT_MODES = ("k-means||", "random", "k-means||")
GOOD_FIT_THRESHOLD = 0.3


def segment_buyers(spend: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add each buyer's ``segment``, numbered from 1 by ascending order count.

    Segments are k-means clusters of the standardised logarithms of ``order_count`` and ``avg_spent``.
    """
    spend = keep(spend, "spend")
    features = _standardise_features(spend)
    with ScratchSpace(spend.sparkSession, "segments") as scratch:
        points = scratch.save(spend.groupBy(F.array(*features).alias("point")).count())
        centroids = sorted(_fit_centroids(points, num_segments, seed))
    distances = [
        F.struct(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid)),
            F.lit(segment_id).alias("n"),
        )
        for segment_id, centroid in enumerate(centroids, start=1)
    ]
    return spend.withColumn(
        "segment", F.array_min(F.array(*distances))["n"] if centroids else F.lit(1)
    )


def _standardise_features(spend: DataFrame) -> list[Column]:
    log_features = [F.log(name) for name in FEATURE_COLUMNS]
    stats = spend.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [row.point for row in first_rows]
    squared_norm = F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x)
    (total_sum_of_squares,) = points.agg(F.sum(squared_norm * F.col("count"))).first()
    training_df = points.select(array_to_vector("point").alias("features"), "count")
    fits = []
    for trial, init_mode in enumerate(INIT_MODES):
        kmeans = KMeans(
            k=k,
            initMode=init_mode,
            seed=seed + trial,
            weightCol="count",
            maxIter=50,
            tol=0.01,
        )
        model = kmeans.fit(training_df)
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        fits.append(
            (
                empty_clusters,
                model.summary.trainingCost,
                [centroid.tolist() for centroid in model.clusterCenters()],
            )
        )
        if (
            not empty_clusters
            and model.summary.trainingCost <= GOOD_FIT_THRESHOLD * total_sum_of_squares
        ):
            break
    return min(fits)[-1]
