"""Behavioural segmentation of hosts using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from footfall.errors import require_positive
from footfall.functions import http
from footfall.sources.scratch import checkpoint, save_and_measure

_FEATURES = ("requests", "distinct_paths", "active_days", "non_200_share")
_MIN_STDDEV = 1e-12


def _compute_host_features(records: DataFrame) -> DataFrame:
    request_stats = records.groupBy("host").agg(
        http.request_count(), count_distinct("path").alias("distinct_paths")
    )
    activity_stats = records.groupBy("host").agg(
        count_distinct("request_date").alias("active_days"),
        (count_if(~http.is_success()) / count("*")).alias("non_200_share"),
    )
    return request_stats.join(activity_stats, "host")


def _standardise(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared `distance` and `segment` of the centroid nearest to `point`."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        diffs = [col("point")[dim] - value for dim, value in enumerate(centroid)]
        distance = sum((diff * diff for diff in diffs), lit(0.0))
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    return array_min(array(*candidates))


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit `k` centroids with no empty clusters. Requires more than `k` distinct weighted points."""
    kmeans = KMeans(k=k, weightCol="count", seed=seed, maxIter=100, tol=0.01)
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        # K-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        assignments = points.select(
            _nearest_centroid(centroids).alias("nearest"), "point"
        )
        farthest = F.max(struct("nearest.distance", "point")).alias("worst")
        clusters = sorted(
            assignments.groupBy("nearest.segment").agg(farthest).collect()
        )
        if len(clusters) == k:
            return centroids
        centroids = [centroids[row.segment] for row in clusters] + [
            max(row.worst for row in clusters).point
        ]


def cluster_hosts(records: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each host's clustering features and zero-based `segment`.

    Requests, distinct paths and active days are log-transformed, then standardised along with the
    non-200 share. Most hosts share their feature vector with many others, so the model is fitted
    on the distinct vectors, weighted by host count.
    """
    require_positive("segments", segments)
    features = [log(name) for name in _FEATURES[:-1]] + [col(_FEATURES[-1])]
    hosts, feature_stats = save_and_measure(
        checkpoint,
        _compute_host_features(records),
        **{f"mean_{index}": avg(feature) for index, feature in enumerate(features)},
        **{
            f"spread_{index}": stddev_pop(feature)
            for index, feature in enumerate(features)
        },
    )
    scaled = [
        _standardise(
            feature, feature_stats[f"mean_{index}"], feature_stats[f"spread_{index}"]
        )
        for index, feature in enumerate(features)
    ]
    host_points = hosts.withColumn("point", array(*scaled))
    points, point_stats = save_and_measure(
        checkpoint, host_points.groupBy("point").count()
    )
    if min(segments, point_stats["count"]) <= 1:
        return hosts.withColumn("segment", lit(0))
    if point_stats["count"] <= segments:
        centroids = sorted(row.point for row in points.take(segments))
    else:
        centroids = _fit_centroids(points, segments, seed)
    return host_points.select(
        *hosts.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )
