"""Weather regime clustering, which gives delay reports a finer grouping than rain or no rain.

K-means needs dozens of passes with random initialization. Clustering a coarse histogram first gives nearly
converged centroids, so only two or three passes over the observations are needed.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from railgauge.models.training import standardize_columns
from railgauge.plans.weather import load_weather_readings, weather_series
from railgauge.session import materialize
from railgauge.sources.inputs import read_table

# Temperature comes first so that sorting the cluster means orders the regimes from cold to warm.
REGIME_FEATURES = ("temperature", "humidity", "ozone", "precip_probability")

# The histogram spans +/-3 standard deviations. Including the two overflow bins, it has at most 20^4 cells.
_HISTOGRAM_BINS = 18

Point = Sequence[float]
_MAX_ITERATIONS = 500


def assign_regimes(
    observations: DataFrame,
    num_clusters: int = 5,
    tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Assign each complete observation a ``regime`` (1 is the coldest) and its ``distance`` to the cluster mean.

    Distances are in standard deviations. ``tolerance`` is the maximum fraction of observations that may be closer to
    another regime's mean. There are fewer than ``num_clusters`` regimes only if there are fewer distinct points.
    """
    complete = weather_series(observations).dropna(subset=REGIME_FEATURES)
    points = materialize(
        complete.selectExpr(
            "observation_id", "timestamp_unix_weather AS time_unix", *REGIME_FEATURES
        )
    )
    if points.isEmpty():
        return points.selectExpr(
            "observation_id", "time_unix", "0 AS regime", "0D AS distance"
        )

    points = points.withColumns(standardize_columns(points, REGIME_FEATURES))
    centroids, means = _run_kmeans(
        points, _init_centroids(points, num_clusters, seed), num_clusters, tolerance
    )
    regime_ids = [sorted(means).index(mean) + 1 for mean in means]
    return points.withColumn("cluster", _nearest_centroid(centroids)).select(
        "observation_id",
        "time_unix",
        F.lit(regime_ids)[F.col("cluster")].alias("regime"),
        F.sqrt(_squared_distances(means)[F.col("cluster")]).alias("distance"),
    )


def disruption_by_regime(readings: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute average weather and disruption rates per regime, excluding readings with no assigned regime."""
    sums = {
        "readings": F.lit(1),
        **{name: F.col(name) for name in ("delay", "service_change", *REGIME_FEATURES)},
    }
    per_observation = readings.groupBy("observation_id").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()]
    )
    means = {f"avg_{feature}": feature for feature in REGIME_FEATURES} | {
        "delay_rate": "delay",
        "service_change_rate": "service_change",
    }
    per_regime = per_observation.join(
        assignments.select("observation_id", "regime"), "observation_id"
    ).groupBy("regime")
    return per_regime.agg(
        F.sum("readings").alias("readings"),
        *[
            (F.sum(source) / F.sum("readings")).alias(name)
            for name, source in means.items()
        ],
    )


def _init_centroids(
    points: DataFrame,
    num_clusters: int,
    seed: int,
    num_trials: int = 5,
    num_iterations: int = 40,
) -> list[Point]:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the histogram cells."""
    bins = [
        F.expr(f"width_bucket({feature}, -3, 3, {_HISTOGRAM_BINS})")
        for feature in REGIME_FEATURES
    ]
    histogram = np.array(
        sorted(
            points.groupBy(bins)
            .agg(F.count("*"), *map(F.avg, REGIME_FEATURES))
            .collect()
        )
    )
    weights = histogram[:, len(REGIME_FEATURES)]
    cells = histogram[:, -len(REGIME_FEATURES) :]
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: list[Point]) -> np.ndarray:
        return np.square(cells[:, None] - centroids).sum(axis=2)

    def run_trial() -> tuple[float, list[Point]]:
        centroids, sampling_weights = [], weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids.append(
                rng.choice(cells, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(num_iterations):
            nearest = squared_distances(centroids).argmin(axis=1)
            centroids = [
                np.average(cells, 0, weights * (nearest == index)).tolist()
                for index in np.unique(nearest)
            ]
        return weights @ squared_distances(centroids).min(axis=1), centroids

    return min(run_trial() for _ in range(num_trials))[1]


def _run_kmeans(
    points: DataFrame, centroids: list[Point], num_clusters: int, tolerance: float
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm until few points are reassigned, and return the final centroids and cluster means.

    While there are too few clusters, the widest one with distinct points is split, using two of them as centroids.
    """
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        clusters = _summarize_clusters(points, centroids, prev_centroids or centroids)
        means = [cluster.mean for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        if prev_centroids and reassigned_fraction <= tolerance:
            return prev_centroids, centroids
        prev_centroids, centroids = centroids, means
        if len(clusters) < num_clusters and splittable:
            widest = max(
                splittable,
                key=lambda cluster: math.dist(cluster.lowest, cluster.highest),
            )
            centroids = [mean for mean in means if mean != widest.mean] + [
                widest.lowest,
                widest.highest,
            ]
        if centroids != means or len(means) != len(prev_centroids):
            prev_centroids = None
    raise RuntimeError(f"the weather regimes did not settle in {_MAX_ITERATIONS} steps")


def _summarize_clusters(
    points: DataFrame, centroids: list[Point], prev_centroids: list[Point]
) -> list[Row]:
    """Collect summary statistics for each non-empty cluster, in centroid order."""
    assigned = points.withColumns(
        {
            "cluster": _nearest_centroid(centroids),
            "previous": _nearest_centroid(prev_centroids),
        }
    )
    summary = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("cluster") != F.col("previous")).alias("moved"),
        F.array(*map(F.avg, REGIME_FEATURES)).alias("mean"),
        F.min(F.array(*REGIME_FEATURES)).alias("lowest"),
        F.max(F.array(*REGIME_FEATURES)).alias("highest"),
    )
    return sorted(summary.collect())


def _squared_distances(centroids: list[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(REGIME_FEATURES, centroid)
        )

    return F.array(*[F.expr(build_distance_sql(centroid)) for centroid in centroids])


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the observations into five weather regimes."""
    return assign_regimes(read_table(spark, data_dir, "weather_observations"))


def delay_rate_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay and service-change rates for each of the five weather regimes."""
    return disruption_by_regime(
        load_weather_readings(spark, data_dir), weather_regimes(spark, data_dir)
    )
