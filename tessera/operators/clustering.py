"""Euclidean k-means on unscaled features.

``fit_kmeans`` uses MLlib (k-means|| start, explicit seed). ``lloyd`` runs
Lloyd's rounds from caller-given centroids as plain DataFrame aggregates, so a
run is reproducible however the data is partitioned. In both, only the k
centroids travel to the Spark driver; every row stays on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass
class Clustering:
    """Centroids of one k-means run, indexed by cluster number."""

    k: int
    centroids: list[list[float]]

    def centroid_array(self) -> Column:
        """A literal array of the centroids, model-sized (k x dims)."""
        return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in self.centroids])

    def squared_distances(self, features: str) -> Column:
        """Array of squared Euclidean distances from ``features`` to each centroid."""
        x = F.col(features)
        dists = []
        for c in self.centroids:
            terms = [F.pow(x[i] - F.lit(float(v)), 2) for i, v in enumerate(c)]
            total = terms[0]
            for t in terms[1:]:
                total = total + t
            dists.append(total)
        return F.array(*dists)

    def nearest(self, features: str) -> Column:
        """Index of the nearest centroid; ties go to the lower number."""
        d = self.squared_distances(features)
        return (F.array_position(d, F.array_min(d)) - 1).cast("int")

    def assign(self, df: DataFrame, features: str = "features", cluster: str = "cluster") -> DataFrame:
        """Rows with their nearest ``cluster``, its ``centroid`` and the squared distance."""
        d = self.squared_distances(features)
        return (
            df.withColumn("_d", d)
            .withColumn(cluster, (F.array_position(F.col("_d"), F.array_min(F.col("_d"))) - 1).cast("int"))
            .withColumn("sq_distance", F.array_min(F.col("_d")))
            .withColumn("centroid", F.element_at(self.centroid_array(), F.col(cluster) + 1))
            .drop("_d")
        )


def fit_kmeans(
    df: DataFrame,
    k: int,
    features: str = "features",
    seed: int = DEFAULT_SEED,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> Clustering:
    """MLlib k-means on an array column; returns the fitted centroids."""
    vec = df.select(array_to_vector(F.col(features)).alias("_v"))
    model: KMeansModel = KMeans(
        k=k, featuresCol="_v", seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||", initSteps=2
    ).fit(vec)
    return Clustering(k, [list(map(float, c)) for c in model.clusterCenters()])


def cluster_stats(assigned: DataFrame, cluster: str = "cluster") -> list:
    """``(cluster, size, cost)`` per cluster holding rows; k rows reach the Spark driver."""
    return (
        assigned.groupBy(cluster)
        .agg(F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("cost"))
        .orderBy(cluster)
        .collect()
    )


def lloyd(
    df: DataFrame, start: list[list[float]], rounds: int = 10, features: str = "features"
) -> Clustering:
    """Exactly ``rounds`` Lloyd rounds from ``start``.

    A round assigns each row to its nearest centroid (ties to the lower number)
    and moves each centroid to the mean of its rows; a centroid with no rows
    stays. Each round is one distributed aggregate whose result has k rows.
    """
    dims = len(start[0])
    current = Clustering(len(start), [list(map(float, c)) for c in start])
    x = F.col(features)
    for _ in range(rounds):
        means = (
            df.select(current.nearest(features).alias("c"), x.alias("x"))
            .groupBy("c")
            .agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(dims)])
            .collect()
        )
        moved = [list(c) for c in current.centroids]
        for r in means:
            moved[r["c"]] = [float(r[f"m{i}"]) for i in range(dims)]
        current = Clustering(current.k, moved)
    return current


def centroid_rows(clustering: Clustering, present: set[int] | None = None) -> list[tuple[int, int, float]]:
    """``(cluster, dim, value)`` rows, optionally only for clusters holding rows."""
    return [
        (j, d, float(v))
        for j, c in enumerate(clustering.centroids)
        if present is None or j in present
        for d, v in enumerate(c)
    ]
