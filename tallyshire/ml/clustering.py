"""Deterministic k-means with no empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshire.ml.layout import settle

MAX_STARTS = 10


def cluster_points(
    df: DataFrame, coordinates: Sequence[str], num_clusters: int, seed: int = 42
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` from the cluster's centroid.

    If there are at most ``num_clusters`` distinct points, each becomes its own cluster.
    """
    points = settle(df)
    distinct_points = points.select(*coordinates).distinct()
    if distinct_points.limit(num_clusters + 1).count() <= num_clusters:
        cluster_id = F.row_number().over(Window.orderBy(*coordinates)) - 1
        assignments = F.broadcast(
            distinct_points.withColumns({"cluster": cluster_id, "distance": F.lit(0.0)})
        )
        return points.join(assignments, list(coordinates)).select(
            *df.columns, "cluster", "distance"
        )

    vectors = VectorAssembler(
        inputCols=list(coordinates), outputCol="features"
    ).transform(points)
    for attempt in range(MAX_STARTS):
        # A run can start with too few centroids or lose one, so each retry uses more init steps.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=300,
            tol=1e-12,
        )
        assigned = (
            kmeans.fit(vectors)
            .transform(vectors)
            .withColumnRenamed("prediction", "cluster")
        )
        centroids = (
            assigned.groupBy("cluster").agg(F.array(*map(F.avg, coordinates))).collect()
        )
        if len(centroids) == num_clusters:
            centroid = F.lit([mean for _, mean in sorted(centroids)])[F.col("cluster")]
            squared_diffs = (
                (F.col(name) - centroid[i]) ** 2 for i, name in enumerate(coordinates)
            )
            distance = F.sqrt(sum(squared_diffs)).alias("distance")
            return assigned.select(*df.columns, "cluster", distance)
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")
