"""k-means clustering with multiple restarts to reduce sensitivity to initialization."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_concurrently
from tillroll.sources.workspace import checkpoint

CLUSTER = "cluster"


def with_clusters(
    df: DataFrame, features: Column, n_clusters: int, restarts: int = 8, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``cluster`` column by clustering on ``features``, an array of doubles.

    Fits one MLlib model per restart concurrently and uses the one with the lowest sum of squared
    distances.
    """
    if n_clusters == 1:
        return df.withColumn(CLUSTER, F.lit(0))
    # Initial centroids are sampled by row position, so sort to make them reproducible.
    points = checkpoint(
        df.orderBy(features).withColumn("features", array_to_vector(features))
    )
    if points.select(features).distinct().limit(2).count() < 2:
        return points.drop("features").withColumn(CLUSTER, F.lit(0))

    def fit_model(restart: int) -> KMeansModel:
        # With one initialization step per cluster, even very close points get separate centroids.
        params = {"k": n_clusters, "initSteps": n_clusters, "maxIter": 100, "tol": 1e-3}
        return KMeans(predictionCol=CLUSTER, seed=seed + restart, **params).fit(points)

    models = run_concurrently(df.sparkSession, fit_model, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")
