"""K-means clustering of movies by their latent factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    count,
    lit,
    posexplode,
    size,
    zip_with,
)

from reelspark.config import SEED
from reelspark.functions.vectors import is_nonzero, norm
from reelspark.operators.joins import lookup
from reelspark.operators.ranking import collect_sorted
from reelspark.workspace import materialize, materialize_measured

NUM_CLUSTERS = 20


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` to unit length. Zero vectors cannot be normalised and are dropped."""
    norms = array_repeat(norm("features"), size("features"))
    normalized = zip_with("features", norms, lambda value, length: value / length)
    return vectors.filter(is_nonzero("features")).withColumn("features", normalized)


def compute_centroids(vectors: DataFrame, key: str) -> DataFrame:
    """Compute the mean ``features`` vector and the ``size`` of each group."""
    values = vectors.select(key, posexplode("features").alias("dim", "value"))
    means = values.groupBy(key, "dim").agg(
        avg("value").alias("mean"), count("*").alias("size")
    )
    return means.groupBy(key).agg(
        collect_sorted("dim", mean="mean")["mean"].alias("features"),
        F.max("size").alias("size"),
    )


def movie_clusters(
    vectors: DataFrame, k: int = NUM_CLUSTERS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the normalised vectors and return each movie's cluster and distance, plus the centroids.

    A cluster's id is its lowest movie id.
    """
    unit_vectors, metrics = materialize_measured(
        normalize_vectors(vectors.select("mid", "features")), n=count("*")
    )
    points = unit_vectors.withColumn("point", array_to_vector("features"))
    if metrics["n"]:
        kmeans = KMeans(
            k=k, seed=seed, maxIter=50, featuresCol="point", predictionCol="shelf"
        )
        assignments = materialize(kmeans.fit(points).transform(points).drop("point"))
    else:
        assignments = unit_vectors.withColumn("shelf", lit(0))
    cluster_ids = assignments.groupBy("shelf").agg(F.min("mid").alias("cluster_id"))
    centroids = compute_centroids(assignments, "shelf").withColumnsRenamed(
        {"features": "mean", "size": "cluster_size"}
    )
    centroids = materialize(centroids.join(cluster_ids, "shelf"))
    distance = norm(zip_with("features", "mean", lambda value, mean: value - mean))
    members = lookup(assignments, centroids, "shelf").select(
        "mid", "cluster_id", "cluster_size", distance.alias("distance")
    )
    return members, centroids.select("cluster_id", "cluster_size", "mean")
