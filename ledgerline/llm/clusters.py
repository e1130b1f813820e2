"""Clusters of embedding vectors, in whole-number arithmetic.

Vectors become whole numbers once, and centroids are whole numbers too, so
every run gives the same clusters on any number of machines. A round is one pass:
the distances to all centroids, which stand in the plan as literal arrays, give
each vector its cluster, and one sum per component and cluster moves the
centroids. Only those sums, k rows, reach the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import settled
from . import documents

SIZE = 64
K = 8
ROUNDS = 10
SEED = 3
#: Components become floor(SCALE * x).
SCALE = 1024
#: Largest whole number of a component whose squared distances surely fit into 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column, size: int = SIZE) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers within LARGEST."""
    within = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == size) & within, F.lit(False))


def nearest(numbers: Column, centroids: list[list[int]]) -> Column:
    """distance (squared) and cluster of the nearest centroid; the smaller number wins ties."""

    def distance(centroid: list[int]) -> Column:
        apart = F.zip_with(numbers, F.lit(centroid).cast("array<bigint>"), lambda x, c: x - c)
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose id has the smallest hash. Rows without id come last; repeated ids go by their numbers."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["numbers"] for r in vectors.orderBy(order.asc_nulls_last(), "numbers").select("numbers").limit(k).collect()]


def moved(assigned: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.col("numbers")[i]).alias(f"c{i}") for i in range(len(centroids[0]))]
    found = list(centroids)
    for row in assigned.groupBy("near.cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        found[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return found


def cluster(vectors: DataFrame, vector: str = "embedding", size: int = SIZE, k: int = K, rounds: int = ROUNDS,
            seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """vec_id, cluster and squared distance of each usable vector, and the final centroids.

    Vectors of another size, with missing or non-finite components, or with a
    component of LARGEST / SCALE or more are left out. Repeated rows count each time. With
    fewer than k vectors there are as many clusters as vectors; an empty table gives no rows.
    """
    numbers = vectors.where(usable(F.col(vector), size)).select("vec_id", whole_numbers(F.col(vector)).alias("numbers"))
    centroids = first_centroids(numbers, k, seed)
    if not centroids:
        return numbers.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved(numbers.select("numbers", nearest(F.col("numbers"), centroids).alias("near")), centroids)
    near = numbers.select("vec_id", nearest(F.col("numbers"), centroids).alias("near"))
    return near.select("vec_id", "near.cluster", "near.distance"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster(documents.read(spark, tables_dir, "embeddings"))
    found = settled(found)
    # One row per cluster.
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    at = F.col("cluster") + 1
    per_cluster = F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return found.select("vec_id", "cluster", "distance", F.element_at(per_cluster, at).alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                        F.element_at(F.lit(digests).cast("array<string>"), at).alias("centroid_sha256"))
