"""K-means segmentation that ends at an exact fixed point of Lloyd's iteration.

Spark ML's k-means (k-means|| seeding) gives starting centres; Lloyd
iterations then run as DataFrame passes until the centres reproduce
themselves: every point's nearest centre (ties to the lower index) is its
segment, and every centre is the mean of its members. Coordinates are summed as
decimals, so a mean does not depend on the order in which parts are added, and
the same members always give the same centre. Only the k centres (k x d
numbers) travel to the driver each pass; the points stay distributed.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Coordinates of a segment's centre; None for a segment without points.
Centre = tuple[float, ...] | None


def _sq_distance(features: list[str], centre: tuple[float, ...]) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(features, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def assign(points: DataFrame, features: list[str], centres: list[Centre]) -> DataFrame:
    """Add SEGMENT (nearest centre, ties to the lower index) and SQ_DIST to it. A missing centre gets no points."""
    near = F.array(*[F.struct(_sq_distance(features, c).alias("SQ_DIST"), F.lit(i).alias("SEGMENT"))
                     for i, c in enumerate(centres) if c])
    return points.withColumn("__near", F.array_min(near)).select(*points.columns, "__near.SEGMENT", "__near.SQ_DIST")


def _means(assigned: DataFrame, features: list[str], k: int) -> list[Centre]:
    sums = [F.sum(F.col(f).cast("decimal(28,18)")).alias(f) for f in features]
    rows = assigned.groupBy("SEGMENT").agg(F.count(F.lit(1)).alias("n"), *sums).collect()
    means: list[Centre] = [None] * k
    for r in rows:
        means[r["SEGMENT"]] = tuple(float(r[f] / r["n"]) for f in features)
    return means


def _refilled(assigned: DataFrame, features: list[str], means: list[Centre]) -> list[Centre]:
    """``means`` with each empty segment given another point, the farthest from their own centres first.

    Segments stay empty only where there are fewer distinct points than segments.
    """
    empty = [i for i, m in enumerate(means) if m is None]
    far = (assigned.where(F.col("SQ_DIST") > 0).groupBy(*features).agg(F.max("SQ_DIST").alias("SQ_DIST"))
           .orderBy(F.col("SQ_DIST").desc(), *features).limit(len(empty)).collect())
    filled = list(means)
    for i, row in zip(empty, far):
        filled[i] = tuple(float(row[f]) for f in features)
    return filled


def fixed_point_kmeans(points: DataFrame, features: list[str], k: int, seed: int = 7) -> DataFrame:
    """Points with SEGMENT in 0..k-1 and DISTANCE to the segment's centre.

    Passes go on until the centres are the means of their members. Each pass
    lowers the summed distance, so no assignment can come back; if rounding
    ever brings one back, that is an error and not a result.
    """
    if points.isEmpty():
        return points.select("*", F.lit(None).cast("int").alias("SEGMENT"), F.lit(None).cast("double").alias("DISTANCE"))
    vec = VectorAssembler(inputCols=features, outputCol="__v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="__v", maxIter=50).fit(vec)
    centres: list[Centre] = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    centres += [None] * (k - len(centres))
    seen = set()
    while True:
        assigned = assign(points, features, centres)
        means = _means(assigned, features, k)
        if None in means:
            means = _refilled(assigned, features, means)
        if means == centres:
            log.info("k-means reached a fixed point after %d passes", len(seen) + 1)
            return assigned.withColumn("DISTANCE", F.sqrt("SQ_DIST")).drop("SQ_DIST")
        if tuple(means) in seen:
            raise RuntimeError("k-means came back to an earlier assignment")
        seen.add(tuple(means))
        centres = means
