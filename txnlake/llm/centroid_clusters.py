"""Clustering vectors around centroids, in exact whole numbers.

A vector's nearest centroid is found by Orchard's search: every centroid lists
the others by their distance from it.  The search goes through the list of the
nearest centroid so far, starts again with another's list as soon as that one is
nearer, and ends where the listed ones are over twice as far from the centroid as
the vector is: by the triangle inequality none of them can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.session import stored

#: Larger whole numbers count as this, so that squared distances of up to 2,000 components fit 64 bits.
LARGEST = 1 << 24


class Orchard:
    """Nearest of a few centroids, given as rows of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.between = ((centroids[:, None] - centroids) ** 2).sum(2)
        self.lists = np.argsort(self.between, 1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's centroid, the smaller number among equally near ones, and the squared distance."""
        best, place = np.zeros((2, len(points)), np.int64)
        distance = self._squared(points, best)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, :1] = True
        searching = np.arange(len(points))
        while len(searching):
            listed = self.lists[best[searching], place[searching]]
            within = self.between[best[searching], listed] <= 4 * distance[searching]
            searching, listed = searching[within], listed[within]
            place[searching] += 1
            new = ~visited[searching, listed]
            rows, listed = searching[new], listed[new]
            visited[rows, listed] = True
            found = self._squared(points[rows], listed)
            nearer = (found < distance[rows]) | ((found == distance[rows]) & (listed < best[rows]))
            rows = rows[nearer]
            best[rows], distance[rows], place[rows] = listed[nearer], found[nearer], 0
            searching = searching[place[searching] < len(self.centroids)]
        return best, distance

    def _squared(self, points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((points - self.centroids[numbers]) ** 2).sum(1)


def cluster_vectors(vectors: DataFrame, size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) of ``size`` components around ``clusters`` centroids.

    Each component becomes the whole number at or below ``scale`` times it.
    The centroids start as vectors that a hash of their vec_id picks; every
    round moves them to the whole numbers at or below their vectors' means.

    Returns a row for each vector: vec_id, cluster, the squared distance from its
    centroid, these distances' sums over the cluster (cluster_inertia) and over
    all (inertia), and centroid_sha256, a digest of the centroid.  Vectors that
    are null, of another size or hold a null or a number that isn't finite are
    left out.  Repeated rows are separate vectors, and a null vec_id is one like
    any other.  With fewer vectors than clusters, each starts one.  Whole
    numbers beyond LARGEST count as LARGEST; a sum beyond 64 bits is null.
    """
    whole = f"x -> int(greatest(-{LARGEST}, least({LARGEST}, floor({scale} * double(x)))))"
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    points = stored(
        vectors.where(f"size(embedding) = {size} and {finite}").select("vec_id", F.expr(f"transform(embedding, {whole})").alias("point")),
        "whole-vectors",
    )
    picked = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(picked, "point").limit(clusters).select("point").collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    orchard = Orchard(centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, distances = orchard.nearest(_matrix(batch["point"], size))
            columns = [batch["vec_id"], pa.array(numbers.astype(np.int32)), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    vec_id = dict(points.dtypes)["vec_id"]
    assigned = stored(points.mapInArrow(assign, f"vec_id {vec_id}, cluster int, distance long"), "clustered-vectors")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    digests = points.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", assigned.agg(F.try_sum("distance")).scalar())
    figures = inertia.join(digests, "cluster")
    return assigned.join(F.broadcast(figures), "cluster").select(  # a row for each cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _matrix(points: pa.Array, size: int) -> np.ndarray:
    return points.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids at the means of their vectors; those without any stay.

    Every task sums its vectors, so what is sent grows with clusters only.
    """
    orchard, (clusters, size) = Orchard(centroids), centroids.shape

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            rows = _matrix(batch["point"], size)
            numbers = orchard.nearest(rows)[0]
            np.add.at(totals, numbers, rows)
            counts += np.bincount(numbers, minlength=clusters)
        number, place = np.indices(totals.shape)
        columns = [number.ravel(), place.ravel(), totals.ravel(), np.repeat(counts, size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])

    sums = points.select("point").mapInArrow(total, "cluster long, place long, total long, n long")
    sums = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in sums.where("n > 0").collect():  # a number for each component of each centroid
        moved[row.cluster, row.place] = row.total // row.n
    return moved
