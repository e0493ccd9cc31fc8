"""Cluster vectors around centroids, which a vantage-point tree finds for each vector.

In each round the centroids are put into a tree that is sent to every task.  A node of
the tree holds one centroid, and parts the others by their distance to it.  A vector
looks into the parts in the order of their lower bounds, and stops at the first
that lies further away than the best centroid so far.  A part at just that distance
is still looked into, since it may hold an equally near centroid of smaller number.
Distances of integer vectors are exact.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.vectors import integers, product, steps, summed
from meridian.sources.tables import read_table

#: A part of the tree with at most this many centroids is not parted further.
LEAF = 4
#: Bounds are real numbers; this much, relative to the distances, makes up for their rounding.
SLACK = 1e-9
FOUND = pa.struct([("number", pa.int32()), ("distance", pa.int64())])


@dataclass
class Part:
    """Centroids looked at in this part, and the parts behind it with their least and greatest distance to the first of those."""

    members: np.ndarray
    inner: list[tuple[int, float, float]]


class VantageTree:
    """Exact nearest neighbours among integer points, ties to the smaller number."""

    def __init__(self, points: np.ndarray):
        self.points, self.parts = points.astype(np.int64), []
        if len(points):
            self._add(np.arange(len(points)))

    def _squared(self, x: np.ndarray, members: np.ndarray) -> np.ndarray:
        p = self.points[members]
        return (x * x).sum(axis=1)[:, None] + (p * p).sum(axis=1) - 2 * product(x, p.T)

    def _add(self, members: np.ndarray) -> int:
        place = len(self.parts)
        self.parts.append(Part(members, []))
        if len(members) > LEAF:
            # a point at the rim parts the others better than one in their middle
            centre = self.points[members].mean(axis=0)
            first = int(np.argmax(((self.points[members] - centre) ** 2).sum(axis=1)))
            vantage, rest = members[first : first + 1], np.delete(members, first)
            away = np.sqrt(self._squared(self.points[vantage], rest)[0].astype(np.float64))
            order = np.argsort(away, kind="stable")
            inner = [(self._add(rest[half]), away[half].min(), away[half].max()) for half in np.array_split(order, 2)]
            self.parts[place] = Part(vantage, inner)
        return place

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the point nearest to each row of ``x``; all rows advance together."""
        best, which = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), len(self.points))
        low = np.full((len(x), len(self.parts)), np.inf)
        part = np.zeros(low.shape, np.int64)
        low[:, 0], rows, width = 0, np.arange(len(x)), 1
        while len(rows):
            column = low[rows, :width].argmin(axis=1)
            bound = low[rows, column]
            going = bound <= np.sqrt(best[rows].astype(np.float64)) * (1 + SLACK)
            rows, column, bound = rows[going], column[going], bound[going]
            going = bound < np.inf
            rows, column, bound = rows[going], column[going], bound[going]
            low[rows, column] = np.inf
            here = part[rows, column]
            for p in np.unique(here):
                at = here == p
                some, members = rows[at], np.sort(self.parts[p].members)
                squared = self._squared(x[some], members)
                first = squared.argmin(axis=1)
                near, number = squared[np.arange(len(some)), first], members[first]
                better = (near < best[some]) | ((near == best[some]) & (number < which[some]))
                best[some[better]], which[some[better]] = near[better], number[better]
                away = np.sqrt(near.astype(np.float64))
                # the first part behind takes the place of this one in the row's list, the other a new place
                for (inner, least, most), place in zip(self.parts[p].inner, (column[at], width)):
                    low[some, place] = np.maximum(bound[at], np.maximum(least - away, away - most))
                    part[some, place] = inner
            width = min(width + 1, low.shape[1])
        return which, best


def first_centroids(vectors: DataFrame, k: int, key: str, seed: int) -> np.ndarray:
    """The ``k`` vectors ``v`` whose keys have the smallest SHA-256 of ``seed:key``; a null key comes last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    rows = vectors.select(drawn.alias("drawn"), "v").orderBy(F.asc_nulls_last("drawn"), "v").limit(k).collect()
    return np.array([r["v"] for r in rows], np.int64)


def fit_centroids(vectors: DataFrame, k: int, rounds: int, dims: int, key: str, seed: int) -> np.ndarray:
    """Centroids after ``rounds`` of assigning every vector and taking the floor of each centroid's mean."""
    centroids = first_centroids(vectors, k, key, seed)
    for _ in range(rounds if len(centroids) else 0):
        tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

        def sums(column: pa.Array) -> np.ndarray:
            x, out = integers(column, dims), np.zeros((len(tree.value.points), dims + 1), np.int64)
            number = tree.value.nearest(x)[0]
            order = np.argsort(number, kind="stable")
            held, starts = np.unique(number[order], return_index=True)
            if len(held):
                out[held, :dims], out[held, dims] = np.add.reduceat(x[order], starts), np.diff(np.append(starts, len(x)))
            return out

        total = summed(vectors.select("v"), sums, (len(centroids), dims + 1))
        held = total[:, dims] > 0
        centroids[held] = total[held, :dims] // total[held, dims:]
    return centroids


def with_clusters(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
    vector: str = "embedding", key: str = "vec_id", name: str = "cluster",
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with a struct column ``name`` (``number``, ``distance``), and the centroids by number.

    Components count as floor(scale * x), and distances are squared; both are exact as
    long as distances fit in 64 bits.  A vector that is null, has not just ``dims``
    components, or holds null or non-finite ones takes no part and gets a null.
    Fewer vectors than ``k`` give as many centroids.  Equal vectors get the
    same cluster; of centroids equally near, the one of smaller number wins.  A
    column already called ``name`` is replaced.
    """
    whole = F.when(F.size(vector) == dims, steps(vector, scale))
    kept = vectors.select(F.col(key), whole.alias("v")).where("v is not null")
    centroids = fit_centroids(kept, k, rounds, dims, key, seed)
    if not len(centroids):
        return vectors.withColumn(name, F.lit(None).cast("struct<number:int,distance:bigint>")), centroids
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    @F.arrow_udf("number int, distance long")
    def assign(column: pa.Array) -> pa.Array:
        there = column.is_valid().to_numpy(zero_copy_only=False)
        number, distance = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        number[there], distance[there] = tree.value.nearest(integers(column.drop_null(), dims))
        return pa.StructArray.from_arrays([pa.array(number, pa.int32()), pa.array(distance)], fields=list(FOUND), mask=pa.array(~there))

    return vectors.withColumn(name, assign(whole)), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, its distance to the centroid, and how tight clusters are."""
    clustered, centroids = with_clusters(read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"]))
    found = clustered.where("cluster is not null").select("vec_id", F.col("cluster.number").alias("cluster"), "cluster.distance")
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    rows = [(i, inertia.get(i, 0), sum(inertia.values()), digest(c)) for i, c in enumerate(centroids)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
