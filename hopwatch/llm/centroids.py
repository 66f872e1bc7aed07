"""Clustering vectors around centroids, in whole numbers throughout.

Every round builds a vantage-point tree over the centroids and sends it to the
tasks.  Each vector searches it best first: the part of the tree with the lowest
possible distance comes next, until no part can hold a centroid as near as the
nearest found.  Distances are exact integers, so results do not depend on how the
vectors are partitioned, and ties always go to the centroid with the smaller number.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged

#: Centroids in a leaf of the tree.
LEAF = 4
#: Vectors that search the tree together.
TOGETHER = 4096


@dataclass
class Node:
    """Centroids to compare with; an inner node has one, and two parts around it."""
    members: np.ndarray
    radius: float = 0.0
    inside: int = -1
    outside: int = -1


class CentroidTree:
    """A vantage-point tree: each inner node splits the rest by their distance to its centroid."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.nodes = centroids, []
        self._build(np.arange(len(centroids)))

    def _build(self, members: np.ndarray) -> int:
        place = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append(Node(members))
            return place
        # The centroid farthest from the middle tells the others apart best.
        points = self.centroids[members].astype(float)
        first = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax())
        rest = np.delete(members, first)
        far = np.sqrt(((self.centroids[rest] - self.centroids[members[first]]) ** 2).sum(axis=1))
        order = np.argsort(far, kind="stable")
        half = len(rest) // 2
        node = Node(members[first:first + 1], float(far[order[half - 1]]))
        self.nodes.append(node)
        node.inside = self._build(rest[order[:half]])
        node.outside = self._build(rest[order[half:]])
        return place

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By vector, the number of its nearest centroid and the squared distance."""
        count = len(vectors)
        bounds = np.full((count, len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        best = np.full(count, np.iinfo(np.int64).max)
        number = np.full(count, len(self.centroids))
        active = np.arange(count)
        while len(active):
            node = bounds[active].argmin(axis=1)
            bound = bounds[active, node]
            # A part at exactly the distance found may hold a tie with a smaller number.
            open_ = bound <= np.sqrt(best[active].astype(float)) * (1 + 1e-9)
            active, node, bound = active[open_], node[open_], bound[open_]
            bounds[active, node] = np.inf
            for k in np.unique(node):
                here = node == k
                self._visit(self.nodes[k], active[here], bound[here], vectors, bounds, best, number)
        return number, best

    def _visit(self, node: Node, rows: np.ndarray, bound: np.ndarray, vectors: np.ndarray, bounds: np.ndarray,
               best: np.ndarray, number: np.ndarray) -> None:
        for k in node.members:
            apart = vectors[rows] - self.centroids[k]
            distance = np.einsum("ij,ij->i", apart, apart)
            nearer = (distance < best[rows]) | (distance == best[rows]) & (k < number[rows])
            best[rows[nearer]], number[rows[nearer]] = distance[nearer], k
        if node.inside >= 0:
            far = np.sqrt(distance.astype(float))
            # Rounding must not lift a bound over a true distance.
            slack = 1e-9 * (1 + far + node.radius)
            bounds[rows, node.inside] = np.maximum(bound, far - node.radius - slack)
            bounds[rows, node.outside] = np.maximum(bound, node.radius - far - slack)


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    lists = batch.column(batch.schema.get_field_index("vector"))
    if len(batch):
        rows = lists.flatten().to_numpy().reshape(len(batch), -1)
        for at in range(0, len(rows), TOGETHER):
            yield at, rows[at:at + TOGETHER]


def _summed(tree):
    """Per task and cluster: the number of vectors and their sum."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = tree.value.centroids
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, rows in _vectors(batch):
                number, _ = tree.value.nearest(rows)
                for k in np.unique(number):
                    sums[k] += rows[number == k].sum(axis=0)
                counts += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]),
                                          pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _assigned(tree):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in _vectors(batch):
                number, distance = tree.value.nearest(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), pa.array(number.astype(np.int32)),
                                                  pa.array(distance)], ["id", "cluster", "distance"])
    return run


def whole_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector``, every component times ``scale`` rounded down.

    Keeps vectors of ``dims`` components, none null or non-finite, and none so
    large (about 10^8 for 64 components) that a distance would not fit 64 bits.
    """
    most = math.isqrt((1 << 62) // dims) // 2

    def scaled(x: Column) -> Column:
        return x.cast("double") * scale
    sound = (F.size(vector_col) == dims) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scaled(x)) < most))
    return (vectors.filter(F.coalesce(sound, F.lit(False)))
            .select(F.col(id_col).alias("id"),
                    F.transform(vector_col, lambda x: F.floor(scaled(x)).cast("long")).alias("vector")))


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``clusters`` centroids.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``.  In each round every centroid becomes the mean, rounded down, of
    the vectors nearest to it; one without vectors stays.  Returns the vectors
    (id column, ``cluster``, squared ``distance``) and the clusters (``cluster``,
    ``centroid``, ``vectors``, ``inertia``: the sum of the distances).

    Vectors of another length than ``dims`` or with null or non-finite
    components are left out (see :func:`whole_vectors`).  Repeated rows count
    each.  With fewer vectors than ``clusters`` there are as many centroids as
    vectors; with none, both results are empty.
    """
    spark = vectors.sparkSession
    rows = staged(whole_vectors(vectors, dims, scale, id_col, vector_col), "whole-vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(F.coalesce(lot, F.lit("~")), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    kinds = "cluster int, centroid array<bigint>, vectors bigint, inertia bigint"
    if not len(centroids):
        none = rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none, spark.createDataFrame([], kinds)
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(CentroidTree(centroids))
        parts = rows.select("vector").mapInArrow(_summed(tree), "cluster int, n long, sums array<long>")
        # A row per cluster and dimension, whatever the number of vectors.
        totals = (parts.select("cluster", "n", F.posexplode("sums").alias("dim", "part"))
                  .groupBy("cluster", "dim").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"),
                                                 F.sum("n").alias("n")).collect())
        centroids = centroids.copy()
        for r in totals:
            centroids[r.cluster, r.dim] = int(r.total) // r.n
        tree.unpersist()
    tree = spark.sparkContext.broadcast(CentroidTree(centroids))
    kind = rows.schema["id"].dataType.simpleString()
    found = staged(rows.mapInArrow(_assigned(tree), f"id {kind}, cluster int, distance long"), "assigned-vectors")
    sums = {r.cluster: r for r in found.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()}
    about = [(k, [int(x) for x in c], sums[k].n if k in sums else 0, sums[k].inertia if k in sums else 0)
             for k, c in enumerate(centroids)]
    return found.withColumnRenamed("id", id_col), spark.createDataFrame(about, kinds)
