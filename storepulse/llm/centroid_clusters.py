"""Clusters around centroids in exact integers, each vector's nearest centroid found through a vantage-point tree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.storage import stored

#: Centroids of a tree node that are compared one by one rather than divided again.
LEAF = 4
#: Distances are exact 64-bit integers as long as components stay within this.
LARGEST = 1 << 27


class VantageTree:
    """Centroids divided again and again by their distance from one of them.

    A node is its own centroids and, for each child, the child's number and the range of
    distances from the node's first centroid to all centroids below the child.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        if len(centroids):
            self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append((members, []))
        if len(members) > LEAF:
            vantage, rest = members[0], members[1:]
            far = np.sqrt(((self.centroids[rest] - self.centroids[vantage]) ** 2).sum(axis=1))
            order = np.argsort(far, kind="stable")
            children = []
            for half in np.array_split(order, 2):
                children.append((self._add(rest[half]), far[half[0]], far[half[-1]]))
            self.nodes[number] = (members[:1], children)
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number on ties, and the squared distance.

        Every vector visits its open nodes in the order of the least distance they can
        hold, until that exceeds the distance found; equal ones are still visited.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = bounds[rows, :].argmin(axis=1)
            # The margin is above what rounding can take from a bound.
            open_ = bounds[rows, node] <= np.sqrt(best[rows].astype(float)) * (1 + 1e-9) + 1e-3
            rows, node = rows[open_], node[open_]
            for n in np.unique(node):
                here = rows[node == n]
                least = bounds[here, n]
                bounds[here, n] = np.inf
                members, children = self.nodes[n]
                for member in members:
                    squared = ((vectors[here] - self.centroids[member]) ** 2).sum(axis=1)
                    closer = (squared < best[here]) | ((squared == best[here]) & (member < cluster[here]))
                    best[here[closer]], cluster[here[closer]] = squared[closer], member
                for child, low, high in children:
                    # An inner node has one centroid, so `squared` is the distance from its vantage point.
                    reach = np.sqrt(squared)
                    bounds[here, child] = np.maximum(least, np.maximum(low - reach, reach - high))
        return cluster, best


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, size: int, scale: int = 256, seed: str = "") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable vector.

    `vectors` has `vec_id` and `embedding`, an array of numbers. Only arrays of exactly
    `size` finite numbers take part; a number x counts as the integer floor(scale * x). The
    first centroids are the vectors with the smallest SHA-256 of `seed` and vec_id, as many as
    there are up to `clusters`. In each round every vector goes to its nearest centroid
    (squared distance, ties to the smaller number), then each centroid with vectors moves
    to the floor of their mean. Rows with equal vec_id each count. The result is empty if
    no vector is usable; a number whose distances do not fit 64 bits fails the job.
    """
    spark = vectors.sparkSession
    usable = f"size(embedding) = {size} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    points = vectors.where(usable).select("vec_id", whole.alias("point"))
    too_large = F.exists("point", lambda x: F.abs(x) > LARGEST)
    points = points.withColumn("point", F.when(too_large, F.raise_error(F.lit("a vector is too large for exact distances"))).otherwise(F.col("point")))
    points = stored(points.withColumn("point", F.col("point").cast("array<int>")))

    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, size)

    def sums(centroids: np.ndarray) -> DataFrame:
        """Per task and cluster: how many vectors there are, and their sum."""
        shared = spark.sparkContext.broadcast(VantageTree(centroids))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = shared.value
            count, total = np.zeros(len(tree.centroids), np.int64), np.zeros(tree.centroids.shape, np.int64)
            for batch in batches:
                own = _vectors(batch.column("point"), size)
                cluster, _ = tree.nearest(own)
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(total, cluster, own)
            yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(len(count)), pa.int32()), "n": count, "total": list(total)})

        return points.select("point").mapInArrow(add, "cluster int, n long, total array<long>")

    for _ in range(rounds if len(centroids) else 0):
        parts = sums(centroids).where("n > 0").groupBy("cluster")
        moved = parts.agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(size)])
        for row in moved.collect():
            centroids[row["cluster"]] = [int(row[f"t{i}"]) // row["n"] for i in range(size)]

    shared = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = shared.value.nearest(_vectors(batch.column("point"), size))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    id_type = points.schema["vec_id"].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"))
    inertia = {r["cluster"]: r["distance"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    facts = [(k, inertia[k], sum(inertia.values()), _digest(centroids[k])) for k in inertia]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
