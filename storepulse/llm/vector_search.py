"""Nearest vectors by cosine, through a forest of random-projection trees."""

from __future__ import annotations

import copy
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Trees are fitted to so many vectors at most; every vector is then filed in each tree.
SAMPLE = 20_000
TREES = 12
#: Leaves aim at so many vectors at least; a query looks into so many leaves over all trees.
LEAF_VECTORS, PROBES = 200, 60
#: Leaves are made larger until so many queries find this share of their true neighbours.
CHECKED_QUERIES, RECALL = 200, 0.95
#: A leaf with more vectors than this is searched in parts.
PART_VECTORS = 5_000


class Forest:
    """Trees that part vectors by their side of random hyperplanes; node i's children are 2 i + 1 and 2 i + 2."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        self.depth = depth
        inner = 2**depth - 1
        self.planes = np.zeros((TREES, inner, sample.shape[1]), np.float32)
        self.cuts = np.zeros((TREES, inner), np.float32)
        for tree in range(TREES):
            inside = {0: np.arange(len(sample))}
            for node in range(inner):
                rows = inside.pop(node)
                a, b = sample[random.choice(rows, 2)] if len(rows) > 1 else random.normal(size=(2, sample.shape[1]))
                plane = a - b if np.abs(a - b).sum() > 1e-6 else random.normal(size=sample.shape[1])
                self.planes[tree, node] = plane / np.linalg.norm(plane)
                sides = sample[rows] @ self.planes[tree, node]
                self.cuts[tree, node] = np.median(sides) if len(rows) else 0
                above = sides > self.cuts[tree, node]
                inside[2 * node + 1], inside[2 * node + 2] = rows[~above], rows[above]

    def cut(self, depth: int) -> Forest:
        """The same trees with their leaves merged up to `depth`; at depth 0 one leaf of one tree holds everything."""
        other = copy.copy(self)
        trees = TREES if depth else 1
        other.depth, other.planes, other.cuts = depth, self.planes[:trees, : 2**depth - 1], self.cuts[:trees, : 2**depth - 1]
        return other

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(vectors), len(self.planes)), np.int64)
        for tree in range(len(self.planes)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.planes[tree, node])
                node = 2 * node + 1 + (side > self.cuts[tree, node])
            found[:, tree] = tree * 2 ** (self.depth + 1) + node
        return found

    def nearest_leaves(self, vector: np.ndarray) -> list[int]:
        """The PROBES leaves with the smallest distance to cross, over all trees at once."""
        sides = self.planes @ vector - self.cuts
        queue = [(0.0, tree, 0) for tree in range(len(self.planes))]
        found: list[int] = []
        while queue and len(found) < PROBES:
            far, tree, node = heapq.heappop(queue)
            while node < self.cuts.shape[1]:
                side = float(sides[tree, node])
                near = 2 * node + 1 + (side > 0)
                heapq.heappush(queue, (max(far, abs(side)), tree, 4 * node + 3 - near))
                node = near
            found.append(tree * 2 ** (self.depth + 1) + node)
        return found


def _unit(column: pd.Series) -> np.ndarray:
    matrix = np.array(column.tolist(), np.float64)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def closest(queries: pd.DataFrame, index: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """(query_id, vec_id, score): the vectors of `index` with the largest exact cosine to each query."""
    if not len(queries) or not len(index):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    index = index.sort_values("vec_id")
    ids, matrix = index.vec_id.to_numpy(), np.array(index.embedding.tolist(), np.float64)
    lengths = np.sqrt((matrix * matrix).sum(axis=1))
    found = []
    for query, vector in zip(queries.query_id, queries["query"], strict=True):
        vector = np.asarray(vector, np.float64)
        length = np.sqrt((vector * vector).sum())
        # The product's last digits depend on the matrix's size, so it only chooses what is summed row by row.
        rough = matrix @ vector / (lengths * length)
        rough[ids == query] = -np.inf
        least = np.partition(rough, -nearest)[-nearest] if len(rough) > nearest else -2
        near = np.flatnonzero(rough >= max(least - 1e-9, -2))
        scores = (matrix[near] * vector).sum(axis=1) / (lengths[near] * length)
        best = np.argsort(-scores, kind="stable")[:nearest]
        found += zip([query] * len(best), ids[near[best]], scores[best], strict=True)
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def fitting_depth(forest: Forest, vectors: DataFrame, is_query: str, nearest: int) -> int:
    """The largest depth at which PROBES leaves hold RECALL of the true neighbours of some queries.

    These are compared with every vector. It is 0, one leaf with everything, where
    PROBES leaves would have as many vectors as the table.
    """
    if 2**forest.depth <= PROBES:
        return 0
    asked = vectors.where(is_query).orderBy(F.xxhash64("vec_id"), "vec_id").limit(CHECKED_QUERIES).toPandas()
    asked.columns = ["query_id", "query"]
    if not len(asked):
        return forest.depth
    shared = vectors.sparkSession.sparkContext.broadcast((forest, asked))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest vectors within a partition, with their leaves."""
        forest, asked = shared.value
        best = pd.DataFrame()
        for batch in batches:
            found = closest(asked, batch, nearest)
            leaves = pd.Series(list(forest.leaves(_unit(batch.embedding))), index=batch.vec_id, dtype=object) if len(batch) else None
            if len(found):
                found["leaves"] = leaves[found.vec_id].to_numpy()
                best = pd.concat([best, found]).sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(nearest)
        if len(best):
            yield best

    true = vectors.mapInPandas(compare, "query_id long, vec_id long, score double, leaves array<long>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = true.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "leaves").toPandas()
    if not len(true):
        return forest.depth
    tree, node = np.divmod(np.array(true.leaves.tolist(), np.int64), 2 ** (forest.depth + 1))
    units = _unit(asked["query"])
    for depth in range(forest.depth, 0, -1):
        if 2**depth <= PROBES:
            break
        smaller = forest.cut(depth)
        probed = {query: smaller.nearest_leaves(unit) for query, unit in zip(asked.query_id, units, strict=True)}
        filed = tree * 2 ** (depth + 1) + ((node + 1) >> (forest.depth - depth)) - 1
        if np.mean([np.isin(own, probed[query]).any() for query, own in zip(true.query_id, filed, strict=True)]) >= RECALL:
            return depth
    return 0


def nearest_vectors(vectors: DataFrame, is_query: str, nearest: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the vectors with the largest cosine to each query.

    `vectors` has unique `vec_id` and `embedding`, an array of numbers, all equally long;
    the SQL condition `is_query` chooses the queries, and all other vectors are searched
    for each. Equal scores rank by the smaller vec_id. Vectors that are null, zero or
    hold a null or non-finite number take no part. Other columns are not read.

    The search is approximate: how much of the table each query sees is set so that
    RECALL of the true neighbours are found, as measured on some queries of the table.

    Of exactly equal vectors only the `nearest` + 1 smallest ids are filed: no other can
    be among a query's nearest, so a vector that very many rows share fills no leaf.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where(usable)
    filed = vectors.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("copy") <= nearest + 1)
    filed = filed.select("vec_id", "embedding")

    total = vectors.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    share = min(1.0, 1.5 * SAMPLE / total)
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("embedding").limit(SAMPLE).toPandas()
    sample = np.array(rows.embedding.tolist() or [vectors.first().embedding], np.float32)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    depth = max(0, min(int(np.log2(total / LEAF_VECTORS + 1)), int(np.log2(len(sample) / 8 + 1))))
    trees = Forest(np.unique(sample, axis=0), depth)
    forest = vectors.sparkSession.sparkContext.broadcast(trees.cut(fitting_depth(trees, vectors, is_query, nearest)))

    @F.pandas_udf("array<long>")
    def leaves(column: pd.Series) -> pd.Series:
        """The leaf of each vector in each tree."""
        if not len(column):
            return pd.Series([], dtype=object)
        return pd.Series(list(forest.value.leaves(_unit(column))))

    @F.pandas_udf("array<long>")
    def probes(column: pd.Series) -> pd.Series:
        """The leaves in which to look for each query's neighbours."""
        unit = (np.asarray(v, np.float64) / np.linalg.norm(v) for v in column)
        return pd.Series([forest.value.nearest_leaves(v.astype(np.float32)) for v in unit], dtype=object)

    index = filed.withColumn("leaf", F.explode(leaves("embedding")))
    parts = index.groupBy("leaf").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts"))
    index = index.join(parts, "leaf").select(
        F.col("leaf").alias("filed"), F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "embedding"
    )
    queries = vectors.where(is_query).withColumn("leaf", F.explode(probes("embedding"))).join(parts, "leaf")
    queries = queries.select(
        F.col("leaf").alias("probe"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
    )

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        """Each query's nearest vectors within one leaf."""
        return closest(queries, index, nearest)

    found = queries.groupBy("probe", "part").cogroup(index.groupBy("filed", "part"))
    found = found.applyInPandas(search, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
