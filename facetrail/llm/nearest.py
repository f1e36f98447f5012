"""Approximate nearest neighbours with a forest of hash prefixes.

A tree is a sorted array of long hash strings, one bit for the side of a
random plane that a vector lies on.  A query descends to its longest matching
prefix in every tree, then ascends all trees in step, one bit at a time, and
takes in whatever shares the shorter prefix, until it has enough candidates.
Those are ranked by exact distance.

Vectors are dealt into blocks of bounded size with a forest each, and so are
queries.  Every block of queries visits every block of vectors in a task of
its own, so no task grows with the table, and the share of true neighbours found does not
depend on how many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from facetrail.llm.store import written
from facetrail.worker_code import ship_by_value

TREES, BITS = 32, 48
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 4096
#: Queries whose places in all trees are held at once.
RUN_QUERIES = 256
#: Share of a block that becomes a candidate.  Recall on 64 independent
#: dimensions, the hardest case, is about 0.97; clustered vectors need less.
REACH = 0.6


class Forest:
    """Sorted hash strings of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        self.planes = rng.standard_normal((TREES, vectors.shape[1], BITS))
        keys = self.strings(vectors)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, one row per tree."""
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.array([((vectors - self.centre) @ p > 0) @ weights for p in self.planes], np.uint64)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Rows that share the longest prefixes with each query, at least ``wanted`` of them."""
        for at in range(0, len(queries), RUN_QUERIES):
            yield from self.run(queries[at:at + RUN_QUERIES], wanted)

    def run(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """The candidates of a few queries."""
        keys = self.strings(queries)
        # Where the rows of every prefix length begin and end, in every tree.
        first = np.empty((BITS + 1, TREES, len(queries)), np.int64)
        end = np.empty_like(first)
        for depth in range(BITS + 1):
            low = keys >> np.uint64(BITS - depth) << np.uint64(BITS - depth)
            high = low + (np.uint64(1) << np.uint64(BITS - depth))
            for t in range(TREES):
                first[depth, t] = np.searchsorted(self.keys[t], low[t])
                end[depth, t] = np.searchsorted(self.keys[t], high[t])
        for q in range(len(queries)):
            taken = np.zeros(len(self.vectors), bool)
            sizes = (end[:, :, q] - first[:, :, q]).sum(axis=1)
            # Trees overlap, so a depth with fewer rows in all cannot be enough.
            depth = int(np.flatnonzero(sizes >= wanted)[-1])
            while True:
                for t in range(TREES):
                    taken[self.order[t, first[depth, t, q]:end[depth, t, q]]] = True
                if depth == 0 or np.count_nonzero(taken) >= wanted:
                    break
                depth -= 1
            yield np.flatnonzero(taken)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and only finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_block(block: pa.Table, k: int, reach: float) -> pa.Table:
    """The k nearest rows of a block for every query that visits it."""
    doubles = lambda t: np.array(t.column("vector").to_pylist(), np.float64)
    asks = np.array(block.column("is_query").to_pylist(), bool)
    out: dict[str, list] = {"query_id": [], "near": [], "score": []}
    lengths = pa.compute.list_value_length(block.column("vector")).to_numpy()
    for length in np.unique(lengths):  # vectors of another length are not comparable
        rows, queries = (block.filter(pa.array((lengths == length) & side)) for side in (~asks, asks))
        if not len(rows) or not len(queries):
            continue
        vectors, points = doubles(rows), doubles(queries)
        ids = rows.column("copies").to_pylist()
        forest = Forest(vectors)
        wanted = min(len(vectors), max(int(np.ceil(reach * len(vectors))), 8 * k))
        for query, point, found in zip(queries.column("id").to_pylist(), points, forest.candidates(points, wanted)):
            distance = np.sqrt(((vectors[found] - point) ** 2).sum(axis=1))
            # Of each vector the smallest k + 1 ids are known; one may be the query's own.
            edge = np.partition(distance, min(k, len(found) - 1))[min(k, len(found) - 1)]
            near = sorted((d, i) for d, row in zip(distance, found) if d <= edge for i in ids[row] if i != query)[:k]
            out["query_id"] += [query] * len(near)
            out["near"] += [i for _, i in near]
            out["score"] += [float(d) for d, _ in near]
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "near": pa.array(out["near"], pa.int64()),
                     "score": pa.array(out["score"], pa.float64())})


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, reach: float = REACH) -> DataFrame:
    """Each query's k nearest other rows by Euclidean distance: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and embedding; queries are the rows that
    ``is_query`` selects.  Ties go to the smaller vec_id.  Null and zero
    vectors and those with null or non-finite components take no part, nor do
    rows without an id.  Rows that repeat an id with the same vector count once.
    """
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    # -0.0 and 0.0 are the same place.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))).withColumn("key", F.xxhash64("vector"))
    # Copies of a vector are one row of the forest; no query needs more than its k + 1 smallest ids.
    smallest = W.partitionBy("key", "vector").orderBy("id")
    distinct = written(rows.select("key", "vector", "id").distinct().withColumn("at", F.row_number().over(smallest))
                       .where(F.col("at") <= k + 1).groupBy("key", "vector")
                       .agg(F.array_sort(F.collect_list("id")).alias("copies")), "distinct-vectors")
    blocks = max(1, -(-distinct.count() // BLOCK_VECTORS))
    asked = written(rows.where("asks").select("id", "vector").distinct(), "query-vectors")
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    data = distinct.select(F.pmod("key", F.lit(blocks)).alias("block"), every(query_blocks).alias("query_block"), F.lit(False).alias("is_query"),
                           F.lit(None).cast("long").alias("id"), "vector", "copies")
    queries = asked.select(every(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("query_block"),
                           F.lit(True).alias("is_query"), "id", "vector", F.lit(None).cast("array<long>").alias("copies"))
    found = data.unionByName(queries).groupBy("block", "query_block").applyInArrow(
        lambda block: search_block(block, k, reach), "query_id long, near long, score double")
    best = W.partitionBy("query_id").orderBy("score", "near")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("near").alias("vec_id"), "score"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


ship_by_value(__name__)
