"""Approximate nearest neighbours by inner product, with random-projection trees.

A forest of trees is fitted on a bounded sample. Every node splits its vectors
by the plane halfway between two of them. All rows are then put into leaves. A query
walks all trees at once with one priority queue: the branch whose plane is
least far on the wrong side comes next, whatever its tree, until the leaves
seen hold enough sample rows. Rows in those leaves are ranked exactly.

The largest inner product is a nearest-angle search once each vector gets one
more component that brings all vectors to the same length; queries get 0 there.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotflow.llm.store import staged

#: Rows that the trees are fitted on at most, and rows and queries of a leaf compared in one task.
FIT_ROWS, ROWS_PER_TASK, QUERIES_PER_TASK = 20_000, 4_000, 50_000


@dataclass
class Forest:
    """Trees as arrays: for each node a plane and its two children; a child below 0 is leaf ``-1 - child``."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    held: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, trees: int, leaf_rows: int, seed: int = 7) -> Forest:
        rng = np.random.default_rng(seed)
        planes, offsets, children, held = [], [], [], []

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf_rows:
                for _ in range(5):
                    a, b = vectors[rng.choice(rows, 2, replace=False)]
                    plane, offset = a - b, (a - b) @ (a + b) / 2
                    right = vectors[rows] @ plane > offset
                    if 0.05 < right.mean() < 0.95:
                        node = len(planes)
                        planes.append(plane / np.linalg.norm(plane))
                        offsets.append(offset / np.linalg.norm(plane))
                        children.append(None)
                        children[node] = (grow(rows[~right]), grow(rows[right]))
                        return node
            held.append(len(rows))
            return -len(held)

        roots = [grow(np.arange(len(vectors))) for _ in range(trees)]
        width = vectors.shape[1]
        return cls(np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, np.int64).reshape(-1, 2), roots, np.array(held))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            now = np.full(len(vectors), root)
            while len(inner := np.flatnonzero(now >= 0)):
                node = now[inner]
                right = np.einsum("ij,ij->i", vectors[inner], self.planes[node]) > self.offsets[node]
                now[inner] = self.children[node, right.astype(int)]
            out[:, tree] = -1 - now
        return out

    def search(self, query: np.ndarray, rows: int) -> list[int]:
        """Leaves in the order in which one queue over all trees finds them, until they hold ``rows`` sample rows."""
        side = self.planes @ query - self.offsets
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        found, seen = [], 0
        while queue and seen < rows:
            wrong, node = heapq.heappop(queue)
            while node >= 0:
                right = side[node] > 0
                far = max(wrong, abs(side[node]))
                heapq.heappush(queue, (far, self.children[node, int(not right)]))
                node = self.children[node, int(right)]
            found.append(-1 - int(node))
            seen += self.held[found[-1]]
        return found


def _matrix(column) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 8, leaf_rows: int = 256, search_share: float = 1.2, fit_rows: int = FIT_ROWS
) -> DataFrame:
    """For each of ``queries`` (vec_id) the ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product.

    Returns query_id, rank from 1, vec_id and score, the product in double
    precision. A row is not its own neighbour; ties go to the smaller vec_id.
    Vectors that are null, empty, zero or hold null or non-finite components take no
    part, nor do those whose length differs from the most common one. Equal
    vectors are searched once and stand for their k+1 smallest ids, which is
    all that any result can hold of them.

    Rows without a vec_id take no part either. Rows repeated in full count once.
    Different vectors under one vec_id are each searched for, and each gets its
    own ranks; they are not each other's neighbours. Other columns are not used.

    A query's walk ends when its leaves hold ``search_share`` times as many
    sample rows as there are (a row counts once per tree): more finds more.
    """
    spark = vectors.sparkSession
    embedding = F.col("embedding").cast("array<double>")
    good = F.size("embedding").__gt__(0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.select("vec_id", embedding.alias("embedding")).filter(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False)))
    width = usable.groupBy(F.size("embedding").alias("w")).count().orderBy(F.desc("count"), "w").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not width:
        return empty
    usable = usable.filter(F.size("embedding") == width.w)
    first = Window.partitionBy("embedding").orderBy("vec_id")
    least = usable.withColumn("_n", F.dense_rank().over(first)).filter(F.col("_n") <= k + 1)
    distinct = least.groupBy("embedding").agg(F.min("vec_id").cast("long").alias("id"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
    distinct = staged(distinct.withColumn("key", F.monotonically_increasing_id()), "vectors")
    asked = usable.join(queries.select("vec_id").distinct(), "vec_id").join(distinct.select("embedding", "key"), "embedding")
    asked = staged(asked.select(F.col("vec_id").alias("query_id"), "key").distinct(), "queries")

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    longest = distinct.agg(F.max(length)).first()[0]
    sample = np.array([r.embedding for r in distinct.orderBy(F.xxhash64("embedding"), "id").limit(fit_rows).select("embedding").collect()])

    def lifted(x: np.ndarray) -> np.ndarray:
        x = x / longest
        return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))])

    forest = Forest.fit(lifted(sample), trees, leaf_rows)
    rows = max(int(search_share * len(sample)), 50 * k)
    # The queries that visit a leaf are dealt to ``turns`` tasks, each of which gets the leaf's rows.
    turns = max(1, -(-asked.count() // QUERIES_PER_TASK))
    # Large leaves are dealt to several tasks, by their share of the sample.
    tasks = np.maximum(1, np.ceil(forest.held / len(sample) * distinct.count() / ROWS_PER_TASK)).astype(np.int64)

    def place(batches):
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            leaf = forest.leaves(lifted(x)).ravel()
            at = np.repeat(np.arange(len(x)), trees)
            part = batch.column("key").to_numpy()[at] % tasks[leaf]
            for turn in range(turns):
                yield _placed(batch, at, leaf, part * turns + turn)

    def look(batches):
        for batch in batches:
            x = _matrix(batch.column("embedding"))
            x = np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])
            found = [forest.search(q, rows) for q in x]
            at = np.repeat(np.arange(len(x)), [len(f) for f in found])
            leaf = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64)
            every = np.repeat(np.arange(len(leaf)), tasks[leaf])
            part = np.arange(len(every)) - np.repeat(np.cumsum(tasks[leaf]) - tasks[leaf], tasks[leaf])
            turn = batch.column("key").to_numpy()[at[every]] % turns
            yield _placed(batch, at[every], leaf[every], part * turns + turn)

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [np.empty(0, np.int64)] * 3 + [np.empty(0)]
        if len(asked) and len(held):
            q, r = _matrix(asked["embedding"].combine_chunks()), _matrix(held["embedding"].combine_chunks())
            picks = []
            for at in range(0, len(q), 1000):
                near = q[at : at + 1000] @ r.T
                least = np.partition(near, -k - 1, axis=1)[:, -k - 1, None] if len(r) > k + 1 else near.min()
                a, b = np.nonzero(near >= least - 1e-12)
                picks.append((a + at, b))
            a, b = (np.concatenate(x) for x in zip(*picks, strict=True))
            out = [asked["key"].to_numpy()[a], held["key"].to_numpy()[b], held["id"].to_numpy()[b], np.einsum("ij,ij->i", q[a], r[b])]
        return pa.table(out, names=["key", "found", "id", "score"])

    kind = "key long, id long, leaf long, part long, embedding array<double>"
    search = distinct.join(asked.select("key").distinct(), "key").select("key", "id", "embedding").repartition("key").mapInArrow(look, kind)
    index = distinct.select("key", "id", "embedding").mapInArrow(place, kind)
    pairs = search.groupBy("leaf", "part").cogroup(index.groupBy("leaf", "part")).applyInArrow(compare, "key long, found long, id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    pairs = pairs.groupBy("key", "found", "id").agg(F.max("score").alias("score")).withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k + 1)
    ids = distinct.select(F.col("key").alias("found"), "ids")
    each = asked.join(pairs, "key").join(ids, "found").select("query_id", "score", "key", F.explode("ids").alias("vec_id")).filter("vec_id <> query_id")
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _placed(batch: pa.RecordBatch, at: np.ndarray, leaf: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """Rows ``at`` of a batch, each with a leaf and a part of it."""
    key, name, embedding = (batch.column(c).take(pa.array(at, pa.int64())) for c in ("key", "id", "embedding"))
    columns = {"key": key, "id": name, "leaf": pa.array(leaf, pa.int64()), "part": pa.array(part, pa.int64()), "embedding": embedding}
    return pa.RecordBatch.from_pydict(columns)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for each row whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
