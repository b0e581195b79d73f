"""Exact top-k search by inner product with two cover trees.

Queries and candidates are searched in pairs of blocks. In each, both sides
are put in cover trees, whose nodes know how far their points lie from the
centre. No score between two nodes exceeds what their centres and radii
allow, so a pair of nodes is skipped when that is below the worst k-th score
of the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import scratch

# Vectors of one side that a task holds.
BLOCK = 8192
# Points that are scored together rather than split further.
LEAF = 64
# Candidates that give every query its first bound.
FIRST = 512


@dataclass
class Node:
    """A ball around points[rows[0]] that covers the points of these rows."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Children cover the points within half the radius of their centre, and centres lie further apart than that."""
    far = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    node = Node(rows, points[rows[0]], float(far.max()))
    if len(rows) <= LEAF or not node.radius:
        return node
    single = []
    while len(rows):
        near = far <= node.radius / 2
        if near.sum() > 1:
            node.children.append(cover_tree(points, rows[near]))
        else:
            single.append(rows[near])
        rows, far = rows[~near], far[~near]
        if len(rows):
            far = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    # Points that cover no other are kept in small balls together.
    loose = np.concatenate(single) if single else rows
    for i in range(0, len(loose), LEAF):
        own = loose[i:i + LEAF]
        node.children.append(Node(own, points[own[0]], float(np.linalg.norm(points[own] - points[own[0]], axis=1).max())))
    return node


class Search:
    """The k best candidates of every query, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        # The k-th best of a few candidates is a bound to begin with.
        some = self.fresh(np.arange(len(queries)), np.arange(min(len(points), FIRST)))
        self.least = np.partition(some, -k, axis=1)[:, -k] if some.shape[1] >= k else np.full(len(queries), -np.inf)

    def fresh(self, q: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = self.queries[q] @ self.points[rows].T
        scores[self.query_ids[q][:, None] == self.ids[rows][None, :]] = -np.inf
        return scores

    def worst(self, q: np.ndarray) -> float:
        """What a candidate has to reach to matter to any of these queries."""
        return np.maximum(self.scores[q, -1], self.least[q]).min()

    def score(self, q: np.ndarray, rows: np.ndarray) -> None:
        new = self.fresh(q, rows)
        scores = np.concatenate([self.scores[q], new], axis=1)
        ids = np.concatenate([self.found[q], np.broadcast_to(self.ids[rows], new.shape)], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[q] = np.take_along_axis(scores, best, 1)
        self.found[q] = np.take_along_axis(ids, best, 1)

    def visit(self, q: Node, nodes: list[Node]) -> None:
        """Search below the query node among these candidate nodes, the most promising first."""
        centres, radii = np.array([n.centre for n in nodes]), np.array([n.radius for n in nodes])
        reach = np.linalg.norm(q.centre)
        most = centres @ q.centre + radii * (reach + q.radius) + q.radius * np.linalg.norm(centres, axis=1)
        # A hair above, for what rounding takes off the norms.
        most = most * (1 + 1e-12 * np.sign(most)) + 1e-6
        order = np.argsort(-most)
        if q.children:
            alive = [nodes[i] for i in order if most[i] >= self.worst(q.rows)]
            for child in q.children if alive else []:
                self.visit(child, alive)
            return
        for i in order:
            if most[i] < self.worst(q.rows):
                break
            if nodes[i].children:
                self.visit(q, nodes[i].children)
            else:
                self.score(q.rows, nodes[i].rows)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the k candidates with the highest inner product: query_id, rank, vec_id, score.

    Vectors are arrays of whole numbers. Every row is a candidate, but only
    for queries of its length and not for those of its own id. Ties go to the
    smaller id. Rows with a null id, a null or empty vector or a null in it
    take no part; of rows that repeat an id the smallest vector counts.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")).filter(
        F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    rows = scratch(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("query").alias("query")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asked // BLOCK) or 1
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.filter("query").withColumn("query_block", own(query_blocks)).withColumn("block", every(blocks))
    points = rows.withColumn("query", F.lit(False)).withColumn("query_block", every(query_blocks)).withColumn("block", own(blocks))

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        vectors, ids, asks = np.stack(pair.vector).astype(np.float64), pair.id.to_numpy(), pair["query"].to_numpy(bool)
        result = Search(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        if asks.any() and not asks.all():
            result.visit(cover_tree(result.queries, np.arange(asks.sum())),
                         [cover_tree(result.points, np.arange(len(result.points)))])
        found = np.isfinite(result.scores)
        return pd.DataFrame({"query_id": np.repeat(result.query_ids, found.sum(1)), "vec_id": result.found[found],
                             "score": result.scores[found].astype(np.int64)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.unionByName(points).groupBy(F.size("vector"), "query_block", "block")
            .applyInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    vectors = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    value = F.col("embedding")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform(value, lambda x: F.floor(x.cast("double") * 256))
    return top_k(vectors.filter(finite).select("vec_id", steps.alias("embedding")), F.col("vec_id") % 50 == 0, 5)
