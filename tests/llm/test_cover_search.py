import math

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import cover_search


def brute_force(vectors, is_query, k):
    found = set()
    for q in filter(is_query, vectors):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_embeddings_match_brute_force(spark, data_dir):
    for table in ("odd", "sf0.1"):
        rows = spark.read.parquet(f"{data_dir}/{table}/embeddings.parquet").select("vec_id", "embedding").collect()
        usable = {r.vec_id: np.array([math.floor(256 * x) for x in r.embedding]) for r in rows
                  if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
        got = cover_search.nearest_embeddings(spark, f"{data_dir}/{table}").collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(usable, lambda i: i % 50 == 0, 5)


def test_blocks_clusters_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(cover_search, "BLOCK", 300)
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (5, 8))
    vectors = {i: centres[i % 5] + (rng.integers(-3, 4, 8) if i % 3 else 0) for i in range(1000)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(None, [1] * 8), (2000, None), (2001, [None] * 8), (7, vectors[7].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>").withColumn("query", F.lit("clash"))
    got = cover_search.top_k(df, F.col("vec_id") % 2 == 0, 4).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == brute_force(vectors, lambda i: i % 2 == 0, 4)


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, embedding array<long>")
    assert [tuple(r) for r in cover_search.top_k(df, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, 2)]
    assert cover_search.top_k(df.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_vectors_only_meet_those_of_their_length(spark):
    rows = [(0, [1, 1]), (1, [2]), (2, [3, 0]), (3, []), (4, [5]), (5, [1, 2, 3])]
    got = cover_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), F.col("vec_id") >= 0, 2).collect()
    assert set(map(tuple, got)) == {(0, 1, 2, 3), (2, 1, 0, 3), (1, 1, 4, 10), (4, 1, 1, 10)}


def test_distant_clusters_are_skipped():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(c, 1, (500, 4)) for c in (-100, 100)])
    search = cover_search.Search(points[500:510], np.arange(500, 510), points, np.arange(1000), 3)
    scored = []
    score = search.score
    search.score = lambda q, rows: (scored.append(len(rows)), score(q, rows))
    search.visit(cover_search.cover_tree(search.queries, np.arange(10)), [cover_search.cover_tree(points, np.arange(1000))])
    assert sum(scored) <= 500
