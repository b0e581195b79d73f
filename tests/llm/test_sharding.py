from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from tarmac.llm import sharding


def test_curve_visits_every_cell_in_unit_steps(spark):
    for dims, bits in ((2, 3), (3, 2)):
        cells = list(product(range(1 << bits), repeat=dims))
        df = spark.createDataFrame(cells, [f"c{k}" for k in range(dims)])
        at = sharding.curve_index([F.col(f"c{k}").cast("int") for k in range(dims)], bits)
        path = [r[:dims] for r in sorted(df.withColumn("at", at).collect(), key=lambda r: r["at"])]
        assert [r["at"] for r in df.select(at.alias("at")).orderBy("at").collect()] == list(range(len(cells)))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def check_places(rows, shards):
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
    for s in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sizes[s]))


def test_shards_are_even_and_gapless(spark, data_dir, odd_docs, no_docs):
    rows = sharding.document_shards(spark, f"{data_dir}/odd").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/odd/documents.parquet").count()
    check_places(rows, 8)
    check_places(sharding.shard_along_curve(odd_docs, ["source", "kept"], 5).collect(), 5)
    assert sharding.shard_along_curve(no_docs, ["source", "kept"], 5).count() == 0


def test_one_cell_is_split_into_runs(spark):
    rows = sharding.shard_along_curve(spark.range(5000).selectExpr("id AS doc_id", "1 AS x"), ["x"], 7).collect()
    check_places(rows, 7)


def test_shards_are_narrow_in_every_dimension(spark):
    grid = spark.range(4096).selectExpr("id AS doc_id", "id % 64 AS x", "id div 64 AS y")
    spans = (sharding.shard_along_curve(grid, ["x", "y"], 16).groupBy("shard")
             .agg((F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y")).collect())
    assert all(r.x < 32 and r.y < 32 for r in spans)


def test_texts_that_begin_alike_are_told_apart(spark):
    grid = spark.range(4096).selectExpr("id AS doc_id", "format_string('https://www.example.org/%02d', id % 64) AS x", "id div 64 AS y")
    rows = sharding.shard_along_curve(grid, ["x", "y"], 16)
    assert all(r.n < 32 for r in rows.groupBy("shard").agg(F.countDistinct("x").alias("n")).collect())
    few = spark.createDataFrame([(i, t) for i, t in enumerate("aaaaaabbcd")] + [(10, None)], "doc_id long, x string")
    assert sharding.text_cuts(few, "x", 4) == ["a", "a", "b"]
