from collections import defaultdict

from pyspark.sql import functions as F

from tarmac.llm import mixing


def test_sources_come_near_their_targets(spark, data_dir):
    for table in ("odd", "sf0.1"):
        rows = mixing.document_mix(spark, f"{data_dir}/{table}").collect()
        docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet").select("doc_id", "text", "source").collect()
        sizes = {d.doc_id: len((d.text or "").encode().split()) for d in docs}
        source = {d.doc_id: d.source for d in docs}
        assert {r.doc_id: r["size"] for r in rows} == sizes and len(rows) == len(docs)
        taken, targets, held = defaultdict(int), {}, defaultdict(int)
        for r in rows:
            assert 0 <= r.taken <= 2 * r["size"]
            taken[source[r.doc_id]] += r.taken
            held[source[r.doc_id]] += r["size"]
            targets[source[r.doc_id]] = r.target
        assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
        assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1
        assert all(r.source_size == held[source[r.doc_id]] and r.target <= 2 * r.source_size for r in rows)
        assert sorted(rows) == sorted(mixing.document_mix(spark, f"{data_dir}/{table}").collect())


def test_targets_reshare_what_exceeds_a_limit():
    assert mixing.targets_by_weight({"b": 100, "a": 10, None: 90}, (5, 2, 1), 1.5, 2) == {"a": 20.0, "b": 186.66666666666666, None: 93.33333333333333}
    assert mixing.targets_by_weight({}, (1,), 1.5, 2) == {} and mixing.targets_by_weight({"a": 0}, (1,), 1.5, 2) == {"a": 0.0}


def test_flow_repeats_as_little_as_possible():
    supply = [(("a",), 100), (("a", "b"), 100), (("b",), 10)]
    assert mixing.min_cost_flow(supply, {"a": 150, "b": 60}, 2) == [100, 100, 10]
    assert mixing.min_cost_flow(supply, {"a": 100, "b": 220}, 2)[2] == 20
    assert sum(mixing.min_cost_flow(supply, {"a": 1000, "b": 1000}, 2)) == 420


def test_overlapping_sources_and_odd_rows(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', 1 + id % 7) AS text",
                                        "CASE id % 3 WHEN 0 THEN array('a') WHEN 1 THEN array('b', 'a') ELSE array('b') END AS own")
    chosen, targets = mixing.mix_sources(docs, F.col("own"), (1,), 0.5)
    goal = sum(r.target for r in targets.collect())
    assert abs(chosen.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] - goal) < 20
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert mixing.mixed_documents(no_docs).count() == 0
