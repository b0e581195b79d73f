import hashlib
import re

import duckdb

from tarmac.llm import exact_dedup


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def test_copies_match_sql(spark, data_dir):
    con = duckdb.connect()
    for table in ("odd", "sf0.001"):
        con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{data_dir}/{table}/documents.parquet'")
        want = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
        got = exact_dedup.exact_copies(spark, f"{data_dir}/{table}").collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_odd_rows(odd_docs):
    rows = exact_dedup.group_copies(odd_docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.text_sha256, []).append(r)
    assert len(rows) == 12
    assert all(sum(r.kept for r in g) == 1 and {r.group_size for r in g} == {len(g)} for g in groups.values())
    three = groups[digest("one two three")]
    assert {r.keep_id for r in three} == {3} and [r.doc_id for r in three if r.kept] == [3]


def test_frequent_and_rare_digests_agree(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'hot', concat('t', id % 250)) AS text")
    for support in (0.001, 0.1, 1.0):
        got = exact_dedup.group_copies(docs, support=support).filter("kept").select("doc_id", "group_size").collect()
        assert sum(r.group_size for r in got) == 600 and (0, 200) in [tuple(r) for r in got]


def test_drop_copies_keeps_columns_and_one_row_each(odd_docs, no_docs):
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(digest(r.text) for r in left.collect()) == sorted({digest(r.text) for r in odd_docs.collect()})
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_texts_are_dealt_out_once(spark, odd_docs):
    # Too large to be broadcast, as the kept documents of a corpus are.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = exact_dedup.drop_copies(odd_docs.repartition(4))
        plan = left._jdf.queryExecution().executedPlan().toString()
        left.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(own_id" in line]
    assert len(dealt) == 2  # of the documents and of the names of those that stay
