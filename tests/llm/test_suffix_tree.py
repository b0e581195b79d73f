import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import suffix_tree


def by_hand(texts, learnt):
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if learnt(i) for w in own)
    every = sum(counts.values()) + 0.1 * (len(counts) + 1)
    return {i: (len(own), sum(counts[w] > 0 for w in own), sum(counts.values()), sum(math.log10((counts[w] + 0.1) / every) for w in own))
            for i, own in words.items()}


def test_base_scores_match_by_hand_and_contexts_help(spark, data_dir, monkeypatch):
    monkeypatch.setattr(suffix_tree, "PLACES", 1 << 10)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    want = by_hand(texts, lambda i: zlib.crc32(str(i).encode()) % 10)
    rows = suffix_tree.document_scores(spark, f"{data_dir}/odd").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3] and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0)
        assert r.base_score == pytest.approx(want[r.doc_id][3])
    new = [r for r in rows if r.held_out]
    tokens = sum(r.n_tokens for r in new)
    assert sum(r.score - r.base_score for r in new) > 0.1 * tokens


def test_chances_after_a_context_add_up_to_one(spark):
    docs = spark.createDataFrame([(i, "a b a b a c " * 5 if i % 2 else "c b b a") for i in range(200)], "doc_id long, text string")
    chances = []
    for last in ("", "a", "b", "c"):
        asked = spark.createDataFrame([(1000, "b a"), (1001, f"b a {last}")], "doc_id long, text string")
        scores = {r.doc_id: r.score for r in suffix_tree.score_texts(docs.union(asked), F.col("doc_id") < 1000).collect() if r.doc_id >= 1000}
        chances.append(scores)
    # P("b a" and its end) over P("b a", ...) cannot exceed one in all.
    assert 10 ** chances[0][1000] + sum(10 ** c[1001] for c in chances[1:]) < 1


def test_rare_phrases_are_learnt(spark):
    # Made-up words: a phrase that makes up far less than a thousandth of the corpus, of words that share their endings.
    plain = " ".join(f"w{i % 97}{i % 89}xx" for i in range(2000))
    docs = spark.createDataFrame([(i, plain + (" quixx blaxx zorxx" if i < 20 else "")) for i in range(60)]
                                 + [(1000, "quixx blaxx zorxx"), (1001, "zorxx blaxx quixx")], "doc_id long, text string")
    scores = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert scores[1000].base_score == pytest.approx(scores[1001].base_score)
    assert scores[1000].score > scores[1001].score + 2


def test_long_contexts_are_the_same_however_many_places_one_task_takes(spark, data_dir, monkeypatch):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")
    # Made-up texts that repeat one word, whose contexts reach far back.
    docs = docs.union(spark.createDataFrame([(-i, "again " * (10 + i)) for i in range(1, 5)], "doc_id long, text string"))
    scores, levels = [], []
    count_runs = suffix_tree.count_runs
    monkeypatch.setattr(suffix_tree, "count_runs", lambda *args: levels.append(args[1]) or count_runs(*args))
    for few in (1_000_000, 200):
        monkeypatch.setattr(suffix_tree, "FEW", few)
        scores.append({r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.lit(True)).collect()})
        # Jobs over the whole corpus are few, however long the contexts.
        assert len(levels) < 12
    assert levels and scores[0] == pytest.approx(scores[1])


def test_filters_take_room_by_their_keys(spark):
    names = spark.range(5000).select(F.xxhash64("id").alias("key"))
    few, more = (suffix_tree.filter_of(names.limit(n), n) for n in (100, 5000))
    assert len(few) < len(more) < 200_000
    keys = np.array([r.key for r in names.collect()]).view(np.uint64)
    assert suffix_tree.may_hold(more, keys).all()
    assert suffix_tree.may_hold(more, suffix_tree.mixed(keys, 1)).mean() < 0.05


def test_odd_rows(spark, odd_docs, no_docs):
    for learn in (F.col("doc_id") > 5, F.lit(False)):
        rows = suffix_tree.score_texts(odd_docs, learn).collect()
        assert len(rows) == 12 and all(math.isfinite(r.score) and r.score <= 0 for r in rows)
    assert suffix_tree.score_texts(no_docs, F.lit(True)).count() == 0
