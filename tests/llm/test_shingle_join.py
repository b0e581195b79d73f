import re

import numpy as np
import pytest

from tarmac.llm import shingle_join


def by_hand(texts, words=3, percent=90):
    """(set size, component) per document; texts by id."""
    sets = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + words]) for k in range(max(len(own) - words + 1, 1))} if own else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(i)
    for i, own in sets.items():
        for j in {j for s in own for j in holders[s] if j < i and find(j) != find(i)}:
            common = len(own & sets[j])
            if 100 * common >= percent * (len(own) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def rows_of(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_documents_match_brute_force(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    want = by_hand(texts)
    assert len({c for _, c in want.values()}) < len(texts)
    assert rows_of(shingle_join.similar_documents(spark, f"{data_dir}/odd")) == want


@pytest.mark.parametrize("cells, percent", [(19, 90), (2, 80)])
def test_chains_and_close_calls_match_brute_force(spark, monkeypatch, cells, percent):
    monkeypatch.setattr(shingle_join, "CELLS", cells)
    rng, texts = np.random.default_rng(cells), {}
    for group in range(12):
        own = [f"g{group}w{k}" if k % 3 else f"common{k % 7}" for k in range(int(rng.integers(4, 120)))]
        for copy in range(15):
            # Each made-up copy changes a few words of the one before, around the limit of similarity.
            for _ in range(int(rng.integers(0, max(len(own) // 40, 1) + 1))):
                own = [*own]
                own[int(rng.integers(len(own)))] = f"new{rng.integers(1000)}"
            texts[int(group * 100 + copy)] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = by_hand(texts, 3, percent)
    assert 12 < len({c for _, c in want.values()}) < 150
    assert rows_of(shingle_join.join_similar(docs, 3, percent)) == want


def test_odd_rows(spark, odd_docs, no_docs):
    rows = shingle_join.join_similar(odd_docs, 3, 90).collect()
    assert len(rows) == 12
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in rows}
    assert {(5, 1, 3), (3, 1, 3), (9, 1, 3), (None, 1, 3), (7, 0, 7), (8, 0, 8), (None, 0, None), (11, 1, 11), (13, 1, 13)} <= found
    assert shingle_join.join_similar(no_docs, 3, 90).count() == 0
