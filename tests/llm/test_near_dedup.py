import re

import numpy as np
import xxhash

from tarmac.llm import near_dedup


def by_hand(text, words=4):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i:i + words]) for i in range(max(len(own) - words + 1, 1))] if own else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if own else 0


def components(prints, most):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = list(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    for k, i in enumerate(ids):
        for j in np.nonzero(np.bitwise_count(values[k + 1:] ^ values[k]) <= most)[0]:
            a, b = sorted((find(i), find(ids[k + 1 + j])))
            root[b] = a
    return {i: find(i) for i in ids}


def test_documents_match_brute_force(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()}
    rows = near_dedup.near_copies(spark, f"{data_dir}/odd").collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert len(rows) == len(texts) and all(len(r.fingerprint) == 16 for r in rows)
    assert all(prints[i] == by_hand(texts[i]) for i in list(texts)[:150])
    assert {r.doc_id: r.component_id for r in rows} == components(prints, 4)


def test_every_close_pair_meets_at_an_anchor():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 2**63, 3000).astype(np.uint64) * 2 + rng.integers(0, 2, 3000).astype(np.uint64)
    other = one.copy()
    for k in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)
    met = np.zeros(3000, bool)
    for block in range(3):
        mine, theirs = (set(zip(*(x.tolist() for x in near_dedup.anchors(f, block)))) for f in (one, other))
        met[[i for i, _ in mine & theirs]] = True
    assert met.all()
    at, anchor = near_dedup.anchors(one, 0)
    assert (near_dedup._syndrome(anchor) == 0).all() and len(at) < 8 * 3000


def test_chains_tiles_and_odd_rows(spark, monkeypatch, odd_docs, no_docs):
    monkeypatch.setattr(near_dedup, "TILE", 10)
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join([*(f"x{i}_{k}" for k in range(2)), *words]), i) for i in range(60)]
    docs = spark.createDataFrame(chain, "doc_id long, text string, component_id long")
    rows = near_dedup.group_near_copies(docs, 4, 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == components({r.doc_id: int(r.fingerprint, 16) for r in rows}, 4)
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted({r.component_id for r in rows})
    groups = near_dedup.group_near_copies(odd_docs, 4, 4).collect()
    assert len(groups) == 12 and {r.component_id for r in groups if r.doc_id in (7, 8)} == {7}
    kept = near_dedup.drop_near_copies(odd_docs)
    assert kept.count() == len({r.root for r in groups})
    assert {"x", "y"} <= {r.text for r in kept.collect()}
    # Texts made up for the test.
    unnamed = spark.createDataFrame([(None, "red apples"), (None, "blue whales"), (None, "blue whales")], "doc_id long, text string")
    assert sorted(r.text for r in near_dedup.drop_near_copies(unnamed).collect()) == ["blue whales", "red apples"]
    assert near_dedup.drop_near_copies(no_docs).count() == 0
