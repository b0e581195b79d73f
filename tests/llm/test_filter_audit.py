import re
from collections import Counter
from itertools import permutations

from tarmac.llm import filter_audit


def by_hand(docs, labels):
    """docs: (doc_id, text, lang); labels: doc_id to (quality, toxic)."""
    least = {}
    for i, text, _ in docs:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    rows = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {f for f, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": i is not None and least[text] < i}.items() if bad}
        rows.append((lang or "", frozenset(failed), *labels.get(i, (0, 0))))
    result, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                every = [r for r in rows if r[0] == part and f in r[1]]
                shapley[part, f] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), len(every) - len(gone), sum(len(r[1]) == 1 for r in every),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in result.items()}


def test_documents_match_by_hand(spark, data_dir):
    for base in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
        labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
        rows = filter_audit.filter_interactions(spark, base).collect()
        assert len(rows) == 600 * len({r.part for r in rows})
        assert {tuple(r) for r in rows} == by_hand(docs, labels)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1, 0), (5, 1, 0), (9, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    marked = filter_audit.mark_failures(odd_docs, labels, part_col="source")
    rows = filter_audit.audit_orders(marked, list("ABCDE")).collect()
    docs = [(r.doc_id, r.text, r.source) for r in odd_docs.collect()]
    assert {tuple(r) for r in rows} == by_hand(docs, {5: (1, 0), 9: (0, 1)})
    none = filter_audit.mark_failures(no_docs, labels, part_col="source")
    assert filter_audit.audit_orders(none, list("ABCDE")).count() == 0
