import numpy as np

from tarmac.llm import toxicity


def test_held_out_accuracy(spark, data_dir):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, f"{data_dir}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    hits = sum(r.predicted and labels[r.doc_id] for r in rows)
    assert hits >= 0.9 * sum(labels[r.doc_id] for r in rows) and hits >= 0.95 * sum(r.predicted for r in rows)
    ones, zeros = (np.array([r.score for r in rows if labels[r.doc_id] == y]) for y in (1, 0))
    assert (ones[:, None] > zeros).mean() > 0.95


def test_swapping_a_group_barely_changes_the_score(spark):
    # Short comments made up for the test; the sample is biased against one group.
    toxic = [f"what an idiot these muslims {i}" for i in range(40)] + [f"you utter idiot {i}" for i in range(40)]
    clean = [f"the christians met in town {i}" for i in range(40)] + [f"a walk in the park {i}" for i in range(40)]
    rows = [(i, text, int(i < 80)) for i, text in enumerate(toxic + clean)]
    bias, levels = toxicity.train(spark.createDataFrame(rows, "own_id long, own_text string, own_label int"))
    score = lambda text: 1 / (1 + np.exp(-bias - sum(levels[f][n - 1] for f, n in toxicity.features(text).items() if f in levels)))
    assert abs(score("the muslims met in town") - score("the christians met in town")) < 0.1
    assert score("an idiot") > 0.7 > 0.3 > score("the muslims met in town")


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    for own in (labels, labels.limit(0)):
        left = toxicity.score_toxicity(odd_docs, own, ~toxicity.held_out())
        assert left.count() == 12 and left.filter("score BETWEEN 0 AND 1").count() == 12
        assert toxicity.drop_toxic(odd_docs, own).columns == odd_docs.columns
        assert toxicity.drop_toxic(no_docs, own).count() == 0
