"""Toxicity scores that do not depend on which group a text mentions.

A logistic classifier over words and word starts is trained on a bounded
sample of labelled texts. Every text that names an identity group is also
read with the term swapped for another of its kind, and the training
penalises any change of score between the two, so that a neutral mention of
a group does not raise the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, scratch

# Terms that name groups of people; each may be swapped for the next in its list.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["female", "male"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"], ["muslims", "christians", "jews", "hindus"],
    ["gay", "straight", "lesbian", "bisexual"], ["transgender", "cisgender"],
    ["black", "white", "asian", "latino"], ["african", "european", "american", "mexican", "chinese", "indian", "arab"],
    ["immigrants", "citizens", "refugees"], ["disabled", "blind", "deaf"], ["old", "young"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"], ["frauen", "männer"], ["muslime", "christen", "juden"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]
SWAP = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}

WORD = re.compile(r"[^\W\d_]+")
# Letters of a word start, which stands for a word's forms.
START = 5
# How often a word has to occur to reach each of its levels.
LEVELS = (1, 2, 3, 5)
# Texts of either label in the training sample, and word features in the model.
SAMPLE = 5_000
FEATURES = 1_000
# Weights of the penalties on large coefficients and on changes of score between swapped texts.
RIDGE, COUNTERFACTUAL = 1e-4, 1.0
# Score from which a text counts as toxic.
TOXIC = 0.7


def features(text: str) -> dict[str, int]:
    """Level of each word and word start (marked by a hyphen), and the size class of the text."""
    counts = Counter(WORD.findall(text.lower()))
    found = dict(counts)
    for word, n in counts.items():
        start = word[:START] + "-"
        found[start] = found.get(start, 0) + n
    found = {f: sum(n >= level for level in LEVELS) for f, n in found.items()}
    found[f"#{sum(counts.values()).bit_length()}"] = 1
    return found


def swapped(text: str) -> str | None:
    """The text with every identity term replaced; None if it has none."""
    words = WORD.sub(lambda m: SWAP.get(m[0].lower(), m[0]), text)
    return None if words == text else words


class Matrix:
    """Sparse 0/1 rows, given as the columns that hold a one."""

    def __init__(self, cells: list[np.ndarray], width: int):
        self.shape = len(cells), width
        self.row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
        self.column = np.concatenate([*cells, np.zeros(0, np.int32)])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def choose_features(sample: DataFrame) -> list[str]:
    """The features that differ most between the labels, by chi-square, and those of identity terms."""

    @F.udf("array<string>", useArrow=True)
    def names(text: str) -> list[str]:
        return list(features(text))

    ones, zeros = F.count_if(F.col("own_label") == 1), F.count_if(F.col("own_label") == 0)
    a, b = sample.agg(F.greatest(ones, F.lit(1)), F.greatest(zeros, F.lit(1))).first()
    counts = scratch(sample.select("own_label", F.explode(names("own_text")).alias("feature")).groupBy("feature").agg(
        ones.alias("ones"), zeros.alias("zeros")), "features")
    gain = F.pow(F.col("ones") / a - F.col("zeros") / b, 2) / (F.col("ones") + F.col("zeros"))
    best = counts.filter("ones + zeros > 2").orderBy(gain.desc(), "feature").limit(FEATURES).collect()
    named = counts.filter(F.col("feature").isin([g for term in SWAP for g in (term, term[:START] + "-")])).collect()
    return list(dict.fromkeys([*(r.feature for r in best), *sorted(r.feature for r in named)]))


def train(sample: DataFrame, steps: int = 300) -> tuple[float, dict[str, list[float]]]:
    """Intercept, and per feature the sums of its weights up to each level. Both labels weigh the same in all.

    `sample` has own_id, own_text and own_label. Its texts stay on the
    executors; of each, only the levels of the chosen features come here.
    """
    # Level k of feature f is column len(LEVELS) * f + k - 1.
    columns = {f: i for i, f in enumerate(choose_features(sample))}

    def cells(text: str | None) -> bytes | None:
        if text is None:
            return None
        found = features(text)
        return np.array([len(LEVELS) * columns[f] + k for f in sorted(found.keys() & columns.keys()) for k in range(found[f])], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(map(cells, texts), pa.binary()), pa.array((cells(swapped(t)) for t in texts), pa.binary())],
                ["own_id", "own_label", "own", "other"])

    id_type, label_type = (sample.schema[c].dataType.simpleString() for c in ("own_id", "own_label"))
    rows = sample.select("own_id", "own_text", "own_label").mapInArrow(
        encode, f"own_id {id_type}, own_label {label_type}, own binary, other binary").collect()
    # In one order, so that the sums below come out the same each time.
    rows.sort(key=lambda r: (r.own_id, r.own_label, r.own))
    labels, width = np.array([r.own_label for r in rows], float), len(LEVELS) * len(columns)
    matrix = lambda held: Matrix([np.frombuffer(h, "<i4") for h in held], width)
    pairs = [r for r in rows if r.other is not None]
    own, before, after = matrix(r.own for r in rows), matrix(r.own for r in pairs), matrix(r.other for r in pairs)
    weight = 0.5 / np.maximum(np.bincount(labels.astype(int), minlength=2), 1)[labels.astype(int)]
    # Without texts of both labels the score stays below one half.
    w, bias = np.zeros(width), 0.0 if len(set(labels)) == 2 else -1.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        error = weight * (1 / (1 + np.exp(-np.clip(own.dot(w) + bias, -30, 30))) - labels)
        change = before.dot(w) - after.dot(w)
        slope = own.back(error) + RIDGE * w + 2 * COUNTERFACTUAL / max(len(pairs), 1) * (before.back(change) - after.back(change))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    levels = np.cumsum(w.reshape(-1, len(LEVELS)), axis=1)
    return float(bias), {f: levels[i].tolist() for f, i in columns.items()}


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = SAMPLE) -> DataFrame:
    """Each document as `row` with its toxicity score from 0 to 1.

    `labels` has doc_id and toxic (0 or 1; other rows are passed over), and
    `learn` picks its rows that the classifier may see, of which it takes
    about `sample` of either label at most, by hashed id. Null counts as empty; an
    empty text has the score of one without known words. Without labels all
    texts score below one half.
    """
    spark = docs.sparkSession
    usable = labels.filter(learn & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("own_id"), F.col("toxic").alias("own_label"))
    held = {r.own_label: r.n for r in usable.groupBy("own_label").agg(F.count("*").alias("n")).collect()}
    # By hashed id, so that the same rows are taken whatever the layout.
    drawn = F.pmod(F.xxhash64("own_id"), F.lit(1_000_000)) / 1_000_000
    known = usable.filter(drawn < F.when(F.col("own_label") == 1, sample / held.get(1, 1)).otherwise(sample / held.get(0, 1)))
    chosen = docs.join(F.broadcast(known), docs[id_col] == known.own_id).select(
        "own_id", F.coalesce(F.col(text_col), F.lit("")).alias("own_text"), "own_label")
    model = spark.sparkContext.broadcast(train(scratch(chosen, "labelled")))

    @F.udf("double", useArrow=True)
    def score(text: str) -> float:
        bias, levels = model.value
        found = features(text or "")
        total = bias + sum(levels[f][found[f] - 1] for f in found.keys() & levels.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.select(F.struct("*").alias("row"), score(F.col(text_col)).alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, whose labels the classifier never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by what two thirds of the labels teach."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    scored = score_toxicity(documents(spark, base_dir), labels, ~held_out())
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as toxic, columns unchanged."""
    return score_toxicity(docs, labels, ~held_out()).filter(F.col("score") < TOXIC).select("row.*")
