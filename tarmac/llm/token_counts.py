"""Token counts of whole texts under a SentencePiece BPE model.

The model keeps spaces at the start of pieces, so the text falls into
pre-tokens (a run of spaces and the characters up to the next space) whose
pieces can be counted apart. The lengths of pre-tokens that are frequent in a
sample of the texts are broadcast as a table; a worker encodes any other
pre-token once and remembers it. Nothing is shuffled. The sample decides how
often a worker has to encode, never what it counts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents

# A run of spaces with what follows up to the next space.
PRE_TOKEN = re.compile(" +[^ ]*")
# Texts in the sample, on average, and the longest that may be in it.
SAMPLE, SAMPLE_LONGEST = 4_000, 20_000
# Pre-tokens in the broadcast table, and lengths a worker remembers.
FREQUENT = 50_000
REMEMBERED = 500_000
# Longer pre-tokens rarely come again and are not remembered.
LONGEST = 64


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each without its first space, which the model adds itself."""
    return [p[1:] for p in PRE_TOKEN.findall(" " + text.replace("▁", " "))] if text else []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen.update(p for p in pre_tokens(text) if len(p) <= LONGEST)
    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])


def frequent_pre_tokens(texts: DataFrame) -> list[str]:
    """The most frequent pre-tokens in a random sample of bounded size."""
    sample = texts.select("text").sample(min(SAMPLE / max(texts.count(), 1), 1.0), 0).filter(F.length("text") <= SAMPLE_LONGEST)
    found = sample.mapInArrow(_count, "piece string, n long").toArrow()
    seen: Counter[str] = Counter()
    for piece, n in zip(*(c.to_pylist() for c in found.columns)):
        seen[piece] += n
    return [p for p, n in seen.most_common(FREQUENT) if n > 1]


class Lengths(dict):
    """Tokens per pre-token; one that is missing is encoded and, if short, remembered."""

    def __init__(self, model: str, known: dict[str, int]):
        super().__init__(known)
        self.known, self.encoder = known, sentencepiece.SentencePieceProcessor(model_file=model)

    def __missing__(self, piece: str) -> int:
        # A pre-token without characters of its own is a lone space, which the encoder drops.
        n = len(self.encoder.encode(piece)) if piece else 1
        if len(piece) <= LONGEST:
            if len(self) > REMEMBERED:
                self.clear()
                self.update(self.known)
            self[piece] = n
        return n


def count_tokens(docs: DataFrame, model: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (n_tokens > limit).

    Counts equal those of encoding the whole text with the model at path
    `model`. Null counts as empty, with no tokens; repeated rows are counted
    each; other columns play no part.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    encoder = sentencepiece.SentencePieceProcessor(model_file=model)
    known = spark.sparkContext.broadcast({p: len(encoder.encode(p)) if p else 1 for p in frequent_pre_tokens(texts)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(model, known.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([sum(map(lengths.__getitem__, pre_tokens(t))) for t in texts], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a window of 4096."""
    return count_tokens(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 4096)
