"""Documents packed into token sequences of a fixed capacity, as few as possible.

How well documents fit depends on their lengths alone, and there are no more
different lengths than tokens in a sequence. So the packing is planned on the
count of pieces per length, in the same small space for any number of
documents, and each piece then looks up its place. The plan first matches
pieces above a third of the capacity, of which a sequence holds two at most,
each with the largest partner that fits; smaller pieces then go, largest
first, to the tightest gap.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.common import documents, scratch

# How a byte-level BPE vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Token that ends every document.
END_ID = 2
# Most rows of a broadcast table; a longer one is joined by a shuffle.
BROADCAST = 1_000_000


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones their own, then the rest in order."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(visible)))}


class Encoder:
    """Token ids of whole texts by a byte-level BPE file, whose ids follow the order of its merges."""

    def __init__(self, tokenizer: str):
        self.exact, byte = Tokenizer.from_file(tokenizer), byte_of_character()
        special = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in self.exact.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            # Runs of millions of white-space characters exceed what the fast splitter can hold.
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def plain_ids(self, text: str) -> bytes:
        """As ids, but strings of special tokens are ordinary text."""
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:
            self.exact.encode_special_tokens = True
            found = self.exact.encode(text, add_special_tokens=False).ids
            self.exact.encode_special_tokens = False
            return np.array(found, "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder_of_worker(tokenizer: str) -> Encoder:
    """One encoder for all tasks that a worker process runs."""
    return Encoder(tokenizer)


def pieces_of(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, end) of a document's pieces: all full but the first, which takes the rest."""
    first = (length - 1) % capacity + 1
    return list(zip([0, *range(first, length, capacity)], range(first, length + 1, capacity)))


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for counts[n] pieces of every length n.

    Each row (length, first, pieces, sequence, offset) places the pieces
    numbered from `first` among those of their length in as many consecutive
    sequences from `sequence` on, at the same offset.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    runs: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def put(length: int, pieces: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], pieces, sequence, offset))
        placed[length] += pieces
        left[length] -= pieces

    third = capacity // 3
    large = sorted((n for n in left if n > third), reverse=True)
    for a in large:
        for b in [b for b in large if b <= min(a, capacity - a)]:
            if pairs := left[a] // 2 if a == b else min(left[a], left[b]):
                put(a, pairs, opened, 0)
                put(b, pairs, opened, a)
                gaps.setdefault(capacity - a - b, []).append((opened, pairs))
                opened += pairs
        if alone := left[a]:
            put(a, alone, opened, 0)
            gaps.setdefault(capacity - a, []).append((opened, alone))
            opened += alone
    for n in sorted((n for n in left if n <= third), reverse=True):
        while left[n]:
            gap = min((g for g, own in gaps.items() if g >= n and own), default=None)
            if gap is None:
                new = -(-left[n] // (capacity // n))
                gaps.setdefault(capacity, []).append((opened, new))
                opened += new
                continue
            sequence, free = gaps[gap].pop()
            pieces = min(left[n], free)
            put(n, pieces, sequence, capacity - gap)
            if free > pieces:
                gaps[gap].append((sequence + pieces, free - pieces))
            gaps.setdefault(gap - n, []).append((sequence, pieces))
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Returns doc_id, piece (from 0), start (tokens of the document before the
    piece), length, ids_crc32 (of its little-endian 32-bit ids), sequence_id
    and offset, and with keep_ids the ids themselves. A document is the text's
    tokens and end_id; null and empty texts have only that. Only documents
    longer than a sequence are cut. Repeated rows are packed each.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    columns = [("piece", "int"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"),
               ("part", "int"), ("number", "long"), *[("ids", "binary")] * keep_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of_worker(tokenizer), TaskContext.get().partitionId()
        end, seen = np.array([end_id], "<u4").tobytes(), [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple] = []
            owners: list[int] = []
            for at, text in enumerate(batch.column(1)):
                ids = encoder.ids(text.as_py() or "") + end
                for piece, (start, stop) in enumerate(pieces_of(len(ids) // 4, capacity)):
                    own, length = ids[4 * start:4 * stop], stop - start
                    rows.append((piece, start, length, zlib.crc32(own), part, seen[length], own)[:len(columns)])
                    owners.append(at)
                    seen[length] += 1
            arrays = [pa.array(v, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                      for v, (_, t) in zip(zip(*rows), columns)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *arrays],
                                                 ["doc_id", *(c for c, _ in columns)])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    pieces = scratch(texts.mapInArrow(encode, ", ".join([f"doc_id {id_type}", *(f"{c} {t}" for c, t in columns)])), "pieces")

    # Pieces are numbered by task and length; what earlier tasks hold comes on top.
    held = pieces.groupBy("part", "length").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("length").orderBy("part")) - F.col("held")
    totals = held.groupBy("length").agg(F.sum("held").alias("n"), F.count("*").alias("tasks")).collect()
    runs = plan_sequences({r.length: r.n for r in totals}, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # Lengths are small and numbers below 2**44, so both make one sorted key.
        run = np.searchsorted((runs[:, 0] << 44) + runs[:, 1], (length.to_numpy() << 44) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 3] + number.to_numpy() - runs[run, 1], "offset": runs[run, 4]})

    # Broadcast, the pieces with their ids stay where they are; the table has a row per task and length.
    earlier = held.select("part", "length", before.alias("before"))
    if sum(r.tasks for r in totals) <= BROADCAST:
        earlier = F.broadcast(earlier)
    return (pieces.join(earlier, ["part", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*", *["ids"] * keep_ids))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_ID)
