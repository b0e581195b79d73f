"""How the tokens of two tokenizers correspond, text by text and over the corpus.

Both tokenizers encode the whole text. Where both end a token at the same byte
and both go on with a token that begins with a space, the text is cut; what
lies between two cuts is a window, usually one word. The alignment of a window
depends only on its token ids, so a worker works it out once and looks it up
from then on.

How often the corpus links two tokens is counted over all documents. The
counts of frequent pairs are broadcast as a table of bounded size, so only
rare pairs are shuffled to meet theirs.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, scratch
from tarmac.llm.packing import Encoder, byte_of_character
from tarmac.llm.token_counts import pre_tokens

# Results a worker remembers before it forgets those it has not needed since as many before, and
# the length from which a key rarely comes again.
REMEMBERED, LONGEST = 250_000, 256
# Between the ids of both tokenizers; no token has this id.
BETWEEN = 2**32 - 1
# Pairs that make up more than 1 / FREQUENT of all that documents hold, so never more than FREQUENT, are broadcast.
FREQUENT = 1_000_000
# Pairs a task counts before it passes them on.
COUNTED = 4_000_000


class Memory(dict):
    """Results of a function by its argument, of which the recent ones are kept."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work, self.earlier = work, {}

    def __missing__(self, key: bytes | str) -> tuple | bytes:
        found = self.earlier.get(key) or self.work(key)
        if len(key) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[key] = found
        return found


class Aligner:
    """Encodes texts with both tokenizers and aligns them window by window."""

    def __init__(self, byte_bpe: str, sentence_model: str):
        self.pieces, self.aligned = Memory(self.encode_piece), Memory(self.align_window)
        self.first, byte = Encoder(byte_bpe), byte_of_character()
        vocabulary = self.first.exact.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(byte.get, token)) if all(c in byte for c in token) else token.encode()
        self.second = sentencepiece.SentencePieceProcessor(model_file=sentence_model)
        self.b_bytes = [bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
                        else self.second.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.second))]
        self.a_lengths, self.b_lengths = [len(t) for t in self.a_bytes], [len(t) for t in self.b_bytes]
        self.a_sizes, self.b_sizes = np.array(self.a_lengths), np.array(self.b_lengths)
        self.names = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.a_spaced, self.b_spaced = (np.array([t[:1] == b" " for t in own]) for own in (self.a_bytes, self.b_bytes))
        # A pair of ids as one number.
        self.pair = np.dtype("u4" if len(self.a_bytes) * len(self.b_bytes) < 2**32 else "u8")

    def encode_piece(self, piece: str) -> bytes:
        """B's ids for a space and the piece. A lone space, which the encoder would drop, is a token of its own."""
        return array("I", self.second.encode(piece) if piece else [self.second.piece_to_id("▁")]).tobytes()

    def align_window(self, window: bytes) -> tuple[str, int, bytes]:
        """(groups, their number, links) of a window, given by its ids.

        A link is a pair of tokens whose bytes overlap; a group ends where tokens of both end.
        """
        ids = memoryview(window).cast("I").tolist()
        names, a_lengths, b_lengths, size = self.names, self.a_lengths, self.b_lengths, len(self.b_bytes)
        # The second list starts behind the mark between both.
        i, j, last = 0, ids.index(BETWEEN) + 1, len(ids) - 1
        x, y = ids[0], ids[j]
        groups, number, links = "", 1, []
        left, right = names[x], names[y]
        # Bytes by which the token of A ends after that of B.
        ahead = a_lengths[x] - b_lengths[y]
        while True:
            links.append(x * size + y)
            if ahead < 0:
                i += 1
                x = ids[i]
                left += "," + names[x]
                ahead += a_lengths[x]
            elif ahead > 0:
                j += 1
                y = ids[j]
                right += "," + names[y]
                ahead -= b_lengths[y]
            elif j == last:
                return f"{groups}{left}|{right}", number, array(self.pair.char, links).tobytes()
            else:
                groups += f"{left}|{right};"
                number += 1
                i, j = i + 1, j + 1
                x, y = ids[i], ids[j]
                left, right = names[x], names[y]
                ahead = a_lengths[x] - b_lengths[y]

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids of both tokenizers as 32-bit numbers; none if the tokens do not give the text back."""
        spaced = " " + text
        # B has no token with a space after other characters, so what lies between spaces can be encoded apart.
        a, b, own = self.first.plain_ids(spaced), b"".join([self.pieces[p] for p in pre_tokens(text)]), spaced.encode()
        # A byte-level tokenizer changes no byte, so its lengths tell whether all are there.
        if self.a_sizes[np.frombuffer(a, "u4")].sum() != len(own) or b"".join([self.b_bytes[i] for i in memoryview(b).cast("I")]) != own:
            return b"", b""
        return a, b

    def windows(self, a: bytes, b: bytes) -> list[tuple[str, int, bytes]]:
        """The alignment of each window of a text in order."""
        a_ids, b_ids = np.frombuffer(a, "u4"), np.frombuffer(b, "u4")
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        at = np.searchsorted(b_ends, a_ends)
        shared = b_ends[at] == a_ends
        # The last end is shared as well, and ends the last window.
        shared[:-1] &= self.a_spaced[a_ids[1:]] & self.b_spaced[b_ids[np.minimum(at[:-1] + 1, len(b_ids) - 1)]]
        # Both lists in one, window by window: A's ids, the mark, B's ids. So a window is one slice.
        cuts_a, cuts_b = np.nonzero(shared)[0] + 1, at[shared] + 1
        before, window = np.append(0, cuts_b[:-1]), np.arange(len(cuts_a))
        both = np.full(len(a_ids) + len(b_ids) + len(window), BETWEEN, "u4")
        both[np.arange(len(a_ids)) + np.repeat(before + window, np.diff(cuts_a, prepend=0))] = a_ids
        both[np.arange(len(b_ids)) + np.repeat(cuts_a + window + 1, np.diff(cuts_b, prepend=0))] = b_ids
        ids, ends, aligned = both.tobytes(), (4 * (cuts_a + cuts_b + window + 1)).tolist(), self.aligned
        return [aligned[ids[i:k]] for i, k in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def aligner_of_worker(byte_bpe: str, sentence_model: str) -> Aligner:
    """One aligner, with what it remembers, for all tasks that a worker process runs."""
    return Aligner(byte_bpe, sentence_model)


def _count_pairs(pair: np.dtype, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task hold each pair."""
    held: list[bytes] = []
    size = 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.frombuffer(b"".join(held), pair), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    for batch in batches:
        for pairs in batch.column(0):
            held.append(pairs.as_py())
            size += len(held[-1]) // pair.itemsize
            if size > COUNTED:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def align_tokens(docs: DataFrame, byte_bpe: str, sentence_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    Tokenizer A is a byte-level BPE file and reads a space before the text; B
    is a SentencePiece model, which adds that space itself. Strings of special
    tokens are plain text. Tokens are linked where their bytes overlap; a
    pair's count is the number of documents that hold it linked. n_best is
    the number of links whose count no other pair of their A token exceeds,
    count_sum adds up the counts of all links, and groups_sha256 is that of
    the groups (`a1,a2|b1;a3|b2,b3`). Texts that are null or empty, or that
    the tokens do not give back exactly, have no tokens, zeros and an empty
    groups_sha256. Repeated rows count each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    own = Aligner(byte_bpe, sentence_model)
    pair, b_size = own.pair, len(own.b_bytes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of_worker(byte_bpe, sentence_model)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                a, b = aligner.encode(text.as_py()) if text.as_py() else (b"", b"")
                groups, numbers, links = zip(*aligner.windows(a, b)) if a else ((), (), ())
                pairs, times = np.unique(np.frombuffer(b"".join(links), pair), return_counts=True)
                digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
                rows.append((len(a) // 4, len(b) // 4, sum(numbers), int(times.sum()), digest, pairs.tobytes(), times.astype("u4").tobytes()))
            if rows:
                types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows), types)],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    aligned = scratch(texts.mapInArrow(encode, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                                       "groups_sha256 string, pairs binary, times binary")
                      .withColumn("row", F.monotonically_increasing_id()), "aligned")

    seen = scratch(aligned.select("pairs").mapInArrow(lambda batches: _count_pairs(pair, batches), "pair long, n long")
                   .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.floor(F.col("pair") / b_size)), "pairs")
    # A token of A has as many pairs as B has tokens at most.
    most = seen.groupBy("a").agg(F.max("n").alias("most"))
    counts = scratch(seen.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * FREQUENT > total
    table = counts.filter(often).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast((table.pair.to_numpy(np.int64), table.n.to_numpy(np.int64), table.best.to_numpy(bool)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = known.value
        for batch in batches:
            rows = []
            for pairs, times in zip(*(batch.column(c).to_pylist() for c in ("pairs", "times"))):
                pairs, times = np.frombuffer(pairs, pair).astype(np.int64), np.frombuffer(times, "u4").astype(np.int64)
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                found = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
                here, own = at[found], times[found]
                rows.append((int(own[best[here]].sum()), int((own * n[here]).sum()),
                             [{"pair": p, "times": t} for p, t in zip(pairs[~found].tolist(), times[~found].tolist())]))
            if rows:
                rare = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), *map(pa.array, zip(*rows), [pa.int64(), pa.int64(), rare])],
                    [*kept, "n_best", "count_sum", "rare"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    weighed = scratch(aligned.mapInArrow(weigh, f"row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                                         "groups_sha256 string, n_best long, count_sum long, "
                                         "rare array<struct<pair: long, times: long>>"), "weighed")
    rare = (weighed.select("row", F.inline("rare")).join(counts.filter(~often), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum")))
    return weighed.drop("rare").join(rare, "row", "left").fillna(0, ["rare_best", "rare_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.col("rare_best")).alias("n_best"),
        (F.col("count_sum") + F.col("rare_sum")).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, base_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
