"""Near duplicates: documents whose SimHash fingerprints differ in a few bits.

A fingerprint has three blocks, and of two fingerprints with up to
five differing bits at least one block differs in one bit at most. The
anchors of a block are the words of the binary Golay code, which covers all
23-bit words within 3 bits. A fingerprint is sent to every anchor within the
covering radius plus that one bit, so two fingerprints whose blocks are that
close always meet at the anchor nearest to either, and only fingerprints at
the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, keep_rows, scratch, text_key
from tarmac.llm.components import components

# First bit and width of the blocks.
BLOCKS = [(0, 22), (22, 21), (43, 21)]
# Largest distance at which a block with at most one differing bit is certain.
MOST_BITS = 2 * len(BLOCKS) - 1
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code of length 23.
GOLAY, LENGTH, CHECKS = 0b101011100011, 23, 11
# Fingerprints at an anchor that a task compares at once; more are compared in tiles.
TILE = 20_000
# Shingles hashed at once.
CHUNK = 100_000


def fingerprint(text: str, words: int) -> int:
    """64-bit SimHash of the text's shingles; texts without words have 0."""
    own = text.encode().lower().split()
    if not own:
        return 0
    line, ends = b" ".join(own), np.cumsum([len(w) + 1 for w in own]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(own) - words + 1, 1)
    firsts, lasts = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(firsts[i:i + CHUNK], lasts[i:i + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator; 0 for code words."""
    rest = words.copy()
    for bit in reversed(range(CHECKS, LENGTH)):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - CHECKS))
    return rest


def _errors() -> np.ndarray:
    """For every remainder the one way to differ from the code in 3 bits at most."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(LENGTH), n)])
    by_syndrome = np.zeros(1 << CHECKS, np.int64)
    by_syndrome[_syndrome(errors)] = errors
    return by_syndrome


ERRORS = _errors()


def anchors(fingerprints: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the fingerprint, anchor) for all anchors a fingerprint is sent to in this block."""
    start, width = BLOCKS[block]
    words = ((fingerprints >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64)
    near = words[:, None] ^ np.array([0, *(1 << b for b in range(width))])
    near = np.sort(near ^ ERRORS[_syndrome(near)], axis=1)
    fresh = np.concatenate([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
    return np.nonzero(fresh)[0], near[fresh]


def close_links(fingerprints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links (fingerprint, first one reached) that join all that `most` bits connect here, one for each at most."""
    links, left = [], fingerprints
    while len(left):
        root, reached, left = left[0], [left[0]], left[1:]
        for one in reached:
            near = np.bitwise_count(left ^ one) <= most
            if near.any():
                links += [(int(x), int(root)) for x in left[near]]
                reached.extend(left[near])
                left = left[~near]
    return links


def group_near_copies(docs: DataFrame, words: int, most_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, text_key, root.

    Documents within most_bits (5 at most) of each other are linked, and
    component_id is the smallest id that links reach. Null counts as empty,
    and all texts without words are alike. Null ids are passed over for
    component_id unless a component has no other. With repeated or null ids
    several components can have the same component_id; root, a fingerprint of
    the component, tells them apart. Repeated rows come out each.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_key", "print"])

    texts = docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = scratch(texts.mapInArrow(sign, f"doc_id {id_type}, text_key long, print long"), "fingerprints")
    first = scratch(signed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch.print.to_numpy()
            for block in range(len(BLOCKS)):
                at, anchor = anchors(prints.view(np.uint64), block)
                yield pd.DataFrame({"anchor": anchor * len(BLOCKS) + block, "print": prints[at]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = close_links(np.unique(group.print.to_numpy()).view(np.uint64), most_bits)
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    sent = scratch(first.select("print").mapInPandas(send, "anchor long, print long"), "anchors")
    # An anchor with many fingerprints is cut into tiles, and every two tiles are compared.
    tiles = sent.groupBy("anchor").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).filter("tiles > 1")
    tiled = sent.join(tiles, "anchor", "left").fillna(1, "tiles").withColumn("tile", F.pmod(F.xxhash64("print"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    pairs = tiled.withColumn("other", other).select("anchor", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "print")
    links = pairs.groupBy("anchor", "i", "j").applyInPandas(compare, "a long, b long")

    stars = components(links)
    rooted = first.join(stars.select(F.col("a").alias("print"), F.col("b").alias("root")), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = scratch(rooted.join(ids, "root").select("print", "component_id", "root"), "components")
    return signed.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "root")


# Words of a shingle and differing bits at which documents count as near copies.
SHINGLE_WORDS = 4
NEAR_BITS = 4


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return group_near_copies(documents(spark, base_dir), SHINGLE_WORDS, NEAR_BITS).drop("text_key", "root")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every component, the one with the smallest id; columns unchanged."""
    groups = group_near_copies(docs, SHINGLE_WORDS, NEAR_BITS, id_col, text_col)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"))
    return keep_rows(docs, kept, id_col, text_col)
