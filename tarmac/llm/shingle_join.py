"""Near duplicates by the Jaccard similarity of their sets of word n-grams.

The n-grams of every document are put in one order, rare ones first. Two sets
that are similar enough then share an n-gram among the first few of either, so
only documents that meet at such an n-gram can be a pair. Of those, the sizes
of the sets, the positions of the n-gram and what remains after it rule out
nearly all that are not similar before any whole set is compared.

Documents with the same set are one class. The classes at an n-gram are first
compared with one of them, and then only those that are not yet connected, so
a large group of near duplicates does not give all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, scratch, text_key
from tarmac.llm.components import components

# N-grams are counted in 2 ** CELLS cells, so those that share one get a common count. It only
# decides their order: where it errs, more documents meet, but none are missed.
CELLS = 19
# Parts by hash in which the rest of two sets is compared, and the largest number kept for one.
PARTS, MOST = 16, 2**15 - 1
# N-grams a task counts at once.
COUNTED = 2_000_000


def ngrams(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams of lower-case (A-Z) words; a shorter text is one n-gram."""
    own = np.array([xxhash.xxh64_intdigest(w) for w in (text or "").encode().lower().split()], np.uint64)
    n = min(words, len(own))
    found = np.full(len(own) - n + 1 if n else 0, n, np.uint64)
    for k in range(n):
        found = (found ^ own[k:k + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return np.unique(found)


def least_overlap(percent: int, size: Column, other: Column) -> Column:
    """N-grams that two sets of these sizes have to share to be similar."""
    return F.ceil(percent * (size + other) / (100 + percent))


def count_ngrams(texts: DataFrame, words: int) -> np.ndarray:
    """For each cell, how often documents hold an n-gram of it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, n = [], 0, np.zeros(1 << CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                held.append(ngrams(text.as_py(), words) >> np.uint64(64 - CELLS))
                size += len(held[-1])
                if size > COUNTED:
                    n += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(n))
                    held, size = [], 0
        if held:
            n += np.bincount(np.concatenate(held).astype(np.int64), minlength=len(n))
        cells = np.nonzero(n)[0]
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n[cells])], ["cell", "n"])

    counted = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    result = np.zeros(1 << CELLS, np.int64)
    result[counted.cell.to_numpy(np.int64)] = counted.n.to_numpy(np.int64)
    return result


def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every n-gram of a prefix: where it stands, and how many of those after it lie in each part."""
    for batch in batches:
        firsts = [np.frombuffer(p, np.uint64) for p in batch.column(2).to_pylist()]
        if not firsts:
            continue
        after = []
        for first, parts in zip(firsts, batch.column(3).to_pylist()):
            own = np.eye(PARTS, dtype=np.int64)[(first % np.uint64(PARTS)).astype(np.int64)]
            after.append(np.minimum(np.frombuffer(parts, np.int64) - np.cumsum(own, axis=0), MOST).astype(np.int16).ravel())
        ngram, lengths = np.concatenate(firsts), [len(first) for first in firsts]
        yield pa.RecordBatch.from_arrays([
            pa.array(ngram.view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), lengths)),
            pa.array(np.repeat(batch.column(1).to_numpy(), lengths)), pa.array(np.concatenate([np.arange(n) for n in lengths])),
            pa.ListArray.from_arrays(np.arange(len(ngram) + 1, dtype=np.int32) * PARTS, np.concatenate(after))],
            ["ngram", "row", "size", "at", "after"])


def candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs a < b of classes that meet at an n-gram and may be similar, once each."""
    x, y = left.alias("x"), right.alias("y")
    least = least_overlap(percent, F.col("x.size"), F.col("y.size"))
    # The first n-gram that a similar pair shares passes all three filters.
    by_size = (100 * F.col("x.size") >= percent * F.col("y.size")) & (100 * F.col("y.size") >= percent * F.col("x.size"))
    by_position = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at")) >= least
    shared = F.aggregate(F.zip_with("x.after", "y.after", lambda a, b: F.least(a, b).cast("long")), F.lit(1).cast("long"), lambda s, n: s + n)
    # A part at its largest number may hold more.
    by_rest = (shared >= least) | F.exists("x.after", lambda n: n == MOST)
    return (x.join(y, F.col("x.ngram") == F.col("y.ngram")).filter((F.col("x.row") != F.col("y.row")) & by_size & by_position).filter(by_rest)
            .select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct())


def join_similar(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when the n-grams that both have are at least
    `percent` (1 to 100) of those that either has; component_id is the
    smallest id that links reach. A text of fewer words is one n-gram. Texts
    without words (null ones as well) have none and are linked with nothing.
    Null ids are passed over for component_id unless a component has no other.
    Repeated rows come out each.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counts = spark.sparkContext.broadcast(count_ngrams(texts, words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2):
                own = ngrams(text.as_py(), words)
                order = np.lexsort((own, counts.value[(own >> np.uint64(64 - CELLS)).astype(np.int64)]))
                first = own[order[:len(own) - -(-percent * len(own) // 100) + 1]]
                parts = np.bincount((own % np.uint64(PARTS)).astype(np.int64), minlength=PARTS)
                rows.append((len(own), blake2b(own.tobytes(), digest_size=16).digest(), first.tobytes(), parts.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), *map(pa.array, zip(*rows), [pa.int64(), pa.binary(), pa.binary(), pa.binary()])],
                    ["doc_id", "text_key", "size", "digest", "first", "parts"])

    signed = scratch(texts.mapInArrow(sign, f"doc_id {id_type}, text_key long, size long, digest binary, first binary, parts binary")
                     .withColumn("row", F.monotonically_increasing_id()), "ngram-prefixes")
    classes = scratch(signed.filter("size > 0").groupBy("digest").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")), "ngram-classes")
    own = signed.select("row", "size", "first", "parts").join(classes.select("row"), "row", "left_semi")
    posted = own.mapInArrow(post, "ngram long, row long, size long, at long, after array<short>")
    met = posted.groupBy("ngram").agg(F.min("row").alias("lead"), F.count("*").alias("n")).filter("n > 1").drop("n")
    shared = scratch(posted.join(met, "ngram"), "shared-ngrams")

    def similar(pairs: DataFrame) -> DataFrame:
        """Of these pairs those whose whole sets are similar."""
        asked = signed.select("row", F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")).join(
            pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "row")
        found = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))).select("row", "text")

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [ngrams(text.as_py(), words).view(np.int64) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["row", "own"])

        sets = scratch(found.dropDuplicates(["row"]).mapInArrow(collect, "row long, own array<long>"), "ngram-sets")
        both = pairs.join(sets.select(F.col("row").alias("a"), F.col("own").alias("x")), "a").join(
            sets.select(F.col("row").alias("b"), F.col("own").alias("y")), "b")
        common = F.size(F.array_intersect("x", "y"))
        return both.filter(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")

    # First every class with the one that leads at an n-gram, then those that this has not connected.
    leads = shared.filter("row = lead")
    begun = scratch(candidates(leads, shared.filter("row != lead"), percent), "lead-pairs")
    stars = components(similar(begun))
    placed = scratch(shared.join(stars.select(F.col("a").alias("row"), F.col("b").alias("root")), "row", "left")
                     .withColumn("root", F.coalesce("root", "row")), "placed-ngrams")
    main = placed.filter("row = lead").select("ngram", F.col("root").alias("main"))
    rest = placed.filter("row != lead").join(main, "ngram")
    apart = rest.filter("root != main")
    others = candidates(apart, rest.join(apart.select("ngram").distinct(), "ngram", "left_semi"), percent).join(begun, ["a", "b"], "left_anti")
    known = stars.select(F.col("a").alias("row"), F.col("b").alias("root"))
    for end in ("a", "b"):
        others = others.join(known.select(F.col("row").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    others = scratch(others.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"), "other-pairs")
    if not others.isEmpty():
        stars = components(stars.union(similar(others)))

    rooted = classes.join(stars.select(F.col("a").alias("row"), F.col("b").alias("root")), "row", "left").withColumn("root", F.coalesce("root", "row"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = scratch(rooted.join(ids, "root").select("digest", "component_id"), "ngram-components")
    return (signed.select("doc_id", "size", "digest").join(named, "digest", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its component of documents that share nine tenths of their three-word shingles."""
    return join_similar(documents(spark, base_dir), 3, 90)
