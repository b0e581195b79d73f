"""Language-model scores of texts from a probabilistic suffix tree.

The model knows what tends to follow the last few words. It is grown context by
context: one more word into the past is taken in as long as what then follows
diverges from what follows the shorter context. No length is fixed, and the
tables that hold the tree grow with the corpus. The shortest context is only
the ending of the last word, which also helps where words are rare or new.

After a kept context c, of whose N occurrences T distinct words follow often,
a word w that follows it n times has the chance

    n / (N + T) + backoff(c) * chance after the next shorter context,

and any other word only the second part. backoff(c) is what makes all chances
add up to one. A text's log10 chance is therefore a plain sum of one number for
each run of words in it that the tree holds, so texts are scored by looking
runs up: frequent ones in a broadcast table of fixed size, the rest by a join.

Long contexts stand in ever fewer places. So only short ones are counted in the
texts themselves, longer ones in the stretches that hold shorter ones. Once few
places are left, one task follows them to the end, which may be far where a
text repeats a word.

Words and runs of words are named by 64-bit hashes; the top byte of a word's
tells its ending.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, scratch

# Occurrences from which a run of words can be in the tree.
LEAST = 5
# Divergence (in nats) from the shorter context from which a context is kept.
DIVERGENCE = 0.05
# Tokens that the endings of all words count for in what follows one ending.
SMOOTHING = 50
# What every word counts for besides its occurrences.
EXTRA = 0.1
# Places of the broadcast table; the most frequent run of those that share a place has it.
PLACES = 1 << 20
# Most bits of the broadcast filters that tell which runs may be in a table.
BITS = 1 << 27
# Bits that a filter has for each run in its table, up to BITS.
ROOM = 128
# Tokens that a task looks at together.
TOGETHER = 1_000_000
# Places in the texts from which one task grows the rest of the tree.
FEW = 1_000_000

WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Long texts are hashed in pieces, which end where a word does.
PIECES = re.compile(rb".{1,1000000}\S*", re.DOTALL)
BEFORE, END = np.array([1], np.uint64), np.array([2], np.uint64)


def mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash of two numbers, whose order matters."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (a >> np.uint64(29))
    x = (x + b) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_of(text: str | None) -> np.ndarray:
    """Hashes of a mark before the text, its lower-case (A-Z) words between white space, and its end."""
    found = [BEFORE]
    for piece in PIECES.findall((text or "").encode().lower()):
        letters = np.frombuffer(piece, np.uint8)
        at = np.flatnonzero(~WHITE[letters])
        if len(at):
            first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
            names = np.add.reduceat(mixed(place.astype(np.uint64), letters[at].astype(np.uint64)), first)
            last = np.append(first[1:], len(at)) - 1
            # Two letters tell the ending: 1 to 255, and 0 for the marks around a text.
            endings = 1 + (letters[at[last]] + 31 * letters[at[np.maximum(last - 1, first)]].astype(np.uint64)) % np.uint64(255)
            found.append(names >> np.uint64(8) | endings << np.uint64(56))
    return np.concatenate([*found, END])


def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, the words of their texts (the last column), and the row of each word."""
    for batch in batches:
        first, held, size = 0, [], 0
        for i, text in enumerate(batch.column(batch.num_columns - 1), 1):
            held.append(words_of(text.as_py()))
            size += len(held[-1])
            if size > TOGETHER or i == batch.num_rows:
                yield batch.slice(first, i - first), np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
                first, held, size = i, [], 0


def words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((words, row) for _, words, row in passages(batches))


def runs_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs of words that `keep_stretches` kept, and the stretch of each."""
    for batch in batches:
        for keys, lengths in zip(*batch.columns):
            lengths = np.frombuffer(lengths.as_py(), np.int64)
            yield np.frombuffer(keys.as_py(), np.uint64), np.repeat(np.arange(len(lengths)), lengths)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def filter_of(keys: DataFrame, count: int) -> np.ndarray:
    """A filter that knows every `key` of a table of `count` rows, and few others while there are far fewer keys than BITS."""
    # Spark's bitmaps have 2^15 bits.
    size = min(BITS, 1 << max(15, (ROOM * count - 1).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit(size - 1)) + 1
    bits = np.zeros(size // 8, np.uint8)
    found = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow()
    for part, own in zip(*found.columns):
        own, part = np.frombuffer(own.as_buffer(), np.uint8), part.as_py()
        bits[(part - 1) * len(own):part * len(own)] = own
    return bits


def ending_pairs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (before >> np.uint64(56) << np.uint64(8) | after >> np.uint64(56)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(endings, key, n) of every word, the mark before texts and their end; where `endings` is true, of pairs of endings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << 16, np.int64)
        for _, words, row in passages(batches):
            pairs += np.bincount(ending_pairs(words[:-1], words[1:])[row[:-1] == row[1:]], minlength=len(pairs))
            keys, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(n), bool)), pa.array(keys.view(np.int64)), pa.array(n)], ["endings", "key", "n"])
        keys = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(np.ones(len(keys), bool)), pa.array(keys), pa.array(pairs[keys])], ["endings", "key", "n"])

    return (texts.select("text").mapInArrow(count, "endings boolean, key long, n long")
            .groupBy("endings", "key").agg(F.sum("n").alias("n")))


def after_endings(pairs: DataFrame, words: DataFrame, unknown: float) -> np.ndarray:
    """For each pair of endings, how much likelier words of the second are after the first than anywhere."""
    seen, alone = np.zeros((256, 256)), np.full(256, unknown)
    for r in pairs.collect():
        seen[r.key >> 8, r.key & 255] = r.n
    for r in words.groupBy(F.shiftrightunsigned("key", 56).alias("ending")).agg(F.sum("chance").alias("chance")).collect():
        alone[r.ending] += r.chance
    after = (seen + SMOOTHING * alone / alone.sum()) / (seen.sum(1, keepdims=True) + SMOOTHING)
    return (after / alone).reshape(-1)


@dataclass
class Source:
    """Where runs of `size` words and longer ones stand: `read` gives those of `size` words and the row of each."""

    table: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]
    size: int
    places: int

    def find(self, size: int, bits: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Reads the runs of `size` words that `bits` may hold, with their places and rows."""
        read, more = self.read, size - self.size

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for keys, row in read(batches):
                for _ in range(more):
                    keys = mixed(keys[:-1], keys[1:])
                place = np.flatnonzero(may_hold(bits.value, keys) & (row[:len(keys)] == row[more:]))
                yield keys[place], place, row[place]

        return found


def followed(place: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which runs have the next one of their row right behind them, so that both make a longer one."""
    return np.flatnonzero((np.diff(place) == 1) & (row[:-1] == row[1:]))


def keep_stretches(source: Source, known: Broadcast, size: int, places: int) -> Source:
    """The stretches of the source in which runs of `size` words that the filter `known` may hold follow each other."""
    find = source.find(size, known)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, place, row in find(batches):
            first = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
            lengths = np.diff(first, append=len(place))
            several = lengths > 1
            yield pa.RecordBatch.from_arrays([pa.array([keys[np.repeat(several, lengths)].tobytes()]), pa.array([lengths[several].tobytes()])],
                                             ["keys", "lengths"])

    return Source(scratch(source.table.mapInArrow(keep, "keys binary, lengths binary"), "stretches"), runs_in, size, places)


def count_runs(source: Source, size: int, known: Broadcast, likelier: Broadcast) -> DataFrame:
    """(key, prefix, suffix, n, likelier) of the runs of `size` words that occur LEAST times and whose prefix and suffix the filter `known` may hold."""
    find = source.find(size - 1, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, place, row in find(batches):
            here = followed(place, row)
            _, first, n = np.unique(mixed(keys[here], keys[here + 1]), return_index=True, return_counts=True)
            # Rows with the same prefix together take less room.
            order = np.argsort(keys[here[first]])
            here, n, keys = here[first[order]], n[order], keys.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[here]), pa.array(keys[here + 1]), pa.array(n)], ["prefix", "suffix", "n"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, suffix = (batch.column(c).to_numpy().view(np.uint64) for c in (0, 1))
            # Longer contexts have it from the shorter ones.
            more = likelier.value[ending_pairs(prefix, suffix)] if size == 2 else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(mixed(prefix, suffix).view(np.int64)), *batch.columns, pa.array(more)],
                                             ["key", "prefix", "suffix", "n", "likelier"])

    often = (source.table.mapInArrow(count, "prefix long, suffix long, n long")
             .groupBy("prefix", "suffix").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST))
    return scratch(often.mapInArrow(name, "key long, prefix long, suffix long, n long, likelier double"), "runs")


def grow_rest(source: Source, level: DataFrame, likelier: Broadcast) -> DataFrame:
    """What `grow_tree` finds from `level` on, as one table, by one task that holds the few places left."""
    names, total, chance = (c.to_numpy() for c in level.select("key", F.col("n").cast("double"), "chance").toArrow().columns)
    order = np.argsort(names.view(np.uint64))
    known = level.sparkSession.sparkContext.broadcast((names.view(np.uint64)[order], total[order], chance[order]))
    size = source.size

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, total, chance = known.value
        runs, rows, last = [], [], 0
        for keys, row in runs_in(batches):
            runs.append(keys)
            rows.append(row + last)
            last += len(keys)
        if not last or not len(names):
            return
        keys, row, first = np.concatenate(runs), np.concatenate(rows), size == 1
        # The run of the level that begins at each place, or -1.
        run = np.minimum(np.searchsorted(names, keys), len(names) - 1)
        run[names[run] != keys] = -1
        while True:
            here = np.flatnonzero((run[:-1] >= 0) & (run[1:] >= 0) & (row[:-1] == row[1:]))
            pairs, which, n = np.unique(run[here] * len(names) + run[here + 1], return_inverse=True, return_counts=True)
            often = np.flatnonzero(n >= LEAST)
            prefix, suffix = np.divmod(pairs[often], len(names))
            n = n[often]
            above = chance[suffix] * (likelier.value[ending_pairs(names[prefix], names[suffix])] if first else 1)
            held, kinds, covered, surprise = (np.bincount(prefix, of, len(names)) for of in (n, np.ones(len(n)), above, n * np.log(n / above)))
            rest = 1 - held / total
            others = rest * np.log(np.where(rest > 0, rest, 1) / np.maximum(1 - covered, 1e-12))
            context = (kinds > 0) & ((surprise - held * np.log(total)) / total + np.where(rest > 0, others, 0) >= DIVERGENCE)
            if not context.any():
                return
            backoff = (total - held + kinds) / (total + kinds)
            kept = context[prefix]
            often, prefix, suffix, n, above = (of[kept] for of in (often, prefix, suffix, n, above))
            backed = backoff[prefix] * above
            after = n / (total + kinds)[prefix] + backed
            fresh = mixed(names[prefix], names[suffix])
            for key, times, value in ((names[context], total[context], np.log10(backoff[context])), (fresh, n, np.log10(after / backed))):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(times.astype(np.int64)), pa.array(value)], ["key", "n", "value"])
            number = np.full(len(pairs), -1)
            number[often] = np.arange(len(often))
            run = np.full(len(run), -1)
            run[here] = number[which]
            names, total, chance, first = fresh, n.astype(float), after, False

    rest = scratch(source.table.coalesce(1).mapInArrow(grow, "key long, n long, value double"), "long-runs")
    known.destroy()
    return rest


def grow_tree(texts: DataFrame, words: DataFrame, tokens: int, likelier: Broadcast) -> list[DataFrame]:
    """What runs of words add to a text's log10 chance, as tables of (key, n, value).

    `words` holds (key, n, chance). A context is tried if it and the next
    shorter one continue kept contexts, so the tree ends where none is kept.
    """
    parts, level, size = [], words.filter(F.col("n") >= LEAST), 1
    source = Source(texts.select("text"), words_in, 1, tokens)
    while True:
        places, count = level.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        known = texts.sparkSession.sparkContext.broadcast(filter_of(level, count))
        if places <= max(FEW, source.places // 2):
            source = keep_stretches(source, known, size, places)
        if places <= FEW:
            known.destroy()
            return [*parts, grow_rest(source, level, likelier)]
        size += 1
        runs = count_runs(source, size, known, likelier)
        known.destroy()
        runs = (runs.join(level.select(F.col("key").alias("prefix"), F.col("n").alias("total")), "prefix")
                .join(level.select(F.col("key").alias("suffix"), F.col("chance").alias("above")), "suffix")
                .withColumn("above", F.col("above") * F.col("likelier")))
        # How far the often following words, and all others together, diverge from what the shorter context expects.
        rest = 1 - F.col("held") / F.col("total")
        others = F.when(rest > 0, rest * F.log(rest / F.greatest(1 - F.col("covered"), F.lit(1e-12)))).otherwise(0)
        contexts = scratch(
            runs.groupBy("prefix").agg(
                F.first("total").alias("total"), F.sum("n").alias("held"), F.count("*").alias("kinds"), F.sum("above").alias("covered"),
                F.sum(F.col("n") * F.log(F.col("n") / F.col("above"))).alias("surprise"))
            .filter((F.col("surprise") - F.col("held") * F.log("total")) / F.col("total") + others >= DIVERGENCE)
            .select("prefix", (F.col("total") + F.col("kinds")).alias("every"),
                    ((F.col("total") - F.col("held") + F.col("kinds")) / (F.col("total") + F.col("kinds"))).alias("backoff"),
                    F.col("total").alias("n")), "contexts")
        backed = F.col("backoff") * F.col("above")
        level = scratch(runs.join(contexts.drop("n"), "prefix").withColumn("chance", F.col("n") / F.col("every") + backed)
                        .select("key", "n", "chance", F.log10(F.col("chance") / backed).alias("value")), "followers")
        parts += [contexts.select(F.col("prefix").alias("key"), "n", F.log10("backoff").alias("value")), level.select("key", "n", "value")]


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows that `learn` is true for and scores all.
    Scores are log10 probabilities of the whole text with its end; n_known of
    its n_tokens occur in the train_tokens of the corpus. Null counts as
    empty, which has only an end. Repeated rows are learnt from and scored
    each. Without a corpus every token is as likely as any.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text_col).alias("text"))
    corpus = texts.filter("learnt")
    counts = scratch(count_words(corpus), "word-counts")
    words = counts.filter(~F.col("endings")).select("key", "n")
    is_word = F.col("key") != int(BEFORE[0])
    tokens, types = words.filter(is_word).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    every = tokens + EXTRA * (types + 1)
    chances = words.withColumn("chance", (F.col("n") + EXTRA) / every)
    likelier = spark.sparkContext.broadcast(after_endings(counts.filter("endings"), chances.filter(is_word), EXTRA / every))
    parts = grow_tree(corpus, chances, tokens, likelier)

    # `base` is what a known word adds to the score of a model without contexts, in which every token starts as an unknown one.
    unknown, base = math.log10(EXTRA / every), F.log10((F.col("n") + EXTRA) / EXTRA)
    alone = words.filter(is_word).select("key", "n", base.alias("value"), base.alias("base"))
    model = scratch(reduce(DataFrame.union, [alone, *(p.withColumn("base", F.lit(0.0)) for p in parts)])
                    .groupBy("key").agg(F.max("n").alias("n"), F.sum("value").alias("value"), F.sum("base").alias("base")), "model")
    most = (model.groupBy(F.col("key").bitwiseAND(F.lit(PLACES - 1)).alias("place"))
            .agg(F.max(F.struct("n", "key", "value", "base")).alias("run")).select("run.key", "run.value", "run.base").toArrow())
    table = np.zeros(PLACES, [("key", np.uint64), ("value", float), ("base", float)])
    own, value, base_value = (c.to_numpy() for c in most.columns)
    place = own & (PLACES - 1)
    table["key"][place], table["value"][place], table["base"][place] = own.view(np.uint64), value, base_value
    del most, own, value, base_value, place
    shared = spark.sparkContext.broadcast((table, filter_of(model, model.count())))
    del table

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, bits = shared.value
        for batch, keys, row in passages(batches):
            sums, asked = np.zeros((3, batch.num_rows)), []
            tokens = np.bincount(row, minlength=batch.num_rows) - 1
            inside = row[:-1] == row[1:]
            sums[0] = np.bincount(row[1:][inside], np.log10(likelier.value)[ending_pairs(keys[:-1], keys[1:])[inside]], batch.num_rows)
            place = np.flatnonzero(may_hold(bits, keys))
            own, at = keys[place], row[place]
            while True:
                found = frequent[own & np.uint64(len(frequent) - 1)]
                hit = found["key"] == own
                for k, part in enumerate((found["value"], found["base"], found["base"] > 0)):
                    sums[k] += np.bincount(at[hit], part[hit], batch.num_rows)
                asked.append((at[~hit], own[~hit]))
                # Both shorter runs of a run in the tree are in it, too.
                here = followed(place, at)
                keys = mixed(own[here], own[here + 1])
                held = may_hold(bits, keys)
                own, place, at = keys[held], place[here[held]], at[here[held]]
                if not len(own):
                    break
            at, own = map(np.concatenate, zip(*asked))
            ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, (tokens, *sums)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own[np.argsort(at, kind="stable")].view(np.int64)))],
                ["doc_id", "learnt", "n_tokens", "value", "base", "known", "asked"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    begun = scratch(texts.mapInArrow(look_up, f"doc_id {id_type}, learnt boolean, n_tokens long, value double, base double, known double, asked array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "frequent-runs-scored")
    for sent in (shared, likelier):
        sent.destroy()
    rare = (begun.select("row", F.explode("asked").alias("key")).join(model, "key").groupBy("row")
            .agg(F.sum("value").alias("more"), F.sum("base").alias("more_base"), F.count_if(F.col("base") > 0).alias("more_known")))
    plus = lambda name, more: F.col(name) + F.coalesce(F.col(more), F.lit(0))
    return begun.drop("asked").join(rare, "row", "left").select(
        "doc_id", "learnt", "n_tokens", plus("known", "more_known").cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("n_tokens") * unknown + plus("base", "more_base")).alias("base_score"),
        (F.col("n_tokens") * unknown + plus("value", "more")).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document scored by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(documents(spark, base_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
