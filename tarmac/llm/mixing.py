"""Sources mixed to target weights, where a document may belong to several sources.

Documents are summed by membership pattern, the set of sources they belong
to. A min-cost flow routes each pattern's words to the quotas of its sources;
every further repetition of a pattern costs more, so repetition is spread
evenly. Documents are then picked in a seeded order until their pattern's
flow is met.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle
from math import ceil, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import documents, scratch, text_key

# Documents that are fitted to the last of a pattern's quota one by one.
FITTED = 1_000


def targets_by_weight(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                      most: float) -> dict[str | None, float]:
    """Words each source should give: share * all words, by weight, at most `most` times a source's size.

    Sources in code point order (null last) take the weights in turn. What
    exceeds a source's limit is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while len(targets) < len(order):
        rest = [s for s in order if s not in targets]
        each = left / sum(weight[s] for s in rest)
        full = [s for s in rest if each * weight[s] > most * sizes[s]]
        for s in full or rest:
            targets[s] = float(most * sizes[s]) if full else each * weight[s]
        left -= sum(targets[s] for s in full)
    return targets


def min_cost_flow(supply: list[tuple[tuple, int]], quotas: dict, repeats: int) -> list[int]:
    """Words to take from each (sources, words) pattern to meet the quotas of its sources.

    A pattern gives its words up to `repeats` times; the r-th time costs r - 1
    a word. Augments along cheapest paths, so the quotas are met as far as
    they can be, at the least total cost.
    """
    sources = {s: len(supply) + 1 + k for k, s in enumerate(quotas)}
    sink = len(supply) + len(sources) + 1
    ends: list[int] = []
    room: list[int] = []
    costs: list[int] = []
    leaving: list[list[int]] = [[] for _ in range(sink + 1)]

    def arc(a: int, b: int, capacity: int, cost: int = 0) -> None:
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[x].append(len(ends))
            ends.append(y)
            room.append(c)
            costs.append(k)

    for p, (members, words) in enumerate(supply, 1):
        for r in range(repeats):
            arc(0, p, words, r)
        for s in members:
            arc(p, sources[s], repeats * words)
    for s, quota in quotas.items():
        arc(sources[s], sink, quota)
    while True:
        cost, via, queue = {0: 0}, {}, [0]
        for node in queue:
            for a in leaving[node]:
                if room[a] and cost[node] + costs[a] < cost.get(ends[a], float("inf")):
                    cost[ends[a]], via[ends[a]] = cost[node] + costs[a], a
                    queue.append(ends[a])
        if sink not in via:
            # An arc back to the start has as much room as words were taken.
            return [sum(room[a] for a in leaving[p] if ends[a] == 0) for p in range(1, len(supply) + 1)]
        path, node = [], sink
        while node:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        flow = min(room[a] for a in path)
        for a in path:
            room[a] -= flow
            room[a ^ 1] += flow


def fit(quota: int, sizes: Sequence[int]) -> list[bool]:
    """Which items to take, in order, each if it still fits the quota."""
    taken = []
    for size in sizes:
        taken.append(size <= quota)
        quota -= size * taken[-1]
    return taken


def quota_met(rows: DataFrame, part: str) -> DataFrame:
    """Per pattern the part in which its words, added up in the order of parts, pass its quota, and the quota left there."""
    order = Window.partitionBy("pattern").orderBy(part)
    return (rows.groupBy("pattern", "quota", part).agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(order) - F.col("words"))
            .filter("before <= quota AND before + words > quota")
            .select("pattern", part, (F.col("quota") - F.col("before")).alias("quota")))


def mix_sources(docs: DataFrame, members: Column, weights: Sequence[float], share: float, repeats: int = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How often the mix takes each document, and the sources' targets.

    `members` is the array of sources that a row belongs to; null is a source
    like any other, while rows without a source are never taken. Sizes are
    words between white space. The first result has `row` (the document as it
    came), `members`, `size` and `copies` (0 to repeats); the second has
    source, source_size and target. A document is taken whole or not at all.
    The choice depends on the seed, id and text only, so reruns agree, and rows
    that repeat both are taken alike. There are as many targets as sources,
    which like their patterns are taken to be few enough for a weight list.
    """
    spark = docs.sparkSession
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    place = F.xxhash64(F.lit(seed), F.col(id_col), text_key(text_col))
    marked = docs.select(F.struct("*").alias("row"), F.array_sort(F.array_distinct(members)).alias("members"),
                         words.alias("size"), place.alias("place"))
    rows = scratch(marked.drop("row"), "mix-sizes")

    patterns = [(tuple(r.members), r.words, r.n) for r in
                rows.groupBy("members").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()]
    sizes: dict[str | None, int] = {}
    for own, words_in, _ in patterns:
        for source in own:
            sizes[source] = sizes.get(source, 0) + words_in
    targets = targets_by_weight(sizes, weights, share, repeats)
    taken = min_cost_flow([(own, n) for own, n, _ in patterns], {s: round(t) for s, t in targets.items()}, repeats)

    # Whole rounds of a pattern first; the rest is a quota for its documents in seeded order.
    # They lie in side * side buckets, so the bucket that meets the quota is found among `side` twice.
    quotas = spark.createDataFrame(
        [(list(own), flow // max(n, 1), flow % max(n, 1), ceil(sqrt(count / FITTED))) for (own, n, count), flow in zip(patterns, taken)],
        "members array<string>, rounds long, quota long, side long")
    quotas = quotas.withColumn("pattern", F.xxhash64("members", F.size("members")))
    bucket = F.pmod("place", F.col("side") * F.col("side"))
    keyed = (rows.withColumn("pattern", F.xxhash64("members", F.size("members"))).join(F.broadcast(quotas.drop("members")), "pattern")
             .withColumn("bucket", bucket).withColumn("stretch", F.floor(F.col("bucket") / F.col("side"))))
    stretches = scratch(quota_met(keyed, "stretch"), "mix-stretches")
    within = keyed.drop("quota").join(F.broadcast(stretches), ["pattern", "stretch"])
    edges = scratch(quota_met(within, "bucket"), "mix-edges")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        return group[fit(int(group.quota.iloc[0]), group["size"])][["pattern", "place"]]

    last = keyed.drop("quota").join(F.broadcast(edges), ["pattern", "bucket"]).groupBy("pattern", "quota", "place").agg(F.sum("size").alias("size"))
    chosen = scratch(last.groupBy("pattern").applyInPandas(choose, "pattern long, place long"), "mix-chosen")
    edges = edges.select("pattern", F.col("bucket").alias("edge"))
    limits = quotas.drop("members").join(edges, "pattern", "left")
    mixed = (marked.withColumn("pattern", F.xxhash64("members", F.size("members"))).join(F.broadcast(limits), "pattern")
             .join(chosen.withColumn("fits", F.lit(1)), ["pattern", "place"], "left"))
    copies = F.col("rounds") + F.coalesce((bucket < F.col("edge")).cast("int"), F.lit(0)) + F.coalesce("fits", F.lit(0))
    return (mixed.select("row", "members", "size", copies.alias("copies")),
            spark.createDataFrame([(s, sizes[s], t) for s, t in targets.items()],
                                  "source string, source_size long, target double"))


# The mix of the documents table: weights in turn, and words in all against those there are.
WEIGHTS = (5, 2, 1)
SHARE = 1.5


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    chosen, targets = mix_sources(documents(spark, base_dir), F.array("source"), WEIGHTS, SHARE)
    return (chosen.join(targets, F.col("members")[0].eqNullSafe(targets.source))
            .select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents as often as the mix by their source column takes them, columns unchanged."""
    chosen, _ = mix_sources(docs, F.array("source"), weights, share)
    return chosen.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
