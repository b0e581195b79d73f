"""How quality filters interact: what each removes in every order they could run in.

Documents that fail the same filters fare alike, so they are counted in cells
(one per part, set of failed filters and pair of labels). Each cell is folded
through all orders at once by SQL functions on arrays, which gives one struct
for every step of every order, weighted by the cell's documents; the cells of
a part are then added up element by element. The work after the counting does
not depend on the number of documents.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import documents, scratch

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

# One cell through every order: `failed` tells by number which filters its documents fail.
FOLD = f"""
flatten(transform(orders, o -> aggregate(o,
    named_struct('alive', true, 'steps', CAST(array() AS array<struct<{", ".join(f"{m}: long" for m in MEASURES)}>>)),
    (s, f) -> named_struct('alive', s.alive AND NOT failed[f], 'steps', s.steps || array(named_struct(
        'kept', IF(s.alive AND NOT failed[f], n, 0L),
        'removed', IF(s.alive AND failed[f], n, 0L),
        'redundant', IF(NOT s.alive AND failed[f], n, 0L),
        'unique_fails', IF(failed[f] AND size(filter(failed, x -> x)) = 1, n, 0L),
        'good_lost', IF(s.alive AND failed[f] AND good, n, 0L),
        'toxic_lost', IF(s.alive AND failed[f] AND toxic, n, 0L)))),
    s -> s.steps)))
"""
SUM = f"""
aggregate(slice(cells, 2, size(cells)), cells[0], (a, b) -> zip_with(a, b, (x, y) ->
    named_struct({", ".join(f"'{m}', x.{m} + y.{m}" for m in MEASURES)})))
"""


def audit_orders(rows: DataFrame, filters: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, with what the filter of that step does.

    `rows` has the columns part, good and toxic, and a boolean column for each
    filter, true where a document fails it; names of filters are one letter.
    Returns part, filter_order, step (from 1), kept (documents left after the
    step), removed, redundant (failing, but removed before), unique_fails
    (failing no other filter), good_lost, toxic_lost and shapley (what the
    filter removes, summed over all orders). No part, no rows.
    """
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[f] for f in order) for order in orders]
    cells = rows.groupBy("part", F.array(*filters).alias("failed"), "good", "toxic").agg(F.count("*").alias("n"))
    # Never more than 4 * 2 ** len(filters) cells a part.
    folded = cells.withColumn("orders", F.from_json(F.lit(json.dumps(orders)), "array<array<int>>")).select("part", F.expr(FOLD).alias("cell"))
    parts = folded.groupBy("part").agg(F.collect_list("cell").alias("cells")).select("part", F.posexplode(F.expr(SUM)).alias("at", "sums"))
    order, step = F.floor(F.col("at") / len(filters)).cast("int"), F.col("at") % len(filters) + 1
    steps = parts.select("part", F.split(F.lit(",".join(names)), ",")[order].alias("filter_order"), step.cast("int").alias("step"), "sums.*")
    same = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(same))


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions on a whole text under which it fails a filter; null counts as empty."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    return {
        # Fewer than 100 words.
        "A": F.size(words) < 100,
        # Less than 80% of the words are distinct.
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        # More than 10% of the characters are capitals.
        "C": 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))) > 10 * F.length(text),
        # Characters of code and markup.
        "D": text.rlike(r"[#$%&*|]"),
    }


def mark_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per document: part, A to D of text_failures, E (its text is that of a smaller id), good and toxic.

    A null part is the empty string. Rows without an id never fail E; rows
    that repeat an id and a text fail it or pass it together. Documents
    without a label are neither good nor toxic.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = scratch(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                              F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("digest"),
                              *(failed.alias(name) for name, failed in text_failures(text).items())), "filter-failures")
    # Joined by id as well, so the copies of a text repeated without end are spread over all tasks.
    first = own.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(*(
        F.coalesce(F.bool_or(F.col(label) == 1), F.lit(False)).alias(name) for label, name in (("quality", "good"), ("toxic", "toxic"))))
    return (own.join(first, ["digest", "id"], "left").withColumn("E", F.col("id").isNotNull() & F.col("first").isNull())
            .join(marks, "id", "left").fillna(False, ["good", "toxic"])
            .select("part", *"ABCDE", "good", "toxic"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five quality filters over all documents, in all 120 orders, by language."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return audit_orders(mark_failures(documents(spark, base_dir), labels), list("ABCDE"))
