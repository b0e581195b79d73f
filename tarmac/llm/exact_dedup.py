"""Exact duplicates: texts that are equal once white space is evened out.

Copies are grouped by the SHA-256 of the normalised text. A Misra-Gries
summary names the digests that may be frequent; their exact counts confirm
which are, and these few winners are broadcast, so that rows of large groups
are settled where they lie. Only the remaining digests, whose groups are
small, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import documents, keep_rows, scratch, text_key

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A digest is frequent when it holds more than this share of all rows, so at
# most 1 / SUPPORT winners are ever broadcast.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with each run of white space as one space; null counts as empty."""
    even = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")
    return F.sha2(F.encode(even, "UTF-8"), 256)


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min("doc_id").alias("keep_id"),
        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 support: float = SUPPORT) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256, text_key.

    Of equal texts the row with the smallest id stays. Null and blank-free
    empty texts are equal to each other. A null id stays only when no row of
    its group has one, and of rows that repeat an id exactly one stays. An
    empty table gives an empty result.
    """
    rows = scratch(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                               text_key(text_col).alias("text_key"), F.monotonically_increasing_id().alias("row")),
                   "digests")
    maybe = rows.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    least = support * rows.count()
    winners = scratch(_groups(rows.join(F.broadcast(maybe), "digest")).filter(F.col("group_size") > least), "frequent")
    frequent = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    return frequent.unionByName(others.join(_groups(others), "digest")).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"), "text_key")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, columns unchanged."""
    return keep_rows(docs, group_copies(docs, id_col, text_col).filter("kept"), id_col, text_col)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the document that stays for it."""
    return group_copies(documents(spark, base_dir)).drop("text_key")


EXACT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
