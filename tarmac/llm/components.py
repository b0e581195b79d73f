"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import scratch


def components(links: DataFrame) -> DataFrame:
    """Each linked node but the smallest of its component, with that one: columns a and b, b < a.

    `links` has the columns a and b. Every round ties a node's larger
    neighbours, then its smaller ones, to the smallest neighbour, until only
    stars are left; that takes some log(n) rounds. Each round is written, so
    the plan does not grow.
    """
    stars, before = scratch(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lower, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = scratch(small.filter("a != b").distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
