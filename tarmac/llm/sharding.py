"""Shards of equal row counts, cut from a Hilbert curve through the metadata.

Each dimension is quantised at its own quantiles, the cells are numbered
along a Hilbert curve, and the curve is cut into runs of equal length. Rows
that lie near each other in every dimension share a shard, so the minima and
maxima that Parquet keeps per file let a filter on any of them skip files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import documents, scratch

# Cells per dimension: 2 ** BITS.
BITS = 4
# Rows of a cell that are put in order together; larger cells are split.
RUN_ROWS = 1000


def curve_steps(dims: int) -> list[int]:
    """The Hilbert curve as an automaton over one bit of every coordinate at a time.

    State (entry corner e, direction d) has number e * dims + d. The entry
    for state s and corner c, at s * 2**dims + c, is next state * 2**dims +
    the corner's place on the curve.
    """
    corners = 1 << dims

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (corners - 1)

    place = {i ^ (i >> 1): i for i in range(corners)}
    gray = {i: g for g, i in place.items()}
    steps = []
    for entry in range(corners):
        for direction in range(dims):
            for corner in range(corners):
                at = place[turn(corner ^ entry, -(direction + 1))]
                start = gray[2 * ((at - 1) // 2)] if at else 0
                ones = at if at % 2 else max(at - 1, 0)
                axis = (((ones + 1) & -(ones + 1)).bit_length() - 1) % dims if at else 0
                new_entry = entry ^ turn(start, direction + 1)
                new_direction = (direction + axis + 1) % dims
                steps.append((new_entry * dims + new_direction) * corners + at)
    return steps


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these coordinates (integers below 2**bits)."""
    dims = len(cells)
    steps = F.array(*[F.lit(s) for s in curve_steps(dims)])
    corners = F.array(*[
        reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(F.shiftright(c, bit).bitwiseAND(1), k) for k, c in enumerate(cells)])
        for bit in reversed(range(bits))])

    def follow(so_far: Column, corner: Column) -> Column:
        step = F.get(steps, so_far["state"] * (1 << dims) + corner)
        return F.struct((so_far["index"] * (1 << dims) + step.bitwiseAND((1 << dims) - 1)).alias("index"),
                        F.shiftright(step, dims).alias("state"))

    return F.aggregate(corners, F.struct(F.lit(0).alias("index"), F.lit(0).alias("state")), follow)["index"]


def text_cuts(rows: DataFrame, col: str, cells: int) -> list[str]:
    """The texts at the cells - 1 inner quantiles, compared as a whole; one that covers several comes as often."""
    counted = scratch(rows.select(F.col(col).alias("value")).filter("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
                      .repartitionByRange("value").withColumn("part", F.spark_partition_id()), "texts")
    # One row per range of texts.
    held = counted.groupBy("part").agg(F.sum("n").alias("held"))
    before = held.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    total = counted.agg(F.sum("n")).first()[0] or 1
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = counted.withColumn("upto", upto).join(F.broadcast(before), "part").withColumn("upto", F.col("upto") + F.col("before"))
    times = F.expr(f"least(upto * {cells} div {total}, {cells - 1}) - (upto - n) * {cells} div {total}")
    return [r.value for r in ranked.select("value", times.alias("times")).filter("times > 0").collect() for _ in range(r.times)]


def shard_along_curve(rows: DataFrame, dims: list[str], shards: int, id_col: str = "doc_id",
                      bits: int = BITS) -> DataFrame:
    """The rows with `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Shard sizes differ by one row at most. Nulls lie at the low end of their
    dimension. Rows alike in every dimension follow each other by hashed id;
    repeated rows take a place each. Of columns named shard, slot, or cell,
    the ones given are replaced.
    """
    types = dict(rows.dtypes)
    values = {d: F.col(d) if types[d] == "string" else F.col(d).cast("double") for d in dims}
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [d for d in dims if types[d] != "string"]
    cuts = {d: text_cuts(rows, d, 1 << bits) for d in dims if types[d] == "string"}
    if numbers:
        cuts |= zip(numbers, rows.agg(*[F.percentile_approx(values[d], parts, 1000).alias(f"d{k}") for k, d in enumerate(numbers)]).first())
    cells = [reduce(lambda a, b: a + b, [F.coalesce((values[d] > t).cast("int"), F.lit(0)) for t in cuts[d]]) if cuts[d] else F.lit(0)
             for d in dims]
    placed = scratch(rows.select(F.struct("*").alias("own"), F.col(id_col).alias("id"), curve_index(cells, bits).alias("cell")), "cells")

    # At most 2**(bits * dims) cells, whatever the number of rows.
    before = F.sum("cell_rows").over(Window.orderBy("cell")) - F.col("cell_rows")
    sizes = placed.groupBy("cell").agg(F.count("*").alias("cell_rows")).withColumn("cell_start", before)
    total = rows.count()
    runs = F.ceil(F.col("cell_rows") / RUN_ROWS)
    placed = placed.join(F.broadcast(sizes), "cell").withColumn("run", F.pmod(F.xxhash64("id"), runs))
    run_rows = placed.groupBy("cell", "run").agg(F.count("*").alias("run_rows"), F.first("cell_start").alias("start"))
    run_start = F.sum("run_rows").over(Window.partitionBy("cell").orderBy("run")) - F.col("run_rows") + F.col("start")
    starts = run_rows.select("cell", "run", run_start.alias("run_start"))
    within = F.row_number().over(Window.partitionBy("cell", "run").orderBy("id")) - 1
    ranked = placed.drop("cell_rows", "cell_start").withColumn("within", within).join(starts, ["cell", "run"])
    # Shard k takes ranks from ceil(k * total / shards) on.
    own = [F.col("own")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return (ranked.withColumn("rank", F.col("run_start") + F.col("within"))
            .withColumn("part", F.expr(f"rank * {shards} div {max(total, 1)}"))
            .select(*own, F.col("part").cast("int").alias("shard"),
                    F.expr(f"rank - (part * {total} + {shards - 1}) div {shards}").alias("slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place among eight shards along source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scratch(documents(spark, base_dir).select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")), "sizes")
    return shard_along_curve(rows, ["source", "lang", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
