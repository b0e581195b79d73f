"""Streaming jobs: ingestion, scoring preparation with quarantine, scoring, and
running carrier and aircraft-match statistics."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import is_completed
from tarmac.operators.cleaning import keep_completed
from tarmac.operators.connections import LONGEST, SHORTEST, connecting_legs, departure_slot, onward_slots
from tarmac.operators.enrich import bounded_broadcast
from tarmac.plans.scoring import derive_scoring_columns, match_aircraft, scoring_rows
from tarmac.plans.training import model_columns
from tarmac.operators.impute import impute_constants
from tarmac.operators.punctuality import carrier_month_stats
from tarmac.sources.schema import (
    FLIGHT_SCHEMA, SCORING_AIRCRAFT_FILLS, SCORING_NUMERIC_FILLS, SCORING_TEXT_FILLS,
)

BATCH = "batch_id"
ATTEMPT = "attempt"


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_parquet(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                   name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink commits each batch exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _run(writer, available_now)


def _batch_writer(out: str, per_batch: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """foreachBatch body writing each named frame to `<out>/<name>/batch_id=<id>/attempt=<t>`.

    A replayed batch (after a stop or failure) writes a new attempt beside
    the earlier one instead of deleting it; `read_batches` keeps only the
    newest attempt of each batch, so no row is lost or counted twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{ATTEMPT}={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        batch = batch.persist()
        try:
            for name, frame in per_batch(batch, batch_id).items():
                frame.write.mode("errorifexists").parquet(f"{out}/{name}/{BATCH}={batch_id}/{attempt}")
        finally:
            batch.unpersist()
    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by `_batch_writer` under `path`: the newest attempt of every batch,
    with the batch id as a column."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(BATCH).agg(F.max(ATTEMPT).alias("__newest"))
    # One row per micro-batch: small enough to broadcast once its size is checked.
    newest = bounded_broadcast(newest.withColumnRenamed(BATCH, "__batch"))
    kept = rows.join(newest, (rows[BATCH] == newest["__batch"]) & (rows[ATTEMPT] == newest["__newest"]))
    return kept.drop("__batch", "__newest", ATTEMPT)


def ingest_flight_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving flight rows, typed as declared, to a Parquet table."""
    typed = stream.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA.fields])
    return append_parquet(typed, out, checkpoint, available_now)


def carrier_stats_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per (carrier, Year, Month) punctuality counts current.

    Update mode emits, after every batch, the groups the batch changed; they
    are stored per batch id. No watermark is set, so late rows still update
    their month; state holds one row per carrier and month.
    """
    stats = carrier_month_stats(stream)
    writer = (stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out, lambda b, _: {"changes": b})))
    return _run(writer, available_now)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current value of each key from a change log: its row from the highest batch id."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return changes.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r", BATCH)


def aircraft_match_stream(stream: DataFrame, planes: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running totals of completed flights (times matches) and those without an aircraft,
    matching registrations ignoring case and padding."""
    joined = match_aircraft(keep_completed(stream), planes)
    totals = joined.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("PlaneYear").isNull()).alias("unmatched"))
    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out, lambda b, _: {"totals": b})))
    return _run(writer, available_now)


def prepare_scoring_stream(stream: DataFrame, planes: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Prepare arriving rows under the scoring rules into `<out>/prepared`, and put every
    dropped row into `<out>/quarantine` with its reason.

    Rows not completed or without a label are set aside before the aircraft
    match (once per input row); rows whose matched aircraft is younger than
    zero years are set aside after it (once per match).
    """
    completed = F.coalesce(is_completed(), F.lit(False))
    reason = (F.when(~completed, F.lit("not completed"))
              .when(F.col("ArrDelay").isNull(), F.lit("null label")))

    def per_batch(batch: DataFrame, _: int) -> dict[str, DataFrame]:
        tagged = batch.withColumn("reason", reason)
        early = tagged.filter(F.col("reason").isNotNull())
        # The row as it arrived goes along, for the quarantine.
        rest = tagged.filter(F.col("reason").isNull()).drop("reason").withColumn("arrived", F.struct(*FLIGHT_SCHEMA.names))
        matched = derive_scoring_columns(match_aircraft(rest, planes), SCORING_AIRCRAFT_FILLS)
        negative = matched.filter(F.col("PlaneAge") < 0)
        good = impute_constants(matched.filter(F.col("PlaneAge") >= 0), {**SCORING_NUMERIC_FILLS, **SCORING_TEXT_FILLS})
        quarantine = early.select(*FLIGHT_SCHEMA.names, "reason").unionByName(
            negative.select("arrived.*", F.lit("negative aircraft age").alias("reason")))
        return {"prepared": model_columns(good, label_type="int"), "quarantine": quarantine}

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(out, per_batch)))
    return _run(writer, available_now)


def score_stream(stream: DataFrame, planes: DataFrame, model, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Prepare and score arriving rows with a fixed model, appending them to a Parquet table."""
    prepared = scoring_rows(stream, planes)
    scored = model.transform(prepared).select(*prepared.columns, "prediction")
    return append_parquet(scored, out, checkpoint, available_now)


def missed_connection_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every connection between arriving flights of one carrier, and whether it is missed, as soon as both have arrived.

    The stream is joined with itself within the few hours that a connection
    can take. Rows may come in any order and however late, so no watermark
    lets go of earlier flights; each distinct row counts once.
    """
    legs = connecting_legs(stream)
    arrivals = legs.select("*", F.xxhash64(*FLIGHT_SCHEMA.names).alias("leg"), F.explode(onward_slots("lands")).alias("slot"))
    departures = legs.select(F.col("carrier").alias("next_carrier"), F.col("from").alias("airport"), F.col("to").alias("onward"),
                             F.col("leaves").alias("next_leaves"), F.col("DepDelay").alias("next_delay"), departure_slot("leaves").alias("next_slot"))
    wait = F.col("next_leaves") - F.col("lands")
    same = (F.col("carrier") == F.col("next_carrier")) & (F.col("to") == F.col("airport")) & (F.col("slot") == F.col("next_slot"))
    pairs = arrivals.join(departures, same & wait.between(SHORTEST, LONGEST) & (F.col("onward") != F.col("from")))
    return append_parquet(pairs.select(
        "leg", "Year", "Month", "DayofMonth", "CRSDepTime", F.col("carrier").alias("UniqueCarrier"), "FlightNum", "TailNum",
        F.col("from").alias("Origin"), F.col("to").alias("Dest"), "ArrDelay",
        (wait + F.col("next_delay") - F.col("ArrDelay") < SHORTEST).alias("missed")), out, checkpoint, available_now)


def await_all(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc

