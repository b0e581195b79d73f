"""Streaming versions of the scoring-side jobs, fed by the later year's flight files.

The source is the folder holding the tables, restricted to the later
year's files; each job runs until every file present has been processed
(an available-now trigger) and its result is read back from the table it
maintains. Rerunning resumes from the job's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.queries import reports, scoring
from tarmac.queries.training import ensure_model, model_path
from tarmac.sources import tables
from tarmac.storage import input_fingerprint, is_folder, latest_version, work_path
from tarmac.streaming import jobs
from tarmac.streaming.sources import parquet_file_stream

_VERSION = "streams-v2"
HOLDOUT_PATTERN = "holdout_flights.parquet"


def _paths(spark: SparkSession, base_dir: str, *name: str) -> tuple[str, str]:
    digest = input_fingerprint(spark, [tables.table_path(base_dir, n) for n in ("holdout_flights", "planes")],
                               _VERSION)
    root = work_path(spark, "streams", digest, *name)
    return root + "/output", root + "/checkpoint"


def _holdout_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table's files as they land, whether it is a folder of files or a single one."""
    path = tables.table_path(base_dir, "holdout_flights")
    if is_folder(spark, path):
        return parquet_file_stream(spark, path, max_files_per_trigger=100)
    return parquet_file_stream(spark, base_dir, HOLDOUT_PATTERN, max_files_per_trigger=100)


def stream_carrier_on_time_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier monthly punctuality kept current as later-year rows arrive; the latest row per group."""
    out, ckpt = _paths(spark, base_dir, "carrier_on_time")
    jobs.await_all(jobs.carrier_stats_stream(_holdout_stream(spark, base_dir), out, ckpt))
    keys = ["UniqueCarrier", "Year", "Month"]
    return jobs.latest_per_key(jobs.read_batches(spark, out + "/changes"), keys).select(
        *keys, "scheduled", "cancelled", "diverted", "arrived", "on_time", "on_time_rate")


STREAM_CARRIER_ON_TIME_STATS_SQL = reports.ON_TIME_RATE_BY_CARRIER_MONTH_SQL.replace("FROM flights", "FROM holdout_flights")


def stream_aircraft_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and share of arriving completed flights without an aircraft match."""
    out, ckpt = _paths(spark, base_dir, "aircraft_match")
    jobs.await_all(jobs.aircraft_match_stream(_holdout_stream(spark, base_dir), tables.planes(spark, base_dir),
                                              out, ckpt))
    totals = jobs.latest_per_key(jobs.read_batches(spark, out + "/totals").withColumn("__k", F.lit(1)), ["__k"])
    return totals.select("total", "unmatched",
                         F.try_divide(F.col("unmatched").cast("double"), F.col("total").cast("double"))
                         .alias("unmatched_share"))


STREAM_AIRCRAFT_MATCH_RATE_SQL = """
WITH p AS (SELECT upper(trim(tailnum)) AS k FROM planes WHERE year IS NOT NULL AND manufacturer IS NOT NULL),
j AS (SELECT p.k FROM holdout_flights f LEFT JOIN p ON upper(trim(f.TailNum)) = p.k
      WHERE f.Cancelled = 0 AND f.Diverted = 0)
SELECT count(*) AS total, count(*) FILTER (WHERE k IS NULL) AS unmatched,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE k IS NULL))::DOUBLE / count(*) END
           AS unmatched_share
FROM j
"""


def stream_prepare_scoring_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving later-year rows prepared under the scoring rules; dropped rows are kept
    aside with their reason in the job's quarantine table."""
    out, ckpt = _paths(spark, base_dir, "prepare_scoring")
    jobs.await_all(jobs.prepare_scoring_stream(_holdout_stream(spark, base_dir), tables.planes(spark, base_dir),
                                               out, ckpt))
    return jobs.read_batches(spark, out + "/prepared").drop(jobs.BATCH)


STREAM_PREPARE_SCORING_ROWS_SQL = scoring.BUILD_SCORING_TABLE_SQL


def stream_score_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving later-year rows prepared and scored with the saved delay model.

    Each saved version of the model has its own output, so a new model scores all rows anew.
    """
    model = ensure_model(spark, base_dir)
    version = latest_version(spark, model_path(spark, base_dir)).rsplit("/", 1)[-1]
    out, ckpt = _paths(spark, base_dir, "score", version)
    jobs.await_all(jobs.score_stream(_holdout_stream(spark, base_dir), tables.planes(spark, base_dir), model,
                                     out, ckpt))
    return spark.read.parquet(out)


def stream_missed_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving later-year flights whose late arrival breaks connections to their carrier's onward flights."""
    out, ckpt = _paths(spark, base_dir, "missed_connections")
    jobs.await_all(jobs.missed_connection_stream(_holdout_stream(spark, base_dir), out, ckpt))
    found = spark.read.parquet(out)
    legs = [c for c in found.columns if c != "missed"]
    return (found.groupBy(*legs).agg(F.count("*").alias("connections"), F.count_if("missed").alias("missed"))
            .filter("missed > 0").drop("leg"))


STREAM_MISSED_CONNECTIONS_SQL = """
WITH legs AS (
    SELECT *, row_number() OVER () AS leg,
           make_timestamp(Year, Month, DayofMonth, 0, 0, 0) + to_minutes(CRSDepTime // 100 * 60 + CRSDepTime % 100) AS leaves,
           make_timestamp(Year, Month, DayofMonth, 0, 0, 0) + to_minutes(CRSArrTime // 100 * 60 + CRSArrTime % 100)
               + to_days(CASE WHEN CRSArrTime < CRSDepTime THEN 1 ELSE 0 END) AS lands
    FROM (SELECT DISTINCT * FROM holdout_flights)
    WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL),
pairs AS (
    SELECT a.leg, b.leaves + to_minutes(b.DepDelay) < a.lands + to_minutes(a.ArrDelay + 30) AS late
    FROM legs a JOIN legs b ON trim(a.UniqueCarrier) = trim(b.UniqueCarrier) AND trim(a.Dest) = trim(b.Origin)
         AND trim(b.Dest) <> trim(a.Origin) AND b.leaves BETWEEN a.lands + to_minutes(30) AND a.lands + to_minutes(240))
SELECT any_value(Year) AS Year, any_value(Month), any_value(DayofMonth), any_value(CRSDepTime), any_value(trim(UniqueCarrier)), any_value(FlightNum),
       any_value(TailNum), any_value(trim(Origin)), any_value(trim(Dest)), any_value(ArrDelay), count(*) AS connections, count(*) FILTER (WHERE late) AS missed
FROM pairs JOIN legs USING (leg) GROUP BY leg HAVING count(*) FILTER (WHERE late) > 0
"""
