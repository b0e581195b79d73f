"""Lookups of aircraft and airports onto flights, their coverage, and aircraft-age fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import asset_age, normalize_key
from tarmac.operators.enrich import enrich, enrich_roles, join_coverage as coverage
from tarmac.operators.impute import approx_quantile, fill_with, lower_median
from tarmac.operators.cleaning import keep_completed
from tarmac.plans.scoring import match_aircraft
from tarmac.plans.training import (
    AIRPORT_ROLE_COLUMNS, aircraft_dimension, airport_dimension, completed_flights, enrich_training,
)
from tarmac.sources import tables
from tarmac.sources.schema import COMPLETED_COLUMNS

_COMPLETED = ", ".join(f"f.{c}" for c in COMPLETED_COLUMNS)


def enrich_with_aircraft(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights with build year, maker and age of the aircraft, by exact registration."""
    f = completed_flights(tables.flights(spark, base_dir))
    j = enrich(f, aircraft_dimension(tables.planes(spark, base_dir)), "TailNum", "tailnum")
    return j.withColumn("PlaneAge", asset_age("Year", "PlaneYear"))


ENRICH_WITH_AIRCRAFT_SQL = f"""
SELECT {_COMPLETED}, p.year AS PlaneYear, p.manufacturer AS PlaneManufacturer,
       CASE WHEN regexp_full_match(trim(p.year), '[+-]?[0-9]+')
            THEN (f.Year - TRY_CAST(trim(p.year) AS INTEGER))::INTEGER END AS PlaneAge
FROM flights f
LEFT JOIN (SELECT * FROM planes WHERE year IS NOT NULL AND manufacturer IS NOT NULL) p ON f.TailNum = p.tailnum
WHERE f.Cancelled = 0 AND f.Diverted = 0
"""


def enrich_with_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights with city, state and coordinates of both airports, by exact code."""
    f = completed_flights(tables.flights(spark, base_dir))
    return enrich_roles(f, airport_dimension(tables.airports(spark, base_dir)), "iata",
                        {"Origin": "Origin", "Dest": "Dest"}, AIRPORT_ROLE_COLUMNS)


ENRICH_WITH_AIRPORTS_SQL = f"""
WITH a AS (SELECT * FROM airports WHERE city IS NOT NULL AND state IS NOT NULL)
SELECT {_COMPLETED}, o.city AS Origin_City, o.state AS Origin_State, o.lat AS Origin_Lat, o.long AS Origin_Long,
       d.city AS Dest_City, d.state AS Dest_State, d.lat AS Dest_Lat, d.long AS Dest_Long
FROM flights f LEFT JOIN a o ON f.Origin = o.iata LEFT JOIN a d ON f.Dest = d.iata
WHERE f.Cancelled = 0 AND f.Diverted = 0
"""


def enrich_aircraft_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """The later year's completed flights matched to aircraft ignoring case and padding."""
    f = keep_completed(tables.holdout_flights(spark, base_dir))
    j = match_aircraft(f, tables.planes(spark, base_dir))
    return j.select("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum",
                    normalize_key("TailNum").alias("TailNum"), "Origin", "Dest", "ArrDelay",
                    "PlaneYear", "PlaneManufacturer")


ENRICH_AIRCRAFT_NORMALIZED_SQL = """
SELECT f.Year, f.Month, f.DayofMonth, f.UniqueCarrier, f.FlightNum, upper(trim(f.TailNum)) AS TailNum,
       f.Origin, f.Dest, f.ArrDelay, p.year AS PlaneYear, p.manufacturer AS PlaneManufacturer
FROM holdout_flights f
LEFT JOIN (SELECT * FROM planes WHERE year IS NOT NULL AND manufacturer IS NOT NULL) p
       ON upper(trim(f.TailNum)) = upper(trim(p.tailnum))
WHERE f.Cancelled = 0 AND f.Diverted = 0
"""


def join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined completed rows without an aircraft, origin or destination match, and their share."""
    f = completed_flights(tables.flights(spark, base_dir))
    j = enrich_training(f, tables.planes(spark, base_dir), tables.airports(spark, base_dir),
                        keep_unmatched=True)
    return coverage(j, {"aircraft": "PlaneYear", "origin": "Origin_City", "destination": "Dest_City"})


JOIN_COVERAGE_SQL = """
WITH p AS (SELECT * FROM planes WHERE year IS NOT NULL AND manufacturer IS NOT NULL),
a AS (SELECT * FROM airports WHERE city IS NOT NULL AND state IS NOT NULL),
j AS (SELECT p.tailnum AS pt, o.iata AS oi, d.iata AS di FROM flights f
      LEFT JOIN p ON f.TailNum = p.tailnum LEFT JOIN a o ON f.Origin = o.iata LEFT JOIN a d ON f.Dest = d.iata
      WHERE f.Cancelled = 0 AND f.Diverted = 0),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE pt IS NULL) AS ua,
             count(*) FILTER (WHERE oi IS NULL) AS uo, count(*) FILTER (WHERE di IS NULL) AS ud FROM j)
SELECT 'aircraft' AS lookup, total, ua AS unmatched, CASE WHEN total = 0 THEN NULL ELSE ua / total END AS unmatched_share FROM t
UNION ALL SELECT 'origin', total, uo, CASE WHEN total = 0 THEN NULL ELSE uo / total END FROM t
UNION ALL SELECT 'destination', total, ud, CASE WHEN total = 0 THEN NULL ELSE ud / total END FROM t
"""


def _aged_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights inner-joined exactly to aircraft with build year and maker, with
    PlaneAge (null when unreadable), keeping null or non-negative ages."""
    f = keep_completed(tables.flights(spark, base_dir))
    j = enrich(f, aircraft_dimension(tables.planes(spark, base_dir)), "TailNum", "tailnum", how="inner")
    j = j.withColumn("PlaneAge", asset_age("Year", "PlaneYear"))
    return j.filter(F.col("PlaneAge").isNull() | (F.col("PlaneAge") >= 0))


def median_plane_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median age (rank error at most 0.001 n) of aircraft flying completed flights."""
    q = approx_quantile(_aged_flights(spark, base_dir), "PlaneAge", 0.5, rel_err=0.0001)
    return q.select(F.col("value").cast("int").alias("median_age"), "n")


def impute_plane_age_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights' aircraft ages with unknown ones filled by the lower median of the others."""
    aged = _aged_flights(spark, base_dir)
    median = lower_median(aged, "PlaneAge").first()["median"]
    out = aged.select("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "TailNum", "Origin",
                      "Dest", "PlaneAge")
    if median is None:
        return out.withColumn("age_filled", F.col("PlaneAge").isNull())
    return fill_with(out, "PlaneAge", int(median), flag="age_filled").select(
        "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest",
        "PlaneAge", "age_filled")


IMPUTE_PLANE_AGE_MEDIAN_SQL = """
WITH aged AS (
  SELECT f.Year, f.Month, f.DayofMonth, f.UniqueCarrier, f.FlightNum, f.TailNum, f.Origin, f.Dest,
         CASE WHEN regexp_full_match(trim(p.year), '[+-]?[0-9]+')
              THEN (f.Year - TRY_CAST(trim(p.year) AS INTEGER))::INTEGER END AS PlaneAge
  FROM flights f JOIN planes p ON f.TailNum = p.tailnum
  WHERE f.Cancelled = 0 AND f.Diverted = 0 AND p.year IS NOT NULL AND p.manufacturer IS NOT NULL),
kept AS (SELECT * FROM aged WHERE PlaneAge IS NULL OR PlaneAge >= 0),
hist AS (SELECT PlaneAge, count(*) AS c FROM kept WHERE PlaneAge IS NOT NULL GROUP BY 1),
cum AS (SELECT PlaneAge, sum(c) OVER (ORDER BY PlaneAge) AS cc, sum(c) OVER () AS n FROM hist),
med AS (SELECT min(PlaneAge) AS m FROM cum WHERE cc >= n / 2.0)
SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, TailNum, Origin, Dest,
       coalesce(PlaneAge, (SELECT m FROM med))::INTEGER AS PlaneAge, PlaneAge IS NULL AS age_filled
FROM kept
"""
