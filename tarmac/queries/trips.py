"""Trips over several flights: how soon one can get anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources import tables
from tarmac.sources.files import write_parquet
from tarmac.storage import work_path

# Minutes that a change of flights takes at least.
CHANGE = 30
# A flight that lands this many minutes before it leaves, by local clocks, lands on the next day.
TIME_ZONES = 120
# Minutes that local clocks differ by at most, anywhere.
CLOCKS = 26 * 60


def timetable(flights: DataFrame) -> DataFrame:
    """Each scheduled flight once: origin, dest, and when it leaves and lands, in local minutes since 1970."""
    clock = lambda hhmm: F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100
    day = F.unix_date(F.make_date("Year", "Month", "DayofMonth")) * 1440
    overnight = F.when(clock("CRSArrTime") < clock("CRSDepTime") - TIME_ZONES, 1440).otherwise(0)
    return flights.select(F.trim("Origin").alias("origin"), F.trim("Dest").alias("dest"), (day + clock("CRSDepTime")).alias("leaves"),
                          (day + clock("CRSArrTime") + overnight).alias("lands")).distinct()


def earliest_arrivals(flights: DataFrame, start: str, minute: int) -> DataFrame:
    """When one can be at each other airport at the earliest: airport, arrival_date, arrival_time (hhmm), legs.

    The trips begin at `start`, at `minute` (local, since 1970) or later. Round
    k finds the earliest arrivals with k flights at most, so the last round to
    improve an airport gives the fewest flights of its earliest trip. Every
    round reads the stored timetable and keeps one row per airport.
    """
    spark = flights.sparkSession
    # Flights that leave earlier, on any clock, are out of reach.
    due = timetable(flights).filter(F.col("leaves") >= minute - CLOCKS)
    table = spark.read.parquet(write_parquet(due, work_path(spark, "timetables")))
    best = spark.createDataFrame([(start, minute - CHANGE, 0)], "airport string, arrival long, legs int")
    legs = 0
    while True:
        legs += 1
        onward = table.join(best, table.origin == best.airport).filter(F.col("leaves") >= F.col("arrival") + CHANGE)
        found = onward.filter(F.col("dest") != start).groupBy(F.col("dest").alias("airport")).agg(F.min("lands").alias("arrival"))
        # Ties go to the row with fewer flights, which an earlier round has found.
        first = F.min(F.struct("arrival", "legs")).alias("first")
        best = (best.unionByName(found.withColumn("legs", F.lit(legs))).groupBy("airport").agg(first)
                .select("airport", "first.*").checkpoint())
        if best.filter(F.col("legs") == legs).isEmpty():
            break
    minutes = F.pmod("arrival", F.lit(1440))
    return best.filter(F.col("airport") != start).select(
        "airport", F.date_from_unix_date(F.floor(F.col("arrival") / 1440).cast("int")).alias("arrival_date"),
        (F.floor(minutes / 60) * 100 + minutes % 60).cast("int").alias("arrival_time"), "legs")


def earliest_arrival_from_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest arrivals from the busiest airport, leaving on the first day of the timetable."""
    flights = tables.flights(spark, base_dir)
    start = flights.groupBy(F.trim("Origin").alias("origin")).count().orderBy(F.desc("count"), "origin").first()["origin"]
    day = flights.agg(F.min(F.unix_date(F.make_date("Year", "Month", "DayofMonth")))).first()[0]
    return earliest_arrivals(flights, start, day * 1440)
