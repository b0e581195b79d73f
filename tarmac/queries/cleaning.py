"""Schema checks, column audits and row-level clean-up of raw flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import (
    add_schedule_features, audit_columns, deduplicate, gather_repeats, lookup_rows, sanitize_strings,
)
from tarmac.plans.training import (
    aircraft_dimension, airport_dimension, completed_flights as completed_rows, impute_route_elapsed,
)
from tarmac.sources import tables
from tarmac.sources.contracts import describe_schema, validate_schema
from tarmac.sources.schema import FLIGHT_SCHEMA, LEAKAGE_COLUMNS, STATUS_COLUMNS


def describe_flight_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the raw flight table: position from 1, name as stored, Spark type name."""
    return describe_schema(spark, tables.flights(spark, base_dir).schema)


DESCRIBE_FLIGHT_SCHEMA_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name AS "column",
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'flights'
"""


_DUCK_TYPE = ("CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
              "WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END")

LEAKAGE_COLUMN_AUDIT_SQL = f"""
SELECT column_name AS "column",
       CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in LEAKAGE_COLUMNS)}) THEN 'leakage'
            WHEN column_name IN ({", ".join(f"'{c}'" for c in STATUS_COLUMNS)}) THEN 'status'
            ELSE 'kept' END AS role,
       column_name NOT IN ({", ".join(f"'{c}'" for c in (*LEAKAGE_COLUMNS, *STATUS_COLUMNS))}) AS kept
FROM information_schema.columns WHERE table_name = 'flights'
"""


def leakage_column_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight column classified as 'leakage', 'status' or 'kept'; fails when a forbidden
    column would survive or the kept count is not 29 - 10 - 2."""
    return audit_columns(tables.flights(spark, base_dir), expected_kept=29 - 10 - 2)


def completed_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights neither cancelled nor diverted, with the 17 columns usable before departure."""
    return completed_rows(tables.flights(spark, base_dir))


COMPLETED_FLIGHTS_SQL = """
SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier, FlightNum,
       TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut
FROM flights WHERE Cancelled = 0 AND Diverted = 0
"""


def sanitize_flight_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw flight rows with text trimmed and the placeholder 'None' turned into null."""
    return sanitize_strings(tables.flights(spark, base_dir))


_TEXT_SANITIZED = {c: f"CASE WHEN trim({c}) = 'None' THEN NULL ELSE trim({c}) END AS {c}"
                   for c in ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")}
SANITIZE_FLIGHT_TEXT_SQL = "SELECT " + ", ".join(
    _TEXT_SANITIZED.get(f.name, f.name) for f in FLIGHT_SCHEMA.fields) + " FROM flights"


def schedule_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled departure hour (2400 gives 24) and ISO weekend flag of every flight."""
    f = tables.flights(spark, base_dir).select(
        "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "UniqueCarrier", "FlightNum", "Origin", "Dest")
    return add_schedule_features(f)


SCHEDULE_FEATURES_SQL = """
SELECT Year, Month, DayofMonth, DayOfWeek, CRSDepTime, UniqueCarrier, FlightNum, Origin, Dest,
       floor(CRSDepTime / 100)::INTEGER AS DepHour,
       CASE WHEN DayOfWeek IS NULL THEN NULL WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS IsWeekend
FROM flights
"""


def deduplicate_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct flight row once (nulls equal, text exact)."""
    return deduplicate(tables.flights(spark, base_dir))


DEDUPLICATE_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights"


def duplicate_row_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows, rows repeated at least once and surplus copies of the flight table."""
    f = tables.flights(spark, base_dir)
    groups = gather_repeats(f).groupBy(*f.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return groups.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("__copies") > 1).alias("repeated_groups"),
    ).withColumn("surplus_rows", F.col("rows") - F.col("distinct_rows"))


DUPLICATE_ROW_SUMMARY_SQL = """
SELECT coalesce(sum(c), 0)::BIGINT AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE c > 1) AS repeated_groups, (coalesce(sum(c), 0) - count(*))::BIGINT AS surplus_rows
FROM (SELECT count(*) AS c FROM flights GROUP BY ALL_COLUMNS)
"""
DUPLICATE_ROW_SUMMARY_SQL = DUPLICATE_ROW_SUMMARY_SQL.replace(
    "ALL_COLUMNS", ", ".join(f.name for f in FLIGHT_SCHEMA.fields))


def impute_route_elapsed_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights with missing scheduled elapsed time filled by the route's rounded
    mean; routes that never report one are dropped."""
    return impute_route_elapsed(completed_rows(tables.flights(spark, base_dir)))


IMPUTE_ROUTE_ELAPSED_TIME_SQL = """
WITH c AS (SELECT Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, UniqueCarrier,
                  FlightNum, TailNum, CRSElapsedTime, ArrDelay, DepDelay, Origin, Dest, Distance, TaxiOut
           FROM flights WHERE Cancelled = 0 AND Diverted = 0),
m AS (SELECT Origin, Dest, round(avg(CRSElapsedTime)) AS mean_el FROM c GROUP BY 1, 2
      HAVING count(CRSElapsedTime) > 0)
SELECT c.Year, c.Month, c.DayofMonth, c.DayOfWeek, c.DepTime, c.CRSDepTime, c.CRSArrTime, c.UniqueCarrier,
       c.FlightNum, c.TailNum, coalesce(c.CRSElapsedTime::DOUBLE, m.mean_el) AS CRSElapsedTime, c.ArrDelay,
       c.DepDelay, c.Origin, c.Dest, c.Distance, c.TaxiOut
FROM c JOIN m ON c.Origin = m.Origin AND c.Dest = m.Dest
"""


def route_flights(spark: SparkSession, base_dir: str, route: tuple[str, str] | None = None) -> DataFrame:
    """Schedule of the completed flights on one route, an (Origin, Dest) pair as stored; by default the busiest."""
    flights = impute_route_elapsed_time(spark, base_dir)
    if route is None:
        busiest = flights.groupBy("Origin", "Dest").count().orderBy(F.desc("count"), "Origin", "Dest").first()
        route = (busiest["Origin"], busiest["Dest"]) if busiest else (None, None)
    return lookup_rows(flights, dict(zip(("Origin", "Dest"), route)),
                       ["Origin", "Dest", "CRSDepTime", "CRSArrTime", "CRSElapsedTime"])


ROUTE_FLIGHTS_SQL = f"""
WITH i AS ({IMPUTE_ROUTE_ELAPSED_TIME_SQL}),
r AS (SELECT Origin, Dest FROM i GROUP BY 1, 2 ORDER BY count(*) DESC, Origin, Dest LIMIT 1)
SELECT Origin, Dest, CRSDepTime, CRSArrTime, CRSElapsedTime FROM i SEMI JOIN r USING (Origin, Dest)
"""


def clean_aircraft_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aircraft rows having both a build year and a maker, as stored."""
    return aircraft_dimension(tables.planes(spark, base_dir)).select(
        "tailnum", F.col("PlaneYear").alias("year"), F.col("PlaneManufacturer").alias("manufacturer"))


CLEAN_AIRCRAFT_DIMENSION_SQL = """
SELECT tailnum, year, manufacturer FROM planes WHERE year IS NOT NULL AND manufacturer IS NOT NULL
"""


def clean_airport_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport rows having both a city and a state, as stored."""
    return airport_dimension(tables.airports(spark, base_dir))


CLEAN_AIRPORT_DIMENSION_SQL = """
SELECT iata, city, state, lat, long FROM airports WHERE city IS NOT NULL AND state IS NOT NULL
"""


VALIDATE_FLIGHT_SCHEMA_SQL = f"""
WITH expected("column", expected_type) AS (VALUES {", ".join(f"('{f.name}', '{f.dataType.simpleString()}')"
                                                           for f in FLIGHT_SCHEMA.fields)}),
actual AS (SELECT column_name, {_DUCK_TYPE} AS t FROM information_schema.columns
           WHERE table_name = 'holdout_flights')
SELECT e."column", e.expected_type, a.t AS actual_type,
       CASE WHEN a.t IS NULL THEN 'missing'
            WHEN a.t = e.expected_type OR (e.expected_type = 'int' AND a.t = 'bigint') THEN 'ok'
            ELSE 'mismatch' END AS status
FROM expected e LEFT JOIN actual a ON a.column_name = e."column"
"""


def validate_flight_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The later year's flight schema checked against the declared 29 columns; raises one
    error naming every missing or mistyped column."""
    return validate_schema(spark, tables.holdout_flights(spark, base_dir).schema, FLIGHT_SCHEMA)
