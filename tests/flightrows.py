"""Small hand-made flight, aircraft and airport tables for edge-case tests (made up for the tests)."""

from pyspark.sql import types as T

BASE = dict(Year=2007, Month=3, DayofMonth=4, DayOfWeek=3, DepTime=1005, CRSDepTime=1000, ArrTime=1210,
            CRSArrTime=1200, UniqueCarrier="Q5", FlightNum=100, TailNum="N1", ActualElapsedTime=125,
            CRSElapsedTime=120, AirTime=100, ArrDelay=10, DepDelay=5, Origin="AAA", Dest="BBB", Distance=500,
            TaxiIn=5, TaxiOut=15, Cancelled=0, CancellationCode=None, Diverted=0, CarrierDelay=0,
            WeatherDelay=0, NASDelay=0, SecurityDelay=0, LateAircraftDelay=0)

PLANES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                              ("tailnum", "type", "manufacturer", "issue_date", "model", "status",
                               "aircraft_type", "engine_type", "year")])
AIRPORTS_SCHEMA = "iata string, airport string, city string, state string, country string, lat double, long double"


def planes(spark, rows):
    """rows: (tailnum, manufacturer, year)."""
    return spark.createDataFrame([(t, None, m, None, None, None, None, None, y) for t, m, y in rows], PLANES_SCHEMA)


def airports(spark, rows):
    """rows: (iata, city, state, lat, long)."""
    return spark.createDataFrame([(i, "x", c, s, "USA", la, lo) for i, c, s, la, lo in rows], AIRPORTS_SCHEMA)
