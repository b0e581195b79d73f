"""Operational reports over flight records: punctuality, delays, cancellations,
airport and aircraft activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import hour_of_hhmm, normalize_key, parse_int, safe_ratio
from tarmac.operators.cleaning import keep_completed
from tarmac.operators.enrich import bounded_broadcast
from tarmac.operators.profile import top_values
from tarmac.operators.models import regression_metrics
from tarmac.operators.punctuality import carrier_month_stats
from tarmac.plans.training import aircraft_dimension
from tarmac.sources import tables


def delay_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights per trimmed (Origin, Dest): count, mean arrival delay, share arriving 15+ minutes late."""
    f = keep_completed(tables.flights(spark, base_dir))
    late = F.when(F.col("ArrDelay").isNotNull(), (F.col("ArrDelay") >= 15).cast("double"))
    return (f.groupBy(F.trim("Origin").alias("Origin"), F.trim("Dest").alias("Dest"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("mean_arr_delay"),
                 F.avg(late).alias("late_share")))


DELAY_BY_ROUTE_SQL = """
SELECT trim(Origin) AS Origin, trim(Dest) AS Dest, count(*) AS flights,
       avg(ArrDelay) AS mean_arr_delay,
       avg(CASE WHEN ArrDelay IS NULL THEN NULL WHEN ArrDelay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share
FROM flights WHERE Cancelled = 0 AND Diverted = 0
GROUP BY 1, 2
"""


def on_time_rate_by_carrier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed carrier and month: scheduled, cancelled, diverted, arrived and on-time
    flights, and the on-time rate (arrived less than 15 minutes late / arrived)."""
    return carrier_month_stats(tables.flights(spark, base_dir))


ON_TIME_RATE_BY_CARRIER_MONTH_SQL = """
SELECT trim(UniqueCarrier) AS UniqueCarrier, Year, Month,
       count(*) AS scheduled,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted,
       count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL) AS arrived,
       count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15) AS on_time,
       CASE WHEN count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15))::DOUBLE
                 / count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL) END AS on_time_rate
FROM flights GROUP BY 1, 2, 3
"""


def cancellations_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancelled flights per trimmed carrier and reason code, with each code's share of the carrier."""
    f = tables.flights(spark, base_dir).filter(F.col("Cancelled") == 1)
    counts = (f.groupBy(F.trim("UniqueCarrier").alias("UniqueCarrier"),
                        F.trim("CancellationCode").alias("CancellationCode"))
              .agg(F.count(F.lit(1)).alias("cancelled")))
    # The window runs over the aggregated (carrier, code) rows, a handful per carrier.
    per_carrier = F.sum("cancelled").over(Window.partitionBy("UniqueCarrier"))
    return counts.withColumn("share", safe_ratio(F.col("cancelled"), per_carrier))


CANCELLATIONS_BY_CARRIER_SQL = """
SELECT UniqueCarrier, CancellationCode, cancelled,
       cancelled::DOUBLE / sum(cancelled) OVER (PARTITION BY UniqueCarrier) AS share
FROM (SELECT trim(UniqueCarrier) AS UniqueCarrier, trim(CancellationCode) AS CancellationCode,
             count(*) AS cancelled
      FROM flights WHERE Cancelled = 1 GROUP BY 1, 2)
"""


def delay_cause_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed carrier over completed flights: flights 15+ minutes late and minutes by cause."""
    f = keep_completed(tables.flights(spark, base_dir))
    causes = {"carrier_min": "CarrierDelay", "weather_min": "WeatherDelay", "nas_min": "NASDelay",
              "security_min": "SecurityDelay", "late_aircraft_min": "LateAircraftDelay"}
    return (f.groupBy(F.trim("UniqueCarrier").alias("UniqueCarrier"))
            .agg(F.count_if(F.col("ArrDelay") >= 15).alias("delayed"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in causes.items()]))


DELAY_CAUSE_TOTALS_SQL = """
SELECT trim(UniqueCarrier) AS UniqueCarrier,
       count(*) FILTER (WHERE ArrDelay >= 15) AS delayed,
       coalesce(sum(CarrierDelay), 0)::BIGINT AS carrier_min,
       coalesce(sum(WeatherDelay), 0)::BIGINT AS weather_min,
       coalesce(sum(NASDelay), 0)::BIGINT AS nas_min,
       coalesce(sum(SecurityDelay), 0)::BIGINT AS security_min,
       coalesce(sum(LateAircraftDelay), 0)::BIGINT AS late_aircraft_min
FROM flights WHERE Cancelled = 0 AND Diverted = 0 GROUP BY 1
"""


def departure_delay_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed origin and scheduled hour, over flights not cancelled: departures,
    mean departure delay and mean taxi-out time."""
    f = tables.flights(spark, base_dir).filter(F.col("Cancelled") == 0)
    return (f.groupBy(F.trim("Origin").alias("Origin"), hour_of_hhmm("CRSDepTime").alias("DepHour"))
            .agg(F.count(F.lit(1)).alias("departures"), F.avg("DepDelay").alias("mean_dep_delay"),
                 F.avg("TaxiOut").alias("mean_taxi_out")))


DEPARTURE_DELAY_BY_HOUR_SQL = """
SELECT trim(Origin) AS Origin, floor(CRSDepTime / 100)::INTEGER AS DepHour, count(*) AS departures,
       avg(DepDelay) AS mean_dep_delay, avg(TaxiOut) AS mean_taxi_out
FROM flights WHERE Cancelled = 0 GROUP BY 1, 2
"""


def delay_by_plane_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay of completed flights by aircraft age (flight year minus build year),
    matching registrations ignoring case and padding; unreadable build years are skipped."""
    f = keep_completed(tables.flights(spark, base_dir)).filter(F.col("ArrDelay").isNotNull())
    p = tables.planes(spark, base_dir).filter(F.col("year").isNotNull()) \
        .select(normalize_key("tailnum").alias("__reg"), parse_int("year").alias("__built"))
    p = bounded_broadcast(p.filter(F.col("__built").isNotNull()))
    j = f.join(p, normalize_key("TailNum") == p["__reg"], "inner")
    return (j.groupBy((F.col("Year") - F.col("__built")).cast("int").alias("PlaneAge"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("mean_arr_delay")))


DELAY_BY_PLANE_AGE_SQL = """
SELECT (f.Year - TRY_CAST(trim(p.year) AS INTEGER))::INTEGER AS PlaneAge, count(*) AS flights,
       avg(f.ArrDelay) AS mean_arr_delay
FROM flights f JOIN planes p ON upper(trim(f.TailNum)) = upper(trim(p.tailnum))
WHERE f.Cancelled = 0 AND f.Diverted = 0 AND f.ArrDelay IS NOT NULL AND p.year IS NOT NULL
  AND regexp_full_match(trim(p.year), '[+-]?[0-9]+')
GROUP BY 1
"""


def state_to_state_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights between origin and destination states: count, miles and mean delay."""
    f = keep_completed(tables.flights(spark, base_dir))
    a = tables.airports(spark, base_dir).filter(F.col("state").isNotNull())
    o = bounded_broadcast(a.select(F.col("iata").alias("__o"), F.col("state").alias("origin_state")))
    d = bounded_broadcast(a.select(F.col("iata").alias("__d"), F.col("state").alias("dest_state")))
    j = (f.join(o, F.trim("Origin") == o["__o"], "inner")
         .join(d, F.trim("Dest") == d["__d"], "inner"))
    return (j.groupBy("origin_state", "dest_state")
            .agg(F.count(F.lit(1)).alias("flights"), F.sum("Distance").cast("bigint").alias("total_miles"),
                 F.avg("ArrDelay").alias("mean_arr_delay")))


STATE_TO_STATE_FLOWS_SQL = """
SELECT o.state AS origin_state, d.state AS dest_state, count(*) AS flights,
       sum(f.Distance)::BIGINT AS total_miles, avg(f.ArrDelay) AS mean_arr_delay
FROM flights f
JOIN airports o ON trim(f.Origin) = o.iata AND o.state IS NOT NULL
JOIN airports d ON trim(f.Dest) = d.iata AND d.state IS NOT NULL
WHERE f.Cancelled = 0 AND f.Diverted = 0
GROUP BY 1, 2
"""


def daily_airport_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed origin and date: scheduled and cancelled departures and mean departure delay."""
    f = tables.flights(spark, base_dir)
    return (f.groupBy(F.trim("Origin").alias("Origin"), "Year", "Month", "DayofMonth")
            .agg(F.count(F.lit(1)).alias("scheduled"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
                 F.avg("DepDelay").alias("mean_dep_delay")))


DAILY_AIRPORT_DEPARTURES_SQL = """
SELECT trim(Origin) AS Origin, Year, Month, DayofMonth, count(*) AS scheduled,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled, avg(DepDelay) AS mean_dep_delay
FROM flights GROUP BY 1, 2, 3, 4
"""


def aircraft_daily_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registration (trimmed, upper-cased) and date, over flights not cancelled:
    flights, scheduled block minutes and miles."""
    f = tables.flights(spark, base_dir).filter((F.col("Cancelled") == 0) & F.col("TailNum").isNotNull())
    return (f.groupBy(normalize_key("TailNum").alias("registration"), "Year", "Month", "DayofMonth")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sum("CRSElapsedTime").cast("bigint").alias("scheduled_minutes"),
                 F.sum("Distance").cast("bigint").alias("miles")))


AIRCRAFT_DAILY_UTILIZATION_SQL = """
SELECT upper(trim(TailNum)) AS registration, Year, Month, DayofMonth, count(*) AS flights,
       sum(CRSElapsedTime)::BIGINT AS scheduled_minutes, sum(Distance)::BIGINT AS miles
FROM flights WHERE Cancelled = 0 AND TailNum IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def carrier_name_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trimmed carrier code flying in the data with its flight count, its listed name,
    and whether the carrier list has the code at all."""
    counts = (tables.flights(spark, base_dir).groupBy(F.trim("UniqueCarrier").alias("UniqueCarrier"))
              .agg(F.count(F.lit(1)).alias("flights")))
    c = tables.carriers(spark, base_dir).select(F.col("code").alias("__code"), "description",
                                                 F.lit(True).alias("__listed"))
    j = counts.join(bounded_broadcast(c), counts["UniqueCarrier"] == F.col("__code"), "left")
    return j.select("UniqueCarrier", "flights", "description",
                    F.coalesce(F.col("__listed"), F.lit(False)).alias("listed"))


CARRIER_NAME_COVERAGE_SQL = """
SELECT f.UniqueCarrier, f.flights, c.description, c.code IS NOT NULL AS listed
FROM (SELECT trim(UniqueCarrier) AS UniqueCarrier, count(*) AS flights FROM flights GROUP BY 1) f
LEFT JOIN carriers c ON c.code = f.UniqueCarrier
"""


def most_frequent_tail_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten registrations (trimmed, upper-cased) with the most completed flights."""
    f = keep_completed(tables.flights(spark, base_dir)).select(normalize_key("TailNum").alias("registration"))
    return top_values(f, "registration", 10, name="registration", count_name="flights")


MOST_FREQUENT_TAIL_NUMBERS_SQL = """
SELECT (row_number() OVER (ORDER BY flights DESC, registration))::INTEGER AS rank, registration, flights
FROM (SELECT upper(trim(TailNum)) AS registration, count(*) AS flights FROM flights
      WHERE Cancelled = 0 AND Diverted = 0 AND TailNum IS NOT NULL GROUP BY 1)
ORDER BY flights DESC, registration LIMIT 10
"""


def baseline_delay_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of forecasting arrival delay by departure delay, over completed flights with both."""
    f = keep_completed(tables.flights(spark, base_dir)).filter(
        F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull())
    m = regression_metrics(f.select("ArrDelay", F.col("DepDelay").cast("double").alias("prediction")))
    return m.select(F.col("rows").alias("n"), "rmse", "mae", "r2")


BASELINE_DELAY_METRICS_SQL = """
SELECT count(*) AS n, sqrt(avg((ArrDelay - DepDelay)::DOUBLE ^ 2)) AS rmse,
       avg(abs(ArrDelay - DepDelay)::DOUBLE) AS mae,
       CASE WHEN count(*) = 0 OR var_pop(ArrDelay) = 0 THEN NULL
            ELSE 1 - sum((ArrDelay - DepDelay)::DOUBLE ^ 2) / (count(*) * var_pop(ArrDelay)) END AS r2
FROM flights WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL AND DepDelay IS NOT NULL
"""


def mean_arrival_delay_by_manufacturer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay per aircraft maker (trimmed, lower-cased) over completed flights
    matched exactly by registration, for makers with more than 50 such flights."""
    f = keep_completed(tables.flights(spark, base_dir)).filter(F.col("ArrDelay").isNotNull())
    dim = bounded_broadcast(aircraft_dimension(tables.planes(spark, base_dir)))
    j = f.join(dim, f["TailNum"] == dim["tailnum"], "inner")
    return (j.groupBy(F.lower(F.trim("PlaneManufacturer")).alias("manufacturer"))
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("mean_arr_delay"))
            .filter(F.col("flights") > 50))


MEAN_ARRIVAL_DELAY_BY_MANUFACTURER_SQL = """
SELECT lower(trim(p.manufacturer)) AS manufacturer, count(*) AS flights, avg(f.ArrDelay) AS mean_arr_delay
FROM flights f JOIN planes p ON f.TailNum = p.tailnum
WHERE f.Cancelled = 0 AND f.Diverted = 0 AND f.ArrDelay IS NOT NULL
  AND p.year IS NOT NULL AND p.manufacturer IS NOT NULL
GROUP BY 1 HAVING count(*) > 50
"""


def route_delay_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed route and month: completed flights with a label, their mean arrival delay,
    the route's mean in the previous calendar month, and the change between the two
    (null when the route has no such flight in the previous month).

    The comparison looks back over the monthly aggregate, a row per month, so no
    route's flights are ever gathered in one task.
    """
    f = keep_completed(tables.flights(spark, base_dir)).filter(F.col("ArrDelay").isNotNull())
    monthly = (f.groupBy(F.trim("Origin").alias("Origin"), F.trim("Dest").alias("Dest"), "Year", "Month")
               .agg(F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("mean_arr_delay"))
               .withColumn("__m", F.col("Year") * 12 + F.col("Month") - 1))
    months = Window.partitionBy("Origin", "Dest").orderBy("__m")
    previous = F.when(F.lag("__m").over(months) == F.col("__m") - 1, F.lag("mean_arr_delay").over(months))
    return monthly.withColumn("prev_mean_arr_delay", previous).select(
        "Origin", "Dest", "Year", "Month", "flights", "mean_arr_delay", "prev_mean_arr_delay",
        (F.col("mean_arr_delay") - F.col("prev_mean_arr_delay")).alias("change"))


ROUTE_DELAY_TREND_SQL = """
WITH m AS (SELECT trim(Origin) AS Origin, trim(Dest) AS Dest, Year, Month, count(*) AS flights,
                  avg(ArrDelay) AS mean_arr_delay, Year * 12 + Month - 1 AS mi
           FROM flights WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT a.Origin, a.Dest, a.Year, a.Month, a.flights, a.mean_arr_delay, b.mean_arr_delay AS prev_mean_arr_delay,
       a.mean_arr_delay - b.mean_arr_delay AS change
FROM m a LEFT JOIN m b ON a.Origin = b.Origin AND a.Dest = b.Dest AND a.mi = b.mi + 1
"""


def delay_propagation_by_aircraft(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registration: how much of its departure delay follows from its late arrival on the leg before, that day.

    Legs are flights not cancelled, one per registration (trimmed, upper-cased;
    placeholders without a digit from 1 to 9 skipped), date and scheduled time.
    A leg inherits the smaller of its departure delay and the previous arrival
    delay where both are positive. An aircraft flies few legs a day, so the
    ordered groups stay small.
    """
    registration = F.upper(F.trim("TailNum"))
    day = ["registration", "Year", "Month", "DayofMonth"]
    legs = (tables.flights(spark, base_dir).filter((F.col("Cancelled") == 0) & registration.rlike("[1-9]"))
            .groupBy(registration.alias("registration"), *day[1:], "CRSDepTime")
            .agg(F.max("DepDelay").alias("late_off"), F.max("ArrDelay").alias("late_on")))
    before = F.lag("late_on").over(Window.partitionBy(*day).orderBy("CRSDepTime"))
    late_off = F.greatest("late_off", F.lit(0))
    pairs = legs.withColumn("before", before).filter("late_off IS NOT NULL AND before IS NOT NULL")
    totals = pairs.groupBy("registration").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(late_off).alias("delay_minutes"),
        F.sum(F.least(late_off, F.greatest("before", F.lit(0)))).alias("inherited_minutes"))
    return totals.withColumn("inherited_share", F.try_divide(F.col("inherited_minutes").cast("double"), "delay_minutes"))


DELAY_PROPAGATION_BY_AIRCRAFT_SQL = """
WITH legs AS (SELECT upper(trim(TailNum)) AS registration, Year, Month, DayofMonth, CRSDepTime,
                     max(DepDelay) AS late_off, max(ArrDelay) AS late_on
              FROM flights WHERE Cancelled = 0 AND regexp_matches(TailNum, '[1-9]') GROUP BY ALL),
pairs AS (SELECT *, lag(late_on) OVER (PARTITION BY registration, Year, Month, DayofMonth ORDER BY CRSDepTime) AS before
          FROM legs)
SELECT registration, count(*) AS legs, sum(greatest(late_off, 0))::BIGINT AS delay_minutes,
       sum(CASE WHEN late_off > 0 AND before > 0 THEN least(late_off, before) ELSE 0 END)::BIGINT AS inherited_minutes,
       CASE WHEN sum(greatest(late_off, 0)) > 0 THEN
           sum(CASE WHEN late_off > 0 AND before > 0 THEN least(late_off, before) ELSE 0 END)::DOUBLE
           / sum(greatest(late_off, 0)) END AS inherited_share
FROM pairs WHERE late_off IS NOT NULL AND before IS NOT NULL GROUP BY registration
"""


def carrier_delay_against_rivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much later each carrier arrives than the others on the same route in the same month.

    Delays are added up per carrier, route and month first, so the comparison
    within a route sees one row per carrier however busy the route is.
    """
    group = ["Origin", "Dest", "Year", "Month"]
    own = (keep_completed(tables.flights(spark, base_dir)).filter(F.col("ArrDelay").isNotNull())
           .withColumns({c: F.trim(c) for c in ("UniqueCarrier", "Origin", "Dest")})
           .groupBy("UniqueCarrier", *group).agg(F.count("*").alias("n"), F.sum("ArrDelay").alias("minutes")))
    route = Window.partitionBy(*group)
    rivals = F.sum("n").over(route) - F.col("n")
    rival_minutes = F.sum("minutes").over(route) - F.col("minutes")
    gaps = own.withColumn("gap", F.col("minutes") - F.col("n") * F.try_divide(rival_minutes.cast("double"), rivals))
    return (gaps.filter(F.col("gap").isNotNull()).groupBy("UniqueCarrier")
            .agg(F.sum("n").alias("flights"), (F.sum("gap") / F.sum("n")).alias("mean_gap")))


CARRIER_DELAY_AGAINST_RIVALS_SQL = """
WITH f AS (
    SELECT trim(UniqueCarrier) AS UniqueCarrier, trim(Origin) AS Origin, trim(Dest) AS Dest, Year, Month, ArrDelay
    FROM flights WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL),
c AS (SELECT UniqueCarrier, Origin, Dest, Year, Month, count(*) AS n, avg(ArrDelay) AS own FROM f GROUP BY ALL),
r AS (
    SELECT c.UniqueCarrier, c.Origin, c.Dest, c.Year, c.Month, any_value(c.n) AS n, any_value(c.own) AS own, avg(f.ArrDelay) AS others
    FROM c JOIN f USING (Origin, Dest, Year, Month) WHERE f.UniqueCarrier <> c.UniqueCarrier GROUP BY ALL)
SELECT UniqueCarrier, sum(n)::BIGINT AS flights, sum(n * (own - others)) / sum(n) AS mean_gap FROM r GROUP BY ALL
"""
