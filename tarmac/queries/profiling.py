"""Profiles of flight records and lookups: missing values, moments, correlations,
quantiles, cardinality and how mean delay varies across category levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cleaning import keep_completed
from tarmac.operators.profile import (
    box_summary, cardinality_profile, category_power as power, correlation_matrix as corr_matrix,
    covariance_matrix as cov_matrix, moments, null_breakdown, null_profile, null_profile_by_scope, percentile_summary,
    target_mean_by_level,
)
from tarmac.functions.columns import hour_of_hhmm
from tarmac.sources import tables
from tarmac.sources.schema import FLIGHT_CATEGORIES, FLIGHT_MEASURES, FLIGHT_SCHEMA, LEVEL_COLUMNS


def _completed_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    f = keep_completed(tables.flights(spark, base_dir))
    return f.withColumn("DepHour", hour_of_hhmm("CRSDepTime"))


def null_profile_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per flight column, over all rows and over flights not cancelled."""
    return null_profile_by_scope(tables.flights(spark, base_dir),
                                 {"all": F.lit(True), "not_cancelled": F.col("Cancelled") == 0})


NULL_PROFILE_FLIGHTS_SQL = " UNION ALL ".join(
    f"SELECT '{scope}' AS scope, '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) AS rows FROM flights {where}"
    for scope, where in (("all", ""), ("not_cancelled", "WHERE Cancelled = 0"))
    for c in (f.name for f in FLIGHT_SCHEMA.fields))


def null_profile_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the aircraft, airport and carrier tables."""
    parts = [null_profile(tables.read_table(spark, base_dir, t)).select(F.lit(t).alias("table"), "*")
             for t in ("planes", "airports", "carriers")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Columns of the lookup tables, in file order.
LOOKUP_COLUMNS = {
    "planes": ("tailnum", "type", "manufacturer", "issue_date", "model", "status", "aircraft_type",
               "engine_type", "year"),
    "airports": ("iata", "airport", "city", "state", "country", "lat", "long"),
    "carriers": ("code", "description"),
}
NULL_PROFILE_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(*) AS rows FROM {t}"
    for t, cols in LOOKUP_COLUMNS.items() for c in cols)


def null_label_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights not cancelled whose arrival delay is missing, by diversion flag."""
    f = tables.flights(spark, base_dir).filter((F.col("Cancelled") == 0) & F.col("ArrDelay").isNull())
    return null_breakdown(f, "Diverted")


NULL_LABEL_BREAKDOWN_SQL = """
SELECT Diverted, count(*) AS rows FROM flights WHERE Cancelled = 0 AND ArrDelay IS NULL GROUP BY 1
"""


def delay_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, skewness and excess kurtosis of each flight measure."""
    return moments(_completed_measures(spark, base_dir), FLIGHT_MEASURES)


_MEASURE_SQL = {c: ("floor(CRSDepTime / 100)" if c == "DepHour" else c) for c in FLIGHT_MEASURES}
DELAY_MOMENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
        CASE WHEN var_pop(x) > 0 THEN avg(power(x - m, 3)) / power(var_pop(x), 1.5) END AS skewness,
        CASE WHEN var_pop(x) > 0 THEN avg(power(x - m, 4)) / power(var_pop(x), 2) - 3 END AS kurtosis
        FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT ({e})::DOUBLE AS x FROM flights
              WHERE Cancelled = 0 AND Diverted = 0) WHERE x IS NOT NULL)"""
    for c, e in _MEASURE_SQL.items())


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of flight measures over complete rows."""
    return corr_matrix(_completed_measures(spark, base_dir), FLIGHT_MEASURES)


def covariance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample covariance of every ordered pair of flight measures over complete rows."""
    return cov_matrix(_completed_measures(spark, base_dir), FLIGHT_MEASURES)


_COMPLETE_MEASURES_SQL = ("SELECT " + ", ".join(f"({e})::DOUBLE AS {c}" for c, e in _MEASURE_SQL.items())
                          + " FROM flights WHERE Cancelled = 0 AND Diverted = 0 AND "
                          + " AND ".join(f"{e} IS NOT NULL" for e in _MEASURE_SQL.values()))
COVARIANCE_MATRIX_SQL = f"WITH m AS ({_COMPLETE_MEASURES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, covar_samp({a}, {b}) AS cov FROM m"
    for a in FLIGHT_MEASURES for b in FLIGHT_MEASURES)
CORRELATION_MATRIX_SQL = f"WITH m AS ({_COMPLETE_MEASURES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN "
    + ("1.0" if a == b else f"covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b}))")
    + " END AS r FROM m"
    for a in FLIGHT_MEASURES for b in FLIGHT_MEASURES)


def delay_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count, minimum and maximum of arrival delay, and approximate percentiles
    (rank error below 0.001 n)."""
    f = keep_completed(tables.flights(spark, base_dir))
    s = percentile_summary(f, "ArrDelay", accuracy=10_000)
    return s.select("n", F.col("min_v").cast("int").alias("min_delay"),
                    *[F.col(c).cast("int").alias(c) for c in ("p01", "p25", "p50", "p75", "p95", "p99")],
                    F.col("max_v").cast("int").alias("max_delay"))


def approx_cardinality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct values (HyperLogLog++, 1% deviation) and exact nulls per categorical column."""
    f = keep_completed(tables.flights(spark, base_dir))
    return cardinality_profile(f, FLIGHT_CATEGORIES, exact=False).withColumnRenamed("distinct", "approx_distinct")


def exact_cardinality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct values and nulls per categorical column over completed flights."""
    f = keep_completed(tables.flights(spark, base_dir))
    return cardinality_profile(f, FLIGHT_CATEGORIES, exact=True).withColumnRenamed("distinct", "distinct_values")


EXACT_CARDINALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT \"{c}\") AS distinct_values, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM flights WHERE Cancelled = 0 AND Diverted = 0"
    for c in FLIGHT_CATEGORIES)


def _labelled_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _completed_measures(spark, base_dir).filter(F.col("ArrDelay").isNotNull())


def mean_delay_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay and count per level of each categorical column, levels with 50+ flights."""
    return target_mean_by_level(_labelled_levels(spark, base_dir), LEVEL_COLUMNS, "ArrDelay", 50)


_LEVEL_SQL = {c: ("floor(CRSDepTime / 100)::BIGINT" if c == "DepHour" else c) for c in LEVEL_COLUMNS}
_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", ({e})::VARCHAR AS level, count(*) AS flights, avg(ArrDelay) AS mean_arr_delay "
    f"FROM flights WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL GROUP BY 2"
    for c, e in _LEVEL_SQL.items())
MEAN_DELAY_BY_LEVEL_SQL = f"SELECT * FROM ({_LEVELS_SQL}) WHERE flights > 50"


def category_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per categorical column: levels, frequent levels, and spread and range of their mean delays."""
    return power(_labelled_levels(spark, base_dir), LEVEL_COLUMNS, "ArrDelay", 50)


CATEGORY_POWER_SQL = f"""
SELECT "column", count(*) AS levels, count(*) FILTER (WHERE flights > 50) AS kept_levels,
       coalesce(stddev_samp(CASE WHEN flights > 50 THEN mean_arr_delay END), 0.0) AS spread,
       coalesce(max(CASE WHEN flights > 50 THEN mean_arr_delay END)
                - min(CASE WHEN flights > 50 THEN mean_arr_delay END), 0.0) AS delay_range
FROM ({_LEVELS_SQL}) GROUP BY 1
"""


def delay_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR fences and counts beyond them for arrival delay of completed flights."""
    f = keep_completed(tables.flights(spark, base_dir)).filter(F.col("ArrDelay").isNotNull())
    return box_summary(f, "ArrDelay", 1.5)


DELAY_BOX_SUMMARY_SQL = """
WITH v AS (SELECT ArrDelay AS x FROM flights WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL),
h AS (SELECT x, count(*) AS c FROM v GROUP BY 1),
cum AS (SELECT x, sum(c) OVER (ORDER BY x) AS cc, sum(c) OVER () AS n FROM h),
q AS (SELECT (SELECT min(x) FROM cum WHERE cc >= 0.25 * n) AS q1, (SELECT min(x) FROM cum WHERE cc >= 0.5 * n) AS median,
             (SELECT min(x) FROM cum WHERE cc >= 0.75 * n) AS q3),
f AS (SELECT q1, median, q3, q3 - q1 AS iqr, (q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_fence,
             (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence FROM q)
SELECT q1::INTEGER AS q1, median::INTEGER AS median, q3::INTEGER AS q3, iqr::INTEGER AS iqr, lower_fence, upper_fence,
       (SELECT count(*) FROM v WHERE x < lower_fence) AS below, (SELECT count(*) FROM v WHERE x > upper_fence) AS above
FROM f
"""
