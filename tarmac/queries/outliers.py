"""Multivariate outliers among completed flights, over six flight measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import hour_of_hhmm
from tarmac.operators.cleaning import keep_completed
from tarmac.operators.outliers import (
    fit_mahalanobis, flag_outliers as flag, mahalanobis_score, outlier_summary as summary,
    remove_outliers as remove,
)
from tarmac.sources import tables
from tarmac.sources.schema import FLIGHT_MEASURES

ID_COLUMNS = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest")


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed flights complete in the six measures, with identifying columns."""
    f = keep_completed(tables.flights(spark, base_dir)).withColumn("DepHour", hour_of_hhmm("CRSDepTime"))
    return f.select(*ID_COLUMNS, *FLIGHT_MEASURES).dropna(subset=list(FLIGHT_MEASURES))


def mahalanobis_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared Mahalanobis distance of each scored flight from the centre of the six measures;
    fails, naming the columns, when their covariance is singular."""
    return mahalanobis_score(scored_rows(spark, base_dir), FLIGHT_MEASURES)


def flag_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored flights with d2 and whether it exceeds the 0.999 chi-square quantile (6 degrees)."""
    return flag(scored_rows(spark, base_dir), FLIGHT_MEASURES, 0.999)


def outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored flights per outlier flag."""
    return summary(flag(scored_rows(spark, base_dir), FLIGHT_MEASURES, 0.999))


def remove_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored flights that are not outliers, fitted once over all scored flights."""
    rows = scored_rows(spark, base_dir)
    return remove(rows, FLIGHT_MEASURES, 0.999, fit_mahalanobis(rows, FLIGHT_MEASURES))
