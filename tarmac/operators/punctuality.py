"""Punctuality counts shared by the batch report and its streaming twin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import safe_ratio


def carrier_month_stats(flights: DataFrame) -> DataFrame:
    """Per (trimmed carrier, Year, Month): scheduled, cancelled, diverted, arrived (completed
    with a label) and on-time (arrived less than 15 minutes late) flights, and the on-time
    rate. A null flag counts in no flag column. Only grouped aggregates, so it also runs
    as a streaming aggregation."""
    arrived = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & F.col("ArrDelay").isNotNull()
    counts = (flights.groupBy(F.trim("UniqueCarrier").alias("UniqueCarrier"), "Year", "Month")
              .agg(F.count(F.lit(1)).alias("scheduled"),
                   F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
                   F.count_if(F.col("Diverted") == 1).alias("diverted"),
                   F.count_if(arrived).alias("arrived"),
                   F.count_if(arrived & (F.col("ArrDelay") < 15)).alias("on_time")))
    return counts.withColumn("on_time_rate", safe_ratio(F.col("on_time"), F.col("arrived")))
