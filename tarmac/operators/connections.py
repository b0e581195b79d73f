"""Connections between flights: which departures an arrival can reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.cleaning import deduplicate, keep_completed

# Minutes between a scheduled arrival and the departures it connects to, and those a change takes.
SHORTEST, LONGEST = 30, 240


def _minutes(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def connecting_legs(flights: DataFrame) -> DataFrame:
    """Distinct completed flights with both delays, as they came, with their trimmed carrier, origin and dest, and the
    minutes at which they were to leave and to land."""
    day = F.unix_date(F.make_date("Year", "Month", "DayofMonth"))
    flown = keep_completed(flights).filter("ArrDelay IS NOT NULL AND DepDelay IS NOT NULL")
    return (flown.dropDuplicates() if flights.isStreaming else deduplicate(flown)).withColumns({
        "carrier": F.trim("UniqueCarrier"), "from": F.trim("Origin"), "to": F.trim("Dest"),
        "leaves": day * 1440 + _minutes("CRSDepTime"),
        "lands": day * 1440 + _minutes("CRSArrTime") + F.when(F.col("CRSArrTime") < F.col("CRSDepTime"), 1440).otherwise(0)})


def departure_slot(leaves: str | Column) -> Column:
    """The span of hours in which a flight leaves, by which arrivals find it."""
    return F.floor((F.col(leaves) if isinstance(leaves, str) else leaves) / LONGEST)


def onward_slots(lands: str) -> Column:
    """The spans of hours in which flights leave that connect to an arrival."""
    return F.sequence(departure_slot(F.col(lands) + SHORTEST), departure_slot(F.col(lands) + LONGEST))
