from datetime import date

import pytest

from tarmac.queries import trips


def by_hand(rows, start, first_day):
    """Arrival (minutes since the first day) and legs per airport, by rounds over all flights in plain Python."""
    clock = lambda t: t // 100 * 60 + t % 100
    table = set()
    for r in rows:
        day = (date(r.Year, r.Month, r.DayofMonth) - first_day).days * 1440
        dep, arr = clock(r.CRSDepTime), clock(r.CRSArrTime)
        table.add((r.Origin.strip(), r.Dest.strip(), day + dep, day + arr + (1440 if dep - arr > 120 else 0)))
    best, legs = {start: (-30, 0)}, 0
    while True:
        legs, new = legs + 1, dict(best)
        for origin, dest, leaves, lands in table:
            if dest != start and origin in best and leaves >= best[origin][0] + 30 and lands < new.get(dest, (1e9, 0))[0]:
                new[dest] = (lands, legs)
        if new == best:
            return {a: v for a, v in best.items() if a != start}
        best = new


def minutes(r, first_day):
    return (r.arrival_date - first_day).days * 1440 + r.arrival_time // 100 * 60 + r.arrival_time % 100


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_busiest_airport_matches_plain_search(spark, data_dir, table):
    rows = spark.read.parquet(f"{data_dir}/{table}/flights.parquet").select(
        "Year", "Month", "DayofMonth", "CRSDepTime", "CRSArrTime", "Origin", "Dest").collect()
    first_day = min(date(r.Year, r.Month, r.DayofMonth) for r in rows)
    counts = {}
    for r in rows:
        counts[r.Origin.strip()] = counts.get(r.Origin.strip(), 0) + 1
    start = min(counts, key=lambda a: (-counts[a], a))
    got = trips.earliest_arrival_from_airport(spark, f"{data_dir}/{table}").collect()
    assert {r.airport: (minutes(r, first_day), r.legs) for r in got} == by_hand(rows, start, first_day)
