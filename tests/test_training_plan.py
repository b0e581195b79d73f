"""Training-table rules on hand-made rows."""

import numpy as np
import pytest

from tarmac.plans import training
from tarmac.queries import training as queries
from tests.oracle import duck


PRE_OUTLIER_SQL = """
WITH c AS (SELECT * FROM flights WHERE Cancelled = 0 AND Diverted = 0),
r AS (SELECT Origin, Dest, round(avg(CRSElapsedTime)) AS mean FROM c GROUP BY ALL HAVING mean IS NOT NULL),
a AS (SELECT iata, nullif(trim(city), 'None') AS city, nullif(trim(state), 'None') AS state, lat, long
      FROM airports WHERE city IS NOT NULL AND state IS NOT NULL),
d AS (SELECT DISTINCT c.Year, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, nullif(trim(UniqueCarrier), 'None') AS UniqueCarrier,
             coalesce(CRSElapsedTime, mean) AS CRSElapsedTime, ArrDelay, DepDelay, nullif(trim(c.Origin), 'None') AS Origin,
             nullif(trim(c.Dest), 'None') AS Dest, Distance, TaxiOut, c.Year - try_cast(trim(built) AS INT) AS PlaneAge,
             nullif(trim(manufacturer), 'None') AS maker, o.* EXCLUDE (iata), e.* EXCLUDE (iata)
      FROM c JOIN r ON c.Origin IS NOT DISTINCT FROM r.Origin AND c.Dest IS NOT DISTINCT FROM r.Dest
      JOIN (SELECT tailnum, manufacturer, year AS built FROM planes WHERE year IS NOT NULL AND manufacturer IS NOT NULL) p ON c.TailNum = p.tailnum
      JOIN a o ON c.Origin = o.iata JOIN a e ON c.Dest = e.iata),
k AS (SELECT * FROM d WHERE ArrDelay IS NOT NULL AND (PlaneAge IS NULL OR PlaneAge >= 0)),
f AS (SELECT * REPLACE (coalesce(PlaneAge, (SELECT quantile_disc(PlaneAge, 0.5) FROM k)) AS PlaneAge), CRSDepTime // 100 AS DepHour FROM k)
SELECT Month, DayOfWeek, DepHour, UniqueCarrier, Origin, Dest, lower(maker) AS PlaneManufacturer, DepDelay, TaxiOut, Distance, PlaneAge,
       CRSDepTime, CRSArrTime, ArrDelay, CRSElapsedTime, lat, long, lat_1, long_1
FROM f WHERE COLUMNS(['Distance', 'PlaneAge', 'CRSElapsedTime', 'DepDelay', 'TaxiOut', 'lat', 'long', 'lat_1', 'long_1', 'DepHour']) IS NOT NULL
"""


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_final_rows_match_sql_and_numpy(spark, data_dir, table):
    rows = duck(f"{data_dir}/{table}").execute(PRE_OUTLIER_SQL).df()
    measures = rows[["Distance", "PlaneAge", "CRSElapsedTime", "DepDelay", "TaxiOut", "ArrDelay", "lat", "long", "lat_1", "long_1", "DepHour"]]
    away = measures.to_numpy(float) - measures.to_numpy(float).mean(axis=0)
    distance = (away @ np.linalg.inv(np.cov(away.T)) * away).sum(axis=1)
    want = rows[distance <= 31.264134][[c for c, _ in training.MODEL_COLUMNS]]
    got = queries.build_training_table(spark, f"{data_dir}/{table}").toPandas()
    assert len(got) == len(want) > 1000
    ordered = [df.astype(object).where(df.notna(), None).astype(str).replace(r"\.0$", "", regex=True).apply(tuple, axis=1) for df in (got, want)]
    assert sorted(ordered[0]) == sorted(ordered[1])
    counts = {r["stage"]: r["rows"] for r in queries.stage_row_counts(spark, f"{data_dir}/{table}").collect()}
    assert counts["complete"] == len(rows) and counts["model_ready"] == len(want)
