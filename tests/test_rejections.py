"""Flights left out of the training table, against the stage counts of its build."""

import pytest

from tarmac.queries.rejections import rejected_training_flights
from tarmac.queries.training import build_training_table, stage_row_counts
from tarmac.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_rejection_has_its_stage(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    left = {r.stage: r.rows for r in stage_row_counts(spark, base).collect()}
    rejected = rejected_training_flights(spark, base).toPandas()
    found = rejected.rejected_at.value_counts().to_dict()
    assert found.get("completed", 0) == left["raw"] - left["completed"]
    assert found.get("route_imputed", 0) == left["completed"] - left["route_imputed"]
    assert set(found) <= set(left) - {"raw"}

    # What is not rejected are the delays, routes and times that the training table holds.
    keys = ["Month", "CRSDepTime", "ArrDelay"]
    ready = set(build_training_table(spark, base).select(*keys).distinct().toPandas().astype(float).itertuples(index=False, name=None))
    raw = tables.flights(spark, base).groupBy(*keys).count().toPandas().set_index(keys)["count"]
    gone = rejected.groupby(keys, dropna=False).size()
    kept = raw.sub(gone, fill_value=0)
    kept = {tuple(map(float, k)) for k, n in kept.items() if n > 0}
    assert kept == ready
