"""Physical plans: lookups broadcast, filters and columns reach the scan, no Python workers."""

import os

import pytest
from tarmac.plans.training import completed_flights, derive_features, enrich_training, impute_route_elapsed
from tarmac.queries import outliers, reports
from tarmac.sources import tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_enrichment_broadcasts_and_stays_in_the_jvm(spark, sf):
    f = completed_flights(tables.flights(spark, sf))
    df = derive_features(enrich_training(impute_route_elapsed(f), tables.planes(spark, sf),
                                         tables.airports(spark, sf)))
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 4  # route means, aircraft, origin, destination
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(reports.delay_by_route(spark, sf))
    assert "PushedFilters: [IsNotNull(Cancelled), IsNotNull(Diverted), EqualTo(Cancelled,0), EqualTo(Diverted,0)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.count(":") == 5  # Origin, Dest, ArrDelay and the two flags only


def test_outlier_score_is_a_native_expression(spark, sf):
    plan = _plan(outliers.flag_outliers(spark, sf))
    assert "EvalPython" not in plan and "Exchange" not in plan
