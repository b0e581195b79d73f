"""Smaller operators: casts, category clean-up, label preparation, lookups, previews, medians."""

import pytest
from pyspark.sql import types as T

from tarmac.operators.cleaning import (
    deduplicate, filter_domain, lookup_rows, normalize_categories, prepare_label, safe_cast,
)
from tarmac.operators.impute import fit_fill_values, impute_constants, impute_median
from tarmac.operators.models import linear, param_grid
from tarmac.operators.profile import distribution_drift, preview, top_values
from tarmac.sources.files import scan_dimensions


def test_safe_cast_cleans_then_restores_types(spark):
    df = spark.createDataFrame([(" 12 ", " a "), ("12.7", "None"), ("x", "b")], "n string, s string")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())])
    assert [tuple(r) for r in safe_cast(df, schema).collect()] == [(12, "a"), (None, None), (None, "b")]


def test_category_clean_up_and_label(spark):
    df = spark.createDataFrame([(" BOEING ", " Q5", 3), ("Airbus", "Q5 ", None)],
                               "PlaneManufacturer string, UniqueCarrier string, ArrDelay int")
    out = normalize_categories(df).collect()
    assert [(r[0], r[1]) for r in out] == [("boeing", "Q5"), ("airbus", "Q5")]
    labelled = prepare_label(df)
    assert labelled.count() == 1 and labelled.schema["ArrDelay"].dataType == T.DoubleType()


def test_repeated_rows_meet_before_they_are_grouped(spark, capsys):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "a", -0.0), (None, "a", 1.5), (None, "a", 1.5), (2, None, None)], "k int, s string, x double")
    out = deduplicate(df)
    out.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a", 0.0), (2, None, None), (None, "a", 1.5)]


def test_domain_filter(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (1, -1), (None, 3)], "ArrDelay int, PlaneAge int")
    assert filter_domain(df).count() == 2
    assert filter_domain(df, allow_null=False).count() == 1


def test_lookup_and_preview(spark):
    df = spark.createDataFrame([("A", "B", 1), ("A", "C", 2), ("A", "B", 3)], "o string, d string, v int")
    assert sorted(r.v for r in lookup_rows(df, {"o": "A", "d": "B"}, ["v"]).collect()) == [1, 3]
    assert [r.v for r in preview(df, ["v"], 2, order_by=["v"]).collect()] == [1, 2]


def test_top_values_tie_break(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, None, None]], "x string")
    got = [tuple(r) for r in top_values(df, "x", 2, name="x", count_name="n").collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_median_fill_and_fit_values(spark):
    df = spark.createDataFrame([(1, 1, "x"), (2, 2, "y"), (3, 3, "y"), (4, 5, "x"), (None, None, None)],
                               "a int, b int, c string")
    filled = impute_median(df, "a", flag="was_null").collect()
    assert [(r.a, r.was_null) for r in filled][-1] == (2, True)  # lower median of 1..4
    fills = {r["column"]: r["fill_value"] for r in fit_fill_values(df, ["b"], ["a"], ["c"]).collect()}
    assert fills == {"b": "3", "a": "2", "c": "x"}  # mean 2.75 rounds to 3; tie x/y goes to x
    assert impute_constants(df, {"a": 0, "missing": 1}).filter("a = 0").count() == 1


def test_param_grid():
    grid = param_grid(linear(), {"regParam": [0.1, 0.3], "elasticNetParam": [0.0]})
    assert len(grid) == 2


def test_scan_dimensions(spark, tmp_path):
    (tmp_path / "p.csv").write_text("tailnum,year\nN1,NA\nN2, 1996\n")
    dims = scan_dimensions(spark, {"planes": str(tmp_path / "p.csv")})
    assert [tuple(r) for r in dims["planes"].collect()] == [("N1", None), ("N2", " 1996")]


def test_profiles_keep_a_row_per_column_on_empty_input(spark):
    from tarmac.operators.profile import cardinality_profile, category_power, moments
    empty = spark.createDataFrame([], "a int, b string, y double")
    m = moments(empty, ["a", "y"]).collect()
    assert [(r["column"], r["n"], r["mean"]) for r in m] == [("a", 0, None), ("y", 0, None)]
    for exact in (True, False):
        c = cardinality_profile(empty, ["a", "b"], exact=exact).collect()
        assert [(r["column"], r["distinct"], r["null_count"]) for r in c] == [("a", 0, 0), ("b", 0, 0)]
    p = category_power(empty, ["b"], "y").collect()
    assert [(r["column"], r["levels"], r["spread"]) for r in p] == [("b", 0, 0.0)]


def test_distribution_drift_against_brute_force(spark):
    old, new = [(1, "a"), (2, "a"), (2, None), (5, "b")], [(2, "a"), (3, None), (3, "c"), (9, "c"), (None, "a")]
    frames = [spark.createDataFrame(rows, "n int, t string") for rows in (old, new)]
    got = {r["feature"]: (r["drift"], r["unseen_share"]) for r in distribution_drift(*frames, ["n"], ["t"]).collect()}
    share = lambda rows, test: sum(map(test, rows)) / len(rows)
    steps = max(abs(share(old, lambda r: r[0] is not None and r[0] <= x) - share(new, lambda r: r[0] is not None and r[0] <= x)) for x in range(10))
    levels = sum(abs(share(old, lambda r: r[1] == t) - share(new, lambda r: r[1] == t)) for t in ("a", "b", "c", None)) / 2
    assert got["n"] == pytest.approx((steps, 0.8)) and got["t"] == pytest.approx((levels, 0.4))
    same = distribution_drift(frames[0], frames[0], ["n"], ["t"]).collect()
    assert all(r["drift"] == r["unseen_share"] == 0 for r in same)
