"""Queries whose results are approximate, random or learned, checked by their properties
against brute-force computations over the same tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators.selection import choose_features
from tarmac.queries import enrichment, outliers, profiling, sampling, training
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rank_ok(values, v, p, n, tol):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below - tol <= p * n <= at_or_below + tol


def test_approx_cardinality_within_five_percent(spark, sf01):
    approx = {r["column"]: r for r in profiling.approx_cardinality_profile(spark, sf01).collect()}
    exact = {r["column"]: r for r in profiling.exact_cardinality_profile(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for c, r in exact.items():
        assert abs(approx[c]["approx_distinct"] - r["distinct_values"]) <= 0.05 * r["distinct_values"]
        assert approx[c]["null_count"] == r["null_count"]


def test_null_profile_reads_the_flights_once(spark, small):
    plan = profiling.null_profile_flights(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_delay_percentiles_ranks(spark, sf01):
    row = profiling.delay_percentiles(spark, sf01).first()
    values = sorted(x for (x,) in duck(sf01).execute(
        "SELECT ArrDelay FROM flights WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL").fetchall())
    n = len(values)
    assert row["n"] == n and row["min_delay"] == values[0] and row["max_delay"] == values[-1]
    ps = [("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)]
    for name, p in ps:
        assert row[name] in set(values)
        assert _rank_ok(values, row[name], p, n, 0.001 * n + 1)
    assert [row[n_] for n_, _ in ps] == sorted(row[n_] for n_, _ in ps)


def test_median_plane_age_rank(spark, sf01):
    row = enrichment.median_plane_age(spark, sf01).first()
    ages = [r["PlaneAge"] for r in enrichment.impute_plane_age_median(spark, sf01)
            .filter(~F.col("age_filled")).collect()]
    assert row["n"] == len(ages)
    assert _rank_ok(sorted(ages), row["median_age"], 0.5, len(ages), 0.001 * len(ages) + 1)


def test_mahalanobis_mean_identity_and_flags(spark, sf01):
    d2 = [r["d2"] for r in outliers.mahalanobis_scores(spark, sf01).collect()]
    n = len(d2)
    assert min(d2) >= 0 and np.mean(d2) == pytest.approx(6 * (n - 1) / n, rel=1e-6)
    summary = {r["is_outlier"]: r["rows"] for r in outliers.outlier_summary(spark, sf01).collect()}
    assert sum(summary.values()) == n
    assert outliers.remove_outliers(spark, sf01).count() == summary.get(False, 0)


def test_sample_and_split_sizes(spark, sf01):
    n = duck(sf01).execute("SELECT count(*) FROM flights WHERE Cancelled = 0 AND Diverted = 0").fetchall()[0][0]
    s = sampling.sample_flights(spark, sf01)
    assert abs(s.count() - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert s.exceptAll(training.tables.flights(spark, sf01).filter("Cancelled = 0 AND Diverted = 0")
                       .select(*s.columns)).count() == 0
    split = sampling.train_test_split(spark, sf01)
    assert split.count() == n
    assert abs(split.filter("part = 'test'").count() - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_tree_and_boosted_trees(spark, small):
    tree = training.fit_regression_tree(spark, small)
    leaves = tree.groupBy("prediction").agg(F.avg("ArrDelay").alias("m")).collect()
    assert len(leaves) <= 32
    for r in leaves:
        assert r["prediction"] == pytest.approx(r["m"], abs=1e-6)
    def rmse(df):
        return df.agg(F.sqrt(F.avg((F.col("ArrDelay") - F.col("prediction")) ** 2))).first()[0]
    sd = tree.agg(F.stddev_pop("ArrDelay")).first()[0]
    boosted = training.fit_boosted_trees(spark, small)
    assert rmse(tree) < sd
    assert rmse(boosted) < sd and rmse(boosted) <= 1.01 * rmse(tree)
    imp = training.tree_feature_importances(spark, small).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert sum(1 for r in imp if r["importance"] > 0) <= 31


def test_cross_validation_folds(spark, small):
    folds = training.cross_validate_ridge(spark, small).collect()
    n = training.build_training_table(spark, small).count()
    assert sum(r["rows"] for r in folds) == n
    for r in folds:
        assert abs(r["rows"] - n / 3) <= 4 * math.sqrt(2 * n / 9) + 1


def test_index_fill_values_and_names_against_brute_force(spark, small):
    table = training.build_training_table(spark, small).toPandas()
    index = {(r["column"], r["level"]): (r["count"], r["index"]) for r in training.index_categories(spark, small).collect()}
    for c in ("UniqueCarrier", "Origin", "Dest", "PlaneManufacturer"):
        counts = table[c].value_counts(dropna=True)
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        for i, (level, n) in enumerate(ordered):
            assert index[(c, level)] == (n, i)
        assert index[(c, None)] == (int(table[c].isna().sum()), len(ordered))
    fills = {r["column"]: r["fill_value"] for r in training.fit_fill_values(spark, small).collect()}
    for c in ("CRSArrTime", "DepDelay", "TaxiOut", "Distance"):
        mean = table[c].dropna().mean()
        assert fills[c] == str(int(math.floor(abs(mean) + 0.5)) * (1 if mean >= 0 else -1))
    ages = sorted(table["PlaneAge"].dropna())
    assert fills["PlaneAge"] == str(int(ages[math.ceil(len(ages) / 2) - 1]))
    for c in ("Origin", "UniqueCarrier"):
        counts = table[c].value_counts(dropna=True)
        assert fills[c] == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    names = [r["name"] for r in training.feature_names(spark, small).orderBy("slot").collect()]
    vectors = training.encode_feature_vectors(spark, small).select("features").first()["features"]
    assert len(names) == len(vectors) == 7 + sum(len(table[c].dropna().unique())
                                                 for c in ("UniqueCarrier", "Origin", "Dest", "PlaneManufacturer"))
    coefs = {r["feature"]: r["coefficient"] for r in training.fit_ridge_regression(spark, small).collect()}
    top = training.top_coefficients(spark, small).collect()
    assert [r["feature"] for r in top] == sorted((f for f in coefs if f != "intercept"),
                                                 key=lambda f: (-abs(coefs[f]), f))[:20]


def test_stage_counts_match_brute_force(spark, sf01):
    counts = {r["stage"]: r["rows"] for r in training.stage_row_counts(spark, sf01).collect()}
    con = duck(sf01)
    completed = "SELECT * FROM flights WHERE Cancelled = 0 AND Diverted = 0"
    routes = f"SELECT Origin, Dest FROM ({completed}) GROUP BY 1, 2 HAVING count(CRSElapsedTime) > 0"
    imputed = f"SELECT c.* FROM ({completed}) c JOIN ({routes}) r ON c.Origin = r.Origin AND c.Dest = r.Dest"
    enriched = (f"SELECT i.* FROM ({imputed}) i "
                "JOIN planes p ON i.TailNum = p.tailnum AND p.year IS NOT NULL AND p.manufacturer IS NOT NULL "
                "JOIN airports o ON i.Origin = o.iata AND o.city IS NOT NULL AND o.state IS NOT NULL "
                "JOIN airports d ON i.Dest = d.iata AND d.city IS NOT NULL AND d.state IS NOT NULL")
    want = {name: con.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
            for name, sql in [("raw", "SELECT * FROM flights"), ("completed", completed),
                              ("route_imputed", imputed), ("enriched", enriched)]}
    assert {k: counts[k] for k in want} == want
    assert counts["enriched"] >= counts["cleaned"] >= counts["complete"] >= counts["model_ready"] > 0


def test_cross_validation_error_is_that_of_a_closed_form_ridge(spark, small):
    df = training.build_training_table(spark, small)
    rows = training.encode_feature_vectors(spark, small).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["ArrDelay"] for r in rows])
    fold, errors = np.random.default_rng(1).integers(0, 3, len(y)), []
    for k in range(3):
        own, label = x[fold != k], y[fold != k]
        c = np.cov(own, rowvar=False, bias=True)
        beta = np.linalg.pinv(c + 0.1 / label.std(ddof=1) * np.diag(np.diag(c))) @ ((own - own.mean(0)) * (label - label.mean())[:, None]).mean(0)
        errors.append(np.sqrt(np.mean((label.mean() + (x[fold == k] - own.mean(0)) @ beta - y[fold == k]) ** 2)))
    got = [r["rmse"] for r in training.cross_validate_ridge(spark, small).collect()]
    assert df.count() == len(y) and np.mean(got) == pytest.approx(np.mean(errors), rel=0.05)


def test_a_column_gives_way_only_to_one_that_enters(spark):
    # a and b, and b and c, are nearly the same; a says most about the label, then b, then c.
    rng = np.random.default_rng(3)
    x, y, z = rng.normal(size=(3, 4000))
    a, b, c = x, x + 0.4 * y, x + 0.8 * y
    rows = [(*map(float, r), "l" + str(i % 2)) for i, r in enumerate(zip(a, b, c, a + 0.1 * z))]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double, level string")
    chosen = {r["column"]: r["reason"] for r in choose_features(spark, df, ["c", "b", "a"], ["level"], "label", ["a", "b"], {}).collect()}
    assert (chosen["a"], chosen["b"], chosen["c"]) == ("kept", "collinear with a", "kept")


def test_chosen_features_of_the_training_table(spark, small):
    rows = {r["column"]: r for r in training.choose_model_features(spark, small).collect()}
    assert rows["DepDelay"]["selected"] and rows["DepDelay"]["label_corr"] > 0.5
    assert {r["kind"] for r in rows.values()} == {"numeric", "categorical"} and len(rows) == 23
