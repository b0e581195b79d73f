"""Mahalanobis scores against a NumPy computation, the chi-square cut-off, and failures."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.stats import SingularCovarianceError, chi2_quantile
from tarmac.operators.outliers import flag_outliers, mahalanobis_score, remove_outliers


def test_chi_square_quantiles():
    assert chi2_quantile(0.999, 2) == pytest.approx(13.815511, abs=1e-6)
    assert chi2_quantile(0.999, 3) == pytest.approx(16.266236, abs=1e-6)
    assert chi2_quantile(0.999, 6) == pytest.approx(22.457744, abs=1e-6)
    assert chi2_quantile(0.999, 11) == pytest.approx(31.264134, abs=1e-6)


def _frame(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) @ np.array([[2.0, 0.5, 0.0], [0.0, 1.0, 0.3], [0.0, 0.0, 0.7]])
    x[0] = [25.0, -20.0, 9.0]  # a planted outlier
    rows = [tuple(float(v) for v in r) for r in x]
    rows.append((None, 1.0, 2.0))  # incomplete rows are not scored
    return spark.createDataFrame(rows, "a double, b double, c double"), x


def test_scores_match_numpy(spark):
    df, x = _frame(spark)
    got = np.array([r["d2"] for r in mahalanobis_score(df, ["a", "b", "c"]).collect()])
    centred = x - x.mean(0)
    want = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x, rowvar=False)), centred)
    assert got.shape == want.shape
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)
    assert got.mean() == pytest.approx(3 * (len(x) - 1) / len(x))


def test_planted_outlier_is_flagged_and_removed(spark):
    df, x = _frame(spark)
    flagged = flag_outliers(df, ["a", "b", "c"])
    assert flagged.filter("a = 25.0").first()["is_outlier"]
    kept = remove_outliers(df, ["a", "b", "c"])
    assert kept.filter("a = 25.0").count() == 0
    assert kept.count() == flagged.filter("NOT is_outlier").count()


def test_removing_outliers_over_many_columns_runs_compiled(spark, capsys):
    # The JVM only interprets methods of more than 8,000 bytes.
    columns = [f"c{i}" for i in range(11)]
    df = spark.range(500).select(*[F.when(F.rand() < 0.99, F.randn(i) * 100).cast("int").alias(c) for i, c in enumerate(columns)]).checkpoint()
    remove_outliers(df, columns).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_constant_column_is_reported_by_name(spark):
    df = spark.createDataFrame([(float(i), 1.0) for i in range(10)], "a double, k double")
    with pytest.raises(SingularCovarianceError, match="a, k"):
        mahalanobis_score(df, ["a", "k"]).collect()


def test_collinear_columns_are_singular(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i) for i in range(10)], "a double, b double")
    with pytest.raises(SingularCovarianceError):
        mahalanobis_score(df, ["a", "b"]).collect()
