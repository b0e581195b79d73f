"""Multivariate outliers by squared Mahalanobis distance, as native expressions.

Fitting reduces the rows to means and a sample covariance matrix in two
aggregation passes. The Spark driver factors that small matrix (S = L L') and the
score becomes a plain column expression with literal weights,
d2 = sum_k (sum_j W_kj (x_j - mu_j))^2 with W = L^-1, which stays inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.stats import chi2_quantile, whitening_matrix
from tarmac.operators.profile import covariance_stats


@dataclass(frozen=True)
class MahalanobisModel:
    columns: tuple[str, ...]
    mean: np.ndarray
    whitening: np.ndarray
    n: int

    def score(self) -> Column:
        """Column expression for d2 over the model's columns."""
        centred = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(self.columns, self.mean)]
        total = None
        for k in range(len(self.columns)):
            z = None
            for j in range(k + 1):  # W is lower triangular
                w = float(self.whitening[k, j])
                if w == 0.0:
                    continue
                term = centred[j] * F.lit(w)
                z = term if z is None else z + term
            # pow(z, 2) names z once, which halves the generated code; above 8 kB the JVM would not compile it.
            sq = F.pow(z, F.lit(2.0)) if z is not None else F.lit(0.0)
            total = sq if total is None else total + sq
        return total


def fit_mahalanobis(df: DataFrame, cols: Sequence[str]) -> MahalanobisModel:
    """Means and sample covariance over rows complete in `cols`; fails, naming the
    columns, when the covariance is singular."""
    cols = tuple(cols)
    row = covariance_stats(df, cols).first()
    p = len(cols)
    cov = np.empty((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"cov_{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    mean = np.array([np.nan if row[f"mean_{i}"] is None else row[f"mean_{i}"] for i in range(p)])
    return MahalanobisModel(cols, mean, whitening_matrix(cov, cols), int(row["n"]))


def mahalanobis_score(df: DataFrame, cols: Sequence[str], out: str = "d2",
                      model: MahalanobisModel | None = None) -> DataFrame:
    """Keep rows complete in `cols` and add their squared Mahalanobis distance."""
    complete = df.dropna(subset=list(cols))
    model = model or fit_mahalanobis(complete, cols)
    return complete.withColumn(out, model.score())


def outlier_cutoff(dof: int, p: float = 0.999) -> float:
    return chi2_quantile(p, dof)


def flag_outliers(df: DataFrame, cols: Sequence[str], p: float = 0.999, score: str = "d2",
                  flag: str = "is_outlier", model: MahalanobisModel | None = None) -> DataFrame:
    """Add d2 and a flag for d2 strictly above the chi-square p-quantile (one degree of
    freedom per column)."""
    cutoff = outlier_cutoff(len(cols), p)
    scored = mahalanobis_score(df, cols, score, model)
    return scored.withColumn(flag, F.col(score) > F.lit(cutoff))


def outlier_summary(flagged: DataFrame, flag: str = "is_outlier") -> DataFrame:
    return flagged.groupBy(flag).agg(F.count(F.lit(1)).alias("rows"))


def remove_outliers(df: DataFrame, cols: Sequence[str], p: float = 0.999,
                    model: MahalanobisModel | None = None) -> DataFrame:
    """Keep rows complete in `cols` whose d2 is at most the cut-off; one fit, no refit."""
    flagged = flag_outliers(df, cols, p, "__d2", "__outlier", model)
    return flagged.filter(~F.col("__outlier")).drop("__d2", "__outlier")
