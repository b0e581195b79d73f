"""Small numeric helpers that run on the Spark driver over column-sized statistics.

Nothing here touches rows: inputs are means, covariances or fitted
parameters that aggregate jobs have already reduced to a few numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def _lower_gamma_regularized(a: float, x: float) -> float:
    """P(a, x), the regularised lower incomplete gamma function, by its power series
    for x < a + 1 and by a continued fraction for the upper part otherwise."""
    if x <= 0:
        return 0.0
    log_prefix = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        n = 1
        while abs(term) > abs(total) * 1e-16 and n < 10_000:
            term *= x / (a + n)
            total += term
            n += 1
        return math.exp(log_prefix) * total
    # Lentz's method for the continued fraction of Q(a, x).
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return 1.0 - math.exp(log_prefix) * h


def chi2_cdf(x: float, dof: int) -> float:
    return _lower_gamma_regularized(dof / 2.0, x / 2.0)


def chi2_quantile(p: float, dof: int) -> float:
    """Quantile of the chi-square distribution, by bisection of its distribution function."""
    if not 0 < p < 1:
        raise ValueError("p must lie strictly between 0 and 1")
    lo, hi = 0.0, max(1.0, float(dof))
    while chi2_cdf(hi, dof) < p:
        hi *= 2
    for _ in range(200):
        mid = (lo + hi) / 2
        if chi2_cdf(mid, dof) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


class SingularCovarianceError(ValueError):
    """Raised when a covariance matrix cannot be inverted."""


def whitening_matrix(cov: np.ndarray, columns: Sequence[str]) -> np.ndarray:
    """W with W S W' = I, from the Cholesky factor S = L L' (W = L^-1).

    Then (x - mu)' S^-1 (x - mu) = |W (x - mu)|^2. A constant, collinear or
    undefined column makes S singular, reported with the column names.
    """
    cov = np.asarray(cov, dtype=float)
    if not np.all(np.isfinite(cov)):
        raise SingularCovarianceError(
            f"covariance of {', '.join(columns)} is undefined (too few rows)")
    try:
        chol = np.linalg.cholesky(cov)
    except np.linalg.LinAlgError as exc:
        raise SingularCovarianceError(
            f"covariance of {', '.join(columns)} is singular") from exc
    # L_kk^2 / S_kk is the share of column k's variance not explained by the earlier
    # columns; a share at rounding level means the column is (nearly) collinear.
    unexplained = np.diag(chol) ** 2 / np.diag(cov)
    if not np.all(unexplained > 1e-10):
        raise SingularCovarianceError(f"covariance of {', '.join(columns)} is singular")
    return np.linalg.solve(chol, np.eye(len(columns)))
