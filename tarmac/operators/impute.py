"""Filling missing values: group means, medians, constants and fitted fill values.

Fitting and applying are separate steps: a fit reduces the data to a few
numbers on the Spark driver; applying them is a projection or a lookup join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.enrich import bounded_broadcast


def fit_group_means(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Mean of `col` per key group, rounded half away from zero; groups without a value are absent.

    A grouped aggregate (partial sums per task, then a shuffle of one row per
    group and task) replaces an unordered window, so a hot group never lands
    whole in one task. The result is checkpointed (an action), like any fit.
    """
    means = (df.groupBy(*keys).agg(F.round(F.avg(col)).alias("__group_mean"))
             .filter(F.col("__group_mean").isNotNull()))
    # Materialised once in the shared checkpoint folder, so sizing it for a broadcast
    # and joining it do not each recompute the aggregate over the whole table.
    return means.checkpoint(eager=True)


def apply_group_means(df: DataFrame, means: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Fill nulls of `col` from fitted group means; rows of groups without a mean are dropped.

    The column becomes double. The means table has one row per group, so it
    is broadcast when its size is proven small and shuffle-joined otherwise.
    """
    right = bounded_broadcast(means.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
                                           "__group_mean"))
    # Null-safe equality: a null key is a group of its own, as in the aggregation.
    cond = [df[k].eqNullSafe(right[f"__key_{i}"]) for i, k in enumerate(keys)]
    out = df.join(right, cond, "inner")
    return out.select(*[F.coalesce(F.col(c).cast("double"), F.col("__group_mean")).alias(c) if c == col
                        else df[c] for c in df.columns])


def impute_group_mean(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Fill nulls of `col` with its group's rounded mean and drop groups with no value.

    Group keys compare exactly, so a padded or differently cased key forms
    its own group.
    """
    return apply_group_means(df, fit_group_means(df, col, keys), col, keys)


def lower_median(df: DataFrame, col: str) -> DataFrame:
    """One row (median, n): the smallest value with at least half of the non-null values
    at or below it, and their count. Exact; the aggregate keeps one counter per distinct value."""
    return df.agg(
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)").alias("median"),
        F.count(col).alias("n"))


def impute_median(df: DataFrame, col: str, flag: str | None = None) -> DataFrame:
    """Fill nulls of `col` with the lower median of its present values (unchanged when none)."""
    median = lower_median(df, col).first()["median"]
    if median is None:
        return df.withColumn(flag, F.col(col).isNull()) if flag else df
    return fill_with(df, col, median, flag)


def approx_quantile(df: DataFrame, col: str, p: float = 0.5, rel_err: float = 0.001) -> DataFrame:
    """One row (value, n): an observed value whose rank is within rel_err * n of p * n."""
    accuracy = max(1, int(round(1.0 / rel_err)))
    return df.agg(F.percentile_approx(col, p, accuracy).alias("value"), F.count(col).alias("n"))


def impute_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls from a column-to-value map, skipping columns the frame lacks."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def fill_with(df: DataFrame, col: str, value, flag: str | None = None) -> DataFrame:
    """Fill nulls of one column with a literal, optionally flagging the filled rows."""
    out = df
    if flag:
        out = out.withColumn(flag, F.col(col).isNull())
    return out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def fit_fill_values(df: DataFrame, mean_cols: Sequence[str], median_cols: Sequence[str],
                    mode_cols: Sequence[str]) -> DataFrame:
    """Fill values learned from data, as text, one row per column.

    Means are rounded half away from zero; medians are lower medians; modes
    are the most frequent non-null value, ties to the smallest in code-point
    order. All are computed in a single aggregation pass.
    """
    aggs = [F.round(F.avg(c)).cast("bigint").cast("string").alias(c) for c in mean_cols]
    aggs += [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").cast("bigint").cast("string").alias(c)
             for c in median_cols]
    aggs += [F.mode(c, deterministic=True).cast("string").alias(c) for c in mode_cols]
    wide = df.agg(*aggs)
    cols = list(mean_cols) + list(median_cols) + list(mode_cols)
    pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.select(F.expr(f"stack({len(cols)}, {pairs}) as (column, fill_value)"))
