"""Profiling aggregates: null counts, moments, correlations, quantiles,
cardinality and per-level target means.

Every report is a small long-form DataFrame. Statistics of many columns are
computed together: either one wide aggregation turned long with `stack`, or
the columns unpivoted first and aggregated per column (which keeps wide
profiles in generated code); covariances take two passes (means, then sums
of products of deviations). Partial aggregation runs on each task before one
merge, and nothing loops over columns with one job each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _stack(names: Sequence[str], value_cols: Sequence[str], out: str) -> Column:
    """stack(n, 'name', value, ...) producing (column, <out...>)."""
    return F.expr(f"stack({len(names)}, " + ", ".join(
        f"'{n}', " + ", ".join(f"`{v}`" for v in vals)
        for n, vals in zip(names, value_cols)) + f") as ({out})")


def every_column(stats: DataFrame, cols: Sequence[str], zeros: Sequence[str] = ()) -> DataFrame:
    """Per-column statistics with a row for every listed column, in list order, even when
    the input had no rows; the `zeros` columns read 0 where no row was aggregated."""
    names = stats.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, __pos int")
    # The list of column names is as small as the schema.
    out = F.broadcast(names).join(stats, "column", "left")
    fixed = {z: F.coalesce(F.col(z), F.lit(0)).cast(stats.schema[z].dataType) for z in zeros}
    return out.withColumns(fixed).orderBy("__pos").drop("__pos") if fixed else out.orderBy("__pos").drop("__pos")


def stage_counts(stages: Mapping[str, DataFrame]) -> list[tuple[str, int]]:
    """Row count after each named stage."""
    return [(name, df.count()) for name, df in stages.items()]


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column, null_count, rows) per column, in one pass; only SQL nulls count."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    return wide.select(_stack(cols, [[f"__n{i}"] for i in range(len(cols))], "column, null_count"),
                       F.col("__rows").alias("rows"))


def null_profile_by_scope(df: DataFrame, scopes: Mapping[str, Column]) -> DataFrame:
    """(scope, column, null_count, rows) for every named condition on the rows, all in one pass."""
    aggs, parts = [], []
    for i, (scope, condition) in enumerate(scopes.items()):
        aggs.append(F.count_if(condition).alias(f"__rows{i}"))
        for j, c in enumerate(df.columns):
            aggs.append(F.count_if(condition & F.col(c).isNull()).alias(f"__n{i}_{j}"))
            parts.append(f"'{scope}', '{c}', `__n{i}_{j}`, `__rows{i}`")
    return df.agg(*aggs).select(F.expr(f"stack({len(parts)}, {', '.join(parts)}) as (scope, column, null_count, rows)"))


def null_breakdown(df: DataFrame, by: str) -> DataFrame:
    """Row count per value of `by` (null is its own group)."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, n, mean, stddev, skewness, kurtosis) over each column's non-null values.

    stddev is the sample deviation; skewness and excess kurtosis use
    population moments and are null for a constant column. The columns are
    unpivoted to (column, value) so that one small set of aggregates per
    column runs in generated code, rather than one very wide aggregate.
    """
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    long = df.select(F.expr(f"stack({len(cols)}, {stack}) as (column, x)"))
    stats = long.groupBy("column").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.skewness("x").alias("skewness"), F.kurtosis("x").alias("kurtosis"))
    return every_column(stats, cols, zeros=["n"])


def covariance_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One wide row: count n, means mean_i and sample covariances cov_i_j (i <= j) over
    rows complete in all columns.

    Two passes, the numerically stable textbook method: the first finds the
    means, the second sums products of deviations from those means (as
    literals). Plain sums are far cheaper per row than running co-moment
    updates, and both passes combine partially on each task.
    """
    complete = df.dropna(subset=list(cols)).select(*[F.col(c).cast("double").alias(f"__x{i}")
                                                     for i, c in enumerate(cols)])
    first = complete.agg(F.count(F.lit(1)).alias("n"),
                         *[F.avg(f"__x{i}").alias(f"mean_{i}") for i in range(len(cols))]).first()
    n = first["n"]
    means = [first[f"mean_{i}"] for i in range(len(cols))]
    dev = [F.col(f"__x{i}") - F.lit(m if m is not None else 0.0) for i, m in enumerate(means)]
    sums = [F.sum(dev[i] * dev[j]).alias(f"s_{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    second = complete.agg(*sums)
    out = [F.lit(n).cast("bigint").alias("n")]
    out += [F.lit(m).cast("double").alias(f"mean_{i}") for i, m in enumerate(means)]
    out += [(F.col(f"s_{i}_{j}") / F.lit(n - 1)).alias(f"cov_{i}_{j}") if n > 1
            else F.lit(None).cast("double").alias(f"cov_{i}_{j}")
            for i in range(len(cols)) for j in range(i, len(cols))]
    return second.select(*out)


def _pairs_long(stats: DataFrame, cols: Sequence[str], value) -> DataFrame:
    names, values = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            names.append((a, b))
            values.append(value(min(i, j), max(i, j), i == j))
    select = [v.alias(f"__v{k}") for k, v in enumerate(values)]
    wide = stats.select(*select)
    stack = ", ".join(f"'{a}', '{b}', `__v{k}`" for k, (a, b) in enumerate(names))
    return wide.select(F.expr(f"stack({len(names)}, {stack}) as (a, b, value)"))


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(a, b, cov) for every ordered pair, sample covariance over rows complete in all columns."""
    stats = covariance_stats(df, cols)
    return _pairs_long(stats, cols, lambda i, j, d: F.col(f"cov_{i}_{j}")).withColumnRenamed("value", "cov")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(a, b, r) for every ordered pair, Pearson over rows complete in all columns.

    r is null when either column is constant or fewer than two rows remain,
    and exactly 1 on the diagonal of a varying column.
    """
    stats = covariance_stats(df, cols)

    def r(i, j, diag):
        vi, vj = F.col(f"cov_{i}_{i}"), F.col(f"cov_{j}_{j}")
        ok = (vi > 0) & (vj > 0)
        if diag:
            return F.when(ok, F.lit(1.0))
        return F.when(ok, F.col(f"cov_{i}_{j}") / F.sqrt(vi * vj))

    return _pairs_long(stats, cols, r).withColumnRenamed("value", "r")


def exact_quantile(col: str, p: float) -> Column:
    """Smallest value with at least p * n of the non-null values at or below it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def percentile_summary(df: DataFrame, col: str,
                       probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.95, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """n, exact min and max, and approximate percentiles (rank error n / accuracy), one pass."""
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    approx = F.percentile_approx(col, list(probs), accuracy)
    wide = df.agg(F.count(col).alias("n"), F.min(col).alias("min_v"), F.max(col).alias("max_v"),
                  approx.alias("__q"))
    return wide.select("n", "min_v", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)], "max_v")


def cardinality_profile(df: DataFrame, cols: Sequence[str], exact: bool = False,
                        rsd: float = 0.01) -> DataFrame:
    """(column, distinct, null_count) per column.

    Values are first unpivoted to (column, value-as-text) pairs; text is
    compared exactly and integers map to distinct decimal text. Approximate
    mode: one HyperLogLog++ sketch per column (relative standard deviation
    `rsd`) and a null count, in one pass; each task merges its rows into one
    partial sketch per column. Exact mode: pairs are deduplicated by one
    shuffle; partial aggregation collapses repeats on each task first.
    """
    cols = list(cols)
    long = unpivot_text(df, cols)
    if not exact:
        stats = long.groupBy("column").agg(F.approx_count_distinct("level", rsd).alias("distinct"),
                                           F.count_if(F.col("level").isNull()).alias("null_count"))
    else:
        per_value = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("__c"))
        stats = per_value.groupBy("column").agg(
            F.count("level").alias("distinct"),
            F.coalesce(F.sum(F.when(F.col("level").isNull(), F.col("__c"))), F.lit(0)).cast("bigint")
            .alias("null_count"))
    return every_column(stats, cols, zeros=["distinct", "null_count"])


def unpivot_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., column, level): every listed column's value as text."""
    stack = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cols)
    return df.select(*keep, F.expr(f"stack({len(cols)}, {stack}) as (column, level)"))


def target_mean_by_level(df: DataFrame, cols: Sequence[str], label: str,
                         min_count: int = 50) -> DataFrame:
    """(column, level, flights, mean) per level with more than `min_count` rows.

    Levels are values as text; null is a level of its own.
    """
    return (level_stats(df, cols, label).filter(F.col("flights") > min_count))


def level_stats(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(column, level, flights, mean_label) for every level, from one shuffle."""
    long = unpivot_text(df, cols, keep=[label])
    return long.groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(label).alias("mean_arr_delay"))


def category_power(df: DataFrame, cols: Sequence[str], label: str, min_count: int = 50) -> DataFrame:
    """Per column: level count (null counts as one), frequent-level count, and the sample
    deviation and range of the frequent levels' mean label (0 when undefined)."""
    stats = level_stats(df, cols, label)
    frequent = F.col("flights") > min_count
    kept_mean = F.when(frequent, F.col("mean_arr_delay"))
    power = stats.groupBy("column").agg(
        F.count(F.lit(1)).alias("levels"),
        F.count_if(frequent).alias("kept_levels"),
        F.coalesce(F.stddev_samp(kept_mean), F.lit(0.0)).alias("spread"),
        F.coalesce(F.max(kept_mean) - F.min(kept_mean), F.lit(0.0)).alias("delay_range"))
    return every_column(power, cols, zeros=["levels", "kept_levels", "spread", "delay_range"])


def distribution_drift(old: DataFrame, new: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """(feature, drift, unseen_share) of each column between two tables, both from 0 to 1.

    Drift is half the summed change of the levels' shares for text (null is a
    level), and the largest gap between the cumulative shares for numbers.
    unseen_share is the share of new rows whose value no old row has. Rows
    are counted per value first, so later steps handle distinct values only.
    """
    parts = [f"'{c}', cast(null as string), cast(`{c}` as double)" for c in numeric]
    parts += [f"'{c}', `{c}`, cast(null as double)" for c in text]
    stack = F.expr(f"stack({len(parts)}, {', '.join(parts)}) as (feature, level, number)")
    both = old.select(stack).withColumn("is_new", F.lit(False)).unionByName(new.select(stack).withColumn("is_new", F.lit(True)))
    counts = both.groupBy("feature", "level", "number").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    every = Window.partitionBy("feature")
    shares = counts.select("feature", "number", "old", *[
        F.coalesce(F.try_divide(F.col(c), F.sum(c).over(every)), F.lit(0.0)).alias(f"{c}_share") for c in ("old", "new")])
    gap = F.col("new_share") - F.col("old_share")
    below = F.sum(F.when(F.col("number").isNotNull(), gap)).over(every.orderBy("number"))
    drift = F.when(F.col("feature").isin(*text), F.sum(F.abs(gap)) / 2).otherwise(F.coalesce(F.max(F.abs("below")), F.lit(0.0)))
    return shares.withColumn("below", below).groupBy("feature").agg(
        drift.alias("drift"), F.sum(F.when(F.col("old") == 0, F.col("new_share")).otherwise(0.0)).alias("unseen_share"))


def box_summary(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Quartiles, fences and counts beyond the fences, over the whole column.

    Pass one computes exact quartiles; only those three numbers reach the
    driver, and pass two counts values beyond the fences as literals.
    """
    q = df.agg(exact_quantile(col, 0.25).cast("int").alias("q1"),
               exact_quantile(col, 0.5).cast("int").alias("median"),
               exact_quantile(col, 0.75).cast("int").alias("q3")).first()
    q1, median, q3 = q["q1"], q["median"], q["q3"]
    iqr = None if q1 is None else q3 - q1
    lower = None if iqr is None else float(q1 - k * iqr)
    upper = None if iqr is None else float(q3 + k * iqr)
    x = F.col(col)
    counted = df.agg(
        F.count_if(x < F.lit(lower).cast("double")).alias("below"),
        F.count_if(x > F.lit(upper).cast("double")).alias("above"))
    return counted.select(
        F.lit(q1).cast("int").alias("q1"), F.lit(median).cast("int").alias("median"),
        F.lit(q3).cast("int").alias("q3"), F.lit(iqr).cast("int").alias("iqr"),
        F.lit(lower).cast("double").alias("lower_fence"), F.lit(upper).cast("double").alias("upper_fence"),
        "below", "above")


def top_values(df: DataFrame, col: str, k: int = 10, name: str = "value",
               count_name: str = "flights") -> DataFrame:
    """The k most frequent non-null values with rank 1..k; ties by value ascending."""
    counts = (df.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias(count_name)))
    top = counts.orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k)
    w = Window.orderBy(F.col(count_name).desc(), F.col(col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      F.col(col).alias(name), count_name)


def preview(df: DataFrame, cols: Sequence[str] | None = None, n: int = 5,
            order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows; with `order_by`, a deterministic top-n (planned as a take-ordered)."""
    out = df.select(*cols) if cols else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
