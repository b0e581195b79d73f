"""Rule-based choice of model predictors from profiling views.

The rule, applied to a cleaned training table:

* A numeric column enters when its absolute correlation with the label is
  at least `min_label_corr`, unless it is nearly collinear (|r| at least
  `max_pair_corr`) with a numeric column that enters and correlates more with
  the label.
* A categorical column enters when at least two of its levels are frequent
  (more than `min_count` rows), frequent levels hold at least `min_support`
  of its rows, and the sample deviation of their mean labels is at least
  `min_spread`, unless it follows from another column that itself enters
  (the city of an airport code).

Each column also gets its outlier view: how far its mean among Mahalanobis
outliers lies from its mean among the other rows, in standard deviations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.outliers import flag_outliers
from tarmac.operators.profile import category_power, correlation_matrix, level_stats


def choose_features(spark: SparkSession, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                    label: str, outlier_columns: Sequence[str], derived_from: Mapping[str, str],
                    min_label_corr: float = 0.01, max_pair_corr: float = 0.9, min_count: int = 50,
                    min_spread: float = 0.5, min_support: float = 0.5) -> DataFrame:
    """One row per candidate column with its profile numbers, whether it enters, and why."""
    corr = {(r["a"], r["b"]): r["r"]
            for r in correlation_matrix(df, [*numeric, label]).collect()}
    power = {r["column"]: r for r in category_power(df.filter(F.col(label).isNotNull()),
                                                     list(categorical), label, min_count).collect()}
    frequent_rows = F.sum(F.when(F.col("flights") > min_count, F.col("flights")))
    support = {r["column"]: r["share"] or 0.0 for r in
               level_stats(df.filter(F.col(label).isNotNull()), list(categorical), label).groupBy("column")
               .agg((frequent_rows / F.sum("flights")).alias("share")).collect()}
    flagged = flag_outliers(df, outlier_columns, 0.999)
    shift_aggs = []
    for i, c in enumerate([*numeric]):
        x = F.col(c).cast("double")
        shift_aggs += [F.avg(F.when(F.col("is_outlier"), x)).alias(f"o{i}"),
                       F.avg(F.when(~F.col("is_outlier"), x)).alias(f"k{i}"), F.stddev_samp(x).alias(f"s{i}")]
    shift_row = flagged.agg(*shift_aggs).first()

    def label_corr(c):
        v = corr.get((c, label))
        return None if v is None else abs(v)

    # The strongest first, so that a column only gives way to one that enters.
    rivals: dict[str, str | None] = {}
    for c in sorted(numeric, key=lambda c: -(label_corr(c) or 0)):
        if (label_corr(c) or 0) >= min_label_corr:
            rivals[c] = next((b for b, own in rivals.items() if own is None and abs(corr.get((c, b)) or 0) >= max_pair_corr), None)

    rows = []
    for i, c in enumerate(numeric):
        lc = label_corr(c)
        o, k, s = shift_row[f"o{i}"], shift_row[f"k{i}"], shift_row[f"s{i}"]
        shift = None if None in (o, k, s) or s == 0 else (o - k) / s
        if c not in rivals:
            selected, reason = False, "weak correlation with the label"
        else:
            selected = rivals[c] is None
            reason = "kept" if selected else f"collinear with {rivals[c]}"
        rows.append((c, "numeric", None, None, None, lc, shift, selected, reason))
    chosen_cats = set()
    for c in categorical:
        p = power.get(c)
        ok = (p is not None and p["kept_levels"] >= 2 and p["spread"] >= min_spread
              and support.get(c, 0.0) >= min_support)
        if ok:
            chosen_cats.add(c)
    for c in categorical:
        p = power.get(c)
        if c in chosen_cats and derived_from.get(c) in chosen_cats:
            selected, reason = False, f"follows from {derived_from[c]}"
        elif c in chosen_cats:
            selected, reason = True, "kept"
        elif p is None:
            selected, reason = False, "no levels"
        elif support.get(c, 0.0) < min_support:
            selected, reason = False, "most rows lie in rare levels"
        else:
            selected, reason = False, "little spread of mean label across frequent levels"
        rows.append((c, "categorical", None if p is None else p["levels"], None if p is None else p["kept_levels"],
                     None if p is None else p["spread"], None, None, selected, reason))
    return spark.createDataFrame(rows, "column string, kind string, levels bigint, kept_levels bigint, "
                                       "spread double, label_corr double, outlier_shift double, "
                                       "selected boolean, reason string")
