"""Delay models: ridge, regression tree and boosted trees over the feature vector,
their evaluation, cross-validated selection and persistence.

Ridge is fitted by MLlib, trees from histograms (see `trees`); evaluation is one aggregation pass
computing both RMSE and R-squared, so no metric costs an extra job.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.encoding import FEATURES, feature_stages, fit_features, slot_names
from tarmac.operators.sampling import assign_folds
from tarmac.operators.trees import BoostedTrees
from tarmac.sources.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tarmac.storage import latest_version, mark_committed, new_version

log = logging.getLogger(__name__)

PREDICTION = "prediction"
INDEX_COLUMNS = [f"{c}_idx" for c in CATEGORICAL_FEATURES]


def linear(label: str = "ArrDelay", reg: float = 0.1, l1: float = 0.0) -> LinearRegression:
    """Elastic-net regression used as ridge (l1 = 0), with intercept and internal standardisation."""
    return LinearRegression(featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION,
                            regParam=reg, elasticNetParam=l1, standardization=True, fitIntercept=True)


def ridge_with_sample_deviation(n: int, label: str = "ArrDelay", reg: float = 0.1) -> LinearRegression:
    """Ridge whose penalty is reg / s * diag(C), s being the label's sample deviation.

    MLlib scales the penalty by the label's population deviation; over n rows
    that equals a regularisation of reg * sqrt((n - 1) / n) against the sample one.
    """
    scale = ((n - 1) / n) ** 0.5 if n > 1 else 1.0
    return linear(label, reg * scale, 0.0)


def tree(label: str = "ArrDelay", max_depth: int = 5) -> BoostedTrees:
    return boosted(label, max_depth, 1)


def boosted(label: str = "ArrDelay", max_depth: int = 5, max_iter: int = 20, step: float = 0.1) -> BoostedTrees:
    """Boosted trees under squared loss; nothing in them is drawn at random."""
    return BoostedTrees(numericCols=list(NUMERIC_FEATURES), indexCols=INDEX_COLUMNS, labelCol=label, predictionCol=PREDICTION,
                        maxDepth=max_depth, maxIter=max_iter, stepSize=step)


def model_pipeline(estimator) -> Pipeline:
    """Feature stages followed by the estimator, so every fit refits the preprocessing."""
    return Pipeline(stages=[*feature_stages(), estimator])


def fit_pipeline(df: DataFrame, estimator) -> PipelineModel:
    return model_pipeline(estimator).fit(df)


def regression_metrics(scored: DataFrame, label: str = "ArrDelay", prediction: str = PREDICTION) -> DataFrame:
    """One row (rows, rmse, r2, mae) in one pass; r2 is null when the label is constant."""
    y = F.col(label).cast("double")
    e = y - F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.count(F.lit(1)) * F.var_pop(y))).alias("r2"),
        F.avg(F.abs(e)).alias("mae"))


def rmse(scored: DataFrame, label: str = "ArrDelay") -> float:
    return regression_metrics(scored, label).first()["rmse"]


def r2(scored: DataFrame, label: str = "ArrDelay") -> float | None:
    return regression_metrics(scored, label).first()["r2"]


def param_grid(estimator, axes: dict[str, list]) -> list:
    """Cartesian grid of parameter maps, e.g. {"maxDepth": [5, 8]}."""
    builder = ParamGridBuilder()
    for name, values in axes.items():
        builder = builder.addGrid(estimator.getParam(name), values)
    return builder.build()


def top_coefficients(model: PipelineModel, k: int = 20) -> list[tuple[int, str, float, float]]:
    """(rank, slot, coefficient, |coefficient|) of the k largest coefficients, ties by name."""
    coefs = [(n, c) for n, c in coefficients(model) if n != "intercept"]
    ranked = sorted(coefs, key=lambda nc: (-abs(nc[1]), nc[0]))[:k]
    return [(i + 1, n, c, abs(c)) for i, (n, c) in enumerate(ranked)]


def final_stage(model: PipelineModel):
    return model.stages[-1]


def features_model(model: PipelineModel) -> PipelineModel:
    """The fitted feature stages of a model pipeline."""
    return PipelineModel(stages=model.stages[:-1])


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(slot name, coefficient) of a fitted linear pipeline, plus ('intercept', b)."""
    lr = final_stage(model)
    names = slot_names(features_model(model))
    coef = lr.coefficients.toArray()
    if len(coef) != len(names):
        raise ValueError(f"{len(names)} slot names for {len(coef)} coefficients")
    return [*zip(names, map(float, coef)), ("intercept", float(lr.intercept))]


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(slot name, importance) of a fitted tree or boosted-trees pipeline."""
    est = final_stage(model)
    names = slot_names(features_model(model))
    imp = est.featureImportances.toArray()
    if len(imp) != len(names):
        raise ValueError(f"{len(names)} slot names for {len(imp)} importances")
    return list(zip(names, map(float, imp)))


def _fit_each(estimator, tables: Sequence[DataFrame], at_once: int) -> list:
    """The estimator fitted on each of the tables."""
    if isinstance(estimator, BoostedTrees):
        return estimator.fit_each(tables)
    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        return list(pool.map(estimator.fit, tables))


def _fold_scores(folded: DataFrame, estimators: Sequence, k: int, label: str, parallelism: int,
                 at_once: int) -> list[list[tuple[int, int, float]] | Exception]:
    """For every estimator its (fold, rows, rmse) in each of the folds 1..k of a frame with a
    `fold` column, or the error that stopped it.

    The features are fitted once per fold, on the other folds, for all
    estimators. `at_once` estimators, and `parallelism` folds of each, run at
    a time; trees grow in all folds together.
    """
    def split(fold: int) -> tuple[DataFrame, DataFrame]:
        held = F.col("fold") == fold
        features = fit_features(folded.filter(~held).drop("fold"))
        return features.transform(folded.filter(~held)), features.transform(folded.filter(held))

    def score(estimator) -> list[tuple[int, int, float]] | Exception:
        start = time.perf_counter()
        try:
            fitted = _fit_each(estimator, [train for train, _ in parts], parallelism)
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                found = list(pool.map(lambda model, part: regression_metrics(model.transform(part[1]), label).first(), fitted, parts))
        except Exception as exc:  # one failing estimator must not stop the others
            return exc
        log.info("%s, %s folds: %.1f s", type(estimator).__name__, k, time.perf_counter() - start)
        return [(fold, int(m["rows"]), m["rmse"]) for fold, m in enumerate(found, 1)]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(split, range(1, k + 1)))
    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        return list(pool.map(score, estimators))


def cross_validate(df: DataFrame, estimator, k: int = 3, seed: int = 42,
                   label: str = "ArrDelay", parallelism: int = 3,
                   key: Sequence[str] | None = None) -> list[tuple[int, int, float]]:
    """(fold, rows, rmse) per fold: the pipeline is refitted on the other folds each time.

    Folds are drawn once and persisted (by a seeded hash of `key` when given,
    so they do not depend on the layout); up to `parallelism` folds are
    fitted at once from separate driver threads.
    """
    folded = assign_folds(df, k, seed, key=key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores, = _fold_scores(folded, [estimator], k, label, parallelism, 1)
    finally:
        folded.unpersist()
    if isinstance(scores, Exception):
        raise scores
    return scores


def tune(df: DataFrame, estimator, grid: list | None = None, folds: int = 3, seed: int = 42,
         parallelism: int = 2, label: str = "ArrDelay", fold_col: str | None = None) -> CrossValidatorModel:
    """MLlib cross-validation of the feature pipeline plus `estimator` over a parameter grid
    (see `param_grid`); fitted grid points run `parallelism` at a time. With `fold_col`
    (integer fold numbers in the frame) the folds are fixed rather than drawn."""
    cv = CrossValidator(estimator=model_pipeline(estimator), estimatorParamMaps=grid or ParamGridBuilder().build(),
                        evaluator=RegressionEvaluator(labelCol=label, predictionCol=PREDICTION, metricName="rmse"),
                        numFolds=folds, seed=seed, parallelism=parallelism)
    if fold_col:
        cv = cv.setFoldCol(fold_col)
    return cv.fit(df)


@dataclass
class Candidate:
    family: str
    estimator: object
    max_depth: int | None = None
    max_iter: int | None = None
    reg_param: float | None = None


def default_candidates(label: str = "ArrDelay") -> list[Candidate]:
    """Ridge (0.1, no L1), trees of depth 5 and 8, boosted trees (depth 5, 20 rounds)."""
    return [
        Candidate("linear", linear(label, 0.1, 0.0), reg_param=0.1),
        Candidate("tree", tree(label, 5), max_depth=5),
        Candidate("tree", tree(label, 8), max_depth=8),
        Candidate("boosted_trees", boosted(label, 5, 20), max_depth=5, max_iter=20),
    ]


@dataclass
class Selection:
    rows: list[tuple] = field(default_factory=list)
    best_model: object = None
    best_index: int | None = None


def select_model(train: DataFrame, test: DataFrame, candidates: Sequence[Candidate],
                 folds: int = 3, seed: int = 42, parallelism: int = 2,
                 label: str = "ArrDelay") -> Selection:
    """Cross-validate each candidate on `train`, pick the lowest mean RMSE over the folds
    (earlier candidates win ties), refit the winner on all of `train` and measure it on
    `test`.

    Folds are drawn, and their features fitted, once for all candidates. Up to
    `parallelism` candidates are trained at once in every fold, all from
    driver threads whose Spark jobs share the cluster; only the winner is
    refitted. A failing candidate is logged and recorded with a null score;
    when every candidate fails, the selection raises. Each fit is timed.
    """
    folded = assign_folds(train, folds, seed).persist(StorageLevel.MEMORY_AND_DISK)

    try:
        by_candidate = _fold_scores(folded, [c.estimator for c in candidates], folds, label, folds, parallelism)
    finally:
        folded.unpersist()
    scores: list[float | None] = []
    for cand, own in zip(candidates, by_candidate):
        failed = isinstance(own, Exception)
        if failed:
            log.warning("candidate %s (depth %s) failed: %s", cand.family, cand.max_depth, own)
        scores.append(None if failed else sum(r[2] for r in own) / folds)
    ok = [i for i, sc in enumerate(scores) if sc is not None]
    if not ok:
        raise RuntimeError("every candidate model failed to train")
    best = min(ok, key=lambda i: (scores[i], i))
    best_model = fit_pipeline(train, candidates[best].estimator)
    m = regression_metrics(best_model.transform(test), label).first()
    sel = Selection(best_model=best_model, best_index=best)
    for i, cand in enumerate(candidates):
        chosen = i == best
        sel.rows.append((cand.family, cand.max_depth, cand.max_iter, cand.reg_param, scores[i], chosen,
                         m["rmse"] if chosen else None, m["r2"] if chosen else None))
    return sel


SELECTION_SCHEMA = ("family string, max_depth int, max_iter int, reg_param double, cv_rmse double, "
                    "selected boolean, test_rmse double, test_r2 double")


def save_model(model, path: str) -> str:
    """Save a fitted model as a new version under `path` (earlier versions are kept, not
    deleted) and return its folder; `load_model(path)` then loads this one."""
    version = new_version(path)
    model.write().save(version)
    mark_committed(SparkSession.getActiveSession(), version)
    return version


def load_model(path: str) -> PipelineModel:
    """Load the newest saved version under `path` (or the model saved at `path` itself):
    a cross-validated model's best model, or a plain pipeline model.

    The saved metadata names the model class, so the right reader is picked
    without a failed attempt.
    """
    spark = SparkSession.getActiveSession()
    path = latest_version(spark, path) or path
    meta = DefaultParamsReader.loadMetadata(path, spark.sparkContext)
    if meta["class"].endswith("CrossValidatorModel"):
        return CrossValidatorModel.load(path).bestModel
    return PipelineModel.load(path)


def predict(model, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    cols = list(keep) if keep is not None else df.columns
    return model.transform(df).select(*cols, F.col(PREDICTION).alias(PREDICTION))
