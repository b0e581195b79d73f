"""The model-ready training table, its profiles, and the delay models fitted on it.

The table is built once per input version and stored under the shared
checkpoint folder; the queries here read it back rather than rebuilding it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import encoding, models
from tarmac.operators.impute import fit_fill_values as fill_values
from tarmac.operators.outliers import flag_outliers, outlier_summary
from tarmac.operators.profile import correlation_matrix, moments
from tarmac.plans import selection
from tarmac.plans.training import STAGES, TrainingTable, build_training_table as build, complete_rows
from tarmac.sources import tables
from tarmac.sources.contracts import validate_schema
from tarmac.sources.schema import CATEGORICAL_FEATURES, FLIGHT_SCHEMA, MODEL_COLUMNS, TRAINING_MEASURES
from tarmac.sources.files import write_parquet
from tarmac.storage import has_version, input_fingerprint, read_latest, work_path

_BUILD_LOCK = threading.Lock()
_LAYOUT_VERSION = "training-v3"


def training_location(spark: SparkSession, base_dir: str) -> TrainingTable:
    """Where the training build for these inputs (by path, size and modification time) lives."""
    names = ("flights", "planes", "airports")
    digest = input_fingerprint(spark, [tables.table_path(base_dir, n) for n in names], _LAYOUT_VERSION)
    return TrainingTable(work_path(spark, "training", digest))


def ensure_training_table(spark: SparkSession, base_dir: str) -> TrainingTable:
    """Build the training table unless a committed build of the same inputs exists."""
    loc = training_location(spark, base_dir)
    with _BUILD_LOCK:
        if not (has_version(spark, loc.model_ready) and has_version(spark, loc.stage_counts)):
            flights = tables.flights(spark, base_dir)
            validate_schema(spark, flights.schema, FLIGHT_SCHEMA, raise_on_error=True)
            build(spark, flights, tables.planes(spark, base_dir), tables.airports(spark, base_dir), loc)
    return loc


def model_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest model-ready table for these inputs, built first when there is none."""
    return read_latest(spark, ensure_training_table(spark, base_dir).model_ready)


def pre_outlier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, enriched rows with filled ages that are complete in the 11 measures."""
    return complete_rows(read_latest(spark, ensure_training_table(spark, base_dir).cleaned))


def build_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw flights and lookups to the 14-column model-ready table (label as double)."""
    return model_ready(spark, base_dir).select(*[c for c, _ in MODEL_COLUMNS])


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after each stage of the training-table build."""
    counts = read_latest(spark, ensure_training_table(spark, base_dir).stage_counts)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    return counts.orderBy(order).select("stage", "rows")


def training_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments of the 11 measures behind outlier removal, over the pre-outlier rows."""
    return moments(pre_outlier(spark, base_dir), TRAINING_MEASURES)


def training_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the 11 measures over the pre-outlier rows."""
    return correlation_matrix(pre_outlier(spark, base_dir), TRAINING_MEASURES)


def training_outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-outlier rows flagged and kept by the 11-measure Mahalanobis rule (0.999 cut-off)."""
    return outlier_summary(flag_outliers(pre_outlier(spark, base_dir), TRAINING_MEASURES, 0.999))


def fit_fill_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill values for scoring learned from the training table: rounded means, lower
    median age, and most frequent levels."""
    return fill_values(model_ready(spark, base_dir),
                       ["CRSArrTime", "CRSDepTime", "DayOfWeek", "DepDelay", "DepHour", "Distance", "Month", "TaxiOut"],
                       ["PlaneAge"], ["Origin", "Dest", "UniqueCarrier", "PlaneManufacturer"])


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index of each level of the four categorical predictors by falling frequency, plus the
    index null and unseen values receive."""
    df = model_ready(spark, base_dir)
    indexer = encoding.index_categories(CATEGORICAL_FEATURES).fit(df)
    levels = {c: list(lv) for c, lv in zip(indexer.getInputCols(), indexer.labelsArray)}
    stack = ", ".join(f"'{c}', `{c}`" for c in CATEGORICAL_FEATURES)
    counts = (df.select(F.expr(f"stack({len(CATEGORICAL_FEATURES)}, {stack}) as (column, level)"))
              .groupBy("column", "level").agg(F.count(F.lit(1)).alias("count")))
    index_rows = [(c, lvl, i) for c, lv in levels.items() for i, lvl in enumerate(lv)]
    index_rows += [(c, None, len(lv)) for c, lv in levels.items()]
    index = spark.createDataFrame(index_rows, "column string, level string, index int")
    # Level tables are as small as the category vocabularies.
    return (index.join(counts, index["column"].eqNullSafe(counts["column"])
                       & index["level"].eqNullSafe(counts["level"]), "left")
            .select(index["column"], index["level"], F.coalesce(counts["count"], F.lit(0)).alias("count"),
                    index["index"]))


def encode_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model-ready row with its feature vector as an array of doubles."""
    df = build_training_table(spark, base_dir)
    return encoding.encode(encoding.fit_features(df), df, as_array=True)


def feature_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name of every feature-vector slot; fails when names and vector length disagree."""
    df = model_ready(spark, base_dir)
    fitted = encoding.fit_features(df)
    names = encoding.checked_slot_names(fitted, fitted.transform(df.limit(1)))
    return spark.createDataFrame(list(enumerate(names)), "slot int, name string")


def _fit(spark: SparkSession, base_dir: str, estimator):
    df = build_training_table(spark, base_dir)
    return df, models.fit_pipeline(df, estimator)


def fit_ridge_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge coefficients (L2 weight 0.1 on standardised coefficients) per named slot, and the intercept."""
    df = build_training_table(spark, base_dir)
    model = models.fit_pipeline(df, models.ridge_with_sample_deviation(df.count()))
    return spark.createDataFrame(models.coefficients(model), "feature string, coefficient double")


def top_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 ridge coefficients largest in absolute value, ties by name."""
    df = build_training_table(spark, base_dir)
    model = models.fit_pipeline(df, models.ridge_with_sample_deviation(df.count()))
    return spark.createDataFrame(models.top_coefficients(model, 20),
                                 "rank int, feature string, coefficient double, abs_coefficient double")


def fit_regression_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """A depth-5 regression tree fitted on all model-ready rows, predicting each of them."""
    df, model = _fit(spark, base_dir, models.tree(max_depth=5))
    return models.predict(model, df)


def tree_feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised split-gain importance of every slot in the depth-5 regression tree."""
    _, model = _fit(spark, base_dir, models.tree(max_depth=5))
    return spark.createDataFrame(models.importances(model), "feature string, importance double")


def fit_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted regression trees (20 rounds, depth 5, step 0.1) predicting every model-ready row."""
    df, model = _fit(spark, base_dir, models.boosted(max_depth=5, max_iter=20))
    return models.predict(model, df)


def cross_validate_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and RMSE per fold of a 3-fold cross-validation of the ridge pipeline (seed 42)."""
    df = build_training_table(spark, base_dir)
    # Each fold's model is fitted on the two thirds of the rows that the others hold.
    ridge = models.ridge_with_sample_deviation(df.count() * 2 // 3)
    rows = models.cross_validate(df, ridge, k=3, seed=42)
    return spark.createDataFrame(rows, "fold int, rows bigint, rmse double")


def model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the selected delay model for these inputs is saved."""
    return training_location(spark, base_dir).root + "/delay_model"


def _selection(spark: SparkSession, df: DataFrame, fraction: float | None, save_to: str) -> DataFrame:
    board, _ = selection.train_and_select(df, models.default_candidates(), fraction=fraction, seed=42,
                                          parallelism=4, model_path=save_to)
    return board


def train_and_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated selection among ridge, two trees and boosted trees on a 20% sample
    split 80/20; the winner is refitted on the training part, tested, and saved."""
    loc = ensure_training_table(spark, base_dir)
    result = _selection(spark, read_latest(spark, loc.model_ready), 0.2, model_path(spark, base_dir))
    return spark.read.parquet(write_parquet(result, loc.root + "/selection"))


def train_and_select_full_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model selection as train_and_select over the whole model-ready table."""
    loc = ensure_training_table(spark, base_dir)
    return _selection(spark, read_latest(spark, loc.model_ready), None, loc.root + "/delay_model_full")


def ensure_model(spark: SparkSession, base_dir: str):
    """The saved selected model for these inputs, selecting one first when none is saved."""
    path = model_path(spark, base_dir)
    if not has_version(spark, path):
        train_and_select(spark, base_dir)
    return models.load_model(path)


# Columns that another one determines.
_DERIVED_FROM = {"IsWeekend": "DayOfWeek", "Origin_City": "Origin", "Origin_State": "Origin", "Dest_City": "Dest", "Dest_State": "Dest"}


def choose_model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which profiled columns enter the delay model, from label correlation, collinearity,
    level spread, cardinality and the outlier view of the cleaned training rows."""
    from tarmac.operators.selection import choose_features
    numeric = [c for c in TRAINING_MEASURES if c != "ArrDelay"]
    categorical = ["Year", "Month", "DayofMonth", "DayOfWeek", "IsWeekend", "UniqueCarrier",
                   "Origin", "Origin_City", "Origin_State", "Dest", "Dest_City", "Dest_State", "PlaneManufacturer"]
    return choose_features(spark, pre_outlier(spark, base_dir), numeric, categorical, "ArrDelay",
                           TRAINING_MEASURES, _DERIVED_FROM)
