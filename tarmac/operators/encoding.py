"""Feature vectors for the delay models, built from MLlib stages.

Layout of `features`: the numeric predictors, centred and divided by their
sample deviation (0 for a constant column), then one one-hot block per
categorical predictor with one slot per level seen in fitting, ordered by
falling frequency (ties by level). Null and unseen levels get the index
after the last level, whose slot is dropped, so they encode as all zeros.
One-hot blocks stay sparse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURES = "features"


def assemble_numeric(cols: Sequence[str] = NUMERIC_FEATURES, out: str = "numeric_raw") -> VectorAssembler:
    """Pack numeric columns into one vector; a null is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")


def standardize(col: str = "numeric_raw", out: str = "numeric_scaled") -> StandardScaler:
    """Centre and divide by the sample deviation; a constant column gives 0."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=True, withStd=True)


def index_categories(cols: Sequence[str] = CATEGORICAL_FEATURES) -> StringIndexer:
    """Index levels by falling frequency, ties by level; null and unseen get the last index."""
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}_idx" for c in cols], handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def one_hot(cols: Sequence[str] = CATEGORICAL_FEATURES) -> OneHotEncoder:
    """One slot per seen level; the dropped last slot is the null/unseen index, so it encodes as zeros."""
    return OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_ohe" for c in cols],
                         dropLast=True)


def feature_stages(numeric: Sequence[str] = NUMERIC_FEATURES,
                   categorical: Sequence[str] = CATEGORICAL_FEATURES,
                   out: str = FEATURES) -> list:
    """Unfitted stages: assemble and scale numerics, index and one-hot categoricals, concatenate."""
    ohe = [f"{c}_ohe" for c in categorical]
    return [
        assemble_numeric(numeric),
        standardize(),
        index_categories(categorical),
        one_hot(categorical),
        VectorAssembler(inputCols=["numeric_scaled", *ohe], outputCol=out),
    ]


def feature_pipeline(numeric: Sequence[str] = NUMERIC_FEATURES,
                     categorical: Sequence[str] = CATEGORICAL_FEATURES) -> Pipeline:
    return Pipeline(stages=feature_stages(numeric, categorical))


def fit_features(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                 categorical: Sequence[str] = CATEGORICAL_FEATURES) -> PipelineModel:
    return feature_pipeline(numeric, categorical).fit(df)


def encode(model: PipelineModel, df: DataFrame, as_array: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Apply fitted feature stages; keep the input columns plus `features`."""
    cols = list(keep) if keep is not None else df.columns
    out = model.transform(df)
    feat = vector_to_array(F.col(FEATURES)).alias(FEATURES) if as_array else F.col(FEATURES)
    return out.select(*cols, feat)


def _indexer(model: PipelineModel):
    for stage in model.stages:
        if hasattr(stage, "labelsArray"):
            return stage
        if isinstance(stage, PipelineModel):
            found = _indexer(stage)
            if found is not None:
                return found
    return None


def category_levels(model: PipelineModel) -> dict[str, list[str]]:
    """Levels of each categorical predictor, in index order."""
    idx = _indexer(model)
    return {c: list(labels) for c, labels in zip(idx.getInputCols(), idx.labelsArray)}


def slot_names(model: PipelineModel, numeric: Sequence[str] = NUMERIC_FEATURES) -> list[str]:
    """Names of the feature slots: numerics, then '<column>_ohe_<level>' per level."""
    names = list(numeric)
    for c, labels in category_levels(model).items():
        names += [f"{c}_ohe_{level}" for level in labels]
    return names


def checked_slot_names(model: PipelineModel, encoded: DataFrame,
                       numeric: Sequence[str] = NUMERIC_FEATURES) -> list[str]:
    """Slot names, checked against the vector length recorded in the column metadata."""
    names = slot_names(model, numeric)
    attrs = encoded.schema[FEATURES].metadata.get("ml_attr", {})
    size = attrs.get("num_attrs")
    if size is None:
        size = sum(len(v) for v in attrs.get("attrs", {}).values())
    if size != len(names):
        raise ValueError(f"{len(names)} slot names for a feature vector of length {size}")
    return names
