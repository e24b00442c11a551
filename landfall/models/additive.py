"""Linear models on categorical features, trained with MLlib and scored with lookup joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import scratch
from landfall.frames import create_local_df, union_all
from landfall.operators.joins import lookup

_FIT_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 30, "tol": 1e-4}


@dataclass(frozen=True)
class AdditiveModel:
    """A model with one or more scores, each an intercept plus one category effect per feature.

    Every category seen in training has its own coefficients. Null is treated as a category.
    """

    intercepts: Sequence[float]
    effects: Mapping[str, Mapping[str, Sequence[float]]]

    def with_scores(self, df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
        """Add one column per score. Categories not seen in training contribute zero."""
        scores = dict(zip(score_cols, map(F.lit, self.intercepts), strict=True))
        joined = df
        for feature, effects in self.effects.items():
            join_key, effect_cols = f"{feature}_category", {
                name: f"{feature}_on_{name}" for name in score_cols
            }
            effects_df = create_local_df(
                df.sparkSession,
                {join_key: "string", **dict.fromkeys(effect_cols.values(), "double")},
                [(category, *values) for category, values in effects.items()],
            )
            joined = lookup(
                joined, effects_df, _to_category(feature) == F.col(join_key), "left"
            )
            scores = {
                name: scores[name] + F.coalesce(effect_cols[name], F.lit(0.0))
                for name in score_cols
            }
        return joined.select(
            *df.columns, *(scores[name].alias(name) for name in score_cols)
        )


def fit_linear(profiles: DataFrame, features: Sequence[str]) -> AdditiveModel:
    """Fit a weighted linear regression to profiles with `label` and `weight` columns."""
    pipeline = _fit_pipeline(
        LinearRegression(solver="l-bfgs", **_FIT_PARAMS), profiles, features, classes=1
    )
    model = pipeline.stages[-1]
    return _to_additive_model(
        pipeline, features, [model.intercept], model.coefficients.toArray()[None]
    )


def fit_multinomial(
    profiles: DataFrame, features: Sequence[str], classes: int
) -> AdditiveModel:
    """Fit a weighted logistic regression on a zero-based `label`, with one score per class."""
    estimator = LogisticRegression(family="multinomial", **_FIT_PARAMS)
    pipeline = _fit_pipeline(estimator, profiles, features, classes)
    model = pipeline.stages[-1]
    intercepts = model.interceptVector.toArray().tolist()
    return _to_additive_model(
        pipeline, features, intercepts, model.coefficientMatrix.toArray()
    )


def _to_category(feature: str) -> Column:
    return F.coalesce(F.col(feature).cast("string"), F.lit("null"))


def _fit_pipeline(
    estimator: Predictor, profiles: DataFrame, features: Sequence[str], classes: int
) -> PipelineModel:
    """Fit the pipeline to the profiles plus one row with null features per class.

    The extra rows ensure that fitting succeeds and covers every class, even with no labelled data.
    """
    priors = create_local_df(
        profiles.sparkSession,
        {"label": "double", "weight": "bigint"},
        [(float(label), 1) for label in range(classes)],
    )
    train_df = union_all([profiles, priors]).select(
        "label", "weight", *(_to_category(name).alias(name) for name in features)
    )
    index_cols, encoded_cols = (
        [f"{name}_{suffix}" for name in features] for suffix in ("slot", "encoded")
    )
    # The indexer reserves the last index for unseen categories, which the encoder maps to zeros.
    indexer = StringIndexer(
        inputCols=list(features), outputCols=index_cols, handleInvalid="keep"
    )
    stages = [
        indexer.setStringOrderType("alphabetAsc"),
        OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols, dropLast=True),
        VectorAssembler(inputCols=encoded_cols, outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(scratch.checkpoint(train_df.hint("rebalance")))


def _to_additive_model(
    pipeline: PipelineModel,
    features: Sequence[str],
    intercepts: list[float],
    coefficients: np.ndarray,
) -> AdditiveModel:
    coefficient_iter = iter(coefficients.T.tolist())
    effects = {
        feature: {category: next(coefficient_iter) for category in categories}
        for feature, categories in zip(
            features, pipeline.stages[0].labelsArray, strict=True
        )
    }
    return AdditiveModel(intercepts, effects)
