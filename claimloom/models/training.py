"""Shared training utilities. Each supervised model is saved as a Spark ML `PipelineModel` for later scoring."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimloom.session import create_small_df
from claimloom.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

# Codes and ids are hashed into this many features, so model size is independent of their cardinality.
HASHED_FEATURES = 2**16

# Training runs until it meets its tolerance. This limit only guards against non-convergence.
MAX_ITERATIONS = 5_000


class ConvergenceWarning(RuntimeWarning):
    """Training reached the iteration limit before converging."""


def fit_to_tolerance(
    steps: Sequence[Transformer | Estimator], rows: DataFrame
) -> PipelineModel:
    """Fit a pipeline whose final stage is an iterative estimator, and warn if it does not converge."""
    *feature_stages, estimator = steps
    model = Pipeline(
        stages=[*feature_stages, estimator.copy({estimator.maxIter: MAX_ITERATIONS})]
    ).fit(rows)
    summary = model.stages[-1].summary
    iterations = (
        summary.numIter if isinstance(estimator, KMeans) else summary.totalIterations
    )
    log.info("%s took %d iterations", type(estimator).__name__, iterations)
    if iterations >= MAX_ITERATIONS:
        warnings.warn(
            f"{type(estimator).__name__} did not converge in {iterations} iterations",
            ConvergenceWarning,
            2,
        )
    return model


def fit_ridge(
    examples: DataFrame,
    features: Transformer,
    estimator: LogisticRegression | LinearRegression,
    penalty: float,
    neutral_examples: Sequence[Mapping[str, Any]],
    folder: str,
) -> PipelineModel:
    """Fit an L2-regularized linear model on examples with a `label` and a `weight` (the number of rows represented).

    The ridge `penalty` does not scale with the data, so only the coefficients of rare codes shrink toward zero.
    The `neutral_examples` keep the fit well defined when the data is empty or has a single label value.

    The model is saved to the new `folder` and reloaded before it is returned. A freshly trained model retains
    references to its training data and session, which Spark fails to serialize for the executors.
    """
    spark = examples.sparkSession
    with ScratchSpace(spark) as scratch:
        neutral_df = create_small_df(
            spark, neutral_examples, examples.schema.toNullable()
        )
        staged, metrics = scratch.stage_and_measure(
            examples.union(neutral_df), rows=F.sum("weight")
        )
        params = {
            estimator.weightCol: "weight",
            estimator.regParam: penalty / metrics["rows"],
        }
        fit_to_tolerance([features, estimator.copy(params)], staged).save(folder)
    return PipelineModel.load(folder)


def positive_probability() -> Column:
    """Extract the positive-class probability (label 1) from a classifier's output."""
    return vector_to_array(col("probability"))[1]
