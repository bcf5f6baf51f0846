"""Logistic regression with holdout evaluation."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from skerry.plans import files
from skerry.plans.scratch import store

log = logging.getLogger(__name__)

_HOLDOUT_MODULUS = 5
_REGULARIZATION = 0.01


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics on the holdout set. A metric is ``None`` if there are too few labels to compute it."""

    positives: int
    negatives: int
    accuracy: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class PredictionResult:
    """Scored rows and the evaluation metrics of the model that scored them."""

    rows: DataFrame
    quality: EvaluationMetrics

    def write_quality(self, output_dir: str) -> None:
        """Report the quality as ``<folder>/quality.json``."""
        files.write_text(
            self.rows.sparkSession,
            f"{output_dir}/quality.json",
            json.dumps(asdict(self.quality), indent=2),
        )


def train_test_split_exprs(id_col: str, label_col: str) -> tuple[str, str]:
    """Return SQL expressions for ``training_label`` and ``held_out_label``, holding out one id in five."""
    is_held_out = f"pmod({id_col}, {_HOLDOUT_MODULUS}) = 0"
    return (
        f"IF({is_held_out}, NULL, {label_col}) AS training_label",
        f"IF({is_held_out}, {label_col}, NULL) AS held_out_label",
    )


def fit_and_score(
    df: DataFrame, features: Mapping[str, str], *passthrough_cols: str
) -> PredictionResult:
    """Train on ``training_label``, add a ``probability`` to every row, and evaluate against ``held_out_label``.

    Args:
        df: All rows, including the columns from ``train_test_split_exprs``.
        features: SQL expressions by feature name. Each must evaluate to a finite number on every row.
        passthrough_cols: The columns to return alongside ``probability``.
    """
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in features.items())
    dataset = store(
        df.selectExpr(
            *passthrough_cols, "training_label", "held_out_label", *feature_exprs
        ),
        labelled="count(training_label)",
        positives="count_if(training_label)",
    )
    num_labelled = dataset.metrics["labelled"]
    num_positives = dataset.metrics["positives"]
    if 0 < num_positives < num_labelled:
        probability = _fit_scoring_expr(
            dataset.frame.where("training_label IS NOT NULL"), list(features)
        )
    else:
        probability = f"{(num_positives + 1) / (num_labelled + 2)}D"
    scored = dataset.frame.selectExpr(
        *passthrough_cols, "held_out_label", f"{probability} AS probability"
    )
    metrics = _evaluate(scored.where("held_out_label IS NOT NULL"))
    log.info("Trained on %d labels; on the held-out ones: %s", num_labelled, metrics)
    return PredictionResult(scored.drop("held_out_label"), metrics)


def _fit_scoring_expr(train_df: DataFrame, feature_cols: list[str]) -> str:
    """Fit the model and return it as a SQL expression, so that scoring stays in whole-stage codegen."""
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    # With few features, iteratively reweighted least squares needs far fewer passes over the data than L-BFGS.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION, tol=1e-3
    )
    model = estimator.fit(
        assembled.selectExpr("features", "double(training_label) AS label")
    )
    terms = " + ".join(
        f"{weight}D * {name}"
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {terms})))"


def _evaluate(holdout_df: DataFrame) -> EvaluationMetrics:
    positives, negatives, accuracy = holdout_df.selectExpr(
        "count_if(held_out_label)",
        "count_if(NOT held_out_label)",
        "avg(int((probability >= 0.5) = held_out_label))",
    ).collect()[0]
    if not (positives and negatives):
        return EvaluationMetrics(positives, negatives, accuracy, None)
    scores = holdout_df.selectExpr(
        "probability AS rawPrediction", "double(held_out_label) AS label"
    )
    return EvaluationMetrics(
        positives, negatives, accuracy, BinaryClassificationEvaluator().evaluate(scores)
    )
