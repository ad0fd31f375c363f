"""Logistic regression and ROC AUC evaluation shared by the fraud and lapse models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import ratio
from cardmart.operators.ranking import rank_rows
from cardmart.sources import files

# Training stops when the relative improvement in loss falls below TOLERANCE. MAX_ITERATIONS is many times
# what these models need, so reaching it is treated as an error.
TOLERANCE = 1e-7
MAX_ITERATIONS = 2000


class ConvergenceError(RuntimeError):
    """Raised when a model fails to converge."""


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, with coefficients keyed by numeric SQL feature expression.

    This format is readable by a risk team and lets Spark score with codegen, without building a vector per row.
    """

    intercept: float
    coefficients: dict[str, float]
    iterations: int

    def probability(self) -> Column:
        terms_sql = "".join(
            f" + ({coef!r}D) * ({expr})" for expr, coef in self.coefficients.items()
        )
        return F.expr(f"1 / (1 + exp(-({self.intercept!r}D{terms_sql})))")

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls(**json.loads(files.read_bytes(spark, path)))


def fit_logistic(
    train_df: DataFrame, feature_exprs: Sequence[str], prior_sd: float
) -> LogisticModel:
    """Fit an MLlib logistic regression of `label` (0 or 1) on `feature_exprs`, with `weight` as a frequency weight.

    L2 regularization corresponds to a zero-mean Gaussian prior with standard deviation `prior_sd`.
    It limits overfitting on rare features, and its effect diminishes as the training set grows.
    """
    features = array_to_vector(
        F.expr(f"array({', '.join(f'double({expr})' for expr in feature_exprs)})")
    )
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / (total_weight * prior_sd**2),
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(
        train_df.select(features.alias("features"), "label", "weight")
    )
    iterations = model.summary.totalIterations
    if iterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The regression is still moving after {iterations} iterations"
        )
    return LogisticModel(
        model.intercept,
        dict(zip(feature_exprs, model.coefficients.toArray().tolist())),
        iterations,
    )


def area_under_curve(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC, counting ties as 0.5. Return None unless both classes are present."""
    counts_by_score = df.groupBy(F.col(score_col).alias("step")).agg(
        F.expr(f"count_if({label_col}) AS hits"),
        F.expr(f"count_if(NOT {label_col}) AS misses"),
    )
    ranked = rank_rows(counts_by_score, [F.asc("step")], running=["misses"])
    u_statistic = "sum(hits * (misses_running - misses / 2))"
    return ranked.agg(ratio(u_statistic, "double(sum(hits)) * sum(misses)")).first()[0]
