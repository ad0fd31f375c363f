"""Fraud risk relativities: one multiplicative factor per attribute level, controlling for the other attributes.

The model is a Poisson regression with labelled transactions as exposure. A cell is one combination of levels, and its
fitted fraud count is its exposure times one factor per attribute. At the solution, fitted and observed counts match
for every level. It is solved by Newton's method: Spark aggregates the gradient and Hessian, whose sizes depend only
on the number of levels, and the driver computes the next step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.learning.classifier import ConvergenceError
from cardmart.model.star import StarSchema
from cardmart.operators.joins import join_lookups
from cardmart.reports.measures import compute_measures
from cardmart.session import create_small_dataframe
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import materialize, new_temp_path, report

ATTRIBUTES = ("channel", "mcc_group", "age_band", "card_type")
FACTORS = {name: f"{name}_factor" for name in ATTRIBUTES}
FITTED_FRAUD_SQL = " * ".join(["labelled_txns", *FACTORS.values()])

# Allowed difference between a level's fitted and observed fraud counts. The larger tolerance applies.
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 0.00005

# A fit typically converges in about ten iterations, so exceeding this limit is treated as an error.
MAX_ITERATIONS = 200
# Maximum change in any log factor per iteration.
MAX_STEP_SIZE = 3.0


@dataclass(frozen=True)
class RelativityFit:
    """The fitted cells, with one factor column per attribute, and convergence diagnostics."""

    cells: DataFrame
    iterations: int
    largest_difference: float


def fit_relativities(cells: DataFrame) -> RelativityFit:
    """Fit the factors to `cells`, which must contain the attribute columns, `labelled_txns` and `fraud_txns`.

    Levels with no fraud get a factor of 0 and are excluded from the fit.
    """
    cells = materialize(cells, "cells")
    levels = (
        cells.unpivot(
            ["labelled_txns", "fraud_txns"], list(ATTRIBUTES), "attribute", "member"
        )
        .groupBy("attribute", "member")
        .agg(
            F.expr("sum(labelled_txns) AS labelled"), F.expr("sum(fraud_txns) AS fraud")
        )
        .where("fraud > 0")
        .orderBy("attribute", "member")
        .collect()
    )
    index_lookups = {
        name: create_small_dataframe(
            cells.sparkSession,
            (
                {name: row.member, f"{name}_number": i}
                for i, row in enumerate(levels)
                if row.attribute == name
            ),
            f"{name} string, {name}_number int",
        )
        for name in ATTRIBUTES
    }
    indexed_cells = materialize(
        join_lookups(cells, index_lookups, match_nulls=True), "numbered_cells"
    )

    observed = np.array([row.fraud for row in levels], float)
    log_factors = np.log(observed / [row.labelled for row in levels]) / len(ATTRIBUTES)
    step = np.zeros_like(log_factors)
    best_log_likelihood = -np.inf
    for iteration in range(1, MAX_ITERATIONS + 1):
        trial = indexed_cells.withColumns(_factor_columns(log_factors + step))
        hessian = _fitted_by_pair(trial, len(levels))
        residuals = observed - hessian.diagonal()
        if (
            abs(residuals)
            <= np.maximum(ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE * observed)
        ).all():
            return RelativityFit(
                trial.select(*cells.columns, *FACTORS.values()),
                iteration,
                float(abs(residuals).max(initial=0)),
            )
        log_likelihood = observed @ (log_factors + step) - hessian.trace() / len(
            ATTRIBUTES
        )
        if log_likelihood < best_log_likelihood - 1e-12 * abs(log_likelihood):
            step /= 2
        else:
            log_factors = log_factors + step
            best_log_likelihood = log_likelihood
            step = _newton_step(hessian, residuals)
    raise ConvergenceError(
        f"A member's fitted fraud is still {abs(residuals).max()} off after {MAX_ITERATIONS} iterations"
    )


def _factor_columns(log_factors: np.ndarray) -> dict[str, Column]:
    factors = F.lit(np.exp(log_factors))
    return {
        factor_col: F.coalesce(F.get(factors, f"{name}_number"), F.lit(0.0))
        for name, factor_col in FACTORS.items()
    }


def _fitted_by_pair(cells: DataFrame, num_levels: int) -> np.ndarray:
    """Return the matrix of fitted fraud counts for each pair of levels. The diagonal holds the per-level totals."""
    indices_sql = f"array({', '.join(f'{name}_number' for name in ATTRIBUTES)})"
    fitted = cells.selectExpr(
        f"{FITTED_FRAUD_SQL} AS fitted", f"{indices_sql} AS numbers"
    ).where("fitted > 0")
    pairs = fitted.withColumn("one", F.explode("numbers")).withColumn(
        "other", F.explode("numbers")
    )
    matrix = np.zeros((num_levels, num_levels))
    for i, j, total in pairs.groupBy("one", "other").sum("fitted").collect():
        matrix[i, j] = total
    return matrix


def _newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    # Factors are identifiable only up to rescaling between attributes, so the Hessian is singular without damping.
    step = np.linalg.solve(hessian + np.diag(1e-10 * hessian.diagonal()), gradient)
    return step * min(1, MAX_STEP_SIZE / abs(step).max())


def member_factors(cells: DataFrame) -> DataFrame:
    """Return each level's factor and `relativity`: the factor divided by its attribute's exposure-weighted mean."""
    stack_args = ", ".join(
        f"'{name}', {name}, {factor_col}" for name, factor_col in FACTORS.items()
    )
    levels = (
        cells.selectExpr(
            f"stack({len(FACTORS)}, {stack_args}) AS (attribute, member, factor)",
            "labelled_txns",
        )
        .groupBy("attribute", "member")
        .agg(
            F.expr("max(factor) AS factor"),
            F.expr("sum(labelled_txns) AS labelled_txns"),
        )
    )
    window_sql = "OVER (PARTITION BY attribute)"
    weighted_mean = (
        f"sum(factor * labelled_txns) {window_sql} / sum(labelled_txns) {window_sql}"
    )
    return levels.selectExpr("*", f"try_divide(factor, {weighted_mean}) AS relativity")


def fraud_risk_relativities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the factors, and return each cell's observed and fitted fraud counts."""
    output_dir = output_dir or new_temp_path(spark, "fraud_risk_relativities")
    counts = compute_measures(
        StarSchema.open(spark, data_dir), ["labelled_txns", "fraud_txns"], by=ATTRIBUTES
    )
    fit = fit_relativities(counts.where("labelled_txns > 0"))
    VersionedTable(spark, f"{output_dir}/member_factors").write(
        member_factors(fit.cells)
    )
    report(
        spark,
        output_dir,
        "relativities",
        iterations=fit.iterations,
        largest_difference=fit.largest_difference,
    )
    fitted = fit.cells.selectExpr(
        *counts.columns, f"{FITTED_FRAUD_SQL} AS fitted_fraud"
    )
    return fitted.selectExpr("*", "fitted_fraud / labelled_txns AS fitted_rate")
