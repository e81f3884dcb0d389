"""Fit linear and logistic regressions for many groups at once using Spark aggregates."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchloom.functions.numbers import round_half_even
from matchloom.session import create_small_df

logger = logging.getLogger(__name__)

_MIN_FIT_POINTS = 3
# Limit the number of logistic models because all their weights are broadcast in each pass.
_MAX_LOGISTIC_MODELS = 10_000


def linear_fit(points: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares regression of `y` on `x` per `by` group, using the rows where both are non-null.

    The coefficients are null with fewer than three points or a constant `x`. R squared is rounded to three decimals
    and is 0 for a constant `y`. `x_min` and `x_max` give the range that the line was fitted on.
    """
    is_complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(is_complete, F.col(x))
    ys = F.when(is_complete, F.col(y))
    has_min_points = F.count_if(is_complete) >= _MIN_FIT_POINTS
    has_line = has_min_points & (F.min(xs) < F.max(xs))
    covariance = F.covar_pop(xs, ys)
    slope = F.when(has_line, F.try_divide(covariance, F.var_pop(xs)))
    r_squared = round_half_even(F.try_divide(slope * covariance, F.var_pop(ys)), 3)
    return points.groupBy(*by).agg(
        F.count_if(is_complete).alias("n_points"),
        slope.alias("slope"),
        (F.avg(ys) - slope * F.avg(xs)).alias("intercept"),
        F.when(has_min_points & (F.min(ys) == F.max(ys)), 0.0)
        .otherwise(r_squared)
        .alias("r_squared"),
        F.min(xs).alias("x_min"),
        F.max(xs).alias("x_max"),
    )


def line_points(fits: DataFrame, by: Sequence[str], num_points: Column) -> DataFrame:
    """Generate `num_points` evenly spaced points along each line from `linear_fit`, including both endpoints."""
    exploded = fits.dropna(subset="slope").withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), num_points - 1))
    )
    x = F.col("x_min") + F.col("point_no") * (F.col("x_max") - F.col("x_min")) / (
        num_points - 1
    )
    y = F.col("intercept") + F.col("slope") * x
    return exploded.select(
        *by, F.col("point_no").cast("bigint"), x.alias("x"), y.alias("y")
    )


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


@dataclass
class _NewtonSolver:
    """Newton's method state for one model. `step` is the last update, which `advance` halves if the loss increased."""

    weights: np.ndarray
    step: np.ndarray
    loss: float = np.inf

    def advance(self, stats: Row, penalties: np.ndarray) -> None:
        loss = stats.loss + penalties @ self.weights**2
        if loss > self.loss + 1e-12:
            self.step = self.step / 2
            self.weights = self.weights - self.step
            return
        hessian = np.zeros((len(penalties), len(penalties)))
        hessian[np.tril_indices(len(penalties))] = stats.curvature
        hessian += np.tril(hessian, -1).T + np.diag(2 * penalties)
        gradient = np.array(stats.gradient) + 2 * penalties * self.weights
        self.step = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        self.weights, self.loss = self.weights + self.step, loss


def _logistic_loss_aggregates(features: Sequence[str], label: str) -> list[Column]:
    """Build aggregates for the mean log loss at `_margin`, its gradient and the lower triangle of its Hessian."""
    terms = [F.lit(1.0), *map(F.col, features)]
    margin = F.col("_margin")
    probability = F.col("_chance")
    target = F.col(label).cast("double")
    loss = (
        F.log1p(F.exp(-F.abs(margin)))
        + F.greatest(margin, F.lit(0.0))
        - target * margin
    )
    error = probability - target
    variance = probability * (1 - probability)
    lower_triangle = zip(*np.tril_indices(len(terms)))
    return [
        F.avg(loss).alias("loss"),
        F.array(*(F.avg(error * term) for term in terms)).alias("gradient"),
        F.array(
            *(F.avg(variance * terms[i] * terms[j]) for i, j in lower_triangle)
        ).alias("curvature"),
    ]


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    by: str,
    groups: Sequence[str],
    penalty: float,
    intercept_penalty: float = 0.0,
    tolerance: float = 1e-3,
    max_passes: int = 50,
) -> dict[str, list[float]]:
    """Fit a logistic regression for each of the `groups` in column `by`, returning its intercept and weights.

    Each model minimises mean log loss plus an L2 term, the penalties times the squared weights. Newton's method
    needs about five passes over `df`, which should be materialized; all groups share each pass, and only their
    gradients and Hessians are collected. A model converges once its step is below `tolerance`, which leaves an
    error of about the square of that step.
    """
    if len(groups) > _MAX_LOGISTIC_MODELS:
        raise ValueError(
            f"At most {_MAX_LOGISTIC_MODELS} models can be fitted in one call"
        )
    penalties = np.array([intercept_penalty, *[penalty] * len(features)])
    solvers = {
        group: _NewtonSolver(np.zeros(len(penalties)), np.full(len(penalties), np.inf))
        for group in groups
    }
    weights = F.col("_weights")
    margin = sum(
        (weights[index] * F.col(name) for index, name in enumerate(features, start=1)),
        weights[0],
    )
    aggregates = _logistic_loss_aggregates(features, label)

    def get_unconverged_groups() -> list[str]:
        return [
            group
            for group, solver in solvers.items()
            if np.abs(solver.step).max() > tolerance
        ]

    for _ in range(max_passes):
        active_weights = [
            (group, solvers[group].weights.tolist())
            for group in get_unconverged_groups()
        ]
        if not active_weights:
            break
        models = create_small_df(
            df.sparkSession, active_weights, f"{by} string, _weights array<double>"
        )
        scored = df.join(F.broadcast(models), by).withColumn("_margin", margin)
        scored = scored.withColumn("_chance", sigmoid(F.col("_margin")))
        for group_stats in scored.groupBy(by).agg(*aggregates).collect():
            solvers[group_stats[by]].advance(group_stats, penalties)
    if get_unconverged_groups():
        logger.warning(
            "Logistic regression has not converged for %s",
            ", ".join(get_unconverged_groups()),
        )
    return {group: solver.weights.tolist() for group, solver in solvers.items()}
