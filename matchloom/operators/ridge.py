"""Distributed ridge regression on sparse features, solved by conjugate gradient using Spark joins.

Observations reference *groups* of features, such as the players in a lineup. The two tables are never expanded into
a full design matrix, so cost scales with group size plus observation count rather than their product. Features and
coefficients stay on the executors: each iteration runs three joins against pre-partitioned tables and collects only
a few scalar sums to the driver.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.joins import lookup_join, repeated_join
from matchloom.operators.reshape import union_all
from matchloom.session import materialize, relay

_STATE_COLUMNS = ("column_sum", "diagonal", "coefficient", "residual", "direction")


@dataclass(frozen=True)
class RidgeFit:
    """A fitted model: the `coefficient` per `feature`, the intercept, and an upper bound on coefficient error."""

    coefficients: DataFrame
    intercept: float | None
    error_bound: float


def _gram_matrix(design_df: DataFrame) -> DataFrame:
    """Compute the weighted Gram matrix, with one `entry` per (`group`, `other`) pair that shares an observation."""
    other_df = design_df.selectExpr("row", "group AS other", "value AS other_value")
    entry = F.sum(F.col("weight") * F.col("value") * F.col("other_value"))
    return (
        design_df.join(other_df, "row")
        .groupBy("group", "other")
        .agg(entry.alias("entry"))
    )


@contextmanager
def _gram_multiplier(
    membership_df: DataFrame, gram_df: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that adds `product`, the feature Gram matrix times `direction`, to the solver state."""
    with (
        repeated_join(membership_df, ["feature"]) as join_groups,
        repeated_join(gram_df, ["other"]) as join_gram,
        repeated_join(membership_df, ["group"]) as join_features,
    ):

        def with_product(state: DataFrame) -> DataFrame:
            per_group = (
                join_groups(state)
                .groupBy("group")
                .agg(F.sum("direction").alias("direction"))
            )
            joined_df = join_gram(per_group.withColumnRenamed("group", "other"))
            products = joined_df.groupBy("group").agg(
                F.sum(F.col("entry") * F.col("direction")).alias("product")
            )
            per_feature = union_all([state, join_features(products)]).groupBy("feature")
            return per_feature.agg(
                *(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "product"))
            )

        yield with_product


def fit_ridge(
    design_df: DataFrame,
    membership_df: DataFrame,
    penalty: float,
    tolerance: float,
    max_iter: int = 300,
) -> RidgeFit:
    """Fit weighted least squares with an L2 `penalty` on the coefficients and an unpenalized intercept.

    `design_df` repeats an observation's `row`, `weight` and `target` for each of its few groups, along with the
    `value` shared by all features of that `group`. `membership_df` has one row per `group` and `feature`. Both
    should be materialized. The solver stops once every coefficient is guaranteed to be within `tolerance` of its
    optimum, or after `max_iter` iterations.
    """
    weight, value = F.col("weight"), F.col("value")
    observations = design_df.select("row", "weight", "target").distinct()
    weight_sum, target_sum = observations.agg(
        F.sum(weight), F.sum(weight * F.col("target"))
    ).first()
    mean_target = target_sum / weight_sum if weight_sum else 0.0
    column_sum, diagonal, coefficient, residual, direction = map(F.col, _STATE_COLUMNS)

    # Centring the columns eliminates the intercept. Doing it implicitly via `column_sum` keeps the design sparse.
    terms = {
        "column_sum": F.lit(1.0),
        "diagonal": value,
        "residual": F.col("target") - mean_target,
    }
    per_group = design_df.groupBy("group").agg(
        *(F.sum(weight * value * terms[name]).alias(name) for name in terms)
    )
    per_feature = lookup_join(membership_df, per_group, ["group"], "inner").groupBy(
        "feature"
    )
    initial_state = per_feature.agg(*(F.sum(name).alias(name) for name in terms))
    initial_state = initial_state.withColumns(
        {"diagonal": diagonal + float(penalty), "coefficient": F.lit(0.0)}
    )
    if not weight_sum:
        return RidgeFit(initial_state.select("feature", "coefficient"), None, 0.0)
    gram_df = materialize(_gram_matrix(design_df))

    with (
        relay(design_df.sparkSession) as checkpoint,
        _gram_multiplier(membership_df, gram_df) as with_product,
    ):
        state, mean_fitted = (
            checkpoint(initial_state.withColumn("direction", residual / diagonal)),
            0.0,
        )
        rho, squared_norm, shift = state.agg(
            *map(F.sum, (residual * direction, residual**2, column_sum * direction))
        ).first()
        for _ in range(max_iter):
            if math.sqrt(squared_norm) <= tolerance * penalty:
                break
            state = checkpoint(with_product(state))
            matvec = (
                F.col("product")
                - column_sum * (shift / weight_sum)
                + penalty * direction
            )
            step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
            next_residual = residual - step_size * matvec
            dot_terms = (
                next_residual**2 / diagonal,
                next_residual**2,
                column_sum * next_residual / diagonal,
            )
            prev_rho, (rho, squared_norm, residual_shift) = (
                rho,
                state.agg(*map(F.sum, dot_terms)).first(),
            )
            mean_fitted, shift = (
                mean_fitted + step_size * shift / weight_sum,
                residual_shift + rho / prev_rho * shift,
            )
            state = state.withColumns(
                {
                    "coefficient": coefficient + step_size * direction,
                    "residual": next_residual,
                    "direction": next_residual / diagonal + rho / prev_rho * direction,
                }
            ).drop("product")
        coefficients = materialize(state.select("feature", "coefficient"))
    # No eigenvalue of the system is below the penalty, so the residual bounds the error.
    return RidgeFit(
        coefficients, mean_target - mean_fitted, math.sqrt(squared_norm) / penalty
    )
