"""Sparse matrix balancing: fit a scaling factor for each row and column to match the observed marginal sums.

A link from `a` to `b` has a `weight` and an `observed` value. Its expected value is its weight times the
outgoing factor of `a` times the incoming factor of `b`. Every factor f then satisfies

    f * (prior + sum of weight * opposite factor) = prior + sum of observed

over its links. The positive `prior` shrinks factors with few links towards 1 and makes the solution unique.
Alternating updates take thousands of iterations when one link's weight dominates the rest, so this module
uses Newton's method on the log factors, solving each step by conjugate gradients. The algorithm is implemented
once, against a factor table backed either by NumPy arrays in a single task or by a distributed DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import stack
from matchloom.session import materialize, relay

# Schema of a solver's output per node. `error` bounds the relative error of both factors.
FACTOR_COLUMNS = "weight double, outgoing double, incoming double, error double"

# Each Newton step is solved until its squared residual norm falls to this fraction of its initial value.
_STEP_ACCURACY = 1e-4
_MAX_GRADIENT_STEPS = 500


@dataclass(frozen=True)
class _LocalFactors:
    """In-memory factor table of named arrays. `own` and `opposite` list each link's endpoints in both directions."""

    columns: Mapping[str, np.ndarray]
    own: np.ndarray
    opposite: np.ndarray
    weights: np.ndarray

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def assign(self, **columns: np.ndarray) -> _LocalFactors:
        return replace(self, columns={**self.columns, **columns})

    def facing(self, values: np.ndarray) -> _LocalFactors:
        """Set `faced` to the weighted sum of `values` over each factor's neighbours (a matrix-vector product)."""
        return self.assign(
            faced=np.bincount(
                self.own, self.weights * values[self.opposite], len(values)
            )
        )

    def totals(self, *values: np.ndarray) -> Sequence[float]:
        return [array.sum() for array in values]

    def largest(self, name: str) -> float:
        return np.abs(self[name]).max()


@dataclass(frozen=True)
class _DistributedFactors:
    """DataFrame-backed equivalent of `_LocalFactors`, with one row per factor and `facing` implemented as a join."""

    rows: DataFrame
    links: DataFrame
    carry_over: Callable[[DataFrame], DataFrame]

    def __getitem__(self, name: str) -> Column:
        return F.col(name)

    def assign(self, **columns: Column) -> _DistributedFactors:
        return replace(self, rows=self.rows.withColumns(columns))

    def facing(self, values: Column) -> _DistributedFactors:
        neighbours = self.rows.select("node", ~F.col("is_outgoing"), values).toDF(
            "opposite", "is_outgoing", "value"
        )
        by_factor = lookup_join(
            self.links, neighbours, ["opposite", "is_outgoing"]
        ).groupBy("node", "is_outgoing")
        weighted_sums = by_factor.agg(
            F.sum(F.col("weight") * F.col("value")).alias("faced")
        )
        return replace(
            self,
            rows=self.carry_over(
                self.rows.drop("faced").join(weighted_sums, ["node", "is_outgoing"])
            ),
        )

    def totals(self, *values: Column) -> Sequence[float]:
        return self.rows.agg(*map(F.sum, values)).first()

    def largest(self, name: str) -> float:
        return self.rows.agg(F.max(F.abs(name))).first()[0]


_Factors = _LocalFactors | _DistributedFactors


def _with_newton_step(factors: _Factors) -> _Factors:
    """Set `step` to the log-factor update that cancels `residual` to first order, using conjugate gradients."""
    factors = factors.assign(
        step=0 * factors["residual"], direction=factors["residual"] / factors["fitted"]
    )
    sq_norm = initial_sq_norm = factors.totals(
        factors["residual"] * factors["direction"]
    )[0]
    for _ in range(_MAX_GRADIENT_STEPS):
        if sq_norm <= _STEP_ACCURACY * initial_sq_norm:
            break
        factors = factors.facing(factors["factor"] * factors["direction"])
        direction = factors["direction"]
        fitted = factors["fitted"]
        residual = factors["residual"]
        hessian_product = fitted * direction + factors["factor"] * factors["faced"]
        # The next squared residual norm is quadratic in the step size, so one aggregation yields both.
        curvature, prev_sq_norm, cross_term, quadratic_term = factors.totals(
            direction * hessian_product,
            residual**2 / fitted,
            residual * hessian_product / fitted,
            hessian_product**2 / fitted,
        )
        step_size = prev_sq_norm / curvature
        sq_norm = max(
            prev_sq_norm - 2 * step_size * cross_term + step_size**2 * quadratic_term,
            0.0,
        )
        residual = residual - step_size * hessian_product
        factors = factors.assign(
            step=factors["step"] + step_size * direction,
            residual=residual,
            direction=residual / fitted + sq_norm / prev_sq_norm * direction,
        )
    return factors


@dataclass(frozen=True)
class Balancer:
    """Local and distributed solvers for `solve_by_component`. Every node must have incoming and outgoing links."""

    prior: float
    tolerance: float
    max_steps: int = 50

    def in_task(
        self, links: Mapping[str, np.ndarray], num_nodes: int
    ) -> dict[str, np.ndarray]:
        """Solve in memory, using arrays that hold all outgoing factors followed by all incoming factors."""
        endpoints = [links["a"], links["b"] + num_nodes]
        own = np.concatenate(endpoints)
        opposite = np.concatenate(endpoints[::-1])
        initial_factors = {
            "observed": np.bincount(own, np.tile(links["observed"], 2)),
            "factor": np.ones(2 * num_nodes),
        }
        solution = self._solve(
            _LocalFactors(initial_factors, own, opposite, np.tile(links["weight"], 2))
        )
        return {
            "weight": np.bincount(links["a"], links["weight"]),
            "outgoing": solution["factor"][:num_nodes],
            "incoming": solution["factor"][num_nodes:],
            "error": np.abs(solution["error"]).reshape(2, num_nodes).max(axis=0),
        }

    def across_tasks(self, links: DataFrame) -> DataFrame:
        """Solve across the cluster, joining the links once per conjugate gradient iteration."""
        endpoints = stack(
            "is_outgoing", ["node", "opposite"], {True: ["a", "b"], False: ["b", "a"]}
        )
        links = links.select(endpoints, "weight", "observed")
        initial_factors = links.groupBy("node", "is_outgoing").agg(
            F.sum("weight").alias("weight"),
            F.sum("observed").alias("observed"),
            F.lit(1.0).alias("factor"),
        )
        with relay(links.sparkSession) as checkpoint:
            solution = materialize(
                self._solve(
                    _DistributedFactors(materialize(initial_factors), links, checkpoint)
                ).rows
            )
        return solution.groupBy("node").agg(
            F.max_by("weight", "is_outgoing").cast("double").alias("weight"),
            F.max_by("factor", "is_outgoing").alias("outgoing"),
            F.min_by("factor", "is_outgoing").alias("incoming"),
            F.max(F.abs("error")).alias("error"),
        )

    def _solve(self, factors: _Factors) -> _Factors:
        for _ in range(self.max_steps):
            factors = factors.facing(factors["factor"])
            fitted = factors["factor"] * (self.prior + factors["faced"])
            residual = self.prior + factors["observed"] - fitted
            error = residual / (self.prior * factors["factor"])
            factors = factors.assign(fitted=fitted, residual=residual, error=error)
            if factors.largest("error") <= self.tolerance:
                break
            factors = _with_newton_step(factors)
            damping = max(1.0, factors.largest("step"))
            factors = factors.assign(
                factor=factors["factor"] * math.e ** (factors["step"] / damping)
            )
        return factors
