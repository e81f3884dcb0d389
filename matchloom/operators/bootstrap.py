"""Confidence intervals for linear regressions, using a clustered Poisson bootstrap.

Sampling with replacement requires a global view of the rows. Giving each cluster an independent Poisson(1) weight
works equally well (Hanley and MacGibbon, 2006) and computes all resamples in one pass: each cluster is reduced to a
few sums, tasks pre-aggregate those per resample, and only the totals are shuffled. Weights are hash-based and sums
are exact integers, so results are deterministic regardless of row order, partitioning or retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import repartition_for_fanout
from matchloom.session import materialize

# Enough to keep the estimated 2.5% quantile between the true 1% and 5% quantiles by six standard errors.
RESAMPLES = 4000

# The probability of a larger Poisson weight is less than one in ten billion.
_MAX_WEIGHT = 12
_SUMS = ("n", "x", "y", "xx", "xy", "yy")


def poisson_weight(uniform_hash: Column) -> Column:
    """Map `uniform_hash`, uniformly distributed over the 64-bit integers, to a Poisson(1) sample."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(weight) for weight in range(_MAX_WEIGHT)
    )
    first_threshold, *other_thresholds = (
        int((probability - 0.5) * 2**64) for probability in cdf
    )
    weight = F.when(uniform_hash < first_threshold, 0)
    for value, threshold in enumerate(other_thresholds, start=1):
        weight = weight.when(uniform_hash < threshold, value)
    return weight.otherwise(_MAX_WEIGHT)


def _cluster_sums(points: DataFrame) -> DataFrame:
    """Aggregate the `_SUMS` and the x and y ranges per `group_id` and cluster.

    Values are scaled by their maximum absolute value, so no term exceeds 1. Each term is summed as two fixed-point
    integers: a high part in units of `1 / base` and a low part for the remainder. This preserves the precision of
    small values alongside very large ones.
    """
    x, y = (F.coalesce(F.try_divide(axis, f"{axis}_unit"), F.lit(0.0)) for axis in "xy")
    base, sums = F.col("base"), []
    for name, term in zip(_SUMS, (F.lit(1.0), x, y, x * x, x * y, y * y)):
        parts = {"high": term * base, "low": term * base % 1 * base}
        sums += [
            F.sum(part.cast("bigint")).alias(f"{name}_{suffix}")
            for suffix, part in parts.items()
        ]
    ranges = [
        agg(axis).alias(f"{axis}_{name}")
        for axis in "xy"
        for name, agg in (("min", F.min), ("max", F.max))
    ]
    return points.groupBy("group_id", "cluster").agg(*sums, *ranges)


def resampled_lines(
    points: DataFrame,
    x: str,
    y: str,
    cluster: str,
    by: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute `slope` and `r_squared` per `by` group and `resample`. Resample 0 is the unweighted original sample.

    Both are null unless the positively weighted points have at least two distinct values of both `x` and `y`.
    """
    points = points.select(
        *by, F.col(cluster).alias("cluster"), F.col(x).alias("x"), F.col(y).alias("y")
    )
    points = materialize(
        points.filter((F.abs("x") < math.inf) & (F.abs("y") < math.inf))
    )
    # Choose the base so that a group's sums fit in 63 bits even if every point has the maximum weight.
    base = F.pow(2, 62 - F.ceil(F.log2(F.count("*") * _MAX_WEIGHT))).alias("base")
    groups = points.groupBy(*by).agg(
        base, *(F.max(F.abs(axis)).alias(f"{axis}_unit") for axis in "xy")
    )
    groups = materialize(groups.withColumn("group_id", F.monotonically_increasing_id()))
    clusters = repartition_for_fanout(
        _cluster_sums(lookup_join(points, groups, by, "inner")), "cluster"
    )

    resampled = clusters.withColumn("key", F.xxhash64(F.lit(seed), "cluster"))
    resampled = resampled.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
    )
    weight = F.when(F.col("resample") == 0, 1).otherwise(
        poisson_weight(F.xxhash64("key", "resample"))
    )
    sum_cols = [f"{name}_{suffix}" for name in _SUMS for suffix in ("high", "low")]
    totals = (
        resampled.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy("group_id", "resample")
    )
    totals = totals.agg(
        F.count("*").alias("clusters"),
        ((F.min("x_min") < F.max("x_max")) & (F.min("y_min") < F.max("y_max"))).alias(
            "has_line"
        ),
        *(F.sum(F.col("weight") * F.col(name)).alias(name) for name in sum_cols),
    )
    sums = {
        name: (F.col(f"{name}_high") + F.col(f"{name}_low") / F.col("base"))
        / F.col("base")
        for name in _SUMS
    }
    totals = totals.join(groups, "group_id").withColumns(sums)
    xx, xy, yy = (
        F.col(pair) - F.col(pair[0]) * F.col(pair[1]) / F.col("n")
        for pair in ("xx", "xy", "yy")
    )
    has_line = F.col("has_line") & (xx * yy > 0)
    return totals.select(
        *by,
        "resample",
        F.col("n").cast("bigint").alias("n_points"),
        "clusters",
        F.when(has_line, xy / xx * F.col("y_unit") / F.col("x_unit")).alias("slope"),
        F.when(has_line, F.least(xy * xy / (xx * yy), F.lit(1.0))).alias("r_squared"),
    )


def bootstrap_fit(
    points: DataFrame,
    x: str,
    y: str,
    cluster: str,
    by: Sequence[str],
    confidence: float = 0.95,
    min_clusters: int = 3,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Regress `y` on `x` over the finite points of each `by` group, with `_low` and `_high` confidence bounds.

    Points in the same `cluster` are resampled together because they may be correlated. The slope, R squared and
    their bounds are null if there are fewer than `min_clusters` clusters or if `x` or `y` is constant.
    """

    def observed(name: str) -> Column:
        return F.max(F.when(F.col("resample") == 0, F.col(name)))

    def quantile(name: str, q: float) -> Column:
        return F.expr(
            f"percentile_disc({q}D) WITHIN GROUP (ORDER BY if(resample > 0, {name}, NULL))"
        )

    estimates = {}
    for name in ("slope", "r_squared"):
        ci = {
            f"{name}_low": quantile(name, (1 - confidence) / 2),
            f"{name}_high": quantile(name, (1 + confidence) / 2),
        }
        estimates |= {name: observed(name), **ci}
    grouped_fits = resampled_lines(points, x, y, cluster, by, resamples).groupBy(*by)
    return grouped_fits.agg(
        observed("n_points").alias("n_points"),
        observed("clusters").alias("clusters"),
        *(
            F.when(observed("clusters") >= min_clusters, value).alias(name)
            for name, value in estimates.items()
        ),
    )
