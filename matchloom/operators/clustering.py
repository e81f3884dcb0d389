"""k-means for low-dimensional points, with results that do not depend on partitioning.

A single run can converge to a poor local optimum, so several restarts run together on the full dataset, sharing
each Spark pass. Coordinates are summed in fixed point (thousandths), which makes the sums order-independent.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

_FIXED_POINT_SCALE = 1000
# A run has converged once a pass reduces its sum of squared distances by less than this fraction.
_MIN_IMPROVEMENT = 1e-3


def _assign_clusters(
    points: DataFrame, coordinates: Sequence[str], runs: Mapping[int, np.ndarray]
) -> DataFrame:
    """Return one row per point and `run`, with the nearest `cluster` and the `squared` distance to its centroid."""
    k, dimensions = next(iter(runs.values())).shape
    map_entries = ", ".join(
        f"{run}, {_array_sql(centroids)}" for run, centroids in runs.items()
    )
    exploded = points.select(
        "*", F.explode(F.expr(f"map({map_entries})")).alias("run", "centres")
    )
    distances = ", ".join(
        _squared_distance_sql(coordinates, str(cluster * dimensions))
        for cluster in range(k)
    )
    scored = exploded.withColumn("distances", F.expr(f"array({distances})"))
    nearest = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    return scored.select(
        *points.columns,
        "run",
        nearest.alias("cluster"),
        F.array_min("distances").alias("squared"),
    )


def _array_sql(centroids: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in centroids.ravel().tolist())})"


def _squared_distance_sql(coordinates: Sequence[str], offset: str) -> str:
    """Build SQL for the squared distance from a point to the centroid at `offset` in the flat `centres` array."""
    deltas = (
        f"({name} - centres[{offset} + {axis}])"
        for axis, name in enumerate(coordinates)
    )
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def _init_centres(
    points: DataFrame, coordinates: Sequence[str], k: int, restarts: int
) -> dict[int, np.ndarray]:
    """Initialize each run with k-means++, sampling points weighted by squared distance to the nearest centroid.

    Weighted sampling picks the smallest exponentially distributed key, so Spark needs only one `min` aggregate.
    """
    runs = {run: np.empty((0, len(coordinates))) for run in range(restarts)}
    candidates = points.withColumns(
        {"run": F.explode(F.lit(list(runs))), "squared": F.lit(1.0)}
    )
    for centroid_index in range(k):
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(centroid_index), "run", *coordinates), 11
            )
            + 1
        ) / 2.0**53
        weighted_sample = F.min(
            F.struct(-F.log(uniform) / F.col("squared"), *coordinates)
        )
        samples = (
            candidates.filter(F.col("squared") > 0)
            .groupBy("run")
            .agg(weighted_sample)
            .collect()
        )
        if not samples:
            break
        runs = {
            run: np.vstack([runs[run], point]) for run, (_, *point) in sorted(samples)
        }
        candidates = _assign_clusters(points, coordinates, runs)
    return {run: centroids for run, centroids in runs.items() if len(centroids)}


def _to_fixed_point(name: str) -> Column:
    return F.rint(F.col(name) * _FIXED_POINT_SCALE)


def k_means(
    points: DataFrame,
    coordinates: Sequence[str],
    k: int,
    restarts: int = 30,
    max_passes: int = 100,
) -> DataFrame:
    """Add each point's zero-based `cluster` and its `distance` to the cluster mean.

    Coordinates must be non-null multiples of 0.001. `points` is read in every pass and should be materialized.
    All `k` clusters are used if there are at least `k` distinct points. Logs a warning if any runs have not
    converged after `max_passes`.
    """
    runs = _init_centres(points, coordinates, k, restarts)
    results = {}
    if not runs:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    sum_of_squares = F.sum(
        sum(_to_fixed_point(name) * _to_fixed_point(name) for name in coordinates)
    )
    totals = F.array(
        F.count("*"),
        sum_of_squares,
        *(F.sum(_to_fixed_point(name)) for name in coordinates),
    )

    for _ in range(max_passes):
        stats_by_run = {
            run: np.zeros((len(centroids), 2 + len(coordinates)))
            for run, centroids in runs.items()
        }
        for run, cluster, values in (
            _assign_clusters(points, coordinates, runs)
            .groupBy("run", "cluster")
            .agg(totals)
            .collect()
        ):
            stats_by_run[run][cluster] = values
        for run, stats in stats_by_run.items():
            centroids, sizes = runs.pop(run), stats[:, 0]
            # A run with an empty cluster stops and keeps the result of its previous pass.
            if sizes.all():
                means = stats[:, 2:] / (sizes[:, None] * _FIXED_POINT_SCALE)
                cost = max(
                    stats[:, 1].sum() / _FIXED_POINT_SCALE**2
                    - sizes @ (means**2).sum(axis=1),
                    0,
                )
                results[run] = (cost, run, centroids, means)
                if (
                    sizes @ ((means - centroids) ** 2).sum(axis=1)
                    > _MIN_IMPROVEMENT * cost
                ):
                    runs[run] = means
        if not runs:
            break
    else:
        logger.warning(
            "%d of %d k-means runs have not converged in %d passes",
            len(runs),
            restarts,
            max_passes,
        )

    _, run, centroids, means = min(results.values())
    assigned = _assign_clusters(points, coordinates, {run: centroids}).withColumn(
        "centres", F.expr(_array_sql(means))
    )
    distance = F.sqrt(
        F.expr(_squared_distance_sql(coordinates, f"cluster * {len(coordinates)}"))
    )
    labels = F.lit(np.argsort(np.lexsort(means.T[::-1])).tolist())
    return assigned.select(
        *points.columns,
        labels[F.col("cluster")].alias("cluster"),
        distance.alias("distance"),
    )
