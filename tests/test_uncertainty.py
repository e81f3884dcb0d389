"""Test that bootstrap intervals match a much larger NumPy simulation and cover a known true slope."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchloom.analysis.queries import win_rate_uncertainty
from matchloom.operators.bootstrap import bootstrap_fit, poisson_weight, resampled_lines
from matchloom.session import create_small_df
from matchloom.sql_specs import load_sql_spec
from tests.support import collect_sorted_rows, run_sql


def fit(spark, points, partitions=1, **options):
    points_df = create_small_df(
        spark, points, "group int, club int, x double, y double"
    ).repartition(partitions)
    return collect_sorted_rows(
        bootstrap_fit(points_df, "x", "y", "club", ["group"], **options)
    )


def fit_weighted_regressions(
    weights: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for values in (x, y):
        weights = weights[
            np.where(weights > 0, values, np.inf).min(1)
            < np.where(weights > 0, values, -np.inf).max(1)
        ]
    dx, dy = (
        values - (weights @ values / weights.sum(1))[:, None] for values in (x, y)
    )
    xx, xy, yy = ((weights * product).sum(1) for product in (dx * dx, dx * dy, dy * dy))
    return xy / xx, xy * xy / (xx * yy)


def test_weights_are_poisson_with_mean_one(spark):
    counts = dict(
        spark.range(200_000).groupBy(poisson_weight(F.xxhash64("id"))).count().collect()
    )
    for weight in range(6):
        assert counts[weight] / 200_000 == pytest.approx(
            math.exp(-1) / math.factorial(weight), abs=0.004
        )


def test_resamples_match_weighted_regression_with_extreme_outlier(spark):
    x, y = np.random.default_rng(5).normal(size=(2, 12))
    x[0] = -1e9
    points_df = create_small_df(
        spark, zip([0] * 12, range(12), x, y), "part int, club int, x double, y double"
    )
    resampled_df = points_df.withColumn(
        "resample", F.explode(F.lit(list(range(1, 41))))
    )
    resampled_df = resampled_df.withColumn(
        "weight", poisson_weight(F.xxhash64(F.xxhash64(F.lit(0), "club"), "resample"))
    )
    weights = np.array(collect_sorted_rows(resampled_df, "resample", "club", "weight"))[
        :, 2
    ].reshape(40, 12)
    fits = collect_sorted_rows(
        resampled_lines(points_df, "x", "y", "club", ["part"], 40),
        "resample",
        "slope",
        "r_squared",
    )
    assert 0 in weights[:, 0]
    assert np.allclose(
        np.array(fits)[1:, 1:].T,
        fit_weighted_regressions(weights, x, y),
        rtol=1e-8,
        atol=0,
    )


def test_intervals_cover_true_slope_with_clustered_errors(spark):
    rng = np.random.default_rng(0)
    points = [
        (group, 100 * group + club, x, 3 * x + error)
        for group in range(60)
        for club, (x, error) in enumerate(rng.normal(size=(50, 2)).tolist())
    ]
    covers_slope = [
        low <= 3 <= high
        for _, _, _, _, low, high, *_ in fit(spark, points * 6, resamples=400)
    ]
    assert 0.85 <= np.mean(covers_slope) < 1


def test_fit_is_order_and_partition_invariant_and_null_for_degenerate_groups(
    spark, configure
):
    rng = np.random.default_rng(1)
    points = [
        (0, i % 9, x * 1e9, y / 7)
        for i, (x, y) in enumerate(rng.normal(size=(300, 2)).tolist())
    ]
    points += [(0, 99, None, 1.0), (0, 99, math.nan, 1.0), (4, 1, None, 1.0)]
    points += [(1, i % 2, float(i), float(i)) for i in range(4)]
    points += [(2, i, 0.0, float(i)) for i in range(4)] + [
        (3, i, float(i), 0.1) for i in range(4)
    ]
    baseline = fit(spark, points, resamples=200)
    assert baseline[0][:3] == (0, 300, 9) and None not in baseline[0]
    assert baseline[1:] == [
        (group, 4, clubs, *[None] * 6) for group, clubs in ((1, 2), (2, 4), (3, 4))
    ]
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert fit(spark, points[::-1], partitions=7, resamples=200) == baseline


def test_win_rate_uncertainty_matches_simulation_on_sample_data(spark, sample_feeds):
    groups = defaultdict(list)
    rng = np.random.default_rng(2)
    statement = f"SELECT league, predictor, team, x, y FROM ({load_sql_spec('fit_points')}) WHERE x IS NOT NULL"
    for league, predictor, *point in run_sql(sample_feeds, statement)[1]:
        groups[league, predictor].append(point)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(win_rate_uncertainty(spark, sample_feeds))
    }
    assert actual.keys() == groups.keys()

    for key, points in groups.items():
        teams, x, y = map(np.array, zip(*points))
        clubs, club_indices = np.unique(teams, return_inverse=True)
        assert actual[key][:2] == (len(x), len(clubs))
        observed = fit_weighted_regressions(np.ones((1, len(x))), x, y)
        simulated = fit_weighted_regressions(
            rng.poisson(size=(40_000, len(clubs)))[:, club_indices], x, y
        )
        for (estimate, low, high), [expected], draws in zip(
            (actual[key][2:5], actual[key][5:]), observed, simulated
        ):
            bounds = np.quantile(draws, [0.01, 0.05, 0.95, 0.99]) + [
                -1e-7,
                1e-7,
                -1e-7,
                1e-7,
            ]
            assert estimate == pytest.approx(expected, rel=1e-9)
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
