"""Predictors of winning: linear regressions on team seasons, and effect sizes and odds ratios on team matches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.analysis.clubs import team_conversion
from matchloom.analysis.players import top_scorers
from matchloom.operators.bootstrap import bootstrap_fit
from matchloom.operators.joins import slice_join
from matchloom.operators.regression import fit_logistic, line_points, linear_fit
from matchloom.operators.reshape import stack
from matchloom.scope import TEAM_SEASON_KEY
from matchloom.session import materialize, create_small_df

EFFECT_METRICS = (
    "xg_for",
    "np_xg_for",
    "xg_diff",
    "ppda",
    "deep_completions",
    "goals_scored",
)
WIN_FEATURES = ("xg_for", "xg_against", "ppda", "deep_completions", "is_home")

_FIT_KEYS = ("season", "predictor")


def _win_rate_points(standings: DataFrame, players: DataFrame) -> DataFrame:
    """Return one row per team season and `predictor`, with its value as `x` and the win percentage as `y`."""
    teams = team_conversion(standings).join(
        top_scorers(players), list(TEAM_SEASON_KEY), "left"
    )
    predictors = {
        "total_xg": ["total_xg_for"],
        "conversion_rate": ["conversion_rate"],
        "top_scorer_pct": ["top_scorer_pct"],
    }
    return teams.select(
        *TEAM_SEASON_KEY,
        stack("predictor", ["x"], predictors),
        (100 * F.col("win_rate")).alias("y")
    )


def win_rate_fits(standings: DataFrame, players: DataFrame) -> DataFrame:
    """Fit per-season linear regressions of win percentage on each of total xG, conversion and top-scorer share."""
    return linear_fit(_win_rate_points(standings, players), "x", "y", by=_FIT_KEYS)


def win_rate_uncertainty(standings: DataFrame, players: DataFrame) -> DataFrame:
    """Fit the win rate regressions per league across seasons, with 95% confidence intervals for slope and R squared.

    A club's seasons are correlated, so the bootstrap resamples clubs rather than seasons. Treating the seasons as
    independent would make the intervals too narrow.
    """
    fits = bootstrap_fit(
        _win_rate_points(standings, players),
        "x",
        "y",
        cluster="team",
        by=["league", "predictor"],
    )
    return fits.withColumnRenamed("clusters", "clubs")


def trend_points(
    fits: DataFrame, num_points: int = 60, num_top_scorer_points: int = 100
) -> DataFrame:
    """Generate evenly spaced points along each `win_rate_fits` regression line for plotting."""
    point_count = F.when(
        F.col("predictor") == "top_scorer_pct", num_top_scorer_points
    ).otherwise(num_points)
    return line_points(fits, _FIT_KEYS, point_count)


def win_loss_effect_sizes(team_matches: DataFrame) -> DataFrame:
    """Compute Cohen's d (mean difference in pooled standard deviations) for wins vs. losses per league and metric."""

    def compute_stats(metric: str) -> list[Column]:
        count = F.count(metric)
        return [
            count,
            F.avg(metric),
            F.var_pop(metric) * count,
            F.min(metric) < F.max(metric),
        ]

    stats = stack(
        "metric",
        ["n", "mean", "squares", "varies"],
        {name: compute_stats(name) for name in EFFECT_METRICS},
    )
    per_result = team_matches.groupBy("league", "match_result").agg(stats)

    def pivot_win_loss(column: str) -> list[Column]:
        return [
            F.max(F.when(F.col("match_result") == result, F.col(column)))
            for result in ("win", "loss")
        ]

    n_wins, n_losses = (F.coalesce(count, F.lit(0)) for count in pivot_win_loss("n"))
    win_mean, loss_mean = pivot_win_loss("mean")
    pooled_stddev = F.sqrt(
        F.try_divide(sum(pivot_win_loss("squares")), n_wins + n_losses - 2)
    )
    is_estimable = (
        (n_wins >= 2) & (n_losses >= 2) & F.greatest(*pivot_win_loss("varies"))
    )
    return per_result.groupBy("league", "metric").agg(
        n_wins.alias("n_wins"),
        n_losses.alias("n_losses"),
        win_mean.alias("win_mean"),
        loss_mean.alias("loss_mean"),
        F.when(is_estimable, F.try_divide(win_mean - loss_mean, pooled_stddev)).alias(
            "effect_size"
        ),
    )


def win_factor_weights(team_matches: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Estimate the win odds ratio for a one standard deviation increase in each feature, per league.

    The odds ratios come from an L2-regularised logistic regression, so each controls for the other
    features. Leagues with only one label class (all wins or no wins) cannot be fitted and are excluded.
    """
    spark = team_matches.sparkSession
    complete_rows = team_matches.dropna(
        subset=["goals_scored", "goals_conceded", *WIN_FEATURES]
    )
    features = [F.col(feature).cast("double") for feature in WIN_FEATURES]
    training = materialize(
        complete_rows.select(
            "league", *features, (F.col("match_result") == "win").alias("won")
        )
    )

    def inverse_stddev(feature: str) -> Column:
        return F.when(
            F.min(feature) < F.max(feature),
            F.try_divide(F.lit(1), F.stddev_samp(feature)),
        ).otherwise(0)

    league_stats = training.groupBy("league").agg(
        F.count("*").alias("sides"),
        (F.min("won") < F.max("won")).alias("has_both_labels"),
        F.array(*map(F.avg, WIN_FEATURES)).alias("means"),
        F.array(*map(inverse_stddev, WIN_FEATURES)).alias("scales"),
    )
    leagues = league_stats.filter("has_both_labels").collect()
    standardised = slice_join(
        training, create_small_df(spark, leagues, league_stats.schema), ["league"]
    ).withColumns(
        {
            feature: (F.col(feature) - F.col("means")[index]) * F.col("scales")[index]
            for index, feature in enumerate(WIN_FEATURES)
        }
    )
    weights = fit_logistic(
        standardised,
        WIN_FEATURES,
        "won",
        "league",
        [row.league for row in leagues],
        l2_penalty,
    )
    odds_ratios = [
        (row.league, term, math.exp(weight), row.sides)
        for row in leagues
        for term, weight in zip(("intercept", *WIN_FEATURES), weights[row.league])
    ]
    return create_small_df(
        spark,
        odds_ratios,
        "league string, term string, odds_ratio double, sides bigint",
    )
