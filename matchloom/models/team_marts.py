"""Marts that aggregate sides (one row per team per match) by team and season, or by match result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.numbers import exact_mean, round_half_up
from matchloom.functions.reuse import reusable
from matchloom.operators.joins import slice_join
from matchloom.scope import SLICE_KEY, TEAM_SEASON_KEY
from matchloom.session import materialize
from matchloom.sources.schemas import MODEL_SCHEMAS

# Maps each z-score to its source column and sign. Lower PPDA means more intense pressing, so it is inverted.
_Z_SCORES = {
    "xg_for_z": ("avg_xg_for", 1),
    "ppda_z": ("avg_ppda", -1),
    "deep_completions_z": ("avg_deep_completions", 1),
}


@reusable
def _averages(decimals: int, *columns: str) -> Sequence[Column]:
    return [
        round_half_up(F.avg(column), decimals).alias(f"avg_{column}")
        for column in columns
    ]


@reusable
def _count_results(result: str) -> Column:
    return F.count_if(F.col("match_result") == result)


@reusable
def _win_rate() -> Column:
    return round_half_up(_count_results("win") / F.count("*"), 3).alias("win_rate")


@reusable
def standings_counts() -> Sequence[Column]:
    """Return aggregates over sides for the additive integer measures of a league table."""
    return [
        F.count("*").alias("matches_played"),
        _count_results("win").alias("wins"),
        _count_results("draw").alias("draws"),
        _count_results("loss").alias("losses"),
        F.sum("points").alias("points"),
        F.sum("goals_scored").alias("goals_for"),
        F.sum("goals_conceded").alias("goals_against"),
    ]


@reusable
def _team_measures() -> Sequence[Column]:
    xg_for = F.sum("xg_for")
    xg_against = F.sum("xg_against")
    return [
        *standings_counts(),
        (F.sum("goals_scored") - F.sum("goals_conceded")).alias("goal_difference"),
        round_half_up(xg_for, 2).alias("total_xg_for"),
        round_half_up(xg_against, 2).alias("total_xg_against"),
        round_half_up(xg_for - xg_against, 2).alias("total_xg_difference"),
        *_averages(3, "xg_for", "xg_against", "np_xg_for", "ppda", "opponent_ppda"),
        round_half_up(F.min("ppda"), 3).alias("best_ppda"),
        round_half_up(F.max("ppda"), 3).alias("worst_ppda"),
        round_half_up(F.stddev_samp("ppda"), 3).alias("ppda_consistency"),
        *_averages(1, "deep_completions"),
        F.sum("deep_completions").cast("double").alias("total_deep_completions"),
        _win_rate(),
    ]


def team_seasons(sides: DataFrame) -> DataFrame:
    """Aggregate all measures used by the three team marts per team and season. Spark prunes unselected ones.

    To build several of these marts from one scan of `sides`, materialize the result and pass it to each as `teams`.
    """
    return sides.groupBy(*TEAM_SEASON_KEY).agg(*_team_measures())


def league_standings(sides: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Return the standings for each league season, with goals, xG, pressing and win rate."""
    teams = team_seasons(sides) if teams is None else teams
    return teams.selectExpr(*MODEL_SCHEMAS["league_standings"].names)


def winning_profiles(sides: DataFrame) -> DataFrame:
    """Aggregate team metrics by league season, match result and home or away."""
    return sides.groupBy(*SLICE_KEY, "match_result", "is_home").agg(
        F.count("*").alias("matches"),
        *_averages(2, "goals_scored", "goals_conceded"),
        *_averages(3, "xg_for", "xg_against", "xg_diff", "np_xg_for", "np_xg_against"),
        *_averages(3, "ppda", "opponent_ppda"),
        round_half_up(F.avg("ppda") - F.avg("opponent_ppda"), 3).alias("avg_ppda_diff"),
        *_averages(1, "deep_completions", "opponent_deep_completions"),
        round_half_up(F.stddev_samp("xg_for"), 3).alias("stddev_xg_for"),
        round_half_up(F.stddev_samp("ppda"), 3).alias("stddev_ppda"),
    )


def tactical_analysis(sides: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Return pressing intensity, pressing consistency and deep completions per team and season."""
    teams = team_seasons(sides) if teams is None else teams
    return teams.selectExpr(*MODEL_SCHEMAS["tactical_analysis"].names)


def team_comparison(sides: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Compute z-scores of each team's rounded season averages within its league season.

    A league season can have any number of clubs, so its mean and standard deviation are aggregated and joined
    back; a window would send all its rows to one task. Z-scores are null without at least two distinct values.
    """
    if teams is None:
        base_cols = [
            name
            for name in MODEL_SCHEMAS["team_comparison"].names
            if name not in _Z_SCORES
        ]
        teams = materialize(team_seasons(sides).selectExpr(*base_cols))
    league_aggs, z_scores = [], {}
    for name, (column, sign) in _Z_SCORES.items():
        league_aggs.append(exact_mean(column).alias(f"{name}_mean"))
        league_aggs.append(
            F.when(F.min(column) < F.max(column), F.stddev_samp(column)).alias(
                f"{name}_spread"
            )
        )
        deviation = sign * (F.col(column) - F.col(f"{name}_mean"))
        z_scores[name] = round_half_up(F.try_divide(deviation, f"{name}_spread"), 2)
    scored_teams = slice_join(
        teams, teams.groupBy(*SLICE_KEY).agg(*league_aggs), SLICE_KEY
    ).withColumns(z_scores)
    return scored_teams.selectExpr(*MODEL_SCHEMAS["team_comparison"].names)
