"""Staging models: typed matches, appearances and lineups, plus one row per team per match."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.reuse import reusable
from matchloom.sources.schemas import LINEUP_NUMERIC_COLUMNS, MODEL_SCHEMAS

MATCH_RESULTS = ("home_win", "draw", "away_win")

# Maps each home_/away_ column suffix to its output names for the team and for the opponent.
_SIDE_COLUMN_NAMES = {
    "team": ("team", "opponent"),
    "score": ("goals_scored", "goals_conceded"),
    "xg": ("xg_for", "xg_against"),
    "np_xg": ("np_xg_for", "np_xg_against"),
    "ppda": ("ppda", "opponent_ppda"),
    "deep_completions": ("deep_completions", "opponent_deep_completions"),
}


@reusable
def _match_columns() -> Mapping[str, Column]:
    home = F.col("home_score")
    away = F.col("away_score")
    return {
        "match_date": F.col("date").cast("date"),
        "result": F.when(home > away, "home_win")
        .when(home < away, "away_win")
        .otherwise("draw"),
        "xg_diff": F.col("home_xg") - F.col("away_xg"),
        "score_diff": home - away,
    }


@reusable
def _side_columns() -> Mapping[str, Column]:
    is_home, cols = F.col("is_home"), {}
    for suffix, (team_col, opponent_col) in _SIDE_COLUMN_NAMES.items():
        home = F.col(f"home_{suffix}")
        away = F.col(f"away_{suffix}")
        cols[team_col], cols[opponent_col] = F.when(is_home, home).otherwise(
            away
        ), F.when(is_home, away).otherwise(home)
    score_diff = cols["goals_scored"] - cols["goals_conceded"]
    return cols | {
        "match_result": F.when(score_diff > 0, "win")
        .when(score_diff < 0, "loss")
        .otherwise("draw"),
        "points": F.when(score_diff > 0, 3)
        .when(score_diff == 0, 1)
        .otherwise(0)
        .cast("bigint"),
        "xg_diff": cols["xg_for"] - cols["xg_against"],
        "score_diff": score_diff,
    }


def stage_matches(raw_matches: DataFrame) -> DataFrame:
    """Add each match's result and home-minus-away differences. A null score is treated as a draw."""
    return raw_matches.withColumns(_match_columns()).selectExpr(
        *MODEL_SCHEMAS["stage_matches"].names
    )


def stage_player_stats(raw_player_stats: DataFrame) -> DataFrame:
    """Select appearance columns in model schema order. Null `own_goals` becomes 0; other nulls are preserved."""
    return raw_player_stats.fillna(0, "own_goals").selectExpr(
        *MODEL_SCHEMAS["stage_player_stats"].names
    )


def stage_lineups(raw_lineups: DataFrame) -> DataFrame:
    """Fill null lineup counts with 0, so that `sub_in` > 0 identifies a substitution."""
    return raw_lineups.fillna(0, LINEUP_NUMERIC_COLUMNS).selectExpr(
        *MODEL_SCHEMAS["stage_lineups"].names
    )


def team_matches(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, called sides, one from each team's perspective.

    Points are derived from the score, not the result label, so a match with a null score is a draw worth 0 points.
    Selecting each column by `is_home` scans the matches once and lets Spark prune unused columns.
    """
    sides = matches.withColumn("is_home", F.explode(F.lit([True, False]))).withColumns(
        _side_columns()
    )
    return sides.selectExpr(*MODEL_SCHEMAS["team_matches"].names)


def winning_matches(sides: DataFrame) -> DataFrame:
    """Return the winning team's row for every match that has a winner."""
    return sides.filter(F.col("match_result") == "win")
