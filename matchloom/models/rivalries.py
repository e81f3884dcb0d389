"""Head-to-head records between teams. `team_a` is always the name that sorts first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.numbers import round_half_up
from matchloom.functions.reuse import reusable
from matchloom.scope import SLICE_KEY
from matchloom.sources.schemas import MODEL_SCHEMAS


def _select_one_side_per_match(sides: DataFrame) -> DataFrame:
    """Keep the side whose team name sorts first, dropping matches with null or identical team names."""
    matches = sides.filter(F.col("team") < F.col("opponent"))
    return matches.withColumnsRenamed({"team": "team_a", "opponent": "team_b"})


@reusable
def _head_to_head_aggregates(multiplier: int) -> Sequence[Column]:
    result = F.col("match_result")
    totals = {
        "matches_played": F.count("*"),
        "team_a_wins": F.count_if(result == "win"),
        "draws": F.count_if(result == "draw"),
        "team_b_wins": F.count_if(result == "loss"),
        "team_a_goals": F.sum("goals_scored"),
        "team_b_goals": F.sum("goals_conceded"),
    }
    return [
        *((total * multiplier).alias(name) for name, total in totals.items()),
        round_half_up(F.avg("xg_for"), 3).alias("team_a_avg_xg"),
        round_half_up(F.avg("xg_against"), 3).alias("team_b_avg_xg"),
    ]


def head_to_head_pairs(sides: DataFrame, count_once: bool = False) -> DataFrame:
    """Compute the head-to-head record for each team pair and league season.

    The stored model counts both sides of a match, so matches, wins, draws and goals are double-counted, while
    rates and means are unaffected. Set `count_once` to get the actual counts.
    """
    return (
        _select_one_side_per_match(sides)
        .groupBy("team_a", "team_b", *SLICE_KEY)
        .agg(*_head_to_head_aggregates(1 if count_once else 2))
    )


def head_to_head(pairs: DataFrame) -> DataFrame:
    """Add the goal difference and both teams' win rates to the head-to-head records."""
    derived_cols = {
        "team_a_goal_difference": F.col("team_a_goals") - F.col("team_b_goals"),
        "team_a_win_rate": round_half_up(
            F.try_divide("team_a_wins", "matches_played"), 3
        ),
        "team_b_win_rate": round_half_up(
            F.try_divide("team_b_wins", "matches_played"), 3
        ),
    }
    return pairs.withColumns(derived_cols).selectExpr(
        *MODEL_SCHEMAS["head_to_head"].names
    )


def head_to_head_all_time(sides: DataFrame) -> DataFrame:
    """Compute head-to-head records across all leagues and seasons, counting each match once."""
    by_team_pair = _select_one_side_per_match(sides).groupBy("team_a", "team_b")
    return by_team_pair.agg(
        *_head_to_head_aggregates(1), F.max("match_date").alias("last_meeting")
    )
