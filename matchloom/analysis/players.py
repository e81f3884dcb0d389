"""Top players and how much their teams depend on them, derived from the `player_performance` mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.analysis.clubs import get_latest_season
from matchloom.functions.numbers import (
    exact_mean,
    exact_sum,
    round_half_even,
    round_half_up,
)
from matchloom.operators.joins import lookup_join
from matchloom.operators.ranking import top_k
from matchloom.scope import TEAM_SEASON_KEY

_PLAYER_CLUB_KEYS = ("player_name", "team", "league")
# A non-empty list of winning teams' players shorter than this is extended using the fallback win rate.
_MIN_LIST_SIZE = 5


def _xg_desc_order() -> list[Column]:
    return [F.desc_nulls_last("total_xg"), *map(F.asc_nulls_last, _PLAYER_CLUB_KEYS)]


def top_players(
    players: DataFrame, by: Sequence[str] = ("season",), k: int = 10
) -> DataFrame:
    """Return the top `k` rows by xG per `by` group. A player at two clubs is ranked separately for each."""
    goals_xg_ratio = round_half_even(F.try_divide("total_goals", "total_xg"), 2).alias(
        "goals_xg_ratio"
    )
    metric_columns = ("total_xg", "total_goals", "xg_per_90", "match_appearances")
    return top_k(players, _xg_desc_order(), k, by).select(
        *by, "place", *_PLAYER_CLUB_KEYS, *metric_columns, goals_xg_ratio
    )


def top_players_multi_season(
    players: DataFrame, by: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Return the top `k` players per `by` group by total xG for one club across all input seasons."""
    player_totals = players.groupBy(*by, *_PLAYER_CLUB_KEYS).agg(
        exact_sum("total_xg").alias("total_xg"),
        F.sum("total_goals").alias("total_goals"),
        exact_mean("xg_per_90").alias("xg_per_90"),
        F.sum("match_appearances").alias("match_appearances"),
    )
    return top_players(player_totals, by, k)


def top_xg_on_winning_teams(
    players: DataFrame,
    standings: DataFrame,
    leagues: Sequence[str],
    k: int = 10,
    min_appearances: int = 5,
    min_win_rate: float = 0.55,
    fallback_win_rate: float = 0.5,
    season: str | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Return the top `k` players by xG who meet `min_appearances` and whose teams meet `min_win_rate`.

    `season` defaults to the latest in `players`. Pass it explicitly if `players` is expensive to evaluate twice.
    If `min_win_rate` leaves one to four players, `fallback_win_rate` applies instead. A single scan covers
    both cases by keeping the top players on either side of the stricter threshold.
    Set `bucketed` for identically bucketed marts to use a bucketed join instead of a shuffle that can split skewed keys.
    """
    season = get_latest_season(players) if season is None else season
    in_scope = (F.col("season") == season) & F.col("league").isin(*leagues)
    eligible_players = players.filter(
        in_scope
        & (F.col("match_appearances") >= min_appearances)
        & (F.col("total_xg") > 0)
    )
    winning_teams = standings.filter(
        in_scope & (F.col("win_rate") >= min(min_win_rate, fallback_win_rate))
    )
    winning_teams = winning_teams.select(
        *TEAM_SEASON_KEY, (F.col("win_rate") >= min_win_rate).alias("qualifies")
    )
    join_keys = list(TEAM_SEASON_KEY)
    candidates = (
        eligible_players.join(winning_teams, join_keys)
        if bucketed
        else lookup_join(eligible_players, winning_teams, join_keys, "inner")
    )
    top_candidates = top_k(
        candidates, _xg_desc_order(), max(k, _MIN_LIST_SIZE), by=["qualifies"]
    ).drop("place")

    qualified_count = F.count_if("qualifies").over(Window.partitionBy("season"))
    top_candidates = top_candidates.withColumn(
        "falls_back", qualified_count.between(1, _MIN_LIST_SIZE - 1)
    )
    selected_players = top_candidates.filter(F.col("qualifies") | F.col("falls_back"))
    return top_k(selected_players, _xg_desc_order(), k, by=["season"]).select(
        "place",
        "player_name",
        *TEAM_SEASON_KEY,
        "total_xg",
        "total_goals",
        round_half_up(F.col("total_goals") / F.col("total_xg"), 2).alias(
            "conversion_rate"
        ),
        "match_appearances",
        F.when(F.col("falls_back"), fallback_win_rate)
        .otherwise(min_win_rate)
        .alias("min_win_rate"),
    )


def top_scorers(players: DataFrame) -> DataFrame:
    """Return the top scorer and their share of team goals for each team season with at least one goal.

    Ties are broken by ascending player name, nulls last.
    """
    goals = F.col("total_goals")
    name = F.col("player_name")
    by_team_season = players.dropna(subset=["team", "total_goals"]).groupBy(
        *TEAM_SEASON_KEY
    )
    teams = by_team_season.agg(
        F.min(F.struct(-goals, name.isNull(), name))["player_name"].alias("top_scorer"),
        F.max(goals).alias("top_scorer_goals"),
        F.sum(goals).alias("team_total_goals"),
    )
    goal_share = F.try_divide("top_scorer_goals", "team_total_goals")
    share_columns = {
        "goal_share": goal_share,
        "top_scorer_pct": round_half_up(100 * goal_share, 1),
    }
    return teams.filter(F.col("team_total_goals") > 0).withColumns(share_columns)


def top_scorer_share(players: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each top scorer's share of team goals, joined with the team's win rate."""
    win_rate_pct = round_half_up(100 * F.col("win_rate"), 1).alias("win_rate_pct")
    return top_scorers(players).join(
        standings.select(*TEAM_SEASON_KEY, "win_rate", win_rate_pct),
        list(TEAM_SEASON_KEY),
    )


def team_shares(players: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each player's share of the team's match-feed goals and xG, with the team's points and win rate."""
    return players.join(standings, list(TEAM_SEASON_KEY)).select(
        "player_name",
        *TEAM_SEASON_KEY,
        "total_goals",
        "total_xg",
        F.try_divide("total_goals", "goals_for").alias("goal_share"),
        F.try_divide("total_xg", "total_xg_for").alias("xg_share"),
        "points",
        "win_rate",
    )
