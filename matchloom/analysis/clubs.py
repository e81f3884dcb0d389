"""Team tables, trends and rankings derived from the `league_standings` mart.

The mart aggregates records with a null team name into one row per slice. That row is not a club and is excluded here.
Every sort uses the row's key as the final tie-breaker, so results do not depend on how the data is partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.analysis.profiles import pressing_intensity
from matchloom.functions.numbers import (
    exact_mean,
    exact_mean_difference,
    round_half_even,
    round_half_up,
    rounded_mean,
)
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import slice_join
from matchloom.operators.ranking import exact_median, top_k, with_rank
from matchloom.operators.reshape import stack
from matchloom.scope import LAST_COMPLETE_SEASON, TEAM_SEASON_KEY
from matchloom.session import materialize

_CLUB_KEYS = ("team", "league")


def filter_named_teams(standings: DataFrame) -> DataFrame:
    """Drop rows with a null team name."""
    return standings.dropna(subset="team")


def get_latest_season(mart: DataFrame, default: str = LAST_COMPLETE_SEASON) -> str:
    """Return the latest season in a mart, or `default` if it is empty."""
    season = mart.agg(F.max("season")).first()[0]
    return default if season is None else season


def team_directory(standings: DataFrame) -> DataFrame:
    """List each league's teams with their season range and the league's latest season."""
    season_ranges = standings.groupBy(*_CLUB_KEYS).agg(
        F.count("*").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    season_ranges = materialize(season_ranges)
    latest_seasons = season_ranges.groupBy("league").agg(
        F.max("last_season").alias("league_latest_season")
    )
    return slice_join(
        filter_named_teams(season_ranges), latest_seasons, ["league"]
    ).select(*season_ranges.columns, "league_latest_season")


def season_trend(standings: DataFrame) -> DataFrame:
    """Average xG, pressing, deep completions and win rate across teams for each season."""
    ppda = rounded_mean("avg_ppda", 2)
    by_season = filter_named_teams(standings).groupBy("season")
    return by_season.agg(
        rounded_mean("total_xg_for", 2).alias("avg_xg_for"),
        rounded_mean("total_xg_against", 2).alias("avg_xg_against"),
        ppda.alias("avg_ppda"),
        rounded_mean("avg_deep_completions", 1).alias("avg_deep"),
        rounded_mean("win_rate", 3).alias("avg_win_rate"),
        round_half_even(pressing_intensity(ppda), 3).alias("pressing_intensity"),
    )


def league_table(
    standings: DataFrame, by: Sequence[str] = ("season",), k: int = 40
) -> DataFrame:
    """Return the top `k` team seasons per `by` group, across leagues, ranked by points and then goals scored."""
    order = [F.desc("points"), F.desc_nulls_last("goals_for"), *TEAM_SEASON_KEY]
    key_columns = [column for column in TEAM_SEASON_KEY if column not in by]
    metric_columns = (
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "total_xg_for",
        "avg_ppda",
        "points",
    )
    return top_k(filter_named_teams(standings), order, k, by).select(
        *by, "place", *key_columns, *metric_columns
    )


def _club_means(standings: DataFrame) -> DataFrame:
    """Compute exact, unrounded means across seasons for each club and league."""
    by_club = filter_named_teams(standings).groupBy(*_CLUB_KEYS)
    return by_club.agg(
        exact_mean("total_xg_for").alias("xg_for"),
        exact_mean("total_xg_against").alias("xg_against"),
        exact_mean_difference("total_xg_for", "total_xg_against").alias("xg_diff"),
        exact_mean("avg_ppda").alias("ppda"),
        exact_mean("win_rate").alias("win_rate"),
        F.avg("goals_for").alias("goals_for"),
        F.avg("points").alias("points"),
    )


def _success_metric_columns() -> list[Column]:
    return [
        round_half_up("win_rate", 3).alias("avg_win_rate"),
        round_half_up("points", 0).alias("avg_points"),
    ]


def club_leaderboards(standings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` clubs across all seasons for attack, defence, pressing, xG difference and finishing."""
    descending, ascending = F.lit(-1), F.lit(1)
    leaderboards = {
        "attack": (round_half_up("xg_for", 2), descending),
        "defence": (round_half_up("xg_against", 2), ascending),
        "pressing": (round_half_up("ppda", 2), ascending),
        "xg_difference": (round_half_up("xg_diff", 2), descending),
        "finishing": (
            round_half_up(F.try_divide("goals_for", "xg_for"), 3),
            descending,
        ),
    }
    entries = _club_means(standings).select(
        "*", stack("board", ["score", "direction"], leaderboards)
    )
    order = [(F.col("score") * F.col("direction")).asc_nulls_last(), *_CLUB_KEYS]
    return top_k(entries, order, k, by=["board"]).select(
        "board", "place", *_CLUB_KEYS, "score", *_success_metric_columns()
    )


def xg_outlier_clubs(
    standings: DataFrame,
    high_xg: float = 50,
    low_win_rate: float = 0.35,
    low_xg: float = 40,
    high_win_rate: float = 0.4,
    k: int = 5,
) -> DataFrame:
    """Return up to `k` clubs with high xG and a low win rate, and up to `k` with low xG and a high win rate."""
    xg, win_rate = F.col("xg_for"), F.col("win_rate")
    is_underachiever = (xg > high_xg) & (win_rate < low_win_rate)
    is_overachiever = (xg < low_xg) & (win_rate > high_win_rate)
    outlier_types = {
        "underachiever": (is_underachiever, round_half_up(xg, 2)),
        "overachiever": (is_overachiever, round_half_up(win_rate, 3)),
    }
    outliers = (
        _club_means(standings)
        .select("*", stack("kind", ["applies", "extent"], outlier_types))
        .filter("applies")
    )
    ranked = top_k(outliers, [F.desc("extent"), *_CLUB_KEYS], k, by=["kind"])
    return ranked.select(
        "kind",
        "place",
        *_CLUB_KEYS,
        round_half_up(xg, 2).alias("avg_xg_for"),
        *_success_metric_columns(),
    )


def composite_club_ranking(standings: DataFrame, k: int = 5) -> DataFrame:
    """Rank all clubs by xG, xG difference and PPDA, and return the `k` with the lowest rank sum."""
    rank_criteria = {
        "rank_xg": [-F.col("xg_for")],
        "rank_xg_diff": [-F.col("xg_diff")],
        "rank_pressing": ["ppda"],
    }
    output_metrics = {
        "avg_xg_for": round_half_up("xg_for", 2),
        "xg_diff": round_half_up("xg_diff", 2),
        "avg_ppda": round_half_up("ppda", 2),
        "win_rate": round_half_up("win_rate", 3),
        "avg_points": round_half_up("points", 0),
    }
    entries = _club_means(standings).select(
        *_CLUB_KEYS,
        *(value.alias(name) for name, value in output_metrics.items()),
        stack("pillar", ["sort_value"], rank_criteria),
    )
    ranked = with_rank(materialize(entries), "rank", F.col("sort_value"), by=["pillar"])
    clubs = ranked.groupBy(*_CLUB_KEYS, *output_metrics).agg(
        *(
            F.max(F.when(F.col("pillar") == criterion, F.col("rank"))).alias(criterion)
            for criterion in rank_criteria
        ),
        F.sum("rank").alias("combined_rank"),
    )
    return clubs.orderBy("combined_rank", *_CLUB_KEYS).limit(k)


def lowest_xg_seasons(
    standings: DataFrame, leagues: DataFrame, aliases: DataFrame, k: int = 6
) -> DataFrame:
    """Return the `k` lowest-xG seasons of the leagues' showcase clubs (`k` in total, not per club)."""
    showcase_teams = canonicalize_teams(
        leagues.select(F.col("showcase_team").alias("team")), aliases, "team"
    )
    # One club per league, so the list is small enough to broadcast.
    seasons = standings.join(F.broadcast(showcase_teams), "team", "left_semi")
    lowest_seasons = seasons.orderBy(
        F.asc_nulls_last("total_xg_for"), *TEAM_SEASON_KEY
    ).limit(k)
    xg_differential = round_half_up(
        F.col("total_xg_for") - F.col("total_xg_against"), 2
    ).alias("xg_differential")
    metric_columns = ("wins", "losses", "win_rate", "goals_for", "goals_against")
    return lowest_seasons.select(
        *TEAM_SEASON_KEY, "total_xg_for", xg_differential, *metric_columns
    )


def team_conversion(standings: DataFrame) -> DataFrame:
    """Compute the conversion rate (goals scored per unit of xG) for each team season."""
    conversion_rate = round_half_up(F.try_divide("goals_for", "total_xg_for"), 3).alias(
        "conversion_rate"
    )
    teams = filter_named_teams(standings)
    return teams.select(
        *TEAM_SEASON_KEY,
        "total_xg_for",
        "goals_for",
        conversion_rate,
        "win_rate",
        "points",
    )


def conversion_quadrants(standings: DataFrame) -> DataFrame:
    """Flag whether each team season's xG exceeds the season median and whether its conversion rate exceeds 1."""
    teams = materialize(team_conversion(standings))
    medians = exact_median(teams, "total_xg_for", by=["season"])
    return slice_join(teams, medians, ["season"]).select(
        *teams.columns,
        F.col("median").alias("median_xg"),
        (F.col("total_xg_for") > F.col("median")).alias("high_volume"),
        (F.col("conversion_rate") > 1).alias("high_conversion"),
    )
