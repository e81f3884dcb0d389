"""Join the xG provider's appearances to the lineup provider's records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import appearance_day, lineup_day
from matchloom.functions.names import player_key
from matchloom.functions.numbers import finite, lenient_integer
from matchloom.functions.pitch import is_substitute
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join
from matchloom.scope import SLICE_KEY

LINEUP_COUNTS = ("sub_in", "shots_on_target", "fouls_committed")

_PLAYER_DAY_KEY = (*SLICE_KEY, "match_day", "team", "player_key")


def lineup_stat_columns() -> dict[str, Column]:
    """Return the stat columns for a lineup row: `started`, and each count as an integer that defaults to 0."""
    counts = {
        column: F.coalesce(lenient_integer(column), F.lit(0))
        for column in LINEUP_COUNTS
    }
    return {"started": ~is_substitute(), **counts}


def lineup_stat_aggregates() -> list[Column]:
    """Return aggregates that merge a player's lineup rows for one day, taking the max of `started` and each count."""
    return [F.max(stat).alias(name) for name, stat in lineup_stat_columns().items()]


def player_match_sheet(
    player_feed: DataFrame, lineup_feed: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row per appearance, enriched with the lineup stats for the same player, team and day.

    Lineup rows are aggregated per player and day before the join, so duplicates cannot cause join fan-out.
    """
    keyed_lineups = lineup_feed.withColumns(
        {"match_day": lineup_day(), "player_key": player_key("player")}
    )
    by_player_day = canonicalize_teams(keyed_lineups, aliases, "team").groupBy(
        *_PLAYER_DAY_KEY
    )
    lineup_stats = by_player_day.agg(
        F.count("*").alias("lineup_rows"), *lineup_stat_aggregates()
    )
    appearances = player_feed.withColumns(
        {"match_day": appearance_day(), "player_key": player_key("player")}
    )
    return lookup_join(
        canonicalize_teams(appearances, aliases, "team"), lineup_stats, _PLAYER_DAY_KEY
    ).select(
        *SLICE_KEY,
        "match_day",
        "team",
        F.col("player").alias("player_name"),
        F.col("minutes_played").alias("minutes"),
        "goals",
        finite("xg").alias("xg"),
        F.coalesce("lineup_rows", F.lit(0)).alias("lineup_rows"),
        "started",
        *LINEUP_COUNTS,
    )
