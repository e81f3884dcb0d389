"""Conform each provider's feed to its raw schema.

Rows are never dropped or merged, and implausible values are left for the data quality checks to detect. Columns
outside the feed's schema are dropped, except for the string columns listed in `keep`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchloom.functions.dates import kickoff_day
from matchloom.functions.numbers import lenient_integer
from matchloom.models.teams import canonicalize_teams
from matchloom.scope import build_partition_filter, collect_partitions
from matchloom.sources.feeds import LandingZone
from matchloom.sources.schemas import (
    FEED_SCHEMAS,
    LINEUP_NUMERIC_COLUMNS,
    RAW_SCHEMAS,
    align_to_schema,
    nan_to_null,
    with_string_columns,
)

_MATCH_RENAMES = {
    "home_goals": "home_score",
    "away_goals": "away_score",
    "home_deep": "home_deep_completions",
    "away_deep": "away_deep_completions",
}
_PLAYER_RENAMES = {
    "player": "player_name",
    "player_position": "position",
    "minutes_played": "minutes",
    "yellow_cards": "yellow_card",
    "red_cards": "red_card",
}


def _landed(feed: DataFrame, feed_name: str, keep: Sequence[str]) -> DataFrame:
    return align_to_schema(feed, with_string_columns(FEED_SCHEMAS[feed_name], *keep))


def conform_matches(
    feed: DataFrame, aliases: DataFrame | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert kickoff to a date string and NaN to null, and canonicalize team names unless `aliases` is None."""
    matches = nan_to_null(_landed(feed, "match_feed", keep)).withColumn(
        "date", kickoff_day()
    )
    matches = matches.withColumnsRenamed(_MATCH_RENAMES).selectExpr(
        *RAW_SCHEMAS["matches"].names, *keep
    )
    return (
        matches
        if aliases is None
        else canonicalize_teams(matches, aliases, "home_team", "away_team")
    )


def conform_player_stats(
    feed: DataFrame, aliases: DataFrame | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert NaN to null and canonicalize team names unless `aliases` is None. Duplicate rows are preserved."""
    appearances = nan_to_null(_landed(feed, "player_feed", keep)).withColumnsRenamed(
        _PLAYER_RENAMES
    )
    appearances = appearances.selectExpr(*RAW_SCHEMAS["player_stats"].names, *keep)
    return (
        appearances
        if aliases is None
        else canonicalize_teams(appearances, aliases, "team")
    )


def conform_lineups(
    feed: DataFrame, aliases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Canonicalize team names and parse mixed-format numeric strings as nullable integers."""
    lineups = _landed(feed, "lineup_feed", keep).withColumnsRenamed(_PLAYER_RENAMES)
    lineups = lineups.withColumns(
        {
            column: lenient_integer(column, one_of_many=True)
            for column in LINEUP_NUMERIC_COLUMNS
        }
    )
    return canonicalize_teams(
        lineups.selectExpr(*RAW_SCHEMAS["lineups"].names, *keep), aliases, "team"
    )


# Maps each raw table to its source feed.
RAW_TABLE_FEEDS = {
    "matches": "match_feed",
    "player_stats": "player_feed",
    "lineups": "lineup_feed",
}

CONFORMERS = {
    "match_feed": conform_matches,
    "match_refetch": conform_matches,
    "player_feed": conform_player_stats,
    "lineup_feed": conform_lineups,
}


def conform_feed(landing: LandingZone, feed: str) -> DataFrame:
    """Read a match, player or lineup feed from the landing zone and conform it."""
    return CONFORMERS[feed](landing.read(feed), landing.read("team_aliases"))


def get_latest_matches(landing: LandingZone) -> DataFrame:
    """Return conformed matches, with each refetched partition replacing its initial load."""
    initial = landing.read("match_feed")
    refetched = landing.read("match_refetch")
    latest = initial.filter(
        ~build_partition_filter(collect_partitions(refetched))
    ).unionByName(refetched)
    return conform_matches(latest, landing.read("team_aliases"))
