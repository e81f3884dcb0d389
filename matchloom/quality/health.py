"""A verdict on every source for every league and season, to be read before anything is loaded."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import slice_join
from matchloom.quality.profiling import MIN_ROWS, ratings_per_club
from matchloom.scope import ALL_SEASONS, SLICE_KEY
from matchloom.session import run_concurrently, create_small_df
from matchloom.sources.feeds import LandingZone
from matchloom.sources.schemas import FEED_SCHEMAS, PLAYER_XG_MEASURES

logger = logging.getLogger(__name__)

# Columns that each feed needs to be usable.
REQUIRED_COLUMNS = {
    "match_feed": ("home_team", "away_team", "home_xg", "away_xg"),
    "player_feed": ("player", "team", "minutes_played", *PLAYER_XG_MEASURES),
    "lineup_feed": (
        "player",
        "team",
        "player_position",
        "fouls_committed",
        "fouls_suffered",
        "saves",
    ),
    "club_ratings": ("team", "elo"),
}
_ROW_COUNT_COLUMNS = {
    "match_feed": "match_rows",
    "player_feed": "player_rows",
    "lineup_feed": "lineup_rows",
}


def _has_required_columns(landing: LandingZone, feed: str) -> bool:
    if not landing.has(feed):
        logger.warning("%s has not landed", feed)
        return False
    actual_columns = {name.lower() for name in landing.read_as_landed(feed).columns}
    if missing := [
        name for name in REQUIRED_COLUMNS[feed] if name not in actual_columns
    ]:
        logger.warning("%s lacks the columns %s", feed, ", ".join(missing))
    return not missing


def _row_counts(landing: LandingZone, seasons: Sequence[str]) -> DataFrame:
    """Every league and season with its rows in each feed, and the ratings of the league's showcase club."""

    def read_or_empty(feed: str) -> DataFrame:
        return (
            landing.read(feed)
            if landing.has(feed)
            else create_small_df(landing.spark, [], FEED_SCHEMAS[feed])
        )

    leagues = landing.read("leagues")
    aliases = read_or_empty("team_aliases")
    counts = leagues.select("league", F.explode(F.lit(list(seasons))).alias("season"))
    for feed, column in _ROW_COUNT_COLUMNS.items():
        counts = slice_join(
            counts,
            read_or_empty(feed).groupBy(*SLICE_KEY).agg(F.count("*").alias(column)),
            SLICE_KEY,
        )
    showcase_teams = canonicalize_teams(
        leagues.select("league", F.col("showcase_team").alias("team")), aliases, "team"
    )
    # One club per league, so the list is small enough to broadcast.
    rating_counts = ratings_per_club(read_or_empty("club_ratings"), aliases).join(
        F.broadcast(showcase_teams), "team"
    )
    return slice_join(
        counts,
        rating_counts.select("league", F.col("row_count").alias("rating_rows")),
        ["league"],
    ).fillna(0)


def source_health(
    landing: LandingZone, seasons: Sequence[str] = ALL_SEASONS
) -> DataFrame:
    """Per league and season: FAIL for a source without rows, WARN if it lacks volume or columns, else PASS.

    A feed that has not landed at all is reported and does not stop the audit. Missing players only warn,
    since matches can be loaded without them.
    """
    schema_results = run_concurrently(
        landing.spark,
        lambda feed: _has_required_columns(landing, feed),
        REQUIRED_COLUMNS,
    )
    has_columns = dict(zip(REQUIRED_COLUMNS, map(F.lit, schema_results)))

    def is_complete(feed: str) -> Column:
        return has_columns[feed] & (F.col(_ROW_COUNT_COLUMNS[feed]) >= MIN_ROWS[feed])

    def build_status(count_column: str, complete: Column) -> Column:
        return (
            F.when(F.col(count_column) == 0, "FAIL")
            .when(complete, "PASS")
            .otherwise("WARN")
        )

    statuses = {
        "xg_status": build_status(
            "match_rows", is_complete("match_feed") & is_complete("player_feed")
        ),
        "lineup_status": build_status("lineup_rows", is_complete("lineup_feed")),
        "rating_status": build_status("rating_rows", has_columns["club_ratings"]),
    }
    all_pass = F.forall(F.array(*statuses), lambda status: status == "PASS")
    return (
        _row_counts(landing, seasons)
        .withColumns(statuses)
        .withColumn("all_pass", all_pass)
    )
