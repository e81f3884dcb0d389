"""Entry points for the streaming jobs, each taking a Spark session and a feed landing directory.

Each call streams all available files into a new work directory and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from matchloom.session import new_work_dir
from matchloom.sources.feeds import LandingZone
from matchloom.streaming.events import EventWindows
from matchloom.streaming.matches import LiveStandings, MatchLinks, MatchUpsert


def current_fixtures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the most recently fetched version of each fixture."""
    return MatchUpsert(
        LandingZone(spark, feed_dir), new_work_dir(spark, "fixtures")
    ).catch_up()


def live_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return league standings computed incrementally from match results."""
    return LiveStandings(
        LandingZone(spark, feed_dir), new_work_dir(spark, "standings")
    ).catch_up()


def event_windows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's pressing and carrying counts per 15-minute window of play."""
    return EventWindows(
        LandingZone(spark, feed_dir), new_work_dir(spark, "event-windows")
    ).catch_up()


def linked_fixtures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the fixtures whose result and both lineups have arrived."""
    return MatchLinks(
        LandingZone(spark, feed_dir), new_work_dir(spark, "links")
    ).catch_up()
