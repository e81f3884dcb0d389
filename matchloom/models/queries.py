"""Query entry points for the conformed feeds and models. Each takes a SparkSession and a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.models import (
    events,
    identity,
    linked_sheet,
    match_sheet,
    player_links,
    player_marts,
    rivalries,
    teams,
)
from matchloom.models.conform import conform_feed
from matchloom.models.lineage import unaliased_player_stats, build_live_model
from matchloom.sources.feeds import LandingZone, read_feeds


def canonical_team_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Map each provider's team name spellings to the canonical name used as the join key across feeds."""
    landing = LandingZone(spark, feed_dir)
    feeds = {feed: landing.read(feed) for feed in teams.TEAM_COLUMNS}
    return teams.team_spellings(feeds, landing.read("team_aliases"))


def conform_player_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Conform the player feed to the raw player schema."""
    return conform_feed(LandingZone(spark, feed_dir), "player_feed")


def conform_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Conform the lineup feed to the raw lineup schema, casting numeric strings to integers."""
    return conform_feed(LandingZone(spark, feed_dir), "lineup_feed")


def stage_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return typed matches with their result, xG difference and score difference."""
    return build_live_model(spark, feed_dir, "stage_matches")


def stage_player_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return typed player appearances."""
    return build_live_model(spark, feed_dir, "stage_player_stats")


def stage_lineups(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return typed lineup rows, with null counts filled with 0."""
    return build_live_model(spark, feed_dir, "stage_lineups")


def team_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return two rows per match, one from each team's perspective."""
    return build_live_model(spark, feed_dir, "team_matches")


def winning_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the winning team's row for every match that has a winner."""
    return build_live_model(spark, feed_dir, "winning_matches")


def head_to_head_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return result counts, goals and mean xG per team pair and league season, the input to `head_to_head`."""
    return build_live_model(spark, feed_dir, "head_to_head_pairs")


def league_standings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the standings for each league season, with goals, xG, pressing and win rate."""
    return build_live_model(spark, feed_dir, "league_standings")


def winning_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return team metrics aggregated by league season, match result and home or away."""
    return build_live_model(spark, feed_dir, "winning_profiles")


def player_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return season totals, per-90 rates and the primary position of each player at each club."""
    return build_live_model(spark, feed_dir, "player_performance")


def tactical_analysis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return pressing intensity, pressing consistency and deep completions per team and season."""
    return build_live_model(spark, feed_dir, "tactical_analysis")


def team_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's z-scores for xG, pressing and deep completions within its league season."""
    return build_live_model(spark, feed_dir, "team_comparison")


def head_to_head(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return head-to-head records per league season, counting each match twice (once per side)."""
    return build_live_model(spark, feed_dir, "head_to_head")


def head_to_head_all_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return head-to-head records across all leagues and seasons, counting each match once."""
    return rivalries.head_to_head_all_time(team_matches(spark, feed_dir))


def primary_positions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each player's most frequent position per club and season."""
    landing = LandingZone(spark, feed_dir)
    return player_marts.primary_positions(
        unaliased_player_stats(landing), landing.read("team_aliases")
    )


def player_match_sheet(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join each appearance's xG stats to the player's lineup record for that match."""
    return match_sheet.player_match_sheet(
        *read_feeds(spark, feed_dir, "player_feed", "lineup_feed", "team_aliases")
    )


def linked_match_sheet(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Join each appearance to its lineup record, tolerating a one-day offset and name spelling differences."""
    feeds = ("player_feed", "match_feed", "lineup_feed", "team_aliases")
    return linked_sheet.linked_match_sheet(*read_feeds(spark, feed_dir, *feeds))


def player_identities(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a crosswalk that assigns each player one ID across providers, spellings and transfers."""
    feeds = ("player_feed", "lineup_feed", "event_feed", "match_list", "team_aliases")
    return identity.resolve_players(*read_feeds(spark, feed_dir, *feeds))


def progressive_carries(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return all events, flagging the carries that move the ball a significant distance forward."""
    flagged = events.flag_progressive_carries(
        LandingZone(spark, feed_dir).read("event_feed")
    )
    return flagged.select(
        "event_id", "match_id", "team", "event_type", "is_progressive_carry"
    )


def event_team_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count pressures, passes under pressure and progressive carries per team and match in the event feed."""
    return events.event_team_counts(LandingZone(spark, feed_dir).read("event_feed"))


def event_match_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return both teams' event counts, one row per match with event data in a covered league season."""
    feeds = ("event_feed", "match_list", "event_coverage", "team_aliases")
    return events.event_match_summary(*read_feeds(spark, feed_dir, *feeds))


def matches_with_event_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Enrich the xG provider's matches with the event provider's counts, where available."""
    return events.matches_with_event_metrics(
        stage_matches(spark, feed_dir), event_match_summary(spark, feed_dir)
    )


def fuzzy_player_links(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Link each lineup name to its closest player feed name, allowing for different scripts, initials and typos."""
    return player_links.fuzzy_player_links(
        *read_feeds(spark, feed_dir, "lineup_feed", "player_feed")
    )
