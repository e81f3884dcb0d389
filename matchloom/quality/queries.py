"""Data quality checks and audits. Each query takes a Spark session and a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.models import linked_sheet
from matchloom.models.lineage import LiveModels, build_live_model
from matchloom.models.lineup_links import assign_lineups, link_rates
from matchloom.models.player_links import name_link_rates
from matchloom.models.queries import (
    canonical_team_names,
    fuzzy_player_links,
    linked_match_sheet,
)
from matchloom.quality import (
    agreement,
    assertions,
    catalogue,
    health,
    missing_aliases,
    profiling,
    reconciliation,
)
from matchloom.quality.alias_chains import audit_aliases
from matchloom.quality.linkage import MIN_MATCH_RATE, FeedLinks
from matchloom.sources.feeds import LandingZone, read_feeds

_LOADED_FEEDS = ("match_feed", "player_feed", "lineup_feed")


def warehouse_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the eighteen model assertions, log the overall result and return the failure count for each."""
    results, _ = assertions.run_checks(LiveModels(LandingZone(spark, feed_dir)))
    return results


def offending_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the rows that fail the model assertions."""
    return assertions.offending_rows(LiveModels(LandingZone(spark, feed_dir)))


def duplicate_team_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find teams that appear in more than one match on the same date."""
    return assertions.duplicate_team_dates(
        build_live_model(spark, feed_dir, "team_matches")
    )


def range_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count out-of-range xG and minutes values per league season."""
    landing = LandingZone(spark, feed_dir)
    return profiling.range_checks(
        {feed: landing.read(feed) for feed in profiling.RANGE_RULES}
    )


def null_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the data type and null rate of every feed column, per league season."""
    landing = LandingZone(spark, feed_dir)
    return profiling.null_profile(
        {feed: landing.read_as_landed(feed) for feed in _LOADED_FEEDS}
    )


def column_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report which pressing-related columns are present in the event feed, and their null rates."""
    return profiling.column_audit(
        LandingZone(spark, feed_dir).read_as_landed("event_feed")
    )


def volume_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check that each league season and each club's rating history meets the minimum row count."""
    landing = LandingZone(spark, feed_dir)
    feeds = {feed: landing.read(feed) for feed in profiling.MIN_ROWS}
    return profiling.volume_check(feeds, landing.read("team_aliases"))


def starter_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count starters and substitutes in the lineup feed, per league season."""
    return profiling.starter_counts(LandingZone(spark, feed_dir).read("lineup_feed"))


def distinct_player_estimates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the number of distinct player names in each feed."""
    landing = LandingZone(spark, feed_dir)
    feeds = {
        feed: landing.read(feed)
        for feed in ("player_feed", "lineup_feed", "event_feed")
    }
    return profiling.distinct_player_estimates(feeds)


def source_health(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pass, warn or fail for every source, league and season."""
    return health.source_health(LandingZone(spark, feed_dir))


def competition_inventory(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the event provider's seasons and match counts for each supported league."""
    return catalogue.competition_inventory(
        *read_feeds(spark, feed_dir, "competitions", "match_list", "leagues")
    )


def season_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare the event provider's seasons with ours for each supported league."""
    return catalogue.season_coverage(
        *read_feeds(spark, feed_dir, "competitions", "leagues")
    )


def orphan_appearances(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find player appearances that do not link to any match with lineups."""
    return FeedLinks.from_landing(LandingZone(spark, feed_dir)).orphan_appearances()


def lineup_teams_on_unlinked_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the teams in the lineup feed on dates with unlinked matches."""
    return FeedLinks.from_landing(
        LandingZone(spark, feed_dir)
    ).lineup_teams_on_unlinked_days()


def player_name_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the lineup player names that also appear in the player feed."""
    return FeedLinks.from_landing(LandingZone(spark, feed_dir)).player_name_overlap()


def lineup_link_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return one-to-one link rates between fixtures and lineups, with a date tolerance of one day."""
    assignment = assign_lineups(
        *read_feeds(spark, feed_dir, "match_feed", "lineup_feed", "team_aliases")
    )
    return link_rates(assignment, MIN_MATCH_RATE)


def player_link_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report how many lineup names link to the player feed by exact, normalized or fuzzy match."""
    return name_link_rates(fuzzy_player_links(spark, feed_dir))


def sheet_link_rates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report how many appearances link to a lineup record, and how many of those differ in date or spelling."""
    return linked_sheet.sheet_link_rates(linked_match_sheet(spark, feed_dir))


def date_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Check whether the match and lineup feeds cover the same dates."""
    return agreement.date_overlap(
        *read_feeds(spark, feed_dir, "match_feed", "lineup_feed")
    )


def team_name_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count the team names shared by the match and lineup feeds, before and after normalization."""
    return agreement.team_name_overlap(
        *read_feeds(spark, feed_dir, "match_feed", "lineup_feed", "team_aliases")
    )


def alias_suggestions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Suggest aliases for lineup team names that are missing from the match feed."""
    feeds = read_feeds(spark, feed_dir, "match_feed", "lineup_feed", "team_aliases")
    return missing_aliases.alias_suggestions(*feeds)


def alias_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Flag chained, cyclic, unnormalized and unused entries in the manually maintained alias table."""
    return audit_aliases(
        LandingZone(spark, feed_dir).read("team_aliases"),
        canonical_team_names(spark, feed_dir),
    )


def match_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile player goals and xG against team totals for every team and match day."""
    players_and_aliases = read_feeds(spark, feed_dir, "player_feed", "team_aliases")
    return reconciliation.match_reconciliation(
        build_live_model(spark, feed_dir, "team_matches"), *players_and_aliases
    )


def refetch_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the fixtures added, revised or removed by the refetch, with the resulting change in league points."""
    return reconciliation.refetch_changes(
        *read_feeds(spark, feed_dir, "match_feed", "match_refetch", "team_aliases")
    )
