"""Date and team name consistency checks between the match and lineup providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import kickoff_day, lineup_day
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.overlap import set_overlap
from matchloom.operators.reshape import stack
from matchloom.scope import SLICE_KEY

# Minimum percentage of match dates that must overlap for a date join to be viable or partially viable.
VIABLE_DATE_OVERLAP = 90
PARTIAL_DATE_OVERLAP = 70
# Minimum percentage of team names that must overlap for two providers' naming to count as consistent.
CONSISTENT_NAME_OVERLAP = 80


def date_overlap(match_feed: DataFrame, lineup_feed: DataFrame) -> DataFrame:
    """Count shared and unmatched dates and classify the overlap, for each partition present in both feeds."""
    match_dates = match_feed.select(*SLICE_KEY, kickoff_day().alias("day"))
    lineup_dates = lineup_feed.select(*SLICE_KEY, lineup_day().alias("day"))
    overlap_pct = F.col("overlap_pct")
    shared_count = F.col("shared_values")
    status = (
        F.when(overlap_pct >= VIABLE_DATE_OVERLAP, "VIABLE")
        .when(overlap_pct >= PARTIAL_DATE_OVERLAP, "PARTIAL")
        .otherwise("PROBLEMATIC")
    )
    overlap = set_overlap(match_dates, lineup_dates, "day", SLICE_KEY).filter(
        "on_both_sides"
    )
    return overlap.select(
        *SLICE_KEY,
        F.col("left_values").alias("match_dates"),
        F.col("right_values").alias("lineup_dates"),
        shared_count.alias("shared_dates"),
        (F.col("left_values") - shared_count).alias("match_only"),
        (F.col("right_values") - shared_count).alias("lineup_only"),
        overlap_pct,
        status.alias("verdict"),
    )


def team_name_overlap(
    match_feed: DataFrame,
    lineup_feed: DataFrame,
    aliases: DataFrame,
    max_examples: int = 10,
) -> DataFrame:
    """Measure the overlap of raw and of canonical team names, for each partition present in both feeds."""

    def stack_name_variants(feed: DataFrame, name_col: Column) -> DataFrame:
        names = (
            feed.select(*SLICE_KEY, name_col.alias("raw"))
            .distinct()
            .withColumn("canonical", F.col("raw"))
        )
        variants = stack(
            "spelling", ["name"], {"raw": ["raw"], "canonical": ["canonical"]}
        )
        return canonicalize_teams(names, aliases, "canonical").select(
            *SLICE_KEY, variants
        )

    match_names = stack_name_variants(
        match_feed, F.explode(F.array("home_team", "away_team"))
    )
    lineup_names = stack_name_variants(lineup_feed, F.col("team"))
    overlap = set_overlap(
        match_names, lineup_names, "name", [*SLICE_KEY, "spelling"], max_examples
    ).filter("on_both_sides")
    is_consistent = F.col("overlap_pct") >= CONSISTENT_NAME_OVERLAP
    return overlap.select(
        *SLICE_KEY,
        "spelling",
        F.col("left_values").alias("match_teams"),
        F.col("right_values").alias("lineup_teams"),
        F.col("shared_values").alias("shared_teams"),
        "overlap_pct",
        is_consistent.alias("consistent"),
        F.when(is_consistent, F.array())
        .otherwise(F.col("first_missing"))
        .alias("missing_names"),
    )
