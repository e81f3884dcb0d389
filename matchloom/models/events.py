"""Pressing and carrying counts from the event log, which is by far the largest feed.

Events are always aggregated to counts before being joined to team names and matches.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.pitch import (
    EVENT_KINDS,
    MIN_CARRY_DISTANCE,
    event_kinds,
    is_progressive_carry,
)
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join, slice_join
from matchloom.scope import SLICE_KEY

SIDE_COUNTS = tuple(
    f"{side}_{kind}" for kind in EVENT_KINDS for side in ("home", "away")
)


def filter_covered_slices(df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Filter to the league-seasons configured for event loading, and add the provider's ids for each."""
    return slice_join(df, coverage, SLICE_KEY, "inner")


def flag_progressive_carries(
    events: DataFrame, min_distance: float = MIN_CARRY_DISTANCE
) -> DataFrame:
    """Add `is_progressive_carry` to every event."""
    return events.withColumn("is_progressive_carry", is_progressive_carry(min_distance))


def event_team_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each event kind per match, raw team name and `by` columns. Groups with no such events are omitted."""
    flagged_events = events.dropna(subset="team").withColumns(event_kinds())
    relevant_events = flagged_events.filter(
        reduce(operator.or_, map(F.col, EVENT_KINDS))
    )
    return relevant_events.groupBy("match_id", "team", *by).agg(
        *(F.count_if(kind).alias(kind) for kind in EVENT_KINDS)
    )


def event_match_summary(
    events: DataFrame, match_list: DataFrame, coverage: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return one row of home and away event counts per logged match in a covered league-season.

    Events and the match list share a provider, so home and away are matched on raw team names, which are
    canonicalized last. Matches missing from `match_list` are dropped, and a team with no events gets zero counts.
    """
    provider_id_columns = ["competition_id", "season_id"]
    counts = event_team_counts(
        filter_covered_slices(events, coverage), by=[*SLICE_KEY, *provider_id_columns]
    )
    joined = lookup_join(
        counts, match_list, ["match_id", *provider_id_columns], "inner"
    )
    side_aggs = [
        F.sum(
            F.when(F.col("team") == F.col(f"{side}_team"), F.col(kind)).otherwise(0)
        ).alias(f"{side}_{kind}")
        for kind in EVENT_KINDS
        for side in ("home", "away")
    ]
    match_columns = ("match_id", "match_date", "home_team", "away_team")
    summary = (
        joined.groupBy(*match_columns, *SLICE_KEY)
        .agg(*side_aggs)
        .select(*match_columns, *SIDE_COUNTS, *SLICE_KEY)
    )
    return canonicalize_teams(summary, aliases, "home_team", "away_team")


def matches_with_event_metrics(matches: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join the event provider's counts to the xG provider's matches on date, home team and away team.

    Fixtures logged more than once are deduplicated to the lowest `match_id`, so no match is dropped or duplicated.
    """
    join_keys = ["match_day", "home_team", "away_team"]
    first_log = F.min(F.struct("match_id", *SLICE_KEY, *SIDE_COUNTS)).alias("log")
    deduplicated_logs = (
        summary.withColumnRenamed("match_date", "match_day")
        .groupBy(*join_keys)
        .agg(first_log)
    )
    keyed_matches = matches.withColumn("match_day", F.col("match_date").cast("string"))
    match_columns = (
        "match_date",
        "home_team",
        "away_team",
        *SLICE_KEY,
        "result",
        "home_xg",
        "away_xg",
    )
    event_columns = (f"log.{column}" for column in ("match_id", *SIDE_COUNTS))
    return lookup_join(keyed_matches, deduplicated_logs, join_keys).select(
        *match_columns, *event_columns
    )
