"""Match fixtures to lineups one-to-one, allowing for provider dates that differ by a day for late kickoffs.

A *fixture* is a distinct league-season, date, home team and away team in the match feed. A *lineup* is a distinct
league-season, date and pair of teams under one `game` in the lineup feed; it does not identify the home team.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import lineup_day, try_parse_date
from matchloom.functions.numbers import percent
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.assignment import assign_by_day
from matchloom.operators.joins import lookup_join
from matchloom.scope import (
    FIXTURE_KEY,
    SLICE_KEY,
    build_partition_filter,
    collect_partitions,
)
from matchloom.session import materialize

MAX_DAY_SHIFT = 1


def _distinct_lineup_sides(lineup_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per league-season, game and canonical team, with the game's nullable `lineup_date`."""
    raw_sides = lineup_feed.select(*SLICE_KEY, "game", "team").distinct()
    return (
        canonicalize_teams(raw_sides, aliases, "team")
        .distinct()
        .withColumn("lineup_date", try_parse_date(lineup_day()))
    )


def _find_candidate_lineups(
    fixtures: DataFrame, sides: DataFrame, max_shift: int
) -> DataFrame:
    """Pair each fixture with the `lineup_date` of every lineup for the same two teams within `max_shift` days.

    Exploding the day offsets turns the range join into an equi-join. Lineups are never expanded into team pairs, since
    a malformed `game` label can cover any number of teams. Instead, each fixture joins on whichever team has fewer
    games, then semi-joins on the other. This avoids join fan-out even if one club plays in a third of all games.
    """
    game_counts = sides.groupBy(*SLICE_KEY, "team").count()
    probes = fixtures.filter(F.col("home_team") != F.col("away_team"))
    for side in ("home", "away"):
        join_keys = [*SLICE_KEY, f"{side}_team"]
        probes = lookup_join(
            probes, game_counts.toDF(*join_keys, f"{side}_games"), join_keys, "inner"
        )
    home_has_fewer_games = F.col("home_games") <= F.col("away_games")
    probes = probes.select(
        *FIXTURE_KEY,
        F.when(home_has_fewer_games, F.col("home_team"))
        .otherwise(F.col("away_team"))
        .alias("team"),
        F.when(home_has_fewer_games, F.col("away_team"))
        .otherwise(F.col("home_team"))
        .alias("other_team"),
        F.explode(F.lit(list(range(-max_shift, max_shift + 1)))).alias("shift"),
    ).withColumn("lineup_date", F.date_add("match_date", "shift"))
    candidates = lookup_join(
        probes, sides, [*SLICE_KEY, "team", "lineup_date"], "inner"
    )
    opponents = sides.select(*SLICE_KEY, "game", F.col("team").alias("other_team"))
    return (
        lookup_join(candidates, opponents, opponents.columns, "left_semi")
        .select(*FIXTURE_KEY, "lineup_date")
        .distinct()
    )


def assign_lineups(
    match_feed: DataFrame,
    lineup_feed: DataFrame,
    aliases: DataFrame,
    max_shift: int = MAX_DAY_SHIFT,
) -> DataFrame:
    """Return all fixtures in league-seasons that have lineups, with `lineup_date` and `day_shift` (null if unmatched).

    Each lineup is assigned at most once. The assignment maximizes the number of links, then the number of same-day
    links. Remaining ties are broken by earlier fixture, then by home team in ascending order, and by earlier lineup.
    """
    sides = materialize(_distinct_lineup_sides(lineup_feed, aliases))
    matches = match_feed.filter(build_partition_filter(collect_partitions(sides)))
    matches = (
        matches.withColumn("match_date", F.col("kickoff").cast("date"))
        .select(*FIXTURE_KEY)
        .dropna()
    )
    fixtures = materialize(
        canonicalize_teams(matches, aliases, "home_team", "away_team").distinct()
    )

    team_pair = {
        "team_a": F.least("home_team", "away_team"),
        "team_b": F.greatest("home_team", "away_team"),
    }
    candidates = _find_candidate_lineups(
        fixtures, sides.dropna(), max_shift
    ).withColumns(team_pair)
    links = assign_by_day(
        candidates, [*SLICE_KEY, *team_pair], "match_date", "lineup_date", max_shift
    ).drop(*team_pair)
    return fixtures.join(links, list(FIXTURE_KEY), "left").withColumn(
        "day_shift", F.datediff("lineup_date", "match_date")
    )


def link_rates(assignment: DataFrame, min_rate: float) -> DataFrame:
    """Compute the percentage of fixtures linked by `assign_lineups` per league-season, and check it against `min_rate`.

    `shifted` counts the links that an exact-date join would have missed.
    """
    counts = assignment.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("fixtures"),
        F.count("lineup_date").alias("linked"),
        F.count_if(F.col("day_shift") != 0).alias("shifted"),
    )
    rate = percent("linked", "fixtures")
    return counts.withColumns({"link_rate": rate, "passed": rate >= min_rate})
