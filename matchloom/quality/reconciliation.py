"""Reconcile player totals against team totals, and refetched matches against the original fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import appearance_day
from matchloom.functions.numbers import finite, round_half_up
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import stack, union_all
from matchloom.scope import (
    FIXTURE_KEY,
    SLICE_KEY,
    build_partition_filter,
    collect_partitions,
)
from matchloom.session import materialize
from matchloom.sources.schemas import nan_to_null

# Maximum allowed difference between summed player xG and team xG, since both are rounded at the source.
XG_TOLERANCE = 0.01
MATCH_MEASURES = [
    f"{side}_{name}"
    for side in ("home", "away")
    for name in ("goals", "xg", "np_xg", "ppda", "deep")
]

_TEAM_DAY_KEY = [*SLICE_KEY, "match_day", "team"]
_ALL_MEASURES = "all"


def _player_totals(player_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    measures = {
        "appearances": F.lit(1),
        "player_goals": "goals",
        "player_xg": finite("xg"),
        "own_goals": "own_goals",
    }
    appearances = player_feed.withColumn("match_day", appearance_day())
    per_raw_name = appearances.groupBy(*_TEAM_DAY_KEY).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    per_team = canonicalize_teams(per_raw_name, aliases, "team").groupBy(*_TEAM_DAY_KEY)
    return per_team.agg(*(F.sum(name).alias(name) for name in measures))


def match_reconciliation(
    team_matches: DataFrame, player_feed: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Reconcile player goals and xG against team totals per team and day, for slices with appearances.

    Goals reconcile if player goals plus the opponent's own goals equal team goals. `status` is the first failed
    check: 'no_match', 'no_players', 'ambiguous' (multiple team-match rows that day), 'incomplete' (a missing value),
    'goals_differ' or 'xg_differs'. Otherwise it is 'ok'.
    """
    players = materialize(_player_totals(player_feed, aliases))
    team_matches = team_matches.filter(
        build_partition_filter(collect_partitions(players))
    )
    teams = (
        team_matches.withColumn("match_day", F.col("match_date").cast("string"))
        .groupBy(*_TEAM_DAY_KEY)
        .agg(
            F.count("*").alias("sides"),
            F.sum("goals_scored").alias("team_goals"),
            F.sum("xg_for").alias("team_xg"),
            F.max("opponent").alias("opponent"),
        )
    )
    opponent_own_goals = players.select(*_TEAM_DAY_KEY, "own_goals").withColumnRenamed(
        "team", "opponent"
    )
    teams = lookup_join(
        teams, opponent_own_goals, [*SLICE_KEY, "match_day", "opponent"]
    )
    joined = teams.join(players.drop("own_goals"), _TEAM_DAY_KEY, "full").dropna(
        subset=_TEAM_DAY_KEY
    )

    own_goals_for = F.when(F.col("sides") == 1, F.zeroifnull("own_goals"))
    goals_diff = F.col("team_goals") - F.col("player_goals") - own_goals_for
    xg_diff = round_half_up(F.abs(F.col("team_xg") - F.col("player_xg")), 9)
    status = (
        F.when(F.col("sides") == 0, "no_match")
        .when(F.col("appearances") == 0, "no_players")
        .when(F.col("sides") > 1, "ambiguous")
        .when(goals_diff.isNull() | xg_diff.isNull(), "incomplete")
        .when(goals_diff != 0, "goals_differ")
        .when(xg_diff > XG_TOLERANCE, "xg_differs")
        .otherwise("ok")
    )
    goal_columns = ("team_goals", "player_goals", own_goals_for.alias("own_goals_for"))
    return joined.fillna(0, ["sides", "appearances"]).select(
        *_TEAM_DAY_KEY,
        "sides",
        "appearances",
        *goal_columns,
        "team_xg",
        "player_xg",
        status.alias("status"),
    )


def refetch_changes(
    match_feed: DataFrame, match_refetch: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the fixtures that reloading the refetched slices would add, remove or revise, with the change in points.

    A fixture is revised if its distinct `MATCH_MEASURES` tuples differ between fetches; `changed_columns` then lists
    the measures whose distinct values differ. Duplicates, kickoff time of day and fetch time do not count as changes.
    """
    old = match_feed.filter(
        build_partition_filter(collect_partitions(match_refetch))
    ).withColumn("is_new", F.lit(False))
    combined = nan_to_null(
        union_all([old, match_refetch.withColumn("is_new", F.lit(True))])
    )
    combined = canonicalize_teams(combined, aliases, "home_team", "away_team")
    is_new = F.col("is_new")

    def sum_points_change(margin: Column) -> Column:
        return F.sum(
            F.when(margin > 0, 3).when(margin == 0, 1).otherwise(0)
            * F.when(is_new, 1).otherwise(-1)
        )

    home_margin = F.col("home_goals") - F.col("away_goals")
    aggregates = {
        "old_rows": F.count_if(~is_new),
        "new_rows": F.count_if(is_new),
        "home_points_change": sum_points_change(home_margin),
        "away_points_change": sum_points_change(-home_margin),
    }
    versions = combined.withColumn("match_date", F.col("kickoff").cast("date")).groupBy(
        *FIXTURE_KEY, *MATCH_MEASURES
    )
    versions = versions.agg(*(value.alias(name) for name, value in aggregates.items()))

    # Compare value counts between the two fetches, for each measure and for all measures combined.
    serialized = {name: [F.col(name).cast("string")] for name in MATCH_MEASURES}
    serialized[_ALL_MEASURES] = [F.to_json(F.struct(*MATCH_MEASURES))]
    values = versions.select(
        *FIXTURE_KEY, *aggregates, stack("measure", ["value"], serialized)
    )
    values = values.groupBy(*FIXTURE_KEY, "measure", "value").agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )
    is_all_measures = F.col("measure") == _ALL_MEASURES
    in_one_fetch_only = F.least("old_rows", "new_rows") == 0
    fixtures = values.groupBy(*FIXTURE_KEY).agg(
        F.collect_set(F.when(in_one_fetch_only, F.col("measure"))).alias("differing"),
        *(
            F.sum(F.when(is_all_measures, F.col(name))).alias(name)
            for name in aggregates
        ),
    )

    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("revised")
    )
    changed_columns = F.when(
        change_type == "revised",
        F.array_join(F.sort_array(F.array_remove("differing", _ALL_MEASURES)), ","),
    )
    return fixtures.filter(F.size("differing") > 0).select(
        *FIXTURE_KEY,
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        changed_columns.alias("changed_columns"),
        "home_points_change",
        "away_points_change",
    )
