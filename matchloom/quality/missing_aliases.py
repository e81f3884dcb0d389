"""Suggest aliases for lineup team names that are missing from the match feed, based on their opponents.

If another team in a lineup game played some club that day, the game counts as one vote for that club as the alias
target. Both feeds are first deduplicated to distinct teams per game or day, and only games with an unknown name
are considered.

Two levels of grouping limit join fan-out. Games with the same known teams share a *panel*, so a club with many
games and opponents on one day is joined to each opponent once. Names that appear in the same skewed panels form a
*cohort*, which avoids a many-to-many join between names and candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import kickoff_day, lineup_day
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import stack, union_all
from matchloom.scope import SLICE_KEY, TEAM_SEASON_KEY
from matchloom.session import materialize

# A valid game has two teams, so a panel with more unknown names than this spans many games.
MAX_NAMES_PER_PANEL = 20

_GAME_KEY = [*SLICE_KEY, "game"]
_NAME_KEY = ["league", "unknown_name"]


def _distinct_opponents(match_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per team, match day and opponent (`candidate`)."""
    matches = match_feed.select(
        *SLICE_KEY, kickoff_day().alias("match_day"), "home_team", "away_team"
    )
    columns_by_side = {
        True: ["home_team", "away_team"],
        False: ["away_team", "home_team"],
    }
    matches = canonicalize_teams(matches, aliases, "home_team", "away_team")
    team_matches = matches.select(
        *SLICE_KEY,
        "match_day",
        stack("is_home", ["team", "candidate"], columns_by_side)
    )
    return team_matches.drop("is_home").distinct()


def _top_candidate_aggregates() -> list[Column]:
    """Return aggregate expressions that select the candidate with the most `votes` and sum `candidates`."""
    return [
        F.min(F.struct(-F.col("votes"), "candidate"))["candidate"].alias("candidate"),
        F.max("votes").alias("votes"),
        F.sum("candidates").alias("candidates"),
    ]


def _set_digest(*columns: str) -> Column:
    """Aggregate a group's rows into an order-independent 128-bit hash. The rows must be distinct."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in range(2)))


def _count_votes(
    candidates: DataFrame, listings: DataFrame, group_key: list[str]
) -> DataFrame:
    per_candidate = lookup_join(candidates, listings, ["panel"], "inner").groupBy(
        *group_key, "candidate"
    )
    return per_candidate.agg(
        F.sum("games").alias("votes"), F.lit(1).alias("candidates")
    )


def _build_candidate_panels(
    lineup_teams: DataFrame, matchups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the number of `games` per unknown name and `panel`, and the candidates for each panel."""
    unknown = lineup_teams.filter(F.isnull("known")).select(
        *_GAME_KEY, F.col("team").alias("unknown_name")
    )
    known = lookup_join(
        lineup_teams.filter("known"),
        unknown.select(*_GAME_KEY).distinct(),
        _GAME_KEY,
        "left_semi",
    )
    known = materialize(known.withColumn("match_day", lineup_day()))
    games = known.groupBy(*_GAME_KEY).agg(
        _set_digest(*TEAM_SEASON_KEY, "match_day").alias("panel")
    )

    listings = (
        lookup_join(unknown, games, _GAME_KEY, "inner")
        .groupBy(*_NAME_KEY, "panel")
        .agg(F.count("*").alias("games"))
    )
    panel_teams = (
        lookup_join(known, games, _GAME_KEY, "inner")
        .select("panel", *TEAM_SEASON_KEY, "match_day")
        .distinct()
    )
    opponents = lookup_join(
        matchups.dropna(), panel_teams, [*TEAM_SEASON_KEY, "match_day"], "inner"
    )
    return listings, opponents.select("panel", "candidate").distinct()


def alias_suggestions(
    match_feed: DataFrame,
    lineup_feed: DataFrame,
    aliases: DataFrame,
    max_names_per_panel: int = MAX_NAMES_PER_PANEL,
) -> DataFrame:
    """Return the top-voted club, its vote count and the number of candidates per league and unknown name.

    Panels with more than `max_names_per_panel` names are treated as skewed. This does not affect the result.
    """
    matchups = materialize(_distinct_opponents(match_feed, aliases))
    lineup_teams = canonicalize_teams(
        lineup_feed.select(*_GAME_KEY, "team").dropna().distinct(), aliases, "team"
    ).distinct()
    known_teams = (
        matchups.select(*TEAM_SEASON_KEY).distinct().withColumn("known", F.lit(True))
    )
    listings, candidates = _build_candidate_panels(
        materialize(lookup_join(lineup_teams, known_teams, TEAM_SEASON_KEY)), matchups
    )
    skew_flags = listings.groupBy("panel").agg(
        (F.count("*") > max_names_per_panel).alias("is_crowded")
    )
    listings = materialize(lookup_join(listings, skew_flags, ["panel"]))
    candidates = materialize(candidates)

    skewed_listings = listings.filter("is_crowded")
    cohorts = skewed_listings.groupBy(*_NAME_KEY).agg(
        _set_digest("panel", "games").alias("cohort")
    )
    cohort_listings = (
        lookup_join(skewed_listings, cohorts, _NAME_KEY)
        .select("cohort", "panel", "games")
        .distinct()
    )
    cohort_votes = materialize(_count_votes(candidates, cohort_listings, ["cohort"]))
    cohort_winners = lookup_join(
        cohorts,
        cohort_votes.groupBy("cohort").agg(*_top_candidate_aggregates()),
        ["cohort"],
        "inner",
    )

    # A name's top candidate is either its cohort's top candidate or comes from one of its non-skewed panels.
    name_votes = lookup_join(
        _count_votes(candidates, listings.filter(~F.col("is_crowded")), _NAME_KEY),
        cohorts,
        _NAME_KEY,
    )
    shared_votes = cohort_votes.select(
        "cohort", "candidate", F.col("votes").alias("shared")
    )
    combined_votes = lookup_join(
        name_votes, shared_votes, ["cohort", "candidate"]
    ).withColumns(
        {
            "votes": F.col("votes") + F.zeroifnull("shared"),
            "candidates": F.isnull("shared").cast("int"),
        }
    )
    votes = union_all([combined_votes, cohort_winners])
    return (
        votes.groupBy(*_NAME_KEY)
        .agg(*_top_candidate_aggregates())
        .withColumnRenamed("candidate", "suggested_name")
    )
