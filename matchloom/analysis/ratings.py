"""Analyses of the club rating history feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join, lookup_previous_value
from matchloom.session import materialize
from matchloom.sources.schemas import nan_to_null


def latest_rating(
    ratings: DataFrame, aliases: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each team's latest rating in the inclusive date range, breaking ties by highest rating."""
    in_range = (
        nan_to_null(ratings)
        .dropna(subset="team")
        .filter(F.col("valid_from").between(start_date, end_date))
    )
    per_team = canonicalize_teams(in_range, aliases, "team").groupBy("team")
    return per_team.agg(F.max(F.struct("valid_from", "elo")).alias("latest")).select(
        "team", "latest.*"
    )


def with_prior_ratings(
    matches: DataFrame, ratings: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add `home_elo` and `away_elo`: each club's latest rating strictly before the match date, or null."""
    history = canonicalize_teams(nan_to_null(ratings).dropna(), aliases, "team")
    history = history.withColumnRenamed("valid_from", "match_date")
    team_dates = matches.select(
        F.explode(F.array("home_team", "away_team")).alias("team"), "match_date"
    )
    prior_ratings = materialize(
        lookup_previous_value(team_dates, history, "team", "match_date", "elo")
    )
    for side in ("home", "away"):
        side_ratings = prior_ratings.toDF(f"{side}_team", "match_date", f"{side}_elo")
        matches = lookup_join(matches, side_ratings, [f"{side}_team", "match_date"])
    return matches


def results_by_rating_gap(
    matches: DataFrame, ratings: DataFrame, aliases: DataFrame, bin_width: int = 50
) -> DataFrame:
    """Aggregate results by league and home-minus-away rating bin, for matches where both clubs have a rating."""
    rated_matches = with_prior_ratings(matches, ratings, aliases).dropna(
        subset=["home_elo", "away_elo"]
    )
    bin_start = F.floor((F.col("home_elo") - F.col("away_elo")) / bin_width) * bin_width
    return rated_matches.groupBy("league", bin_start.alias("gap_from")).agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("result") == "home_win").alias("home_wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
        F.count_if(F.col("result") == "away_win").alias("away_wins"),
        F.avg("xg_diff").alias("avg_xg_diff"),
    )
