"""Canonicalize team names so that they can be used as join keys across provider feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.names import fold_name
from matchloom.operators.reshape import union_all

# The team name columns in each feed.
TEAM_COLUMNS = {
    "match_feed": ("home_team", "away_team"),
    "match_list": ("home_team", "away_team"),
    "player_feed": ("team",),
    "lineup_feed": ("team",),
    "event_feed": ("team",),
    "club_ratings": ("team",),
}


def canonicalize_teams(
    df: DataFrame, aliases: DataFrame, *columns: str, salts: int = 1
) -> DataFrame:
    """Canonicalize the team names in `columns`: normalize the spelling, then apply at most one alias.

    The alias table grows with the number of clubs, so it has no broadcast hint: Spark broadcasts it while its
    files are small and otherwise shuffles, splitting skewed partitions. Where Spark cannot split them, set
    `salts` to salt the join, spreading each club's distinct rows over that many shuffled copies of the aliases.
    """
    df = df.withColumns({column: fold_name(column) for column in columns})
    salt_conditions = []
    if salts > 1:
        aliases = aliases.withColumn(
            "alias_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
        ).hint("merge")
        salt_conditions = [
            F.pmod(F.hash(*df.columns), F.lit(salts)) == F.col("alias_salt")
        ]
    for column in columns:
        df = (
            df.join(
                aliases,
                [F.col(column) == F.col("alias_name"), *salt_conditions],
                "left",
            )
            .withColumn(column, F.coalesce("canonical_name", column))
            .drop("alias_name", "canonical_name", "alias_salt")
        )
    return df


def team_spellings(feeds: Mapping[str, DataFrame], aliases: DataFrame) -> DataFrame:
    """Return each feed's distinct team name spellings, with their canonical names and occurrence counts."""
    raw_names = union_all(
        df.select(
            F.lit(feed).alias("source"),
            F.explode(F.array(*TEAM_COLUMNS[feed])).alias("raw_name"),
        )
        for feed, df in feeds.items()
    )
    name_counts = (
        raw_names.dropna()
        .groupBy("source", "raw_name")
        .agg(F.count("*").alias("occurrences"))
    )
    normalized = name_counts.withColumn("folded", fold_name("raw_name"))
    return normalized.join(
        aliases, F.col("folded") == F.col("alias_name"), "left"
    ).select(
        "source",
        "raw_name",
        F.coalesce("canonical_name", "folded").alias("canonical_name"),
        F.col("alias_name").isNotNull().alias("aliased"),
        "occurrences",
    )
