"""Marts aggregated by player, club and season. Player names are not unique, so the club is part of the key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.numbers import round_half_up
from matchloom.models.teams import canonicalize_teams
from matchloom.scope import PLAYER_SEASON_KEY
from matchloom.sources.schemas import PLAYER_XG_MEASURES

_COUNTS = (
    "minutes",
    "goals",
    "assists",
    "own_goals",
    "shots",
    "key_passes",
    "yellow_card",
    "red_card",
)


def _totals_per_position(
    appearances: DataFrame, aliases: DataFrame | None, *columns: str
) -> DataFrame:
    """Pre-aggregate appearances by player season and position, so the large scan uses a plain hash aggregate.

    Spark's built-in `mode` buffers an object per group and falls back to sorting every appearance.
    """
    sums = [F.sum(column).alias(column) for column in columns]
    totals = appearances.groupBy(*PLAYER_SEASON_KEY, "position").agg(
        F.count("*").alias("appearances"), *sums
    )
    if aliases is None:
        return totals
    # Repartition by player season so that this aggregation and the caller's share one shuffle.
    canonical_totals = canonicalize_teams(totals, aliases, "team").repartition(
        *PLAYER_SEASON_KEY
    )
    return canonical_totals.groupBy(*PLAYER_SEASON_KEY, "position").agg(
        F.sum("appearances").alias("appearances"), *sums
    )


def _primary_position() -> Column:
    """Aggregate per-position totals to the most frequent position, breaking ties by ascending name."""
    sort_key = F.when(
        F.col("position").isNotNull(), F.struct(-F.col("appearances"), "position")
    )
    return F.min(sort_key)["position"].alias("primary_position")


def player_performance(
    appearances: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Compute season totals, per-90 rates and the primary position of each player at each club.

    Pass `aliases` if the team names are not canonical yet. They are applied to the totals, not to every appearance.
    """

    def per_90(column: str) -> Column:
        return round_half_up(F.try_divide(F.sum(column) * 90, F.sum("minutes")), 3)

    position_totals = _totals_per_position(
        appearances, aliases, *_COUNTS, *PLAYER_XG_MEASURES
    )
    return position_totals.groupBy(*PLAYER_SEASON_KEY).agg(
        F.sum("appearances").alias("match_appearances"),
        F.sum("minutes").alias("total_minutes"),
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.sum("own_goals").alias("total_own_goals"),
        F.sum("shots").alias("total_shots"),
        *(
            round_half_up(F.sum(column), 3).alias(f"total_{column}")
            for column in PLAYER_XG_MEASURES
        ),
        per_90("xg").alias("xg_per_90"),
        per_90("goals").alias("goals_per_90"),
        F.sum("key_passes").alias("total_key_passes"),
        F.sum("yellow_card").alias("total_yellow_cards"),
        F.sum("red_card").alias("total_red_cards"),
        _primary_position(),
    )


def primary_positions(
    appearances: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return each player's most frequent position per club and season, and the count of rows with a position.

    Positions have low cardinality, so exact counts are smaller than a frequency sketch and have no error.
    See `player_performance` for `aliases`.
    """
    rows_with_position = F.when(
        F.col("position").isNotNull(), F.col("appearances")
    ).otherwise(0)
    by_player_season = _totals_per_position(appearances, aliases).groupBy(
        *PLAYER_SEASON_KEY
    )
    return by_player_season.agg(
        F.sum(rows_with_position).alias("positioned_rows"), _primary_position()
    )
