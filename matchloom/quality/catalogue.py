"""Audits of the event provider's catalogue against the supported leagues and seasons."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.functions.dates import start_year
from matchloom.scope import ALL_SEASONS

logger = logging.getLogger(__name__)

# Sentinel match count for seasons where the provider has no match list.
LIST_UNAVAILABLE = -1


def competition_inventory(
    competitions: DataFrame,
    match_list: DataFrame,
    leagues: DataFrame,
    seasons: Sequence[str] = ALL_SEASONS,
) -> DataFrame:
    """List the provider's seasons for each supported league, with match counts and a `loadable` flag."""
    provider_id_cols = ["competition_id", "season_id"]
    available = competitions.join(leagues, "competition_name").withColumn(
        "start_year", start_year()
    )
    if available.isEmpty():
        logger.warning(
            "The event provider's catalogue has none of the supported competitions"
        )
    with_counts = available.join(
        match_list.groupBy(*provider_id_cols).count(), provider_id_cols, "left"
    )
    recency_window = Window.partitionBy("league").orderBy(
        *map(F.desc, ("start_year", "season_id", "competition_id"))
    )
    return with_counts.select(
        "league",
        "competition_name",
        *provider_id_cols,
        "season_name",
        "start_year",
        F.coalesce("count", F.lit(LIST_UNAVAILABLE)).alias("match_count"),
        (F.row_number().over(recency_window) == 1).alias("is_latest"),
        F.col("start_year").isin(*seasons).alias("loadable"),
    )


def season_coverage(
    competitions: DataFrame, leagues: DataFrame, seasons: Sequence[str] = ALL_SEASONS
) -> DataFrame:
    """Compare the provider's seasons with `seasons` per league, returning the intersection and both differences."""
    available = leagues.join(competitions, "competition_name", "left")
    provider_seasons = F.array_sort(F.collect_set(start_year()))
    supported_seasons = F.lit(sorted(seasons))
    shared_seasons = F.array_intersect(provider_seasons, supported_seasons)
    return available.groupBy("league", "competition_name").agg(
        F.size(provider_seasons).cast("bigint").alias("provider_seasons"),
        F.size(shared_seasons).cast("bigint").alias("shared_seasons"),
        shared_seasons.alias("shared"),
        F.array_except(provider_seasons, supported_seasons).alias("provider_only"),
        F.array_except(supported_seasons, provider_seasons).alias("ours_only"),
    )
