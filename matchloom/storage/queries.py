"""Storage operations exposed as functions that take a Spark session and a feed directory.

Each call writes its tables to a new work directory and returns the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession

from matchloom.analysis.players import team_shares
from matchloom.models.conform import RAW_TABLE_FEEDS, conform_feed
from matchloom.models.lineage import LiveModels
from matchloom.scope import CURRENT_SEASON, PLAYER_SEASON_KEY
from matchloom.session import new_work_dir, run_concurrently
from matchloom.sources.feeds import LandingZone, read_feeds
from matchloom.storage import buckets, loading, serving
from matchloom.storage.lake import Lake
from matchloom.storage.tables import PartitionedTable


def conform_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Conform the match feed to the raw match schema, write it to bronze and read it back."""
    bronze = Lake.in_work_folder(spark).bronze("matches")
    bronze.replace_partitions(conform_feed(LandingZone(spark, feed_dir), "match_feed"))
    return bronze.read_or_empty()


def read_match_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse JSON match lines into the raw match schema. Invalid lines are flagged and quarantined."""
    feeds = read_feeds(spark, feed_dir, "match_lines", "leagues", "team_aliases")
    return loading.load_match_lines(*feeds, new_work_dir(spark, "match-files")).drop(
        "file_name", "body"
    )


def bronze_inventory(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the three feeds to bronze and return row and file counts for each slice."""
    landing = LandingZone(spark, feed_dir)
    lake = Lake.in_work_folder(spark)

    def write_table(table: str) -> None:
        lake.bronze(table).replace_partitions(
            conform_feed(landing, RAW_TABLE_FEEDS[table])
        )

    run_concurrently(spark, write_table, RAW_TABLE_FEEDS)
    return loading.bronze_inventory(lake)


def _prepare_matches_and_refetch(
    spark: SparkSession, feed_dir: str
) -> tuple[PartitionedTable, DataFrame]:
    landing = LandingZone(spark, feed_dir)
    table = Lake.in_work_folder(spark).raw("matches")
    table.replace_partitions(conform_feed(landing, "match_feed"))
    return table, conform_feed(landing, "match_refetch")


def load_new_slices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append only new league seasons from the refetch feed and return the raw matches."""
    table, refetched_df = _prepare_matches_and_refetch(spark, feed_dir)
    loading.append_new_slices(table, refetched_df)
    return table.read_or_empty()


def replace_slices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Overwrite only the refetched league seasons and return the raw matches."""
    table, refetched_df = _prepare_matches_and_refetch(spark, feed_dir)
    table.replace_partitions(refetched_df)
    return table.read_or_empty()


def slice_preview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sample up to 100 conformed matches per league season for manual inspection."""
    return loading.sample_per_slice(
        conform_feed(LandingZone(spark, feed_dir), "match_feed")
    )


def export_season_json(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the current season's player mart as JSON and return each record with selected parsed fields."""
    export_dir = new_work_dir(spark, "export")
    serving.export_season(
        LiveModels(LandingZone(spark, feed_dir)),
        "player_performance",
        CURRENT_SEASON,
        export_dir,
    )
    records_df = serving.read_export(spark, "player_performance", export_dir)
    return records_df.select(
        *PLAYER_SEASON_KEY,
        "match_appearances",
        "total_xg",
        "xg_per_90",
        "null_fields",
        "record"
    )


def player_team_shares(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each player's share of team goals and xG using a shuffle-free join of two bucketed marts."""
    mart_names = ("player_performance", "league_standings")
    marts = buckets.write_bucketed(
        LiveModels(LandingZone(spark, feed_dir)),
        new_work_dir(spark, "buckets"),
        mart_names,
    )
    return team_shares(*map(marts.read, mart_names))
