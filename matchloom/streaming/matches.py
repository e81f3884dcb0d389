"""Streaming jobs for the match feed: fixture upserts, league standings and fixture-to-lineup joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType

from matchloom.functions.dates import lineup_day, try_parse_date
from matchloom.functions.numbers import round_half_up
from matchloom.models.conform import conform_matches
from matchloom.models.staging import stage_matches, team_matches
from matchloom.models.team_marts import standings_counts
from matchloom.models.teams import canonicalize_teams
from matchloom.scope import FIXTURE_KEY, SLICE_KEY, TEAM_SEASON_KEY, collect_partitions
from matchloom.sources import filesystem
from matchloom.sources.schemas import STREAM_SCHEMAS, nan_to_null
from matchloom.storage.tables import KeyedTable, PartitionedTable
from matchloom.streaming.changes import ChangeLog
from matchloom.streaming.job import StreamJob, cached, deduplicate_within_batches

ROWS_PER_SHARD = 1_000_000

_PARTITION_COLUMNS = ("match_month", "shard")
# Columns that rank a fixture's versions, in priority order. The highest version is kept; nulls sort lowest.
_VERSION_COLUMNS = ("fetched_at", "home_score", "away_score", "home_xg", "away_xg")
# Spark does not split hot keys in a stateful stream, so each team's rows are salted across this many tasks.
_NUM_SALT_BUCKETS = 32


def _to_match_month(date_column: str) -> Column:
    return F.date_format(date_column, "yyyy-MM").alias("match_month")


def _get_latest_versions(versions_df: DataFrame, num_shards: int) -> DataFrame:
    latest_df = versions_df.groupBy(*FIXTURE_KEY).agg(
        F.max(F.struct(*_VERSION_COLUMNS)).alias("latest")
    )
    shard = (
        F.pmod(F.xxhash64(*FIXTURE_KEY), F.lit(num_shards))
        .cast("string")
        .alias("shard")
    )
    return latest_df.select(
        *FIXTURE_KEY, "latest.*", _to_match_month("match_date"), shard
    )


@dataclass(frozen=True)
class MatchUpsert(StreamJob):
    """Upserts the most recently fetched version of each fixture, so corrections do not require a season reload.

    The merge keeps the higher version, which makes it idempotent and independent of batch order.
    Only shards with new or updated fixtures are rewritten, so duplicate and stale rows cause no writes.
    Rows with an incomplete fixture key are quarantined.

    Each month's fixtures are hash-partitioned into shards. The first batch fixes the shard count so that the largest
    month landed so far has about `rows_per_shard` rows per shard. If the feed far outgrows that, use a new `folder`.
    """

    rows_per_shard: int = ROWS_PER_SHARD

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.landing.spark,
            self._table_path,
            STREAM_SCHEMAS["fixtures"],
            _PARTITION_COLUMNS,
            FIXTURE_KEY,
        )

    def _shard_count(self) -> int:
        spark = self.landing.spark
        shard_count_path = f"{self.folder}/shards"
        try:
            return int(filesystem.read_bytes(spark, shard_count_path))
        except (FileNotFoundError, ValueError):
            monthly_counts_df = (
                self.landing.read("match_feed")
                .select(_to_match_month("kickoff"))
                .dropna()
                .groupBy("match_month")
                .count()
            )
            num_shards = math.ceil(
                (monthly_counts_df.agg(F.max("count")).first()[0] or 1)
                / self.rows_per_shard
            )
        filesystem.write_bytes(spark, shard_count_path, str(num_shards).encode())
        return num_shards

    def writer(self) -> DataStreamWriter:
        source_df = nan_to_null(self._arrivals("match_feed", "match_refetch"))
        dated_df = source_df.withColumn("match_date", F.col("kickoff").cast("date"))
        versions_df = dated_df.withColumnsRenamed(
            {"home_goals": "home_score", "away_goals": "away_score"}
        )
        return canonicalize_teams(
            versions_df, self._aliases, "home_team", "away_team"
        ).writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as versions_df:
            null_key_df = versions_df.filter(
                F.isnull("match_date") | F.isnull("home_team") | F.isnull("away_team")
            )
            null_key_df.write.parquet(
                f"{self.folder}/quarantine/batch_id={batch_id}", mode="overwrite"
            )
            incoming_df = _get_latest_versions(
                versions_df.dropna(subset=FIXTURE_KEY), self._shard_count()
            )
            with cached(self._news(incoming_df)) as updates_df:
                self._table.upsert(
                    updates_df, collect_partitions(updates_df, _PARTITION_COLUMNS)
                )

    def _news(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming rows that are new or have a higher version than the existing row."""
        self._table.recover()
        existing_df = self._table.read_if_stored(
            collect_partitions(incoming_df, _PARTITION_COLUMNS)
        )
        if existing_df is None:
            return incoming_df
        existing_df = existing_df.select(
            *FIXTURE_KEY, F.struct(*_VERSION_COLUMNS).alias("stored")
        )
        is_newer = F.isnull("stored") | (F.struct(*_VERSION_COLUMNS) > F.col("stored"))
        return (
            incoming_df.join(existing_df, list(FIXTURE_KEY), "left")
            .filter(is_newer)
            .drop("stored")
        )

    def read(self) -> DataFrame:
        return self._table.read_or_empty().drop(*_PARTITION_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their batch IDs."""
        return self.landing.spark.read.parquet(f"{self.folder}/quarantine")


class LiveStandings(StreamJob):
    """Incrementally updates league standings.

    The stream aggregates by raw team name, so partial aggregation reduces a hot key to one row per task before any
    shuffle or join. Each batch writes only the changed totals, labelled with the canonical team name. These are
    cumulative totals rather than deltas, so replaying a batch after a restart does not double-count.
    """

    @property
    def _table(self) -> ChangeLog:
        return ChangeLog(
            self.landing.spark,
            self._table_path,
            STREAM_SCHEMAS["standings"],
            ["spelling", *SLICE_KEY],
        )

    def writer(self) -> DataStreamWriter:
        team_matches_df = team_matches(
            stage_matches(conform_matches(self._arrivals("match_feed"), aliases=None))
        )
        by_raw_team = team_matches_df.dropna(subset="team").groupBy(*TEAM_SEASON_KEY)
        totals_df = by_raw_team.agg(
            *standings_counts(), F.sum("xg_for").alias("total_xg_for")
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        canonical_df = canonicalize_teams(
            changes_df.withColumn("spelling", F.col("team")), self._aliases, "team"
        )
        self._table.append(canonical_df, batch_id)

    def read(self) -> DataFrame:
        count_exprs = (
            F.sum(field.name).alias(field.name)
            for field in self._table.schema
            if field.dataType == LongType()
        )
        by_team = self._table.read().groupBy(*TEAM_SEASON_KEY)
        return by_team.agg(
            *count_exprs,
            round_half_up(F.sum("total_xg_for"), 2).alias("total_xg_for"),
            round_half_up(F.sum("wins") / F.sum("matches_played"), 3).alias("win_rate"),
        )


class MatchLinks(StreamJob):
    """Appends each fixture once, as soon as its result and both lineups have arrived.

    Both inputs are deduplicated before the stream-stream join, so the state holds only keys and each fixture
    is emitted at most once. Spark's file sink logs each batch's files, which makes appends exactly-once.
    """

    def writer(self) -> DataStreamWriter:
        fixtures_df = self._first_sightings(
            "match_feed", F.col("kickoff").cast("date"), "home_team", "away_team"
        )
        lineups_df = self._first_sightings(
            "lineup_feed", try_parse_date(lineup_day()), "team"
        )
        for team_column in ("home_team", "away_team"):
            fixtures_df = fixtures_df.join(
                lineups_df.withColumnRenamed("team", team_column),
                [*SLICE_KEY, "match_date", team_column],
            )
        return (
            fixtures_df.select(*FIXTURE_KEY)
            .writeStream.format("parquet")
            .option("path", self._table_path)
        )

    def _first_sightings(
        self, feed: str, match_date: Column, *team_columns: str
    ) -> DataFrame:
        """Stream a feed's distinct, non-null join keys (slice, match date, canonical teams) as they first arrive."""
        raw_keys_df = self._arrivals(feed).select(
            *SLICE_KEY, match_date.alias("match_date"), *team_columns
        )
        return canonicalize_teams(
            deduplicate_within_batches(raw_keys_df).dropna(),
            self._aliases,
            *team_columns,
            salts=_NUM_SALT_BUCKETS,
        ).distinct()

    def read(self) -> DataFrame:
        return PartitionedTable(
            self.landing.spark, self._table_path, STREAM_SCHEMAS["links"], ()
        ).read_or_empty()
