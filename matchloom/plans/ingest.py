"""Ingest feeds from the landing zone through bronze into the raw tables.

Each table is loaded in one Spark job covering all requested slices. Progress is inferred from storage alone,
so rerunning after an interruption loads only what is missing.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.id_sets import count_ids, id_block, id_bitmask
from matchloom.models.conform import RAW_TABLE_FEEDS, conform_feed, get_latest_matches
from matchloom.operators.joins import slice_join
from matchloom.operators.reshape import stack, union_all
from matchloom.scope import (
    COMPLETE_SEASONS,
    CURRENT_SEASON,
    SLICE_KEY,
    Slice,
    describe_slices,
    build_partition_filter,
    get_league_names,
    collect_partitions,
)
from matchloom.session import run_concurrently, create_small_df
from matchloom.sources.feeds import LandingZone
from matchloom.storage.lake import Lake
from matchloom.storage.loading import RawLoad, load_raw

logger = logging.getLogger(__name__)

_ROW_COUNT_COLUMNS = {
    "matches": "match_rows",
    "player_stats": "player_rows",
    "lineups": "lineup_rows",
}


@dataclass(frozen=True)
class IngestRun:
    """The status of each requested slice: 'loaded', 'skipped' (already stored), 'failed' or 'not_run'."""

    statuses: dict[Slice, str]

    @property
    def succeeded(self) -> bool:
        """True if no slice failed."""
        return "failed" not in self.statuses.values()


def requested_slices(
    landing: LandingZone,
    leagues: Sequence[str] | None,
    seasons: Sequence[str] | None,
    backfill: bool,
) -> list[Slice]:
    """Return the requested slices, ordered by season and then by league `load_order`."""
    if backfill and seasons:
        raise ValueError("Give either seasons or the backfill switch, not both")
    supported = get_league_names(landing.read("leagues"))
    if unknown := set(leagues or ()) - set(supported):
        raise ValueError(f"Unsupported leagues: {', '.join(sorted(unknown))}")
    seasons = COMPLETE_SEASONS if backfill else sorted(set(seasons or [CURRENT_SEASON]))
    return [
        (league, season)
        for season in seasons
        for league in supported
        if not leagues or league in leagues
    ]


def ingest(
    landing: LandingZone,
    lake: Lake,
    leagues: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
    backfill: bool = False,
    prefer_refetch: bool = False,
) -> IngestRun:
    """Load matches, players and lineups, by default for all leagues in the current season.

    `backfill` loads all complete seasons. Matches are required: the first slice without any fails, and
    later slices are not run. Missing players or lineups only log a warning. With `prefer_refetch`, slices
    that are not yet stored use refetched matches where available.
    """
    requested = requested_slices(landing, leagues, seasons, backfill)
    feeds = {
        table: conform_feed(landing, feed)
        for table, feed in RAW_TABLE_FEEDS.items()
        if landing.has(feed)
    }
    if prefer_refetch:
        feeds["matches"] = get_latest_matches(landing)

    match_slices = (
        lake.raw("matches").partitions() | lake.bronze("matches").partitions()
    )
    if "matches" in feeds:
        match_slices |= collect_partitions(
            feeds["matches"].filter(
                build_partition_filter(set(requested) - match_slices)
            )
        )
    runnable = set(takewhile(lambda key: key in match_slices, requested))

    def load(table: str) -> set[Slice]:
        return _load_table(lake, table, feeds.get(table), runnable)

    loaded = set().union(*run_concurrently(lake.spark, load, RAW_TABLE_FEEDS))
    statuses = dict.fromkeys(requested, "not_run")
    statuses |= {key: "loaded" if key in loaded else "skipped" for key in runnable}
    if len(runnable) < len(requested):
        failed_slice = requested[len(runnable)]
        statuses[failed_slice] = "failed"
        logger.error(
            "Ingest failed: %s has no matches, so later slices were not run",
            describe_slices([failed_slice]),
        )
    return IngestRun(statuses)


def _load_table(
    lake: Lake, table: str, conformed_df: DataFrame | None, slices: set[Slice]
) -> set[Slice]:
    """Load a table's missing slices into bronze and then raw, and return the slices added to raw."""
    bronze = lake.bronze(table)
    not_in_raw = slices - lake.raw(table).partitions()
    not_in_bronze = not_in_raw - bronze.partitions()
    if not_in_bronze and conformed_df is not None:
        bronze.replace_partitions(
            bronze.clustered(conformed_df.filter(build_partition_filter(not_in_bronze)))
        )
    available = not_in_raw & bronze.partitions()
    if unavailable := not_in_raw - available:
        logger.warning("There are no %s for %s", table, describe_slices(unavailable))
    return load_raw(lake, RawLoad(table, slices=available)) if available else set()


def ingest_report(lake: Lake, run: IngestRun) -> DataFrame:
    """Return the status of each slice in a run, with row, team and goal counts from the raw tables."""
    # Unpivot each match into home and away rows. Only the home row adds to `match_rows`, to avoid double counting.
    side_cols = {1: ["home_team", "home_score"], 0: ["away_team", "away_score"]}
    raw_dfs = [
        lake.raw("matches")
        .read_or_empty()
        .select(*SLICE_KEY, stack("match_rows", ["team", "goals"], side_cols))
    ]
    for table in ("player_stats", "lineups"):
        raw_dfs.append(
            lake.raw(table)
            .read_or_empty()
            .select(*SLICE_KEY, "team", F.lit(1).alias(_ROW_COUNT_COLUMNS[table]))
        )
    per_slice = union_all(raw_dfs).groupBy(*SLICE_KEY)
    counts = per_slice.agg(
        *(F.sum(column).alias(column) for column in _ROW_COUNT_COLUMNS.values()),
        F.count_distinct("team").alias("teams"),
        F.sum("goals").alias("goals"),
    )
    statuses = [(*key, status) for key, status in run.statuses.items()]
    statuses = create_small_df(
        lake.spark, statuses, "league string, season string, status string"
    )
    return slice_join(statuses, counts, SLICE_KEY).fillna(0)


def ingest_events(landing: LandingZone, lake: Lake) -> set[Slice]:
    """Load events for covered slices into bronze as is, and return the slices skipped for lack of coverage.

    Existing slices are left untouched, so the largest feed is never written twice.
    """
    events_df = landing.read("event_feed")
    bronze = lake.bronze("events")
    covered = collect_partitions(landing.read("event_coverage"))
    landed = collect_partitions(events_df)
    if new_slices := (landed & covered) - bronze.partitions():
        bronze.replace_partitions(events_df.filter(build_partition_filter(new_slices)))
    if uncovered := landed - covered:
        logger.warning(
            "Events were skipped for lack of coverage in %s", describe_slices(uncovered)
        )
    return uncovered


def event_report(lake: Lake, coverage_df: DataFrame) -> DataFrame:
    """Return bronze event statistics for each covered slice."""
    row_metrics = {
        "event_rows": F.lit(1),
        "located_rows": (F.size("start_location") >= 2).cast("int"),
        "tactics_chars": F.length("tactics"),
    }
    events_df = lake.bronze("events").read_or_empty().withColumns(row_metrics)
    sums = [F.sum(column).alias(column) for column in row_metrics]
    per_block = events_df.groupBy(*SLICE_KEY, "match_id", id_block("event_id")).agg(
        *sums, id_bitmask("event_id").alias("ids")
    )
    counts = per_block.groupBy(*SLICE_KEY).agg(
        *sums,
        count_ids("ids").alias("distinct_events"),
        F.count_distinct("match_id").alias("matches"),
    )
    metric_cols = (
        "event_rows",
        "distinct_events",
        "matches",
        "located_rows",
        "tactics_chars",
    )
    return (
        slice_join(coverage_df, counts, SLICE_KEY)
        .select(*coverage_df.columns, *metric_cols)
        .fillna(0)
    )
