"""Command-line interface. Exits with 1 if a job or its checks fail, and with 2 on invalid or missing input."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.models.conform import RAW_TABLE_FEEDS
from matchloom.plans import fetch_ingest, incremental, ingest, reports, warehouse
from matchloom.quality import assertions, health
from matchloom.quality.linkage import FeedLinks
from matchloom.registry import all_queries
from matchloom.scope import (
    CURRENT_SEASON,
    LAST_COMPLETE_SEASON,
    Scope,
    get_league_names,
)
from matchloom.session import build_session, create_small_df
from matchloom.sources.feeds import LandingZone, read_feeds
from matchloom.sources.schemas import MART_KEYS
from matchloom.storage import buckets, loading, serving
from matchloom.storage.lake import Lake
from matchloom.streaming.events import EventWindows
from matchloom.streaming.job import FILES_PER_BATCH
from matchloom.streaming.matches import LiveStandings, MatchLinks, MatchUpsert

logger = logging.getLogger(__name__)

_STREAMS = {
    "fixtures": MatchUpsert,
    "standings": LiveStandings,
    "event-windows": EventWindows,
    "links": MatchLinks,
}
_FOLDER_HELP = {
    "feeds": "folder of landed feeds",
    "fetches": "folder of fetched files",
    "lake": "root folder of the stored tables",
    "model": "folder of the saved forecast model",
    "out": "folder to write to",
}
_SHOW_MAX_ROWS = 100
_SHOW_MAX_CHARS = 40


def _show(df: DataFrame, *sort_columns: str) -> None:
    (df.orderBy(*sort_columns) if sort_columns else df).show(
        _SHOW_MAX_ROWS, truncate=_SHOW_MAX_CHARS
    )


def _truncate_path(column: str) -> Column:
    return F.right(column, F.lit(_SHOW_MAX_CHARS))


def _ingest(spark: SparkSession, args: Namespace) -> bool:
    """Load matches, players and lineups through bronze into the raw tables."""
    landing = LandingZone(spark, args.feeds)
    lake = Lake(spark, args.lake)
    run = ingest.ingest(
        landing, lake, args.leagues, args.seasons, args.backfill, args.prefer_refetch
    )
    _show(ingest.ingest_report(lake, run), "season", "league")
    return run.succeeded


def _ingest_fetches(spark: SparkSession, args: Namespace) -> bool:
    """Load a folder of fetched files with mixed formats and schemas into one raw table, quarantining bad rows."""
    aliases_df = LandingZone(spark, args.feeds).read("team_aliases")
    files_df = fetch_ingest.ingest_fetches(
        Lake(spark, args.lake), args.fetches, args.table, aliases_df, reload=args.reload
    )
    _show(
        files_df.drop("slices", "size", "modified").withColumn(
            "file", _truncate_path("file")
        ),
        "file",
    )
    return files_df.dropna(subset="error").isEmpty()


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Delete the rows ingested from a file or folder from bronze, the raw table and the quarantine."""
    files_df = fetch_ingest.roll_back_fetches(
        Lake(spark, args.lake), args.path, args.table
    )
    _show(files_df.withColumn("file", _truncate_path("file")), "file")


def _show_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Count a raw table's quarantined rows by file and reason, with one example of each."""
    rejected_df = Lake(spark, args.lake).quarantine(args.table).read_or_empty()
    counts = rejected_df.groupBy("source_file", "reason", "bad_columns")
    counts = counts.agg(
        F.count("*").alias("row_count"), F.min("landed").alias("example")
    )
    _show(
        counts.withColumn("source_file", _truncate_path("source_file")),
        "source_file",
        "reason",
    )


def _ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Load the events of covered league seasons into bronze."""
    landing = LandingZone(spark, args.feeds)
    lake = Lake(spark, args.lake)
    ingest.ingest_events(landing, lake)
    _show(ingest.event_report(lake, landing.read("event_coverage")), "league", "season")


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """List the slices stored in bronze."""
    inventory_df = loading.bronze_inventory(
        Lake(spark, args.lake), args.league, args.source, args.season
    )
    _show(inventory_df, "source", "table_name", "league", "season")


def _build(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the twelve models from the raw tables."""
    lake = Lake(spark, args.lake)
    observer = assertions.WriteObserver()
    warehouse.build_models(lake, observer)
    _show(
        create_small_df(
            spark, observer.row_counts().items(), "model string, row_count bigint"
        ),
        "model",
    )
    if not args.check:
        return True
    results_df, passed = observer.results(lake)
    _show(results_df)
    return passed


def _update(spark: SparkSession, args: Namespace) -> None:
    """Rebuild only the stale or corrupt slices of the twelve models."""
    if args.dry_run:
        _show(
            incremental.find_stale_slices(Lake(spark, args.lake)),
            "league",
            "season",
            "model",
        )
        return
    rebuilt_slices = incremental.update_models(Lake(spark, args.lake))
    counts = [(model, len(slices)) for model, slices in rebuilt_slices.items()]
    _show(
        create_small_df(spark, counts, "model string, rebuilt_slices bigint"), "model"
    )


def _bucket(spark: SparkSession, args: Namespace) -> None:
    """Write co-bucketed copies of the team and player marts so they join without a shuffle."""
    buckets.write_bucketed(Lake(spark, args.lake), args.out, buckets=args.buckets)


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the eighteen assertions on the built models."""
    lake = Lake(spark, args.lake)
    results_df, passed = assertions.run_checks(lake)
    _show(results_df)
    if args.out:
        reports.publish({"offending_rows": assertions.offending_rows(lake)}, args.out)
    return passed


def _show_mart(spark: SparkSession, args: Namespace) -> None:
    """Print the top of a mart for one league and season."""
    mart_df = (
        Lake(spark, args.lake)
        .read(args.mart)
        .filter(Scope.single([args.league], args.season).condition)
    )
    _show(serving.sort_for_display(mart_df, args.mart))


def _sync(spark: SparkSession, args: Namespace) -> None:
    """Upsert seasons of the six marts into the serving tables."""
    lake = Lake(spark, args.lake)
    _show(serving.sync_seasons(lake, lake, args.seasons))


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Reload the refetched slices, then build, check and sync."""
    build_fn = (
        incremental.update_and_check if args.incremental else warehouse.build_and_check
    )
    result = warehouse.refresh(
        LandingZone(spark, args.feeds), Lake(spark, args.lake), build_fn
    )
    _show(result.checks)
    _show(result.synced)
    return result.checks_passed


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write one season of a mart as JSON records."""
    serving.export_season(Lake(spark, args.lake), args.mart, args.season, args.out)


def _findings(spark: SparkSession, args: Namespace) -> None:
    """Publish the findings on the featured leagues' latest season."""
    findings = reports.build_findings_report(
        Lake(spark, args.lake),
        *read_feeds(spark, args.feeds, "leagues", "team_aliases"),
    )
    _show(reports.publish(findings, args.out)["headline"])


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard panels for the selected leagues and seasons."""
    leagues = args.leagues or get_league_names(
        LandingZone(spark, args.feeds).read("leagues")
    )
    if args.last_five:
        scope = Scope.last_five(leagues)
    elif args.range:
        scope = Scope.between(leagues, *args.range)
    else:
        scope = Scope.single(leagues, args.season)
    _show(
        reports.publish(
            reports.build_dashboard_report(Lake(spark, args.lake), [scope]), args.out
        )["headline"]
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Publish forecasts for recent fixtures, training and saving a model if none exists."""
    forecasts = reports.forecast_outcomes(
        Lake(spark, args.lake).read("stage_matches"), args.model
    )
    _show(reports.publish(forecasts, args.out)["scorecard"])


def _networks(spark: SparkSession, args: Namespace) -> None:
    """Publish every team's passing network and the centrality of its players."""
    networks = reports.build_passing_network_report(
        *read_feeds(spark, args.feeds, "event_feed", "team_aliases")
    )
    _show(reports.publish(networks, args.out)["players"])


def _audit(spark: SparkSession, args: Namespace) -> bool:
    """Publish reports on source health, fetch schemas and join coverage between feeds."""
    landing = LandingZone(spark, args.feeds)
    link_reports, passed = reports.build_link_audit_report(
        FeedLinks.from_landing(landing)
    )
    link_reports |= reports.build_lineup_assignment_report(
        *map(landing.read, ("match_feed", "lineup_feed", "team_aliases"))
    )
    fetch_reports = (
        reports.build_fetch_audit_report(landing.read("match_lines"))
        if landing.has("match_lines")
        else {}
    )
    published = reports.publish(
        {
            **link_reports,
            **fetch_reports,
            "source_health": health.source_health(landing),
        },
        args.out,
    )
    _show(published["source_health"], "league", "season")
    _show(published["headline"], "league", "season")
    return passed


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as feed files arrive."""
    job = _STREAMS[args.job](
        LandingZone(spark, args.feeds), args.out, args.files_per_batch
    )
    job.start(args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query directly against the feeds."""
    result_df = all_queries()[args.name](spark, args.feeds)
    _show(
        reports.publish({args.name: result_df}, args.out)[args.name]
        if args.out
        else result_df
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchloom", description="Football match data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        return subparser

    subparser = add_command("ingest", _ingest, "feeds", "lake")
    subparser.add_argument(
        "--leagues", nargs="+", help="default: all supported leagues"
    )
    subparser.add_argument(
        "--prefer-refetch", action="store_true", help="take new slices from the refetch"
    )
    season_group = subparser.add_mutually_exclusive_group()
    season_group.add_argument("--seasons", nargs="+", help=f"default: {CURRENT_SEASON}")
    season_group.add_argument(
        "--backfill", action="store_true", help="all complete seasons"
    )

    subparser = add_command(
        "ingest-fetches", _ingest_fetches, "fetches", "feeds", "lake"
    )
    subparser.add_argument("table", choices=RAW_TABLE_FEEDS)
    subparser.add_argument(
        "--reload",
        action="store_true",
        help="load unchanged files too, to apply new aliases",
    )
    subparser = add_command("withdraw", _withdraw, "lake")
    subparser.add_argument("table", choices=RAW_TABLE_FEEDS)
    subparser.add_argument(
        "path", help="the file or folder, where it lay when it was ingested"
    )
    add_command("quarantine", _show_quarantine, "lake").add_argument(
        "table", choices=RAW_TABLE_FEEDS
    )

    add_command("ingest-events", _ingest_events, "feeds", "lake")
    subparser = add_command("inventory", _inventory, "lake")
    for column in ("league", "source", "season"):
        subparser.add_argument(f"--{column}")

    add_command("build", _build, "lake").add_argument(
        "--check", action="store_true", help="check rows as they are written"
    )
    subparser = add_command("update", _update, "lake")
    subparser.add_argument(
        "--dry-run",
        action="store_true",
        help="only list the stale slices, each with its reason",
    )
    subparser = add_command("bucket", _bucket, "lake", "out")
    subparser.add_argument(
        "--buckets", type=int, help="default: the number of shuffle partitions"
    )
    add_command("check", _check, "lake").add_argument(
        "--out", help="folder to write the offending rows to"
    )
    add_command("sync", _sync, "lake").add_argument(
        "--seasons", nargs="+", default=[CURRENT_SEASON]
    )
    subparser = add_command("refresh", _refresh, "feeds", "lake")
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="rebuild only the slices that changed",
    )

    subparser = add_command("show", _show_mart, "lake")
    subparser.add_argument("mart", choices=MART_KEYS)
    subparser.add_argument("--league", required=True)
    subparser.add_argument("--season", default=CURRENT_SEASON)

    subparser = add_command("export", _export, "lake", "out")
    subparser.add_argument("mart", choices=MART_KEYS)
    subparser.add_argument("--season", default=CURRENT_SEASON)

    add_command("findings", _findings, "feeds", "lake", "out")
    subparser = add_command("dashboard", _dashboard, "feeds", "lake", "out")
    subparser.add_argument(
        "--leagues", nargs="+", help="default: all supported leagues"
    )
    season_group = subparser.add_mutually_exclusive_group()
    season_group.add_argument("--season", default=LAST_COMPLETE_SEASON)
    season_group.add_argument("--last-five", action="store_true")
    season_group.add_argument("--range", nargs=2, metavar=("FIRST", "LAST"))

    add_command("forecast", _forecast, "lake", "model", "out")
    add_command("networks", _networks, "feeds", "out")
    add_command("audit", _audit, "feeds", "out")

    subparser = add_command("stream", _stream, "feeds", "out")
    subparser.add_argument("job", choices=_STREAMS)
    subparser.add_argument(
        "--every", help="such as '1 minute'; default: catch up and stop"
    )
    subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    subparser = add_command("query", _query, "feeds")
    subparser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    subparser.add_argument("--out", help="folder to write the whole result to")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv` and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchloom").setLevel(logging.INFO)
    try:
        succeeded = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 2
    return 1 if succeeded is False else 0
