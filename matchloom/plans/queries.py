"""End-to-end batch jobs, each taking a SparkSession and a landing directory.

Each call runs its job in a new working directory and returns the job's summary. To persist a lake across runs,
call the jobs directly or use the CLI.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.analysis import styles
from matchloom.models.conform import get_latest_matches
from matchloom.models.lineage import LiveModels, build_live_model
from matchloom.plans import ingest, reports, warehouse
from matchloom.quality.assertions import WriteObserver
from matchloom.quality.linkage import FeedLinks
from matchloom.scope import ALL_SEASONS, CURRENT_SEASON, Scope, get_league_names
from matchloom.session import new_work_dir, create_small_df
from matchloom.sources.feeds import LandingZone, read_feeds
from matchloom.storage import serving
from matchloom.storage.lake import Lake


def ingest_backfill(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Backfill bronze and raw with all complete seasons of all leagues, and return a per-partition report."""
    lake = Lake.in_work_folder(spark)
    run = ingest.ingest(LandingZone(spark, feed_dir), lake, backfill=True)
    return ingest.ingest_report(lake, run).drop("goals")


def ingest_restart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest every season, then rerun with the refetched data to load anything the first run missed."""
    landing = LandingZone(spark, feed_dir)
    lake = Lake.in_work_folder(spark)
    ingest.ingest(landing, lake, seasons=ALL_SEASONS)
    second_run = ingest.ingest(landing, lake, seasons=ALL_SEASONS, prefer_refetch=True)
    return ingest.ingest_report(lake, second_run).drop("teams")


def ingest_event_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ingest events for covered league seasons into bronze, and return a summary of each."""
    landing = LandingZone(spark, feed_dir)
    lake = Lake.in_work_folder(spark)
    ingest.ingest_events(landing, lake)
    return ingest.event_report(lake, landing.read("event_coverage"))


def build_warehouse(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the raw tables, build the twelve models, and return row counts per model and partition."""
    lake = Lake.in_work_folder(spark)
    warehouse.bootstrap_raw(LandingZone(spark, feed_dir), lake)
    warehouse.build_models(lake)
    return warehouse.model_row_counts(lake)


def checks_during_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build the models, and return the eighteen assertion results with the row counts observed on write."""
    lake = Lake.in_work_folder(spark)
    observer = WriteObserver()
    warehouse.bootstrap_raw(LandingZone(spark, feed_dir), lake)
    warehouse.build_models(lake, observer)
    results, _ = observer.results(lake)
    return results.join(
        create_small_df(
            spark, observer.row_counts().items(), "model string, rows_written bigint"
        ),
        "model",
    )


def sync_season_to_serving(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all marts into the serving layer, upsert the refetched current season, and return change counts."""
    landing = LandingZone(spark, feed_dir)
    lake = Lake.in_work_folder(spark)
    models = LiveModels(landing).materialized("team_matches", "player_performance")
    serving.bootstrap_serving(lake, models)
    current_matches = get_latest_matches(landing).filter(
        F.col("season") == CURRENT_SEASON
    )
    players = models.read("player_performance")
    rebuilt_models = LiveModels(
        landing, matches=current_matches, player_performance=players
    ).materialized("team_matches")
    return serving.build_serving_report(
        lake, serving.sync_seasons(lake, rebuilt_models, [CURRENT_SEASON])
    )


def weekly_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bootstrap from the initial fetch, refresh from the refetch, and return the standings serving table."""
    landing = LandingZone(spark, feed_dir)
    lake = Lake.in_work_folder(spark)
    warehouse.bootstrap_raw(landing, lake)
    initial_models = LiveModels(landing, matches=lake.raw("matches").read_or_empty())
    serving.bootstrap_serving(lake, initial_models, ["league_standings"])
    return warehouse.read_refreshed_mart(
        lake, warehouse.refresh(landing, lake), "league_standings"
    )


def findings_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the findings for the featured leagues' latest season, and return the `headline` table."""
    landing = LandingZone(spark, feed_dir)
    marts = LiveModels(landing).materialized(*reports.REPORT_MARTS)
    findings = reports.build_findings_report(
        marts, landing.read("leagues"), landing.read("team_aliases")
    )
    return reports.publish(findings, new_work_dir(spark, "findings"))["headline"]


def dashboard_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the dashboard for its three season modes, and return each mode's xG gap."""
    landing = LandingZone(spark, feed_dir)
    leagues = get_league_names(landing.read("leagues"))
    scopes = [Scope.single(leagues), Scope.last_five(leagues), Scope.between(leagues)]
    panels = reports.build_dashboard_report(
        LiveModels(landing).materialized(*reports.REPORT_MARTS), scopes
    )
    return reports.publish(panels, new_work_dir(spark, "dashboard"))["headline"]


def link_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the linkage audit of the three feeds, and return the link rates per league season."""
    audit, _ = reports.build_link_audit_report(
        FeedLinks.from_landing(LandingZone(spark, feed_dir))
    )
    return reports.publish(audit, new_work_dir(spark, "links"))["headline"]


def unlinked_matches(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return matches missing a home or away lineup, and publish the teams with lineups on those dates."""
    links = FeedLinks.from_landing(LandingZone(spark, feed_dir))
    reports.publish(
        {"lineup_teams": links.lineup_teams_on_unlinked_days()},
        new_work_dir(spark, "links"),
    )
    return links.unlinked_matches()


def match_lineup_assignment(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Match fixtures one-to-one to lineups within one day, and publish the link rate per league season."""
    report = reports.build_lineup_assignment_report(
        *read_feeds(spark, feed_dir, "match_feed", "lineup_feed", "team_aliases")
    )
    return reports.publish(report, new_work_dir(spark, "links"))["lineup_assignment"]


def passing_networks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return player centrality in each team's passing network, and publish pass counts per player pair."""
    report = reports.build_passing_network_report(
        *read_feeds(spark, feed_dir, "event_feed", "team_aliases")
    )
    return reports.publish(report, new_work_dir(spark, "networks"))["players"].drop(
        "converged"
    )


def _build_forecast_report(spark: SparkSession, feed_dir: str) -> reports.Report:
    matches = build_live_model(spark, feed_dir, "stage_matches")
    return reports.forecast_outcomes(matches, new_work_dir(spark, "outcome-model"))


def match_outcome_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train and save a model on earlier seasons, and return outcome probabilities for recent fixtures."""
    return _build_forecast_report(spark, feed_dir)["forecasts"]


def forecast_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the log loss of the outcome forecasts and of a baseline that always predicts the class priors."""
    return _build_forecast_report(spark, feed_dir)["scorecard"]


def team_style_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster team seasons into four playing styles, and publish the cluster centroids."""
    teams = styles.team_styles(build_live_model(spark, feed_dir, "team_comparison"))
    reports.publish(
        {"centres": styles.style_centroids(teams)}, new_work_dir(spark, "styles")
    )
    return teams.drop("win_rate")


def team_style_centres(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the centroid, size and mean win rate of each playing style cluster."""
    return styles.style_centroids(
        styles.team_styles(build_live_model(spark, feed_dir, "team_comparison"))
    )


def fetch_schema_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return column presence and null counts per fetched match file, and publish a pass/fail result for each."""
    audit = reports.build_fetch_audit_report(
        LandingZone(spark, feed_dir).read("match_lines")
    )
    return reports.publish(audit, new_work_dir(spark, "fetch-audit"))["fetch_columns"]
