"""Reports: sets of named tables that are computed together and published to a directory."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.analysis import clubs, passing, players, profiles, win_factors
from matchloom.analysis.forecast import OutcomeModel, match_features
from matchloom.models.lineage import ModelSource
from matchloom.models.lineup_links import assign_lineups, link_rates
from matchloom.operators.ranking import exact_median
from matchloom.operators.reshape import union_all
from matchloom.quality import drift
from matchloom.quality.linkage import MIN_MATCH_RATE, FeedLinks
from matchloom.scope import (
    LAST_COMPLETE_SEASON,
    Scope,
    describe_slices,
    explode_by_scope,
    get_league_names,
    collect_partitions,
)
from matchloom.session import materialize, run_concurrently
from matchloom.sources import filesystem

logger = logging.getLogger(__name__)

Report = dict[str, DataFrame]

# Marts read by the findings and dashboard reports.
REPORT_MARTS = ("league_standings", "winning_profiles", "player_performance")


def publish(report: Mapping[str, DataFrame], output_dir: str) -> Report:
    """Write each report table to a new Parquet directory named after it, and return the tables read back."""
    spark = next(iter(report.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        report[name].write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(report[name].schema).parquet(f"{output_dir}/{name}")

    published = dict(zip(report, run_concurrently(spark, write_table, report)))
    logger.info("Published %s to %s", ", ".join(report), output_dir)
    return published


def build_findings_report(
    models: ModelSource, leagues: DataFrame, aliases: DataFrame
) -> Report:
    """Report how well xG, conversion and top scorer share explain win rate in the featured leagues' latest season.

    `headline` is a one-row summary, and the other tables hold the supporting detail.
    """
    standings, winning_profiles, performance = map(models.read, REPORT_MARTS)
    featured_leagues = get_league_names(leagues.filter("featured"))
    is_featured = F.col("league").isin(*featured_leagues)
    season = clubs.get_latest_season(standings.filter(is_featured))
    in_scope = is_featured & (F.col("season") == season)
    teams = clubs.filter_named_teams(standings.filter(in_scope))
    player_stats = performance.filter(in_scope)
    fits = materialize(win_factors.win_rate_fits(teams, player_stats))
    return {
        "headline": _findings_headline(season, teams, fits),
        "team_conversion": clubs.team_conversion(teams),
        "top_scorer_share": players.top_scorer_share(player_stats, teams),
        "win_rate_fits": fits,
        "trend_points": win_factors.trend_points(fits),
        "winner_xg_differential": profiles.winner_xg_differential(
            winning_profiles.filter(in_scope)
        ),
        "top_xg_on_winning_teams": players.top_xg_on_winning_teams(
            performance, standings, featured_leagues
        ),
        "season_trend": clubs.season_trend(standings),
        "lowest_xg_seasons": clubs.lowest_xg_seasons(standings, leagues, aliases),
    }


def _findings_headline(season: str, teams: DataFrame, fits: DataFrame) -> DataFrame:
    predictors = {
        "r2_xg": "total_xg",
        "r2_conversion": "conversion_rate",
        "r2_top_scorer": "top_scorer_pct",
    }
    combined = union_all(
        [teams.select("team"), exact_median(teams, "total_xg_for", by=["season"]), fits]
    )
    return combined.agg(
        F.lit(season).alias("season"),
        F.count("team").alias("teams"),
        F.max("median").alias("median_xg"),
        *(
            F.max(F.when(F.col("predictor") == predictor, F.col("r_squared"))).alias(
                name
            )
            for name, predictor in predictors.items()
        ),
    )


def build_dashboard_report(models: ModelSource, scopes: Sequence[Scope]) -> Report:
    """Build the dashboard panels for all `scopes` at once, plus the unscoped all-season panels.

    `headline` holds each scope's xG gap between winners and losers.
    """
    standings, winning_profiles, performance = map(models.read, REPORT_MARTS)
    scoped_profiles = explode_by_scope(winning_profiles, scopes)
    league_profiles = profiles.league_profiles(scoped_profiles, by=["scope", "league"])
    in_leagues = F.col("league").isin(
        *sorted({league for scope in scopes for league in scope.leagues})
    )
    return {
        "headline": profiles.win_loss_xg_gap(league_profiles, by=["scope"]),
        "league_profiles": league_profiles,
        "winner_radar": profiles.winner_radar(scoped_profiles, by=["scope", "league"]),
        "home_advantage": profiles.home_advantage(scoped_profiles, by=["scope"]),
        "league_table": clubs.league_table(
            explode_by_scope(standings, scopes), by=["scope"]
        ),
        "top_players": players.top_players_multi_season(
            explode_by_scope(performance, scopes), by=["scope"]
        ),
        "goal_concentration": explode_by_scope(
            players.top_scorer_share(performance, standings), scopes
        ),
        "season_trend": clubs.season_trend(standings),
        "league_variation": profiles.league_variation(
            winning_profiles.filter(in_leagues)
        ),
        "club_leaderboards": clubs.club_leaderboards(standings),
        "xg_outlier_clubs": clubs.xg_outlier_clubs(standings),
        "three_pillar_ranking": clubs.composite_club_ranking(standings),
    }


def build_link_audit_report(links: FeedLinks) -> tuple[Report, bool]:
    """Return a report of per-partition link rates (`headline`) and unmatched rows, and whether all partitions passed."""
    report = links.audit()
    if failed_partitions := collect_partitions(
        report["headline"].filter(~F.col("passed"))
    ):
        logger.warning(
            "The feeds do not link well enough in %s",
            describe_slices(failed_partitions),
        )
    else:
        logger.info("The feeds link well enough in every slice")
    return report, not failed_partitions


def build_lineup_assignment_report(
    match_feed: DataFrame, lineup_feed: DataFrame, aliases: DataFrame
) -> Report:
    """Assign lineups to fixtures with a one-day tolerance, then compute and log the link rate per partition."""
    assignment = materialize(assign_lineups(match_feed, lineup_feed, aliases))
    rates = link_rates(assignment, MIN_MATCH_RATE)
    for row in sorted(rates.collect()):
        level, status = (
            (logging.INFO, "passes") if row.passed else (logging.WARNING, "fails")
        )
        logger.log(
            level,
            "%s/%s %s with %.1f%% of fixtures linked",
            row.league,
            row.season,
            status,
            row.link_rate,
        )
    return {"lineup_assignment": assignment, "lineup_link_rates": rates}


def build_passing_network_report(event_feed: DataFrame, aliases: DataFrame) -> Report:
    """Build each team season's passing network: edges in `pass_pairs` and centrality scores in `players`."""
    pairs = materialize(passing.pass_pairs(event_feed, aliases))
    return {"pass_pairs": pairs, "players": passing.network_players(pairs)}


def forecast_outcomes(
    matches: DataFrame, model_path: str, first_season: str = LAST_COMPLETE_SEASON
) -> Report:
    """Forecast all matches from `first_season` onward with the model at `model_path`.

    If no model exists, one is trained on the earlier seasons and saved there. Returns the `forecasts`
    and their `scorecard` on the held-out matches, which is also logged.
    """
    spark = matches.sparkSession
    features = match_features(matches)
    if filesystem.has_data(spark, model_path):
        model = OutcomeModel.load(spark, model_path)
    else:
        model = OutcomeModel.fit(features.filter(F.col("season") < first_season))
        model.save(spark, model_path)
    held_out = features.filter(F.col("season") >= first_season)
    scorecard = materialize(model.scorecard(held_out))
    logger.info(
        "On %s held-out matches the log loss is %s; the baseline's is %s",
        *scorecard.first(),
    )
    return {"forecasts": model.forecast(held_out), "scorecard": scorecard}


def build_fetch_audit_report(match_lines: DataFrame) -> Report:
    """Build a column audit and a pass/fail summary for each fetched match file, and log the failure count."""
    column_audit = materialize(drift.fetch_schema_audit(match_lines))
    summary = drift.fetch_verdicts(column_audit)
    if failed_count := summary.filter("NOT passed").count():
        logger.warning("%d fetches lack a required column", failed_count)
    return {"fetch_columns": column_audit, "fetch_verdicts": summary}
