"""Analysis query entry points. Each takes a Spark session and the landing directory of the feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.analysis import (
    clubs,
    elo,
    expected_points,
    impact,
    passing,
    players,
    possession,
    pressing,
    profiles,
    progression,
    ratings,
    strength,
    win_factors,
)
from matchloom.models.lineage import unaliased_player_stats, unaliased_team_matches
from matchloom.models.queries import (
    league_standings,
    matches_with_event_metrics,
    player_performance,
    stage_matches,
    team_matches,
    winning_profiles,
)
from matchloom.scope import LAST_FIVE_SEASONS, get_league_names
from matchloom.sources.feeds import LandingZone, read_feeds


def result_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average metrics by match result, weighting each league season and venue equally."""
    return profiles.result_profile(winning_profiles(spark, feed_dir))


def weighted_result_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average metrics by match result, weighting each match equally."""
    return profiles.weighted_result_profile(
        unaliased_team_matches(LandingZone(spark, feed_dir))
    )


def home_advantage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare home and away metrics for each match result."""
    return profiles.home_advantage(winning_profiles(spark, feed_dir))


def league_variation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average the metrics of winning teams by league."""
    return profiles.league_variation(winning_profiles(spark, feed_dir))


def winning_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average the metrics of winning teams by season."""
    return profiles.winning_trend(winning_profiles(spark, feed_dir))


def metric_lift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the percentage lift of winners over losers for each metric."""
    return profiles.metric_lift(winning_profiles(spark, feed_dir))


def xg_efficiency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare goals scored and conceded with xG for each match result."""
    return profiles.xg_efficiency(winning_profiles(spark, feed_dir))


def result_contrasts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare team and opponent pressing, xG and territory by match result."""
    return profiles.result_contrasts(winning_profiles(spark, feed_dir))


def league_profiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average metrics per league season and result, adding finishing ratio and pressing intensity."""
    return profiles.league_profiles(winning_profiles(spark, feed_dir))


def win_loss_xg_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the percentage xG gap between winners and losers per season."""
    return profiles.win_loss_xg_gap(league_profiles(spark, feed_dir), by=["season"])


def winner_radar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score each league season's match winners from 0 to 100 on five fixed radar axes."""
    return profiles.winner_radar(winning_profiles(spark, feed_dir))


def winner_xg_differential(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute mean xG for minus mean xG against for match winners, per league season."""
    return profiles.winner_xg_differential(winning_profiles(spark, feed_dir))


def team_directory(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List the teams in each league with their season ranges."""
    return clubs.team_directory(league_standings(spark, feed_dir))


def season_trend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average team xG, pressing and win rate by season."""
    return clubs.season_trend(league_standings(spark, feed_dir))


def league_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top 40 teams per season across all leagues."""
    return clubs.league_table(league_standings(spark, feed_dir))


def club_leaderboards(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top five clubs for each of attack, defence, pressing, xG difference and finishing."""
    return clubs.club_leaderboards(league_standings(spark, feed_dir))


def xg_outlier_clubs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find clubs with high xG and a low win rate, or low xG and a high win rate."""
    return clubs.xg_outlier_clubs(league_standings(spark, feed_dir))


def three_pillar_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top five clubs by a composite of chance creation, xG difference and pressing."""
    return clubs.composite_club_ranking(league_standings(spark, feed_dir))


def lowest_xg_seasons(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the six lowest-xG seasons among the leagues' showcase clubs."""
    leagues, aliases = read_feeds(spark, feed_dir, "leagues", "team_aliases")
    return clubs.lowest_xg_seasons(league_standings(spark, feed_dir), leagues, aliases)


def team_conversion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return goals per xG, points and win rate for each team season."""
    return clubs.team_conversion(league_standings(spark, feed_dir))


def conversion_quadrants(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Assign each team season to a quadrant by chance volume and conversion rate."""
    return clubs.conversion_quadrants(league_standings(spark, feed_dir))


def top_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top ten players by xG per season."""
    return players.top_players(player_performance(spark, feed_dir))


def top_players_multi_season(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the top ten players by xG for a single club over the last five complete seasons."""
    recent_performance = player_performance(spark, feed_dir).filter(
        F.col("season").isin(*LAST_FIVE_SEASONS)
    )
    return players.top_players_multi_season(recent_performance)


def top_xg_on_winning_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the latest season's top ten players by xG among featured-league teams that win most matches."""
    landing = LandingZone(spark, feed_dir)
    featured_leagues = get_league_names(landing.read("leagues").filter("featured"))
    season = clubs.get_latest_season(unaliased_player_stats(landing))
    performance = player_performance(spark, feed_dir)
    standings = league_standings(spark, feed_dir)
    return players.top_xg_on_winning_teams(
        performance, standings, featured_leagues, season=season
    )


def top_scorer_share(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's top-scorer share and win rate."""
    return players.top_scorer_share(
        player_performance(spark, feed_dir), league_standings(spark, feed_dir)
    )


def _compute_win_rate_fits(spark: SparkSession, feed_dir: str) -> DataFrame:
    return win_factors.win_rate_fits(
        league_standings(spark, feed_dir), player_performance(spark, feed_dir)
    )


def win_rate_fits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fit per-season linear regressions of win rate on each of total xG, conversion and top-scorer share."""
    return _compute_win_rate_fits(spark, feed_dir).drop("x_min", "x_max")


def trend_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Generate evenly spaced points along each `win_rate_fits` regression line for plotting."""
    return win_factors.trend_points(_compute_win_rate_fits(spark, feed_dir))


def win_rate_uncertainty(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate 95% confidence intervals for each league's win rate regressions, clustered by club."""
    return win_factors.win_rate_uncertainty(
        league_standings(spark, feed_dir), player_performance(spark, feed_dir)
    )


def win_loss_effect_sizes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the standardised effect size between winners and losers for each metric."""
    return win_factors.win_loss_effect_sizes(team_matches(spark, feed_dir))


def win_factor_weights(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate win odds ratios for xG, pressing, territory and home advantage."""
    return win_factors.win_factor_weights(team_matches(spark, feed_dir))


def player_event_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate pressing and carrying counts per team and player."""
    return pressing.player_event_profile(
        *read_feeds(spark, feed_dir, "event_feed", "team_aliases")
    )


def event_metrics_by_result(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average pressing and carrying metrics by league and match result."""
    return pressing.event_metrics_by_result(matches_with_event_metrics(spark, feed_dir))


def length_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate carry and pass length quantiles for each team."""
    return pressing.length_quantiles(
        *read_feeds(spark, feed_dir, "event_feed", "team_aliases")
    )


def latest_rating(
    spark: SparkSession, feed_dir: str, season: str = "2022"
) -> DataFrame:
    """Return each team's latest rating within a season (1 August to 30 June)."""
    start_date = date(int(season), 8, 1)
    end_date = date(int(season) + 1, 6, 30)
    return ratings.latest_rating(
        *read_feeds(spark, feed_dir, "club_ratings", "team_aliases"),
        start_date,
        end_date
    )


def results_by_rating_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate results by the pre-match rating difference between the two clubs."""
    history, aliases = read_feeds(spark, feed_dir, "club_ratings", "team_aliases")
    return ratings.results_by_rating_gap(
        stage_matches(spark, feed_dir), history, aliases
    )


def rating_replay(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute Elo ratings for all clubs by processing results in date order."""
    return elo.compute_elo_ratings(stage_matches(spark, feed_dir))


def opponent_adjusted_strength(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted attack and defence ratings from xG."""
    return strength.opponent_adjusted_strength(team_matches(spark, feed_dir))


def expected_points_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compare each team's actual points with its expected points."""
    landing = LandingZone(spark, feed_dir)
    return expected_points.expected_points_table(
        unaliased_team_matches(landing), landing.read("team_aliases")
    )


def possession_sequences(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each possession sequence with its passes, distance gained, pressure faced and outcome."""
    return possession.possession_sequences(
        *read_feeds(spark, feed_dir, "event_feed", "team_aliases")
    )


def pass_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count completed passes per passer, recipient and season."""
    return passing.pass_pairs(
        *read_feeds(spark, feed_dir, "event_feed", "team_aliases")
    )


def season_progression(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each team's table position, recent form and unbeaten run after each of its match days."""
    return progression.season_progression(team_matches(spark, feed_dir))


def starter_impact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate each starter's contribution to the team's xG difference, and log the home advantage."""
    lineups_and_aliases = read_feeds(spark, feed_dir, "lineup_feed", "team_aliases")
    return impact.starter_impacts(
        stage_matches(spark, feed_dir), *lineups_and_aliases
    ).players
