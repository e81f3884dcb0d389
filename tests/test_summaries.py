"""Tests for mart summaries against hand-computed values, covering midpoint rounding, ties and thresholds."""

import pytest

from matchloom.analysis import clubs, players, profiles, queries
from matchloom.models.queries import winning_profiles
from tests.support import (
    assert_same_rows,
    make_landing_zone,
    league,
    match,
    collect_sorted_rows,
    table,
)

PROFILE_MEASURES = (
    "goals_scored goals_conceded xg_for xg_against xg_diff np_xg_for ppda opponent_ppda ppda_diff "
    "deep_completions opponent_deep_completions"
).split()


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> str:
    """Write feeds with three home wins in one season (one without measures) and an away win in another."""

    def make_measures(side, *values):
        return dict(
            zip((f"{side}_{name}" for name in ("xg", "np_xg", "ppda", "deep")), values)
        )

    first_measures = make_measures("home", 1.0, 0.5, 8.0, 4) | make_measures(
        "away", 0.5, 0.5, 9.0, 1
    )
    second_measures = make_measures("home", 2.001, 1.5, 12.0, 5) | make_measures(
        "away", 1.0, 0.7, None, 2
    )
    matches = [
        match("2023-08-12", "Ash", None, (3, 1), **first_measures),
        match(None, "Ash", "Birch", (1, 0), **second_measures),
        match("2023-08-26", "Ash", "Birch", (1, 0), home_xg=float("nan")),
        match(
            "2022-08-12",
            "Birch",
            "Ash",
            (0, 4),
            season="2022",
            **make_measures("away", 6.0, 4.0, 4.0, 11),
        ),
    ]
    return make_landing_zone(
        spark, tmp_path_factory.mktemp("feeds"), match_feed=matches
    ).folder


@pytest.fixture(scope="module")
def mart(spark):
    """Build a winning_profiles mart: two win rows with very different match counts, and one loss row."""

    def make_row(match_result, is_home, match_count, *values):
        means = {
            f"avg_{name}": value
            for name, value in zip(PROFILE_MEASURES, values, strict=True)
        }
        return {
            "match_result": match_result,
            "is_home": is_home,
            "matches": match_count,
            **means,
        }

    rows = [
        make_row(
            "win", True, 90, 2.0, 0.5, 1.5, 0.8, 0.7, 1.2, 10.0, 12.0, -2.0, 8.0, 4.0
        ),
        make_row(
            "win",
            False,
            10,
            3.0,
            1.0,
            2.501,
            1.21,
            1.291,
            None,
            22.0,
            14.01,
            -0.01,
            8.5,
            4.1,
        ),
        make_row(
            "loss", False, 90, 0.5, 2.0, 0.8, 0.0, -0.7, 0.6, 0.0, 10.0, 2.0, 4.0, 8.0
        ),
    ]
    return table(spark, "winning_profiles", rows)


def test_winning_profiles(spark, feeds):
    home_wins_df = winning_profiles(spark, feeds).filter(
        "match_result = 'win' AND is_home"
    )
    means = (1.67, 0.33, 1.501, 0.75, 0.751, 1.0, 0.6, 10.0, 9.0, 1.0, 4.5, 1.5)
    assert collect_sorted_rows(home_wins_df) == [
        ("north", "2023", "win", True, 3, *means, 0.708, 2.828)
    ]


def test_weighted_result_profile_excludes_missing_measures_from_averages(spark, feeds):
    wins_df = queries.weighted_result_profile(spark, feeds).filter(
        "match_result = 'win'"
    )
    assert collect_sorted_rows(wins_df) == [
        ("win", 4, 3.0, 0.75, 0.751, 2.0, 8.0, 9.0, 6.7, 2.25)
    ]


def test_result_profile(mart):
    assert collect_sorted_rows(profiles.result_profile(mart)) == [
        ("loss", 90, 0.8, 0.0, -0.7, 0.6, 0.0, 10.0, 4.0, 0.5),
        ("win", 100, 2.001, 1.005, 0.996, 1.2, 16.0, 13.005, 8.3, 2.5),
    ]


def test_home_advantage(mart):
    assert collect_sorted_rows(profiles.home_advantage(mart)) == [
        ("loss", False, 90, 0.8, 0.0, 4.0, 0.5),
        ("win", False, 10, 2.501, 22.0, 8.5, 3.0),
        ("win", True, 90, 1.5, 10.0, 8.0, 2.0),
    ]


def test_win_only_summaries(mart):
    assert collect_sorted_rows(profiles.league_variation(mart)) == [
        ("north", 100, 2.001, 16.0, 0.996, 8.3, 2.5)
    ]
    assert collect_sorted_rows(profiles.winning_trend(mart)) == [
        ("2023", 100, 2.001, 16.0, 8.3, 1.2)
    ]
    assert collect_sorted_rows(profiles.winner_xg_differential(mart)) == [
        ("north", "2023", 2.001, 1.005, 0.996)
    ]


def test_xg_efficiency_divides_before_rounding(mart):
    assert collect_sorted_rows(profiles.xg_efficiency(mart)) == [
        ("loss", 90, 0.8, 0.5, 0.625, 0.0, 2.0, None),
        ("win", 100, 2.001, 2.5, 1.25, 1.005, 0.75, 0.746),
    ]


def test_result_contrasts_count_mart_rows_and_round_half_away_from_zero(mart):
    assert collect_sorted_rows(
        profiles.result_contrasts(mart).filter("match_result = 'win'")
    ) == [
        ("win", "pressing", 16.0, 13.01, -1.01, 2),
        ("win", "territory", 8.25, 4.05, 4.2, 2),
        ("win", "xg", 2.0, 1.01, 1.0, 2),
    ]


def test_league_profiles_and_win_loss_xg_gap(mart):
    profiles_df = profiles.league_profiles(mart)
    assert collect_sorted_rows(profiles_df.drop("league", "season")) == [
        ("loss", 0.8, 0.0, 0.5, 2.0, 0.0, 10.0, 4.0, 0.6, 90, -0.3, 0.625, None, False),
        (
            "win",
            2.0005,
            1.005,
            2.5,
            0.75,
            16.0,
            13.005,
            8.25,
            1.2,
            100,
            0.4995,
            1.25,
            0.625,
            True,
        ),
    ]
    assert_same_rows(
        profiles.win_loss_xg_gap(profiles_df, ["season"]).collect(),
        [("2023", 190, 2.0005, 0.8, 150.0625)],
    )
    assert profiles.win_loss_xg_gap(
        profiles_df.filter("match_result = 'win'"), ["season"]
    ).isEmpty()


def test_clinical_flag_is_false_when_ratio_rounds_to_threshold(spark):
    row = {
        "match_result": "win",
        "avg_goals_scored": 2.401,
        "avg_xg_for": 2.0,
        "avg_ppda": 32.0,
    }
    profiles_df = profiles.league_profiles(table(spark, "winning_profiles", [row]))
    assert collect_sorted_rows(profiles_df, "ratio", "intensity", "clinical") == [
        (1.2, 0.312, False)
    ]


@pytest.fixture(scope="module")
def standings(spark):
    columns = "team season total_xg_for total_xg_against avg_ppda avg_deep_completions win_rate points goals_for"
    rows = [
        ("ash", "2022", 60.0, 30.0, 8.0, 9.0, 0.6, 70, 66),
        ("ash", "2023", 50.01, 20.0, 8.01, 8.0, 0.501, 63, 50),
        ("birch", "2023", 55.01, 25.0, 4.79, 8.5, 0.3, 40, 44),
        ("cedar", "2022", 16.0, 70.0, None, None, 0.1, 20, 17),
        ("elm", "2022", 0.0, None, None, None, None, 0, 1),
        (None, "2023", 99.0, 1.0, 1.0, 1.0, 1.0, 99, 99),
    ]
    return table(
        spark, "league_standings", [dict(zip(columns.split(), row)) for row in rows]
    )


def test_season_trend(standings):
    assert collect_sorted_rows(clubs.season_trend(standings)) == [
        ("2022", 25.33, 50.0, 8.0, 9.0, 0.35, 1.25),
        ("2023", 52.51, 22.5, 6.4, 8.3, 0.401, 1.562),
    ]


def test_leaderboards_tie_on_rounded_score_and_sort_nulls_last(standings):
    rows = collect_sorted_rows(clubs.club_leaderboards(standings))
    leaderboards = {
        name: [(team, score) for board, _, team, _, score, *_ in rows if board == name]
        for name, *_ in rows
    }
    assert leaderboards == {
        "attack": [("ash", 55.01), ("birch", 55.01), ("cedar", 16.0), ("elm", 0.0)],
        "defence": [("ash", 25.0), ("birch", 25.0), ("cedar", 70.0), ("elm", None)],
        "pressing": [("birch", 4.79), ("ash", 8.01), ("cedar", None), ("elm", None)],
        "xg_difference": [
            ("ash", 30.01),
            ("birch", 30.01),
            ("cedar", -54.0),
            ("elm", None),
        ],
        "finishing": [("cedar", 1.063), ("ash", 1.054), ("birch", 0.8), ("elm", None)],
    }
    assert rows[0] == ("attack", 1, "ash", "north", 55.01, 0.551, 67.0)


def test_outlier_thresholds_are_exclusive_and_use_unrounded_values(spark):
    seasons_by_team = {
        "under": [(50.01, 0.35), (50.0, 0.35), (50.0, 0.349)],
        "on the xg limit": [(50.0, 0.1)],
        "on the rate limit": [(70.0, 0.3), (70.0, 0.4)],
        "over": [(39.99, 0.401)],
        "nearly over": [(30.0, 0.4)],
    }
    rows = [
        {"team": team, "total_xg_for": xg, "win_rate": rate}
        for team in seasons_by_team
        for xg, rate in seasons_by_team[team]
    ]
    outliers_df = clubs.xg_outlier_clubs(table(spark, "league_standings", rows))
    expected = [
        ("overachiever", "over", 39.99, 0.401),
        ("underachiever", "under", 50.0, 0.35),
    ]
    assert (
        collect_sorted_rows(outliers_df, "kind", "team", "avg_xg_for", "avg_win_rate")
        == expected
    )


def test_lowest_xg_seasons_applies_limit_across_all_showcase_clubs(
    spark, standings, aliases
):
    showcase_teams = {"north": "ASH UNITED", "south": "Ash", "west": "FC Bírch"}
    leagues_df = table(
        spark,
        "leagues",
        [league(name, showcase_team=team) for name, team in showcase_teams.items()],
    )
    lowest_xg_df = clubs.lowest_xg_seasons(standings, leagues_df, aliases, k=2)
    assert collect_sorted_rows(lowest_xg_df, "team", "season", "xg_differential") == [
        ("ash", "2023", 30.01),
        ("birch", "2023", 30.01),
    ]


def test_team_conversion_and_quadrants(standings):
    quadrants_df = clubs.conversion_quadrants(standings)
    assert collect_sorted_rows(
        quadrants_df,
        "team",
        "season",
        "conversion_rate",
        "median_xg",
        "high_volume",
        "high_conversion",
    ) == [
        ("ash", "2022", 1.1, 16.0, True, True),
        ("ash", "2023", 1.0, 52.51, False, False),
        ("birch", "2023", 0.8, 52.51, True, False),
        ("cedar", "2022", 1.063, 16.0, False, True),
        ("elm", "2022", None, 16.0, False, None),
    ]
    assert collect_sorted_rows(clubs.team_conversion(standings))[0] == (
        "ash",
        "north",
        "2022",
        60.0,
        66,
        1.1,
        0.6,
        70,
    )


def test_top_players_per_season_and_across_seasons(spark):
    columns = (
        "player_name",
        "team",
        "season",
        "total_xg",
        "total_goals",
        "xg_per_90",
        "match_appearances",
    )
    rows = [
        ("Bo", "ash", "2023", 8.0, 9, 0.2, 30),
        (None, "ash", "2023", 8.0, 3, 0.3, 5),
        ("Al", "birch", "2023", 8.0, 11, None, 20),
        ("Al", "ash", "2023", None, 1, None, 1),
        ("Bo", "ash", "2022", 0.0, 4, 0.701, 1),
    ]
    performance_df = table(
        spark, "player_performance", [dict(zip(columns, row)) for row in rows]
    )
    assert collect_sorted_rows(
        players.top_players(performance_df, k=3),
        "season",
        "place",
        "player_name",
        "goals_xg_ratio",
    ) == [
        ("2022", 1, "Bo", None),
        ("2023", 1, "Al", 1.38),
        ("2023", 2, "Bo", 1.12),
        ("2023", 3, None, 0.38),
    ]
    assert collect_sorted_rows(
        players.top_players_multi_season(performance_df, k=2)
    ) == [
        (1, "Al", "birch", "north", 8.0, 11, None, 20, 1.38),
        (2, "Bo", "ash", "north", 8.0, 13, 0.4505, 31, 1.62),
    ]
