"""Tests for analysis thresholds, ties and fallbacks that the sample feeds do not cover."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchloom.analysis import clubs, players, pressing, profiles, win_factors
from matchloom.scope import Scope, explode_by_scope
from tests.support import collect_sorted_rows, table


def test_scope_rejects_empty_league_list_and_reversed_range():
    with pytest.raises(ValueError, match="at least one league"):
        Scope.single([])
    with pytest.raises(ValueError, match="reversed"):
        Scope.between(["north"], "2020", "2019")


def test_row_is_labelled_with_every_matching_scope(spark):
    rows = [
        {"season": "2023"},
        {"season": "2019"},
        {"season": "2018"},
        {"league": "south"},
    ]
    scopes = [Scope.single(["north"]), Scope.last_five(["north"])]
    labelled_df = explode_by_scope(table(spark, "league_standings", rows), scopes)
    assert collect_sorted_rows(labelled_df, "scope", "season") == [
        ("last_five", "2019"),
        ("last_five", "2023"),
        ("single", "2023"),
    ]


def test_lift_defaults_to_max_and_accepts_custom_aggregate(spark):
    rows = [("win", 3.0), ("win", 1.0), ("loss", 1.0), ("loss", 1.0)]
    mart_df = table(
        spark,
        "winning_profiles",
        [{"match_result": result, "avg_xg_for": xg} for result, xg in rows],
    )
    assert profiles.metric_lift(mart_df).first().xg_for_pct_lift == 200.0
    assert profiles.metric_lift(mart_df, F.avg).first().xg_for_pct_lift == 100.0


def test_radar_clamps_scores_and_requires_three_axes(spark):
    wins = [
        {
            "season": "2022",
            "avg_xg_for": 4.0,
            "avg_goals_scored": 1.0,
            "avg_deep_completions": 10.0,
            "avg_ppda": 0.0,
        },
        {
            "season": "2023",
            "avg_xg_for": 1.0,
            "avg_goals_scored": 1.0,
            "avg_xg_against": -1.0,
        },
    ]
    mart_df = table(
        spark, "winning_profiles", [{"match_result": "win", **row} for row in wins]
    )
    assert collect_sorted_rows(profiles.winner_radar(mart_df)) == [
        ("north", "2022", 100.0, 0.0, None, 50.0, None)
    ]


def test_outlier_thresholds_are_strict_on_exact_means(spark):
    win_rates = {"on the line": (0.1, 0.2, 0.9), "over the line": (0.1, 0.2, 0.901)}
    rows = [
        {"team": team, "total_xg_for": 30.0, "win_rate": rate}
        for team in win_rates
        for rate in win_rates[team]
    ]
    outliers_df = clubs.xg_outlier_clubs(table(spark, "league_standings", rows))
    assert collect_sorted_rows(outliers_df, "kind", "team") == [
        ("overachiever", "over the line")
    ]


def test_equal_means_share_rank_and_nulls_rank_last(spark):
    xg_by_team = {
        "ash": (0.1, 0.2),
        "birch": (0.15,),
        "cedar": (0.14,),
        "elm": (None,),
        "fir": (None,),
    }
    rows = [
        {"team": team, "total_xg_for": xg}
        for team in xg_by_team
        for xg in xg_by_team[team]
    ]
    ranking_df = clubs.composite_club_ranking(table(spark, "league_standings", rows))
    assert collect_sorted_rows(ranking_df, "team", "rank_xg") == [
        ("ash", 1),
        ("birch", 1),
        ("cedar", 3),
        ("elm", 4),
        ("fir", 4),
    ]


@pytest.mark.parametrize(
    ("strong", "listed", "min_win_rate"),
    [(0, 0, None), (1, 7, 0.5), (4, 10, 0.5), (5, 5, 0.55)],
)
def test_top_xg_falls_back_to_lower_win_rate_when_few_players_qualify(
    spark, strong, listed, min_win_rate
):
    squad_sizes = {"ash": strong, "birch": 6, "cedar": 6}
    player_rows = [
        {
            "player_name": f"{team} {index}",
            "team": team,
            "match_appearances": 5,
            "total_xg": 1.0 + index,
        }
        for team, size in squad_sizes.items()
        for index in range(size)
    ]
    standings = [
        {"team": team, "win_rate": rate}
        for team, rate in zip(squad_sizes, (0.55, 0.5, 0.499))
    ]
    top_players_df = players.top_xg_on_winning_teams(
        table(spark, "player_performance", player_rows),
        table(spark, "league_standings", standings),
        ["north"],
    )
    assert collect_sorted_rows(top_players_df, "place", "min_win_rate") == [
        (index + 1, min_win_rate) for index in range(listed)
    ]


def test_top_scorer_ties_break_by_name_with_nulls_last(spark):
    goals = [
        ("ash", None, 3),
        ("ash", "Zed", 3),
        ("ash", "Bo", 3),
        ("ash", "Al", None),
        ("birch", "Cy", 0),
    ]
    player_rows = [
        {"team": team, "player_name": name, "total_goals": total}
        for team, name, total in goals
    ]
    scorers_df = players.top_scorers(table(spark, "player_performance", player_rows))
    assert collect_sorted_rows(
        scorers_df, "team", "top_scorer", "team_total_goals", "top_scorer_pct"
    ) == [("ash", "Bo", 9, 33.3)]


def test_constant_metrics_have_null_effect_size(spark):
    rows = [
        ("win", 0.3, 1.0),
        ("win", 0.3, 3.0),
        ("loss", 0.1, 0.0),
        ("loss", 0.1, 2.0),
        ("draw", 9.0, 9.0),
    ]
    team_matches = [
        {"match_result": result, "ppda": ppda, "xg_for": xg}
        for result, ppda, xg in rows
    ]
    effects_df = win_factors.win_loss_effect_sizes(
        table(spark, "team_matches", team_matches)
    )
    effect_sizes = dict(collect_sorted_rows(effects_df, "metric", "effect_size"))
    assert effect_sizes["ppda"] is None
    assert effect_sizes["xg_for"] == pytest.approx(1 / math.sqrt(2))


def test_length_quantiles_are_within_rank_error_bounds(spark, aliases):
    events, lengths = [], defaultdict(list)
    for index in range(6000):
        length = (index * 7919 % 6000 / 100) ** 2
        events.append(
            {
                "team": ("Ash", "Ash United")[index % 2],
                "event_type": "Pass",
                "pass_length": length,
            }
        )
        lengths["ash", "pass"].append(length)
    for end_location, length in (
        ([3.0, 4.0], 5.0),
        ([0.0, 0.0], 0.0),
        ([1.0], None),
        ([math.nan, 1.0], None),
    ):
        events.append(
            {
                "team": "Ash",
                "event_type": "Carry",
                "start_location": [0.0, 0.0],
                "carry_end_location": end_location,
            }
        )
        lengths["ash", "carry"] += [] if length is None else [length]
    events += [
        {"team": "Elm", "event_type": "Pass", "pass_length": math.nan},
        {"event_type": "Pass", "pass_length": 1.0},
    ]

    estimates = pressing.length_quantiles(
        table(spark, "event_feed", events), aliases
    ).collect()
    assert {(row.team, row.kind): row.n for row in estimates} == {
        key: len(values) for key, values in lengths.items()
    }
    for row in estimates:
        sorted_lengths = sorted(lengths[row.team, row.kind])
        for name, quantile in pressing.LENGTH_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.n) + 1, row.n)
            assert (
                sorted_lengths[min_rank - 1]
                <= row[name]
                <= sorted_lengths[max_rank - 1]
            )
