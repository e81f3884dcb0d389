"""Test expected points, possession sequences and starter impacts against handwritten cases and dense linear algebra."""

import math
import random

import numpy as np
import pytest

from matchloom.analysis.expected_points import expected_points_table
from matchloom.analysis.impact import starter_impacts
from matchloom.analysis.possession import possession_sequences
from matchloom.models.staging import stage_matches, team_matches
from tests.support import assert_same_rows, collect_sorted_rows, table


def test_expected_points(spark, aliases):
    def make_match(home, away, home_xg, away_xg, home_score=1):
        fields = {
            "home_team": home,
            "away_team": away,
            "home_score": home_score,
            "away_score": 0,
        }
        return fields | {"home_xg": home_xg, "away_xg": away_xg}

    rows = [
        make_match("Ash", "Birch", 1.0, 0.0),
        make_match("Ash United", "Birch", 0.0, 0.0),
        make_match("Elm", None, 9.99, 9.99),
    ]
    rows += [
        make_match("Ash", "Birch", *xg)
        for xg in [(10.0, 1.0), (1.0, -0.1), (None, 1.0), (1.0, 1.0, None)]
    ]
    draw_prob = sum(
        (math.exp(-9.99) * 9.99**goals / math.factorial(goals)) ** 2
        for goals in range(100)
    )
    team_stats = {
        "ash": (2, 6, 1 - 1 / math.e, 1 + 1 / math.e),
        "birch": (2, 0, 0.0, 1 + 1 / math.e),
    }
    team_stats["elm"] = (1, 3, (1 - draw_prob) / 2, draw_prob)
    expected = [
        (
            team,
            "north",
            "2023",
            matches,
            points,
            wins,
            draws,
            3 * wins + draws,
            points / (3 * wins + draws),
        )
        for team, (matches, points, wins, draws) in team_stats.items()
    ]
    team_matches_df = team_matches(stage_matches(table(spark, "matches", rows)))
    assert_same_rows(
        expected_points_table(team_matches_df, aliases).collect(), expected
    )


def test_possession_sequences_span_minutes_and_end_on_shot_turnover_or_period_end(
    spark, aliases
):
    event_log = [
        (0, 1, "Birch", "Pressure", 1.0),
        (0, 50, "Ash", "Pass", math.nan),
        (1, 5, "Birch", "Pressure", 119.0),
        (1, 6, "Ash", "Pressure", 1.0),
        (2, 0, "Ash United", "Carry", 30.0),
        (2, 0, "Ash", "Shot", 100.0),
        (2, 9, "Ash", "Recovery", 90.0),
        (2, 9, "Birch", "Foul", 1.0),
        (2, 9, "Birch", "Pressure", 1.0),
        (2, 20, "Birch", "Pass", 10.0),
        (2, None, "Ash", "Pass", 1.0),
        (3, 1, "Birch", "Pass", 20.0),
        (4, 1, "Ash", "Pressure", 1.0),
    ]
    columns = ("match_minute", "match_second", "team", "event_type")
    common_fields = {
        "match_id": 1,
        "match_period": 1,
        "carry_end_location": [45.0, 0.0],
    }
    events = [
        dict(zip(columns, values), event_id=n, start_location=[x, 0.0], **common_fields)
        for n, (*values, x) in enumerate(event_log)
    ]
    sequences_df = possession_sequences(
        table(spark, "event_feed", events[::-1] * 2), aliases
    )
    assert collect_sorted_rows(sequences_df.drop("match_id", "match_period")) == [
        (1, "ash", 3, 1, 1, 70, None, 100.0, 1, "shot"),
        (6, "ash", 1, 0, 0, 0, 90.0, 90.0, 1, "turnover"),
        (9, "birch", 2, 2, 0, 41, 10.0, 20.0, 1, "period_end"),
    ]


@pytest.fixture(scope="module")
def season_with_lineups(spark):
    """Return matches, lineups, and each valid match's xG difference and starters (+1 home, -1 away)."""
    rng = random.Random(3)
    matches = []
    lineups = []
    observations = []
    for i in range(60):
        day, teams = f"2023-{i // 20 + 8:02}-{i % 20 + 1:02}", rng.sample(
            ["ash", "birch", "elm"], 2
        )
        xg = {
            "home_xg": rng.uniform(0, 5) + 4 * (teams[0] == "ash"),
            "away_xg": 10.0 if i == 1 else 1.0,
        }
        copies, sides = 1 + i % 3, list(zip(teams, (1, -1)))[: 1 if i == 2 else 2]
        starters = {
            (team, player): sign
            for team, sign in sides
            for player in rng.sample("ABCDE", 3)
        }
        matches += [
            {"date": day, "home_team": teams[0], "away_team": teams[1], **xg}
        ] * copies
        lineups += [
            {"game": f"{day} x", "team": team.upper(), "player": player}
            for team, player in starters
        ] * 2
        lineups += [
            {
                "game": f"{day} x",
                "team": teams[1],
                "player": "Z",
                "player_position": "Substitute",
            }
        ]
        observations += [(xg["home_xg"] - 1, starters)] * (0 if i in (1, 2) else copies)
    return (
        stage_matches(table(spark, "matches", matches)),
        table(spark, "lineup_feed", lineups),
        observations,
    )


def test_starter_impacts_match_closed_form_ridge_solution(season_with_lineups, aliases):
    matches_df, lineups_df, observations = season_with_lineups
    players = sorted({player for _, starters in observations for player in starters})
    design = np.array(
        [
            [1, *(starters.get(player, 0) for player in players)]
            for _, starters in observations
        ]
    )
    penalties = np.diag([0, *[100] * len(players)])
    home_advantage, *impacts = np.linalg.solve(
        design.T @ design + penalties, design.T @ [xg for xg, _ in observations]
    ).tolist()
    expected = [
        (*player, *stats)
        for player, *stats in zip(
            players, np.abs(design).sum(axis=0)[1:].tolist(), impacts
        )
    ]

    fit = starter_impacts(matches_df, lineups_df, aliases)
    assert_same_rows(fit.players.collect(), expected, tolerance=5e-4)
    assert fit.converged and fit.home_advantage == pytest.approx(
        home_advantage, abs=1e-3
    )


def test_starter_impacts_report_non_convergence(season_with_lineups, aliases, caplog):
    matches_df, lineups_df, _ = season_with_lineups
    assert (
        not starter_impacts(matches_df, lineups_df, aliases, max_steps=1).converged
        and "not converged" in caplog.text
    )
    assert starter_impacts(matches_df, lineups_df.limit(0), aliases).players.isEmpty()
