"""Test Elo ratings and opponent-adjusted strengths, single-task and distributed, against pure Python references."""

import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta

import pytest

from matchloom.analysis import elo, strength
from matchloom.models.lineage import build_live_model
from matchloom.models.staging import stage_matches, team_matches
from tests.support import assert_same_rows, table


@pytest.fixture(scope="module")
def odd_matches(spark):
    """Edge cases: disconnected team groups, team names reused across leagues, duplicates and invalid rows."""
    rng = random.Random(5)

    def make_match(home, away, **overrides):
        scores = {f"{side}_score": rng.randrange(3) for side in ("home", "away")}
        xg = {f"{side}_xg": rng.uniform(0, 3) for side in ("home", "away")}
        day = str(date(2023, 8, rng.randint(1, 4)))
        return {
            "date": day,
            "home_team": home,
            "away_team": away,
            **scores,
            **xg,
            **overrides,
        }

    rows = [
        make_match(*pair)
        for pair in itertools.permutations(["ash", "birch", 'ced"ar', ""], 2)
    ]
    rows += [make_match("elm", "fir"), make_match("ash", "birch", league="south")] * 3
    rows += [
        make_match("ash", "ash"),
        make_match("ash", None),
        make_match("ash", "birch", date=None),
    ]
    rows += [
        make_match("ash", "birch", home_score=None),
        make_match("ash", "birch", home_xg=-1.0, away_xg=None),
    ]
    rows += [make_match("oak", "yew", season="2022", home_xg=0.0, away_xg=0.0)]
    return stage_matches(table(spark, "matches", rows))


def reference_ratings(matches) -> list[tuple]:
    valid_rows = [
        row
        for row in matches.collect()
        if None not in (row.match_date, row.score_diff, row.home_team, row.away_team)
        and row.home_team != row.away_team
    ]
    ratings, counts, last_match = defaultdict(lambda: 1500.0), Counter(), {}
    for day, rows in itertools.groupby(
        sorted(valid_rows, key=lambda row: row.match_date), lambda row: row.match_date
    ):
        prior_ratings = ratings.copy()
        for row in rows:
            home = (row.league, row.home_team)
            away = (row.league, row.away_team)
            score = {"home_win": 1, "draw": 0.5, "away_win": 0}[row.result]
            delta = 20 * (
                score
                - 1 / (1 + 10 ** ((prior_ratings[away] - prior_ratings[home]) / 400))
            )
            ratings[home] += delta
            ratings[away] -= delta
            counts.update([home, away])
            last_match |= {home: day, away: day}
    return [(*club, counts[club], last_match[club], ratings[club]) for club in counts]


def make_league_with_promotions(spark, days: int):
    """Generate matches for five divisions of four clubs, rotating the clubs up one place every ten days."""
    rng, rows = random.Random(days), []
    for day, division in itertools.product(range(days), range(5)):
        home, away = (
            f"club {(4 * division + place + day // 10) % 20}"
            for place in rng.sample(range(4), 2)
        )
        goals = {"home_score": rng.randrange(4), "away_score": rng.randrange(3)}
        xg = {"home_xg": rng.uniform(0, 3), "away_xg": rng.uniform(0, 2)}
        rows.append(
            {
                "date": str(date(2020, 1, 1) + timedelta(day)),
                "home_team": home,
                "away_team": away,
            }
            | goals
            | xg
        )
    return stage_matches(table(spark, "matches", rows))


@pytest.mark.parametrize("rows_per_batch", [2, 10_000])
def test_elo_ratings_match_reference(odd_matches, configure, rows_per_batch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    assert_same_rows(
        elo.compute_elo_ratings(odd_matches).collect(), reference_ratings(odd_matches)
    )


def test_elo_with_promotions_does_not_run_a_job_per_match_day(spark):
    matches = make_league_with_promotions(spark, days=1000)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "replay")
    ratings = elo.compute_elo_ratings(matches).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("replay")) < 40
    assert_same_rows(ratings, reference_ratings(matches))


def test_distributed_strengths_match_reference_with_promotions(spark):
    sides = team_matches(make_league_with_promotions(spark, days=40))
    assert_same_rows(
        strength.opponent_adjusted_strength(sides, 60).collect(),
        reference_strengths(sides),
        tolerance=5e-4,
    )


def test_elo_ratings_match_reference_for_all_sample_seasons(spark, sample_feeds):
    matches = build_live_model(spark, sample_feeds, "stage_matches")
    assert_same_rows(
        elo.compute_elo_ratings(matches).collect(), reference_ratings(matches)
    )


def reference_strengths(sides, sweeps: int = 300) -> list[tuple]:
    groups, rows = defaultdict(Counter), []
    for row in sides.collect():
        side = (row.team, row.opponent, row.xg_for, row.xg_against)
        if (
            None not in side
            and row.team != row.opponent
            and min(row.xg_for, row.xg_against) >= 0
        ):
            groups[row.league, row.season][side] += 1
    for key, side_counts in groups.items():
        mean_xg = (
            sum(xg * count for (_, _, xg, _), count in side_counts.items())
            / side_counts.total()
        )
        created, conceded, pairings = Counter(), Counter(), defaultdict(Counter)
        for (team, opponent, xg_for, xg_against), count in (
            side_counts.items() if mean_xg else ()
        ):
            created[team] += count * xg_for / mean_xg
            conceded[team] += count * xg_against / mean_xg
            pairings[team][opponent] += count
        attack = defence = dict.fromkeys(pairings, 1.0)
        for _ in range(sweeps):
            attack = {
                t: (5 + created[t])
                / (5 + sum(n * defence[o] for o, n in pairings[t].items()))
                for t in pairings
            }
            defence = {
                t: (5 + conceded[t])
                / (5 + sum(n * attack[o] for o, n in pairings[t].items()))
                for t in pairings
            }
        rows += [
            (team, *key, pairings[team].total(), attack[team], defence[team])
            for team in pairings
        ]
    return rows


def test_opponent_adjusted_strength(odd_matches):
    sides = team_matches(odd_matches)
    assert_same_rows(
        strength.opponent_adjusted_strength(sides).collect(),
        reference_strengths(sides),
        tolerance=5e-4,
    )


def test_strengths_match_reference_for_all_sample_seasons(spark, sample_feeds):
    sides = build_live_model(spark, sample_feeds, "team_matches")
    assert_same_rows(
        strength.opponent_adjusted_strength(sides).collect(),
        reference_strengths(sides),
        tolerance=5e-4,
    )


@pytest.mark.parametrize("max_task_pairings", [3, 1000])
def test_strengths_converge_with_heavily_duplicated_match(
    spark, odd_matches, max_task_pairings, caplog
):
    duplicates = [
        {"home_team": "ash", "away_team": "birch", "home_xg": 3.0, "away_xg": 0.1}
    ] * 3000
    sides = team_matches(
        odd_matches.unionByName(stage_matches(table(spark, "matches", duplicates)))
    )
    strengths_df = strength.opponent_adjusted_strength(sides, max_task_pairings)
    assert_same_rows(
        strengths_df.collect(),
        reference_strengths(sides, sweeps=10_000),
        tolerance=5e-4,
    )
    assert "not converged" not in caplog.text


def test_strength_solver_logs_non_convergence(odd_matches, caplog):
    strength.opponent_adjusted_strength(
        team_matches(odd_matches), solver=replace(strength.DEFAULT_SOLVER, max_steps=1)
    )
    assert "not converged" in caplog.text
