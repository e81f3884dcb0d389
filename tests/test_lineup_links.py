"""Tests for fixture-to-lineup assignment against a brute-force reference implementation."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.models.lineup_links import assign_lineups, link_rates
from matchloom.operators.assignment import best_partners
from matchloom.plans.queries import match_lineup_assignment
from matchloom.quality.queries import lineup_link_rates
from matchloom.sql_specs import load_sql_spec
from tests.support import match, collect_sorted_rows, run_sql, table


def brute_force_best_assignment(
    days: list[int], partner_days: set[int], max_shift: int = 1
) -> list[int | None]:
    def enumerate_assignments(
        index: int, available: set[int]
    ) -> list[list[int | None]]:
        if index == len(days):
            return [[]]
        candidates = [
            *sorted(day for day in available if abs(day - days[index]) <= max_shift),
            None,
        ]
        return [
            [day, *rest]
            for day in candidates
            for rest in enumerate_assignments(index + 1, available - {day})
        ]

    def score_assignment(assignment: list[int | None]) -> tuple[int, int]:
        return len(days) - assignment.count(None), sum(
            match_day == day for match_day, day in zip(days, assignment)
        )

    return max(enumerate_assignments(0, partner_days), key=score_assignment)


def reference_assignments(fixtures: set[tuple], lineup_rows: set[tuple]) -> list[tuple]:
    """Assign lineup rows (league, season, game, date, team) to fixtures (league, season, date, home, away)."""
    teams_by_game = defaultdict(set)
    lineup_days = defaultdict(set)
    clusters_by_pair = defaultdict(list)
    for *game, team in lineup_rows:
        teams_by_game[tuple(game)].add(team)
    for (league, season, _, day), teams in teams_by_game.items():
        for pair in {
            frozenset((team_a, team_b))
            for team_a in teams
            for team_b in teams - {team_a}
        }:
            lineup_days[league, season, pair].add(day.toordinal())
    for fixture in sorted(fixtures):
        clusters = clusters_by_pair[(*fixture[:2], frozenset(fixture[3:]))]
        if not clusters or (fixture[2] - clusters[-1][-1][2]).days > 5:
            clusters.append([])
        clusters[-1].append(fixture)
    return sorted(
        (*fixture, day and date.fromordinal(day), day and day - fixture[2].toordinal())
        for key, clusters in clusters_by_pair.items()
        for cluster in clusters
        for fixture, day in zip(
            cluster,
            brute_force_best_assignment(
                [fixture[2].toordinal() for fixture in cluster], lineup_days[key]
            ),
        )
    )


def make_lineup_rows(
    game: str | None, *teams: str | None, **extra_fields
) -> list[dict]:
    return [{"game": game, "team": team, **extra_fields} for team in teams]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(0, 7), max_size=7).map(sorted),
    st.sets(st.integers(-1, 8)),
    st.integers(0, 2),
)
def test_best_partners_matches_brute_force(days, partner_days, max_shift):
    candidates = [
        sorted(day for day in partner_days if abs(day - match_day) <= max_shift)
        for match_day in days
    ]
    assert best_partners(days, candidates, max_shift) == brute_force_best_assignment(
        days, partner_days, max_shift
    )


def test_link_count_takes_priority_over_same_day_links():
    days = list(range(365))
    candidates = [
        [partner for partner in (day - 1, day, day + 1) if partner > 0] for day in days
    ]
    assert best_partners(days, candidates, max_shift=1) == [day + 1 for day in days]


def test_links_late_kickoffs_and_assigns_each_lineup_at_most_once(spark, aliases):
    matches = [
        *[match("2023-08-12", "Ash United", "Birch")] * 2,
        match("2023-09-02", "Birch", "Ash"),
        match("2023-09-02", "Ash", "Birch"),
        match("2023-10-07", "Ash", "Cedar"),
        match("2023-10-07", "Oak", "Oak"),
        match("2023-11-04", "Elm", "Fir"),
        match("2023-11-04", "Elm", None),
        match(None, "Elm", "Fir"),
        match("2022-08-12", "Ash", "Birch", season="2022"),
        match("2021-08-12", "Ash", "Birch", season="2021"),
    ]
    lineups = [
        *make_lineup_rows("2023-08-13 Ash-Birch", "ASH", "FC Birch", "FC Birch", None),
        *make_lineup_rows("2023-09-02 Birch-Ash", "Ash", "Birch"),
        *make_lineup_rows("2023-09-02 the same again", "Ash", "Birch"),
        *make_lineup_rows("2023-10-07 one game", "Ash", "Oak"),
        *make_lineup_rows("2023-10-07 another", "Cedar", "Oak"),
        *make_lineup_rows("2023-10-09 too late", "Ash", "Cedar"),
        *make_lineup_rows("2023-11-03", "Elm", "Fir", "Yew"),
        *make_lineup_rows("2023-11-4 not a day", "Elm", "Fir"),
        *make_lineup_rows(None, "Ash", "Birch", season="2022"),
    ]
    assigned_df = assign_lineups(
        table(spark, "match_feed", matches),
        table(spark, "lineup_feed", lineups),
        aliases,
    )
    assert [
        (str(day), *rest)
        for day, *rest in collect_sorted_rows(
            assigned_df, "match_date", "home_team", "day_shift"
        )
    ] == [
        ("2022-08-12", "ash", None),
        ("2023-08-12", "ash", 1),
        ("2023-09-02", "ash", 0),
        ("2023-09-02", "birch", None),
        ("2023-10-07", "ash", None),
        ("2023-10-07", "oak", None),
        ("2023-11-04", "elm", -1),
    ]
    rates = collect_sorted_rows(link_rates(assigned_df, min_rate=50).drop("league"))
    assert rates == [("2022", 1, 0, 0, 0.0, False), ("2023", 6, 3, 2, 50.0, True)]


def test_dense_random_schedules_match_brute_force(spark, aliases):
    rng, fixtures, lineup_rows = random.Random(2), set(), set()
    for league in map(str, range(40)):
        days = [date(2023, 12, 28) + timedelta(rng.randrange(9)) for _ in range(24)]
        fixtures |= {
            (league, "2023", day, *rng.choices("abc", k=2)) for day in days[:14]
        }
        lineup_rows |= {
            (league, "2023", f"{day} {n}", day, rng.choice("abc"))
            for n, day in [*enumerate(days[14:])] * 3
        }
    matches_df = table(
        spark,
        "match_feed",
        [match(str(day), *teams, league=name) for name, _, day, *teams in fixtures],
    )
    lineups_df = table(
        spark,
        "lineup_feed",
        [{"league": row[0], "game": row[2], "team": row[4]} for row in lineup_rows],
    )
    assert collect_sorted_rows(
        assign_lineups(matches_df, lineups_df, aliases)
    ) == reference_assignments(fixtures, lineup_rows)


def test_queries_match_brute_force_on_sample_feeds(spark, sample_feeds, caplog):
    lineups_sql = load_sql_spec("lineup_rows")
    matches_sql = load_sql_spec("stage_matches")
    _, lineup_rows = run_sql(
        sample_feeds,
        f"SELECT league, season, game, try_cast(match_day AS DATE), canonical_team FROM ({lineups_sql})",
    )
    _, fixtures = run_sql(
        sample_feeds,
        f"SELECT league, season, match_date, home_team, away_team FROM ({matches_sql})",
    )
    partitions = {row[:2] for row in lineup_rows}
    expected = reference_assignments(
        {row for row in fixtures if None not in row and row[:2] in partitions},
        {row for row in lineup_rows if None not in row},
    )
    assert collect_sorted_rows(match_lineup_assignment(spark, sample_feeds)) == expected
    assert {row[-1] for row in expected} >= {
        0,
        1,
        None,
    } and "% of fixtures linked" in caplog.text
    for *key, rate in collect_sorted_rows(
        lineup_link_rates(spark, sample_feeds), "league", "season", "link_rate"
    ):
        linked = [row[-1] is not None for row in expected if list(row[:2]) == key]
        assert rate == pytest.approx(100 * sum(linked) / len(linked))


def test_assignment_is_empty_without_lineups(spark, feeds_with):
    assert (
        match_lineup_assignment(
            spark, feeds_with(match_feed=[match("2023-08-12", "Ash", "Birch")])
        ).collect()
        == []
    )
