"""Tests for queries that join multiple feeds, against hand-calculated expected values."""

from datetime import date

import pytest

from matchloom.analysis import queries as analysis
from matchloom.models import queries as models
from tests.support import match, collect_sorted_rows

NAN = float("nan")


def test_all_time_records_count_each_match_once(spark, feeds_with):
    matches = [
        match("2023-08-12", "Birch", "Ash United", (2, 1), home_xg=1.0, away_xg=0.5),
        match(
            "2021-08-12",
            "Ash",
            "Birch",
            (0, 3),
            home_xg=0.501,
            away_xg=NAN,
            league="cup",
            season="2021",
        ),
        match(None, "Ash", "Birch", (1, None)),
        match("2024-01-01", "Ash", "Ash United", (1, 0)),
    ]
    records_df = models.head_to_head_all_time(spark, feeds_with(match_feed=matches))
    assert collect_sorted_rows(records_df) == [
        ("ash", "birch", 3, 0, 1, 2, 2, 5, 0.501, 1.0, date(2023, 8, 12))
    ]


def test_team_aliases_are_resolved_before_choosing_primary_position(spark, feeds_with):
    appearances = [("Ash", "DC")] * 3 + [("Ash United", "FW"), (" ÁSH", "FW")] * 2
    feeds = feeds_with(
        player_feed=[
            {"player": "Al", "team": t, "player_position": p, "goals": 1}
            for t, p in appearances
        ]
    )
    columns = ("team", "match_appearances", "total_goals", "primary_position")
    assert collect_sorted_rows(models.player_performance(spark, feeds), *columns) == [
        ("ash", 7, 7, "FW")
    ]


def test_match_sheet_join_ignores_case_but_not_accents(spark, feeds_with):
    appearances = [
        {"game": "2023-08-12 A-B", "team": "Ash", "player": name}
        for name in ("Al", "Bo", "Cé")
    ]
    rows = [
        (" AL ", "Substitute", "67.0"),
        ("al", "Substitute", "9"),
        ("Bo", None, "start"),
        ("Ce", "FW", "1"),
    ]
    columns = ("player", "player_position", "sub_in")
    lineups = [
        dict(
            zip(columns, row),
            game="2023-08-12 x",
            team="Ash United",
            fouls_committed="2",
        )
        for row in rows
    ]
    sheet_df = models.player_match_sheet(
        spark, feeds_with(player_feed=appearances, lineup_feed=lineups)
    )
    assert collect_sorted_rows(
        sheet_df,
        "player_name",
        "lineup_rows",
        "started",
        "sub_in",
        "shots_on_target",
        "fouls_committed",
    ) == [
        ("Al", 2, False, 67, 0, 2),
        ("Bo", 1, True, 0, 0, 2),
        ("Cé", 0, None, None, None, None),
    ]


@pytest.fixture
def logged_feeds(feeds_with) -> str:
    """Create feeds where one match has two event logs and two similar matches differ in venue or date."""
    carry = {"start_location": [10.0, 5.0], "carry_end_location": [20.0, 5.0]}
    event_rows = [
        (1, "Ash", "Al", "Pressure", {"counterpress": True}),
        (1, "Ash", "Bo", "Pressure", {}),
        (1, "Ash", "Bo", "Pressure", {}),
        (1, "Ash", "Cy", "Pass", {"under_pressure": True, "counterpress": True}),
        (1, "Birch", "Di", "Carry", carry),
        (2, "Ash United", "Al", "Pressure", {}),
    ]
    columns = ("match_id", "team", "player", "event_type")
    events = [
        dict(zip(columns, row), event_id=i, **extra_fields)
        for i, (*row, extra_fields) in enumerate(event_rows)
    ]
    ids = {"competition_id": 1, "season_id": 1}
    fixture = {"match_date": "2023-08-12", "away_team": "Birch", **ids}
    return feeds_with(
        event_feed=events * 2,
        event_coverage=[ids],
        match_list=[
            {"match_id": n, "home_team": team, **fixture}
            for n, team in ((1, "Ash"), (2, "Ash United"))
        ],
        match_feed=[
            match("2023-08-12", "Ash", "FC Birch", (0, 1), home_xg=0.5),
            match("2023-08-12", "Birch", "Ash", (0, 1)),
            match("2023-08-13", "Ash", "Birch", (0, 1)),
        ],
    )


def test_players_with_equal_pressures_share_a_rank(spark, logged_feeds):
    assert collect_sorted_rows(analysis.player_event_profile(spark, logged_feeds)) == [
        ("ash", "Al", 2, 2, 2, 1, 0, 0, 0.5, 1),
        ("ash", "Bo", 1, 2, 2, 0, 0, 0, 0.5, 1),
        ("ash", "Cy", 1, 1, 0, 0, 1, 0, 0.0, 3),
        ("birch", "Di", 1, 1, 0, 0, 0, 1, None, 1),
    ]


def test_match_joins_first_event_log_with_same_date_and_venue(spark, logged_feeds):
    metrics_df = models.matches_with_event_metrics(spark, logged_feeds)
    assert collect_sorted_rows(
        metrics_df,
        "match_date",
        "home_team",
        "match_id",
        "home_pressures",
        "away_progressive_carries",
    ) == [
        (date(2023, 8, 12), "ash", 1, 6, 2),
        (date(2023, 8, 12), "birch", None, None, None),
        (date(2023, 8, 13), "ash", None, None, None),
    ]
    assert collect_sorted_rows(
        analysis.event_metrics_by_result(spark, logged_feeds)
    ) == [
        ("north", "loss", 1, 6.0, 0.0, 2.0, 0.0, 0.5),
        ("north", "win", 1, 0.0, 6.0, 0.0, 2.0, None),
    ]


def make_ratings(*rows) -> list[dict]:
    return [
        {"team": team, "valid_from": date.fromisoformat(day), "elo": elo}
        for team, day, elo in rows
    ]


def test_latest_rating_uses_inclusive_date_range_without_fallback(spark, feeds_with):
    history = make_ratings(
        *(
            ("Ash", "2023-06-30", 1500.0),
            ("Ash United", "2023-06-30", 1510.0),
            ("Ash", "2023-07-01", 1900.0),
        ),
        *(("Birch", "2022-09-01", 1400.0), ("Birch", "2022-10-01", NAN)),
        *(("Cedar", "2022-08-01", 1300.0), ("Elm", "2022-07-31", 1200.0)),
    )
    assert collect_sorted_rows(
        analysis.latest_rating(spark, feeds_with(club_ratings=history))
    ) == [
        ("ash", date(2023, 6, 30), 1510.0),
        ("birch", date(2022, 10, 1), None),
        ("cedar", date(2022, 8, 1), 1300.0),
    ]


def test_match_uses_latest_rating_strictly_before_match_date(spark, feeds_with):
    history = make_ratings(
        *(
            ("Ash", "2001-01-01", 1499.0),
            ("Ash", "2023-08-11", NAN),
            ("Ash", "2023-08-12", 1550.0),
        ),
        *(("Birch", "2023-08-01", 1500.0), ("Birch", "2023-08-01", 1000.0)),
    )
    matches = [
        match("2023-08-01", "Ash", "Birch", (1, 0)),
        match("2023-08-12", "Ash", "Birch", (0, 1), home_xg=1.0, away_xg=1.5),
        match("2023-08-13", "Ash", "Birch", (1, 0)),
        match("2023-08-14", "Ash", "Birch"),
    ]
    gaps_df = analysis.results_by_rating_gap(
        spark, feeds_with(club_ratings=history, match_feed=matches)
    )
    assert collect_sorted_rows(gaps_df) == [
        ("north", -50, 1, 0, 0, 1, -0.5),
        ("north", 50, 2, 1, 1, 0, None),
    ]


def test_same_name_players_without_a_team_are_not_merged_across_partitions(
    spark, feeds_with
):
    partitions = [("north", "2023"), ("south", "2023"), ("north", "2022")]
    appearances = [
        {"game": "2023-08-12 x", "player": "Al Oak", "league": league, "season": season}
        for league, season in partitions
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    models.player_identities(
                        spark, feeds_with(player_feed=appearances)
                    ),
                    "player_id",
                )
            )
        )
        == 3
    )
