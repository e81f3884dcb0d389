"""Boundary tests for the data quality audit thresholds."""

from datetime import date, timedelta

from matchloom.quality import queries
from tests.support import league, match, collect_sorted_rows


def test_range_checks(spark, feeds_with):
    matches = [
        {"home_xg": xg}
        for xg in (-2.0, -0.1, 0.0, 9.99, 10.0, float("inf"), float("nan"), None)
    ]
    feeds = feeds_with(
        match_feed=matches, player_feed=[{"xg": 0.0, "minutes_played": -1}] * 2
    )
    assert collect_sorted_rows(
        queries.range_checks(spark, feeds).drop("league", "season")
    ) == [
        ("away_xg_negative", 0, 0, None, True),
        ("home_xg_negative", 5, 2, -2.0, False),
        ("home_xg_too_high", 5, 1, 10.0, False),
        ("minutes_negative", 2, 2, -1.0, False),
        ("xg_negative", 2, 0, None, True),
    ]


def test_null_profile_warns_at_five_percent_and_allows_sparse_saves(spark, feeds_with):
    def make_lineups(season, **null_counts):
        return [
            {
                "season": season,
                **{name: None if n < null_counts[name] else "" for name in null_counts},
            }
            for n in range(100)
        ]

    feeds = feeds_with(
        lineup_feed=make_lineups("2022", team=5, saves=80)
        + make_lineups("2023", team=4, saves=81)
    )
    profile_df = queries.null_profile(spark, feeds).filter(
        "column_name IN ('team', 'saves')"
    )
    assert collect_sorted_rows(profile_df, "column_name", "null_pct", "status") == [
        ("saves", 80.0, "warn"),
        ("saves", 81.0, "ok"),
        ("team", 4.0, "ok"),
        ("team", 5.0, "warn"),
    ]


def test_volume_check(spark, feeds_with):
    matches = [{"season": "2022"}] * 99 + [{}] * 100
    ratings = [{"team": "Ash"}, {"team": "Ash United"}, {"team": None}] * 5 + [
        {"team": "Birch"}
    ] * 9
    feeds = feeds_with(
        match_feed=matches,
        player_feed=[{}] * 3000,
        lineup_feed=[{}] * 4999,
        club_ratings=ratings,
    )
    assert collect_sorted_rows(queries.volume_check(spark, feeds)) == [
        ("club_ratings", "ash", 10, 10, True),
        ("club_ratings", "birch", 9, 10, False),
        ("lineup_feed", "north/2023", 4999, 5000, False),
        ("match_feed", "north/2022", 99, 100, False),
        ("match_feed", "north/2023", 100, 100, True),
        ("player_feed", "north/2023", 3000, 3000, True),
    ]


def test_starter_counts_requires_exact_substitute_label(spark, feeds_with):
    appearances = [("Substitute", minute) for minute in ("1", "0.9", "90+3", None)] + [
        ("substitute", "5"),
        (None, "5"),
    ]
    lineups = [
        {"player_position": position, "sub_in": minute}
        for position, minute in appearances
    ]
    assert collect_sorted_rows(
        queries.starter_counts(spark, feeds_with(lineup_feed=lineups))
    ) == [("north", "2023", 2, 4, 1)]


def test_season_coverage(spark, feeds_with):
    season_names = ["2013/2014", " 2014 /2015", "2014", "2024", "2025/2026"]
    competitions = [
        {"competition_name": "North", "season_name": name} for name in season_names
    ]
    feeds = feeds_with(
        competitions=competitions, leagues=[league("north"), league("south")]
    )
    missing_seasons = [str(year) for year in range(2015, 2024)]
    assert collect_sorted_rows(queries.season_coverage(spark, feeds)) == [
        ("north", "North", 4, 2, ["2014", "2024"], ["2013", "2025"], missing_seasons),
        ("south", "South", 0, 0, [], [], ["2014", *missing_seasons, "2024"]),
    ]


def test_date_overlap_is_viable_at_ninety_percent_and_partial_at_seventy(
    spark, feeds_with
):
    days = [str(date(2023, 1, 1) + timedelta(n)) for n in range(100)]
    overlap_pcts = (69, 70, 89, 90)
    matches = [
        match(day, "Ash", "Birch", league=str(pct))
        for pct in overlap_pcts
        for day in days
    ]
    lineups = [
        {"game": f"{day} x", "league": str(pct)}
        for pct in overlap_pcts
        for day in ("TBD", *days[:pct])
    ]
    overlap_df = queries.date_overlap(
        spark, feeds_with(match_feed=matches, lineup_feed=lineups * 2)
    )
    assert collect_sorted_rows(overlap_df.drop("league", "season")) == [
        (100, 70, 69, 31, 1, 69.0, "PROBLEMATIC"),
        (100, 71, 70, 30, 1, 70.0, "PARTIAL"),
        (100, 90, 89, 11, 1, 89.0, "PARTIAL"),
        (100, 91, 90, 10, 1, 90.0, "VIABLE"),
    ]


def test_team_name_overlap_is_consistent_at_eighty_percent(spark, feeds_with):
    names = [f"Club {n:02}" for n in range(100)]
    matches = [match(None, home, away) for home, away in zip(names[::2], names[1::2])]
    lineups = [{"team": name} for name in (*names[:79], "CLUB 79")]
    overlap_df = queries.team_name_overlap(
        spark, feeds_with(match_feed=matches, lineup_feed=lineups)
    )
    assert collect_sorted_rows(overlap_df.drop("league", "season")) == [
        ("canonical", 100, 80, 80, 80.0, True, []),
        ("raw", 100, 80, 79, 79.0, False, names[79:89]),
    ]


def test_player_name_overlap_warns_below_fifty_percent(spark, feeds_with):
    squads = {
        "2022": [("Ash", " AL "), ("Birch", "Bó")],
        "2023": [("Ash", "al"), ("Birch", "Bó"), ("Birch", "Cy")],
    }
    game = {"game": "2023-08-12 x"}
    feeds = feeds_with(
        match_feed=[
            match("2023-08-12", "Ash", "Birch", season=year) for year in squads
        ],
        lineup_feed=[
            {"team": t, "player": p, "season": year, **game}
            for year in squads
            for t, p in squads[year]
        ],
        player_feed=[
            {"team": "Ash", "player": p, "season": year, **game}
            for year in squads
            for p in ("Al", "Bo")
        ],
    )
    assert collect_sorted_rows(
        queries.player_name_overlap(spark, feeds).drop("league")
    ) == [
        ("2022", 2, 2, 1, 1, 50.0, False, ["bó"]),
        ("2023", 3, 2, 1, 2, 100 / 3, True, ["bó", "cy"]),
    ]
