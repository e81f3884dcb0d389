"""Tests for linking appearances to lineup records across date offsets and name variants. All players are fictional."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from matchloom.models import linked_sheet
from matchloom.models.queries import linked_match_sheet
from matchloom.quality.queries import sheet_link_rates
from matchloom.sql_specs import load_sql_spec
from tests.support import assert_matches_sql, match, collect_sorted_rows


def make_lineup_rows(
    day: str, team: str | None, *players: str | None, **extra_fields
) -> list[dict]:
    return [
        {"game": f"{day} a game", "team": team, "player": player, **extra_fields}
        for player in players
    ]


def test_links_only_unambiguous_pairs_and_preserves_all_appearances(spark, feeds_with):
    squad = [
        "Иван Петров",
        *["José Núñez"] * 2,
        "Jan Oak",
        "Jo Oak",
        "Tom Reed",
        "Tim Reed",
        "Carl Maple",
        "",
        None,
    ]
    feeds = feeds_with(
        match_feed=[
            match("2023-08-11", "Ash", "Elm"),
            match("2023-08-12", "Ash", "Birch"),
        ],
        player_feed=[
            *make_lineup_rows("2023-08-12", "Ash United", *squad),
            *make_lineup_rows("2023-08-12", "Birch", "Rob Willow"),
            *make_lineup_rows("2023-09-01", "Ash", "Carl Maple"),
            *make_lineup_rows("no day yet", "Ash", "Tom Reed"),
        ],
        lineup_feed=[
            *make_lineup_rows(
                "2023-08-12", "Ash", "Carl Maple", "Tom Reed", fouls_committed="9"
            ),
            *make_lineup_rows("2023-08-12", "Elm", "Someone Else"),
            *make_lineup_rows(
                "2023-08-13",
                "ASH",
                "I. Petrov",
                "jose nunez",
                "J. Oak",
                "Tom Reed",
                "",
                fouls_committed="2.0",
            ),
            *make_lineup_rows("2023-08-13", "FC Birch", "Rob Wilow", "Carl Maple"),
            *make_lineup_rows("2023-09-01", "Ash", "Karl Maple", fouls_committed="1"),
        ],
    )
    sheet_rows = collect_sorted_rows(
        linked_match_sheet(spark, feeds),
        "player_name",
        "link",
        "lineup_player",
        "fouls_committed",
    )
    assert sheet_rows == [
        ("", "unmatched", None, None),
        ("Carl Maple", "linked", "Karl Maple", 1),
        ("Carl Maple", "unmatched", None, None),
        ("Jan Oak", "contested", None, None),
        ("Jo Oak", "contested", None, None),
        *[("José Núñez", "linked", "jose nunez", 2)] * 2,
        ("Rob Willow", "linked", "Rob Wilow", 0),
        ("Tim Reed", "contested", None, None),
        ("Tom Reed", "linked", "Tom Reed", 2),
        ("Tom Reed", "unmatched", None, None),
        ("Иван Петров", "linked", "I. Petrov", 2),
        (None, "unmatched", None, None),
    ]


def test_matches_sql_spec_with_dense_schedules_and_similar_names(spark, feeds_with):
    rng = random.Random(5)
    matches = []
    appearances = []
    lineups = []

    def make_squad(first_names: list[str]) -> list[str]:
        return [
            f"{rng.choice(first_names)} {''.join(rng.choices('abé', k=4))}"
            for _ in range(4)
        ]

    for league in [*map(str, range(30))] * 6:
        day = date(2023, 12, 29) + timedelta(rng.randrange(6))
        teams = rng.sample("abc", k=2)
        lineup_date = day + timedelta(rng.choice([-1, 0, 0, 1, 2]))
        matches.append(match(str(day), *teams, league=league))
        for team in teams:
            appearances += make_lineup_rows(
                str(day), team, *make_squad(["Al", "Ал", "Bo"]), league=league
            )
            lineups += make_lineup_rows(
                str(lineup_date), team, *make_squad(["al", "A.", "Bo"]), league=league
            )
    feeds = feeds_with(match_feed=matches, player_feed=appearances, lineup_feed=lineups)
    sheet_df = linked_match_sheet(spark, feeds)
    assert_matches_sql(sheet_df, feeds, load_sql_spec("linked_match_sheet"))
    outcomes = {
        (row.link, row.lineup_date and (row.lineup_date - row.match_date).days)
        for row in sheet_df.collect()
    }
    assert outcomes == {
        ("linked", -1),
        ("linked", 0),
        ("linked", 1),
        ("contested", None),
        ("unmatched", None),
    }


def test_link_rate_is_zero_without_lineups(spark, feeds_with):
    rates_df = sheet_link_rates(
        spark, feeds_with(player_feed=make_lineup_rows("2023-08-12", "Ash", "Tom Reed"))
    )
    assert collect_sorted_rows(rates_df) == [("north", "2023", 1, 0, 0, 0, 0, 0.0)]


@pytest.fixture
def whole_season(feeds_with) -> str:
    """Create feeds with 1,000 appearances and matching lineup records (50 matches, 2 teams, 10 players each)."""
    days = [str(date(2023, 8, 1) + timedelta(5 * matchday)) for matchday in range(50)]
    squad = [f"{letter * 4} Oak" for letter in "abcdefghij"]
    rows = [
        row
        for day in days
        for team in ("Ash", "Elm")
        for row in make_lineup_rows(day, team, *squad)
    ]
    return feeds_with(
        match_feed=[match(day, "Ash", "Elm") for day in days],
        player_feed=rows,
        lineup_feed=rows,
    )


def count_shuffled_rows(df, capsys) -> float:
    """Return the total row count across the shuffle stages of an already collected DataFrame."""
    df.explain("formatted")
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    return sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))


def test_linked_sheet_avoids_repeated_full_shuffles(
    spark, configure, whole_season, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sheet_df = linked_match_sheet(spark, whole_season)
    assert [row.link for row in sheet_df.collect()] == ["linked"] * 1000
    assert 1000 <= count_shuffled_rows(sheet_df, capsys) < 4000


def test_link_rates_avoid_repeated_full_shuffles(
    spark, configure, whole_season, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rates_df = sheet_link_rates(spark, whole_season)
    assert collect_sorted_rows(rates_df) == [
        ("north", "2023", 1000, 1000, 0, 0, 0, 100.0)
    ]
    assert 1000 <= count_shuffled_rows(rates_df, capsys) < 4000


def test_link_rates_do_not_shuffle_team_name_per_appearance(
    spark, configure, feeds_with, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    team = "Ash" * 400
    days = [str(date(2023, 8, 1) + timedelta(day)) for day in range(200)]
    rows = [
        row
        for day in days
        for row in make_lineup_rows(day, team, "Tom Reed", "Carl Maple")
    ]
    rates_df = sheet_link_rates(spark, feeds_with(player_feed=rows, lineup_feed=rows))
    assert collect_sorted_rows(rates_df) == [
        ("north", "2023", 400, 400, 0, 0, 0, 100.0)
    ]
    rates_df.explain("formatted")
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan)
    shuffled_bytes = sum(
        float(size) * {"B": 1, "KiB": 2**10, "MiB": 2**20}[unit] for size, unit in sizes
    )
    assert 0 < shuffled_bytes < len(rows) * len(team)


def test_partition_count_scales_with_feed_size(
    spark, whole_season, monkeypatch, capsys
):
    monkeypatch.setattr(linked_sheet, "_ROWS_PER_TASK", 25)
    linked_match_sheet(spark, whole_season).explain()
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert set(map(int, partition_counts)) == {
        max(1000 // 25, spark.sparkContext.defaultParallelism)
    }


def test_name_variants_link_to_same_record_despite_hash_collisions(
    spark, feeds_with, monkeypatch
):
    monkeypatch.setattr(linked_sheet, "_digest", lambda: F.length("spelling.league"))
    feeds = feeds_with(
        player_feed=[
            *make_lineup_rows("2023-08-12", "Ash", "José Núñez", "Tom Reed", None),
            *make_lineup_rows("2023-08-12", "Ash United", "Jose Nunez"),
            *make_lineup_rows("2023-08-12", None, "Ash"),
        ],
        lineup_feed=[
            *make_lineup_rows("2023-08-12", "ASH", "jose nunez", fouls_committed="3"),
            *make_lineup_rows(
                "2023-08-12",
                "Ash",
                "JOSE NUNEZ",
                player_position="Substitute",
                sub_in="60",
            ),
        ],
    )
    columns = (
        "player_name",
        "team",
        "link",
        "lineup_player",
        "started",
        "sub_in",
        "fouls_committed",
    )
    assert collect_sorted_rows(linked_match_sheet(spark, feeds), *columns) == [
        ("Ash", None, "unmatched", None, None, None, None),
        ("Jose Nunez", "ash", "linked", "JOSE NUNEZ", True, 60, 3),
        ("José Núñez", "ash", "linked", "JOSE NUNEZ", True, 60, 3),
        ("Tom Reed", "ash", "unmatched", None, None, None, None),
        (None, "ash", "unmatched", None, None, None, None),
    ]
