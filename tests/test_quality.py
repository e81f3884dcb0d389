"""Test that data quality checks and audits detect injected errors and pass on clean data."""

import json
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchloom.models.lineage import LiveModels
from matchloom.plans import reports
from matchloom.quality import assertions, catalogue, health, profiling
from matchloom.quality.linkage import FeedLinks
from matchloom.quality.missing_aliases import alias_suggestions
from matchloom.sources.feeds import LandingZone
from matchloom.sql_specs import load_sql_spec
from tests.support import (
    assert_matches_sql,
    write_feed_file,
    make_landing_zone,
    league,
    match,
    collect_sorted_rows,
    table,
)


def test_clean_models_pass_all_checks(spark, tmp_path):
    models = LiveModels(
        make_landing_zone(
            spark, tmp_path, match_feed=[match("2023-08-12", "Ash", "Birch")]
        )
    )
    results_df, passed = assertions.run_checks(models)
    assert passed
    assert results_df.count() == 18
    assert assertions.offending_rows(models).isEmpty()


def test_failing_rows_match_check_failure_counts(spark, tmp_path):
    feeds = {
        "match_feed": [
            match("2023-08-12", "Ash", "ash"),
            match(None, "Birch", None, home_xg=-0.5),
        ],
        "lineup_feed": [{"player": "Al", "team": "Ash"}] * 2,
    }
    models = LiveModels(make_landing_zone(spark, tmp_path, **feeds))
    results_df, passed = assertions.run_checks(models)
    failing_df = assertions.offending_rows(models)
    expected = [
        ("stage_lineups", "not_null_is_home", 2),
        ("stage_matches", "no_negative_xg", 1),
        ("stage_matches", "not_null_away_team", 1),
        ("stage_matches", "not_null_match_date", 1),
        ("team_matches", "team_once_per_date", 1),
    ]
    assert not passed
    assert (
        collect_sorted_rows(results_df.filter("NOT passed").drop("passed")) == expected
    )
    assert (
        collect_sorted_rows(failing_df.groupBy("model", "check_name").count())
        == expected
    )
    assert (
        json.loads(failing_df.filter("check_name = 'no_negative_xg'").first().record)[
            "home_xg"
        ]
        == -0.5
    )


def test_source_health_reports_missing_feeds_and_columns(spark, tmp_path, caplog):
    write_feed_file(tmp_path, "leagues", [league("north")])
    write_feed_file(tmp_path, "match_feed", [{}] * 100)
    write_feed_file(tmp_path, "player_feed", [{}] * 3000)
    pq.write_table(
        pa.table({"TEAM": ["ASH"], "valid_from": [date(2023, 1, 1)]}),
        tmp_path / "club_ratings.parquet",
    )
    health_df = health.source_health(
        LandingZone(spark, str(tmp_path)), ["2022", "2023"]
    )
    assert collect_sorted_rows(
        health_df, "season", "xg_status", "lineup_status", "rating_status", "all_pass"
    ) == [
        ("2022", "FAIL", "FAIL", "WARN", False),
        ("2023", "PASS", "FAIL", "WARN", False),
    ]
    assert "lineup_feed has not landed" in caplog.text
    assert "club_ratings lacks the columns elo" in caplog.text


def test_reports_catalogue_without_supported_competitions(spark, caplog):
    competitions_df = table(
        spark, "competitions", [{"competition_name": "NORTH", "season_name": "2023"}]
    )
    leagues_df = table(spark, "leagues", [league("north")])
    assert catalogue.competition_inventory(
        competitions_df, table(spark, "match_list"), leagues_df
    ).isEmpty()
    assert "none of the supported competitions" in caplog.text


@pytest.mark.parametrize(
    ("away_spelling", "passed"), [("FC Birch", True), ("Birch Town", False)]
)
def test_link_audit_result_depends_on_links_not_name_overlap(
    spark, aliases, away_spelling, passed
):
    game = "2023-08-12 Ash-Birch"
    lineups = [
        {"game": game, "team": team, "player": "A. Oak"}
        for team in ("Ash", away_spelling)
    ]
    links = FeedLinks(
        table(spark, "match_feed", [match("2023-08-12", "Ash", "Birch")]),
        table(
            spark, "player_feed", [{"game": game, "team": "Ash", "player": "Al Oak"}]
        ),
        table(spark, "lineup_feed", lineups),
        aliases,
    )
    report, audit_passed = reports.build_link_audit_report(links)
    assert audit_passed is passed
    assert report["headline"].first().name_overlap_pct == 0
    assert (
        report["unlinked_matches"].count()
        == report["orphan_appearances"].count()
        == (0 if passed else 1)
    )


def test_suggests_alias_for_unknown_team_from_opponents(spark, aliases):
    fixtures = {
        "2023-08-12": ("Ash", "Cedar"),
        "2023-08-19": ("Birch", "Cedar"),
        "2023-08-26": ("Ash", "Birch"),
    }
    matches = [match(day, *teams) for day, teams in fixtures.items()]
    lineups = [
        {"game": f"{day} x", "team": team}
        for day, (home, _) in fixtures.items()
        for team in (home, "Cedrus")
    ]
    feed_dfs = table(spark, "match_feed", matches * 2), table(
        spark, "lineup_feed", lineups * 3
    )
    assert collect_sorted_rows(alias_suggestions(*feed_dfs, aliases)) == [
        ("north", "cedrus", "cedar", 2, 2)
    ]


@pytest.mark.parametrize("max_names_per_panel", [0, 3, 1000])
def test_alias_suggestions_match_sql_spec_with_many_teams_per_game(
    spark, tmp_path, max_names_per_panel
):
    rng = random.Random(8)
    days = [f"2023-08-{day}" for day in range(10, 14)]
    known_teams = [f"club {i}" for i in range(30)]
    unknown_teams = [f"stranger {i}" for i in range(25)]
    matches = [
        match(rng.choice(days), *rng.choices([*known_teams, None], k=2))
        for _ in range(70)
    ]
    labels = ["shared", "shared", "also shared", *map(str, range(12))]
    lineups = [
        {
            "game": f"{rng.choice(days)} {rng.choice(labels)}",
            "team": rng.choice(known_teams + unknown_teams),
        }
        for _ in range(300)
    ]
    landing = make_landing_zone(
        spark, tmp_path, match_feed=matches, lineup_feed=lineups
    )
    feed_dfs = map(landing.read, ("match_feed", "lineup_feed", "team_aliases"))
    assert_matches_sql(
        alias_suggestions(*feed_dfs, max_names_per_panel),
        tmp_path,
        load_sql_spec("alias_suggestions"),
    )


def test_alias_suggestions_scale_to_many_oversized_games_and_skewed_team(
    spark, aliases
):
    game_ids = range(1100)
    opponent_ids = range(20_000)
    matches = [match("2023-08-12", f"home {n}", f"away {n}") for n in game_ids]
    matches += [match("2023-08-19", "hot", f"opponent {n:05}") for n in opponent_ids]
    lineups = [
        (f"2023-08-12 {n}", team)
        for n in game_ids
        for team in (f"home {n}", *(f"{n}-{m}" for m in range(21)))
    ]
    lineups += [
        (f"2023-08-19 {n}", team)
        for n in opponent_ids
        for team in ("hot", f"stranger {n}")
    ]
    lineups_df = table(
        spark, "lineup_feed", [{"game": game, "team": team} for game, team in lineups]
    )
    expected = [
        ("north", f"{n}-{m}", f"away {n}", 1, 1) for n in game_ids for m in range(21)
    ]
    expected += [
        ("north", f"stranger {n}", "opponent 00000", 1, len(opponent_ids))
        for n in opponent_ids
    ]
    assert collect_sorted_rows(
        alias_suggestions(table(spark, "match_feed", matches), lineups_df, aliases)
    ) == sorted(expected)


def test_distinct_player_estimates(spark):
    squads = {
        ("north", "2022"): range(9000),
        ("north", "2023"): range(6000, 15000),
        ("south", "2023"): range(3),
    }
    rows = [
        {
            "league": league_name,
            "season": season,
            "player": name_template.format(player_id),
        }
        for (league_name, season), player_ids in squads.items()
        for player_id in player_ids
        for name_template in ("Player {}", " PLAYER {}\t")
    ]
    feeds = {
        "players": table(spark, "player_feed", rows),
        "nameless": table(spark, "lineup_feed", [{}]),
    }
    estimates = profiling.distinct_player_estimates(feeds).collect()
    exact_counts = {
        ("slice", "north", "2022"): (18000, 9000),
        ("slice", "north", "2023"): (18000, 9000),
        ("slice", "south", "2023"): (6, 3),
        ("league", "north", None): (36000, 15000),
        ("league", "south", None): (6, 3),
        ("all", None, None): (36006, 15000),
    }
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        named_rows, distinct_players = exact_counts[row.grain, row.league, row.season]
        assert (row.named_rows, row.players) == (
            named_rows,
            pytest.approx(distinct_players, rel=0.05),
        )
