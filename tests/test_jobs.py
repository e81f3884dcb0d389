"""End-to-end tests for the batch jobs and the CLI, from feeds to the serving layer."""

import re

import pytest

from matchloom import cli
from matchloom.models.lineage import LiveModels
from matchloom.plans import ingest, reports, warehouse
from matchloom.sources.feeds import LandingZone
from matchloom.sources.schemas import MART_KEYS
from matchloom.storage import serving
from tests.support import (
    write_feed_file,
    make_landing_zone,
    league,
    match,
    collect_sorted_rows,
    list_data_files,
    table,
)

LEAGUES = [league("north", load_order=2), league("south", load_order=1)]


def make_season_match(
    league_name: str, season: str, home: str = "Ash", away: str = "Birch"
) -> dict:
    return match(
        f"{season}-08-12", home, away, (1, 0), league=league_name, season=season
    )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    """Create a landing zone with two leagues and three seasons, where south/2023 is only in the refetch feed."""
    partitions = [
        ("north", "2022"),
        ("south", "2022"),
        ("north", "2023"),
        ("north", "2024"),
        ("south", "2024"),
    ]
    return make_landing_zone(
        spark,
        tmp_path / "feeds",
        leagues=LEAGUES,
        match_feed=[make_season_match(*partition) for partition in partitions],
        match_refetch=[
            make_season_match("south", "2023"),
            make_season_match("north", "2022", away="Cedar"),
        ],
        player_feed=[{"player": "Al", "team": "Ash", "season": "2022", "goals": 1}],
    )


def test_requests_default_to_all_leagues_and_the_current_season(landing):
    assert ingest.requested_slices(landing, None, None, backfill=False) == [
        ("south", "2024"),
        ("north", "2024"),
    ]
    assert len(ingest.requested_slices(landing, ["north"], None, backfill=True)) == 10
    with pytest.raises(ValueError, match="Unsupported leagues: cup"):
        ingest.requested_slices(landing, ["north", "cup"], None, backfill=False)
    with pytest.raises(ValueError, match="not both"):
        ingest.requested_slices(landing, None, ["2023"], backfill=True)


def test_ingest_fails_on_partition_without_matches_and_resumes_on_restart(
    landing, lake, caplog
):
    seasons = ["2022", "2023"]
    first_run = ingest.ingest(landing, lake, seasons=seasons)
    assert list(first_run.statuses.values()) == [
        "loaded",
        "loaded",
        "failed",
        "not_run",
    ]
    assert not first_run.succeeded
    assert "no player_stats for south/2022" in caplog.text
    first_run_files = list_data_files(lake.root)

    assert list(ingest.ingest(landing, lake, seasons=seasons).statuses.values())[
        :2
    ] == ["skipped", "skipped"]
    assert list_data_files(lake.root) == first_run_files

    resumed_run = ingest.ingest(landing, lake, seasons=seasons, prefer_refetch=True)
    assert list(resumed_run.statuses.values()) == [
        "skipped",
        "skipped",
        "loaded",
        "loaded",
    ]
    assert resumed_run.succeeded
    assert list_data_files(lake.root) > first_run_files
    assert (
        collect_sorted_rows(lake.raw("matches").read(), "away_team") == [("birch",)] * 4
    )


def test_bronze_only_partition_is_loaded_from_bronze(spark, tmp_path, lake):
    write_feed_file(tmp_path, "leagues", [league("north")])
    lake.bronze("matches").replace_partitions(
        table(spark, "matches", [{"home_team": "from bronze"}])
    )
    run = ingest.ingest(LandingZone(spark, str(tmp_path)), lake, seasons=["2023"])
    assert run.statuses == {("north", "2023"): "loaded"}
    assert collect_sorted_rows(lake.raw("matches").read(), "home_team") == [
        ("from bronze",)
    ]


def test_event_ingest_is_idempotent_and_stores_rows_unchanged(spark, tmp_path, lake):
    covered_events = [
        {
            "event_id": 1,
            "match_id": 1,
            "start_location": [1.0, None],
            "tactics": "ü" * 5000,
        }
    ] * 2
    feeds = {
        "event_feed": [*covered_events, {"event_id": 2, "season": "1999"}],
        "event_coverage": [{}],
    }
    landing = make_landing_zone(spark, tmp_path / "feeds", **feeds)
    for _ in range(2):
        assert ingest.ingest_events(landing, lake) == {("north", "1999")}
    assert (
        lake.bronze("events").read().collect()
        == table(spark, "event_feed", covered_events).collect()
    )


def test_refresh_is_idempotent_after_failure_at_any_stage(landing, lake, monkeypatch):
    warehouse.bootstrap_raw(landing, lake)
    serving.bootstrap_serving(lake, LiveModels(landing))

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    def snapshot_marts() -> dict:
        return {
            mart: collect_sorted_rows(lake.serving(mart).read()) for mart in MART_KEYS
        }

    for stage in ("load_raw", "build_models", "sync_seasons"):
        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patched.setattr(warehouse, stage, simulate_failure)
            warehouse.refresh(landing, lake)
    outcome = warehouse.refresh(landing, lake)
    standings_df = warehouse.read_refreshed_mart(
        lake, outcome, "league_standings"
    ).filter("league = 'north' AND season = '2022'")
    assert (outcome.seasons, outcome.checks_passed) == (["2022", "2023"], True)
    assert collect_sorted_rows(standings_df, "team", "refreshed") == [
        ("ash", True),
        ("birch", False),
        ("cedar", True),
    ]

    first_snapshot = snapshot_marts()
    warehouse.refresh(landing, lake)
    assert snapshot_marts() == first_snapshot
    assert (
        cli.main(
            ["refresh", "--incremental", "--feeds", landing.folder, "--lake", lake.root]
        )
        == 0
    )
    assert snapshot_marts() == first_snapshot


def test_findings_without_matches_still_have_a_headline(spark, tmp_path):
    landing = make_landing_zone(spark, tmp_path, leagues=LEAGUES)
    report = reports.build_findings_report(
        LiveModels(landing), landing.read("leagues"), landing.read("team_aliases")
    )
    assert collect_sorted_rows(report["headline"]) == [
        ("2023", 0, None, None, None, None)
    ]


def test_cli_runs_end_to_end(spark, landing, lake, tmp_path, capsys):
    feed_args = ["--feeds", landing.folder]
    lake_args = ["--lake", lake.root]

    def out_args(name: str) -> list[str]:
        return ["--out", str(tmp_path / name)]

    assert cli.main(["ingest", *feed_args, *lake_args, "--leagues", "cup"]) == 2
    assert cli.main(["ingest", *feed_args, *lake_args, "--backfill"]) == 1
    assert (
        cli.main(
            [
                "ingest",
                *feed_args,
                *lake_args,
                "--leagues",
                "north",
                "--seasons",
                "2022",
                "2023",
            ]
        )
        == 0
    )
    for command in (
        ["inventory"],
        ["build", "--check"],
        ["check"],
        ["sync", "--seasons", "2022"],
    ):
        assert cli.main([*command, *lake_args]) == 0
    assert (
        cli.main(
            [
                "export",
                "head_to_head",
                "--season",
                "2022",
                *lake_args,
                *out_args("export"),
            ]
        )
        == 0
    )
    assert cli.main(["findings", *feed_args, *lake_args, *out_args("findings")]) == 0
    assert (
        cli.main(
            [
                "dashboard",
                "--range",
                "2022",
                "2023",
                *feed_args,
                *lake_args,
                *out_args("dashboard"),
            ]
        )
        == 0
    )
    assert (
        cli.main(["bucket", "--buckets", "2", *lake_args, *out_args("bucketed")]) == 0
    )
    assert cli.main(["networks", *feed_args, *out_args("networks")]) == 0
    assert cli.main(["ingest-events", *feed_args, *lake_args]) == 0
    assert cli.main(["stream", "standings", *feed_args, *out_args("stream")]) == 0
    assert (
        cli.main(
            [
                "forecast",
                *lake_args,
                "--model",
                str(tmp_path / "model"),
                *out_args("forecast"),
            ]
        )
        == 0
    )
    assert cli.main(["audit", *feed_args, *out_args("audit")]) == 1
    assert cli.main(["query", "team_directory", *feed_args]) == 0
    assert "league_latest_season" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "show",
                "league_standings",
                "--league",
                "north",
                "--season",
                "2023",
                *lake_args,
            ]
        )
        == 0
    )
    assert re.findall("ash|birch", capsys.readouterr().out) == ["ash", "birch"]

    assert collect_sorted_rows(
        lake.serving("league_standings").read(), "team", "points"
    ) == [("ash", 3), ("birch", 0)]
    assert spark.read.json(str(tmp_path / "export")).first().team_a_win_rate == 1.0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "findings" / "headline")), "season", "teams"
    ) == [("2023", 2)]
    assert spark.read.parquet(str(tmp_path / "dashboard" / "league_table")).count() == 4
