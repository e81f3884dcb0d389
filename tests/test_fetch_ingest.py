"""Ingesting corrupt fetches neither loses nor duplicates rows. All files and their corruption are synthetic."""

import gzip
import json
import math
import os
from datetime import datetime, time
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchloom import cli
from matchloom.plans import fetch_ingest
from matchloom.plans.fetch_ingest import ingest_fetches
from matchloom.storage.loading import bronze_inventory
from matchloom.storage.tables import PartitionedTable
from tests.support import collect_sorted_rows, list_data_files, table

HEADER = "player,is_home,saves,league,season\n"
NORTH = {"league": "north", "season": "2023"}


def parquet(*rows: dict, **options) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist([NORTH | row for row in rows]), sink, **options)
    return sink.getvalue().to_pybytes()


def make_partially_corrupt_parquet() -> bytes:
    """Return Parquet bytes with a valid footer and first row group, and a corrupt second row group."""
    content = bytearray(
        parquet(*({"player": f"torn {i}"} for i in range(200)), row_group_size=100)
    )
    offset = (
        pq.read_metadata(pa.BufferReader(bytes(content)))
        .row_group(1)
        .column(0)
        .dictionary_page_offset
    )
    content[offset : offset + 40] = b"\xff" * 40
    return bytes(content)


def get_file_name(uri: str) -> str:
    return unquote(uri).rpartition("/")[2]


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "landed fetches").mkdir()
    return tmp_path / "landed fetches"


@pytest.fixture
def ingest(lake, aliases, folder):
    """Provide a function that writes files, ingests the whole folder and returns the report keyed by file name."""

    def run(
        files: dict[str, str | bytes], raw_table: str = "lineups", **options
    ) -> dict:
        for name, content in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        report = ingest_fetches(lake, str(folder), raw_table, aliases, **options)
        return {get_file_name(row.file): row for row in report.collect()}

    return run


@pytest.fixture
def bronze_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every write to bronze."""
    plans = []
    original_write = PartitionedTable.replace_partitions

    def capture_plan_and_write(self, df):
        if "/bronze/" in self.path:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(self, df)

    monkeypatch.setattr(PartitionedTable, "replace_partitions", capture_plan_and_write)
    return plans


def players(lake) -> list[str]:
    raw_rows = collect_sorted_rows(lake.raw("lineups").read(), "player_name")
    assert raw_rows == collect_sorted_rows(lake.bronze("lineups").read(), "player_name")
    return [name for (name,) in raw_rows]


def quarantined(lake, raw_table: str = "lineups") -> list[tuple]:
    rows = collect_sorted_rows(lake.quarantine(raw_table).read_or_empty().drop("shard"))
    return sorted((get_file_name(file), *details) for file, *details in rows)


def test_every_file_is_loaded_or_reported_regardless_of_name_or_corruption(
    ingest, lake, caplog
):
    valid_files = {
        "a.parquet": parquet({"player": "Al", "team": "Ash United"}),
        "deeper/b.json": json.dumps(
            {
                "SEASON": 2023,
                "League": "north",
                "Venue": "Park",
                "SAVES": 3,
                "Player": "Bo",
            }
        ),
        "c [1] 100%+é.download": '\ufeffSeason,League,Venue,Player\r\n2023,north,"Park,\nEnd"," Cy\nFir "\r\n',
        "_late.csv": f"{HEADER}Di,true,1,north,2023\n",
        "_held/.hidden": parquet({"player": "Ed"}),
        "packed.csv.gz": gzip.compress(f"{HEADER}Flo,,,north,2023\n".encode()),
        "league=south/season=2022/by_folder.csv": "player\nGus\n",
        "only_header.csv": HEADER,
    }
    bad_files = {
        "empty.csv": ("", "is empty"),
        "cut.parquet": (parquet({"player": "cut"})[:300], "cut off"),
        "torn.parquet": (make_partially_corrupt_parquet(), "100 of its 200 rows"),
        "exotic.parquet": (parquet({"saves": Decimal(10**50)}), "precision"),
        "page.html": ("<html>try again later</html>", "league and season"),
        "cut.csv.gz": (
            gzip.compress(
                f"{HEADER}{os.urandom(300_000).hex()},,,north,2023\n".encode()
            )[:200_000],
            "EOF",
        ),
    }
    ignored_files = {
        "_SUCCESS": "",
        "_temporary/0/part-0": f"{HEADER}half,,,north,2023\n",
        "up.csv._COPYING_": HEADER,
    }
    report = ingest(
        valid_files
        | {name: content for name, (content, _) in bad_files.items()}
        | ignored_files,
        files_per_pass=9,
    )

    files_by_status = {
        "loaded": valid_files,
        "unreadable": bad_files,
        "ignored": ignored_files,
    }
    expected = {
        name.rpartition("/")[2]: status
        for status, files in files_by_status.items()
        for name in files
    }
    assert {name: row.status for name, row in report.items()} == expected
    assert players(lake) == [" Cy\nFir ", "Al", "Bo", "Di", "Ed", "Flo", "Gus"]
    assert (
        sum(row.loaded_rows or 0 for row in report.values()) == 7
        and quarantined(lake) == []
    )
    for name, (_, reason) in bad_files.items():
        assert reason in report[name].error and f"{name} was not loaded" in caplog.text
    special_name_row = report["c [1] 100%+é.download"]
    assert (special_name_row.file_format, special_name_row.unknown_columns) == (
        "csv",
        ["venue"],
    )
    assert report["b.json"].unknown_columns == ["venue"]
    assert (
        "saves" in report["a.parquet"].absent_columns
        and "saves" not in report["b.json"].absent_columns
    )
    assert lake.raw("lineups").partitions() == {("north", "2023"), ("south", "2022")}
    assert collect_sorted_rows(
        lake.raw("lineups").read().dropna(subset="team"), "team"
    ) == [("ash",)]


def test_quarantines_bad_rows_with_raw_payload_and_loads_valid_rows(
    ingest, lake, capsys
):
    valid_line = json.dumps(NORTH | {"player": "Jo", "is_home": True})
    bad_lines = ['{"league": "no', f"{valid_line}{valid_line}", "[1]", "null"]
    no_partition_line = '{"player": "Kim"}'
    records = [
        "Al,true,1,north,2023",
        "Bo,home,2,north,2023",
        '"C\ny",true,3,north,2023,surplus',
        "Di,true",
    ]
    report = ingest(
        {
            "a.csv": HEADER + "\n".join([*records, records[1], "Ed,,n/a,north,2023\n"]),
            "b.json": "\n".join([valid_line, *bad_lines, "", no_partition_line]),
            "c.parquet": parquet(
                {"player": "Lu", "is_home": "away", "venue": "Park"}, {"player": "Mo"}
            ),
        }
    )
    assert players(lake) == ["Al", "Ed", "Jo", "Mo"]
    bo_payload = (
        '{"player":"Bo","is_home":"home","saves":"2","league":"north","season":"2023"}'
    )
    lu_payload = '{"league":"north","season":"2023","player":"Lu","is_home":"away","venue":"Park"}'
    assert quarantined(lake) == [
        *[("a.csv", "bad_value", ["is_home"], bo_payload)] * 2,
        *(("a.csv", "malformed", [], record) for record in records[2:]),
        ("b.json", "bad_value", ["league", "season"], no_partition_line),
        *(("b.json", "malformed", [], line) for line in sorted(bad_lines)),
        ("c.parquet", "bad_value", ["is_home"], lu_payload),
    ]
    counts = {
        name: (row.loaded_rows, row.quarantined_rows) for name, row in report.items()
    }
    assert counts == {"a.csv": (2, 4), "b.json": (1, 5), "c.parquet": (1, 1)}
    assert cli.main(["quarantine", "lineups", "--lake", lake.root]) == 0
    assert "c.parquet|bad_value" in capsys.readouterr().out


def test_excludes_partially_read_files_without_an_extra_shuffle(
    ingest, lake, configure, bronze_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    records = ["Al,true,1,north,2023"] * 2 + [",,,north,2023", "Bo,true,1,,2023"]
    # Spark's size estimate for the file report grows with the number and size of the input files.
    long_names = sorted(f"Cy {os.urandom(20_000).hex()}" for _ in range(60))
    valid_files = {
        f"{i}.csv": f"{HEADER}{name},,,north,2023\n"
        for i, name in enumerate(long_names)
    }
    valid_files["a.csv"] = HEADER + "\n".join(records)
    bad_files = {"torn.parquet": make_partially_corrupt_parquet(), "empty.csv": ""}
    statuses = {
        name: row.status for name, row in ingest(valid_files | bad_files).items()
    }
    assert statuses == dict.fromkeys(valid_files, "loaded") | dict.fromkeys(
        bad_files, "unreadable"
    )
    assert players(lake) == ["Al", "Al", *long_names, None]
    assert [row[:3] for row in quarantined(lake)] == [
        ("a.csv", "bad_value", ["league"])
    ]
    (plan,) = bronze_plans
    (shuffle,) = (
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    )
    assert "REBALANCE" in shuffle and "Sort" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [("-1", "ShuffledHashJoin"), ("8k", "BroadcastHashJoin")]
)
def test_alias_lookup_uses_hash_join_with_or_without_broadcast(
    ingest, lake, configure, bronze_plans, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    teams = ["Ash United", "Ash United", "Old Ash", "Cedar", "", None]
    ingest({"a.parquet": parquet(*({"team": team} for team in teams))})
    stored_teams = [
        team for (team,) in collect_sorted_rows(lake.raw("lineups").read(), "team")
    ]
    assert stored_teams == ["", "ash", "ash", "ash united", "cedar", None]
    (plan,) = bronze_plans
    (alias_join,) = (
        line for line in plan.splitlines() if "Join" in line and "alias_name" in line
    )
    assert join in alias_join and "BuildRight" in alias_join


def test_quarantines_invalid_partition_values(ingest, lake):
    rows = [
        {"player": "Al"},
        {"league": "%" * 300},
        {"season": "2023\nBo,,,north,2023"},
        {"league": "%" * 80},
    ]
    ingest({"a.parquet": parquet(*rows)})
    assert players(lake) == ["Al", None]
    assert [columns for _, _, columns, _ in quarantined(lake)] == [
        ["league"],
        ["season"],
    ]


def test_loads_files_with_type_drift_and_very_long_fields(ingest, lake):
    fetches = {
        f"{i}.parquet": parquet({"season": 2022, "Saves": saves, "at": time(15)})
        for i, saves in enumerate([None, "1", 2, 3.0])
    }
    fetches["long.csv"] = (
        f",league,season,saves,a.b,a.b,malformed\n0,north,2022,4,,,{'x' * 200_000}\n"
    )
    report = ingest(fetches)
    assert {row.status for row in report.values()} == {"loaded"}
    assert collect_sorted_rows(lake.raw("lineups").read(), "season", "saves") == [
        ("2022", saves) for saves in (1, 2, 3, 4, None)
    ]


def test_integer_columns_accept_whole_numbers_and_reject_lossy_casts(ingest, lake):
    goals = ["2", "3.0", "NaN", '""', "2.5", "two", "9" * 20]
    records = [f"2023-08-12 20:45:00,{text},north,2023\n" for text in goals] + [
        "2023-02-30,1,north,2023\n"
    ]
    files = {
        "a.csv": "kickoff,home_goals,league,season\n" + "".join(records),
        "b.parquet": parquet({"home_goals": 4.0}, {"home_goals": 4.5}),
        "c.parquet": parquet({"home_goals": [1]}),
        "d.json": json.dumps(
            NORTH | {"home_goals": 5e7, "home_xg": math.nan, "away_xg": -math.inf}
        ),
    }
    ingest(files, "matches")
    assert collect_sorted_rows(lake.raw("matches").read(), "home_score") == [
        (2,),
        (3,),
        (4,),
        (50_000_000,),
        (None,),
        (None,),
    ]
    assert sorted(columns for _, _, columns, _ in quarantined(lake, "matches")) == [
        ["home_goals"]
    ] * 5 + [["kickoff"]]


def test_loads_kickoffs_at_every_parquet_timestamp_precision(ingest, lake, folder):
    base_table = pa.Table.from_pylist([NORTH])
    for unit, use_int96 in [("ms", False), ("us", False), ("ns", False), ("ns", True)]:
        kickoff_table = base_table.append_column(
            "kickoff", pa.array([datetime(2023, 8, 12, 23, 59)], pa.timestamp(unit))
        )
        pq.write_table(
            kickoff_table,
            folder / f"{unit}-{use_int96}",
            use_deprecated_int96_timestamps=use_int96,
        )
    assert {row.status for row in ingest({}, "matches").values()} == {"loaded"}
    assert (
        collect_sorted_rows(lake.raw("matches").read(), "date") == [("2023-08-12",)] * 4
    )


def test_corrupted_file_keeps_previously_loaded_rows_until_repaired(ingest, lake):
    home = parquet(
        {"player": "Al", "is_home": "true"}, {"player": "bad", "is_home": "?"}
    )
    away = f"{HEADER}Bo,,,north,2023\nCy,,,north,2023\nCy,,,north,2023\n"
    ingest({"home": home, "away": away})
    before = (players(lake), quarantined(lake))
    files = list_data_files(lake.root)
    assert {row.status for row in ingest({}).values()} == {
        "unchanged"
    } and list_data_files(lake.root) == files

    report = ingest(
        {
            "home": home[: len(home) // 2],
            "away": away[:-25],
            "new": parquet({"player": "Di"}),
        }
    )
    statuses = {name: (row.status, row.loaded_rows) for name, row in report.items()}
    assert statuses == {
        "home": ("unreadable", 1),
        "away": ("unreadable", 3),
        "new": ("loaded", 1),
    }
    assert (players(lake), quarantined(lake)) == ([*before[0], "Di"], before[1])

    assert (
        ingest({"home": parquet({"player": "Al"}, {"player": "Ann"})})["away"].status
        == "unreadable"
    )
    assert (players(lake), quarantined(lake)) == (
        ["Al", "Ann", "Bo", "Cy", "Cy", "Di"],
        [],
    )
    assert collect_sorted_rows(bronze_inventory(lake), "table_name", "row_count") == [
        ("lineups", 6)
    ]


def test_corrupt_refetch_is_rejected_but_shorter_valid_refetch_overwrites(ingest, lake):
    def make_csv(*names: str) -> str:
        return HEADER + "".join(f'"{name}",,,north,2023\n' for name in names)

    def make_jsonl(*names: str) -> str:
        return "".join(json.dumps(NORTH | {"player": name}) + "\n" for name in names)

    corrupted = {
        "message": (
            make_jsonl("A1", "A2"),
            '{"error": "try again later"}\n',
            "now has none",
        ),
        "header": (make_csv("B1"), HEADER, "now has none"),
        "last value": (make_csv("C1", "C2"), make_csv("C1", "C2")[:-3], "line break"),
        "last line": (
            make_jsonl("D1", "D2"),
            make_jsonl("D1", "D2")[:-5],
            "line break",
        ),
        "in quotes": (
            make_csv("E1", "E\n2", "E3"),
            make_csv("E1") + '"E\n',
            "breaks off",
        ),
    }
    corrected = {
        "shorter": (make_csv("old", "old"), make_csv("F")),
        "never ended": (make_csv("old", "old")[:-1], make_csv("G")[:-1]),
        "whole object": (make_jsonl("old", "old"), make_jsonl("H")[:-1]),
    }
    ingest({name: versions[0] for name, versions in (corrupted | corrected).items()})
    for refetched in (
        {name: versions[1] for name, versions in (corrupted | corrected).items()},
        {},
    ):
        errors = {
            name: row.error
            for name, row in ingest(refetched).items()
            if row.status == "unreadable"
        }
        assert errors.keys() == corrupted.keys() and all(
            corrupted[name][2] in error for name, error in errors.items()
        )
        assert players(lake) == [
            "A1",
            "A2",
            "B1",
            "C1",
            "C2",
            "D1",
            "D2",
            "E\n2",
            "E1",
            "E3",
            "F",
            "G",
            "H",
        ]
    assert (
        lake.raw("lineups").partitions() == {("north", "2023")}
        and quarantined(lake) == []
    )


def test_rerun_recovers_from_failure_and_removes_moved_rows_from_old_partitions(
    spark, ingest, lake, folder, monkeypatch
):
    feed_df = table(
        spark,
        "lineups",
        [{"player_name": "outdated"}, {"player_name": "Old", "season": "2014"}],
    )
    for target_table in (lake.bronze("lineups"), lake.raw("lineups")):
        target_table.replace_partitions(feed_df)
    ingest(
        {
            "a": parquet({"player": "Al", "season": "2022"}),
            "archived": parquet({"player": "Bo"}),
        }
    )
    (folder / "archived").unlink()

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(fetch_ingest, "load_raw", simulate_failure)
        ingest({"a": parquet({"player": "Alf", "season": "2021"})})
    ingest({"a": parquet({"player": "Alfie"})})
    assert players(lake) == ["Alfie", "Bo", "Old"]
    assert lake.raw("lineups").partitions() == {("north", "2014"), ("north", "2023")}


def test_empty_folder_returns_empty_report_and_missing_folder_raises(
    ingest, lake, aliases, tmp_path
):
    assert ingest({}) == {}
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest_fetches(lake, str(tmp_path / "nowhere"), "lineups", aliases)


def test_withdrawn_files_are_rolled_back_and_skipped_until_modified(
    ingest, lake, folder, monkeypatch
):
    ingest(
        {
            "wrong/a.csv": HEADER
            + "Al,true,1,north,2023\nBad,home,1,north,2023\nCy,true,1,south,2023\n",
            "wrong/b%.csv": HEADER + "Di,true,1,north,2023\n",
            "wrong no more.csv": HEADER
            + "Ed,true,1,north,2023\nBad,home,1,north,2023\n",
        }
    )

    def simulate_failure(*_) -> None:
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(fetch_ingest, "load_raw", simulate_failure)
        fetch_ingest.roll_back_fetches(lake, str(folder / "wrong"), "lineups")
    withdraw_args = ["withdraw", "--lake", lake.root, "lineups"]
    assert [
        cli.main([*withdraw_args, str(folder / name)]) for name in ("wrong", "wro")
    ] == [0, 2]
    assert players(lake) == ["Ed"] and [file for file, *_ in quarantined(lake)] == [
        "wrong no more.csv"
    ]

    report = ingest({"wrong/b%.csv": HEADER + "Dina,true,1,north,2023\n"}, reload=True)
    outcomes = {name: (row.status, row.loaded_rows) for name, row in report.items()}
    assert outcomes == {
        "a.csv": ("withdrawn", 0),
        "b%.csv": ("loaded", 1),
        "wrong no more.csv": ("loaded", 1),
    }
    assert players(lake) == ["Dina", "Ed"] and len(quarantined(lake)) == 1


def test_reload_applies_corrected_aliases_to_unchanged_files(ingest, lake, folder):
    ingest({"a.parquet": parquet({"player": "Al", "team": "Elm Town"})})
    corrected_aliases_df = table(
        lake.spark,
        "team_aliases",
        [{"alias_name": "elm town", "canonical_name": "elm"}],
    )
    ingest_fetches(lake, str(folder), "lineups", corrected_aliases_df, reload=True)
    assert collect_sorted_rows(lake.raw("lineups").read(), "player_name", "team") == [
        ("Al", "elm")
    ]
