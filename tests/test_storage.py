"""Tests for table storage: round trips, idempotent reruns, interrupted writes and storage errors."""

import json
import math
import string
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchloom.models.lineage import LiveModels
from matchloom.sources import filesystem
from matchloom.sources.feeds import LandingZone
from matchloom.sources.schemas import MART_KEYS, MODEL_SCHEMAS
from matchloom.sql_specs import load_sql_spec
from matchloom.storage import loading, queries, serving
from matchloom.storage.loading import BronzeWrite, RawLoad
from matchloom.storage.replacing import (
    TableReplacement,
    recompute_model,
    replace_tables,
)
from matchloom.storage.tables import PartitionedTable
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    list_data_files,
    table,
)


def make_matches_df(spark, *rows):
    """Build a raw matches DataFrame from (season, home_team) tuples."""
    return table(
        spark,
        "matches",
        [{"season": season, "home_team": team} for season, team in rows],
    )


def read_stored_matches(matches_table: PartitionedTable) -> list[tuple]:
    return collect_sorted_rows(matches_table.read_or_empty(), "season", "home_team")


@pytest.mark.parametrize("league", ["a/b=c 100%:é", string.punctuation, ""])
def test_round_trip_preserves_values_types_and_column_order(spark, lake, league):
    input_df = table(
        spark, "matches", [{"league": league, "season": "007", "home_xg": 0.1}] * 2
    )
    bronze = lake.bronze("matches")
    bronze.replace_partitions(input_df)
    assert bronze.partitions() == {(league, "007")}
    result_df = bronze.read_partitions(bronze.partitions())
    assert (result_df.dtypes, result_df.collect()) == (
        input_df.dtypes,
        input_df.collect(),
    )
    assert (
        bronze.read_if_stored([(league, "007"), (league, "008")]).collect()
        == input_df.collect()
    )


def test_reading_missing_table_or_partition_raises(spark, lake):
    bronze = lake.bronze("matches")
    with pytest.raises(FileNotFoundError):
        bronze.read()
    bronze.replace_partitions(make_matches_df(spark, ("2022", "ash")))
    with pytest.raises(FileNotFoundError, match="north/2023"):
        bronze.read_partitions([("north", "2023")])


def test_interrupted_write_leaves_table_unchanged(spark, lake):
    raw = lake.raw("matches")
    raw.replace_partitions(make_matches_df(spark, ("2022", "ash")))
    matches_df = make_matches_df(
        spark, ("2022", "birch"), ("2023", "birch"), ("2023", "cedar")
    ).repartition(3)
    failing_df = matches_df.withColumn(
        "date", F.when(F.col("home_team") == "cedar", F.raise_error("executor lost"))
    )
    with pytest.raises(Exception, match="executor lost"):
        raw.replace_partitions(
            failing_df.withColumn("date", F.col("date").cast("string"))
        )
    # Simulate the uncommitted files left behind by a killed job.
    for staging_dir in (
        ".spark-staging-1/league=north/season=2023",
        "league=north/season=2024/_temporary",
    ):
        (Path(raw.path) / staging_dir).mkdir(parents=True)
        (Path(raw.path) / staging_dir / "part-0.parquet").write_text("half a file")
    assert raw.partitions() == {("north", "2022")}
    assert read_stored_matches(raw) == [("2022", "ash")]


def test_storage_error_is_not_treated_as_empty_table(spark, lake):
    raw = lake.raw("matches")
    Path(raw.path).parent.mkdir(parents=True)
    # Simulate broken storage with a regular file in place of the table directory.
    Path(raw.path).write_text("not a table")
    with pytest.raises(OSError):
        loading.append_new_slices(raw, make_matches_df(spark, ("2023", "ash")))


def test_partition_append_and_overwrite_preserve_other_files(spark, lake):
    raw = lake.raw("matches")
    loading.append_new_slices(
        raw, make_matches_df(spark, ("2021", "ash"), ("2022", "ash"))
    )
    initial_files = list_data_files(raw.path)
    for _ in range(2):
        loading.append_new_slices(
            raw, make_matches_df(spark, ("2022", "birch"), ("2023", "birch"))
        )
    assert read_stored_matches(raw) == [
        ("2021", "ash"),
        ("2022", "ash"),
        ("2023", "birch"),
    ]
    assert initial_files < list_data_files(raw.path)

    raw.replace_partitions(make_matches_df(spark, ("2022", "cedar")))
    assert read_stored_matches(raw) == [
        ("2021", "ash"),
        ("2022", "cedar"),
        ("2023", "birch"),
    ]
    assert {path.parent.name for path in initial_files - list_data_files(raw.path)} == {
        "season=2022"
    }


def test_bronze_batch_continues_after_failed_items(spark, lake):
    writes = [
        BronzeWrite(
            "matches", make_matches_df(spark, ("2022", "ash"), ("2022", "ash"))
        ),
        BronzeWrite("matches", make_matches_df(spark)),
        BronzeWrite("matches", make_matches_df(spark, ("2024", "elm")).drop("home_xg")),
        BronzeWrite(
            "matches",
            make_matches_df(spark, ("2022", "birch"), ("2023", "birch")),
            overwrite=False,
        ),
        BronzeWrite("matches", make_matches_df(spark, ("2022", "cedar"))),
    ]
    report_df = loading.write_bronze_batch(lake, writes)
    assert collect_sorted_rows(report_df.drop("table_name", "error")) == [
        (1, "ok", 1, 0, 2),
        (2, "failed", 0, 0, 2),
        (3, "failed", 0, 0, 2),
        (4, "ok", 1, 1, 3),
        (5, "ok", 1, 0, 2),
    ]
    errors = dict(collect_sorted_rows(report_df, "item", "error"))
    assert "no rows" in errors[2] and "home_xg" in errors[3]
    assert read_stored_matches(lake.bronze("matches")) == [
        ("2022", "cedar"),
        ("2023", "birch"),
    ]


def test_raw_load_batch_continues_after_failed_items(spark, lake):
    lake.bronze("matches").replace_partitions(
        make_matches_df(spark, ("2021", "ash"), ("2022", "ash"))
    )
    lake.bronze("matches", "later").replace_partitions(
        make_matches_df(spark, *[("2022", "elm")] * 2, ("2023", "elm"))
    )
    loads = [
        RawLoad("matches"),
        RawLoad("matches", "replace_table", "nobody"),
        RawLoad("matches", "merge", "later"),
        RawLoad("matches", "append", "later"),
        RawLoad("matches", "replace_slices", "later", [("north", "2022")]),
        RawLoad("matches", "replace_table", "later", [("north", "2023")]),
    ]
    assert collect_sorted_rows(
        loading.load_raw_batch(lake, loads).drop("table_name", "error")
    ) == [
        (1, "ok", 2, 2, 2),
        (2, "failed", 0, 2, 2),
        (3, "failed", 0, 2, 2),
        (4, "ok", 1, 3, 3),
        (5, "ok", 2, 4, 3),
        (6, "ok", 1, 1, 1),
    ]
    assert read_stored_matches(lake.raw("matches")) == [("2023", "elm")]


def test_corrupt_bronze_files_do_not_overwrite_raw_table(spark, lake):
    lake.raw("matches").replace_partitions(make_matches_df(spark, ("2022", "ash")))
    lake.bronze("matches").replace_partitions(make_matches_df(spark, ("2023", "birch")))
    # Simulate a corrupt Parquet file.
    (
        Path(lake.bronze("matches").path)
        / "league=north"
        / "season=2023"
        / "part-x.parquet"
    ).write_text("not Parquet")
    assert (
        loading.load_raw_batch(lake, [RawLoad("matches", "replace_table")])
        .first()
        .status
        == "failed"
    )
    assert read_stored_matches(lake.raw("matches")) == [("2022", "ash")]


def inject_failure(df):
    return df.repartition(2).withColumn(
        "league", F.raise_error("executor lost").cast("string")
    )


def test_reading_model_raises_after_failed_initial_build(spark, lake):
    with pytest.raises(Exception, match="executor lost"):
        lake.model("league_standings").replace_all(
            inject_failure(table(spark, "league_standings", [{"team": "ash"}]))
        )
    with pytest.raises(FileNotFoundError, match="has not been built"):
        lake.read("league_standings")


def test_failed_replacements_preserve_existing_rows_and_do_not_abort_batch(spark, lake):
    def recompute_standings(source_lake):
        return recompute_model(source_lake, "league_standings")

    new_df = make_matches_df(spark, ("2023", "birch"))
    snapshots = []
    lake.raw("matches").replace_all(make_matches_df(spark, ("2022", "ash")))
    lake.model("league_standings").replace_all(recompute_standings(lake))
    replacements = [
        TableReplacement("matches", lambda _: inject_failure(new_df)),
        TableReplacement("nowhere", lambda _: new_df),
        TableReplacement("matches", lambda _: make_matches_df(spark)),
        TableReplacement("matches", lambda _: new_df),
        TableReplacement(
            "league_standings",
            lambda source_lake: inject_failure(recompute_standings(source_lake)),
        ),
        TableReplacement("league_standings", recompute_standings),
    ]

    def capture_snapshot(_item):
        snapshots.append(
            (
                read_stored_matches(lake.raw("matches")),
                collect_sorted_rows(lake.read("league_standings"), "team")[0],
            )
        )

    report = collect_sorted_rows(
        replace_tables(lake, replacements, capture_snapshot), "item", "status", "error"
    )
    assert [status for _, status, _ in report] == [
        "failed",
        "failed",
        "failed",
        "ok",
        "failed",
        "ok",
    ]
    assert (
        "executor lost" in report[0][2]
        and "Unknown table" in report[1][2]
        and "no rows" in report[2][2]
    )
    old_rows = [("2022", "ash")]
    new_rows = [("2023", "birch")]
    assert snapshots == [(old_rows, ("ash",))] * 3 + [(new_rows, ("ash",))] * 2 + [
        (new_rows, ("birch",))
    ]
    assert not list(Path(lake.root).rglob("staging-*"))


@pytest.mark.parametrize("renames", [1, 2])
def test_crash_between_renames_causes_no_data_loss(spark, lake, monkeypatch, renames):
    raw = lake.raw("matches")
    original_rename = filesystem.rename
    remaining_renames = iter(range(renames))
    raw.replace_all(make_matches_df(spark, ("2021", "ash")))

    def rename_or_fail(*args):
        if next(remaining_renames, None) is None:
            raise OSError("stopped")
        original_rename(*args)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(filesystem, "rename", rename_or_fail)
        raw.replace_all(make_matches_df(spark, ("2022", "birch")))
    assert read_stored_matches(raw) == [("2022", "birch")] and raw.is_complete()
    loading.append_new_slices(raw, make_matches_df(spark, ("2023", "cedar")))
    assert read_stored_matches(raw) == [("2022", "birch"), ("2023", "cedar")]


def test_unknown_table_fails_only_its_own_batch_item(spark, lake):
    matches_df = make_matches_df(spark, ("2023", "ash"))
    write_report_df = loading.write_bronze_batch(
        lake, [BronzeWrite("nowhere", matches_df), BronzeWrite("matches", matches_df)]
    )
    load_report_df = loading.load_raw_batch(
        lake, [RawLoad("nowhere"), RawLoad("matches")]
    )
    for report_df in (write_report_df, load_report_df):
        assert collect_sorted_rows(report_df, "item", "status", "table_rows") == [
            (1, "failed", 0),
            (2, "ok", 1),
        ]


def test_inventory_filters_work_independently(spark, lake):
    assert loading.bronze_inventory(lake).isEmpty()
    lake.bronze("matches").replace_partitions(
        make_matches_df(spark, ("2022", "ash"), ("2023", "ash"))
    )
    lake.bronze("lineups").replace_partitions(
        table(spark, "lineups", [{"league": "south"}])
    )

    def collect_inventory(**filters):
        return collect_sorted_rows(
            loading.bronze_inventory(lake, **filters), "source", "league", "season"
        )

    assert collect_inventory(season="2023") == [
        ("lineup", "south", "2023"),
        ("xg", "north", "2023"),
    ]
    assert (
        collect_inventory(source="xg")
        == collect_inventory(league="north")
        == [("xg", "north", "2022"), ("xg", "north", "2023")]
    )


def test_inventory_counts_rows_per_bronze_partition(spark, tiny_feeds):
    inventory_df = queries.bronze_inventory(spark, tiny_feeds)
    assert_same_rows(
        inventory_df.drop("file_count").collect(),
        run_sql(tiny_feeds, load_sql_spec("bronze_row_counts"))[1],
    )
    assert inventory_df.agg(F.min("file_count")).first()[0] >= 1


def test_preview_samples_input_rows_up_to_limit_per_partition(spark):
    rows = [("2022", "ash")] * 2 + [
        ("2023", team) for team in ("ash", "ash", "birch", "cedar", None)
    ]
    sampled_rows = collect_sorted_rows(
        loading.sample_per_slice(make_matches_df(spark, *rows), per_slice=3),
        "season",
        "home_team",
    )
    assert Counter(season for season, _ in sampled_rows) == {"2022": 2, "2023": 3}
    assert Counter(sampled_rows) <= Counter(rows)


def make_marts(spark, *standings) -> LiveModels:
    """Build all six marts, with the given rows in league_standings and the rest empty."""
    marts = {
        mart: table(spark, mart, standings if mart == "league_standings" else ())
        for mart in MART_KEYS
    }
    return LiveModels(LandingZone(spark, "unused"), **marts)


def read_served_standings(lake) -> list[tuple]:
    return collect_sorted_rows(
        lake.serving("league_standings").read(), "season", "team", "win_rate"
    )


def test_sync_upserts_one_season_without_deleting_rows(spark, lake):
    initial_rows = [
        {"team": "ash", "season": "2022", "win_rate": 0.1},
        {"team": "ash", "win_rate": 0.2},
        {"team": "gone"},
    ]
    serving.bootstrap_serving(lake, make_marts(spark, *initial_rows, {"team": None}))
    other_season_files = list_data_files(
        f"{lake.serving('league_standings').path}/season=2022"
    )
    updated_rows = [
        {"team": "ash", "season": "2022"},
        {"team": "ash", "win_rate": math.nan},
        {"team": "new", "win_rate": 0.3},
    ]
    rebuilt_marts = make_marts(spark, *updated_rows, {"team": None, "wins": 9})

    report_df = serving.build_serving_report(
        lake, serving.sync_seasons(lake, rebuilt_marts, ["2023"])
    )
    assert collect_sorted_rows(report_df.drop("mart")) == [
        ("2022", 0, 0, 0, 1, 1),
        ("2023", 1, 1, 1, 1, 3),
    ]
    assert collect_sorted_rows(
        serving.sync_seasons(lake, rebuilt_marts, ["2023"]).drop("mart")
    ) == [("2023", 0, 2, 1)]
    assert read_served_standings(lake) == [
        ("2022", "ash", 0.1),
        ("2023", "ash", None),
        ("2023", "gone", None),
        ("2023", "new", 0.3),
    ]
    assert collect_sorted_rows(
        lake.rejected("league_standings").read(), "team", "wins"
    ) == [(None, 9)]
    assert other_season_files < list_data_files(lake.serving("league_standings").path)


def test_sync_raises_on_duplicate_keys(spark, lake):
    with pytest.raises(ValueError, match="more than once"):
        serving.sync_seasons(
            lake, make_marts(spark, {"team": "ash"}, {"team": "ash"}), ["2023"]
        )
    assert not lake.serving("league_standings").partitions()


def test_sync_retry_recovers_all_rows_after_crash_during_partition_swap(
    spark, lake, monkeypatch
):
    serving.bootstrap_serving(
        lake, make_marts(spark, {"team": "gone", "win_rate": 0.1})
    )
    rebuilt_marts = make_marts(spark, {"team": "ash", "win_rate": 0.2})

    def truncate_then_fail(target_table, df):
        target_table.replace_all(df.limit(0))
        raise RuntimeError("power cut")

    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patcher.setattr(PartitionedTable, "replace_partitions", truncate_then_fail)
        serving.sync_seasons(lake, rebuilt_marts, ["2023"])
    assert read_served_standings(lake) == []
    serving.sync_seasons(lake, rebuilt_marts, ["2023"])
    assert read_served_standings(lake) == [("2023", "ash", 0.2), ("2023", "gone", 0.1)]


def test_export_writes_strict_json_with_all_columns(spark, tmp_path):
    marts = make_marts(
        spark,
        {"team": ' "Á"\n', "wins": 2, "win_rate": math.nan},
        {"team": "ash", "season": "2022"},
    )
    serving.export_season(marts, "league_standings", "2023", str(tmp_path / "export"))
    [exported] = serving.read_export(
        spark, "league_standings", str(tmp_path / "export")
    ).collect()
    expected = dict.fromkeys(MODEL_SCHEMAS["league_standings"].names)
    expected |= {"team": ' "Á"\n', "league": "north", "season": "2023", "wins": 2}
    assert list(json.loads(exported.record).items()) == list(expected.items())
    assert exported.null_fields == len(expected) - 4
    with pytest.raises(ValueError, match="Unknown mart"):
        serving.export_season(marts, "team_matches", "2023", str(tmp_path / "other"))


def test_exported_players_round_trip(spark, sample_feeds):
    exported = queries.export_season_json(spark, sample_feeds).collect()
    _, expected = run_sql(
        sample_feeds, load_sql_spec("player_performance") + " WHERE season = '2024'"
    )
    assert_same_rows([json.loads(row.record).values() for row in exported], expected)
    for row in exported:
        record = json.loads(row.record)
        assert (row.player_name, row.total_xg) == (
            record["player_name"],
            record["total_xg"],
        )
        assert row.null_fields == list(record.values()).count(None)
