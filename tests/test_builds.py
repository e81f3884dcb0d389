"""Tests for incremental model builds, write-time data quality checks and bucketed joins."""

import math
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from matchloom import cli
from matchloom.analysis import players
from matchloom.models.lineage import MODELS, LiveModels
from matchloom.plans import incremental, warehouse
from matchloom.plans.incremental import (
    slice_digests,
    find_stale_slices,
    update_and_report,
    update_models,
)
from matchloom.quality.assertions import WriteObserver, run_checks
from matchloom.session import materialize, run_concurrently, clone_session
from matchloom.sources import filesystem
from matchloom.sources.feeds import LandingZone
from matchloom.storage.buckets import BucketedMarts, write_bucketed
from matchloom.storage.loading import row_counts
from matchloom.storage.replacing import recompute_model
from matchloom.storage.tables import PartitionedTable
from tests.support import assert_same_rows, collect_sorted_rows, list_data_files, table

NORTH = ("north", "2023")
SOUTH = ("south", "2023")
EARLIER = ("north", "2022")
MATCH_DEPENDENT_MODELS = MODELS.keys() - {
    "stage_player_stats",
    "player_performance",
    "stage_lineups",
}


def make_raw_match(slice_key: tuple[str, str], home_score: int = 1) -> dict:
    base_row = {"date": "2023-08-12", "home_team": "ash", "away_team": "birch"}
    return {
        **base_row,
        "home_score": home_score,
        "away_score": 0,
        "league": slice_key[0],
        "season": slice_key[1],
    }


def write_raw_partitions(lake, name: str, *rows: dict) -> None:
    lake.raw(name).replace_partitions(table(lake.spark, name, rows).coalesce(1))


def assert_matches_full_build(lake) -> None:
    def assert_model_matches(name: str) -> None:
        assert_same_rows(
            lake.read(name).collect(), recompute_model(lake, name).collect()
        )

    run_concurrently(lake.spark, assert_model_matches, MODELS)


def list_model_files(lake) -> set[Path]:
    return {file for name in MODELS for file in list_data_files(lake.model(name).path)}


@pytest.fixture
def loaded(lake):
    write_raw_partitions(
        lake,
        "matches",
        make_raw_match(NORTH),
        make_raw_match(NORTH, 2),
        make_raw_match(SOUTH),
        make_raw_match(EARLIER),
        make_raw_match(("", "2023")),
    )
    write_raw_partitions(
        lake, "player_stats", {"player_name": "Al", "team": "ash", "goals": 1}
    )
    return lake


def test_digest_depends_on_row_values_and_counts_but_not_order(spark):
    a = {"home_team": "ab", "away_team": "c", "home_score": 1}
    b = {"home_xg": math.nan}
    variants = {
        "original": [a, b, b],
        "reordered": [b, a, b],
        "other row repeated": [a, a, b],
        "a pair added": [a, b, b, b, b],
        "a pair exchanged": [a, a, a],
        "null moved": [{**a, "home_score": None, "away_score": 1}, b, b],
        "text moved": [{**a, "home_team": "a", "away_team": "bc"}, b, b],
        "null made empty": [{**a, "date": ""}, b, b],
    }
    rows = [
        row | {"league": name} for name, variant in variants.items() for row in variant
    ]
    digests = slice_digests(table(spark, "matches", rows))
    assert digests["original", "2023"] == digests["reordered", "2023"]
    assert len(set(digests.values())) == len(variants) - 1


def test_update_reads_and_rewrites_only_changed_slices(loaded, monkeypatch):
    update_models(loaded)
    unchanged_files = {
        file
        for file in list_model_files(loaded)
        if "south" not in str(file) and "season=2022" not in str(file)
    }
    write_raw_partitions(
        loaded,
        "matches",
        make_raw_match(NORTH, 2),
        make_raw_match(NORTH),
        make_raw_match(SOUTH, 0),
        make_raw_match(("west", "2023")),
    )
    loaded.raw("matches").retire_partitions([EARLIER])

    stale_reasons = {SOUTH: "changed", EARLIER: "gone", ("west", "2023"): "new"}
    files = list_model_files(loaded)
    expected_stale = {
        (name, *key, reason)
        for name in MATCH_DEPENDENT_MODELS
        for key, reason in stale_reasons.items()
    }
    assert (
        set(collect_sorted_rows(find_stale_slices(loaded))) == expected_stale
        and list_model_files(loaded) == files
    )

    report_df = update_and_report(loaded)
    rebuilt_slices = set(
        collect_sorted_rows(report_df.filter("rebuilt"), "model", "league", "season")
    )
    assert rebuilt_slices == {
        (name, *key) for name in MATCH_DEPENDENT_MODELS for key in stale_reasons
    }
    assert collect_sorted_rows(
        report_df.filter("model = 'winning_matches'").drop("model", "rebuilt")
    ) == [
        ("", "2023", 1, 1, 3),
        (*EARLIER, 1, 0, None),
        (*NORTH, 2, 2, 6),
        (*SOUTH, 1, 0, None),
        ("west", "2023", 0, 1, 3),
    ]
    assert unchanged_files < list_model_files(loaded)
    assert_matches_full_build(loaded)

    files = list_model_files(loaded)
    monkeypatch.setattr(
        incremental,
        "slice_digests",
        lambda df: pytest.fail("unchanged files were read"),
    )
    assert (
        update_models(loaded) == dict.fromkeys(MODELS, set())
        and list_model_files(loaded) == files
    )


def test_report_does_not_rescan_unchanged_slices(loaded, monkeypatch):
    update_models(loaded)
    write_raw_partitions(loaded, "matches", make_raw_match(SOUTH, 0))

    def update_and_corrupt_unchanged_slices(lake):
        rebuilt_slices = update_models(lake)
        for file in (
            file for file in list_model_files(lake) if "league=south" not in str(file)
        ):
            # Corrupt the file so that any later read fails.
            file.write_bytes(b"not parquet")
        return rebuilt_slices

    monkeypatch.setattr(
        incremental, "update_models", update_and_corrupt_unchanged_slices
    )
    assert collect_sorted_rows(
        update_and_report(loaded).filter("model = 'team_matches'").drop("model")
    ) == [
        ("", "2023", False, 2, 2, 3),
        (*EARLIER, False, 2, 2, 3),
        (*NORTH, False, 4, 4, 6),
        (*SOUTH, True, 2, 2, 2),
    ]


def test_report_counts_duplicate_and_empty_rows_in_rebuilt_and_unchanged_models(lake):
    def update_and_collect_report() -> list[tuple]:
        return collect_sorted_rows(
            update_and_report(lake).filter("model IN ('stage_lineups', 'team_matches')")
        )

    write_raw_partitions(
        lake, "matches", make_raw_match(NORTH), make_raw_match(NORTH), {"league": ""}
    )
    assert update_and_collect_report() == [
        ("team_matches", "", "2023", True, 0, 2, 0),
        ("team_matches", *NORTH, True, 0, 4, 6),
    ]
    unchanged_rows = [
        ("team_matches", "", "2023", False, 2, 2, 0),
        ("team_matches", *NORTH, False, 4, 4, 6),
    ]
    write_raw_partitions(lake, "lineups", {}, {})
    assert update_and_collect_report() == [
        ("stage_lineups", *NORTH, True, 0, 2, None),
        *unchanged_rows,
    ]
    assert update_and_collect_report() == [
        ("stage_lineups", *NORTH, False, 2, 2, None),
        *unchanged_rows,
    ]


def test_report_counts_staging_rows_from_parquet_footers_once_partitioned_by_slice(
    lake, monkeypatch
):
    count_dfs = []

    def spy_row_counts(tables):
        count_dfs.append(row_counts(tables))
        return count_dfs[-1]

    monkeypatch.setattr(incremental, "row_counts", spy_row_counts)
    write_raw_partitions(
        lake,
        "lineups",
        {},
        {},
        {"league": ""},
        {"league": "a/b=c", "season": "007"},
        {"season": ""},
    )
    warehouse.build_models(lake)
    expected = [
        ("", "2023", 1, 1),
        ("a/b=c", "007", 1, 1),
        ("north", "", 1, 1),
        (*NORTH, 2, 2),
    ]
    for is_rebuilt in (True, False):
        report_df = update_and_report(lake)
        assert (
            collect_sorted_rows(
                report_df, "league", "season", "rows_before", "rows_after"
            )
            == expected
        )
        assert set(
            collect_sorted_rows(report_df, "model", "rebuilt", "points_after")
        ) == {("stage_lineups", is_rebuilt, None)}
    assert (
        "PushedAggregation: [COUNT(*)]"
        in count_dfs[-1]._jdf.queryExecution().executedPlan().toString()
    )
    assert all(
        "points" not in lake.read(name).columns
        for name, model in MODELS.items()
        if model.layer == "staging"
    )


def test_clone_session_inherits_config_and_applies_overrides_without_changing_parent(
    spark, configure
):
    inherited_key = "spark.sql.files.maxPartitionBytes"
    overridden_key = "spark.sql.parquet.aggregatePushdown"
    configure({inherited_key: "12345"})
    session = clone_session(spark, {overridden_key: "true"})
    assert (session.conf.get(inherited_key), session.conf.get(overridden_key)) == (
        "12345",
        "true",
    )
    assert spark.conf.get(overridden_key) == "false"


def test_team_marts_share_one_scan_and_handle_null_and_duplicate_rows(
    lake, monkeypatch
):
    marts = ("league_standings", "tactical_analysis", "team_comparison")
    original_write = PartitionedTable._write
    materialize_calls, input_files_by_model = [], {}

    def spy_write(self, df, *args):
        input_files_by_model[Path(self.path).name] = df.inputFiles()
        original_write(self, df, *args)

    def spy_materialize(df):
        materialize_calls.append(df)
        return materialize(df)

    monkeypatch.setattr(PartitionedTable, "_write", spy_write)
    monkeypatch.setattr(incremental, "materialize", spy_materialize, raising=False)
    match_with_metrics = make_raw_match(NORTH, 2) | {
        "home_xg": 1.5,
        "away_xg": 0.25,
        "home_ppda": 8.0,
        "away_ppda": 12.5,
    }
    write_raw_partitions(
        lake,
        "matches",
        match_with_metrics,
        match_with_metrics,
        make_raw_match(NORTH) | {"home_team": None},
        make_raw_match(SOUTH),
        {"league": ""},
    )
    update_models(lake)
    assert [input_files_by_model[name] for name in marts] == [[], [], []] and len(
        materialize_calls
    ) == 1

    for name, key in zip(marts, (NORTH, SOUTH, SOUTH)):
        lake.model(name, by_slice=True).retire_partitions([key])
    update_models(lake)
    assert len(materialize_calls) == 3
    for name in marts:
        assert_same_rows(
            lake.read(name).collect(), recompute_model(lake, name).collect()
        )


def test_interrupted_update_recovers_even_if_source_rows_are_reverted(
    loaded, monkeypatch
):
    update_models(loaded)
    original_retire = PartitionedTable.retire_partitions

    def interrupt_update_after_write(name: str) -> None:
        def retire_or_fail(self, partitions):
            if self.path.endswith(f"/{name}"):
                raise RuntimeError("stopped")
            original_retire(self, partitions)

        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patched.setattr(PartitionedTable, "retire_partitions", retire_or_fail)
            update_models(loaded)

    write_raw_partitions(loaded, "matches", make_raw_match(SOUTH, 0))
    for name in ("stage_matches", "team_matches", "head_to_head_pairs"):
        interrupt_update_after_write(name)
    write_raw_partitions(loaded, "matches", make_raw_match(SOUTH))
    assert {
        name for name, slices in update_models(loaded).items() if slices
    } == MATCH_DEPENDENT_MODELS - {"head_to_head"}
    assert_matches_full_build(loaded)


def test_overwritten_model_or_corrupt_digest_file_triggers_full_rebuild(loaded):
    assert cli.main(["update", "--lake", loaded.root]) == 0
    loaded.model("league_standings").replace_all(
        table(loaded.spark, "league_standings", [{"league": "stray"}])
    )
    filesystem.write_bytes(
        loaded.spark, f"{loaded.model('team_matches').path}/_digests.json", b'[["no'
    )
    rebuilt_counts = {
        name: len(slices) for name, slices in update_models(loaded).items() if slices
    }
    assert rebuilt_counts == {"league_standings": 5, "team_matches": 4}
    assert_matches_full_build(loaded)


def test_update_repairs_only_missing_or_overwritten_slices(loaded, capsys):
    update_models(loaded)
    loaded.model("team_matches", by_slice=True).retire_partitions([SOUTH])
    unexpected_df = table(
        loaded.spark, "league_standings", [{"team": "stray"}, {"league": "stray"}]
    )
    loaded.model("league_standings", by_slice=True).replace_partitions(unexpected_df)
    assert cli.main(["update", "--dry-run", "--lake", loaded.root]) == 0
    assert capsys.readouterr().out.count("damaged") == 2
    repaired_slices = {
        name: slices for name, slices in update_models(loaded).items() if slices
    }
    assert repaired_slices == {
        "team_matches": {SOUTH},
        "league_standings": {NORTH, ("stray", "2023")},
    }
    assert_matches_full_build(loaded)


def test_version_bump_rebuilds_model_and_downstream_models(loaded, monkeypatch):
    update_models(loaded)
    old_model = MODELS["head_to_head_pairs"]
    new_model = replace(
        old_model,
        build=partial(old_model.build, count_once=True),
        version=old_model.version + 1,
    )
    monkeypatch.setitem(MODELS, "head_to_head_pairs", new_model)
    rebuilt_counts = {
        name: len(slices) for name, slices in update_models(loaded).items() if slices
    }
    assert rebuilt_counts == {"head_to_head_pairs": 4, "head_to_head": 4}
    assert_matches_full_build(loaded)


def test_write_time_checks_match_post_write_checks_without_full_rescan(loaded):
    write_raw_partitions(
        loaded,
        "matches",
        make_raw_match(SOUTH) | {"home_xg": -1.0, "away_team": None},
        make_raw_match(SOUTH) | {"date": None},
    )
    observer, models_read = WriteObserver(), []
    warehouse.build_models(loaded, observer)

    class LakeSpy:
        def read(self, name):
            models_read.append(name)
            return loaded.read(name)

    (observed_df, passed), (scanned_df, _) = observer.results(LakeSpy()), run_checks(
        loaded
    )
    assert (
        collect_sorted_rows(observed_df) == collect_sorted_rows(scanned_df)
        and observed_df.filter("NOT passed").count() == 4
        and not passed
    )
    assert models_read == ["team_matches"]
    assert observer.row_counts() == {name: loaded.read(name).count() for name in MODELS}
    assert observer.row_counts()["stage_lineups"] == 0


def test_bucketed_marts_join_without_shuffle_after_catalog_reset(
    spark, sample_feeds, configure, tmp_path
):
    mart_names = ("player_performance", "league_standings")
    output_dir = str(tmp_path / "it's bucketed")
    live_models = LiveModels(LandingZone(spark, sample_feeds)).materialized(*mart_names)
    write_bucketed(live_models, output_dir, mart_names, buckets=3)
    for catalog_table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {catalog_table.name}")
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unbucketed_dfs, bucketed_dfs = (
        [source.read(name) for name in mart_names]
        for source in (live_models, BucketedMarts(spark, output_dir))
    )
    assert [len(mart_df.inputFiles()) for mart_df in bucketed_dfs] == [3, 3]

    def get_join_subplan(df) -> str:
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("SortMergeJoin")[2]
        )

    leagues = [
        name for (name,) in unbucketed_dfs[1].select("league").distinct().collect()
    ]
    top_xg = partial(players.top_xg_on_winning_teams, leagues=leagues)
    analyses = [
        (players.team_shares(*unbucketed_dfs), players.team_shares(*bucketed_dfs)),
        (
            players.top_scorer_share(*unbucketed_dfs),
            players.top_scorer_share(*bucketed_dfs),
        ),
        (top_xg(*unbucketed_dfs), top_xg(*bucketed_dfs, bucketed=True)),
    ]
    for expected_df, actual_df in analyses:
        assert "Bucketed: true" in get_join_subplan(
            actual_df
        ) and "Exchange" not in get_join_subplan(actual_df)
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
    with pytest.raises(ValueError, match="in use"):
        write_bucketed(live_models, output_dir, mart_names)
    with pytest.raises(FileNotFoundError, match="team_comparison"):
        BucketedMarts(spark, output_dir).read("team_comparison")
