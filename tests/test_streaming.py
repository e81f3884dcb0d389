"""Tests that streaming matches batch results regardless of arrival order, batch boundaries, duplicates and restarts."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchloom.session import create_small_df
from matchloom.sources.feeds import LandingZone
from matchloom.sql_specs import load_sql_spec
from matchloom.storage.tables import PartitionedTable
from matchloom.streaming.changes import ChangeLog
from matchloom.streaming.events import MATCHES_PER_RUN, EventWindows
from matchloom.streaming.job import STATE_STORE_DEFAULTS
from matchloom.streaming.matches import LiveStandings, MatchLinks, MatchUpsert
from tests.support import (
    assert_matches_sql,
    write_feed_file,
    make_landing_zone,
    match,
    collect_sorted_rows,
    list_data_files,
)

STREAMED_FEEDS = ("match_feed", "match_refetch", "lineup_feed", "event_feed")
JOBS = {
    "current_fixtures": MatchUpsert,
    "live_standings": LiveStandings,
    "event_windows": EventWindows,
    "linked_fixtures": MatchLinks,
}


def write_delivery(source_dir: str, target_dir, delivery_id: int) -> None:
    """Write a random 50% sample of each feed, so deliveries contain duplicate and out-of-order rows."""
    rng = np.random.default_rng(delivery_id)
    for feed in STREAMED_FEEDS:
        feed_table = pq.read_table(f"{source_dir}/{feed}.parquet")
        sample = feed_table.filter(rng.random(len(feed_table)) < 0.5)
        pq.write_table(
            sample, target_dir / f"{feed}.parquet" / f"delivery-{delivery_id}.parquet"
        )


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_batch_result(
    spark, tiny_feeds, tmp_path, monkeypatch, name
):
    feeds_dir = tmp_path / "feeds"
    aliases = pq.read_table(f"{tiny_feeds}/team_aliases.parquet").to_pylist()
    job = JOBS[name](
        make_landing_zone(spark, feeds_dir, team_aliases=aliases), str(tmp_path / "job")
    )
    write_delivery(tiny_feeds, feeds_dir, 1)
    assert_matches_sql(job.catch_up(), feeds_dir, load_sql_spec(name))

    write_delivery(tiny_feeds, feeds_dir, 2)
    if name != "linked_fixtures":
        original_replace_partitions = PartitionedTable.replace_partitions

        def write_then_fail(*args):
            original_replace_partitions(*args)
            raise RuntimeError("stopped before the batch was committed")

        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patcher.setattr(PartitionedTable, "replace_partitions", write_then_fail)
            job.catch_up()
    write_delivery(tiny_feeds, feeds_dir, 3)
    assert_matches_sql(job.catch_up(), feeds_dir, load_sql_spec(name))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_upsert_ignores_late_arriving_older_version(spark, tmp_path):
    def make_version(goals, fetch_day):
        return match(
            "2023-08-12",
            "Ash",
            "Birch",
            (goals, 0),
            fetched_at=datetime(2023, 9, fetch_day),
        )

    landing = make_landing_zone(
        spark,
        tmp_path / "feeds",
        match_feed=[make_version(None, 2), match(None, "Ash", "Birch")],
    )
    write_feed_file(tmp_path / "feeds", "match_refetch", [make_version(5, 1)])
    job = MatchUpsert(landing, str(tmp_path / "job"), files_per_batch=1)
    assert collect_sorted_rows(job.catch_up(), "home_score", "fetched_at") == [
        (None, datetime(2023, 9, 2))
    ]
    assert collect_sorted_rows(job.quarantined(), "home_team", "match_date") == [
        ("ash", None)
    ]


def test_ingests_refetch_feed_created_after_stream_start(spark, tmp_path):
    feeds_dir = tmp_path / "feeds"
    write_feed_file(feeds_dir, "team_aliases", [])
    write_feed_file(
        feeds_dir, "match_feed", [match("2023-08-12", "Ash", "Birch", (1, 0))]
    )
    job = MatchUpsert(LandingZone(spark, str(feeds_dir)), str(tmp_path / "job"))
    assert collect_sorted_rows(job.catch_up(), "home_score") == [(1,)]
    write_feed_file(
        feeds_dir,
        "match_refetch",
        [match("2023-08-12", "Ash", "Birch", (0, 0), fetched_at=datetime(2025, 1, 1))],
    )
    assert collect_sorted_rows(job.catch_up(), "home_score") == [(0,)]


def test_linked_fixture_is_emitted_once_after_match_and_both_lineups_arrive(
    spark, tmp_path
):
    def make_lineup(team):
        return {"game": "2023-08-12 Ash-Birch", "team": team}

    feeds_dir = tmp_path / "feeds"
    match_row = match("2023-08-12", "Ash", "Birch")
    landing = make_landing_zone(
        spark, feeds_dir, match_feed=[match_row], lineup_feed=[make_lineup("ASH")]
    )
    job = MatchLinks(landing, str(tmp_path / "job"))
    assert job.catch_up().isEmpty()
    for _ in range(2):
        write_feed_file(
            feeds_dir, "lineup_feed", [make_lineup("Birch"), make_lineup("Ash")]
        )
        write_feed_file(feeds_dir, "match_feed", [match_row])
        assert collect_sorted_rows(job.catch_up()) == [
            ("north", "2023", date(2023, 8, 12), "ash", "birch")
        ]


def test_ingests_matches_and_refetches_in_mixed_file_formats(spark, tmp_path):
    feeds_dir = tmp_path / "feeds"
    write_feed_file(feeds_dir, "team_aliases", [])
    write_feed_file(
        feeds_dir, "match_feed", [match("2023-08-12", "Ash", "Birch", (1, 0))]
    )
    (feeds_dir / "match_feed.csv").write_text(
        "SEASON,league,away_team,home_team,kickoff\n2023,north,Elm,Fir,2023-08-13\n"
    )
    job = MatchUpsert(LandingZone(spark, str(feeds_dir)), str(tmp_path / "job"))
    assert collect_sorted_rows(job.catch_up(), "home_team", "home_score") == [
        ("ash", 1),
        ("fir", None),
    ]
    (feeds_dir / "match_refetch.json").write_text(
        '{"kickoff": "2023-08-12T18:00:00", "home_team": "Ash", "away_team": "Birch", "home_goals": 4, '
        '"league": "north", "season": "2023", "fetched_at": "2025-01-01T00:00:00"}'
    )
    assert collect_sorted_rows(job.catch_up(), "home_team", "home_score") == [
        ("ash", 4),
        ("fir", None),
    ]


def result_of(partition_index: int, number: int) -> dict:
    return match(
        f"2023-{partition_index + 1:02}-12",
        f"home {partition_index} {number}",
        f"away {partition_index} {number}",
        (1, 0),
    )


def event_of(partition_index: int, number: int) -> dict:
    match_id = partition_index * MATCHES_PER_RUN + number
    return {
        "event_id": match_id,
        "match_id": match_id,
        "team": "Ash",
        "match_period": 1,
        "match_minute": 3,
    }


@pytest.mark.parametrize(
    ("name", "feed", "row_of"),
    [
        ("current_fixtures", "match_feed", result_of),
        ("live_standings", "match_feed", result_of),
        ("event_windows", "event_feed", event_of),
    ],
)
def test_write_amplification_stays_constant_as_history_grows(
    spark, tmp_path, name, feed, row_of
):
    feeds_dir = tmp_path / "feeds"
    job = JOBS[name](make_landing_zone(spark, feeds_dir), str(tmp_path / "job"))

    def ingest_and_count_written(rows: list[dict]) -> int:
        write_feed_file(feeds_dir, feed, rows)
        existing_files = list_data_files(job.folder)
        job.catch_up()
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(job.folder) - existing_files
        )

    ingest_and_count_written([row_of(0, number) for number in range(20)])
    baseline_count = ingest_and_count_written([row_of(0, 20)])
    ingest_and_count_written(
        [
            row_of(partition_index, number)
            for partition_index in range(1, 10)
            for number in range(20)
        ]
    )
    assert 0 < ingest_and_count_written([row_of(9, 20)]) == baseline_count
    if name == "current_fixtures":
        assert ingest_and_count_written([row_of(9, 20)]) == 0


def test_correction_rewrites_only_one_shard_of_high_volume_month(spark, tmp_path):
    feeds_dir = tmp_path / "feeds"
    landing = make_landing_zone(
        spark,
        feeds_dir,
        match_feed=[match("2023-08-12", "Ash", f"guest {n}") for n in range(400)],
    )
    MatchUpsert(landing, str(tmp_path / "job"), rows_per_shard=20).catch_up()

    write_feed_file(
        feeds_dir, "match_refetch", [match("2023-08-12", "Ash", "guest 7", (3, 0))]
    )
    restarted_job = MatchUpsert(landing, str(tmp_path / "job"))
    existing_files = list_data_files(tmp_path / "job/table")
    actual = collect_sorted_rows(restarted_job.catch_up(), "away_team", "home_score")
    assert actual == sorted((f"guest {n}", 3 if n == 7 else None) for n in range(400))
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / "job/table") - existing_files
        )
        < 40
    )


def test_change_log_reads_from_latest_snapshot(spark, tmp_path):
    batches = [
        [("a", 0), ("b", 0)],
        [("a", 1)],
        [],
        [("c", 3), ("a", None)],
        [("c", 4)],
    ]
    batch_dfs = [
        create_small_df(spark, rows, "team string, points bigint") for rows in batches
    ]
    change_log = ChangeLog(
        spark,
        str(tmp_path / "log"),
        batch_dfs[0].schema,
        ["team"],
        batches_per_snapshot=2,
    )
    assert change_log.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        change_log.append(batch_dfs[batch_id], batch_id)
    # Corrupt the change files that precede the snapshot to verify they are no longer read.
    for file in (tmp_path / "log").glob("kind=changes/batch=[0-3]/*.parquet"):
        file.write_text("expired")
    assert collect_sorted_rows(change_log.read()) == [("a", None), ("b", 0), ("c", 4)]
