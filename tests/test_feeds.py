"""Tests for reading landing zone files in every format and handling schema drift in match files."""

import json
import math
from datetime import datetime
from itertools import combinations_with_replacement

import pyarrow as pa
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchloom.models.match_lines import parse_match_lines
from matchloom.models.teams import canonicalize_teams
from matchloom.quality.profiling import column_audit
from matchloom.scope import SLICE_KEY
from matchloom.session import create_small_df
from matchloom.sources.feeds import LandingZone
from matchloom.sources.formats import FILE_FORMATS
from matchloom.sources.schemas import FEED_SCHEMAS, RAW_SCHEMAS
from matchloom.storage.loading import load_match_lines
from matchloom.streaming.matches import LiveStandings
from tests.support import write_feed_file, league, match, collect_sorted_rows, table


@pytest.mark.parametrize(
    ("feed", "file_format"),
    [
        ("player_feed", "json"),
        ("player_feed", "csv"),
        ("lineup_feed", "json"),
        ("lineup_feed", "csv"),
        ("match_feed", "csv"),
        ("event_feed", "json"),
    ],
)
def test_feed_reads_identically_across_formats(
    spark, tiny_feeds, tmp_path, feed, file_format
):
    original_df = LandingZone(spark, tiny_feeds).read(feed)
    drifted_df = original_df.select(
        *(F.col(name).alias(name.upper()) for name in reversed(original_df.columns)),
        F.lit(1),
    )
    write_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    drifted_df.write.save(
        str(tmp_path / f"{feed}.{file_format}"), file_format, **write_options
    )
    round_trip_df = LandingZone(spark, str(tmp_path)).read(feed)
    assert round_trip_df.dtypes == original_df.dtypes
    assert sorted(map(repr, round_trip_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


@pytest.mark.parametrize(
    ("file_name", "content"),
    [
        (
            "lineup_feed.csv",
            "Sub_In,league,season\n67.0,north,2023\nstart,north,2023\n",
        ),
        (
            "lineup_feed.json",
            '{"Sub_In": 67.0, "league": "north", "season": 2023}\n\n'
            '{"sub_in": "start", "is_home": NaN, "league": "north", "season": "2023"}\n',
        ),
    ],
)
def test_reads_lineup_numbers_as_strings_and_missing_columns_as_null(
    spark, tmp_path, file_name, content
):
    (tmp_path / file_name).write_text(content)
    lineups_df = LandingZone(spark, str(tmp_path)).read("lineup_feed")
    assert (
        lineups_df.schema.simpleString() == FEED_SCHEMAS["lineup_feed"].simpleString()
    )
    assert collect_sorted_rows(lineups_df, "sub_in", "season", "is_home") == [
        ("67.0", "2023", None),
        ("start", "2023", None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_reads_feed_partitioned_by_slice(spark, tmp_path, file_format):
    matches_df = table(
        spark, "match_feed", [match("2023-08-12", "Ash", "Birch", (1, 0))]
    )
    matches_df.write.save(
        str(tmp_path / f"match_feed.{file_format}"),
        file_format,
        partitionBy=SLICE_KEY,
        header=True,
    )
    write_feed_file(tmp_path, "team_aliases", [])
    landing = LandingZone(spark, str(tmp_path))
    assert landing.read("match_feed").collect() == matches_df.collect()
    assert collect_sorted_rows(landing.read_as_landed("match_feed"), *SLICE_KEY) == [
        ("north", "2023")
    ]
    standings_df = LiveStandings(landing, str(tmp_path / "job")).catch_up()
    assert collect_sorted_rows(standings_df, "team", *SLICE_KEY) == [
        ("ash", "north", "2023"),
        ("birch", "north", "2023"),
    ]


SCHEMA_DRIFT_FETCHES = [
    {"player": "Al Oak", "team": "Ash", "league": "north", "season": "2022"},
    {
        "SEASON": "2023",
        "League": "north",
        "Venue": "Park",
        "SAVES": "3",
        "TEAM": 'B, "c"',
        "Player": "Bo Elm",
    },
]


def write_fetch(path, row: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if path.suffix == ".json":
        path.write_text(json.dumps(row))
    else:
        (pq.write_table if path.suffix == ".parquet" else arrow_csv.write_csv)(
            pa.Table.from_pylist([row]), path
        )


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize(
    "file_formats", list(combinations_with_replacement(FILE_FORMATS, 2)), ids="+".join
)
def test_reads_and_audits_all_files_despite_schema_drift(
    spark, tmp_path, file_formats, order
):
    for i, (file_format, row) in enumerate(
        zip(file_formats, SCHEMA_DRIFT_FETCHES[::order])
    ):
        write_fetch(
            tmp_path / f"lineup_feed.{file_format}" / f"fetch [{i}].{file_format}", row
        )
    landing = LandingZone(spark, str(tmp_path))
    expected = [("Al Oak", "Ash", None, "2022"), ("Bo Elm", 'B, "c"', "3", "2023")]
    assert (
        collect_sorted_rows(
            landing.read("lineup_feed"), "player", "team", "saves", "season"
        )
        == expected
    )
    landed_df = landing.read_as_landed("lineup_feed")
    assert sorted(landed_df.columns) == [
        "league",
        "player",
        "saves",
        "season",
        "team",
        "venue",
    ]
    assert collect_sorted_rows(
        column_audit(landed_df, ["saves", "offsides"]).drop("league")
    ) == [
        ("2022", "offsides", False, None),
        ("2022", "saves", True, 100.0),
        ("2023", "offsides", False, None),
        ("2023", "saves", True, 0.0),
    ]


LOADED_FEEDS = [
    ("match_feed", "home_team", "home_goals"),
    ("player_feed", "team", "xg"),
    ("lineup_feed", "team", "saves"),
]


@pytest.mark.parametrize(("feed", "team", "number"), LOADED_FEEDS)
def test_quoted_newline_stays_in_one_field_regardless_of_column_pruning(
    spark, tmp_path, feed, team, number
):
    (tmp_path / f"{feed}.csv").write_text(
        f'league,season,{team},{number}\nnorth,2023,"Ash\n1",3\nsouth,2023,"",\n'
    )
    df = LandingZone(spark, str(tmp_path)).read(feed)
    assert (
        collect_sorted_rows(df, "league") == [("north",), ("south",)]
        and df.count() == 2
    )
    assert collect_sorted_rows(df.select(team, F.col(number).cast("int"))) == [
        ("", None),
        ("Ash\n1", 3),
    ]


@pytest.mark.parametrize("copies", [1, 9], ids=["few files", "many files"])
@pytest.mark.parametrize(("feed", "team", "number"), LOADED_FEEDS)
def test_reads_parquet_files_with_different_column_types(
    spark, tmp_path, feed, team, number, copies
):
    for i, value in enumerate([1, "2", 3.0, None] * copies):
        write_fetch(
            tmp_path / f"{feed}.parquet/season=2023/{i}.parquet",
            {"league": "n", team: "Ash", number: value},
        )
    landing = LandingZone(spark, str(tmp_path))
    assert landing.read(feed).schema.simpleString() == FEED_SCHEMAS[feed].simpleString()
    for df in (landing.read(feed), landing.read_as_landed(feed)):
        counts_df = df.groupBy("season", team, F.col(number).cast("double")).count()
        assert collect_sorted_rows(counts_df) == [
            ("2023", "Ash", value, copies) for value in (1.0, 2.0, 3.0, None)
        ]


@pytest.mark.parametrize("copies", [1, 12], ids=["few files", "many files"])
def test_reads_nanosecond_timestamps_at_microsecond_precision(
    spark, configure, tmp_path, copies
):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    timestamps = [
        "1969-12-31 23:59:59.999999999",
        "2023-03-26 02:30:00.000001999",
        None,
    ]
    kickoffs = pa.array(timestamps).cast(pa.timestamp("ns"))
    arrow_table = pa.table(
        {"Kickoff": kickoffs, "league": ["north"] * 3, "season": ["2023"] * 3}
    )
    arrow_table = arrow_table.append_column(
        "seen", kickoffs.cast(pa.timestamp("ns", "UTC"))
    )
    (tmp_path / "match_feed.parquet").mkdir()
    for i in range(3 * copies):
        pq.write_table(
            arrow_table.slice(i % 3, 1), tmp_path / f"match_feed.parquet/{i}.parquet"
        )
    landing = LandingZone(spark, str(tmp_path))
    actual = collect_sorted_rows(
        landing.read("match_feed").select(F.col("kickoff").cast("string"))
    )
    assert actual == [(ts and ts[:-3],) for ts in timestamps for _ in range(copies)]
    seen_micros_df = (
        landing.read_as_landed("match_feed").select(F.unix_micros("seen")).distinct()
    )
    assert collect_sorted_rows(seen_micros_df) == [
        (-1,),
        (kickoffs[1].value // 1000,),
        (None,),
    ]


@pytest.mark.parametrize(
    ("name", "is_split"), [('"Al ""Oak"", Jr"', True), ('"Al\nOak"', True)]
)
def test_large_csv_is_split_even_with_multiline_records(
    spark, configure, tmp_path, name, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "lineup_feed.csv").write_text(
        "league,season,player\n" + f"north,2023,{name}\n" * 1000
    )
    df = (
        LandingZone(spark, str(tmp_path))
        .read("lineup_feed")
        .withColumn("task", F.spark_partition_id())
    )
    [(_, row_count, task_count)] = (
        df.groupBy("player").agg(F.count("*"), F.count_distinct("task")).collect()
    )
    assert (row_count, task_count > 1) == (1000, is_split)


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="match_feed"):
        LandingZone(spark, str(tmp_path)).read("match_feed")


# Synthetic lines covering malformed JSON and schema drift.
EDGE_CASE_BODIES = [
    '{"DATE": "2024-02-29T15:00:00", "Home_Team": "Ash United", "home_goals": 2, "away_xg": 1, "home_xg": 1.5e0}',
    '{"home_deep": null, "home_deep_completions": 4, "away_deep": 5, "away_deep_completions": 6}',
    '{"report": {"home_goals": "two", "date": 7}, "home_ppda": 1e999, "away_goals": -9223372036854775808}',
    ' {"away_team": "B\\u00edrch"}\n',
    "{}",
    '{"home_goals": 2.0}',
    '{"home_goals": 2e0}',
    '{"home_goals": "2"}',
    '{"home_goals": true}',
    '{"home_goals": 9223372036854775808}',
    '{"home_deep": 1, "home_deep_completions": "1"}',
    '{"home_xg": "1.5"}',
    '{"home_xg": [1.5]}',
    '{"home_xg": NaN}',
    '{"home_team": 7}',
    '{"home_team": {"name": "Ash"}}',
    '{"date": "2023-02-29"}',
    '{"date": "2023-2-1"}',
    '{"date": ""}',
    '{"date": 20230201}',
    '{"home_goals": 02}',
    '{"home_goals": 2,}',
    "{'home_goals': 2}",
    '{"home_goals": 2',
    "{} trailing",
    "{}{}",
    "{},{}",
    "{},0] trailing",
    "[{}]",
    "null",
    '"{}"',
    "<html>try again later</html>",
    "",
    None,
]


def parse_by_hand(body: str | None) -> dict | None:
    """Parse a JSON line into raw match columns in plain Python, or return None if it must be rejected."""

    def reject_constant(constant):
        raise ValueError(constant)

    def get_typed_field(key, *types):
        value = record.get(key)
        if value is not None and (
            type(value) not in types
            or types == (int,)
            and not -(2**63) <= value < 2**63
        ):
            raise ValueError(key)
        return value

    try:
        record = {
            key.lower(): value
            for key, value in json.loads(body, parse_constant=reject_constant).items()
        }
        date_str = get_typed_field("date", str)
        if (
            date_str is not None
            and str(datetime.strptime(date_str[:10], "%Y-%m-%d").date())
            != date_str[:10]
        ):
            return None
        row = {"date": date_str and date_str[:10]}
        for side in ("home", "away"):
            row[f"{side}_team"], row[f"{side}_score"] = get_typed_field(
                f"{side}_team", str
            ), get_typed_field(f"{side}_goals", int)
            deep, deep_completions = get_typed_field(
                f"{side}_deep", int
            ), get_typed_field(f"{side}_deep_completions", int)
            row[f"{side}_deep_completions"] = deep_completions if deep is None else deep
            for metric in ("xg", "ppda", "np_xg"):
                metric_value = get_typed_field(f"{side}_{metric}", int, float)
                row[f"{side}_{metric}"] = (
                    float(metric_value)
                    if metric_value is not None and math.isfinite(metric_value)
                    else None
                )
        return row
    except (ValueError, TypeError, AttributeError):
        return None


def test_match_lines_parse_as_strict_json(spark, sample_feeds, aliases):
    bodies = EDGE_CASE_BODIES + [
        row.body
        for row in LandingZone(spark, sample_feeds).read("match_lines").collect()
    ]
    lines_df = table(
        spark,
        "match_lines",
        [{"line_id": line_id, "body": body} for line_id, body in enumerate(bodies)],
    )
    parsed_df = parse_match_lines(lines_df.repartition(2), aliases).drop(
        "file_name", "body", "league", "season"
    )

    columns = RAW_SCHEMAS["matches"].names[:-2]
    expected_rows = [
        (
            line_id,
            "ok" if row else "rejected",
            *((row or {}).get(column) for column in columns),
        )
        for line_id, row in enumerate(map(parse_by_hand, bodies))
    ]
    assert [status for _, status, *_ in expected_rows[: len(EDGE_CASE_BODIES)]].count(
        "ok"
    ) == 5
    expected_df = canonicalize_teams(
        create_small_df(spark, expected_rows, parsed_df.schema),
        aliases,
        "home_team",
        "away_team",
    )
    assert collect_sorted_rows(parsed_df) == collect_sorted_rows(expected_df)


def test_rejected_lines_are_quarantined_and_other_leagues_skipped(
    spark, aliases, tmp_path
):
    lines = [
        {"line_id": 1, "file_name": "a.jsonl", "body": '{"date": "2023-08-12"}'},
        {"line_id": 2, "file_name": "a.jsonl", "body": "cut off {"},
        {"line_id": 3, "file_name": "b.jsonl", "body": "cut off {", "league": "cup"},
    ]
    leagues_df = table(spark, "leagues", [league("north")])
    loaded_df = load_match_lines(
        table(spark, "match_lines", lines), leagues_df, aliases, str(tmp_path / "lines")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "lines" / "status=rejected"))
    assert collect_sorted_rows(loaded_df, "line_id", "status", "date") == [
        (1, "ok", "2023-08-12"),
        (2, "rejected", None),
    ]
    assert collect_sorted_rows(quarantine_df, "line_id", "file_name", "body") == [
        (2, "a.jsonl", "cut off {")
    ]
