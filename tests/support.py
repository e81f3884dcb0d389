"""Helpers for building small inputs and for comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matchloom.session import create_small_df
from matchloom.sources.feeds import LandingZone
from matchloom.sources.schemas import FEED_SCHEMAS, MODEL_SCHEMAS, RAW_SCHEMAS

SCHEMAS = FEED_SCHEMAS | RAW_SCHEMAS | MODEL_SCHEMAS
DEFAULTS = {
    "league": "north",
    "season": "2023",
    "fetched_at": datetime(2024, 6, 1),
    "received_at": datetime(2024, 6, 1),
}


def get_test_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _fill_defaults(name: str, rows: Iterable[Mapping]) -> list[dict]:
    columns = SCHEMAS[name].names
    rows = list(rows)
    assert all(
        set(row) <= set(columns) for row in rows
    ), f"a row has a column that {name} lacks"
    return [
        {column: row.get(column, DEFAULTS.get(column)) for column in columns}
        for row in rows
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Build a feed, raw or model DataFrame from partial rows, filling omitted columns with `DEFAULTS` or null."""
    return create_small_df(
        spark,
        [tuple(row.values()) for row in _fill_defaults(name, rows)],
        SCHEMAS[name],
    )


def write_feed_file(landing_dir: Path, feed: str, rows: Iterable[Mapping]) -> None:
    """Append the rows to a feed as a new Parquet part file."""
    feed_dir = landing_dir / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        _fill_defaults(feed, rows), to_arrow_schema(FEED_SCHEMAS[feed])
    )
    pq.write_table(
        arrow_table, feed_dir / f"part-{len(list(feed_dir.iterdir())):03}.parquet"
    )


def make_landing_zone(
    spark: SparkSession, landing_dir: Path, **feeds: Iterable[Mapping]
) -> LandingZone:
    """Create a landing zone with the given rows per feed. All other feeds are empty."""
    for feed in FEED_SCHEMAS:
        write_feed_file(landing_dir, feed, feeds.get(feed, ()))
    return LandingZone(spark, str(landing_dir))


def match(
    day: str | None,
    home: str | None,
    away: str | None,
    score: Sequence = (None, None),
    **overrides,
) -> dict:
    """Build a row of the match feed."""
    kickoff = day and datetime.fromisoformat(f"{day} 20:45")
    team_fields = {
        "home_team": home,
        "away_team": away,
        "home_goals": score[0],
        "away_goals": score[1],
    }
    return {"kickoff": kickoff, **team_fields, **overrides}


def league(name: str, load_order: int = 1, **overrides) -> dict:
    """Build a row of the leagues table."""
    defaults = {
        "competition_name": name.title(),
        "featured": True,
        "showcase_team": "Ash",
    }
    return {"league": name, "load_order": load_order, **defaults, **overrides}


def list_data_files(directory: str) -> set[Path]:
    """List Parquet files recursively. Spark names every file uniquely, so comparing listings detects rewrites."""
    return set(Path(directory).rglob("*.parquet"))


def _sort_key(row: Sequence) -> list:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return [
        non_float_keys,
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within `tolerance`."""

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return type(left) is type(right) and left == right

    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(landing_dir: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the feeds in `landing_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            path = Path(landing_dir) / f"{feed}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(feed)
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(
    result_df: DataFrame, landing_dir: str | Path, query: str
) -> None:
    """Assert that the Spark result has the same columns and rows as the DuckDB query."""
    columns, rows = run_sql(landing_dir, query)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)
