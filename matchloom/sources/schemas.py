"""Schemas for the source feeds and all stored tables, in column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from matchloom.functions.numbers import finite
from matchloom.scope import PLAYER_SEASON_KEY, SLICE_KEY, TEAM_SEASON_KEY

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_POINT = ArrayType(_DOUBLE)


def _build_schema(*field_groups: tuple) -> StructType:
    """Build a schema from `(data_type, *column_names)` tuples."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, *names in field_groups
            for name in names
        ]
    )


_MATCH_MEASURES = (
    "home_xg",
    "away_xg",
    "home_ppda",
    "away_ppda",
    "home_np_xg",
    "away_np_xg",
)
PLAYER_XG_MEASURES = ("xg", "xa", "xg_chain", "xg_buildup")
LINEUP_NUMERIC_COLUMNS = (
    "formation_place",
    "sub_in",
    "sub_out",
    "shots_on_target",
    "fouls_committed",
    "fouls_suffered",
    "offsides",
    "saves",
    "goals_conceded",
    "shots_faced",
    "goal_assists",
)

_MATCH_FEED_SCHEMA = _build_schema(
    (_TIMESTAMP, "kickoff"),
    (_STRING, "home_team", "away_team"),
    (_LONG, "home_goals", "away_goals"),
    (_DOUBLE, *_MATCH_MEASURES),
    (_LONG, "home_deep", "away_deep"),
    (_STRING, *SLICE_KEY),
    (_TIMESTAMP, "fetched_at"),
)

FEED_SCHEMAS = {
    "match_feed": _MATCH_FEED_SCHEMA,
    "match_refetch": _MATCH_FEED_SCHEMA,
    "match_lines": _build_schema(
        (_LONG, "line_id"), (_STRING, "file_name", "body", *SLICE_KEY)
    ),
    "player_feed": _build_schema(
        (_STRING, "game", "player", "team", "player_position"),
        (
            _LONG,
            "position_id",
            "minutes_played",
            "goals",
            "assists",
            "shots",
            "key_passes",
        ),
        (_LONG, "yellow_cards", "red_cards", "own_goals"),
        (_DOUBLE, *PLAYER_XG_MEASURES),
        (_STRING, *SLICE_KEY),
    ),
    "lineup_feed": _build_schema(
        (_STRING, "game", "player", "team", "player_position"),
        (_BOOLEAN, "is_home"),
        (_STRING, *LINEUP_NUMERIC_COLUMNS, *SLICE_KEY),
    ),
    "event_feed": _build_schema(
        (_LONG, "event_id", "match_id"),
        (_INT, "match_period", "match_minute", "match_second"),
        (_STRING, "event_type", "team", "player"),
        (_BOOLEAN, "under_pressure", "counterpress"),
        (_POINT, "start_location", "carry_end_location"),
        (_DOUBLE, "pass_length"),
        (_STRING, "tactics", *SLICE_KEY),
        (_TIMESTAMP, "received_at"),
    ),
    "match_list": _build_schema(
        (_LONG, "match_id"),
        (_STRING, "match_date", "home_team", "away_team"),
        (_LONG, "competition_id", "season_id"),
    ),
    "club_ratings": _build_schema(
        (_STRING, "team"), (_DOUBLE, "elo"), (_DATE, "valid_from")
    ),
    "team_aliases": _build_schema((_STRING, "alias_name", "canonical_name")),
    "leagues": _build_schema(
        (_STRING, "league", "competition_name"),
        (_INT, "load_order"),
        (_BOOLEAN, "featured"),
        (_STRING, "showcase_team"),
    ),
    "event_coverage": _build_schema(
        (_STRING, *SLICE_KEY), (_LONG, "competition_id", "season_id")
    ),
    "competitions": _build_schema(
        (_LONG, "competition_id", "season_id"),
        (_STRING, "competition_name", "season_name"),
    ),
}

# Conformed table schemas, shared by the bronze and raw layers.
RAW_SCHEMAS = {
    "matches": _build_schema(
        (_STRING, "date", "home_team", "away_team"),
        (_LONG, "home_score", "away_score"),
        (_DOUBLE, *_MATCH_MEASURES),
        (_LONG, "home_deep_completions", "away_deep_completions"),
        (_STRING, *SLICE_KEY),
    ),
    "player_stats": _build_schema(
        (_STRING, "player_name", "team"),
        (_LONG, "minutes", "goals", "assists", "shots"),
        (_DOUBLE, *PLAYER_XG_MEASURES),
        (_LONG, "key_passes", "yellow_card", "red_card", "own_goals"),
        (_STRING, "position"),
        (_LONG, "position_id"),
        (_STRING, *SLICE_KEY),
    ),
    "lineups": _build_schema(
        (_STRING, "player_name", "team"),
        (_BOOLEAN, "is_home"),
        (_STRING, "position"),
        (_LONG, *LINEUP_NUMERIC_COLUMNS),
        (_STRING, *SLICE_KEY),
    ),
    "events": FEED_SCHEMAS["event_feed"],
}

_TEAM_MATCHES_SCHEMA = _build_schema(
    (_DATE, "match_date"),
    (_STRING, "team", "opponent"),
    (_BOOLEAN, "is_home"),
    (_LONG, "goals_scored", "goals_conceded"),
    (
        _DOUBLE,
        "xg_for",
        "xg_against",
        "np_xg_for",
        "np_xg_against",
        "ppda",
        "opponent_ppda",
    ),
    (_LONG, "deep_completions", "opponent_deep_completions"),
    (_STRING, "match_result"),
    (_LONG, "points"),
    (_DOUBLE, "xg_diff"),
    (_LONG, "score_diff"),
    (_STRING, *SLICE_KEY),
)
_TEAM_RECORD_FIELDS = (
    (_STRING, *TEAM_SEASON_KEY),
    (_LONG, "matches_played", "wins", "draws", "losses", "points"),
    (_LONG, "goals_for", "goals_against", "goal_difference"),
    (_DOUBLE, "total_xg_for", "total_xg_against"),
)
_PAIR_RECORD_FIELDS = (
    (_STRING, "team_a", "team_b", *SLICE_KEY),
    (
        _LONG,
        "matches_played",
        "team_a_wins",
        "draws",
        "team_b_wins",
        "team_a_goals",
        "team_b_goals",
    ),
)

MODEL_SCHEMAS = {
    "stage_matches": _build_schema(
        (_DATE, "match_date"),
        (_STRING, "home_team", "away_team", *SLICE_KEY),
        (_LONG, "home_score", "away_score"),
        (
            _DOUBLE,
            "home_xg",
            "away_xg",
            "home_np_xg",
            "away_np_xg",
            "home_ppda",
            "away_ppda",
        ),
        (_LONG, "home_deep_completions", "away_deep_completions"),
        (_STRING, "result"),
        (_DOUBLE, "xg_diff"),
        (_LONG, "score_diff"),
    ),
    "stage_player_stats": _build_schema(
        (_STRING, *PLAYER_SEASON_KEY),
        (_LONG, "minutes", "goals", "assists", "shots"),
        (_DOUBLE, *PLAYER_XG_MEASURES),
        (_LONG, "key_passes", "yellow_card", "red_card", "own_goals"),
        (_STRING, "position"),
        (_LONG, "position_id"),
    ),
    "stage_lineups": _build_schema(
        (_STRING, *PLAYER_SEASON_KEY),
        (_BOOLEAN, "is_home"),
        (_STRING, "position"),
        (
            _LONG,
            "formation_place",
            "sub_in",
            "sub_out",
            "shots_on_target",
            "shots_faced",
        ),
        (
            _LONG,
            "fouls_committed",
            "fouls_suffered",
            "offsides",
            "saves",
            "goals_conceded",
            "goal_assists",
        ),
    ),
    "team_matches": _TEAM_MATCHES_SCHEMA,
    "winning_matches": _TEAM_MATCHES_SCHEMA,
    "head_to_head_pairs": _build_schema(
        *_PAIR_RECORD_FIELDS, (_DOUBLE, "team_a_avg_xg", "team_b_avg_xg")
    ),
    "league_standings": _build_schema(
        *_TEAM_RECORD_FIELDS,
        (
            _DOUBLE,
            "total_xg_difference",
            "avg_ppda",
            "avg_deep_completions",
            "win_rate",
        ),
    ),
    "winning_profiles": _build_schema(
        (_STRING, *SLICE_KEY, "match_result"),
        (_BOOLEAN, "is_home"),
        (_LONG, "matches"),
        (
            _DOUBLE,
            "avg_goals_scored",
            "avg_goals_conceded",
            "avg_xg_for",
            "avg_xg_against",
            "avg_xg_diff",
        ),
        (
            _DOUBLE,
            "avg_np_xg_for",
            "avg_np_xg_against",
            "avg_ppda",
            "avg_opponent_ppda",
            "avg_ppda_diff",
        ),
        (
            _DOUBLE,
            "avg_deep_completions",
            "avg_opponent_deep_completions",
            "stddev_xg_for",
            "stddev_ppda",
        ),
    ),
    "player_performance": _build_schema(
        (_STRING, *PLAYER_SEASON_KEY),
        (_LONG, "match_appearances", "total_minutes", "total_goals", "total_assists"),
        (_LONG, "total_own_goals", "total_shots"),
        (
            _DOUBLE,
            "total_xg",
            "total_xa",
            "total_xg_chain",
            "total_xg_buildup",
            "xg_per_90",
            "goals_per_90",
        ),
        (_LONG, "total_key_passes", "total_yellow_cards", "total_red_cards"),
        (_STRING, "primary_position"),
    ),
    "tactical_analysis": _build_schema(
        (_STRING, *TEAM_SEASON_KEY),
        (_LONG, "matches_played"),
        (
            _DOUBLE,
            "avg_ppda",
            "best_ppda",
            "worst_ppda",
            "ppda_consistency",
            "avg_opponent_ppda",
        ),
        (
            _DOUBLE,
            "avg_deep_completions",
            "total_deep_completions",
            "avg_xg_for",
            "avg_np_xg_for",
        ),
        (_LONG, "wins"),
        (_DOUBLE, "win_rate"),
    ),
    "team_comparison": _build_schema(
        *_TEAM_RECORD_FIELDS,
        (
            _DOUBLE,
            "avg_xg_for",
            "avg_xg_against",
            "avg_ppda",
            "avg_deep_completions",
            "win_rate",
        ),
        (_DOUBLE, "xg_for_z", "ppda_z", "deep_completions_z"),
    ),
    "head_to_head": _build_schema(
        *_PAIR_RECORD_FIELDS,
        (_LONG, "team_a_goal_difference"),
        (
            _DOUBLE,
            "team_a_avg_xg",
            "team_b_avg_xg",
            "team_a_win_rate",
            "team_b_win_rate",
        ),
    ),
}

# Primary key columns for each of the six marts.
MART_KEYS = {
    "league_standings": TEAM_SEASON_KEY,
    "winning_profiles": (*SLICE_KEY, "match_result", "is_home"),
    "player_performance": PLAYER_SEASON_KEY,
    "tactical_analysis": TEAM_SEASON_KEY,
    "team_comparison": TEAM_SEASON_KEY,
    "head_to_head": ("team_a", "team_b", *SLICE_KEY),
}

_FIXTURE_FIELDS = (
    (_STRING, *SLICE_KEY),
    (_DATE, "match_date"),
    (_STRING, "home_team", "away_team"),
)
_EVENT_WINDOW_FIELDS = (
    (_STRING, "match_run"),
    (_LONG, "match_id"),
    (_STRING, "team"),
    (_INT, "match_period", "window_start"),
    (_LONG, "event_count", "pressures", "under_pressure_passes", "progressive_carries"),
)

# Tables maintained by the streaming jobs.
STREAM_SCHEMAS = {
    "fixtures": _build_schema(
        *_FIXTURE_FIELDS,
        (_LONG, "home_score", "away_score"),
        (_DOUBLE, "home_xg", "away_xg"),
        (_TIMESTAMP, "fetched_at"),
        (_STRING, "match_month", "shard"),
    ),
    "links": _build_schema(*_FIXTURE_FIELDS),
    "standings": _build_schema(
        (_STRING, "spelling", *TEAM_SEASON_KEY),
        (
            _LONG,
            "matches_played",
            "wins",
            "draws",
            "losses",
            "points",
            "goals_for",
            "goals_against",
        ),
        (_DOUBLE, "total_xg_for"),
    ),
    "event_windows": _build_schema(*_EVENT_WINDOW_FIELDS),
    "event_ledger": _build_schema(*_EVENT_WINDOW_FIELDS, (_LONG, "id_block")),
}

# Ingestion result for each fetched file. The counts, slices and `ends_in_line` describe the stored version.
FETCH_REPORT_SCHEMA = _build_schema(
    (_STRING, "file", "status", "error", "file_format"),
    (_LONG, "loaded_rows", "quarantined_rows"),
    (ArrayType(_STRING), "absent_columns", "unknown_columns"),
    (ArrayType(_build_schema((_STRING, *SLICE_KEY))), "slices"),
    (_LONG, "size", "modified"),
    (BooleanType(), "ends_in_line"),
)
QUARANTINE_SCHEMA = _build_schema(
    (_STRING, "source_file", "reason"),
    (ArrayType(_STRING), "bad_columns"),
    (_STRING, "landed", "shard"),
)


def with_string_columns(schema: StructType, *names: str) -> StructType:
    """Return `schema` with the given string columns appended."""
    return StructType(schema.fields + _build_schema((_STRING, *names)).fields)


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots and backticks in `name` are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`.

    Names are matched case-insensitively. Extra columns are dropped and missing ones become typed nulls.
    Only league and season are required, because a row cannot be stored without them.
    """
    if df.schema == schema:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    if missing := [
        name for name in SLICE_KEY if name in schema.names and name not in source_fields
    ]:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")

    def align_column(name: str, data_type: DataType) -> Column:
        return (
            cast_column(source_fields[name], data_type)
            if name in source_fields
            else F.lit(None).cast(data_type)
        )

    return df.select(
        *(
            align_column(field.name, field.dataType).alias(field.name)
            for field in schema
        )
    )


def cast_column(field: StructField, data_type: DataType, strict: bool = True) -> Column:
    """Cast a source column to `data_type`, parsing strings as JSON for array types.

    Invalid values raise an error if `strict` is set and become null otherwise.
    """
    column = quoted(field.name)
    if field.dataType == data_type:
        return column
    if field.dataType == _STRING:
        column = F.nullif(column, F.lit(""))
        if isinstance(data_type, ArrayType):
            return F.from_json(
                column, data_type, {"mode": "FAILFAST" if strict else "PERMISSIVE"}
            )
    return column.cast(data_type) if strict else column.try_cast(data_type)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, data_type in df.dtypes if data_type == "double"}
    )
