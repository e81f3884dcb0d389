"""Parse landed JSON Lines match files whose schema drifts from file to file.

Spark's JSON reader does not fit here: it accepts quoted numbers and trailing text after the object, and it
matches keys case-sensitively. Each line is therefore parsed as a variant, which is strict and preserves the
JSON type of every value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import try_parse_date
from matchloom.models.teams import canonicalize_teams
from matchloom.sources.schemas import RAW_SCHEMAS, nan_to_null

_SIDE_KEY_TYPES = {
    "team": "string",
    "goals": "bigint",
    "xg": "double",
    "ppda": "double",
    "np_xg": "double",
    "deep": "bigint",
    "deep_completions": "bigint",
}
# Unified schema for all files: maps each known key, in lowercase, to its data type.
_KEY_TYPES = {"date": "string"} | {
    f"{side}_{key}": data_type
    for side in ("home", "away")
    for key, data_type in _SIDE_KEY_TYPES.items()
}
# The variant types accepted for each target data type.
_ACCEPTED_VARIANT_TYPES = {
    "string": ["VOID", "STRING"],
    "bigint": ["VOID", "BIGINT"],
    "double": ["VOID", "BIGINT", "DECIMAL", "DOUBLE"],
}


def with_json_object(lines: DataFrame) -> DataFrame:
    """Add `object` (a map of variants) and its lowercase `keys`; null unless the body is exactly one JSON object.

    The parser stops after the first value. To detect trailing content, the body is wrapped in an array
    that ends with a sentinel. The sentinel is the body's own hash, so the body cannot spoof it.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = (F.size("items") == 2) & (
        F.get("items", 1).cast("string") == sentinel
    )
    return (
        lines.withColumn("items", wrapped.try_cast("array<variant>"))
        .withColumn(
            "object",
            F.when(is_single_value, F.get("items", 0).try_cast("map<string,variant>")),
        )
        .withColumn("keys", F.transform(F.map_keys("object"), lambda key: F.lower(key)))
    )


def _with_known_values(lines: DataFrame) -> DataFrame:
    """Add `known`, an array with one value per `_KEY_TYPES` key; null unless the body is exactly one JSON object."""

    def get_value(key: Column) -> Column:
        return F.get(
            F.map_values("object"), F.array_position("keys", key).cast("int") - 1
        )

    known_values = F.when(
        F.isnotnull("keys"), F.transform(F.lit(list(_KEY_TYPES)), get_value)
    )
    return with_json_object(lines).withColumn("known", known_values)


def _known_value(key: str) -> Column:
    return F.get("known", list(_KEY_TYPES).index(key))


def _is_valid() -> Column:
    """Check that the body is a JSON object, all known keys have accepted types and the date, if present, is valid."""

    def has_valid_type(value: Column, accepted: Column) -> Column:
        return value.isNull() | F.array_contains(
            accepted, F.substring_index(F.schema_of_variant(value), "(", 1)
        )

    type_checks = F.zip_with(
        "known",
        F.lit([_ACCEPTED_VARIANT_TYPES[dtype] for dtype in _KEY_TYPES.values()]),
        has_valid_type,
    )
    date_str = F.substring(_known_value("date").cast("string"), 1, 10)
    return (
        F.isnotnull("known")
        & F.array_min(type_checks)
        & (date_str.isNull() | try_parse_date(date_str).isNotNull())
    )


def parse_match_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per line: `status` 'ok' with the raw match columns, or 'rejected' with its file name and body."""
    is_valid = F.col("valid")
    validation_cols = {
        "status": F.when(is_valid, "ok").otherwise("rejected"),
        "known": F.when(
            is_valid, F.transform("known", lambda value: value.cast("string"))
        ),
        "body": F.when(~is_valid, F.col("body")),
    }
    validated = (
        _with_known_values(lines)
        .withColumn("valid", _is_valid())
        .withColumns(validation_cols)
    )

    typed_cols = {
        key: _known_value(key).cast(data_type) for key, data_type in _KEY_TYPES.items()
    }
    typed_cols["date"] = F.substring(typed_cols["date"], 1, 10)
    for side in ("home", "away"):
        typed_cols[f"{side}_score"] = typed_cols[f"{side}_goals"]
        typed_cols[f"{side}_deep_completions"] = F.coalesce(
            typed_cols[f"{side}_deep"], typed_cols[f"{side}_deep_completions"]
        )
    parsed = validated.withColumns(typed_cols).select(
        "line_id", "status", *RAW_SCHEMAS["matches"].names, "file_name", "body"
    )
    return canonicalize_teams(nan_to_null(parsed), aliases, "home_team", "away_team")
