"""Schema drift detection: audit the columns of each fetched match file before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.models.match_lines import with_json_object
from matchloom.quality.health import REQUIRED_COLUMNS
from matchloom.scope import SLICE_KEY
from matchloom.session import materialize

FETCH_KEY = (*SLICE_KEY, "file_name")


def fetch_schema_audit(match_lines: DataFrame, warn_pct: int = 5) -> DataFrame:
    """Return one row per fetch in `match_lines` and JSON key, covering keys that are required or in any fetch.

    `records` counts the fetch's lines that parse as one strict JSON object, and `bad_lines` counts the rest. A key
    found in no record is 'missing' if required and 'absent' otherwise. A key that is absent or null in at least
    `warn_pct` percent of records is 'warn', and all others are 'ok'. Keys are case-insensitive.
    """
    non_null_fields = F.map_filter(
        "object", lambda _, value: ~F.is_variant_null(value) & value.isNotNull()
    )
    schema_counts = (
        with_json_object(match_lines)
        .groupBy(*FETCH_KEY, "keys", F.map_keys(non_null_fields).alias("filled"))
        .count()
    )
    schema_counts = materialize(
        schema_counts.withColumn(
            "filled", F.transform("filled", lambda key: F.lower(key))
        )
    )

    required = REQUIRED_COLUMNS["match_feed"]
    # Safe to collect: the result has one name per provider column, regardless of the line count.
    column_names = {
        *required,
        *(
            key
            for (key,) in schema_counts.select(F.explode("keys")).distinct().collect()
        ),
    }
    column_name = F.col("column_name")
    is_record = F.isnotnull("keys")
    count_conditions = {
        "records": is_record,
        "bad_lines": ~is_record,
        "null_count": ~F.array_contains("filled", column_name),
    }
    audit = schema_counts.withColumn(
        "column_name", F.explode(F.lit(sorted(column_names)))
    ).groupBy(*FETCH_KEY, column_name)
    audit = audit.agg(
        column_name.isin(*required).alias("required"),
        (F.count_if(F.array_contains("keys", column_name)) > 0).alias("present"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(metric)
            for metric, condition in count_conditions.items()
        ),
    )
    absent_status = F.when(F.col("required"), "missing").otherwise("absent")
    has_high_null_rate = 100 * F.col("null_count") >= warn_pct * F.col("records")
    return audit.withColumn(
        "status",
        F.when(~F.col("present"), absent_status)
        .when(has_high_null_rate, "warn")
        .otherwise("ok"),
    )


def fetch_verdicts(audit: DataFrame) -> DataFrame:
    """Summarize a `fetch_schema_audit` per fetch: list `missing_columns` and set `passed` if there are none."""
    missing = F.sort_array(
        F.collect_list(F.when(F.col("status") == "missing", F.col("column_name")))
    )
    return audit.groupBy(*FETCH_KEY).agg(
        missing.alias("missing_columns"), (F.size(missing) == 0).alias("passed")
    )
