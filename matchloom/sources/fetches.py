"""Ingest fetched files whose format, schema and integrity are not known in advance."""

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import urlparse

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchloom.operators.reshape import union_all
from matchloom.scope import SLICE_KEY
from matchloom.session import materialize, run_concurrently, create_small_df
from matchloom.sources import filesystem, layouts
from matchloom.sources.filesystem import StoredFile
from matchloom.sources.layouts import FileLayout
from matchloom.sources.validation import read_validated_rows, build_validated_schema

# Non-data files created by writers: commit markers, checksums, and in-progress files or directories.
_METADATA_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\.[^/]*\.crc|[^/]*\._COPYING_)$"
    r"|/(_temporary|_spark_metadata|\.spark-staging-[^/]*)/"
)
_FILE_ERRORS = (
    ValueError,
    OSError,
    csv.Error,
    pa.ArrowException,
    Py4JJavaError,
    PySparkException,
)
_FAILED_READ_PATTERN = re.compile(
    r"FAILED_READ_FILE\S* Encountered error while reading file (\S+)\. "
)
_INSPECTION_SCHEMA = (
    "file string, size bigint, modified bigint, file_format string, columns array<string>, "
    "stated_rows bigint, ends_in_line boolean, error string"
)


@dataclass(frozen=True)
class _FetchedFile:
    """Inspection result for a landed `file`: the `source` Spark reads, or the `error` that makes it unreadable."""

    file: StoredFile
    source: StoredFile | None = None
    layout: FileLayout | None = None
    stated_rows: int | None = None
    ends_in_line: bool | None = None
    error: str | None = None

    @property
    def as_row(self) -> tuple:
        layout_values = (
            (self.layout.file_format, self.layout.columns)
            if self.layout
            else (None, None)
        )
        return (
            *self.file,
            *layout_values,
            self.stated_rows,
            self.ends_in_line,
            self.error,
        )


def is_bookkeeping(file: StoredFile) -> bool:
    """Return whether a file is a commit marker, checksum or in-progress write rather than fetched data."""
    return bool(_METADATA_FILE_PATTERN.search(file.path))


def _get_error_message(exc: Exception) -> str:
    if not isinstance(exc, Py4JJavaError):
        return str(exc).partition("\n")[0]
    cause = exc.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString().partition("\n")[0]


def _inspect_file(
    spark: SparkSession, file: StoredFile, copy_prefix: str
) -> _FetchedFile:
    """Detect a file's layout. Hidden files are copied because Spark skips names starting with `.` or `_`."""
    try:
        layout, expected_row_count = layouts.read_layout(
            spark, file, layouts.sniff_format(spark, file)
        )
        if layout.file_format != "json" and not set(SLICE_KEY) <= set(layout.columns):
            return _FetchedFile(
                file,
                layout=layout,
                error="The file does not name its league and season",
            )
        lacks_final_newline = (
            None
            if layout.file_format == "parquet"
            else filesystem.read_tail(spark, file, 1) not in b"\r\n"
        )
        source = (
            filesystem.copy(spark, file, copy_prefix + file.name)
            if filesystem.is_hidden(file.name)
            else file
        )
    except _FILE_ERRORS as exc:
        return _FetchedFile(file, error=_get_error_message(exc))
    return _FetchedFile(file, source, layout, expected_row_count, lacks_final_newline)


def _restore_original_paths(
    df: DataFrame, fetches: Sequence[_FetchedFile]
) -> DataFrame:
    if not (
        uri_pairs := [
            (fetch.source.uri, fetch.file.uri)
            for fetch in fetches
            if fetch.source != fetch.file
        ]
    ):
        return df
    uri_lookup_df = F.broadcast(
        create_small_df(df.sparkSession, uri_pairs, "file string, original string")
    )
    return (
        df.join(uri_lookup_df, "file", "left")
        .withColumn("file", F.coalesce("original", "file"))
        .drop("original")
    )


def _stage_fetches(
    spark: SparkSession, fetches: Sequence[_FetchedFile], schema: StructType, path: str
) -> dict[StoredFile, str]:
    """Write the rows of `fetches` to `path`, retrying without unreadable sources. Return each skipped source's error.

    Corrupt Parquet data and invalid rows do not fail the write. Retries handle the rare remaining cases, such as a
    corrupt compressed stream or an unsupported column type. Errors not attributable to a file or layout are re-raised.
    """
    errors_by_source = {}
    while True:
        groups = layouts.group_by_layout(
            (fetch.source, fetch.layout)
            for fetch in fetches
            if fetch.source not in errors_by_source
        )
        scans = [create_small_df(spark, [], build_validated_schema(schema))]
        current_files = []
        try:
            for layout, current_files in groups.items():
                scans.append(read_validated_rows(spark, layout, current_files, schema))
            current_files = []
            _restore_original_paths(union_all(scans), fetches).write.parquet(
                path, mode="overwrite"
            )
            return errors_by_source
        except (Py4JJavaError, PySparkException) as exc:
            reported_paths = {
                urlparse(uri).path for uri in _FAILED_READ_PATTERN.findall(str(exc))
            }
            reported_files = [
                file
                for files in groups.values()
                for file in files
                if urlparse(file.uri).path in reported_paths
            ]
            if not (failed_files := reported_files or current_files):
                raise
            errors_by_source |= dict.fromkeys(failed_files, _get_error_message(exc))


def _aggregate_file_stats(df: DataFrame) -> DataFrame:
    valid_slice = F.when(
        F.isnull("reason"), F.struct(*(f"values.{name}" for name in SLICE_KEY))
    ).alias("slice")
    exploded_df = df.select(
        "file",
        "reason",
        "landed",
        valid_slice,
        F.posexplode_outer("keys").alias("place", "key"),
    )
    is_first_key = F.coalesce("place", F.lit(0)) == 0
    is_malformed = F.col("reason") == "malformed"
    return exploded_df.groupBy("file").agg(
        F.count_if(is_first_key & F.isnull("reason")).alias("loaded_rows"),
        F.count_if(is_first_key & F.isnotnull("reason")).alias("quarantined_rows"),
        F.bool_or(is_malformed).alias("has_malformed"),
        F.bool_or(is_malformed & (F.regexp_count("landed", F.lit('"')) % 2 == 1)).alias(
            "has_open_quote"
        ),
        F.sort_array(F.collect_set("key")).alias("keys"),
        F.sort_array(F.collect_set("slice")).alias("slices"),
    )


def read_fetches(
    spark: SparkSession,
    files: Sequence[StoredFile],
    schema: StructType,
    staging_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Read a bounded batch of `files` once into `staging_dir`. Return their `read_validated_rows` output and a report.

    The report has one row per `file` with its `size`, `modified`, `file_format`, `absent_columns`, `unknown_columns`,
    `loaded_rows`, `quarantined_rows` and `slices`. `error` explains why a file is unreadable; any rows read from such
    a file must be discarded. `ends_in_line` flags a text file with no trailing newline. `breaks_off` flags likely
    truncation: either such a file also has malformed rows, or a malformed CSV row has an unclosed quote.
    """
    fetches = run_concurrently(
        spark,
        lambda indexed_file: _inspect_file(
            spark, indexed_file[1], f"{staging_dir}/copies/{indexed_file[0]}"
        ),
        enumerate(files),
    )
    errors_by_source = _stage_fetches(
        spark,
        [fetch for fetch in fetches if fetch.source],
        schema,
        f"{staging_dir}/rows",
    )
    fetches = [
        replace(fetch, error=errors_by_source.get(fetch.source, fetch.error))
        for fetch in fetches
    ]
    staged_df = spark.read.schema(build_validated_schema(schema)).parquet(
        f"{staging_dir}/rows"
    )

    stats_df = create_small_df(
        spark, [fetch.as_row for fetch in fetches], _INSPECTION_SCHEMA
    ).join(_aggregate_file_stats(staged_df), "file", "left")
    row_count = F.col("loaded_rows") + F.col("quarantined_rows")
    row_count_error = F.format_string(
        "Only %d of its %d rows can be read; it may be torn", row_count, "stated_rows"
    )
    columns = F.array_union("columns", F.coalesce("keys", F.array()))
    report_df = stats_df.fillna(0, ["loaded_rows", "quarantined_rows"]).select(
        "file",
        "size",
        "modified",
        "file_format",
        F.coalesce(
            "error", F.when(row_count != F.col("stated_rows"), row_count_error)
        ).alias("error"),
        "loaded_rows",
        "quarantined_rows",
        F.array_except(F.lit(schema.names), columns).alias("absent_columns"),
        F.array_except(columns, F.lit(schema.names)).alias("unknown_columns"),
        F.coalesce("slices", F.array()).alias("slices"),
        "ends_in_line",
        F.expr(
            "ends_in_line AND has_malformed OR file_format = 'csv' AND has_open_quote"
        ).alias("breaks_off"),
    )
    return staged_df, materialize(report_df)
