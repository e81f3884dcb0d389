"""Single and batch loads of league-season slices into bronze and raw tables, plus inventory helpers."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.models.match_lines import parse_match_lines
from matchloom.operators.joins import slice_join
from matchloom.operators.ranking import top_k
from matchloom.operators.reshape import union_all
from matchloom.scope import SLICE_KEY, Slice, build_partition_filter, collect_partitions
from matchloom.session import create_small_df
from matchloom.sources.schemas import RAW_SCHEMAS
from matchloom.storage.lake import Lake
from matchloom.storage.tables import PartitionedTable

logger = logging.getLogger(__name__)

LOAD_MODES = ("append", "replace_slices", "replace_table")

# Errors that fail a single batch item: invalid requests, storage errors and Spark job failures.
BATCH_ITEM_ERRORS = (ValueError, OSError, PySparkException, Py4JJavaError)

_WRITE_REPORT_SCHEMA = (
    "item int, table_name string, status string, "
    "slices_written bigint, slices_skipped bigint, table_rows bigint, error string"
)
_LOAD_REPORT_SCHEMA = (
    "item int, table_name string, status string, "
    "rows_loaded bigint, table_rows bigint, table_slices bigint, error string"
)
_INVENTORY_SCHEMA = "source string, table_name string, league string, season string, row_count bigint, file_count bigint"


@dataclass(frozen=True)
class BronzeWrite:
    """A request to write conformed `rows` to a bronze `table`. Existing slices are skipped if `overwrite` is false."""

    table: str
    rows: DataFrame
    overwrite: bool = True
    source: str | None = None


@dataclass(frozen=True)
class RawLoad:
    """A request to load a bronze `table`, or selected `slices` of it, into the raw table of the same name.

    'append' adds only slices missing from the raw table, 'replace_slices' also overwrites existing ones, and
    'replace_table' additionally drops all slices outside the load.
    """

    table: str
    mode: str = "append"
    source: str | None = None
    slices: Collection[Slice] | None = None


def append_new_slices(table: PartitionedTable, df: DataFrame) -> None:
    """Append the slices of `df` that have no rows in the table yet. This operation is idempotent."""
    table.replace_partitions(df.filter(~build_partition_filter(table.partitions())))


def write_bronze(lake: Lake, request: BronzeWrite) -> tuple[set[Slice], set[Slice]]:
    """Write one table to bronze and return the written and skipped slices. Empty input raises `ValueError`."""
    table = lake.bronze(request.table, request.source)
    input_slices = collect_partitions(request.rows)
    if not input_slices:
        raise ValueError(f"There are no rows to write to {request.table}")
    skipped_slices = set() if request.overwrite else input_slices & table.partitions()
    if written_slices := input_slices - skipped_slices:
        table.replace_partitions(
            request.rows.filter(build_partition_filter(written_slices))
        )
    return written_slices, skipped_slices


def load_raw(lake: Lake, request: RawLoad) -> set[Slice]:
    """Load one table from bronze to raw and return the slices written."""
    if request.mode not in LOAD_MODES:
        raise ValueError(
            f"Unknown load mode {request.mode!r}; choose from {', '.join(LOAD_MODES)}"
        )
    bronze = lake.bronze(request.table, request.source)
    raw = lake.raw(request.table)
    slices = bronze.partitions() if request.slices is None else set(request.slices)
    if not slices:
        raise FileNotFoundError(f"There is nothing to load from {bronze.path}")
    if request.mode == "append":
        slices -= raw.partitions()
    if slices:
        df = bronze.read_partitions(slices)
        write_fn = (
            raw.replace_all
            if request.mode == "replace_table"
            else raw.replace_partitions
        )
        write_fn(df)
    return slices


def write_bronze_batch(lake: Lake, requests: Sequence[BronzeWrite]) -> DataFrame:
    """Run bronze writes in order, continuing on failure, and return one status row per request."""
    report_rows = []
    for item_number, request in enumerate(requests, start=1):
        written_slices = set()
        skipped_slices = set()
        error = None
        try:
            written_slices, skipped_slices = write_bronze(lake, request)
        except BATCH_ITEM_ERRORS as exc:
            error = log_failure(item_number, request.table, exc)
        is_known_table = request.table in RAW_SCHEMAS
        table_rows = (
            lake.bronze(request.table, request.source).read_or_empty().count()
            if is_known_table
            else 0
        )
        status = "failed" if error else "ok"
        report_rows.append(
            (
                item_number,
                request.table,
                status,
                len(written_slices),
                len(skipped_slices),
                table_rows,
                error,
            )
        )
    return create_small_df(lake.spark, report_rows, _WRITE_REPORT_SCHEMA)


def load_raw_batch(lake: Lake, requests: Sequence[RawLoad]) -> DataFrame:
    """Run raw loads in order, continuing on failure, and return one status row per request."""
    report_rows = []
    for item_number, request in enumerate(requests, start=1):
        loaded_slices, error = set(), None
        try:
            loaded_slices = load_raw(lake, request)
        except BATCH_ITEM_ERRORS as exc:
            error = log_failure(item_number, request.table, exc)
        is_known_table = request.table in RAW_SCHEMAS
        slice_stats = (
            lake.raw(request.table)
            .read_or_empty()
            .groupBy(*SLICE_KEY)
            .count()
            .collect()
            if is_known_table
            else []
        )
        counts_by_slice = {
            (league, season): row_count for league, season, row_count in slice_stats
        }
        rows_loaded = sum(
            counts_by_slice.get(loaded_slice, 0) for loaded_slice in loaded_slices
        )
        status = "failed" if error else "ok"
        report_rows.append(
            (
                item_number,
                request.table,
                status,
                rows_loaded,
                sum(counts_by_slice.values()),
                len(counts_by_slice),
                error,
            )
        )
    return create_small_df(lake.spark, report_rows, _LOAD_REPORT_SCHEMA)


def log_failure(item_number: int, table: str, exc: Exception) -> str:
    """Log a failed batch item and return the error message."""
    reason = f"{type(exc).__name__}: {exc}"
    logger.error("Item %d (%s) failed. %s", item_number, table, reason)
    return reason


def load_match_lines(
    lines: DataFrame, leagues: DataFrame, aliases: DataFrame, path: str
) -> DataFrame:
    """Parse match file lines once, write them to the new directory `path` and read them back.

    Rejected lines are quarantined in `path/status=rejected`. Lines from unsupported leagues are skipped.
    """
    parsed_df = parse_match_lines(
        slice_join(lines, leagues, ["league"], "left_semi"), aliases
    )
    parsed_df.write.parquet(path, partitionBy="status")
    return PartitionedTable(
        lines.sparkSession, path, parsed_df.schema, ["status"]
    ).read()


def bronze_inventory(
    lake: Lake,
    league: str | None = None,
    source: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return row and file counts for each bronze slice. The optional filters can be used independently."""
    inventory_dfs = [create_small_df(lake.spark, [], _INVENTORY_SCHEMA)]
    for dataset_source, table in lake.bronze_datasets():
        if source in (None, dataset_source):
            df = lake.bronze(table, dataset_source).read()
            file_stats_df = df.groupBy(
                *SLICE_KEY, df.metadataColumn("_metadata")["file_name"]
            ).count()
            slice_stats_df = file_stats_df.groupBy(*SLICE_KEY).agg(
                F.sum("count").alias("row_count"), F.count("*").alias("file_count")
            )
            inventory_dfs.append(
                slice_stats_df.withColumns(
                    {"source": F.lit(dataset_source), "table_name": F.lit(table)}
                )
            )
    result_df = union_all(inventory_dfs)
    for column, filter_value in zip(SLICE_KEY, (league, season)):
        if filter_value is not None:
            result_df = result_df.filter(F.col(column) == filter_value)
    return result_df


def row_counts(
    tables: Mapping[str, DataFrame], by: Sequence[str] = SLICE_KEY
) -> DataFrame:
    """Count the rows in each table, grouped by the `by` columns. No other columns are read."""
    return union_all(
        df.groupBy(*by)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def sample_per_slice(df: DataFrame, per_slice: int = 100) -> DataFrame:
    """Sample up to `per_slice` rows from each slice, ranking by row hash so the result is deterministic."""
    return top_k(df, [F.xxhash64(*df.columns)], per_slice, by=SLICE_KEY).drop("place")
