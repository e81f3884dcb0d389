"""Ingest a folder of possibly corrupt fetched files without losing or duplicating landed or stored rows.

Loads are idempotent per file. Bronze and the quarantine track each row's `source_file`, so a readable file replaces
exactly the rows previously loaded from it, and an unreadable file replaces nothing. The fetch log has one row per
file, which lets later runs skip loaded files and locate the partitions holding a changed file's old rows.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.models.conform import CONFORMERS, RAW_TABLE_FEEDS
from matchloom.operators.joins import hint_hash_join_if_large, lookup_join
from matchloom.operators.reshape import union_all
from matchloom.scope import Slice, build_partition_filter, collect_partitions
from matchloom.session import (
    materialize,
    run_concurrently,
    get_shared_dir,
    create_small_df,
)
from matchloom.sources import filesystem
from matchloom.sources.fetches import is_bookkeeping, read_fetches
from matchloom.sources.filesystem import StoredFile
from matchloom.sources.schemas import (
    FEED_SCHEMAS,
    FETCH_REPORT_SCHEMA,
    QUARANTINE_SCHEMA,
)
from matchloom.storage.lake import Lake
from matchloom.storage.loading import RawLoad, load_raw
from matchloom.storage.tables import KeyedTable

logger = logging.getLogger(__name__)

# Maximum number of file names held on the driver and passed to a single scan.
FILES_PER_BATCH = 10_000

_QUARANTINE_SHARDS = 8
_MAX_LOGGED_ERRORS = 100


def _iter_file_batches(
    spark: SparkSession, source_dir: str, size: int
) -> Iterator[list[StoredFile]]:
    """Yield the files under `source_dir` in batches of `size`. An empty directory yields one empty batch."""
    files = filesystem.list_files(spark, source_dir)
    yield list(islice(files, size))
    yield from iter(lambda: list(islice(files, size)), [])


def _split_skipped_files(
    files: Sequence[StoredFile], log_df: DataFrame, reload: bool
) -> tuple[DataFrame, list[StoredFile]]:
    """Return a report of the skipped files and a list of the files to read."""
    spark = log_df.sparkSession
    join_keys = ["file", "size", "modified"]
    listing_df = create_small_df(
        spark, files, "file string, size bigint, modified bigint"
    )
    processed_df = log_df.filter(
        F.col("status").isin(["withdrawn"] if reload else ["withdrawn", "loaded"])
    )
    unchanged_df = processed_df.join(F.broadcast(listing_df), join_keys, "left_semi")
    unchanged_uris = {uri for (uri,) in unchanged_df.select("file").collect()}
    ignored_df = create_small_df(
        spark, filter(is_bookkeeping, files), listing_df.schema
    ).withColumn("status", F.lit("ignored"))
    report_df = materialize(
        union_all([unchanged_df.replace("loaded", "unchanged", "status"), ignored_df])
    )
    return report_df, [
        file
        for file in files
        if file.uri not in unchanged_uris and not is_bookkeeping(file)
    ]


def _truncation_reason() -> Column:
    """Return why a readable file looks truncated relative to its `before` version, or null if it is safe to load.

    A CSV row truncated within its last field still parses. The missing trailing newline is the only indication.
    """
    row_delta = F.expr(
        "loaded_rows + quarantined_rows - before.loaded_rows - before.quarantined_rows"
    )
    lost_trailing_newline = F.expr(
        "ends_in_line AND NOT before.ends_in_line AND (file_format = 'csv' OR breaks_off)"
    )
    return (
        F.when(
            F.col("breaks_off") & (row_delta < 0),
            "The file breaks off within a row and has fewer than before",
        )
        .when(
            lost_trailing_newline & (row_delta <= 0),
            "The file no longer ends in a line break; it may be cut off",
        )
        .when(
            F.expr("loaded_rows = 0 AND before.loaded_rows > 0"),
            "The file had sound rows before and now has none",
        )
    )


def _with_file_status(file_stats_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add each scanned file's `status` and `touched`, the slices containing its old or new rows.

    `is_spoiled` flags files that produced rows despite being classified as unreadable.
    """
    previous_cols = ("loaded_rows", "quarantined_rows", "slices", "ends_in_line")
    files_df = file_stats_df.join(
        log_df.select("file", F.struct(*previous_cols).alias("before")), "file", "left"
    )
    files_df = files_df.withColumn("error", F.coalesce("error", _truncation_reason()))
    is_readable = F.isnull("error")
    previous_slices = F.coalesce("before.slices", F.array())

    def resolve_count(name: str) -> Column:
        return F.when(is_readable, F.col(name)).otherwise(
            F.coalesce(f"before.{name}", F.lit(0))
        )

    return files_df.withColumns(
        {
            "status": F.when(is_readable, "loaded").otherwise("unreadable"),
            "loaded_rows": resolve_count("loaded_rows"),
            "quarantined_rows": resolve_count("quarantined_rows"),
            "slices": F.when(is_readable, F.col("slices")).otherwise(previous_slices),
            "ends_in_line": F.when(is_readable, F.col("ends_in_line")).otherwise(
                F.col("before.ends_in_line")
            ),
            "touched": F.array_union("slices", previous_slices),
            "is_spoiled": ~is_readable
            & (F.col("loaded_rows") + F.col("quarantined_rows") > 0),
        }
    )


def _drop_corrupt_file_rows(
    rows: DataFrame, status_df: DataFrame, temp_path: str
) -> DataFrame:
    """Drop rows that came from corrupt files, of which there are usually few or none.

    Spark overestimates the size of join results such as `status_df` and would shuffle all rows by file for the
    anti join. Writing the file list out gives it accurate size statistics, so it is broadcast when small enough.
    """
    corrupt_df = status_df.filter("is_spoiled").select("file")
    corrupt_df.write.parquet(temp_path)
    return lookup_join(
        rows,
        rows.sparkSession.read.schema(corrupt_df.schema).parquet(temp_path),
        ["file"],
        "left_anti",
    )


def _replace_file_rows(
    table: KeyedTable,
    rows: DataFrame,
    files_df: DataFrame,
    partitions: Collection[tuple],
    outdated: Column,
) -> None:
    """Replace stored rows from `files_df`, and any matching `outdated`, with `rows`. All must be in `partitions`."""

    def merge_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return lookup_join(
            existing_df.filter(~outdated), files_df, ["source_file"], "left_anti"
        ).unionByName(new_df)

    table.recover()
    existing_df = table.read_if_stored(partitions)
    empty_partitions = (
        set()
        if existing_df is None
        else set(partitions)
        - collect_partitions(merge_rows(existing_df, rows), table.partition_by)
    )
    table.merge(rows, partitions, merge_rows)
    table.retire_partitions(empty_partitions)


def _load_rows(
    lake: Lake,
    table: str,
    rows: DataFrame,
    files_df: DataFrame,
    incoming_slices: set[Slice],
    touched: set[Slice],
) -> None:
    is_superseded_feed_row = F.isnull("source_file") & build_partition_filter(
        incoming_slices
    )
    _replace_file_rows(
        lake.bronze_by_file(table),
        rows,
        files_df,
        touched,
        outdated=is_superseded_feed_row,
    )
    if bronze_slices := touched & lake.bronze(table).partitions():
        load_raw(lake, RawLoad(table, "replace_slices", slices=bronze_slices))
    lake.raw(table).retire_partitions(touched - bronze_slices)


def _quarantine_rows(
    lake: Lake, table: str, rejected_df: DataFrame, files_df: DataFrame
) -> None:
    shard = (F.crc32("source_file") % _QUARANTINE_SHARDS).cast("string").alias("shard")
    quarantine_df = rejected_df.select(
        "source_file", "reason", "bad_columns", "landed", shard
    )
    shards = collect_partitions(files_df.select(shard), ["shard"])
    _replace_file_rows(
        lake.quarantine(table), quarantine_df, files_df, shards, outdated=F.lit(False)
    )


def _store(
    lake: Lake,
    table: str,
    rows: DataFrame,
    loaded: DataFrame,
    log_df: DataFrame,
    aliases: DataFrame,
) -> None:
    """Write the rows of the `loaded` files, and reload slices that an interrupted run may have left incomplete."""
    files_df = loaded.select(F.col("file").alias("source_file"))
    rows = rows.withColumnRenamed("file", "source_file")
    valid_df = rows.filter(F.isnull("reason")).select("values.*", "source_file")
    conformed_df = CONFORMERS[RAW_TABLE_FEEDS[table]](
        valid_df, hint_hash_join_if_large(aliases), keep=["source_file"]
    )

    incoming_slices, touched = (
        collect_partitions(loaded.select(F.inline(column)))
        for column in ("slices", "touched")
    )
    pending_slices = collect_partitions(
        log_df.filter("status = 'pending'").select(F.inline("slices"))
    )
    touched |= pending_slices & lake.bronze(table).partitions()
    steps = (
        lambda: _load_rows(
            lake, table, conformed_df, files_df, incoming_slices, touched
        ),
        lambda: _quarantine_rows(lake, table, rows.dropna(subset="reason"), files_df),
    )
    run_concurrently(lake.spark, lambda step: step(), steps)


def _log_outcome(report_df: DataFrame) -> None:
    for file, error in (
        report_df.select("file", "error")
        .dropna()
        .orderBy("file")
        .take(_MAX_LOGGED_ERRORS)
    ):
        logger.error("%s was not loaded. %s", file, error)
    totals = report_df.agg(
        F.count("*"), F.count("error"), F.sum("loaded_rows"), F.sum("quarantined_rows")
    ).fillna(0)
    logger.info(
        "Of %d files %d are unreadable; %d of their rows are loaded and %d quarantined",
        *totals.first(),
    )


def _read_fetch_log(lake: Lake, table: str) -> DataFrame:
    fetch_log = lake.fetch_log()
    fetch_log.recover()
    return materialize(
        fetch_log.read_or_empty()
        .filter(F.col("table_name") == table)
        .drop("table_name")
    )


def _upsert_fetch_log(lake: Lake, table: str, entries_df: DataFrame) -> None:
    lake.fetch_log().upsert(
        entries_df.select(*FETCH_REPORT_SCHEMA.names, F.lit(table).alias("table_name")),
        [(table,)],
    )


def ingest_fetches(
    lake: Lake,
    source_dir: str,
    table: str,
    aliases: DataFrame,
    files_per_pass: int = FILES_PER_BATCH,
    reload: bool = False,
) -> DataFrame:
    """Load a directory of fetched files, in any mix of formats and schemas, through bronze into one raw table.

    Rejected rows go to `Lake.quarantine`. Returns one row per file under `source_dir`, with its loaded and
    quarantined row counts, its missing and unknown columns, and its `status`:

    - 'loaded': its rows replaced those previously loaded from it
    - 'unchanged': it was already loaded and has the same size and modification time
    - 'unreadable': `error` gives the cause. Its previous rows are kept and the next run retries it. This includes
      refetched files that are truncated or have no valid rows, such as a bare header or an error message
    - 'withdrawn': `roll_back_fetches` removed its rows, and it has not changed since
    - 'ignored': it is a marker, checksum or temporary file

    Files are identified by full path. Removing a file from the directory does not delete its rows. Rows from a
    full-feed load are replaced in every slice that receives rows from files. An interrupted run is completed by
    the next one. With `reload`, unchanged files are also reloaded, which applies corrected `aliases` to their rows.
    """
    spark = lake.spark
    schema = FEED_SCHEMAS[RAW_TABLE_FEEDS[table]]
    log_df = _read_fetch_log(lake, table)
    with filesystem.staging_folder(
        spark, get_shared_dir(spark).rstrip("/")
    ) as staging_dir:
        batch_results = []
        for batch_id, batch_files in enumerate(
            _iter_file_batches(spark, source_dir, files_per_pass)
        ):
            skipped_df, files_to_read = _split_skipped_files(
                batch_files, log_df, reload
            )
            batch_results.append(
                (
                    skipped_df,
                    *read_fetches(
                        spark, files_to_read, schema, f"{staging_dir}/{batch_id}"
                    ),
                )
            )
        skipped_df, rows, file_stats_df = map(union_all, zip(*batch_results))
        status_df = materialize(_with_file_status(file_stats_df, log_df))
        if not status_df.isEmpty():
            loaded = status_df.filter("status = 'loaded'")
            _upsert_fetch_log(
                lake,
                table,
                loaded.withColumns(
                    {"status": F.lit("pending"), "slices": F.col("touched")}
                ),
            )
            _store(
                lake,
                table,
                _drop_corrupt_file_rows(rows, status_df, f"{staging_dir}/spoiled"),
                loaded,
                log_df,
                aliases,
            )
            _upsert_fetch_log(lake, table, status_df)
    report_df = union_all([skipped_df, status_df]).select(*FETCH_REPORT_SCHEMA.names)
    _log_outcome(report_df)
    return report_df


def roll_back_fetches(lake: Lake, path: str, table: str) -> DataFrame:
    """Delete the rows ingested from a file or directory from bronze, the raw table and the quarantine.

    Use this for a fetch that is readable but contains bad data. The landed files are not modified and need not
    still exist; later ingests skip them until they change. Returns each `file` with its previous `loaded_rows` and
    `quarantined_rows`. Rerun an interrupted rollback to complete it.
    """
    spark = lake.spark
    uri = filesystem.path_to_uri(lake.spark, path)
    entries_df = _read_fetch_log(lake, table).filter(
        (F.col("file") == uri) | F.col("file").startswith(f"{uri}/")
    )
    if entries_df.isEmpty():
        raise FileNotFoundError(f"Nothing at {path} was ingested into {table}")
    files_df = entries_df.select(F.col("file").alias("source_file"))
    slices_df = entries_df.select(F.inline("slices"))
    _upsert_fetch_log(lake, table, entries_df.withColumn("status", F.lit("pending")))
    _load_rows(
        lake,
        table,
        create_small_df(spark, [], lake.bronze_by_file(table).schema),
        files_df,
        set(),
        collect_partitions(slices_df),
    )
    _quarantine_rows(
        lake, table, create_small_df(spark, [], QUARANTINE_SCHEMA), files_df
    )
    log_updates = {
        "status": "withdrawn",
        "loaded_rows": 0,
        "quarantined_rows": 0,
        "slices": [],
        "error": None,
    }
    log_updates = {
        name: F.lit(value).cast(FETCH_REPORT_SCHEMA[name].dataType)
        for name, value in log_updates.items()
    }
    _upsert_fetch_log(lake, table, entries_df.withColumns(log_updates))
    return entries_df.select("file", "loaded_rows", "quarantined_rows")
