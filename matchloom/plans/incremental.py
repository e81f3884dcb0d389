"""Incrementally update the twelve models, rebuilding only the slices whose raw data changed.

Each model slice depends only on the matching slice of one raw table. A raw slice has a content *digest* that is
independent of row order and file layout. A model slice's digest is derived from its source's digest and the model's
version and schema. Each table keeps a manifest in its own directory with the content and file listing digests of
every slice, and a slice is stale when either differs. Fully overwriting a model also removes its manifest, so the
next update rebuilds the entire model.
"""

import hashlib
import json
import logging
import threading
from collections import Counter
from collections.abc import Collection, Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.models.lineage import MODELS, Model
from matchloom.operators.reshape import union_all
from matchloom.plans.warehouse import for_each_model, read_model_source
from matchloom.quality.assertions import run_checks
from matchloom.scope import (
    SLICE_KEY,
    Slice,
    describe_slices,
    build_partition_filter,
    collect_partitions,
)
from matchloom.session import (
    materialize,
    run_concurrently,
    clone_session,
    create_small_df,
)
from matchloom.sources import filesystem
from matchloom.sources.schemas import MODEL_SCHEMAS
from matchloom.storage.lake import Lake
from matchloom.storage.loading import row_counts
from matchloom.storage.tables import PartitionedTable

logger = logging.getLogger(__name__)

# Spark ignores files with a leading underscore when reading data.
_MANIFEST_FILE = "_digests.json"
# Slice -> (file listing digest or None if it has no files, content digest).
_Manifest = dict[Slice, tuple[str | None, str]]
# (model, league, season) -> (row count, total points or None if there are none).
_Totals = dict[tuple[str, str, str], tuple[int, int | None]]
_REPORT_SCHEMA = (
    "model string, league string, season string, "
    "rebuilt boolean, rows_before bigint, rows_after bigint, points_after bigint"
)
# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def slice_digests(rows: DataFrame) -> dict[Slice, str]:
    """Compute an order-independent digest per slice that changes when any row is added or removed.

    The digest is the row count plus the exact sum of 64-bit row hashes, both partially aggregated before the shuffle.
    Unlike with XOR, duplicate rows do not cancel out. Spark's hash skips nulls, so null flags are hashed too.
    """
    hash_inputs = [
        expr
        for name in rows.columns
        if name not in SLICE_KEY
        for expr in (F.isnull(name), F.col(name))
    ]
    digest = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(28, 0)"))
    )
    return {
        (league, season): value
        for league, season, value in rows.groupBy(*SLICE_KEY).agg(digest).collect()
    }


def _read_manifest(table: PartitionedTable) -> _Manifest | None:
    """Return the table's manifest, or None if it is missing or malformed."""
    try:
        entries = json.loads(
            filesystem.read_bytes(table.spark, f"{table.location()}/{_MANIFEST_FILE}")
        )
        return {
            (league, season): (listing_digest, digest)
            for league, season, (listing_digest, digest) in entries
        }
    except (FileNotFoundError, ValueError):
        return None


def _write_manifest(table: PartitionedTable, record: _Manifest) -> None:
    entries = [(*key, value) for key, value in sorted(record.items())]
    filesystem.write_bytes(
        table.spark,
        f"{table.location()}/{_MANIFEST_FILE}",
        json.dumps(entries).encode(),
    )


def _sha256(*parts: object) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def _file_listing_digests(
    table: PartitionedTable, slices: Collection[Slice]
) -> dict[Slice, str]:
    """Hash the file names, sizes and modification times of each slice, omitting slices with no files."""

    def hash_listing(key: Slice) -> str | None:
        files = sorted(
            (file.name, file.size, file.modified) for file in table.files(key)
        )
        return _sha256(*files) if files else None

    return {
        key: digest
        for key, digest in zip(
            slices, run_concurrently(table.spark, hash_listing, slices)
        )
        if digest
    }


def raw_digests(table: PartitionedTable) -> dict[Slice, str]:
    """Return the `slice_digests` of a stored table, scanning only slices whose files changed since the last call."""
    listing_digests = _file_listing_digests(table, table.partitions())
    manifest = _read_manifest(table) or {}
    digests = {
        key: digest
        for key, (listing_digest, digest) in manifest.items()
        if listing_digests.get(key) == listing_digest
    }
    if changed_slices := listing_digests.keys() - digests.keys():
        digests |= slice_digests(table.read_if_stored(changed_slices))
        _write_manifest(
            table,
            {key: (listing_digests[key], digest) for key, digest in digests.items()},
        )
    return digests


def _expected_digests(lake: Lake) -> dict[str, dict[Slice, str]]:
    """Compute the slice digests that each table should have when up to date."""
    raw_tables = sorted({model.source for model in MODELS.values()} - MODELS.keys())
    digests = dict(
        zip(
            raw_tables,
            run_concurrently(lake.spark, raw_digests, map(lake.raw, raw_tables)),
        )
    )
    for name, model in MODELS.items():
        definition = (model.version, MODEL_SCHEMAS[name].simpleString())
        digests[name] = {
            key: _sha256(definition, digest)
            for key, digest in digests[model.source].items()
        }
    return digests


def _get_stale_reasons(
    table: PartitionedTable,
    record: _Manifest | None,
    expected_digests: Mapping[Slice, str],
) -> dict[Slice, str]:
    if record is None:
        return dict.fromkeys(
            expected_digests.keys() | collect_partitions(table.read_or_empty()),
            "unrecorded",
        )
    listing_digests = _file_listing_digests(table, table.partitions())

    def get_reason(key: Slice) -> str | None:
        if key not in expected_digests:
            return "gone"
        if key not in record:
            return "new"
        listing_digest, digest = record[key]
        if digest != expected_digests[key]:
            return "changed"
        return "damaged" if listing_digest != listing_digests.get(key) else None

    return {
        key: reason
        for key in {*expected_digests, *record, *listing_digests}
        if (reason := get_reason(key))
    }


def find_stale_slices(lake: Lake) -> DataFrame:
    """Return each `model` and slice that `update_models` would rebuild, with the `reason`. No model is modified.

    - 'new', 'gone': the slice was added to, or is missing from, the raw table
    - 'changed': its raw rows changed, or the version or schema of this model or an upstream model did
    - 'damaged': its files differ from those left by the last completed update
    - 'unrecorded': the model has no manifest, because it was never updated or has since been fully overwritten
    """
    digests = _expected_digests(lake)

    def find_model_stale_slices(name: str) -> list[tuple]:
        table = lake.model(name, by_slice=True)
        return [
            (name, *key, reason)
            for key, reason in _get_stale_reasons(
                table, _read_manifest(table), digests[name]
            ).items()
        ]

    rows = chain.from_iterable(
        run_concurrently(lake.spark, find_model_stale_slices, MODELS)
    )
    return create_small_df(
        lake.spark, rows, "model string, league string, season string, reason string"
    )


class _SummaryCache:
    """Per-update cache that computes a summary once for all models with the same source, summary and stale slices."""

    def __init__(self) -> None:
        self._computed, self._lock = {}, threading.Lock()

    def of(
        self,
        model: Model,
        table: PartitionedTable,
        source: DataFrame,
        stale_slices: Collection[Slice],
    ) -> DataFrame:
        """Return the model's summary of `source`, which contains its `stale_slices`, clustered for writing to `table`."""
        key = (model.source, model.summary, frozenset(stale_slices))
        with self._lock:
            if key not in self._computed:
                self._computed[key] = materialize(
                    table.clustered(model.summary(source))
                )
            return self._computed[key]


def _update_model(
    lake: Lake,
    name: str,
    expected_digests: Mapping[Slice, str],
    summary_cache: _SummaryCache,
) -> set[Slice]:
    """Rebuild a model's stale slices and return their keys."""
    table = lake.model(name, by_slice=True)
    model = MODELS[name]
    manifest = _read_manifest(table)
    stale_slices = set(_get_stale_reasons(table, manifest, expected_digests))

    def build(source: DataFrame) -> DataFrame:
        if model.summary:
            return model.build(
                source, summary_cache.of(model, table, source, stale_slices)
            )
        return (
            table.clustered(model.build(source))
            if model.regroups
            else model.build(source)
        )

    if manifest is None:
        table.replace_all(build(read_model_source(lake, name)))
    elif stale_slices:
        old_listings = _file_listing_digests(table, stale_slices)
        table.replace_partitions(
            build(
                read_model_source(lake, name).filter(
                    build_partition_filter(stale_slices)
                )
            )
        )
        table.retire_partitions(
            [
                key
                for key, _ in old_listings.items()
                & _file_listing_digests(table, stale_slices).items()
            ]
        )
    else:
        return stale_slices
    new_listings = _file_listing_digests(table, stale_slices)
    _write_manifest(
        table,
        {
            key: (
                (new_listings.get(key), expected_digests[key])
                if key in stale_slices
                else manifest[key]
            )
            for key in expected_digests
        },
    )
    logger.info("Rebuilt %s in %s", name, describe_slices(stale_slices))
    return stale_slices


def update_models(lake: Lake) -> dict[str, set[Slice]]:
    """Incrementally update all models to match a full build, and return the rebuilt slices per model.

    Only slices reported by `find_stale_slices` are rewritten, and those left empty are removed. Models run in
    dependency order. An interrupted run is completed by the next one, which skips the finished models.
    """
    digests = _expected_digests(lake)
    summary_cache = _SummaryCache()
    rebuilt_slices = {}

    def update(name: str) -> None:
        rebuilt_slices[name] = _update_model(lake, name, digests[name], summary_cache)

    for_each_model(lake.spark, update)
    return rebuilt_slices


def update_and_check(lake: Lake) -> tuple[DataFrame, bool]:
    """Run `update_models`, then run the data quality checks on all slices, including unchanged ones."""
    update_models(lake)
    return run_checks(lake)


def _slice_totals(
    spark: SparkSession, model_dfs: Mapping[str, DataFrame | None]
) -> _Totals:
    """Count rows and sum points per model and slice in a single job. None is treated as an empty DataFrame."""
    labelled_dfs = [
        df.select(
            F.lit(name).alias("model"), *SLICE_KEY, *({"points"} & set(df.columns))
        )
        for name, df in model_dfs.items()
        if df is not None
    ]
    empty_df = create_small_df(
        spark, [], "model string, league string, season string, points bigint"
    )
    totals = (
        union_all([empty_df, *labelled_dfs])
        .groupBy("model", *SLICE_KEY)
        .agg(F.count("*"), F.sum("points"))
    )
    return {
        (name, league, season): (row_count, points)
        for name, league, season, row_count, points in totals.collect()
    }


def _footer_totals(
    spark: SparkSession, tables: Mapping[str, PartitionedTable]
) -> _Totals:
    """Count rows of models without points. Slices with their own directory are counted from Parquet footers alone.

    Each model runs as a separate job, since a union would run all final aggregates in the same task.
    """
    session = clone_session(spark, _AGGREGATE_PUSHDOWN_CONF)
    counts = Counter()
    for name, table in tables.items():
        if filesystem.exists(spark, location := table.location()):
            model_df = (
                session.read.schema(table.schema)
                .option("basePath", location)
                .parquet(location)
            )
            for _, league, season, row_count in row_counts({name: model_df}).collect():
                counts[name, league or "", season or ""] += row_count
    return {key: (row_count, None) for key, row_count in counts.items()}


def _stored_totals(
    spark: SparkSession, tables: Mapping[str, PartitionedTable]
) -> _Totals:
    """Compute totals for all stored slices. Staging models hold most rows but have no points, so they need no scan."""
    staging_tables = {
        name: table for name, table in tables.items() if MODELS[name].layer == "staging"
    }
    other_dfs = {
        name: table.read_or_empty()
        for name, table in tables.items()
        if name not in staging_tables
    }
    return _footer_totals(spark, staging_tables) | _slice_totals(spark, other_dfs)


def update_and_report(lake: Lake) -> DataFrame:
    """Run `update_models` and report on every model and slice that has rows before or after the update.

    `rebuilt` is true if the slice was rewritten or removed. `rows_before`, `rows_after` and, for models with
    points, `points_after` are computed from the stored tables. Slices that are not rebuilt keep their files, so
    they are counted only once.
    """
    spark = lake.spark
    tables = {name: lake.model(name, by_slice=True) for name in MODELS}
    previous_totals = _stored_totals(spark, tables)
    rebuilt_slices = update_models(lake)
    rebuilt_totals = _slice_totals(
        spark,
        {
            name: table.read_if_stored(rebuilt_slices[name])
            for name, table in tables.items()
        },
    )

    def build_report_row(key: tuple[str, str, str]) -> tuple:
        name, league, season = key
        is_rebuilt = (league, season) in rebuilt_slices[name]
        rows_before, _ = previous_totals.get(key, (0, None))
        rows_after, points_after = (
            rebuilt_totals if is_rebuilt else previous_totals
        ).get(key, (0, None))
        return name, league, season, is_rebuilt, rows_before, rows_after, points_after

    return create_small_df(
        spark,
        map(build_report_row, sorted(previous_totals.keys() | rebuilt_totals.keys())),
        _REPORT_SCHEMA,
    )
