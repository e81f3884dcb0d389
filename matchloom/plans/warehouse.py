"""Build the twelve models from the raw tables, and run the end-to-end refresh from feed to serving layer."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.models.conform import RAW_TABLE_FEEDS, conform_feed
from matchloom.models.lineage import MODELS
from matchloom.operators.reshape import union_all
from matchloom.quality.assertions import WriteObserver
from matchloom.scope import SLICE_KEY
from matchloom.session import run_concurrently
from matchloom.sources.feeds import LandingZone
from matchloom.storage.lake import Lake
from matchloom.storage.loading import (
    BronzeWrite,
    RawLoad,
    append_new_slices,
    load_raw,
    write_bronze,
)
from matchloom.storage.serving import sync_seasons

logger = logging.getLogger(__name__)


def bootstrap_raw(landing: LandingZone, lake: Lake) -> None:
    """Fill the raw tables straight from the feeds, with every landed league and season they lack."""

    def load_table(table_name: str) -> None:
        raw_table = lake.raw(table_name)
        append_new_slices(
            raw_table,
            raw_table.clustered(conform_feed(landing, RAW_TABLE_FEEDS[table_name])),
        )

    run_concurrently(lake.spark, load_table, RAW_TABLE_FEEDS)


def for_each_model(spark: SparkSession, action: Callable[[str], None]) -> None:
    """Call `action` with each model name in dependency order, running independent models concurrently."""

    def visit(name: str) -> None:
        action(name)
        run_concurrently(
            spark,
            visit,
            [
                downstream
                for downstream, model in MODELS.items()
                if model.source == name
            ],
        )

    run_concurrently(
        spark,
        visit,
        [name for name, model in MODELS.items() if model.source not in MODELS],
    )


def read_model_source(lake: Lake, name: str) -> DataFrame:
    """Read a model's upstream raw table or model from the lake."""
    source = MODELS[name].source
    return lake.read(source) if source in MODELS else lake.raw(source).read_or_empty()


def build_models(lake: Lake, observer: WriteObserver | None = None) -> None:
    """Rebuild and fully overwrite each model. If given, `observer` counts and checks rows during the write."""

    def build_model(name: str) -> None:
        table = lake.model(name)
        df = MODELS[name].build(read_model_source(lake, name))
        df = table.clustered(df) if MODELS[name].regroups else df
        table.replace_all(observer.observe(name, df) if observer else df)
        logger.info("Built %s", name)

    for_each_model(lake.spark, build_model)


def build_and_check(lake: Lake) -> tuple[DataFrame, bool]:
    """Build the models and return the same results as `run_checks`, without rescanning the staging tables."""
    observer = WriteObserver()
    build_models(lake, observer)
    logger.info(
        "Rows written: %s",
        ", ".join(
            f"{name} {count}" for name, count in sorted(observer.row_counts().items())
        ),
    )
    return observer.results(lake)


def model_row_counts(lake: Lake) -> DataFrame:
    """Count the stored rows per model and league-season partition."""
    labelled = union_all(
        lake.read(name).select(
            F.lit(model.layer).alias("layer"), F.lit(name).alias("model"), *SLICE_KEY
        )
        for name, model in MODELS.items()
    )
    return labelled.groupBy("layer", "model", *SLICE_KEY).agg(
        F.count("*").alias("row_count")
    )


@dataclass(frozen=True)
class RefreshResult:
    """Result of `refresh`: the synced seasons, the check results and the sync counts."""

    seasons: list[str]
    checks: DataFrame
    checks_passed: bool
    synced: DataFrame


def refresh(
    landing: LandingZone,
    lake: Lake,
    build: Callable[[Lake], tuple[DataFrame, bool]] = build_and_check,
) -> RefreshResult:
    """Reload the refetched partitions, `build` and check the models, and sync those seasons to the serving layer.

    Failed checks are reported but do not stop the refresh. Every stage overwrites or upserts, so the refresh
    is idempotent and can be rerun after an interruption at any point.
    """
    refetched, partitions = conform_feed(landing, "match_refetch"), set()
    if refetched.isEmpty():
        logger.warning("The refetch has no matches, so no season will be served")
    else:
        partitions, _ = write_bronze(lake, BronzeWrite("matches", refetched))
        load_raw(lake, RawLoad("matches", "replace_slices", slices=partitions))
    checks, checks_passed = build(lake)
    seasons = sorted({season for _, season in partitions})
    return RefreshResult(
        seasons, checks, checks_passed, sync_seasons(lake, lake, seasons)
    )


def read_refreshed_mart(lake: Lake, result: RefreshResult, mart: str) -> DataFrame:
    """Read a serving table, adding a `refreshed` flag for the rows that the refresh upserted."""
    table = lake.serving(mart)
    upserted = lake.read(mart).filter(F.col("season").isin(*result.seasons))
    upserted = upserted.select(*table.key, F.lit(True).alias("refreshed"))
    flagged = (
        table.read_or_empty()
        .join(upserted, list(table.key), "left")
        .fillna(False, "refreshed")
    )
    return flagged.select(*table.schema.names, "refreshed")
