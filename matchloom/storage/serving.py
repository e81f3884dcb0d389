"""Publish marts to downstream consumers as keyed serving tables and JSON exports."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.models.lineage import ModelSource
from matchloom.operators.reshape import union_all
from matchloom.scope import SLICE_KEY
from matchloom.session import materialize, run_concurrently, create_small_df
from matchloom.sources.schemas import MART_KEYS, MODEL_SCHEMAS, nan_to_null
from matchloom.storage.lake import Lake
from matchloom.storage.loading import append_new_slices, row_counts

logger = logging.getLogger(__name__)

_SYNC_COUNTS_SCHEMA = (
    "mart string, season string, inserted bigint, updated bigint, rejected bigint"
)
# Display sort order for each mart within a slice, as {column: ascending}.
_DISPLAY_SORT_ORDERS = {
    "league_standings": {"points": False, "goal_difference": False},
    "winning_profiles": {},
    "player_performance": {"total_xg": False},
    "tactical_analysis": {"avg_ppda": True},
    "team_comparison": {"points": False},
    "head_to_head": {"matches_played": False},
}


def sort_for_display(df: DataFrame, mart: str) -> DataFrame:
    """Sort a mart's rows for display. Marts are stored unsorted to avoid a shuffle on every build."""
    sort_order = (
        dict.fromkeys(SLICE_KEY, True)
        | _DISPLAY_SORT_ORDERS[mart]
        | dict.fromkeys(MART_KEYS[mart], True)
    )
    return df.orderBy(*sort_order, ascending=list(sort_order.values()))


def select_mart_seasons(
    models: ModelSource, mart: str, seasons: Collection[str]
) -> DataFrame:
    """Select the given seasons of a mart in schema column order, replacing NaN with null."""
    if mart not in MART_KEYS:
        raise ValueError(f"Unknown mart {mart!r}; choose from {', '.join(MART_KEYS)}")
    df = models.read(mart).filter(F.col("season").isin(*seasons))
    return nan_to_null(df.selectExpr(*MODEL_SCHEMAS[mart].names))


def bootstrap_serving(
    lake: Lake, models: ModelSource, marts: Collection[str] = tuple(MART_KEYS)
) -> None:
    """Bulk load missing seasons into the serving tables, dropping rows with a null key column."""

    def backfill_mart(mart: str) -> None:
        table = lake.serving(mart)
        table.recover()
        append_new_slices(
            table,
            table.clustered(nan_to_null(models.read(mart)).dropna(subset=table.key)),
        )

    run_concurrently(lake.spark, backfill_mart, marts)


def sync_seasons(
    lake: Lake, models: ModelSource, seasons: Collection[str]
) -> DataFrame:
    """Upsert the given seasons of all six marts into the serving tables. Rows are never deleted.

    Returns inserted, updated and rejected row counts per mart and season. Rows with a null key column are
    written to `Lake.rejected`. A mart with duplicate keys raises `ValueError` before it is written.
    """
    sync_results = run_concurrently(
        lake.spark, lambda mart: _sync_mart(lake, models, mart, seasons), MART_KEYS
    )
    return create_small_df(
        lake.spark,
        [row for mart_counts in sync_results for row in mart_counts],
        _SYNC_COUNTS_SCHEMA,
    )


def _sync_mart(
    lake: Lake, models: ModelSource, mart: str, seasons: Collection[str]
) -> list[tuple]:
    table = lake.serving(mart)
    table.recover()
    source_df = materialize(select_mart_seasons(models, mart, seasons))
    has_valid_key = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    )

    target_df = table.read_or_empty().filter(F.col("season").isin(*seasons))
    key_counts_df = source_df.groupBy(*table.key).count()
    key_counts_df = key_counts_df.join(
        target_df.select(*table.key, F.lit(True).alias("is_served")),
        list(table.key),
        "left",
    )
    season_counts_df = key_counts_df.groupBy("season").agg(
        F.count_if(has_valid_key & F.col("is_served").isNull()).alias("inserted"),
        F.count_if("is_served").alias("updated"),
        F.sum(F.when(has_valid_key, 0).otherwise(F.col("count"))).alias("rejected"),
        F.count_if(has_valid_key & (F.col("count") > 1)).alias("repeated"),
    )
    season_counts = season_counts_df.collect()

    if duplicate_key_count := sum(row.repeated for row in season_counts):
        raise ValueError(
            f"{mart} was not synced: {duplicate_key_count} of its keys occur more than once"
        )
    if not season_counts:
        logger.info("%s has no rows in %s and is skipped", mart, ", ".join(seasons))
    if rejected_count := sum(row.rejected for row in season_counts):
        logger.warning(
            "%d rows of %s have a null key column and are set aside",
            rejected_count,
            mart,
        )
        lake.rejected(mart).replace_partitions(
            table.clustered(source_df.filter(~has_valid_key))
        )
    table.upsert(
        source_df.filter(has_valid_key),
        [(row.season,) for row in season_counts if row.inserted or row.updated],
    )
    return [
        (mart, row.season, row.inserted, row.updated, row.rejected)
        for row in season_counts
    ]


def build_serving_report(lake: Lake, sync_counts_df: DataFrame) -> DataFrame:
    """Combine the `sync_seasons` counts with current serving table row counts for all served seasons."""
    served_counts_df = row_counts(
        {mart: lake.serving(mart).read_or_empty() for mart in MART_KEYS}, by=["season"]
    )
    counts_df = union_all(
        [sync_counts_df, served_counts_df.toDF("mart", "season", "served_rows")]
    ).fillna(0)
    return counts_df.groupBy("mart", "season").agg(
        *(
            F.sum(column).alias(column)
            for column in ("inserted", "updated", "rejected")
        ),
        F.sum(F.col("served_rows") - F.col("inserted") - F.col("updated")).alias(
            "untouched"
        ),
        F.sum("served_rows").alias("served_rows"),
    )


def export_season(models: ModelSource, mart: str, season: str, path: str) -> None:
    """Write one season of a mart to a new directory as strict JSON Lines with explicit nulls."""
    select_mart_seasons(models, mart, [season]).write.json(path, ignoreNullFields=False)


def read_export(spark: SparkSession, mart: str, path: str) -> DataFrame:
    """Read a JSON export, returning the parsed mart columns, null field count and raw `record` for each line."""
    fields = F.from_json("value", MODEL_SCHEMAS[mart], {"mode": "FAILFAST"})
    parsed_df = spark.read.text(path).select(
        fields.alias("fields"), F.col("value").alias("record")
    )
    null_count = sum(
        F.col("fields")[name].isNull().cast("bigint")
        for name in MODEL_SCHEMAS[mart].names
    )
    return parsed_df.select("fields.*", null_count.alias("null_fields"), "record")
