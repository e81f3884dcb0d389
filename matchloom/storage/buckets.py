"""Copies of the marts bucketed and sorted by team season for shuffle-free joins.

Many analyses join player and team marts on the team-season key. Bucketing both by that key with the same bucket
count co-locates matching rows, so neither joins nor team-season aggregations need a shuffle. Spark only reads
bucketing metadata from its catalog, so each session registers the directories as external tables; the built-in
in-memory catalog is sufficient. Each bucket is read by one task, so size the bucket count for the largest mart.
"""

import hashlib
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchloom.models.lineage import ModelSource
from matchloom.scope import TEAM_SEASON_KEY
from matchloom.session import run_concurrently
from matchloom.sources import filesystem
from matchloom.sources.schemas import MART_KEYS, MODEL_SCHEMAS

TEAM_MARTS = tuple(
    mart for mart, key in MART_KEYS.items() if set(TEAM_SEASON_KEY) <= set(key)
)

_BUCKET_COUNT_FILE = "_buckets"


def _catalog_name(base_dir: str, mart: str) -> str:
    return f"{mart}_{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"


@dataclass(frozen=True)
class BucketedMarts:
    """Reader for marts written to `folder` by `write_bucketed`, in this session or an earlier one."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a mart through the catalog so the planner can use its bucketing."""
        path = f"{self.folder}/{name}"
        table_name = _catalog_name(self.folder, name)
        bucket_columns = ", ".join(TEAM_SEASON_KEY)
        buckets = int(
            filesystem.read_bytes(self.spark, f"{self.folder}/{_BUCKET_COUNT_FILE}")
        )
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"{self.folder} has no bucketed copy of {name}")
        location = (
            filesystem.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({MODEL_SCHEMAS[name].toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(table_name)


def write_bucketed(
    models: ModelSource,
    output_dir: str,
    marts: Collection[str] = TEAM_MARTS,
    buckets: int | None = None,
) -> BucketedMarts:
    """Write `marts` to a new `output_dir`, with one sorted file per bucket.

    `buckets` defaults to the number of shuffle partitions. The bucket count file is written last, so a partial
    write cannot be read.
    """
    if not marts or not set(marts) <= set(TEAM_MARTS):
        raise ValueError(
            f"Choose marts that are keyed by team season: {', '.join(TEAM_MARTS)}"
        )
    mart_dfs = {
        mart: models.read(mart).select(*MODEL_SCHEMAS[mart].names) for mart in marts
    }
    spark = next(iter(mart_dfs.values())).sparkSession
    if filesystem.has_data(spark, output_dir):
        raise ValueError(f"{output_dir} is in use; bucketed marts need a new folder")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_mart(mart: str) -> None:
        writer = (
            mart_dfs[mart]
            .repartition(buckets, *TEAM_SEASON_KEY)
            .write.bucketBy(buckets, *TEAM_SEASON_KEY)
        )
        path = filesystem.qualify_path(spark, f"{output_dir}/{mart}")
        writer.sortBy(*TEAM_SEASON_KEY).saveAsTable(
            _catalog_name(output_dir, mart), "parquet", path=path
        )

    run_concurrently(spark, write_mart, marts)
    filesystem.write_bytes(
        spark, f"{output_dir}/{_BUCKET_COUNT_FILE}", str(buckets).encode()
    )
    return BucketedMarts(spark, output_dir)
