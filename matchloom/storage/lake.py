"""Directory layout of the data lake, relative to its root.

bronze/<source>/<table>/league=*/season=*   conformed feeds, as delivered by each provider
raw/<table>/league=*/season=*               data loaded as input for the models
quarantine/<table>/shard=*                  rejected rows from fetched files
fetch_log/table_name=*                      ingestion result for each fetched file
<layer>/<model>/[league=*/]season=*         staging, intermediate and marts
serving/<mart>/season=*                     keyed, upsert-only copies of the marts
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchloom.models.lineage import MODELS
from matchloom.scope import SLICE_KEY
from matchloom.session import new_work_dir
from matchloom.sources import filesystem
from matchloom.sources.schemas import (
    FETCH_REPORT_SCHEMA,
    MART_KEYS,
    MODEL_SCHEMAS,
    QUARANTINE_SCHEMA,
    RAW_SCHEMAS,
    with_string_columns,
)
from matchloom.storage.tables import KeyedTable, PartitionedTable

# Default provider for each conformed table.
DEFAULT_SOURCES = {
    "matches": "xg",
    "player_stats": "xg",
    "lineups": "lineup",
    "events": "event",
}

_SEASON_PARTITION_COLUMNS = ("season",)


def _get_raw_schema(table: str) -> StructType:
    if table not in RAW_SCHEMAS:
        raise ValueError(
            f"Unknown table {table!r}; choose from {', '.join(RAW_SCHEMAS)}"
        )
    return RAW_SCHEMAS[table]


@dataclass(frozen=True)
class Lake:
    """Access to the bronze, raw, model and serving tables under `root`."""

    spark: SparkSession
    root: str

    @classmethod
    def in_work_folder(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared work directory."""
        return cls(spark, new_work_dir(spark, "lake"))

    def bronze(self, table: str, source: str | None = None) -> PartitionedTable:
        """Return the bronze table for `source`, or for the table's default provider if omitted."""
        schema = _get_raw_schema(table)
        path = f"{self.root}/bronze/{source or DEFAULT_SOURCES[table]}/{table}"
        return PartitionedTable(self.spark, path, schema, SLICE_KEY)

    def bronze_by_file(self, table: str) -> KeyedTable:
        """Return the bronze table keyed by `source_file`, which is null for rows loaded from a full feed."""
        schema = with_string_columns(_get_raw_schema(table), "source_file")
        return KeyedTable(
            self.spark, self.bronze(table).path, schema, SLICE_KEY, ["source_file"]
        )

    def quarantine(self, table: str) -> KeyedTable:
        """Return the quarantine table of rows rejected from fetched files, sharded by source file."""
        _get_raw_schema(table)
        return KeyedTable(
            self.spark,
            f"{self.root}/quarantine/{table}",
            QUARANTINE_SCHEMA,
            ["shard"],
            ["source_file"],
        )

    def fetch_log(self) -> KeyedTable:
        """Return the table holding the latest ingestion report for each fetched file."""
        schema = with_string_columns(FETCH_REPORT_SCHEMA, "table_name")
        return KeyedTable(
            self.spark, f"{self.root}/fetch_log", schema, ["table_name"], ["file"]
        )

    def bronze_datasets(self) -> list[tuple[str, str]]:
        """List the `(source, table)` pairs in the bronze layer."""
        data_dirs = filesystem.list_data_dirs(
            self.spark, f"{self.root}/bronze", depth=2
        )
        return sorted(
            (source, table) for source, table in data_dirs if table in RAW_SCHEMAS
        )

    def raw(self, table: str) -> PartitionedTable:
        """Return the named raw table."""
        return PartitionedTable(
            self.spark, f"{self.root}/raw/{table}", _get_raw_schema(table), SLICE_KEY
        )

    def model(self, name: str, by_slice: bool = False) -> PartitionedTable:
        """Return the table for the named model.

        A full build partitions by season to produce fewer files. Rebuilding individual slices requires the table to
        have been written with `by_slice`. Either setting can read both partition layouts.
        """
        path = f"{self.root}/{MODELS[name].layer}/{name}"
        return PartitionedTable(
            self.spark,
            path,
            MODEL_SCHEMAS[name],
            SLICE_KEY if by_slice else _SEASON_PARTITION_COLUMNS,
        )

    def serving(self, mart: str) -> KeyedTable:
        """Return the serving table for a mart."""
        path = f"{self.root}/serving/{mart}"
        return KeyedTable(
            self.spark,
            path,
            MODEL_SCHEMAS[mart],
            _SEASON_PARTITION_COLUMNS,
            MART_KEYS[mart],
        )

    def rejected(self, mart: str) -> PartitionedTable:
        """Return the table of mart rows rejected for a null key column.

        Each season holds the rows from its most recent sync that rejected any.
        """
        return PartitionedTable(
            self.spark,
            f"{self.root}/rejected/{mart}",
            MODEL_SCHEMAS[mart],
            _SEASON_PARTITION_COLUMNS,
        )

    def read(self, name: str) -> DataFrame:
        """Read a built model, raising `FileNotFoundError` if it is missing or only partially built."""
        table = self.model(name, by_slice=True)
        if not table.is_complete():
            raise FileNotFoundError(
                f"The model {name} has not been built in {self.root}"
            )
        return table.read()
