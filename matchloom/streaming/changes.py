"""A changelog table for streaming aggregates, where each micro-batch writes only its changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchloom.scope import build_partition_filter
from matchloom.storage.tables import PartitionedTable

BATCHES_PER_SNAPSHOT = 100


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: each batch appends a partition of changes, and reads return the latest row per key.

    A full snapshot is also written periodically so that readers can skip earlier batches.
    Partitions older than the latest snapshot can be expired. A replayed batch overwrites its own partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows, plus a snapshot if one is due."""
        self._store(changes_df, "changes", batch_id)
        is_snapshot_due = (batch_id + 1) % self.batches_per_snapshot == 0
        if (
            is_snapshot_due
            and ("snapshot", str(batch_id)) not in self._log.partitions()
        ):
            self._store(self.read(), "snapshot", batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        partitions = self._log.partitions()
        snapshot_id = max(
            (int(batch) for kind, batch in partitions if kind == "snapshot"), default=-1
        )
        active_partitions = {
            (kind, batch)
            for kind, batch in partitions
            if (int(batch), kind) >= (snapshot_id, "snapshot")
        }
        log_df = self._log.read_or_empty().filter(
            build_partition_filter(active_partitions, self._log.partition_by)
        )
        value_struct = F.struct(
            *(name for name in self.schema.names if name not in self.key)
        )
        latest_df = log_df.groupBy(*self.key).agg(
            F.max_by(value_struct, F.col("batch").cast("bigint")).alias("latest")
        )
        return latest_df.select(*self.key, "latest.*")

    @property
    def _log(self) -> PartitionedTable:
        schema = (
            StructType(list(self.schema)).add("kind", "string").add("batch", "string")
        )
        return PartitionedTable(self.spark, self.path, schema, ["kind", "batch"])

    def _store(self, df: DataFrame, kind: str, batch_id: int) -> None:
        self._log.replace_partitions(
            df.withColumns({"kind": F.lit(kind), "batch": F.lit(str(batch_id))})
        )
