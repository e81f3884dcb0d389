"""Base class and helpers for streaming jobs: output and checkpoint locations, and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchloom.session import is_local_mode
from matchloom.sources.feeds import LandingZone

# Spark cannot split a hot key within a stateful batch, so backlogs are processed in bounded micro-batches.
FILES_PER_BATCH = 500
# Rows can arrive arbitrarily late, so no job sets a watermark and state never expires. State is therefore kept
# on disk in RocksDB, with changelog checkpointing so that each batch uploads only its changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the session config at startup."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Streams cannot coalesce small shuffle partitions, and each of the default 200 would open its own state stores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions. Lost blocks are recomputed from the stream's checkpoint."""
    try:
        yield batch_df.persist()
    finally:
        batch_df.unpersist()


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a stream, without a shuffle.

    Streaming deduplication shuffles every row, which would send all duplicates of a hot row to one task.
    Calling this before `distinct` has the same effect as partial aggregation in a batch job.
    """

    def distinct_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(distinct_per_batch, df.schema)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Streams from a landing zone into a table. Restarting with the same `folder` resumes from the checkpoint."""

    landing: LandingZone
    folder: str
    files_per_batch: int = FILES_PER_BATCH

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as '1 minute', or by default process available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _apply_state_store_defaults(self.landing.spark):
            return (
                self.writer()
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all files that have landed since the last run and return the output table."""
        self.start().awaitTermination()
        return self.read()

    def _arrivals(self, *feeds: str) -> DataFrame:
        return self.landing.stream(*feeds, files_per_batch=self.files_per_batch)

    @property
    def _aliases(self) -> DataFrame:
        return self.landing.read("team_aliases")

    @property
    def _table_path(self) -> str:
        return f"{self.folder}/table"
