"""Streaming aggregation of the event log into pressing and carrying counts per 15-minute window of play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchloom.functions.id_sets import count_ids, id_block, id_bitmask
from matchloom.functions.pitch import EVENT_KINDS, event_kinds
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.reshape import union_all
from matchloom.scope import collect_partitions
from matchloom.sources.schemas import STREAM_SCHEMAS
from matchloom.storage.tables import KeyedTable, PartitionedTable
from matchloom.streaming.job import StreamJob, cached

WINDOW_MINUTES = 15

_WINDOW_KEY = ("match_run", "match_id", "team", "match_period", "window_start")
_COUNT_COLUMNS = ("event_count", *EVENT_KINDS)
# Live matches have nearby IDs. Partitioning by ID range means that a batch rewrites few partitions,
# and that accumulating history adds partitions instead of growing existing ones.
MATCHES_PER_RUN = 1024


def _merge_bitmasks(*tables: DataFrame) -> DataFrame:
    by_block = union_all(tables).groupBy(*_WINDOW_KEY, "id_block")
    return by_block.agg(*(F.bit_or(column).alias(column) for column in _COUNT_COLUMNS))


class EventWindows(StreamJob):
    """Counts each team's events per period and 15-minute window of the match clock.

    Windows use match time rather than arrival time, so late events are assigned to the correct window. Duplicates
    can arrive arbitrarily late, so deduplication must track every ID. That would take one state store entry
    per event. Instead, a ledger table stores each window's IDs as bitmasks, one per count column, and the
    counts are derived from it. Setting a bit is idempotent, so batches are safe to replay.
    """

    @property
    def _ledger(self) -> KeyedTable:
        path = f"{self.folder}/ledger"
        schema = STREAM_SCHEMAS["event_ledger"]
        return KeyedTable(
            self.landing.spark, path, schema, ["match_run"], (*_WINDOW_KEY, "id_block")
        )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.landing.spark,
            self._table_path,
            STREAM_SCHEMAS["event_windows"],
            ["match_run"],
        )

    def writer(self) -> DataStreamWriter:
        valid_df = self._arrivals("event_feed").dropna(
            subset=["team", "match_period", "match_minute"]
        )
        derived_columns = {
            "match_run": F.floor(F.col("match_id") / MATCHES_PER_RUN).cast("string"),
            "window_start": F.col("match_minute")
            - F.pmod("match_minute", F.lit(WINDOW_MINUTES)),
            **event_kinds(),
        }
        events_df = valid_df.withColumns(derived_columns).select(
            "event_id", *_WINDOW_KEY, *EVENT_KINDS
        )
        return events_df.writeStream.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, _batch_id: int) -> None:
        bitmasks_df = batch_df.groupBy(
            *_WINDOW_KEY, id_block("event_id").alias("id_block")
        ).agg(
            id_bitmask("event_id").alias("event_count"),
            *(id_bitmask("event_id", F.col(kind)).alias(kind) for kind in EVENT_KINDS),
        )
        with cached(
            _merge_bitmasks(canonicalize_teams(bitmasks_df, self._aliases, "team"))
        ) as updates_df:
            partitions = collect_partitions(updates_df, ["match_run"])
            self._ledger.merge(updates_df, partitions, _merge_bitmasks)
        if partitions:
            by_window = self._ledger.read_if_stored(partitions).groupBy(*_WINDOW_KEY)
            counts_df = by_window.agg(
                *(count_ids(column).alias(column) for column in _COUNT_COLUMNS)
            )
            self._table.replace_partitions(self._table.clustered(counts_df))

    def read(self) -> DataFrame:
        return self._table.read_or_empty().drop("match_run")
