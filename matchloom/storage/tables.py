"""Partitioned Parquet tables with atomic writes per partition.

Spark's dynamic partition overwrite writes each partition to a hidden staging directory and then renames it into
place, so an interrupted write leaves no partial data visible. Full-table overwrites work the same way.
This requires storage with atomic directory renames, such as HDFS, and a single writer per table.
"""

import re
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchloom.scope import describe_slices, build_partition_filter
from matchloom.session import create_small_df, unsorted_writes
from matchloom.sources import filesystem
from matchloom.sources.formats import HIVE_DEFAULT_PARTITION

# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _format_partition_dir(column: str, value: str) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped or HIVE_DEFAULT_PARTITION}"


def _parse_partition_value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2].removeprefix(HIVE_DEFAULT_PARTITION))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with an explicit schema, partitioned by non-null, low-cardinality string columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def partitions(self) -> set[tuple[str, ...]]:
        """Return existing partitions using only the directory listing. Only a missing table is treated as empty."""
        partition_dirs = filesystem.list_data_dirs(
            self.spark, self.location(), len(self.partition_by)
        )
        return {
            tuple(map(_parse_partition_value, dir_names))
            for dir_names in partition_dirs
        }

    def read(self) -> DataFrame:
        """Read the full table in schema column order. Raise FileNotFoundError if it does not exist."""
        location = self.location()
        if not filesystem.exists(self.spark, location):
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return self._scan(location, [location])

    def read_or_empty(self) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist."""
        if not filesystem.exists(self.spark, self.location()):
            return create_small_df(self.spark, [], self.schema)
        return self.read()

    def read_partitions(self, partitions: Collection[tuple[str, ...]]) -> DataFrame:
        """Read the given partitions. Raise FileNotFoundError if any of them is missing."""
        if missing := set(partitions) - self.partitions():
            raise FileNotFoundError(
                f"{self.path} does not hold {describe_slices(missing)}"
            )
        return self.read().filter(build_partition_filter(partitions, self.partition_by))

    def read_if_stored(
        self, partitions: Collection[tuple[str, ...]]
    ) -> DataFrame | None:
        """Read the `partitions` that exist, or return None if none do. Other partitions are never listed."""
        location = self.location()
        partition_paths = [
            self._folder(location, partition) for partition in sorted(partitions)
        ]
        existing_paths = [
            path for path in partition_paths if filesystem.has_data(self.spark, path)
        ]
        return self._scan(location, existing_paths) if existing_paths else None

    def files(self, partition: tuple[str, ...]) -> set[filesystem.StoredFile]:
        """List a partition's data files. Spark generates unique file names, so rewrites are detectable."""
        partition_path = self._folder(self.location(), partition)
        exists = filesystem.exists(self.spark, partition_path)
        return set(
            filesystem.list_files(self.spark, partition_path, with_hidden=False)
            if exists
            else ()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` for writing: coalesce small partitions and split large ones across tasks.

        Use this after a join or aggregation that may have spread each partition over all tasks. Copying an
        existing table already produces large files without a shuffle.
        """
        return df.hint("rebalance", *self.partition_by)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        self._finish_swap()
        self._write(df, self.path, "dynamic")

    def retire_partitions(self, partitions: Collection[tuple[str, ...]]) -> None:
        """Archive `partitions` by moving them from the table to `<table>.versions`. Missing ones are skipped."""
        self._finish_swap()
        archive_path = f"{self.path}.versions/until-{time.time_ns()}"
        for partition in partitions:
            if filesystem.exists(self.spark, self._folder(self.path, partition)):
                filesystem.rename(
                    self.spark,
                    self._folder(self.path, partition),
                    self._folder(archive_path, partition),
                )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the full table with `df`, leaving it unchanged if the write fails.

        The data is written to a staging directory and renamed into place. The previous version is archived under
        `<table>.versions` for rollback; expire archived versions by age.
        """
        self._finish_swap()
        with filesystem.staging_folder(
            self.spark, f"{self.path}.versions"
        ) as staging_path:
            self._write(df, staging_path, "static")
            filesystem.rename(self.spark, staging_path, self._next_version)
        self._finish_swap()

    def is_complete(self) -> bool:
        """Return whether the table has a `_SUCCESS` marker from a completed write."""
        return filesystem.exists(self.spark, f"{self.location()}/_SUCCESS")

    def location(self) -> str:
        """Where the rows are. A complete new version counts even if the job stopped before swapping it in."""
        return (
            self._next_version
            if filesystem.exists(self.spark, self._next_version)
            else self.path
        )

    @property
    def _next_version(self) -> str:
        return f"{self.path}.versions/next"

    def _folder(self, base_path: str, partition: tuple[str, ...]) -> str:
        return "/".join(
            [base_path, *map(_format_partition_dir, self.partition_by, partition)]
        )

    def _scan(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        columns = [
            f"ifnull({name}, '') AS {name}" if name in self.partition_by else name
            for name in self.schema.names
        ]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .selectExpr(*columns)
        )

    def _finish_swap(self) -> None:
        if filesystem.exists(self.spark, self._next_version):
            if filesystem.exists(self.spark, self.path):
                filesystem.rename(
                    self.spark,
                    self.path,
                    f"{self.path}.versions/until-{time.time_ns()}",
                )
            filesystem.rename(self.spark, self._next_version, self.path)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        writer = df.selectExpr(*self.schema.names).write.options(**options)
        with unsorted_writes(df.sparkSession):
            writer.parquet(path, mode="overwrite", partitionBy=list(self.partition_by))


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A partitioned table that supports upserts and merges by key.

    A merge rewrites only the affected partitions. There is no other copy of their existing rows, so the
    merged partitions are first written to a write-ahead journal next to the table. If the job fails during
    the overwrite, `recover` completes it by replaying the journal.
    """

    key: Sequence[str]

    def upsert(
        self, updates_df: DataFrame, partitions: Collection[tuple[str, ...]]
    ) -> None:
        """Upsert rows by key. `updates_df` must have unique, non-null keys and fall within `partitions`."""
        self.merge(updates_df, partitions, self._prefer_updates)

    def merge(
        self,
        updates_df: DataFrame,
        partitions: Collection[tuple[str, ...]],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite `partitions`, which must cover all updates, with `merge_fn(existing_df, updates_df)`."""
        self.recover()
        if not partitions:
            return
        existing_df = self.read_if_stored(partitions)
        if existing_df is None:
            self.replace_partitions(self.clustered(updates_df))
        else:
            self.clustered(merge_fn(existing_df, updates_df)).write.parquet(
                self._journal, mode="overwrite"
            )
            filesystem.set_flag(self.spark, self._journal_pending, True)
            self.recover()

    def recover(self) -> None:
        """Replay the journal if it was fully written and is still marked as pending."""
        if filesystem.is_flag_set(self.spark, self._journal_pending):
            self.replace_partitions(
                self.spark.read.schema(self.schema).parquet(self._journal)
            )
            filesystem.set_flag(self.spark, self._journal_pending, False)

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal/rows"

    @property
    def _journal_pending(self) -> str:
        return f"{self.path}.journal/pending"

    def _prefer_updates(
        self, existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return existing_df.join(updates_df, list(self.key), "left_anti").unionByName(
            updates_df
        )
