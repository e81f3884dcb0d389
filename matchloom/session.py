"""Spark session setup and job utilities: shared scratch storage, checkpointing and concurrent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import cycle
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import matchloom
from matchloom.sources.filesystem import staging_folder

# Pickle functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(matchloom)

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open Parquet writer uses a few megabytes of buffers in addition to its compressed rows.
_MAX_FILE_WRITERS = 32
_unsorted_writers = Counter()
_unsorted_writers_lock = threading.Lock()

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on growing tables have no hints: AQE uses runtime statistics to broadcast or to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many similar stages, and the default 100-entry codegen cache evicts classes before they are reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("matchloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with the config of `spark` plus `overrides`. `spark` is unchanged."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    If unset, local mode falls back to a temporary directory. On a cluster the missing setting raises an
    error, because losing an executor would also lose its local data.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if urlparse(shared_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def relay(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that truncates lineage between iterations by writing to two alternating staging directories.

    Checkpoints are unsuitable because they retain Spark's size estimate, which every join multiplies. After a dozen
    iterations it has millions of digits and planning stalls. Reading back from Parquet resets it to the actual size.
    The directories are deleted on exit, so `materialize` any result that is needed afterwards.
    """
    with staging_folder(spark, get_shared_dir(spark).rstrip("/")) as staging_dir:
        paths = cycle([f"{staging_dir}/even", f"{staging_dir}/odd"])

        def truncate_lineage(rows: DataFrame) -> DataFrame:
            path = next(paths)
            rows.write.parquet(path, mode="overwrite")
            return spark.read.schema(rows.schema).parquet(path)

        yield truncate_lineage


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so partitioned writes keep a file open per partition.

    Otherwise each task first sorts all its rows, which take about 20 times their Parquet size. Spark still sorts
    the remaining rows once a task reaches the writer limit. An existing session setting is preserved. Contexts may
    overlap across threads: they are reference-counted, and the last to exit unsets the config.
    """
    with _unsorted_writers_lock:
        if (
            owns_setting := spark in _unsorted_writers
            or spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
        ):
            spark.conf.set(MAX_FILE_WRITERS_KEY, _MAX_FILE_WRITERS)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(MAX_FILE_WRITERS_KEY)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as statuses or model weights.

    Using Arrow embeds the rows in the query plan, so reading them does not start a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables do not leave executors idle.

    Results are returned in the order of `items`. Any exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
