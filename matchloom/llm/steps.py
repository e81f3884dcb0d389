"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchloom.session import materialize

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python hold copies of a batch, so the 64 MB default uses hundreds of MB per task.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def phase(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to use small Arrow batches and clean up shuffle files after each action."""
    previous_settings = {key: spark.conf.get(key) for key in _PHASE_SETTINGS}
    try:
        for key, value in _PHASE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and let Spark clean up its upstream shuffle files.

    A multi-phase job then needs only enough disk space for its largest phase, rather than for all phases combined.
    """
    with phase(df.sparkSession):
        return materialize(df.select("*"))


def file_order_id() -> Column:
    """Return a sort key that follows file order for a DataFrame read directly from Spark-written files.

    Spark orders input files by size, not by name. All rows in a file split get the same key, built from the writer
    task's number and the split's byte offset. Rows from any other source get 0.
    """
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)[^/]*$", 1)
    return F.shiftleft(F.concat(F.lit("0"), task_id).cast("long"), 40) + F.greatest(
        F.input_file_block_start(), F.lit(0)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, id_col: str, limit: int, seed: int) -> DataFrame:
    """Sample about `limit` rows by hash, never more. Return all rows if there are at most `limit`."""
    sample_hash = F.xxhash64(F.lit(seed), id_col)
    return (
        df.filter(F.pmod(sample_hash, F.lit(max(df.count(), 1))) < limit)
        .orderBy(sample_hash)
        .limit(limit)
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the inclusive cumulative sum of `value` within each `by` group, sorted by `order_by`.

    Rows are range-partitioned so that large groups are spread across tasks. One window runs within each partition
    and another over the partition totals. `order_by` must break all ties and the `by` columns must not be null.
    """
    partitioned = checkpoint_and_release_shuffle(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_total = F.sum(value)
    preceding_total = (
        F.sum(partition_total).over(Window.partitionBy(*by).orderBy("_range"))
        - partition_total
    )
    offsets = partitioned.groupBy("_range", *by).agg(preceding_total.alias("_before"))
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_before") + F.sum(value).over(running_window)
    return partitioned.join(offsets, ["_range", *by]).select(
        *df.columns, running_total.alias(output_col)
    )
