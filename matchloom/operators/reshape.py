"""Helpers for unpivoting, unioning, repartitioning and aggregating DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack(
    key_col: str,
    value_cols: Sequence[str],
    values_by_key: Mapping[object, Sequence[Column | str]],
) -> Column:
    """Build a generator that emits one row per mapping entry, with its key in `key_col` and values in `value_cols`.

    Equivalent to a union of one projection per entry, but scans the input only once.
    """
    exprs = [
        expr for key, values in values_by_key.items() for expr in (F.lit(key), *values)
    ]
    return F.stack(F.lit(len(values_by_key)), *exprs).alias(key_col, *value_cols)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def repartition_for_fanout(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Spread `df` over all shuffle partitions before a fan-out. Based on input size, Spark would use only a few."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def aggregate_by_block(
    df: DataFrame,
    block_cols: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int,
    max_block_rows: int = 100_000,
) -> DataFrame:
    """Repartition by `block_cols` and apply `aggregate_fn`, which must group by those and additional columns.

    In a large time-ordered feed, each task reads about one row per group. Map-side partial aggregation then sorts
    the task's entire input without reducing it, whereas adjacent rows of a block compress well when shuffled
    together. Only skewed blocks, which are necessarily few, are pre-aggregated and shuffled by the full grouping key.
    """
    block_hash = F.xxhash64(*block_cols)
    block_counts = df.groupBy(block_hash.alias("digest")).count()
    skewed_hashes = [
        row.digest
        for row in block_counts.filter(F.col("count") > max_block_rows).collect()
    ]
    aggregated_df = aggregate_fn(
        df.filter(~block_hash.isin(skewed_hashes)).repartition(
            num_partitions, *block_cols
        )
    )
    return (
        aggregated_df.union(aggregate_fn(df.filter(block_hash.isin(skewed_hashes))))
        if skewed_hashes
        else aggregated_df
    )
