"""Joins that tolerate heavily skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.session import materialize

# Spark coalesces small shuffle partitions but not cached ones, so cache at most one partition per this many rows.
_ROWS_PER_CACHED_PARTITION = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table of any size with few rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits skewed partitions of `df` across
    tasks. That skew optimization applies only when both sides come directly from a shuffle, which is not the
    case if the lookup was just grouped by the same keys. Adding a hash of the keys to the join condition
    forces that shuffle, and lets the sort compare numbers instead of strings. The join keys must have the
    same types on both sides; nulls never match.
    """
    digest = F.xxhash64(*keys).alias("_key_digest")
    joined = df.select("*", digest).join(
        lookup.select("*", digest), ["_key_digest", *keys], how
    )
    return joined.drop("_key_digest")


def hint_hash_join_if_large(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow lookup with unique keys, to avoid sorting the much larger probe side.

    When a lookup is too large to broadcast, Spark falls back to a sort-merge join. With the hint, each task holds
    only its partition of the lookup and streams the other side. Small lookups get no hint, as it would prevent
    the broadcast.
    """
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    broadcast_threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return lookup if size_bytes <= broadcast_threshold else lookup.hint("shuffle_hash")


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the keys with more than `rows_per_salt` rows and the number of `_salts` each needs, or None."""
    counts = df.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
    skewed_keys = materialize(counts.filter(F.col("_salts") > 1))
    return None if skewed_keys.isEmpty() else skewed_keys


def _add_salt(df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("_salts", F.lit(1)))
    return lookup_join(df, skewed_keys, keys).withColumn("_salt", salt).drop("_salts")


def _explode_salts(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    return lookup_join(df, skewed_keys, keys).withColumn("_salt", salts).drop("_salts")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Inner-join two tables whose keys may be skewed on both sides.

    Spark splits skewed partitions by input size, not output size, so the rows of `right` are counted first. Rows
    with a skewed key are salted by content hash into buckets of about `rows_per_salt`, and only the rows of `left`
    with such a key are replicated, once per salt. Neither side is broadcast: both often come from a generator such
    as `explode`, whose output Spark estimates to be no larger than its input.
    """
    skewed_keys = _find_skewed_keys(right, keys, rows_per_salt)
    if skewed_keys is None:
        return left.join(right.hint("merge"), list(keys))
    replicated = _explode_salts(left, skewed_keys, keys)
    salted = _add_salt(right, skewed_keys, keys)
    return replicated.join(salted.hint("merge"), [*keys, "_salt"]).drop("_salt")


@contextmanager
def repeated_join(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = 1_000_000
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the loop-invariant `df` to a table with few rows per key.

    `df` is shuffled and sorted once and cached until the context exits, so each iteration shuffles only the other
    table. Spark cannot split a partition that it does not shuffle, so skewed keys are salted up front, as in
    `many_to_many_join`. `df` should be materialized, as cached partitions are recomputed from it on executor loss.
    """
    skewed_keys = _find_skewed_keys(df, keys, rows_per_salt)
    salted, on = (
        (df, list(keys))
        if skewed_keys is None
        else (_add_salt(df, skewed_keys, keys), [*keys, "_salt"])
    )
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark would not treat a single partition as partitioned by the join keys.
    num_partitions = max(
        2,
        min(
            max_partitions, df.count() // min(rows_per_salt, _ROWS_PER_CACHED_PARTITION)
        ),
    )
    salted = salted.repartition(num_partitions, *on).sortWithinPartitions(*on).persist()

    def join(lookup: DataFrame) -> DataFrame:
        return salted.join(
            (
                lookup
                if skewed_keys is None
                else _explode_salts(lookup, skewed_keys, keys)
            ),
            on,
        ).drop("_salt")

    try:
        # Populate the cache first; the planner only uses its partitioning once it is materialized.
        salted.count()
        yield join
    finally:
        salted.unpersist()


def slice_join(
    df: DataFrame, per_slice: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, without shuffling it, to a table with one row per league, season or both.

    Such a table is bounded by leagues times seasons regardless of data volume, so it is safe to broadcast.
    """
    if not set(keys) <= {"league", "season"}:
        raise ValueError(
            f"A table keyed by {list(keys)} grows with the data; use lookup_join"
        )
    return df.join(F.broadcast(per_slice), list(keys), how)


def lookup_previous_value(
    probes: DataFrame, history: DataFrame, key: str, day: str, value: str
) -> DataFrame:
    """Return the latest `value` in `history` from an earlier day, for each distinct `key` and `day` in `probes`.

    If a day has several values, the maximum is used. Both inputs are aggregated to one row per key and day
    before the window, so each window partition is bounded by the number of days, even for skewed keys.
    """
    timeline = (
        probes.select(key, day, F.lit(True).alias("_probed"))
        .unionByName(history.select(key, day, value), allowMissingColumns=True)
        .dropna(subset=[key, day])
        .groupBy(key, day)
        .agg(F.max(value).alias(value), F.max("_probed").alias("_probed"))
    )
    earlier_days = (
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = timeline.withColumn(
        value, F.last(value, ignorenulls=True).over(earlier_days)
    )
    return forward_filled.filter("_probed").select(key, day, value)
