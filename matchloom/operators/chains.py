"""Resolve pointer chains of any length to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.joins import lookup_join
from matchloom.session import materialize, relay


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow `target` pointers from each distinct `source`, returning the terminal node `end` and the `hops` to it.

    A node is terminal if it has no row or points to itself; a self-loop does not count as a hop. Both columns are
    null for chains that lead into a cycle. Uses pointer jumping: each iteration extends every path by the path that
    starts at its current end, so a chain of a million hops needs 21 joins. Each iteration resolves at least the
    shortest unresolved acyclic path, so if none is resolved, all remaining paths must lead into cycles.
    """
    is_hop = F.col("source") != F.col("target")
    paths = pointers.select(
        "source", F.col("target").alias("end"), is_hop.cast("bigint").alias("hops")
    )
    with relay(pointers.sparkSession) as checkpoint:
        paths, prev_open_count = (
            checkpoint(paths.withColumn("is_open", F.col("hops") > 0)),
            None,
        )
        while (open_count := paths.filter("is_open").count()) not in (
            0,
            prev_open_count,
        ):
            next_paths = paths.select(
                F.col("source").alias("end"),
                F.struct("end", "hops", "is_open").alias("onward"),
            )
            extended_paths = lookup_join(paths, next_paths, ["end"]).select(
                "source",
                F.coalesce("onward.end", "end").alias("end"),
                (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                F.coalesce("onward.is_open", F.lit(False)).alias("is_open"),
            )
            paths, prev_open_count = checkpoint(extended_paths), open_count
        resolved_cols = (
            F.when(~F.col("is_open"), F.col(name)).alias(name)
            for name in ("end", "hops")
        )
        return materialize(paths.select("source", *resolved_cols))
