"""Top-k, ranks and medians that never sort a whole group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.functions.numbers import exact_mean
from matchloom.operators.joins import lookup_join

# Values in the same log-scale band are within about 0.4% of each other.
_BANDS_PER_LOG_UNIT = 256


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each `by` group, or of the whole table, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles at most `k` rows
    per task.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("bigint")
    )


def value_positions(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the sorted position of each distinct, non-null `value` within its `by` group.

    `rows_at` counts rows equal to the value, `rows_below` rows with a smaller value, and `group_rows` all rows
    with a non-null value. Equal values are pre-aggregated before the shuffle. The distinct values are then binned
    into narrow bands: one window runs within each band and another over the band totals.
    """
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    counts = (
        df.dropna(subset=[*by, value])
        .groupBy(*by, band.alias("_band"), value)
        .agg(F.count("*").alias("rows_at"))
    )
    group_window = Window.partitionBy(*by)
    band_rows = F.sum("rows_at")
    bands = counts.groupBy(*by, "_band").agg(
        (F.sum(band_rows).over(group_window.orderBy("_band")) - band_rows).alias(
            "_below_band"
        ),
        F.sum(band_rows).over(group_window).alias("group_rows"),
    )
    cumulative_count = F.sum("rows_at").over(
        Window.partitionBy(*by, "_band").orderBy(value)
    )
    rows_below = F.col("_below_band") + cumulative_count - F.col("rows_at")
    return counts.join(bands, [*by, "_band"]).select(
        *by, value, "rows_at", rows_below.alias("rows_below"), "group_rows"
    )


def with_rank(
    df: DataFrame, rank_col: str, sort_value: Column, by: Sequence[str]
) -> DataFrame:
    """Add the column `rank_col`: 1 plus the number of rows in the `by` group with a smaller `sort_value`.

    Nulls tie for the last rank. `df` is read twice, so materialize it if it is expensive to compute.
    """
    keyed = df.withColumn(
        "_sort_value", F.coalesce(sort_value.cast("double"), F.lit(math.inf))
    )
    ranks = value_positions(keyed, "_sort_value", by).select(
        *by, "_sort_value", (F.col("rows_below") + 1).alias(rank_col)
    )
    return lookup_join(keyed, ranks, [*by, "_sort_value"]).drop("_sort_value")


def exact_median(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact `median` of a rounded mart column for each `by` group with non-null values."""
    midpoint = F.col("group_rows") / 2
    spans_midpoint = midpoint.between(
        F.col("rows_below"), F.col("rows_below") + F.col("rows_at")
    )
    middle_values = value_positions(df, value, by).filter(spans_midpoint)
    return middle_values.groupBy(*by).agg(exact_mean(value).alias("median"))
