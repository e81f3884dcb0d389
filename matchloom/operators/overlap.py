"""Compare two sets of values per group without collecting either set on one node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.numbers import percent
from matchloom.operators.ranking import top_k
from matchloom.operators.reshape import union_all


def set_overlap(
    left: DataFrame, right: DataFrame, value: str, by: Sequence[str], examples: int = 0
) -> DataFrame:
    """Measure the overlap between the distinct, non-null values of `left` and `right` in each `by` group.

    `left_values`, `right_values` and `shared_values` are distinct counts, and `overlap_pct` is the percentage of
    left values also found on the right. `on_both_sides` is true if both have rows in the group, even if all their
    values are null. If `examples` is set, `first_missing` lists that many of the smallest left-only values.
    """
    sides = {"in_left": left, "in_right": right}
    flagged = union_all(
        df.select(*by, value, F.isnotnull(value).alias(side))
        for side, df in sides.items()
    )
    membership = flagged.groupBy(*by, value).agg(
        *(F.max(side).alias(side) for side in sides)
    )
    in_left = F.col("in_left")
    in_right = F.col("in_right")
    metrics = [
        F.count_if(in_left).alias("left_values"),
        F.count_if(in_right).alias("right_values"),
        F.count_if(in_left & in_right).alias("shared_values"),
        ((F.count(in_left) > 0) & (F.count(in_right) > 0)).alias("on_both_sides"),
    ]
    if examples:
        missing_examples = top_k(
            membership.filter(in_left & in_right.isNull()), [value], examples, by
        )
        membership = union_all(
            [membership, missing_examples.select(*by, F.col(value).alias("example"))]
        )
        metrics.append(F.sort_array(F.collect_list("example")).alias("first_missing"))
    return (
        membership.groupBy(*by)
        .agg(*metrics)
        .withColumn("overlap_pct", percent("shared_values", "left_values"))
    )
