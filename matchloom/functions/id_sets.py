"""Exact sets of integers, such as event ids, stored as 64-bit bitmasks.

Add `id_block` to the grouping keys and aggregate with `id_bitmask`. Duplicate ids set the same bit, so they
count once, and ids in the same block share a row. Partial aggregation runs map-side, which makes the shuffle
up to 64 times smaller than with `distinct`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


def id_block(ids: Column | str) -> Column:
    """Return the index of the block of 64 consecutive integers that contains each id."""
    return F.shiftright(ids, _BLOCK_BITS)


def id_bitmask(ids: Column | str, condition: Column | None = None) -> Column:
    """Aggregate one block's ids into a bitmask, optionally including only rows that match `condition`."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(ids, F.lit(_BLOCK_SIZE)).cast("int"),
    )
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def count_ids(bitmask: Column | str) -> Column:
    """Count the ids across a group's bitmasks, which must represent disjoint sets."""
    return F.sum(F.bit_count(bitmask))
