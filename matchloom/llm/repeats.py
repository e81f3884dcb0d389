"""Counting fingerprints of sliding windows over a whole corpus, to find the windows that occur more than once.

There are about as many windows as words, so what is shuffled per window decides the cost. Each task cuts its
sequences into *blocks* of a few megabytes. A block sends out each of its distinct fingerprints once, as 12 bytes
in a packed array: the hash and its number in the block. Spark counts the hashes and returns the numbers of the
repeated ones to the block's *directory*, which turns them back into places in the sequences. A passage that is
in a third of all documents therefore costs one row per block, not one per document.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.llm.arrays import (
    to_list_array,
    flatten,
    lengths_to_offsets,
    find_run_boundaries,
    slices,
)
from matchloom.llm.steps import get_shuffle_partitions

BLOCK_BYTES = 4 << 20

# Number of windows hashed at a time, chosen so that the arrays fit in the CPU cache.
_STRIDE = 1 << 15
# A home ID identifies a block and one run of 2 ** _HOME_BUCKET_BITS consecutive fingerprints within it.
_HOME_BUCKET_BITS = 6
_BLOCK_SHIFT = 20
_PACKET_SCHEMA = (
    "bucket int, block long, hashes array<long>, numbers array<int>, directory binary"
)


class Fingerprints(NamedTuple):
    """Fingerprints of consecutive windows. One fingerprint may cover several adjacent windows."""

    widths: np.ndarray  # number of windows each fingerprint covers
    hashes: np.ndarray  # hash values to count
    routes: (
        np.ndarray
    )  # partitioning hash that determines where each fingerprint is counted


# Takes a slice of units and the window start offsets within that slice.
Fingerprinter = Callable[[np.ndarray, np.ndarray], Fingerprints]


def _fingerprint_block(
    column: pa.Array, window: int, fingerprinter: Fingerprinter
) -> tuple[np.ndarray, list]:
    """Return the window count of each sequence in a block and the fingerprints for each stride."""
    units, offsets = flatten(column)
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - window + 1, 0)
    is_start = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )
    strides = (
        (offset, np.flatnonzero(is_start[offset : offset + _STRIDE]))
        for offset in range(0, len(units), _STRIDE)
    )
    return n_windows, [
        fingerprinter(units[offset : offset + starts[-1] + window], starts)
        for offset, starts in strides
        if len(starts)
    ]


def _build_packets(
    block: int, fingerprints: Fingerprints, buckets: int, **directory: np.ndarray
) -> pa.RecordBatch:
    """Build one row of distinct fingerprints per non-empty bucket, plus one row with the serialized directory."""
    hash_order = np.argsort(fingerprints.hashes).astype(np.int32)
    hash_boundaries = find_run_boundaries(fingerprints.hashes[hash_order])
    unique_indices = np.minimum.reduceat(hash_order, hash_boundaries[:-1])
    original_indices = np.repeat(unique_indices, np.diff(hash_boundaries))
    is_duplicate = original_indices != hash_order
    widths = fingerprints.widths.astype(np.min_scalar_type(fingerprints.widths.max()))
    buffer = io.BytesIO()
    np.savez(
        buffer,
        widths=widths,
        copies=hash_order[is_duplicate],
        originals=original_indices[is_duplicate],
        **directory,
    )

    bucket_ids = ((fingerprints.routes[unique_indices] >> 32) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    unique_indices = unique_indices[bucket_order]
    bucket_ids = bucket_ids[bucket_order]
    bucket_boundaries = find_run_boundaries(bucket_ids)
    offsets = np.append(bucket_boundaries, bucket_boundaries[-1])
    return pa.record_batch(
        {
            "bucket": np.append(
                bucket_ids[bucket_boundaries[:-1]],
                (int(fingerprints.hashes.sum()) >> 32) % buckets,
            ).astype(np.int32),
            "block": np.full(len(bucket_boundaries), block, np.int64),
            "hashes": to_list_array(
                fingerprints.hashes[unique_indices].view(np.int64), offsets
            ),
            "numbers": to_list_array(unique_indices, offsets),
            "directory": pa.array(
                [None] * (len(bucket_boundaries) - 1) + [buffer.getvalue()], pa.binary()
            ),
        }
    )


def _count(packets: DataFrame, buckets: int, with_homes: bool) -> DataFrame:
    """Return each block's directory and the indices (and optional home IDs) of fingerprints shared across blocks."""
    entries = packets.repartitionById(buckets, "bucket").select(
        "*", F.posexplode_outer("hashes").alias("at", "hash")
    )
    entries = entries.withColumn("number", F.get("numbers", "at"))
    hash_window = Window.partitionBy("hash", "bucket")
    home_id = F.shiftleft("block", _BLOCK_SHIFT).bitwiseXOR(
        F.shiftright("number", _HOME_BUCKET_BITS)
    )
    counts = entries.withColumns(
        {
            "blocks": F.count("*").over(hash_window),
            "home": F.min(home_id).over(hash_window),
        }
    )
    return (
        counts.filter((F.col("blocks") > 1) | F.col("directory").isNotNull())
        .groupBy("block")
        .agg(
            F.collect_list("directory")[0].alias("directory"),
            F.collect_list("number").alias("numbers"),
            *([F.collect_list("home").alias("homes")] if with_homes else []),
        )
    )


def _merge_repeats_into_ranges(
    block_result: dict[str, pa.Scalar], keys: Sequence[str]
) -> pa.RecordBatch:
    """Merge a block's repeated fingerprints into ranges of window starts, with one row per sequence."""
    directory = dict(np.load(io.BytesIO(block_result["directory"].as_py())))
    original_indices = directory["originals"]
    shared_indices = block_result["numbers"].values.to_numpy()
    home_ids = np.full(len(directory["widths"]), -1, np.int64)
    if "homes" in block_result:
        home_ids[original_indices] = np.int64(
            block_result["block"].as_py() << _BLOCK_SHIFT
        ) ^ (original_indices >> _HOME_BUCKET_BITS)
        home_ids[shared_indices] = block_result["homes"].values.to_numpy()
    else:
        home_ids[original_indices] = home_ids[shared_indices] = 0
    home_ids[directory["copies"]] = home_ids[original_indices]

    window_offsets = lengths_to_offsets(directory["widths"])
    row_offsets = lengths_to_offsets(directory["windows"])
    row_indices = np.repeat(
        np.arange(len(row_offsets) - 1),
        np.diff(np.searchsorted(window_offsets, row_offsets)),
    )
    run_boundaries = find_run_boundaries(row_indices, home_ids)
    is_repeated = home_ids[run_boundaries[:-1]] >= 0
    run_starts = run_boundaries[:-1][is_repeated]
    run_ends = run_boundaries[1:][is_repeated]
    row_indices = row_indices[run_starts]
    row_boundaries = find_run_boundaries(row_indices)
    return pa.record_batch(
        {
            **dict(zip(keys, directory["keys"][:, row_indices[row_boundaries[:-1]]])),
            "starts": to_list_array(
                window_offsets[run_starts] - row_offsets[row_indices], row_boundaries
            ),
            "ends": to_list_array(
                window_offsets[run_ends] - row_offsets[row_indices], row_boundaries
            ),
            "homes": to_list_array(home_ids[run_starts], row_boundaries),
        }
    )


def find_repeated_ranges(
    sequences: DataFrame,
    window: int,
    fingerprinter: Fingerprinter,
    block_bytes: int,
    with_homes: bool = False,
    min_buckets: int = 1,
) -> DataFrame:
    """Find the start offsets of windows of `window` units whose fingerprint occurs more than once.

    `sequences` must have a `units` column (binary or an array of longs); all other columns are long keys. No column
    may contain nulls. The result has one row per sequence with repeated windows: its keys and the ascending ranges
    `[starts[i], ends[i])`. `with_homes` also splits the ranges by `homes[i]`, the ID of the region where the
    fingerprint first occurs. Identical windows share this ID, as do most of their neighbours.

    Fingerprints are counted in `spark.sql.shuffle.partitions` or `min_buckets` partitions, whichever is greater.
    """
    keys = [name for name in sequences.columns if name != "units"]
    buckets = max(get_shuffle_partitions(sequences), min_buckets)

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << _BLOCK_SHIFT
        for block, rows in enumerate(
            slices(batches, "units", block_bytes), first_block
        ):
            n_windows, strides = _fingerprint_block(
                rows["units"], window, fingerprinter
            )
            if strides:
                fingerprints = Fingerprints(*map(np.concatenate, zip(*strides)))
                yield _build_packets(
                    block,
                    fingerprints,
                    buckets,
                    windows=n_windows,
                    keys=np.stack([rows[key] for key in keys]),
                )

    def build_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_result in zip(*batch.columns):
                yield _merge_repeats_into_ranges(
                    dict(zip(batch.column_names, block_result)), keys
                )

    # Sort within partitions so that a retried task produces the same blocks.
    packets = sequences.sortWithinPartitions(*keys).mapInArrow(
        fingerprint_partition, _PACKET_SCHEMA
    )
    columns = [
        *(f"{key} long" for key in keys),
        "starts array<long>",
        "ends array<long>",
        "homes array<long>",
    ]
    return (
        _count(packets, buckets, with_homes)
        .mapInArrow(build_ranges, ", ".join(columns))
        .dropDuplicates(keys)
    )
