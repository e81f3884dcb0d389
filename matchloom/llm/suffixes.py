"""Suffix-array deduplication: remove all but the first occurrence of each long byte string.

A single index of the whole corpus would be too large, so the corpus is partitioned into shards that each contain
*all* occurrences of their strings:

1. A string's *anchor* (minimizer) is its substring with the lowest hash, so equal strings have equal anchors.
   Anchors are counted across the corpus. Text with unique anchors cannot be duplicated and is not indexed.
2. The remaining text is split into passages by anchor hash bucket (`home`). Passages are deduplicated before the
   shuffle, keeping the earliest, and buckets are hash-partitioned into shards.
3. Each shard finds first occurrences using common prefixes derived from its Burrows-Wheeler transform.
4. A bucket too large for one shard is salted across several. Their first occurrences go through a second pass
   with each whole string as its own anchor, so that only identical strings can cause skew.

Hashes only determine where text is compared. Removal is based on exact byte matches.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.llm.arrays import PolynomialHashes, flatten, find_run_boundaries
from matchloom.llm.burrows_wheeler import find_first_occurrences
from matchloom.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    document_key,
    let,
    merge_spans,
    span,
    text_or_empty,
)
from matchloom.llm.repeats import BLOCK_BYTES, Fingerprints, find_repeated_ranges
from matchloom.llm.steps import checkpoint_and_release_shuffle, get_shuffle_partitions
from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import union_all

# Small shards have the best throughput because their index fits in the CPU cache.
SHARD_BYTES = 128 << 10

# Longer ranges are split into multiple passages to bound the depth of the suffix sort.
_MAX_STARTS_PER_PASSAGE = 2048
_POSITION_COLUMNS = (*KEY_COLUMNS, "origin")
_SEGMENT_SCHEMA = "doc_key long, text_key long, origin long, units binary"


def _anchor_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int, anchor_length: int
) -> Fingerprints:
    """Return one fingerprint per run of strings that share an anchor position (the leftmost minimum hash)."""
    hashes = PolynomialHashes(data).windows(anchor_length)
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    target_width = length - anchor_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = minima.astype(np.uint32)[starts]
    run_boundaries = find_run_boundaries(positions)
    anchors = hashes[positions[run_boundaries[:-1]]]
    # Minimum hashes are biased towards small values, so partition on their low bits.
    return Fingerprints(np.diff(run_boundaries), anchors, anchors << 24)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _deduplicate_passages(
    segments: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract candidate passages by `home`, keeping the earliest copy, as only it can contain a first occurrence."""
    ranges = F.arrays_zip("starts", "ends", "homes")

    def split_into_passages(candidate: Column) -> Column:
        def build_passage(start: Column) -> Column:
            end = F.least(start + _MAX_STARTS_PER_PASSAGE, candidate["ends"]) + (
                length - 1
            )
            units = _slice_bytes(F.col("units"), start, end).alias("units")
            return F.struct(
                (F.col("origin") + start).alias("origin"),
                units,
                candidate["homes"].alias("home"),
            )

        return F.transform(
            F.sequence(
                candidate["starts"],
                candidate["ends"] - 1,
                F.lit(_MAX_STARTS_PER_PASSAGE),
            ),
            build_passage,
        )

    passage_columns = F.inline_outer(
        F.flatten(F.transform(ranges, split_into_passages))
    )
    passages = segments.join(candidates, list(_POSITION_COLUMNS)).select(
        *KEY_COLUMNS, passage_columns
    )
    earliest = passages.groupBy("home", "units").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
    )
    return earliest.select("place.*", "units", "home")


def _assign_shards(
    passages: DataFrame, shard_bytes: int, split_skewed: bool
) -> DataFrame:
    """Assign each passage a `shard`, setting `is_split` if its bucket is salted across multiple shards."""
    total_bytes = F.sum(F.octet_length("units"))
    num_shards = max(
        math.ceil((passages.agg(total_bytes).first()[0] or 0) / shard_bytes), 1
    )
    salt_counts = passages.groupBy("home").agg(
        F.ceil(total_bytes / shard_bytes).alias("parts")
    )
    salt_counts = salt_counts.filter(F.lit(split_skewed) & (F.col("parts") > 2))
    salt = F.pmod(F.xxhash64("units"), "parts")
    return lookup_join(passages, salt_counts, ["home"]).select(
        *_POSITION_COLUMNS,
        "units",
        F.pmod(F.xxhash64("home", salt), F.lit(num_shards)).cast("int").alias("shard"),
        F.col("parts").isNotNull().alias("is_split"),
    )


def _search_shards(sharded: DataFrame, length: int) -> DataFrame:
    """Return the ranges `[origin, end)` of first occurrences per shard, with `units` set if they need another pass."""

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        data, offsets = flatten(shard["units"].combine_chunks())
        passage_idx, starts, ends = find_first_occurrences(data, offsets, length)
        matches = shard.drop_columns("units").take(passage_idx)
        origins = matches["origin"].to_numpy()
        segments = zip(
            matches["is_split"].to_pylist(),
            offsets[passage_idx] + starts,
            offsets[passage_idx] + ends + length - 1,
        )
        units = pa.array(
            [data[a:b].tobytes() if is_split else None for is_split, a, b in segments],
            pa.binary(),
        )
        keys = {name: matches[name] for name in KEY_COLUMNS}
        return pa.table(
            {**keys, "origin": origins + starts, "units": units, "end": origins + ends}
        )

    # Assigning shards round-robin balances partitions better than hash partitioning.
    partitioned = sharded.repartitionById(get_shuffle_partitions(sharded), "shard")
    return partitioned.groupBy("shard").applyInArrow(
        search_shard, f"{_SEGMENT_SCHEMA}, end long"
    )


def _repeated_byte_spans(edges: Column, length: int) -> Column:
    """Return the merged byte spans of repeated strings, given the sorted boundaries of their start-offset ranges."""
    range_indices = F.filter(
        F.sequence(F.lit(0), F.size(edges) - 2, F.lit(2)),
        lambda i: edges[i] < edges[i + 1],
    )
    return merge_spans(
        F.transform(range_indices, lambda i: span(edges[i], edges[i + 1] + length - 1))
    )


def _remove_byte_spans(data: Column, removed: Column) -> Column:
    """Drop the `removed` spans. The rest is concatenated as strings, in linear time; the casts preserve all bytes."""
    starts = F.array_prepend(removed["end"], 0)
    ends = F.concat(removed["start"], F.array(F.length(data)))
    parts = F.zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return F.concat_ws("", parts).cast("binary")


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a string of `min_length` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by offset. They may overlap, never cross document boundaries
    and are detected on the original text. Adds to `docs`:

    - `removed_spans`: the maximal removed intervals `[start, end)`, as byte offsets
    - `kept_bytes`: the remaining bytes, as binary because a span may end inside a multi-byte character

    Null texts are treated as empty. Null ids sort last, and different texts with the same id are ordered by digest.
    Rows with the same id and text count as one document and all get the same result.
    Texts are never truncated, the added columns overwrite any with the same name, and empty input returns no
    rows. `shard_bytes` and `block_bytes` size the units of work and do not affect the result.
    """
    if min_length < 1:
        raise ValueError("A repeated string needs at least one byte")
    data = text_or_empty().cast("binary")
    segments = docs.select(
        *document_key(), F.lit(0).cast("long").alias("origin"), data.alias("units")
    )

    # Candidates, their first occurrences, the next pass's candidates and so on form nested ranges, so a string is
    # a duplicate if an odd number of range boundaries precedes it.
    boundaries = []
    for anchor_length, split_skewed in (
        (math.ceil(min_length * 2 / 3), True),
        (min_length, False),
    ):
        fingerprint_fn = partial(
            _anchor_fingerprints, length=min_length, anchor_length=anchor_length
        )
        pass_block_bytes = block_bytes if split_skewed else math.ceil(block_bytes / 4)
        candidates = checkpoint_and_release_shuffle(
            find_repeated_ranges(
                segments, min_length, fingerprint_fn, pass_block_bytes, with_homes=True
            )
        )
        passages = checkpoint_and_release_shuffle(
            _deduplicate_passages(segments, candidates, min_length)
        )
        first_occurrences = checkpoint_and_release_shuffle(
            _search_shards(
                _assign_shards(passages, shard_bytes, split_skewed), min_length
            )
        )
        doc_offsets = F.transform(
            F.concat("starts", "ends"), lambda offset: offset + F.col("origin")
        )
        boundaries.append(candidates.select(*KEY_COLUMNS, doc_offsets.alias("edges")))
        boundaries.append(
            first_occurrences.select(
                *KEY_COLUMNS, F.array("origin", "end").alias("edges")
            )
        )
        segments = first_occurrences.filter(F.col("units").isNotNull()).drop("end")
        if segments.isEmpty():
            break

    spans = let(
        F.sort_array(F.flatten(F.collect_list("edges"))),
        partial(_repeated_byte_spans, length=min_length),
    )
    removals = checkpoint_and_release_shuffle(
        union_all(boundaries).groupBy(*KEY_COLUMNS).agg(spans.alias("removed_spans"))
    )
    docs_with_spans = join_on_document_key(docs, removals).withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    return docs_with_spans.withColumn(
        "kept_bytes",
        let(data, partial(_remove_byte_spans, removed=F.col("removed_spans"))),
    )
