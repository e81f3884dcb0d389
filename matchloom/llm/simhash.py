"""Near-duplicate detection with SimHash, using deletion-variant signatures as join keys.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one segment differs
in at most one bit. Masking each bit of a segment in turn produces signatures that such segments share, so an
equi-join finds all candidates, which are then verified by Hamming distance.

Large groups are never expanded into all pairs. Identical fingerprints collapse into one node, fingerprints that
share a segment are joined as *cells* of bounded size, and each pair of cells emits only a spanning forest.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.llm.arrays import flatten, slices
from matchloom.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    document_key,
    let,
    text_or_empty,
    split_words,
)
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.operators.components import connected_components, label_components
from matchloom.operators.joins import lookup_join

# With billions of documents, every segment value has many fingerprints, so larger cells mean fewer pairs to shuffle.
CELL_SIZE = 4096

_FINGERPRINT_BITS = 64
_NO_WILDCARD = -1
_SLICE_BYTES = 1 << 19
_PAIRS_PER_BATCH = 1 << 16
# Roughly the number of pairs the JVM can compare in the time of one NumPy call.
_SMALL_PAIR_COUNT = 1 << 10


def _shingle_hashes(words: Column, shingle_words: int) -> Column:
    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(shingle_words))
            )
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )


def _compute_simhash_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each `hashes` list with its fingerprint, deriving per-bit counts from histograms of byte values."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    for batch in slices(batches, "hashes", _SLICE_BYTES):
        hashes, offsets = flatten(batch["hashes"])
        hash_counts = np.diff(offsets)
        bin_offsets = np.repeat(np.arange(len(batch)) * 256, hash_counts)
        bit_counts = [
            np.bincount(
                bin_offsets + (hashes >> shift & 255), minlength=len(batch) * 256
            ).reshape(-1, 256)
            @ byte_to_bits
            for shift in range(0, _FINGERPRINT_BITS, 8)
        ]
        majority_bits = np.packbits(
            2 * np.hstack(bit_counts) > hash_counts[:, None], axis=1, bitorder="little"
        )
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(majority_bits.view("<i8").ravel())
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id`, document key and 64-bit SimHash `fingerprint` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, after lowercasing A-Z.
    A text with fewer than `shingle_words` words is a single shingle. Null texts and texts with no words hash to zero.
    """
    text = text_or_empty()
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    hashes = let(
        split_words(lowercased), partial(_shingle_hashes, shingle_words=shingle_words)
    )
    shingled = docs.select(
        F.col("doc_id").cast("long"), *document_key(), hashes.alias("hashes")
    )
    return shingled.mapInArrow(
        _compute_simhash_batches,
        "doc_id long, doc_key long, text_key long, fingerprint long",
    )


def _build_cells(
    fingerprints: DataFrame, segments: list[np.ndarray], cell_size: int
) -> DataFrame:
    """Group fingerprints by segment value into cells of up to about `cell_size`, with each cell's bitwise AND and OR."""
    masks = F.lit([int((np.int64(1) << bits).sum()) for bits in segments])
    segmented = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("segment", "mask")
    ).select(
        "fingerprint",
        "segment",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"),
    )
    salt_counts = segmented.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / cell_size).alias("parts")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("fingerprint"), "parts"), F.lit(0)).alias(
        "part"
    )
    return (
        lookup_join(
            segmented, salt_counts.filter(F.col("parts") > 1), ["segment", "value"]
        )
        .groupBy("segment", "value", salt)
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _find_candidate_cell_pairs(
    cells: DataFrame, segments: list[np.ndarray], max_distance: int
) -> DataFrame:
    """Return the unique pairs of cells that share a signature and may contain a match.

    Segments that differ in one bit join on the signature that masks that bit, with the zero bit on the left side.
    Equal segments join on the signature with no wildcard.
    """
    wildcards = F.array(*(F.lit([_NO_WILDCARD, *bits.tolist()]) for bits in segments))[
        F.col("segment")
    ]
    variants = cells.drop("members").withColumn("wildcard", F.explode(wildcards))
    is_exact = F.col("wildcard") == _NO_WILDCARD
    masked_bit = F.when(is_exact, 0).otherwise(
        F.col("value").bitwiseAND(F.expr("shiftleft(1L, wildcard)"))
    )
    variants = variants.withColumn(
        "signature",
        F.xxhash64("segment", "wildcard", F.col("value").bitwiseXOR(masked_bit)),
    )
    left = _suffix_columns(variants.filter(masked_bit == 0).drop("wildcard"), "a")
    right = _suffix_columns(
        variants.filter(is_exact | (masked_bit != 0)).drop("wildcard"), "b"
    )

    min_distance = F.expr("bit_count((in_all_a & ~in_any_b) | (in_all_b & ~in_any_a))")
    is_canonical_pair = F.expr(
        "value_a != value_b OR part_a < part_b OR (part_a = part_b AND in_all_a != in_any_b)"
    )
    return left.join(
        right,
        (F.col("signature_a") == F.col("signature_b"))
        & (min_distance <= max_distance)
        & is_canonical_pair,
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N array of `edges` to a forest with the same connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[label_components(*endpoints.reshape(edges.shape), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]


def _find_edges_between(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return edges spanning the matches between two fingerprint arrays, halving large inputs recursively."""
    if len(left) * len(right) > _PAIRS_PER_BATCH:
        shorter, longer = sorted((left, right), key=len)
        edges = np.hstack(
            [
                _find_edges_between(shorter, half, max_distance)
                for half in np.array_split(longer, 2)
            ]
        )
    else:
        left_idx, right_idx = np.nonzero(
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
        )
        edges = np.stack([left[left_idx], right[right_idx]])
    return edges if edges.shape[1] < len(left) + len(right) else _spanning_forest(edges)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same components as all pairs of distinct `fingerprints` within `max_distance`."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {_FINGERPRINT_BITS - 1} bits")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                (a.values.to_numpy(), b.values.to_numpy())
                for a, b in zip(*batch.columns)
            )
            edges = [_find_edges_between(a, b, max_distance) for a, b in pairs]
            yield pa.record_batch(dict(zip("ab", _spanning_forest(np.hstack(edges)))))

    segments = np.array_split(np.arange(_FINGERPRINT_BITS), max_distance // 2 + 1)
    cells = checkpoint_and_release_shuffle(
        _build_cells(fingerprints, segments, cell_size)
    )
    pairs = _find_candidate_cell_pairs(cells, segments, max_distance)
    for side in "ab":
        members = _suffix_columns(
            cells.select("segment", "value", "part", "members"), side
        )
        pairs = pairs.join(members, members.columns[:-1])
    # Most candidates are false positives. Filter the small ones in the JVM to avoid sending them to Python.
    is_large_pair = (
        F.size("members_a").cast("long") * F.size("members_b") > _SMALL_PAIR_COUNT
    )
    has_match = f"exists(members_a, a -> exists(members_b, b -> bit_count(a ^ b) <= {max_distance:d} AND a != b))"
    candidates = pairs.filter(is_large_pair | F.expr(has_match))
    return candidates.select("members_a", "members_b").mapInArrow(
        verify_candidates, "a long, b long"
    )


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns the output of `compute_fingerprints`, one row per input row, plus `component_id` (the group's smallest
    id) and `is_first` (whether the row has the group's smallest key). Texts with no words form one ordinary group.
    Rows with a null id are included, and `component_id` is null only if every id in the group is null. Duplicate
    rows are all returned, texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_fingerprints = checkpoint_and_release_shuffle(
        compute_fingerprints(docs, shingle_words)
    )
    unique_fingerprints = checkpoint_and_release_shuffle(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    components = connected_components(
        checkpoint_and_release_shuffle(
            find_spanning_edges(unique_fingerprints, max_distance, cell_size)
        )
    )

    labelled = unique_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    groups = lookup_join(labelled.drop("first"), representatives, ["component"])
    is_first = (F.col("doc_key") == F.col("first.doc_key")) & (
        F.col("text_key") == F.col("first.text_key")
    )
    return lookup_join(doc_fingerprints, groups, ["fingerprint"]).select(
        *doc_fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        is_first.alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_duplicate_groups`, once even if it is duplicated.

    All columns are preserved regardless of their names. Empty input returns no rows.
    """
    representative_keys = (
        find_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select(*KEY_COLUMNS)
    )
    return join_on_document_key(
        docs,
        checkpoint_and_release_shuffle(representative_keys.distinct()),
        "inner",
        distinct=True,
    )
