"""Index a shard of passages with a suffix array, Burrows-Wheeler transform and longest common prefix (LCP) array."""

import numpy as np

from matchloom.llm.arrays import concatenated_ranges, find_run_boundaries


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, packing as many ranks as fit into each 64-bit sort key.
    """
    size = len(symbols)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        for shift in range(
            prefix_length, prefix_length * (64 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[: max(size - shift, 0)] |= ranks[shift:]
        prefix_length *= 64 // rank_bits
        order = np.argsort(keys)
        keys = keys[order]
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(is_new_rank, dtype=np.uint64)


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Reads only the Burrows-Wheeler transform `bwt`, whose zeros are terminators that never match. Following
    Beller, Gog, Ohlebusch and Schnattinger (2013), suffixes with a common prefix form an interval of rows.
    Extending all intervals backwards by one symbol, breadth first, visits the row boundaries in increasing
    LCP order. Intervals that end at an already visited boundary are pruned, and the search stops at
    `max_lcp`.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    symbol_ends = np.cumsum(np.bincount(bwt))
    boundaries = np.concatenate(
        [np.arange(symbol_ends[0]), symbol_ends]
    )  # each terminator is a separate interval
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[boundaries] = 0

    starts, ends = boundaries[:-1], boundaries[1:]
    for length in range(1, max_lcp):
        if not len(starts):
            break
        rows = concatenated_ranges(starts, ends - starts)
        interval_ids = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts)
        symbols = bwt[rows]
        symbol_order = np.argsort(symbols, kind="stable")
        extension_offsets = find_run_boundaries(
            symbols[symbol_order], interval_ids[symbol_order]
        )
        ends = lf_mapping[rows[symbol_order[extension_offsets[1:] - 1]]] + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        ends = ends[unvisited]
        starts = ends - (
            extension_offsets[unvisited + 1] - extension_offsets[unvisited]
        )
        lcp[ends] = length
    return lcp[:size]


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find where each distinct substring of `length` bytes first occurs in `data`, split into passages at `offsets`.

    Returns the passage index, start and end of each maximal run of these start positions.
    """
    num_passages = len(offsets) - 1
    byte_codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    text = np.insert(
        byte_codes.astype(np.min_scalar_type(byte_codes[-1]))[data], offsets[1:], 0
    )
    text_offsets = offsets + np.arange(num_passages + 1)
    symbols = text.astype(np.int64) + num_passages
    symbols[text_offsets[1:] - 1] = np.arange(num_passages)

    suffixes = suffix_array(symbols)
    group_starts = np.flatnonzero(
        compute_lcp_array(text[suffixes - 1], length) < length
    )
    is_first = np.zeros(len(text), bool)
    is_first[np.minimum.reduceat(suffixes, group_starts)] = True
    tail_lengths = np.minimum(np.diff(text_offsets), length)
    is_first[concatenated_ranges(text_offsets[1:] - tail_lengths, tail_lengths)] = False

    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    passage_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    return (
        passage_indices,
        starts - text_offsets[passage_indices],
        ends - text_offsets[passage_indices],
    )
