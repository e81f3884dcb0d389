"""Small numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers for two independent polynomial hashes modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions `start, ..., start + length - 1` of every range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which none of the `columns` changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changes[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes, or list elements, of a column without nulls as one array, and the offsets of its rows there."""
    if pa.types.is_nested(column.type):
        return column.flatten().to_numpy(), lengths_to_offsets(
            pc.list_value_length(column).to_numpy()
        )
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The list column whose rows are `values` cut at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part has about `size` bytes in `column`."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_nested(values.type):
            row_bytes = (
                pc.list_value_length(values).to_numpy().astype(np.int64)
                * values.type.value_type.byte_width
            )
        else:
            row_bytes = pc.binary_length(values).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(lengths_to_offsets(row_bytes)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def number_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, each word of the texts as a position among those, and the texts' offsets."""
    parts = pc.ascii_split_whitespace(texts)
    numbered = parts.values.dictionary_encode()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    numbers = numbered.indices.to_numpy()
    # White space at either end of a text leaves an empty part.
    blanks = np.flatnonzero(numbers == pc.index(numbered.dictionary, "").as_py())
    return (
        numbered.dictionary,
        np.delete(numbers, blanks),
        offsets - np.searchsorted(blanks, offsets),
    )


class PolynomialHashes:
    """Rabin-Karp hashes of any stretch of a sequence: the sum of `unit * base ** place` modulo 2**64.

    Prefix sums stand in for rolling one hash along, which gives the same values without a Python loop.
    """

    def __init__(self, units: np.ndarray, base: int = HASH_BASES[0]) -> None:
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(
            units.astype(np.uint64) * np.cumprod(np.full(len(units), base, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(len(units), pow(base, -1, 2**64), np.uint64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each stretch `[start, end)`."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of `length` units, by its start."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._shifts[: len(sums)]
