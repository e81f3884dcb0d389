"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm.arrays import (
    concatenated_ranges,
    number_words,
    lengths_to_offsets,
    slices,
)
from matchloom.llm.documents import text_or_empty

ID_TYPE = np.dtype("<u4")

# Small slices keep intermediate arrays small. Sharing a vocabulary across more slices means fewer words to encode.
_SLICE_BYTES = 1 << 20
_SLICES_PER_BATCH = 40
_WORDS_PER_CALL = 256
_PUNCTUATION = '!"#$%&()*,.:;?]'
_PROBE_TEXT = " It's  a\tProbe,\r\n\nof 1024\x0bnaïve\x0cWORDS?! "

# The flattened token ids of several texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]


def _gather_encoded(
    encoded: EncodedBatch, starts: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> EncodedBatch:
    """Assemble texts from the encoded parts at `indices`. `offsets` delimits texts and `starts` locates part ids."""
    ids, lengths = encoded[0], encoded[1][indices]
    return ids[concatenated_ranges(starts[indices], lengths)], np.diff(
        lengths_to_offsets(lengths)[offsets]
    )


def _concat_encoded(parts: Iterable[EncodedBatch]) -> EncodedBatch:
    ids, lengths = map(np.concatenate, zip(*parts))
    return ids, lengths


class _CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word only once, when doing so produces the same ids.

    This applies to tokenizers that mark word ends and ignore case and whitespace. Others encode the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Import lazily: only packing needs this package, so the other corpus operators work without it.
        from tokenizers import Tokenizer

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        [(word_level_ids, _)] = self._by_word([pa.array([_PROBE_TEXT])])
        self._knows_words = bool(suffix) and np.array_equal(
            word_level_ids, self._each([_PROBE_TEXT])[0]
        )

    def encode(self, columns: list[pa.Array]) -> Iterator[EncodedBatch]:
        """Encode each text column into a batch of token ids."""
        return (
            self._by_word(columns)
            if self._knows_words
            else (self._each(texts.to_pylist()) for texts in columns)
        )

    def _each(self, texts: list[str]) -> EncodedBatch:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def _stems(self, column: pa.Array) -> EncodedBatch:
        """Encode alphabetic stems in one tokenizer call, then split the result at end-of-word tokens."""
        stems = column.to_numpy(zero_copy_only=False).tolist()
        ids, _ = self._each([" ".join(stems)])
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (
            (ids, lengths)
            if len(lengths) == len(stems) and all(stems)
            else self._each(stems)
        )

    def _is_stem(self, words: pa.Array) -> pa.Array:
        """Return a mask of the alphabetic words whose token ids do not depend on trailing punctuation.

        A few letters, such as the dotted capital I, normalise to end in a combining mark that merges with punctuation.
        """
        last_chars = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
        is_separable = [
            np.array_equal(self._each([letter + "."])[0], self._each([letter, "."])[0])
            for letter in last_chars.dictionary.to_pylist()
        ]
        return pc.and_(
            pc.utf8_is_alpha(words),
            pa.array(is_separable, pa.bool_()).take(last_chars.indices),
        )

    def _parts(self, words: pa.Array) -> tuple[EncodedBatch, np.ndarray]:
        """Encode distinct stems and remainders, and map each word to its pair. 'word', 'Word' and 'word,' share a stem."""
        trimmed = pc.ascii_rtrim(words, _PUNCTUATION)
        is_stem = self._is_stem(trimmed)
        stems = pc.if_else(is_stem, pc.ascii_lower(trimmed), "").dictionary_encode()
        suffixes = pc.replace_substring_regex(words, "^[^[:punct:]]+", "")
        remainders = pc.if_else(is_stem, suffixes, words).dictionary_encode()
        stem_count = len(stems.dictionary)
        stem_batches = (
            stems.dictionary[i : i + _WORDS_PER_CALL]
            for i in range(0, stem_count, _WORDS_PER_CALL)
        )
        parts = _concat_encoded(
            [
                *map(self._stems, stem_batches),
                self._each(remainders.dictionary.to_pylist()),
            ]
        )
        return parts, np.column_stack(
            [stems.indices.to_numpy(), remainders.indices.to_numpy() + stem_count]
        )

    def _by_word(self, columns: list[pa.Array]) -> Iterator[EncodedBatch]:
        vocabularies, word_indices, text_offsets = zip(*map(number_words, columns))
        shared_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
        index_maps = np.split(
            shared_vocab.indices.to_numpy(),
            np.cumsum([len(words) for words in vocabularies]),
        )
        parts, word_to_parts = self._parts(shared_vocab.dictionary)
        starts = lengths_to_offsets(parts[1])
        for index_map, indices, offsets in zip(index_maps, word_indices, text_offsets):
            yield _gather_encoded(
                parts,
                starts,
                word_to_parts.take(index_map[indices], axis=0).ravel(),
                2 * offsets,
            )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    row_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = concatenated_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        lengths[row_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize).astype(
        np.int32
    )
    token_ids = pa.Array.from_buffers(
        pa.binary(),
        len(row_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "token_ids": token_ids,
        }
    )


class TokenChunker:
    """Per-task implementation of `tokenize_into_pieces`, for operators that consume the pieces in the same task."""

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, max_length: int, end_id: int
    ) -> None:
        if max_length < 1:
            raise ValueError("A piece needs room for at least one id")
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._max_length = max_length
        self._end_id = end_id

    @cached_property
    def _encoder(self) -> _CachingEncoder:
        return _CachingEncoder(self._definition.value)

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokenize batches of `doc_id` and `text`, yielding their pieces in input order."""
        pending = slices(batches, "text", _SLICE_BYTES)
        while group := list(islice(pending, _SLICES_PER_BATCH)):
            for batch, (ids, lengths) in zip(
                group,
                self._encoder.encode([batch["text"] for batch in group]),
                strict=True,
            ):
                ids_with_eos = np.insert(ids, np.cumsum(lengths), self._end_id)
                yield _split_into_pieces(
                    batch["doc_id"], ids_with_eos, lengths + 1, self._max_length
                )
            group.clear()
            pa.default_memory_pool().release_unused()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `max_length` ids; the last may be shorter.

    `tokenizer_path` points to a `tokenizers` JSON file on the driver. The result has `doc_id`, `piece` (zero-based
    index), `start` (token offset within the document), `length` and `token_ids` (packed as little-endian unsigned
    32-bit integers). No shuffle is required.

    A null or empty text yields one piece containing `end_id`. Every row is a document, including duplicates and rows
    with a null id. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    chunker = TokenChunker(docs.sparkSession, tokenizer_path, max_length, end_id)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunker.pieces,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
