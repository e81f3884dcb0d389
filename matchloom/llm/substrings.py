"""Substring deduplication: removing every run of words that the corpus holds more than once."""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.llm.arrays import HASH_BASES, PolynomialHashes
from matchloom.llm.documents import (
    KEY_COLUMNS,
    join_on_document_key,
    document_key,
    merge_spans,
    span,
    text_or_empty,
    split_words,
)
from matchloom.llm.repeats import BLOCK_BYTES, Fingerprints, find_repeated_ranges
from matchloom.llm.steps import checkpoint_and_release_shuffle

# This much text yields two to three million windows, which one task can sort in memory.
BUCKET_BYTES = 16 << 20


def _hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> Fingerprints:
    hashes, partition_hashes = (
        PolynomialHashes(word_hashes, base).windows(window)[starts]
        for base in HASH_BASES
    )
    return Fingerprints(np.ones(len(starts), np.uint8), hashes, partition_hashes)


def _build_removal_result(words: Column) -> Column:
    """Build a struct of the total and removed word counts and the text outside `removed_spans`."""
    spans = F.col("removed_spans")

    def get_words_before_span(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0)).cast("int")
        end = F.coalesce(F.get(spans, index)["start"], F.size(words)).cast("int")
        return F.transform(
            F.array_repeat(start, end - start),
            lambda gap_start, offset: words[gap_start + offset],
        )

    gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), get_words_before_span)
    kept_words = F.when(F.size(spans) == 0, words).otherwise(F.flatten(gaps))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
        ).alias("n_removed"),
        F.array_join(kept_words, " ").alias("kept_text"),
    )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int = BLOCK_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. Duplicates are detected on the original text. Adds to `docs`:

    - `removed_spans`: the maximal removed intervals `[start, end)`, as word offsets
    - `n_words`, `n_removed`: the original and removed word counts
    - `kept_text`: the remaining words, joined by single spaces

    Windows are compared using two Rabin-Karp hashes: a 64-bit hash for counting and another for partitioning.
    The collision probability per window is therefore the number of windows in its partition divided by 2**64.
    This does not grow with the corpus, because the total text size is computed first and there is a partition for
    every `bucket_bytes` of text, even if the session is configured with fewer.

    Null texts have no words, and nothing is removed from texts shorter than the window. Identical rows count as
    duplicates of each other and are all returned. Ids may be null or non-unique. Texts are never truncated, the
    added columns overwrite any with the same name, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    word_hashes = F.transform(
        split_words(text_or_empty()), lambda word: F.xxhash64(word)
    )
    sequences = docs.select(*document_key(), word_hashes.alias("units"))
    num_buckets = math.ceil(
        (docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0)
        / bucket_bytes
    )
    ranges = find_repeated_ranges(
        sequences,
        window,
        partial(_hash_windows, window=window),
        block_bytes,
        min_buckets=num_buckets,
    )
    covered_spans = F.zip_with(
        "starts", "ends", lambda start, end: span(start, end + window - 1)
    )
    removals = checkpoint_and_release_shuffle(
        ranges.select(*KEY_COLUMNS, merge_spans(covered_spans).alias("removed_spans"))
    )

    docs_with_spans = join_on_document_key(docs, removals).withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    result_columns = F.inline(
        F.transform(F.array(split_words(text_or_empty())), _build_removal_result)
    )
    return docs_with_spans.drop("n_words", "n_removed", "kept_text").select(
        "*", result_columns
    )
