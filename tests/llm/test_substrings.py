"""Substring deduplication matches a brute-force reference that counts every sliding window of words."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from matchloom.llm import queries, repeats
from matchloom.llm.arrays import HASH_BASES, PolynomialHashes
from matchloom.llm.substrings import remove_repeated_windows
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_substring_dedup(rows, window):
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def run_substring_dedup(spark, rows, window, **options):
    result_df = remove_repeated_windows(
        make_documents_df(spark, rows), window, **options
    )
    return collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "kept_text")


def test_window_hashes_are_rabin_karp_polynomials():
    units, base = [5, -7, 2**62, 0, 11], HASH_BASES[0]
    expected = [
        sum(unit * base**power for power, unit in enumerate(units[start : start + 3]))
        % 2**64
        for start in range(3)
    ]
    assert PolynomialHashes(np.array(units), base).windows(3).tolist() == expected


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [
        (1, "a b c d e f x g h i"),
        (2, "a b c"),
        (3, "d\te\nf"),
        (4, "g h i"),
        (5, "A b c"),
    ]
    result_df = remove_repeated_windows(
        make_documents_df(spark, rows), window=3
    ).filter("doc_id IN (1, 5)")
    assert collect_sorted_rows(
        result_df, "doc_id", "removed_spans", "kept_text", "units"
    ) == [
        (1, [(0, 6), (7, 10)], "x", "units"),
        (5, [], "A b c", "units"),
    ]


def test_edge_case_rows_match_reference(spark):
    rows = make_edge_case_documents(long_words=70_000)
    assert run_substring_dedup(spark, rows, 35) == sort_rows(
        reference_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 6])
def test_dense_repeats_across_many_blocks(spark, window):
    hot_passage = make_random_text(12, seed=0)
    rows = [
        (
            n,
            f"{make_random_text(n % 40, n, vocabulary=4)} {hot_passage * (n % 3 == 0)} {make_random_text(3, -n)}",
        )
        for n in range(150)
    ]
    assert run_substring_dedup(spark, rows, window, block_bytes=500) == sort_rows(
        reference_substring_dedup(rows, window)
    )


def test_partition_count_scales_with_input_without_affecting_results(
    spark, monkeypatch
):
    original_count = repeats._count
    partition_counts = []

    def count_spy(packets, buckets, with_homes):
        partition_counts.append(buckets)
        return original_count(packets, buckets, with_homes)

    monkeypatch.setattr(repeats, "_count", count_spy)
    rows = [(n, make_random_text(40, n, vocabulary=4).ljust(1000)) for n in range(300)]
    for input_rows in (rows[:2], rows):
        assert run_substring_dedup(
            spark, input_rows, 8, block_bytes=5000, bucket_bytes=1000
        ) == sort_rows(reference_substring_dedup(input_rows, 8))
    assert partition_counts == [8, 300]


def test_handles_empty_input(spark):
    assert run_substring_dedup(spark, [], 35) == []


def test_query_matches_reference_on_sample_data(spark, sample_feeds):
    expected = reference_substring_dedup(
        read_sample_rows("documents", "doc_id", "text"), 35
    )
    digests = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    ]
    assert collect_sorted_rows(
        queries.repeated_windows(spark, sample_feeds)
    ) == sort_rows(digests)
