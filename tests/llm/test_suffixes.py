"""Suffix-array deduplication matches a brute-force reference that tracks every byte window seen."""

import os
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.llm import queries, suffixes
from matchloom.llm.arrays import lengths_to_offsets
from matchloom.llm.burrows_wheeler import (
    compute_lcp_array,
    find_first_occurrences,
    suffix_array,
)
from matchloom.llm.suffixes import remove_repeated_bytes
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def reference_suffix_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(sort_rows(rows)):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removed_mask[pos : pos + length] = b"\1" * length
            seen.add(data[pos : pos + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            kept_bytes,
            [(run[0], run[-1] + 1) for run in runs],
        )
    return [results[row] for row in rows]


def run_suffix_dedup(spark, rows, length, **options):
    result_df = remove_repeated_bytes(make_documents_df(spark, rows), length, **options)
    return collect_sorted_rows(result_df, "doc_id", "kept_bytes", "removed_spans")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_computes_lcp_array_from_burrows_wheeler_transform(body, limit):
    text = [1, 2, 3, *body, 0]
    suffix_order = suffix_array(np.array(text))
    assert suffix_order.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    expected_lcp = [
        min(len(os.path.commonprefix([text[a:], text[b:]])), limit)
        for a, b in pairwise(suffix_order)
    ]
    assert compute_lcp_array(
        np.array(text, np.uint8)[suffix_order - 1], limit
    ).tolist() == [0, *expected_lcp]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=30), min_size=1
    ),
    st.integers(1, 6),
)
def test_finds_first_occurrences_in_shard(passages, length):
    first_occurrences = {}
    for index, passage in enumerate(passages):
        for pos in range(len(passage) - length + 1):
            first_occurrences.setdefault(
                tuple(passage[pos : pos + length]), (index, pos)
            )
    data = np.concatenate(passages).astype(np.uint8)
    offsets = lengths_to_offsets(np.array(list(map(len, passages))))
    ranges = zip(*find_first_occurrences(data, offsets, length))
    assert [
        (index, pos) for index, start, end in ranges for pos in range(start, end)
    ] == sorted(first_occurrences.values())


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [
        (3, "xabcdy"),
        (1, "ab"),
        (2, "cd"),
        (4, "-abcd-abcdy"),
        (5, "zzzzzz"),
        (6, "ABCé"),
        (7, "ABCè"),
    ]
    assert run_suffix_dedup(spark, rows, 4)[2:] == [
        (3, b"xabcdy", []),
        (4, b"-", [(1, 11)]),
        (5, b"z", [(1, 6)]),
        (6, "ABCé".encode(), []),
        (7, "è".encode()[1:], [(0, 4)]),
    ]


def test_edge_case_rows_match_reference(spark):
    rows = [
        *make_edge_case_documents(),
        (10, "a" * 50_000),
        (11, "a" * 100),
        (12, "a" * 99),
    ]
    assert run_suffix_dedup(spark, rows, 100) == sort_rows(
        reference_suffix_dedup(rows, 100)
    )


@pytest.mark.parametrize(
    "length, searches",
    [pytest.param(2, 1, id="collapses"), pytest.param(18, 2, id="is split")],
)
def test_hot_passage_does_not_cause_shard_skew(spark, monkeypatch, length, searches):
    hot_passage = make_random_text(12, seed=0)
    rows = [
        (
            n,
            f"{make_random_text(n % 9, n, vocabulary=3)} {hot_passage} {make_random_text(4, -n, vocabulary=30)}",
        )
        for n in range(400)
    ]
    original_search = suffixes._search_shards
    max_shard_sizes = []

    def search_spy(sharded_df, length):
        sizes_df = (
            sharded_df.selectExpr("shard", "octet_length(units) AS size")
            .groupBy("shard")
            .sum("size")
        )
        max_shard_sizes.append(max(size for _, size in sizes_df.collect()))
        return original_search(sharded_df, length)

    monkeypatch.setattr(suffixes, "_search_shards", search_spy)
    assert run_suffix_dedup(
        spark, rows, length, shard_bytes=400, block_bytes=2000
    ) == sort_rows(reference_suffix_dedup(rows, length))
    assert (
        len(max_shard_sizes) == searches
        and max_shard_sizes[0] < len(hot_passage) * len(rows) / 4
    )


def test_handles_empty_input(spark):
    assert run_suffix_dedup(spark, [], 100) == []


def test_query_matches_reference_on_sample_data(spark, sample_feeds):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = []
    for (_, text), (doc_id, kept_bytes, spans) in zip(
        rows, reference_suffix_dedup(rows, 100)
    ):
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        queries.repeated_bytes(spark, sample_feeds)
    ) == sort_rows(expected)
