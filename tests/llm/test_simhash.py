"""SimHash duplicate groups match a brute-force pairwise comparison of fingerprints."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matchloom.llm import queries
from matchloom.llm.simhash import (
    drop_near_duplicates,
    find_duplicate_groups,
    find_spanning_edges,
)
from matchloom.session import create_small_df
from tests.llm.support import (
    COLLIDING_COLUMNS,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 4)
    )
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(
            sort_rows(zip((row[0] for row in rows), fingerprints))
        )
    }
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", min_doc_ids[components[fingerprint]])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    "distance, cell_size", [(4, 4096), (4, 20), (1, 4096), (7, 30)]
)
def test_spanning_edges_give_same_components_as_brute_force(spark, distance, cell_size):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [1500, *[4] * 100]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, distance + 1))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    edges = find_spanning_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint long"),
        distance,
        cell_size,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert len(edges) < 4 * len(fingerprints)


def test_edge_case_rows_match_reference(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "Über alles"),
        (21, "über ALLES"),
        (22, "ÜBER  alles"),
    ]
    actual = collect_sorted_rows(
        find_duplicate_groups(make_documents_df(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_rows(
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in actual
    ) == reference_clusters(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = make_random_text(3000, seed=1)
    other_text = make_random_text(100, seed=2)
    null_id_text = make_random_text(100, seed=3)
    duplicates = [(n, text) for n in range(10, 300)]
    rows = [
        *duplicates,
        (4, f"{text} more"),
        (5, other_text),
        (5, other_text),
        (None, other_text),
        (None, null_id_text),
        (7, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (4, f"{text} more"),
        (5, other_text),
        (6, ""),
        (None, null_id_text),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_feeds):
    expected = reference_clusters(read_sample_rows("documents", "doc_id", "text"))
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_feeds)) == expected
