"""Test that nearest neighbour search agrees with brute force while pruning most candidates early."""

import math

import numpy as np
import pytest

from matchloom.llm import queries
from matchloom.llm.neighbours import (
    nearest_neighbours,
    compute_distance_share_bounds,
    recall,
    prune_candidate_pairs,
)
from matchloom.llm.vector_index import build_index
from matchloom.session import create_small_df
from tests.llm.support import read_sample_rows, with_colliding_columns
from tests.support import assert_same_rows, collect_sorted_rows

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def make_embeddings_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>")
    return with_colliding_columns(
        df, ["vector", "list", "score", "query_id", "block_0", "a.b"]
    )


def reference_neighbours(rows, query_stride, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_index in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query_index]).sum(axis=1)
        nearest = [i for i in np.lexsort((ids, -scores))[: k + 1] if i != query_index][
            :k
        ]
        yield from (
            (int(ids[query_index]), rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(nearest, 1)
        )


def test_pruning_drops_most_far_candidates_and_few_near_ones():
    rng = np.random.default_rng(0)
    query_vectors, candidates = rng.normal(size=(2, 1000, 64))
    distances = np.array(
        [((query - candidates) ** 2).sum(axis=1) for query in query_vectors]
    )
    blocks = (np.hsplit(query_vectors, 4), np.hsplit(candidates, 4))
    share_bounds = compute_distance_share_bounds([0, 16, 32, 48, 64], 0.005)
    assert (
        0.985
        <= len(prune_candidate_pairs(*blocks, distances, share_bounds)[0])
        / distances.size
        <= 0.995
    )
    assert (
        len(prune_candidate_pairs(*blocks, 0.6 * distances, share_bounds)[0])
        / distances.size
        < 0.02
    )


def test_recall_on_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 40))[rng.integers(0, 30, 4000)] + rng.normal(
        size=(4000, 40)
    )
    rows = list(enumerate((vectors * rng.lognormal(0, 0.3, (4000, 1))).tolist()))
    df = make_embeddings_df(spark, rows)
    index = build_index(df, max_sample=1500)
    assert index.rows.count() == 4000 and len(index.sample) <= 1500
    assert index.probes_for(0.97, 20) < len(index.centroids)
    result_df = nearest_neighbours(df.filter("vec_id % 20 = 0"), index)
    assert (
        recall(
            result_df,
            create_small_df(spark, reference_neighbours(rows, 20, 20), RESULT_SCHEMA),
        )
        >= 0.95
    )


def test_exact_search_splits_skewed_cells_and_breaks_ties_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 20))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, rows)
    index = build_index(df, block_dimensions=8)
    result_df = nearest_neighbours(
        df.filter("vec_id % 4 = 0"),
        index,
        5,
        list_recall=1,
        significance=0,
        cell_rows=40,
    )
    assert_same_rows(result_df.collect(), reference_neighbours(rows, 4, 5))


@pytest.mark.parametrize("scale", [1e-60, 1e60])
def test_exact_search_handles_values_outside_float32_range(spark, scale):
    rows = list(
        enumerate((scale * np.random.default_rng(3).normal(size=(300, 20))).tolist())
    )
    df = make_embeddings_df(spark, rows)
    result_df = nearest_neighbours(
        df.filter("vec_id % 10 = 0"),
        build_index(df, 8),
        5,
        list_recall=1,
        significance=0,
    )
    assert collect_sorted_rows(result_df.drop("score")) == [
        row[:3] for row in reference_neighbours(rows, 10, 5)
    ]


def test_search_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [3.0, 4.0]),
        (3, [2.0, 9.0]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -6.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -6.0),
    ]
    assert collect_sorted_rows(nearest_neighbours(df, build_index(df))) == expected


@pytest.mark.parametrize("indexed", [[], [(1, [1.0, 2.0])]])
def test_query_without_candidates_returns_no_rows(spark, indexed):
    index = build_index(make_embeddings_df(spark, indexed))
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, [(1, [1.0, 2.0])]), index
        ).collect()
        == []
    )
    assert nearest_neighbours(make_embeddings_df(spark, []), index).collect() == []


def test_nearest_embeddings_query_on_sample_data(spark, sample_feeds):
    expected = list(
        reference_neighbours(
            read_sample_rows("embeddings", "vec_id", "embedding"), 20, 20
        )
    )
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, sample_feeds))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    hits = [
        scores.get((query_id, vec_id)) == pytest.approx(score, abs=1e-12)
        for query_id, _, vec_id, score in expected
    ]
    assert np.mean(hits) >= 0.9
