"""Approximate nearest neighbours by inner product, with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance that falls in the first `d` of `D` dimensions follows
a Beta(d / 2, (D - d) / 2) distribution, regardless of the vectors. A candidate is therefore read block by block,
and pruned as soon as its partial distance makes it unlikely to enter the current top k.
Candidates that pass every test are scored exactly on the original vectors.

A query first scans its most promising inverted list, which sets a score threshold for the other lists it probes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.llm.arrays import to_list_array, lengths_to_offsets
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.llm.vector_index import (
    VectorIndex,
    as_matrix,
    closest_centroids,
    split_batches,
    probe_order,
    select_valid_vectors,
)
from matchloom.operators.ranking import top_k

CELL_ROWS = 4096

_TILE_SIZE = 128
_GRID_POINTS = 100_000
# Prevents rounding errors from pruning candidates that tie with the score threshold.
_TOLERANCE = 1e-6


def compute_distance_share_bounds(
    block_edges: list[int], significance: float
) -> list[float]:
    """For each block but the last, return the cumulative distance share exceeded with probability `significance`."""
    grid = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
    bounds = []
    for scanned_dims in block_edges[1:-1]:
        log_density = (scanned_dims / 2 - 1) * np.log(grid) + (
            (block_edges[-1] - scanned_dims) / 2 - 1
        ) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        bounds.append(
            min(
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1], "right"
                )
                + 1,
                len(grid),
            )
            / len(grid)
        )
    return bounds


def prune_candidate_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    radii: np.ndarray,
    share_bounds: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Scan block by block and return the (query, candidate) indices whose squared distance may be within `radii`."""
    if not share_bounds:
        return np.nonzero(radii >= 0)
    first_block_dist = (
        (queries[0] ** 2).sum(axis=1)[:, None]
        + (candidates[0] ** 2).sum(axis=1)
        - 2 * queries[0] @ candidates[0].T
    )
    query_idx, candidate_idx = np.nonzero(first_block_dist <= share_bounds[0] * radii)
    partial_dist = first_block_dist[query_idx, candidate_idx]
    radius = radii[query_idx, candidate_idx]
    for query_block, candidate_block, bound in zip(
        queries[1:], candidates[1:], share_bounds[1:]
    ):
        difference = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        partial_dist = partial_dist + np.einsum("ij,ij->i", difference, difference)
        active = np.flatnonzero(partial_dist <= bound * radius)
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        partial_dist = partial_dist[active]
        radius = radius[active]
    return query_idx, candidate_idx


def _scan_cell(
    queries: pa.Table,
    cell: pa.Table,
    rotation: np.ndarray,
    block_edges: list[int],
    share_bounds: list[float],
    k: int,
) -> Iterator[pa.RecordBatch]:
    """For each query, yield the top `k` vectors in the cell that meet its score threshold (`bar`)."""
    cell = cell.sort_by("vec_id")
    ids = cell["vec_id"].to_numpy()
    vectors = as_matrix(cell["vector"], block_edges[-1])
    sq_norms = (vectors**2).sum(axis=1)
    directions = (
        as_matrix(cell[f"block_{i}"], end - start)
        for i, (start, end) in enumerate(pairwise(block_edges))
    )
    blocks = [block * np.sqrt(sq_norms)[:, None] for block in directions]
    median_sq_norm = np.median(sq_norms)

    for batch in queries.combine_chunks().to_batches(_TILE_SIZE):
        query_ids = batch["query_id"].to_numpy()
        query_vectors = as_matrix(batch["vector"], block_edges[-1])
        # Scaling a query preserves its ranking, and distances discriminate best when its norm matches the candidates'.
        scales = np.sqrt(
            median_sq_norm
            / np.maximum((query_vectors**2).sum(axis=1), np.finfo(float).tiny)
        )
        query_blocks = np.hsplit(
            query_vectors * scales[:, None] @ rotation, block_edges[1:-1]
        )
        best_scores = np.full((len(batch), k), -np.inf)
        best_ids = np.zeros((len(batch), k), np.int64)
        for tile in (
            slice(start, start + _TILE_SIZE) for start in range(0, len(ids), _TILE_SIZE)
        ):
            thresholds = np.maximum(batch["bar"].to_numpy(), best_scores[:, -1])
            radii = (median_sq_norm + sq_norms[tile]) * (1 + _TOLERANCE) - 2 * (
                scales * thresholds
            )[:, None]
            query_idx, candidate_idx = prune_candidate_pairs(
                query_blocks, [block[tile] for block in blocks], radii, share_bounds
            )
            scores = np.full(radii.shape, -np.inf)
            # Sum sequentially so that identical vectors get identical scores wherever they are stored.
            scores[query_idx, candidate_idx] = np.cumsum(
                query_vectors[query_idx] * vectors[tile][candidate_idx], axis=1
            )[:, -1]
            scores[
                (query_ids[:, None] == ids[tile]) | (scores < thresholds[:, None])
            ] = -np.inf
            merged_ids = np.hstack([best_ids, np.broadcast_to(ids[tile], scores.shape)])
            scores = np.hstack([best_scores, scores])
            best_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best_scores = np.take_along_axis(scores, best_idx, 1)
            best_ids = np.take_along_axis(merged_ids, best_idx, 1)
        hit_idx = np.nonzero(best_scores > -np.inf)
        yield pa.record_batch(
            {
                "query_id": query_ids[hit_idx[0]],
                "vec_id": best_ids[hit_idx],
                "score": best_scores[hit_idx],
            }
        )


def _scan(
    probes: DataFrame, index: VectorIndex, k: int, significance: float, cell_rows: int
) -> DataFrame:
    """Scan each probed list as a grid of tasks, each limited to about `cell_rows` vectors and `cell_rows` queries."""
    rotation = index.rotation
    block_edges = index.block_edges
    share_bounds = compute_distance_share_bounds(index.block_edges, significance)
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def scan_cogroup(queries: pa.Table, cell: pa.Table) -> pa.Table:
        hits = (
            _scan_cell(queries, cell, rotation, block_edges, share_bounds, k)
            if len(queries) and len(cell)
            else []
        )
        return pa.Table.from_batches(hits, schema)

    def count_partitions(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / cell_rows).alias(f"{side}_parts")
        )

    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    partition_counts = F.broadcast(
        checkpoint_and_release_shuffle(
            count_partitions(probes, "query").join(
                count_partitions(index.rows, "vec"), "list"
            )
        )
    )

    def partition_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        partition_id = F.pmod(F.xxhash64(f"{side}_id"), f"{side}_parts")
        other_partition_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)
        )
        return (
            df.join(partition_counts, "list")
            .withColumn(f"{side}_part", partition_id)
            .withColumn(f"{other_side}_part", other_partition_ids)
        )

    group_keys = ["list", "query_part", "vec_part"]
    cells = (
        partition_and_replicate(probes, "query", "vec")
        .groupBy(*group_keys)
        .cogroup(
            partition_and_replicate(index.rows, "vec", "query").groupBy(*group_keys)
        )
    )
    return cells.applyInArrow(scan_cogroup, "query_id long, vec_id long, score double")


def _assign_probe_lists(
    queries: DataFrame, index: VectorIndex, k: int, list_recall: float
) -> DataFrame:
    """Add the `lists` that each query probes: enough to meet the target recall and to hold `k` other vectors."""
    centroids = index.centroids
    num_probes = index.probes_for(list_recall, k)
    min_list_sizes = np.bincount(
        closest_centroids(index.sample, centroids), minlength=len(centroids)
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            order = probe_order(
                as_matrix(batch["vector"], centroids.shape[1]), centroids
            )
            preceding_counts = (
                np.cumsum(min_list_sizes[order], axis=1) - min_list_sizes[order]
            )
            is_probed = (np.arange(len(centroids)) < num_probes) | (
                preceding_counts <= k
            )
            yield batch.append_column(
                "lists",
                to_list_array(
                    order[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
                ),
            )

    valid_queries = select_valid_vectors(queries).withColumnRenamed(
        "vec_id", "query_id"
    )
    return valid_queries.mapInArrow(
        route_queries, f"{valid_queries.schema.toDDL()}, lists array<int>"
    )


def nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    k: int = 20,
    list_recall: float = 0.97,
    significance: float = 0.005,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find the approximate top `k` indexed vectors by inner product for each query that passes `select_valid_vectors`.

    Returns `query_id`, `rank` (from 1), `vec_id` and the exact `score`. Ties go to the smaller id, a query never
    matches its own id, and with fewer than `k` candidates all are returned. Enough lists are probed to cover the
    fraction `list_recall` of the true neighbours, and each test wrongly prunes one with probability at most
    `significance`. With values of 1 and 0 respectively, the search is exact. Other columns are ignored, and the
    result is empty if there are no queries or no candidates.
    """
    order_by = [F.desc("score"), "vec_id"]
    routed = checkpoint_and_release_shuffle(
        _assign_probe_lists(queries, index, k, list_recall)
    )
    first_probes = routed.select(
        "query_id",
        "vector",
        F.col("lists")[0].alias("list"),
        F.lit(-np.inf).alias("bar"),
    )
    first_hits = checkpoint_and_release_shuffle(
        top_k(
            _scan(first_probes, index, k, significance, cell_rows),
            order_by,
            k,
            ["query_id"],
        )
    )

    thresholds = first_hits.filter(F.col("place") == k).select(
        "query_id", F.col("score").alias("bar")
    )
    other_lists = F.explode(F.slice("lists", 2, F.size("lists"))).alias("list")
    other_probes = routed.join(thresholds, "query_id", "left").select(
        "query_id",
        "vector",
        other_lists,
        F.coalesce("bar", F.lit(-np.inf)).alias("bar"),
    )
    hits = first_hits.drop("place").unionByName(
        _scan(other_probes, index, k, significance, cell_rows)
    )
    nearest = top_k(hits, order_by, k, ["query_id"])
    return nearest.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours present in `retrieved`, or 1 if `ground_truth` is empty."""
    joined = ground_truth.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]
