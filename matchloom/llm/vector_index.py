"""An inverted file (IVF) index of randomly rotated vectors, stored as one column per block of dimensions."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.llm.arrays import to_list_array, concatenated_ranges, flatten
from matchloom.llm.steps import bounded_sample, checkpoint_and_release_shuffle

_KMEANS_PASSES = 10
_SAMPLES_PER_LIST = 32
_CALIBRATION_QUERIES = 500
_MAX_BATCH_ROWS = 1024


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `rows` holds each vector's `vec_id`, `vector`, `list` and rotated `block_0`, `block_1`, ...

    The blocks store the normalized vector, so single precision is sufficient regardless of its magnitude.
    The other fields (rotation matrix, centroids and training sample) are bounded by the size of the sample.
    """

    rows: DataFrame
    rotation: np.ndarray
    block_edges: list[int]
    centroids: np.ndarray
    sample: np.ndarray

    def probes_for(self, recall: float, k: int) -> int:
        """Estimate from the sample how many inverted lists a query must probe to reach the target `recall` at `k`."""
        list_ids = closest_centroids(self.sample, self.centroids)
        probe_ranks = []
        for query_idx in np.random.default_rng(0).permutation(len(self.sample))[
            :_CALIBRATION_QUERIES
        ]:
            neighbors = np.argsort(-(self.sample @ self.sample[query_idx]))[: k + 1]
            list_ranks = np.argsort(probe_order(self.sample[query_idx], self.centroids))
            probe_ranks.extend(
                list_ranks[list_ids[neighbors[neighbors != query_idx][:k]]]
            )
        return (
            int(np.quantile(probe_ranks, recall, method="higher")) + 1
            if probe_ranks and recall < 1
            else len(self.centroids)
        )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `embedding` as `vector`, deduplicated by keeping the maximum per `vec_id`. Float arrays are not upcast.

    Drops rows with a null id, and vectors that are null, all zeros or contain null or non-finite components.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert to a matrix with one row per vector, truncated or zero-padded to `dimensions` components."""
    values, offsets = flatten(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concatenated_ranges(offsets[:-1], lengths)
    ]
    return matrix


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to multiply by the full centroid matrix."""
    return (
        batch.slice(start, _MAX_BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _MAX_BATCH_ROWS)
    )


def closest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid, which is its inverted list id."""
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // _MAX_BATCH_ROWS + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    ).astype(np.int32)


def probe_order(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the inverted list ids for each query, sorted by descending inner product with their centroids."""
    return np.argsort(-(queries @ centroids.T), axis=-1, kind="stable").astype(np.int32)


def _fit_kmeans(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = rng.choice(sample, num_clusters, replace=False)
    for _ in range(_KMEANS_PASSES):
        labels = closest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        cluster_sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def build_index(
    embeddings: DataFrame,
    block_dimensions: int = 16,
    max_sample: int = 20_000,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over the output of `select_valid_vectors`. Shorter vectors are treated as zero-padded.

    Centroids are fitted on a sample of at most `max_sample` vectors. Their number grows with the square root of the
    vector count and is capped at one per 32 sampled vectors, so increase `max_sample` for billions of vectors.
    """
    vectors = checkpoint_and_release_shuffle(select_valid_vectors(embeddings))
    num_vectors, dimensions = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sampled_vectors = bounded_sample(vectors, "vec_id", max_sample, seed).toArrow()[
        "vector"
    ]
    sample = np.unique(as_matrix(sampled_vectors, dimensions), axis=0)
    rng = np.random.default_rng(seed)
    num_lists = max(
        min(math.ceil(math.sqrt(num_vectors) / 4), len(sample) // _SAMPLES_PER_LIST), 1
    )
    centroids = _fit_kmeans(sample, num_lists, rng)
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q
    edges = [*range(0, dimensions, block_dimensions), dimensions]
    block_columns = [f"block_{i}" for i in range(len(edges) - 1)]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix = as_matrix(batch["vector"], dimensions)
            batch = batch.append_column(
                "list", pa.array(closest_centroids(matrix, centroids))
            )
            norms = np.linalg.norm(matrix, axis=1, keepdims=True)
            rotated = (matrix / np.where(norms > 0, norms, 1) @ rotation).astype(
                np.float32
            )
            for name, block in zip(block_columns, np.hsplit(rotated, edges[1:-1])):
                batch = batch.append_column(
                    name,
                    to_list_array(
                        block.ravel(), np.arange(len(block) + 1) * block.shape[1]
                    ),
                )
            yield batch

    schema = ", ".join(
        [
            vectors.schema.toDDL(),
            "list int",
            *(f"{name} array<float>" for name in block_columns),
        ]
    )
    return VectorIndex(
        checkpoint_and_release_shuffle(vectors.mapInArrow(encode_batches, schema)),
        rotation,
        edges,
        centroids,
        sample,
    )
