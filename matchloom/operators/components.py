"""Find connected components and run graph algorithms on each component independently."""

from collections.abc import Callable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.joins import lookup_join
from matchloom.session import materialize, relay

# Maximum number of edges to process in a single task, about 300 MB of Arrow data.
MAX_TASK_LINKS = 2_000_000

# Takes the edge columns, with `a` and `b` as node indices, and the node count. Returns values per node.
TaskSolver = Callable[[Mapping[str, np.ndarray], int], Mapping[str, np.ndarray]]


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the edge endpoints, returning the distinct nodes and the indices for `a` and `b`."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    return endpoints.dictionary, *np.split(endpoints.indices.to_numpy(), 2)


def label_components(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the lowest node index in its component, given the edges between `a` and `b`.

    Uses vectorized union-find: attach the larger root of each edge to the smaller one, then compress all paths.
    """
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _components_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, a, b = _index_nodes(pa.Table.from_batches(batches))
    yield pa.record_batch(
        {"node": nodes, "component": nodes.take(label_components(a, b, len(nodes)))}
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(df, leaders.toDF(column, "leader"), [column])
    return joined.withColumn(column, F.coalesce("leader", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Label each `node` of the edges between columns `a` and `b` with a representative node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into
    the neighbour with the lowest hash, so the graph shrinks by a constant factor and even long chains need only
    a logarithmic number of iterations. Edges of high-degree nodes are combined map-side before the shuffle.
    Once at most `max_task_links` edges remain, a single task finishes the computation.
    """
    edges, labels = edges.select("a", "b"), None
    with relay(edges.sparkSession) as checkpoint:
        for seed in map(F.lit, count()):
            min_hash_node = F.when(
                F.xxhash64(seed, "a") <= F.xxhash64(seed, "b"), F.col("a")
            ).otherwise(F.col("b"))
            candidates = edges.select(
                F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
            )
            best_candidate = F.min_by("offer", F.xxhash64(seed, "offer"))
            leaders = materialize(
                candidates.groupBy("node").agg(best_candidate.alias("component"))
            )
            labels = (
                leaders
                if labels is None
                else materialize(_relabel(labels, "component", leaders))
            )
            contracted = _relabel(
                _relabel(edges, "a", leaders).distinct(), "b", leaders
            )
            edges = materialize(contracted.filter(F.col("a") != F.col("b")).distinct())
            edge_count = edges.count()
            if not edge_count:
                return labels
            if edge_count <= max_task_links:
                roots = edges.coalesce(1).mapInArrow(
                    _components_in_task, leaders.schema
                )
                return materialize(_relabel(labels, "component", roots))
            edges = checkpoint(edges)


def with_component_ids(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Add a `component` id to the edges between ids `a` and `b`. Edges in different components share no node."""
    # Hash collisions are harmless: the affected components just share an id.
    hashed_edges = edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    components = connected_components(hashed_edges, max_task_links)
    return lookup_join(
        edges.withColumn("node", F.xxhash64("a")), components, ["node"]
    ).drop("node")


def solve_by_component(
    edges: DataFrame,
    local_solver: TaskSolver,
    distributed_solver: Callable[[DataFrame], DataFrame],
    value_schema: str,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Compute the `value_schema` columns for every `node` of a graph whose components can be solved independently.

    `edges` has the string ids `a` and `b`, is otherwise numeric, and is read several times. Components with
    up to `max_task_links` edges are packed into bundles of about that size, and `local_solver` solves each
    bundle with numpy. Edges of larger components are passed, with a `component` column, to `distributed_solver`,
    which must produce the same result using Spark joins.
    """
    labelled = with_component_ids(edges, max_task_links)
    edge_count = edges.count()
    num_bundles = max(
        edges.sparkSession.sparkContext.defaultParallelism, edge_count // max_task_links
    )

    if edge_count > max_task_links:
        sizes = labelled.groupBy("component").agg(F.count("*").alias("size"))
        oversized = materialize(sizes.filter(F.col("size") > max_task_links))
        if not oversized.isEmpty():
            small = lookup_join(labelled, oversized, ["component"], "left_anti")
            large = materialize(
                lookup_join(labelled, oversized, ["component"], "left_semi")
            )
            return _solve_in_bundles(
                small, local_solver, value_schema, num_bundles
            ).unionByName(distributed_solver(large))
    return _solve_in_bundles(labelled, local_solver, value_schema, num_bundles)


def _solve_in_bundles(
    edges: DataFrame, solver: TaskSolver, value_schema: str, num_bundles: int
) -> DataFrame:
    def solve_bundle(bundle: pa.Table) -> pa.Table:
        nodes, a, b = _index_nodes(bundle)
        columns = {
            name: bundle[name].to_numpy()
            for name in bundle.column_names
            if name not in ("a", "b")
        }
        return pa.table(
            {"node": nodes, **solver({"a": a, "b": b, **columns}, len(nodes))}
        )

    bundled = edges.withColumn("bundle", F.pmod("component", F.lit(num_bundles)))
    return bundled.groupBy("bundle").applyInArrow(
        solve_bundle, f"node string, {value_schema}"
    )
