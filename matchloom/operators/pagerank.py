"""PageRank on many weighted, directed graphs at once.

A random walk restarts whenever it teleports, whether at random or from a dangling node. Its stationary distribution
is therefore proportional to the expected *visits* of one walk started from every node and stopped at its first
teleport. Visits depend only on a node's own connected component, so components are solved independently in
parallel, and each graph is then normalized to sum to 1. Visits are accumulated iteratively. The largest increment
to any node in the last step, its `residual`, bounds the relative error for all nodes.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.components import MAX_TASK_LINKS, solve_by_component
from matchloom.operators.joins import lookup_join, repeated_join
from matchloom.session import materialize, relay

logger = logging.getLogger(__name__)


def _pagerank_local(
    links: Mapping[str, np.ndarray], nodes: int, tolerance: float, max_steps: int
) -> dict[str, np.ndarray]:
    visits, residual = np.ones(nodes), np.ones(nodes)
    for _ in range(max_steps):
        residual = np.bincount(
            links["b"], residual[links["a"]] * links["chance"], nodes
        )
        visits += residual
        if residual.max() <= tolerance:
            break
    return {"visits": visits, "residual": residual}


def _pagerank_distributed(
    links: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    with relay(links.sparkSession) as checkpoint, repeated_join(
        links, ["a"]
    ) as join_links:
        state = checkpoint(
            nodes.withColumns({"visits": F.lit(1.0), "residual": F.lit(1.0)})
        )
        for _ in range(max_steps):
            outgoing = join_links(state.select(F.col("node").alias("a"), "residual"))
            contribution = F.col("residual") * F.col("chance")
            updates = state.withColumn("residual", F.lit(0.0)).union(
                outgoing.select("b", contribution, contribution)
            )
            state = checkpoint(
                updates.groupBy("node").agg(
                    *(F.sum(name).alias(name) for name in state.columns[1:])
                )
            )
            if state.filter(F.col("residual") > tolerance).isEmpty():
                break
        return materialize(state)


def pagerank(
    links: DataFrame,
    by: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_steps: int = 400,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Compute the `rank` of each `node` in its `by` graph, and whether the graph `converged`. Ranks sum to 1 per graph.

    `links` has the string ids `source` and `target` and a positive `weight`, and is read several times. With
    probability `damping`, a walk follows a link chosen by weight; otherwise it teleports to any node in its graph.
    The relative error is at most `tolerance` unless `max_steps` is reached first, which also logs a warning.
    """
    totals = links.groupBy(*by, "source").agg(F.sum("weight").alias("total"))
    ids = (
        F.to_json(F.struct(*by, F.col(endpoint).alias("node")))
        for endpoint in ("source", "target")
    )
    transitions = lookup_join(links, totals, [*by, "source"], "inner").select(
        *ids, damping * F.expr("weight / total")
    )
    stopping_criteria = {"tolerance": tolerance, "max_steps": max_steps}
    scores = solve_by_component(
        materialize(transitions.toDF("a", "b", "chance")),
        partial(_pagerank_local, **stopping_criteria),
        partial(_pagerank_distributed, **stopping_criteria),
        "visits double, residual double",
        max_task_links,
    )
    parsed_id = F.from_json(
        "node", links.select(*by, F.col("source").alias("node")).schema
    )
    scores = materialize(
        scores.withColumn("named", parsed_id).select("named.*", "visits", "residual")
    )

    converged = (F.max("residual") <= tolerance).alias("converged")
    graph_stats = scores.groupBy(*by).agg(F.sum("visits").alias("total"), converged)
    if unconverged_count := graph_stats.filter(~F.col("converged")).count():
        logger.warning(
            "The ranks of %d networks have not converged after %d steps",
            unconverged_count,
            max_steps,
        )
    rank = (F.col("visits") / F.col("total")).alias("rank")
    return lookup_join(scores, graph_stats, by, "inner").select(
        *by, "node", rank, "converged"
    )
