"""Opponent-adjusted attack and defence ratings based on xG.

A team's xG is modelled as its attack times the opponent's defence, in units of the slice's mean xG. A prior
of a few average pseudo-matches per team shrinks small-sample ratings towards 1. The ratings solve these
equations simultaneously for all teams:

    attack  = (PRIOR_MATCHES + xG created)  / (PRIOR_MATCHES + sum of the opponents' defence)
    defence = (PRIOR_MATCHES + xG conceded) / (PRIOR_MATCHES + sum of the opponents' attack)

Each connected component of the match graph is solved independently: in a single task if it is small enough,
otherwise with distributed joins.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.balancing import FACTOR_COLUMNS, Balancer
from matchloom.operators.components import MAX_TASK_LINKS, solve_by_component
from matchloom.operators.joins import slice_join
from matchloom.scope import SLICE_KEY, TEAM_SEASON_KEY
from matchloom.session import materialize

logger = logging.getLogger(__name__)

PRIOR_MATCHES = 5
DEFAULT_SOLVER = Balancer(prior=PRIOR_MATCHES, tolerance=2e-4)


def opponent_adjusted_strength(
    team_matches: DataFrame,
    max_edges_per_task: int = MAX_TASK_LINKS,
    solver: Balancer = DEFAULT_SOLVER,
) -> DataFrame:
    """Compute `attack` and `defence` per team and slice, where 1 is average and a lower defence is better.

    Rows are excluded unless they have two distinct teams and non-negative xG for both. A warning is logged
    if any ratings have not converged.
    """
    is_valid = (
        (F.col("team") != F.col("opponent"))
        & (F.col("xg_for") >= 0)
        & (F.col("xg_against") >= 0)
    )
    per_pairing = team_matches.filter(is_valid).groupBy(*TEAM_SEASON_KEY, "opponent")
    totals = materialize(
        per_pairing.agg(F.count("*").alias("weight"), F.sum("xg_for").alias("xg"))
    )
    means = totals.groupBy(*SLICE_KEY).agg(
        (F.sum("xg") / F.sum("weight")).alias("mean_xg")
    )
    edges = slice_join(
        totals, materialize(means.filter(F.col("mean_xg") > 0)), SLICE_KEY, "inner"
    ).select(
        F.to_json(F.array("team", *SLICE_KEY)).alias("a"),
        F.to_json(F.array("opponent", *SLICE_KEY)).alias("b"),
        "weight",
        (F.col("xg") / F.col("mean_xg")).alias("observed"),
    )
    factors = solve_by_component(
        edges, solver.in_task, solver.across_tasks, FACTOR_COLUMNS, max_edges_per_task
    )
    factors = materialize(factors)
    if num_unconverged := factors.filter(F.col("error") > solver.tolerance).count():
        logger.warning(
            "The strengths of %d teams have not converged after %d steps",
            num_unconverged,
            solver.max_steps,
        )
    return factors.select(
        *(
            F.from_json("node", "array<string>")[index].alias(name)
            for index, name in enumerate(TEAM_SEASON_KEY)
        ),
        F.col("weight").cast("bigint").alias("sides"),
        F.col("outgoing").alias("attack"),
        F.col("incoming").alias("defence"),
    )
