"""Each starting player's contribution to the team's xG difference, adjusted for teammates and opponents.

This is a regularised plus-minus: a match's xG difference is modelled as a home advantage, plus the impacts of the
home starters, minus those of the away starters. The ridge penalty shrinks players with few starts towards zero.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import lineup_day
from matchloom.functions.pitch import is_plausible_xg, is_substitute
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import stack
from matchloom.operators.ridge import fit_ridge
from matchloom.scope import FIXTURE_KEY, SLICE_KEY
from matchloom.session import materialize

logger = logging.getLogger(__name__)

_LINEUP_KEYS = [*SLICE_KEY, "match_day", "team"]


@dataclass(frozen=True)
class StarterImpacts:
    """Model output: `starts` and `impact` per `team` and `player`, and the home advantage in xG."""

    players: DataFrame
    home_advantage: float | None
    converged: bool


def _build_weighted_sides(matches: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return two rows per valid fixture, with `value` 1 for home and -1 for away. Duplicates add to its `weight`."""
    is_valid = (
        is_plausible_xg("home_xg")
        & is_plausible_xg("away_xg")
        & (F.col("home_team") != F.col("away_team"))
    )
    by_fixture = matches.filter(is_valid).groupBy(
        *FIXTURE_KEY, F.col("match_date").cast("string").alias("match_day")
    )
    fixtures = by_fixture.agg(
        F.count("*").alias("weight"), F.avg("xg_diff").alias("target")
    )
    for side in ("home", "away"):
        side_lineups = lineups.withColumnsRenamed(
            {"team": f"{side}_team", "group": side}
        )
        fixtures = lookup_join(
            fixtures, side_lineups, [*SLICE_KEY, "match_day", f"{side}_team"], "inner"
        )
    stacked_sides = stack("value", ["group"], {1: ["home"], -1: ["away"]})
    return fixtures.select(
        F.struct("home", "away").alias("row"), "weight", "target", stacked_sides
    )


def starter_impacts(
    matches: DataFrame,
    lineup_feed: DataFrame,
    aliases: DataFrame,
    penalty: float = 100,
    tolerance: float = 0.0005,
    max_steps: int = 300,
) -> StarterImpacts:
    """Fit one model to all `stage_matches` with two different teams, plausible xG and starters on both sides.

    Logs the home advantage, and warns if the fit does not converge to within `tolerance` of the optimum.
    """
    raw_starters = lineup_feed.filter(~is_substitute()).select(
        *SLICE_KEY, lineup_day().alias("match_day"), "team", "player"
    )
    starters = materialize(
        canonicalize_teams(raw_starters.dropna(), aliases, "team").distinct()
    )
    lineups = materialize(
        starters.select(*_LINEUP_KEYS)
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    sides = materialize(_build_weighted_sides(matches, lineups))

    matched_lineups = lineups.join(
        sides.groupBy("group").agg(F.sum("weight").alias("starts")), "group"
    )
    starters = lookup_join(starters, matched_lineups, _LINEUP_KEYS, "inner")
    players = starters.groupBy("team", "player").agg(F.sum("starts").alias("starts"))
    players = materialize(
        players.withColumn("feature", F.monotonically_increasing_id())
    )
    lineup_members = materialize(
        lookup_join(starters, players, ["team", "player"]).select("group", "feature")
    )

    fit = fit_ridge(sides, lineup_members, penalty, tolerance, max_steps)
    logger.info("Playing at home is worth %s xG", fit.intercept)
    converged = fit.error_bound <= tolerance
    if not converged:
        logger.warning(
            "The impacts have not converged: they may be off by %.2g", fit.error_bound
        )
    impacts = players.join(fit.coefficients, "feature").withColumnRenamed(
        "coefficient", "impact"
    )
    return StarterImpacts(impacts.drop("feature"), fit.intercept, converged)
