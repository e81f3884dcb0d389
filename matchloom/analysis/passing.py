"""Passing networks and player centrality for each team and season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.analysis.possession import TOUCH_EVENT_TYPES
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.pagerank import pagerank
from matchloom.operators.reshape import stack
from matchloom.scope import SLICE_KEY

NETWORK_KEYS = (*SLICE_KEY, "team")

_PERIOD_KEYS = ("match_id", "match_period")
_EVENT_ORDER = ("match_minute", "match_second", "event_id")


def pass_pairs(event_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count completed `passes` from each `passer` to each `receiver`, per slice and canonical team.

    The feed has no receiver field, so a pass is completed if the period's next touch is by a teammate. Duplicate
    events count once. Event logs can be very long, so no window spans a whole log: the next touch is looked up
    within each minute, and only the first and last touch of each minute enter the period-level window.
    """
    valid_events = event_feed.dropna(
        subset=["team", *_PERIOD_KEYS, *_EVENT_ORDER]
    ).filter(F.col("event_type").isin(*TOUCH_EVENT_TYPES))
    touches = valid_events.select(
        *_PERIOD_KEYS,
        *_EVENT_ORDER,
        *NETWORK_KEYS,
        "player",
        (F.col("event_type") == "Pass").alias("is_pass")
    )
    touches = canonicalize_teams(touches, aliases, "team").distinct()

    minute_window = Window.partitionBy(*_PERIOD_KEYS, "match_minute").orderBy(
        *_EVENT_ORDER
    )
    player_key = F.struct("team", "player")
    touches = touches.withColumns(
        {
            "next": F.lead(player_key).over(minute_window),
            "turn": F.row_number().over(minute_window),
        }
    )
    is_interior = (F.col("turn") > 1) & F.isnotnull("next")
    touches = touches.filter(F.col("is_pass") | ~is_interior)
    boundary_window = Window.partitionBy(
        *_PERIOD_KEYS, F.when(is_interior, F.col("match_minute"))
    ).orderBy(*_EVENT_ORDER)
    touches = touches.withColumn(
        "next", F.coalesce("next", F.lead(player_key).over(boundary_window))
    )

    completed_passes = touches.filter(
        "is_pass AND next.team = team AND next.player <> player"
    )
    by_pair = completed_passes.groupBy(
        *NETWORK_KEYS,
        F.col("player").alias("passer"),
        F.col("next.player").alias("receiver")
    )
    return by_pair.agg(F.count("*").alias("passes"))


def network_players(pairs: DataFrame) -> DataFrame:
    """Compute passes made and received, `top_receiver` and `centrality` for each player in `pass_pairs`.

    Centrality is PageRank: the share of time that a random walk over the team's passing network spends at the
    player. `converged` indicates whether PageRank converged for the network. Top receiver ties go to the lowest name.
    """
    roles = stack("is_passer", ["player"], {True: ["passer"], False: ["receiver"]})
    is_passer = F.col("is_passer")
    passes = F.col("passes")
    players = pairs.select(*NETWORK_KEYS, roles, "receiver", passes).groupBy(
        *NETWORK_KEYS, "player"
    )
    players = players.agg(
        F.sum(F.when(is_passer, passes).otherwise(0)).alias("passes_made"),
        F.sum(F.when(is_passer, 0).otherwise(passes)).alias("passes_received"),
        F.min(F.when(is_passer, F.struct(-passes, "receiver")))["receiver"].alias(
            "top_receiver"
        ),
    )
    edges = pairs.withColumnsRenamed(
        {"passer": "source", "receiver": "target", "passes": "weight"}
    )
    ranks = pagerank(edges, NETWORK_KEYS).withColumnsRenamed(
        {"node": "player", "rank": "centrality"}
    )
    return players.join(ranks, [*NETWORK_KEYS, "player"])
