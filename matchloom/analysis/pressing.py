"""Pressing and carrying metrics by player and match result, and pass and carry length quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.id_sets import count_ids, id_block, id_bitmask
from matchloom.functions.numbers import finite
from matchloom.functions.pitch import EVENT_KINDS, carry_length, event_kinds
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join
from matchloom.operators.ranking import with_rank
from matchloom.operators.reshape import stack
from matchloom.session import materialize

LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def player_event_profile(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate all-time pressing and carrying counts per team and player, with pressure share and rank.

    Duplicate events are counted once. Team names are canonicalized only after the events have been aggregated
    to one row per player and match.
    """
    kind_filters = event_kinds()
    is_counterpress = kind_filters["pressures"] & F.col("counterpress")
    metrics = {
        "event_count": None,
        "pressures": kind_filters["pressures"],
        "counterpresses": is_counterpress,
    } | kind_filters
    player_match_key = ("team", "player", "match_id")
    blocks = events.dropna(subset=["team", "player"]).groupBy(
        *player_match_key, id_block("event_id")
    )
    bitmasks = blocks.agg(
        *(
            id_bitmask("event_id", condition).alias(name)
            for name, condition in metrics.items()
        )
    )
    per_match = bitmasks.groupBy(*player_match_key).agg(
        *(count_ids(name).alias(name) for name in metrics)
    )
    per_player = canonicalize_teams(per_match, aliases, "team").groupBy(
        "team", "player"
    )
    totals = [F.sum(name).alias(name) for name in metrics]
    players = materialize(
        per_player.agg(F.count_distinct("match_id").alias("matches"), *totals)
    )

    team_totals = players.groupBy("team").agg(
        F.sum("pressures").alias("team_pressures")
    )
    ranked = with_rank(players, "pressure_rank", -F.col("pressures"), by=["team"])
    pressure_share = F.try_divide("pressures", "team_pressures").alias("pressure_share")
    return lookup_join(ranked, team_totals, ["team"]).select(
        *players.columns, pressure_share, "pressure_rank"
    )


def event_metrics_by_result(matches_with_metrics: DataFrame) -> DataFrame:
    """Average event counts and xG by league and match result, for matches with event data."""

    def get_side_columns(side: str, opponent: str) -> list[str]:
        return [
            *(f"{side}_{kind}" for kind in EVENT_KINDS),
            f"{opponent}_pressures",
            f"{side}_xg",
        ]

    side_columns = {
        "home_win": get_side_columns("home", "away"),
        "away_win": get_side_columns("away", "home"),
    }
    unpivot_expr = stack(
        "winning_result", [*EVENT_KINDS, "opponent_pressures", "xg_for"], side_columns
    )
    team_matches = matches_with_metrics.dropna(subset="match_id").select(
        "league", "result", unpivot_expr
    )
    result = F.col("result")
    match_result = (
        F.when(result == "draw", "draw")
        .when(result == F.col("winning_result"), "win")
        .otherwise("loss")
    )
    metrics = (
        "pressures",
        "opponent_pressures",
        "under_pressure_passes",
        "progressive_carries",
        "xg_for",
    )
    return team_matches.groupBy("league", match_result.alias("match_result")).agg(
        F.count("*").alias("sides"),
        *(F.avg(column).alias(f"avg_{column}") for column in metrics),
    )


def length_quantiles(
    events: DataFrame, aliases: DataFrame, sketch_size: int = 2048
) -> DataFrame:
    """Estimate the `LENGTH_QUANTILES` of carry and pass length for each team.

    Each task pre-aggregates its events into KLL sketches by raw team name. Only the sketches are joined to the
    aliases and merged, which avoids shuffling events. The default sketch size keeps the rank error near 0.15%.
    """
    event_type = F.col("event_type")
    kind = F.when(event_type == "Carry", "carry").otherwise("pass")
    length = F.when(event_type == "Carry", carry_length()).otherwise(
        finite("pass_length")
    )
    lengths = events.filter(event_type.isin("Carry", "Pass")).select(
        "team", kind.alias("kind"), length.alias("length")
    )
    sketches = (
        lengths.dropna()
        .groupBy("team", "kind")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("length", sketch_size).alias("sketch"),
        )
    )
    merged = F.kll_merge_agg_double("sketch", sketch_size)
    estimates = (
        F.kll_sketch_get_quantile_double(merged, F.lit(q)).alias(name)
        for name, q in LENGTH_QUANTILES.items()
    )
    return (
        canonicalize_teams(sketches, aliases, "team")
        .groupBy("team", "kind")
        .agg(F.sum("n").alias("n"), *estimates)
    )
