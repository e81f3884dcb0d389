"""Sessionize event logs into possessions.

Event logs can be very long, so no window spans a whole log. Each minute is split into runs independently. Only runs
at a minute's boundaries can belong to a longer possession, so only those few enter the period-level window.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchloom.functions.numbers import finite
from matchloom.functions.pitch import is_progressive_carry
from matchloom.models.teams import canonicalize_teams

TOUCH_EVENT_TYPES = ("Pass", "Carry", "Reception", "Recovery", "Shot")

_PERIOD_KEYS = ("match_id", "match_period")
_MINUTE_KEYS = (*_PERIOD_KEYS, "match_minute")


def _is_possession_start(is_touch: Column, window: WindowSpec) -> Column:
    """Check whether a touch is the first in its window partition, or follows a shot or another team's touch."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous_touch = F.last(
        F.when(is_touch, F.struct("team", "has_shot")), ignorenulls=True
    ).over(preceding_window)
    return is_touch & ~previous_touch.eqNullSafe(
        F.struct("team", F.lit(False).alias("has_shot"))
    )


def _with_possession_ids(
    df: DataFrame,
    id_column: str,
    is_touch: Column,
    is_start: Column,
    window: WindowSpec,
) -> DataFrame:
    """Number possessions from 1 in `id_column` and add `holder`, the team in possession (null before the first)."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    possession_team = F.last(F.when(is_touch, F.col("team")), ignorenulls=True).over(
        cumulative_window
    )
    flagged = df.withColumns({"opens": is_start, "holder": possession_team})
    return flagged.withColumn(id_column, F.count_if("opens").over(cumulative_window))


def _possessions_by_minute(event_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Aggregate events into possession runs per minute. Run 0 holds each team's pressures before the first touch."""
    event_type = F.col("event_type")
    valid_events = event_feed.dropna(
        subset=["team", *_MINUTE_KEYS, "match_second"]
    ).filter(event_type.isin(*TOUCH_EVENT_TYPES, "Pressure"))
    events = valid_events.withColumn("x", F.get("start_location", 0)).select(
        *_MINUTE_KEYS,
        "match_second",
        "event_id",
        "team",
        "event_type",
        finite("x").alias("x"),
        is_progressive_carry().alias("is_progressive"),
        (event_type == "Shot").alias("has_shot"),
    )
    is_touch = event_type != "Pressure"
    minute_window = Window.partitionBy(*_MINUTE_KEYS).orderBy(
        "match_second", "event_id"
    )
    events = canonicalize_teams(events, aliases, "team").distinct()
    events = _with_possession_ids(
        events,
        "run",
        is_touch,
        _is_possession_start(is_touch, minute_window),
        minute_window,
    )

    clock_seconds = (
        F.col("match_minute").cast("bigint") * 60 + F.col("match_second")
    ).alias("clock")
    touch = F.when(
        is_touch,
        F.struct("match_minute", "match_second", "event_id", clock_seconds, "x"),
    )
    is_opponent_pressure = ~is_touch & ~F.col("team").eqNullSafe(F.col("holder"))
    runs = events.groupBy(
        *_MINUTE_KEYS, "run", F.coalesce("holder", "team").alias("run_team")
    ).agg(
        F.min(touch).alias("first"),
        F.max(touch).alias("last"),
        F.count_if(is_touch).alias("touches"),
        F.count_if(event_type == "Pass").alias("passes"),
        F.count_if("is_progressive").alias("progressive_carries"),
        F.max(F.when(is_touch, F.col("x"))).alias("max_x"),
        F.count_if(is_opponent_pressure).alias("pressures"),
        F.max("has_shot").alias("has_shot"),
    )
    return runs.withColumnRenamed("run_team", "team")


def possession_sequences(event_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per possession: a team's consecutive touches until a shot, a turnover or the period's end.

    Events are deduplicated and ordered by match clock, then id. `pressures_faced` counts opponent
    pressures from the possession's first touch until the next possession begins.
    """
    run = F.col("run")
    is_interior = (run > 1) & (run < F.max(run).over(Window.partitionBy(*_MINUTE_KEYS)))
    runs = _possessions_by_minute(event_feed, aliases).withColumn(
        "inner_minute", F.when(is_interior, F.col("match_minute"))
    )
    boundary_window = Window.partitionBy(*_PERIOD_KEYS, "inner_minute")
    ordered_window = boundary_window.orderBy("match_minute", "run")
    # Only the first run of a minute can continue an earlier possession.
    is_start = (run > 1) | _is_possession_start(run > 0, ordered_window)
    runs = _with_possession_ids(
        runs, "spell", run > 0, is_start, ordered_window
    ).dropna(subset="holder")

    is_last = F.isnull("inner_minute") & (
        F.col("spell") == F.max("spell").over(boundary_window)
    )
    first_touch = F.min("first")
    include_pressures = (run > 0) | (F.col("team") != F.col("holder"))
    metrics = {
        **{name: F.sum(name) for name in ("touches", "passes", "progressive_carries")},
        "duration_seconds": F.max("last")["clock"] - first_touch["clock"],
        "start_x": first_touch["x"],
        "max_x": F.max("max_x"),
        "pressures_faced": F.sum(F.when(include_pressures, F.col("pressures"))),
        "ended_by": F.when(F.max("has_shot"), "shot")
        .when(F.max("is_last"), "period_end")
        .otherwise("turnover"),
    }
    by_possession = runs.withColumn("is_last", is_last).groupBy(
        *_PERIOD_KEYS, "inner_minute", "spell", "holder"
    )
    possessions = by_possession.agg(
        first_touch["event_id"].alias("first_event_id"),
        *(value.alias(name) for name, value in metrics.items()),
    )
    return possessions.select(
        "first_event_id", *_PERIOD_KEYS, F.col("holder").alias("team"), *metrics
    )
