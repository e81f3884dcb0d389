"""Expressions for classifying event and lineup rows. The pitch is 120 by 80 and every team attacks towards x = 120."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchloom.functions.reuse import reusable

# Minimum length of a progressive carry, in pitch coordinates.
MIN_CARRY_DISTANCE = 9.11
# No team creates this much xG in one match.
IMPLAUSIBLE_XG = 10
# The position that the lineup provider assigns to all bench players.
BENCH_POSITION = "Substitute"

EVENT_KINDS = ("pressures", "under_pressure_passes", "progressive_carries")


def _carry_delta(axis: int) -> Column:
    return F.get("carry_end_location", axis) - F.get("start_location", axis)


@reusable
def carry_length() -> Column:
    """Return the Euclidean length of a carry, or null unless all four coordinates are finite."""
    dx, dy = _carry_delta(0), _carry_delta(1)
    length = F.sqrt(dx * dx + dy * dy)
    return F.when(length < math.inf, length)


@reusable
def is_progressive_carry(min_distance: float = MIN_CARRY_DISTANCE) -> Column:
    """Check whether the event is a forward carry at least `min_distance` long.

    The threshold applies to the total length, not the forward gain. Missing coordinates return false, never null.
    """
    is_progressive = (
        (F.col("event_type") == "Carry")
        & (_carry_delta(0) > 0)
        & (carry_length() >= min_distance)
    )
    return F.coalesce(is_progressive, F.lit(False))


@reusable
def event_kinds() -> Mapping[str, Column]:
    """Return the filter condition for each of `EVENT_KINDS`, which measure a team's pressing and carrying."""
    event_type = F.col("event_type")
    return {
        "pressures": event_type == "Pressure",
        "under_pressure_passes": (event_type == "Pass") & F.col("under_pressure"),
        "progressive_carries": is_progressive_carry(),
    }


def is_plausible_xg(column: str) -> Column:
    """Check whether a team's xG in a match is at least 0 and below `IMPLAUSIBLE_XG`."""
    return (F.col(column) >= 0) & (F.col(column) < IMPLAUSIBLE_XG)


def is_substitute() -> Column:
    """Check whether a lineup row is a substitute. A row with a null position counts as a starter."""
    return F.col("player_position").eqNullSafe(BENCH_POSITION)
