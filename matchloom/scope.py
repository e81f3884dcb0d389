"""League and season selection: slices (league-season partitions) for loading, and scopes for reporting.

A season is identified by its start year as a string, so '2023' is 2023/24. Data volume grows with clubs, players
and events, while leagues and seasons have low cardinality. A job may therefore collect a list of slices or
broadcast a table with one row per slice, but must never collect or broadcast the rows within a slice.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_KEY = ("league", "season")
TEAM_SEASON_KEY = ("team", *SLICE_KEY)
PLAYER_SEASON_KEY = ("player_name", *TEAM_SEASON_KEY)
FIXTURE_KEY = (*SLICE_KEY, "match_date", "home_team", "away_team")

Slice = tuple[str, str]


def seasons_between(first: str, last: str) -> tuple[str, ...]:
    """Return the seasons from `first` to `last`, inclusive."""
    if int(first) > int(last):
        raise ValueError(f"Season range is reversed: {first} comes after {last}")
    return tuple(str(year) for year in range(int(first), int(last) + 1))


FIRST_SEASON = "2014"
LAST_COMPLETE_SEASON = "2023"
CURRENT_SEASON = "2024"
COMPLETE_SEASONS = seasons_between(FIRST_SEASON, LAST_COMPLETE_SEASON)
LAST_FIVE_SEASONS = COMPLETE_SEASONS[-5:]
ALL_SEASONS = seasons_between(FIRST_SEASON, CURRENT_SEASON)


@dataclass(frozen=True)
class Scope:
    """A named set of leagues and seasons to report on."""

    name: str
    leagues: Sequence[str]
    seasons: Sequence[str]

    def __post_init__(self) -> None:
        if not self.leagues or not self.seasons:
            raise ValueError("A scope needs at least one league and one season")

    @classmethod
    def single(
        cls, leagues: Sequence[str], season: str = LAST_COMPLETE_SEASON
    ) -> Scope:
        """Create a scope for a single season."""
        return cls("single", leagues, (season,))

    @classmethod
    def last_five(cls, leagues: Sequence[str]) -> Scope:
        """Create a scope for the last five complete seasons."""
        return cls("last_five", leagues, LAST_FIVE_SEASONS)

    @classmethod
    def between(
        cls,
        leagues: Sequence[str],
        first: str = FIRST_SEASON,
        last: str = LAST_COMPLETE_SEASON,
    ) -> Scope:
        """Create a scope for an inclusive range of seasons."""
        return cls("range", leagues, seasons_between(first, last))

    @cached_property
    def condition(self) -> Column:
        """The filter predicate for this scope. Supports partition pruning and Parquet predicate pushdown."""
        return F.col("league").isin(*self.leagues) & F.col("season").isin(*self.seasons)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def explode_by_scope(df: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Emit each row once per matching scope, with its name in `scope`, so that all scopes share one scan."""
    if not scopes or len({scope.name for scope in scopes}) < len(scopes):
        raise ValueError("Give at least one scope, and give each a name of its own")
    in_any_scope = _any_of(scope.condition for scope in scopes)
    scope_names = F.array(*(F.when(scope.condition, scope.name) for scope in scopes))
    return (
        df.filter(in_any_scope)
        .withColumn("scope", F.explode(scope_names))
        .dropna(subset="scope")
    )


def build_partition_filter(
    partitions: Iterable[tuple], columns: Sequence[str] = SLICE_KEY
) -> Column:
    """Build a predicate that matches `columns` against the given value tuples and supports pushdown.

    Leagues with the same seasons share one term, which keeps the predicate short.
    """
    if not columns:
        return F.lit(True)
    suffixes_by_value = defaultdict(list)
    values_by_suffixes = defaultdict(list)
    for value, *suffix in sorted(partitions):
        suffixes_by_value[value].append(tuple(suffix))
    for value, suffixes in suffixes_by_value.items():
        values_by_suffixes[tuple(suffixes)].append(value)
    return _any_of(
        F.col(columns[0]).isin(values) & build_partition_filter(suffixes, columns[1:])
        for suffixes, values in values_by_suffixes.items()
    )


def collect_partitions(df: DataFrame, columns: Sequence[str] = SLICE_KEY) -> set[tuple]:
    """Collect the distinct partition values in `df` (slices by default) to the driver."""
    return {tuple(row) for row in df.select(*columns).distinct().collect()}


def get_league_names(leagues: DataFrame) -> list[str]:
    """Return the league names from the manually maintained `leagues` table, in load order."""
    return [
        row.league for row in sorted(leagues.select("load_order", "league").collect())
    ]


def describe_slices(slices: Iterable[tuple]) -> str:
    """Format slices for log and error messages."""
    return ", ".join("/".join(values) for values in sorted(slices))
