"""Registry of the twelve models and their upstream dependencies."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from matchloom.models import player_marts, rivalries, staging, team_marts
from matchloom.models.conform import (
    RAW_TABLE_FEEDS,
    conform_feed,
    conform_matches,
    conform_player_stats,
)
from matchloom.session import materialize, run_concurrently
from matchloom.sources.feeds import LandingZone


@dataclass(frozen=True)
class Model:
    """A table derived from one raw table or one upstream model. `regroups` marks builds that require a shuffle.

    Bump `version` whenever the output of `build` changes. The next update rebuilds the model and everything downstream.
    Models with the same source can share a `summary` of it, which `build` accepts precomputed as its second argument.
    """

    layer: str
    source: str
    build: Callable[..., DataFrame]
    regroups: bool = False
    version: int = 1
    summary: Callable[[DataFrame], DataFrame] | None = None


def _team_mart(build: Callable[..., DataFrame]) -> Model:
    return Model(
        "marts", "team_matches", build, regroups=True, summary=team_marts.team_seasons
    )


# In topological order: each model is listed after its source.
MODELS = {
    "stage_matches": Model("staging", "matches", staging.stage_matches),
    "stage_player_stats": Model("staging", "player_stats", staging.stage_player_stats),
    "stage_lineups": Model("staging", "lineups", staging.stage_lineups),
    "team_matches": Model("intermediate", "stage_matches", staging.team_matches),
    "winning_matches": Model("intermediate", "team_matches", staging.winning_matches),
    "head_to_head_pairs": Model(
        "intermediate", "team_matches", rivalries.head_to_head_pairs, regroups=True
    ),
    "league_standings": _team_mart(team_marts.league_standings),
    "winning_profiles": Model(
        "marts", "team_matches", team_marts.winning_profiles, regroups=True
    ),
    "player_performance": Model(
        "marts", "stage_player_stats", player_marts.player_performance, regroups=True
    ),
    "tactical_analysis": _team_mart(team_marts.tactical_analysis),
    "team_comparison": _team_mart(team_marts.team_comparison),
    "head_to_head": Model("marts", "head_to_head_pairs", rivalries.head_to_head),
}


def unaliased_team_matches(landing: LandingZone) -> DataFrame:
    """Build `team_matches` with raw team names, avoiding two alias joins for queries that do not use team names."""
    return staging.team_matches(
        staging.stage_matches(conform_matches(landing.read("match_feed"), aliases=None))
    )


def unaliased_player_stats(landing: LandingZone) -> DataFrame:
    """Build `stage_player_stats` with raw team names, for queries that apply aliases after aggregation."""
    return staging.stage_player_stats(
        conform_player_stats(landing.read("player_feed"), aliases=None)
    )


# Marts that are cheaper to build directly from a feed than from its canonicalized rows.
_OPTIMIZED_BUILDERS: dict[str, Callable[[LandingZone], DataFrame]] = {
    "winning_profiles": lambda landing: team_marts.winning_profiles(
        unaliased_team_matches(landing)
    ),
    "player_performance": lambda landing: player_marts.player_performance(
        unaliased_player_stats(landing), landing.read("team_aliases")
    ),
}


def _upstream_dependencies(name: str) -> set[str]:
    return (
        {MODELS[name].source} | _upstream_dependencies(MODELS[name].source)
        if name in MODELS
        else set()
    )


class ModelSource(Protocol):
    """Interface for reading models by name, such as a built `Lake` or `LiveModels` over the landing zone."""

    def read(self, name: str) -> DataFrame:
        """Return the named model."""


class LiveModels:
    """Exposes the models as lazy query plans over the landing zone, with no persisted warehouse required.

    Keyword arguments override the raw table or model of that name, including as the input to downstream models.
    """

    def __init__(self, landing: LandingZone, **tables: DataFrame) -> None:
        self._landing = landing
        self._given = tables
        self._tables = dict(tables)

    def read(self, name: str) -> DataFrame:
        """Return the named model or raw table."""
        if name not in self._tables:
            self._tables[name] = self._derive(name)
        return self._tables[name]

    def materialized(self, *names: str) -> LiveModels:
        """Return a copy with the named models eagerly materialized, for jobs that read them more than once."""
        materialized_dfs = run_concurrently(
            self._landing.spark, materialize, [self.read(name) for name in names]
        )
        return LiveModels(
            self._landing, **(self._given | dict(zip(names, materialized_dfs)))
        )

    def _derive(self, name: str) -> DataFrame:
        if name in RAW_TABLE_FEEDS:
            return conform_feed(self._landing, RAW_TABLE_FEEDS[name])
        if name in _OPTIMIZED_BUILDERS and _upstream_dependencies(name).isdisjoint(
            self._given
        ):
            return _OPTIMIZED_BUILDERS[name](self._landing)
        model = MODELS[name]
        return model.build(self.read(model.source))


def build_live_model(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Build one model directly from the feeds in `feed_dir`."""
    return LiveModels(LandingZone(spark, feed_dir)).read(name)
