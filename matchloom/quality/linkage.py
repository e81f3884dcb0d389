"""Record linkage audits for the match, player and lineup feeds, which share no IDs.

The join key is league, season, date and canonical team. A match is linked when both teams have a lineup on that
date, and an appearance is linked when its team played a linked match on that date. Null keys never match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.dates import appearance_day, kickoff_day, lineup_day
from matchloom.functions.names import player_key
from matchloom.functions.numbers import percent
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join, slice_join
from matchloom.operators.overlap import set_overlap
from matchloom.scope import SLICE_KEY
from matchloom.session import materialize
from matchloom.sources.feeds import LandingZone

# Required link rates for matches and appearances, and the recommended lineup name overlap, in percent.
MIN_MATCH_RATE = 95
MIN_PLAYER_RATE = 90
RECOMMENDED_NAME_OVERLAP = 50

_DAY_KEY = (*SLICE_KEY, "match_day")


def _unmatched_appearances(appearances: DataFrame) -> DataFrame:
    reason = (
        F.when(F.isnull("linked"), "no_match")
        .otherwise("match_unlinked")
        .alias("reason")
    )
    unmatched = appearances.filter(~F.col("linked").eqNullSafe(True))
    return unmatched.select(*_DAY_KEY, "team", "canonical_team", "player", reason)


@dataclass(frozen=True)
class FeedLinks:
    """Record linkage across the three feeds. Intermediate results shared by several audits are computed once."""

    match_feed: DataFrame
    player_feed: DataFrame
    lineup_feed: DataFrame
    aliases: DataFrame

    @classmethod
    def from_landing(cls, landing: LandingZone) -> FeedLinks:
        """Create an instance from the feeds in a landing zone."""
        return cls(
            *map(
                landing.read,
                ("match_feed", "player_feed", "lineup_feed", "team_aliases"),
            )
        )

    @cached_property
    def _lineup_sides(self) -> DataFrame:
        """The distinct (league, season, date, canonical team) keys in the lineup feed."""
        raw_keys = self.lineup_feed.select(
            *SLICE_KEY, lineup_day().alias("match_day"), "team"
        ).distinct()
        return materialize(
            canonicalize_teams(raw_keys, self.aliases, "team").distinct()
        )

    @cached_property
    def _matches(self) -> DataFrame:
        """Match rows with flags for missing home and away lineups, and a `linked` flag."""
        matches = self.match_feed.select(
            *SLICE_KEY, kickoff_day().alias("match_day"), "home_team", "away_team"
        )
        matches = matches.withColumns(
            {"home_canonical": F.col("home_team"), "away_canonical": F.col("away_team")}
        )
        matches = canonicalize_teams(
            matches, self.aliases, "home_canonical", "away_canonical"
        )
        for side in ("home", "away"):
            join_keys = [*_DAY_KEY, f"{side}_canonical"]
            lineup_teams = self._lineup_sides.toDF(*join_keys).withColumn(
                f"{side}_missing", F.lit(False)
            )
            matches = lookup_join(matches, lineup_teams, join_keys).fillna(
                True, f"{side}_missing"
            )
        return materialize(
            matches.withColumn(
                "linked", ~F.col("home_missing") & ~F.col("away_missing")
            )
        )

    @cached_property
    def _appearances(self) -> DataFrame:
        """Appearances with a `linked` flag, which is null if the team has no match on that date."""
        canonical_team = F.explode(F.array("home_canonical", "away_canonical")).alias(
            "canonical_team"
        )
        team_dates = self._matches.select(*_DAY_KEY, canonical_team, "linked")
        team_dates = team_dates.groupBy(*_DAY_KEY, "canonical_team").agg(
            F.max("linked").alias("linked")
        )
        appearances = self.player_feed.select(
            *SLICE_KEY,
            appearance_day().alias("match_day"),
            "team",
            F.col("team").alias("canonical_team"),
            "player",
        )
        appearances = canonicalize_teams(appearances, self.aliases, "canonical_team")
        return lookup_join(appearances, team_dates, [*_DAY_KEY, "canonical_team"])

    def unlinked_matches(self) -> DataFrame:
        """Return matches missing a home or away lineup, limited to partitions that have lineup data."""
        daily_team_counts = self._lineup_sides.groupBy(*_DAY_KEY).agg(
            F.count("team").alias("lineup_teams_that_day")
        )
        lineup_partitions = self._lineup_sides.select(*SLICE_KEY).distinct()
        unlinked = slice_join(
            self._matches.filter(~F.col("linked")),
            lineup_partitions,
            SLICE_KEY,
            "left_semi",
        )
        team_cols = (
            f"{side}_{column}"
            for column in ("team", "canonical", "missing")
            for side in ("home", "away")
        )
        return (
            lookup_join(unlinked, daily_team_counts, _DAY_KEY)
            .select(*_DAY_KEY, *team_cols, "lineup_teams_that_day")
            .fillna(0)
        )

    def lineup_teams_on_unlinked_days(self) -> DataFrame:
        """Return the teams with lineups on the dates of unlinked matches, to help find missing aliases."""
        unlinked_dates = (
            self._matches.filter(~F.col("linked")).select(*_DAY_KEY).distinct()
        )
        return lookup_join(
            self._lineup_sides.dropna(subset="team"),
            unlinked_dates,
            _DAY_KEY,
            "left_semi",
        )

    def orphan_appearances(self) -> DataFrame:
        """Return the appearances that have no linked match, with the reason."""
        return _unmatched_appearances(self._appearances)

    def player_name_overlap(self, max_examples: int = 20) -> DataFrame:
        """Measure player name overlap between the lineup and player feeds on linked match dates, per partition."""
        linked_names = self._appearances.filter("linked").select(*SLICE_KEY, "player")
        return self._name_overlap(linked_names, max_examples).select(
            *SLICE_KEY,
            F.col("left_values").alias("lineup_names"),
            F.col("right_values").alias("feed_names"),
            F.col("shared_values").alias("shared_names"),
            (F.col("left_values") - F.col("shared_values")).alias("lineup_only"),
            "overlap_pct",
            (F.col("overlap_pct") < RECOMMENDED_NAME_OVERLAP).alias("warn"),
            "first_missing",
        )

    def _name_overlap(
        self, linked_names: DataFrame, max_examples: int = 0
    ) -> DataFrame:
        linked_dates = self._matches.filter("linked").select(*_DAY_KEY).distinct()
        lineup_names = self.lineup_feed.select(
            *SLICE_KEY, lineup_day().alias("match_day"), "player"
        )
        # Each partition has at most a season's worth of dates, so they are small enough to broadcast.
        lineup_names = lineup_names.join(
            F.broadcast(linked_dates), list(_DAY_KEY), "left_semi"
        )
        lineup_names, linked_names = (
            df.withColumn("name", player_key("player"))
            for df in (lineup_names, linked_names)
        )
        return set_overlap(lineup_names, linked_names, "name", SLICE_KEY, max_examples)

    def audit(self) -> dict[str, DataFrame]:
        """Return the link rates for each match feed partition as `headline`, along with the unmatched rows.

        Match and player link rates determine whether a partition passes; name overlap is informational only.
        """
        appearances = materialize(self._appearances)
        return {
            "headline": materialize(self._rates(appearances)),
            "unlinked_matches": self.unlinked_matches(),
            "orphan_appearances": _unmatched_appearances(appearances),
        }

    def _rates(self, appearances: DataFrame) -> DataFrame:
        def count_links(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy(*SLICE_KEY).agg(
                F.count("*").alias(name), F.count_if("linked").alias(f"linked_{name}")
            )

        counts = slice_join(
            count_links(self._matches, "matches"),
            count_links(appearances, "appearances"),
            SLICE_KEY,
        )
        counts = slice_join(
            counts, self._name_overlap(appearances.filter("linked")), SLICE_KEY
        ).fillna(0)
        match_rate = percent("linked_matches", "matches")
        player_rate = percent("linked_appearances", "appearances")
        return counts.select(
            *SLICE_KEY,
            "matches",
            "linked_matches",
            match_rate.alias("match_rate"),
            "appearances",
            "linked_appearances",
            player_rate.alias("player_rate"),
            F.col("overlap_pct").alias("name_overlap_pct"),
            ((match_rate >= MIN_MATCH_RATE) & (player_rate >= MIN_PLAYER_RATE)).alias(
                "passed"
            ),
        )
