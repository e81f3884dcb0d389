"""Elo ratings computed by replaying results in date order, for clubs missing from the rating feed.

Each day's ratings depend on the previous day's, so the work is parallelised across connected components of the
fixture graph: groups of clubs with no direct or indirect link to other groups. Spark sorts each component's fixtures
by day and streams them through the rating update, so a component of any size needs only constant memory per club,
and the number of jobs does not depend on the number of days.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.operators.components import with_component_ids
from matchloom.session import materialize

START_RATING = 1500.0
# The maximum rating change per match, and the rating difference at which the odds are ten to one.
K_FACTOR = 20
RATING_SCALE = 400


def _compute_final_ratings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute final ratings from fixtures sorted by day. A day may span several batches."""
    club_ids: dict[str, int] = {}
    # Per-club state: the rating at the start of its latest match day, that day, and that day's rating change.
    club_state = np.zeros(0, [("rating", float), ("day", np.int64), ("gain", float)])

    def encode_clubs(names: pa.Array) -> np.ndarray:
        encoded = names.dictionary_encode()
        dictionary_ids = [
            club_ids.setdefault(name, len(club_ids))
            for name in encoded.dictionary.to_pylist()
        ]
        return np.array(dictionary_ids)[encoded.indices.to_numpy()]

    for batch in batches:
        fixture_clubs = np.stack([encode_clubs(batch["a"]), encode_clubs(batch["b"])])
        if len(club_ids) > len(club_state):
            club_state = np.append(
                club_state,
                np.full(
                    len(club_ids), np.array((START_RATING, 0, 0), club_state.dtype)
                ),
            )
        rating = club_state["rating"]
        last_day = club_state["day"]
        delta = club_state["gain"]
        days, games, home_scores = (
            batch[name].to_numpy() for name in ("day", "games", "home_score")
        )
        for day_indices in np.split(
            np.arange(len(days)), np.flatnonzero(np.diff(days)) + 1
        ):
            home, away = active_ids = fixture_clubs[:, day_indices]
            stale_ids = active_ids[last_day[active_ids] != days[day_indices[0]]]
            rating[stale_ids], last_day[stale_ids], delta[stale_ids] = (
                rating[stale_ids] + delta[stale_ids],
                days[day_indices[0]],
                0,
            )
            with np.errstate(over="ignore"):
                expected_score = 1 / (
                    1 + 10 ** ((rating[away] - rating[home]) / RATING_SCALE)
                )
            home_delta = K_FACTOR * (
                home_scores[day_indices] - games[day_indices] * expected_score
            )
            np.add.at(delta, active_ids, [home_delta, -home_delta])
    if club_ids:
        yield pa.record_batch(
            {
                "node": list(club_ids),
                "rating": (club_state["rating"] + club_state["gain"])[: len(club_ids)],
            }
        )


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each club's final rating per league from its dated, finished matches against other clubs.

    All matches on a day use the ratings from the start of that day, so duplicate fixtures can be aggregated
    before the replay.
    """
    valid_matches = matches.dropna(subset=["match_date", "score_diff"]).filter(
        F.col("home_team") != F.col("away_team")
    )
    fixture_totals = valid_matches.groupBy(
        "league", "match_date", "home_team", "away_team"
    ).agg(
        F.count("*").alias("games"),
        F.sum((F.signum("score_diff") + 1) / 2).alias("home_score"),
    )
    fixtures = fixture_totals.select(
        F.to_json(F.array("league", "home_team")).alias("a"),
        F.to_json(F.array("league", "away_team")).alias("b"),
        F.unix_date("match_date").alias("day"),
        "games",
        "home_score",
    )
    fixtures = materialize(fixtures)
    partitioned_fixtures = (
        with_component_ids(fixtures)
        .repartition("component")
        .sortWithinPartitions("day", "a", "b")
    )
    ratings = partitioned_fixtures.mapInArrow(
        _compute_final_ratings, "node string, rating double"
    )

    by_club = fixtures.withColumn("node", F.explode(F.array("a", "b"))).groupBy("node")
    club_stats = by_club.agg(
        F.sum("games").alias("matches"),
        F.date_from_unix_date(F.max("day")).alias("last_match"),
    )
    club_key = F.from_json("node", "array<string>")
    return club_stats.join(ratings, "node").select(
        club_key[0].alias("league"),
        club_key[1].alias("team"),
        "matches",
        "last_match",
        "rating",
    )
