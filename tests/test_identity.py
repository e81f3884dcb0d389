"""Tests for player identity resolution on synthetic careers with known ground truth."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest

from matchloom.models import queries
from matchloom.models.identity import resolve_players
from matchloom.sql_specs import load_sql_spec
from tests.support import run_sql, table

AUTUMN = range(18)
SPRING = range(20, 38)
WHOLE_SEASON = range(38)
NEXT_SEASON = range(52, 90)

# Ground truth: each person's records as (source, team, name variant, weeks played).
CAREERS = {
    "spelled many ways": [
        ("player_feed", "Ash", "José Núñez", WHOLE_SEASON),
        ("lineup_feed", "Ash United", " jose  nunez", WHOLE_SEASON),
        ("event_feed", "ASH", "José Núñez", [3]),
        ("player_feed", None, "José Núñez", [5]),
    ],
    "shortened": [
        ("player_feed", "Ash", "Борис Лис", AUTUMN),
        ("lineup_feed", "Ash", "Б. Лис", NEXT_SEASON),
    ],
    "shortened sibling": [
        ("player_feed", "Ash", "Tom Oak", AUTUMN),
        ("lineup_feed", "Ash", "T. Oak", AUTUMN),
    ],
    "sibling in full": [
        ("player_feed", "Ash", "Tim Oak", AUTUMN),
        ("lineup_feed", "Ash", "Tim Oak", AUTUMN),
    ],
    "sibling in other weeks": [("player_feed", "Ash", "Ted Oak", SPRING)],
    "first twin": [("player_feed", "Elm", "Ann Yew", AUTUMN)],
    "second twin": [("player_feed", "Elm", "Amy Yew", AUTUMN)],
    "either twin": [("lineup_feed", "Elm", "A. Yew", AUTUMN)],
    "winter move with a postponed match": [
        ("player_feed", "Ash", "Max Fir", [*AUTUMN, 30]),
        ("player_feed", "Birch", "Max Fir", SPRING),
        ("lineup_feed", "FC Birch", "M. Fir", SPRING),
        ("player_feed", "Elm", "Max Fir", NEXT_SEASON),
    ],
    "namesake at one club": [
        ("player_feed", "Ash", "Sam Box", [*WHOLE_SEASON, *NEXT_SEASON])
    ],
    "namesake at another": [("player_feed", "Birch", "Sam Box", WHOLE_SEASON)],
    "namesake years later": [("player_feed", "Elm", "Sam Box", range(260, 280))],
    **{
        f"at a club without an alias {name}": [
            ("player_feed", "Cedar", f"{name} Pine", AUTUMN),
            ("lineup_feed", "Sporting Cedar", f"{name} Pine", AUTUMN),
        ]
        for name in ("Al", "Bo", "Cy")
    },
}


def resolve_player_ids(
    spark, aliases, last_season: str = "9999"
) -> dict[str, set[str]]:
    """Return the player IDs assigned to each ground-truth person's records."""
    feeds, match_days = defaultdict(list), {}
    for records in CAREERS.values():
        for source, team, player, weeks in records:
            for week in weeks:
                match_days[week] = str(date(2020, 8, 15) + timedelta(weeks=week))
                match_key = (
                    {"match_id": week}
                    if source == "event_feed"
                    else {"game": f"{match_days[week]} A-B"}
                )
                if (season := str(2020 + week // 52)) <= last_season:
                    feeds[source].append(
                        {"team": team, "player": player, "season": season, **match_key}
                    )
    feeds["lineup_feed"] += [{"team": "Ash", "game": "TBD A-B"}, {}]
    feeds["match_list"] = [
        {"match_id": week, "match_date": day} for week, day in match_days.items()
    ]
    feed_dfs = (
        table(spark, feed, feeds[feed])
        for feed in ("player_feed", "lineup_feed", "event_feed", "match_list")
    )

    canonical_teams = {"Ash United": "ash", "FC Birch": "birch", None: None}
    person_by_record = {
        (
            source,
            canonical_teams[team] if team in canonical_teams else team.lower(),
            player,
        ): person
        for person, records in CAREERS.items()
        for source, team, player, _ in records
    }
    ids = defaultdict(set)
    for row in resolve_players(*feed_dfs, aliases).collect():
        ids[person_by_record[row.source, row.team, row.player]].add(row.player_id)
    return ids


@pytest.fixture(scope="module")
def ids(spark, aliases):
    return resolve_player_ids(spark, aliases)


def test_each_person_has_exactly_one_unique_id(ids):
    assert {
        person: len(player_ids) for person, player_ids in ids.items()
    } == dict.fromkeys(CAREERS, 1)
    assert len(set().union(*ids.values())) == len(CAREERS)


def test_later_seasons_do_not_change_ids(spark, aliases, ids):
    assert resolve_player_ids(spark, aliases, last_season="2020").items() <= ids.items()


def test_crosswalk_covers_every_named_feed_row_once(spark, tiny_feeds):
    crosswalk = queries.player_identities(spark, tiny_feeds).collect()
    assert len({row[:5] for row in crosswalk}) == len(crosswalk)
    assert all(row.player_id for row in crosswalk)
    for feed in ("player_feed", "lineup_feed", "event_feed"):
        _, [(named_row_count,)] = run_sql(
            tiny_feeds, f"SELECT count(player) FROM {feed}"
        )
        assert (
            sum(row.feed_rows for row in crosswalk if row.source == feed)
            == named_row_count
        )


def test_ids_join_appearances_to_lineups_where_names_do_not(spark, sample_feeds):
    """A player who appears for a team is in its lineup that day, so nearly every such appearance must join."""
    ids = {
        row[:5]: row.player_id
        for row in queries.player_identities(spark, sample_feeds).collect()
    }

    def load_mentions(source: str, spec_name: str) -> list[tuple]:
        columns = "league, season, canonical_team, player, match_day"
        _, rows = run_sql(
            sample_feeds, f"SELECT {columns} FROM ({load_sql_spec(spec_name)})"
        )
        return [
            ((*row[:3], row[4]), row[3], ids[(source, *row[:4])])
            for row in rows
            if None not in row
        ]

    lineups = defaultdict(set)
    for lineup_key, name, player_id in load_mentions("lineup_feed", "lineup_rows"):
        lineups[lineup_key] |= {name, player_id}
    appearances = [
        mention
        for mention in load_mentions("player_feed", "appearance_rows")
        if mention[0] in lineups
    ]
    name_join_rate = mean(
        name in lineups[lineup_key] for lineup_key, name, _ in appearances
    )
    id_join_rate = mean(
        player_id in lineups[lineup_key] for lineup_key, _, player_id in appearances
    )
    assert name_join_rate < 0.8 and id_join_rate > 0.99

    names_by_id = defaultdict(set)
    for lineup_key, name, player_id in appearances:
        names_by_id[lineup_key, player_id].add(name.strip())
    assert max(map(len, names_by_id.values())) == 1
