"""Tests for player-to-team reconciliation, refetch change detection, and schema audits of fetched files."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime

from matchloom.models.conform import conform_matches
from matchloom.models.staging import stage_matches, team_matches
from matchloom.plans.reports import build_fetch_audit_report
from matchloom.quality.reconciliation import match_reconciliation, refetch_changes
from matchloom.sources.feeds import LandingZone
from tests.support import match, collect_sorted_rows, table


def test_reconciliation_assigns_first_matching_status_per_team_and_date(spark, aliases):
    def make_match(day, home_goals=2, home_xg=1.0, **overrides):
        return match(
            f"2023-08-0{day}",
            "Ash United",
            "Birch",
            (home_goals, 0),
            home_xg=home_xg,
            **overrides,
        )

    def make_appearance(day, goals=1, xg=0.5, team="Ash", **overrides):
        return {
            "game": f"2023-08-0{day} x",
            "team": team,
            "goals": goals,
            "xg": xg,
            **overrides,
        }

    matches = [
        make_match(2),
        make_match(3),
        make_match(3),
        make_match(4, home_xg=float("nan")),
        make_match(5, 3),
        make_match(6, 3, 1.01),
    ]
    matches += [make_match(7, 2, 1.011), make_match(8, season="2022")]
    players = [make_appearance(day) for day in (1, 3, 4, 5, 6, 7)] * 2 + [
        make_appearance(6, team="FC Birch", own_goals=1)
    ]
    team_matches_df = team_matches(
        stage_matches(conform_matches(table(spark, "match_feed", matches), aliases))
    )
    result_df = match_reconciliation(
        team_matches_df, table(spark, "player_feed", players), aliases
    ).filter("team = 'ash'")
    assert collect_sorted_rows(result_df.drop("league", "season", "team")) == [
        ("2023-08-01", 0, 2, None, 2, None, None, 1.0, "no_match"),
        ("2023-08-02", 1, 0, 2, None, 0, 1.0, None, "no_players"),
        ("2023-08-03", 2, 2, 4, 2, None, 2.0, 1.0, "ambiguous"),
        ("2023-08-04", 1, 2, 2, 2, 0, None, 1.0, "incomplete"),
        ("2023-08-05", 1, 2, 3, 2, 0, 1.0, 1.0, "goals_differ"),
        ("2023-08-06", 1, 2, 3, 2, 1, 1.01, 1.0, "ok"),
        ("2023-08-07", 1, 2, 2, 2, 0, 1.011, 1.0, "xg_differs"),
    ]


def test_refetch_changes_detects_added_removed_and_revised_matches(spark, aliases):
    def make_match(home_team, score, **overrides):
        return match("2023-08-12", home_team, "Yew", score, **overrides)

    original = [make_match("Ash United", (1, 0), home_xg=float("nan"), away_xg=0.0)] * 2
    refetched = [
        make_match("ASH", (1, 0), away_xg=-0.0, fetched_at=datetime(2025, 1, 1))
    ]
    original += [make_match("Birch", (1, 1))] * 2 + [
        make_match("Oak", (1, 0), season="2022")
    ]
    refetched += [make_match(None, (0, 2))]
    original += [
        make_match("Elm", (1, 0), away_deep=4),
        make_match("Fir", (1, 0)),
        make_match("Fir", (0, 1)),
    ]
    refetched += [
        make_match("Elm", (None, 0), away_deep=5),
        make_match("Fir", (1, 1)),
        make_match("Fir", (0, 0)),
    ]
    changes_df = refetch_changes(
        table(spark, "match_feed", original),
        table(spark, "match_refetch", refetched),
        aliases,
    )
    assert collect_sorted_rows(changes_df.drop("league", "season", "away_team")) == [
        (date(2023, 8, 12), "birch", "removed", 2, 0, None, -2, -2),
        (date(2023, 8, 12), "elm", "revised", 1, 1, "away_deep,home_goals", -3, 0),
        (date(2023, 8, 12), "fir", "revised", 2, 2, "", -1, -1),
        (date(2023, 8, 12), None, "added", 0, 1, None, 0, 3),
    ]


def test_fetch_audit_validates_columns_per_file(spark):
    complete_record = '{"Home_Team": "Ash", "away_team": 7, "home_xg": "null", "away_xg": {}, "venue": null}'
    null_team_record = (
        '{"home_team": null, "away_team": [], "home_xg": 1, "away_xg": 1}'
    )
    # The last file contains synthetic, deliberately malformed lines.
    files = {
        "a": [complete_record] * 19 + [null_team_record],
        "b": [complete_record] * 20 + [null_team_record, "[]"],
        "c": [None, "{} x", '{"AWAY_XG": 1}'],
    }
    lines = [
        {"file_name": name, "body": body}
        for name, bodies in files.items()
        for body in bodies
    ]
    report = build_fetch_audit_report(table(spark, "match_lines", lines))
    audit = {
        (row.file_name, row.column_name): row[4:]
        for row in report["fetch_columns"].collect()
    }
    assert len(audit) == 15
    assert audit["a", "home_team"] == (True, True, 20, 0, 1, "warn")
    assert audit["b", "home_team"] == (True, True, 21, 1, 1, "ok")
    assert audit["a", "home_xg"] == (True, True, 20, 0, 0, "ok")
    assert audit["a", "venue"] == (False, True, 20, 0, 20, "warn")
    assert audit["c", "venue"] == (False, False, 1, 2, 1, "absent")
    assert audit["c", "home_xg"] == (True, False, 1, 2, 1, "missing")
    assert collect_sorted_rows(
        report["fetch_verdicts"], "file_name", "missing_columns", "passed"
    ) == [
        ("a", [], True),
        ("b", [], True),
        ("c", ["away_team", "home_team", "home_xg"], False),
    ]


def test_fetch_audit_counts_match_strict_json_parser_on_sample_data(
    spark, sample_feeds
):
    def reject_non_finite(constant):
        raise ValueError(constant)

    lines_df = LandingZone(spark, sample_feeds).read("match_lines")
    counts_by_file = defaultdict(Counter)
    for line in lines_df.collect():
        counts = counts_by_file[line.league, line.season, line.file_name]
        try:
            fields = json.loads(line.body, parse_constant=reject_non_finite).items()
            counts.update(
                [
                    "records",
                    *((key.lower(), value is not None) for key, value in fields),
                ]
            )
        except (ValueError, TypeError, AttributeError):
            counts["bad"] += 1
    audit = build_fetch_audit_report(lines_df)["fetch_columns"].collect()
    assert {row[:3] for row in audit} == set(counts_by_file)
    for row in audit:
        counts = counts_by_file[row[:3]]
        non_null_count = counts[row.column_name, True]
        null_count = counts[row.column_name, False]
        assert row[5:9] == (
            non_null_count + null_count > 0,
            counts["records"],
            counts["bad"],
            counts["records"] - non_null_count,
        )
