"""Captures are classified against the URL list as of their fetch date. All hosts and list entries are synthetic."""

import random
from datetime import date, datetime, timedelta

from matchloom.llm.url_lists import classify_captures, build_validity_intervals
from matchloom.session import create_small_df
from tests.llm.support import sort_rows, with_colliding_columns
from tests.support import collect_sorted_rows

COLLIDING_COLUMNS = [
    "place",
    "day",
    "scope",
    "entry",
    "labels",
    "blocked",
    "listed_as",
    "a.b",
]


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def make_entries_df(spark, rows):
    dated_rows = [
        (pattern, action, day(start), day(end)) for pattern, action, start, end in rows
    ]
    entries_df = create_small_df(
        spark,
        dated_rows,
        "pattern string, action string, effective_on date, expires_on date",
    )
    return with_colliding_columns(entries_df, COLLIDING_COLUMNS)


def run_judge_captures(spark, captures, entries):
    timestamped_rows = [
        (url, n, None if n is None else datetime(2024, 1, 1, 23, 59) + timedelta(n))
        for url, n in captures
    ]
    captures_df = with_colliding_columns(
        create_small_df(
            spark, timestamped_rows, "url string, n int, fetched_at timestamp_ntz"
        ),
        COLLIDING_COLUMNS,
    )
    return collect_sorted_rows(
        classify_captures(captures_df, make_entries_df(spark, entries)),
        "url",
        "n",
        "listed_as",
        "blocked",
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a.example", "block", 0, None),
        ("A.example.", "remove", 5, None),
        ("https://a.example/", "allow", 8, 30),
        ("a.example", "block", 8, 9),
        ("a.example", "block", 8, 12),
        ("a.example", "remove", 8, None),
        ("a.example", "allow", 20, None),
        ("b.example", "block", 3, 3),
        *(
            (None, "block", 0, None),
            ("", "block", 0, None),
            ("c.example", None, 0, None),
            ("c.example", "ban", 0, 1),
        ),
        ("c.example", "block", None, None),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(make_entries_df(spark, entries)),
        "scope",
        "valid_from",
        "valid_to",
        "action",
    ) == [
        ("a.example", day(0), day(5), "block"),
        ("a.example", day(8), day(12), "block"),
        ("a.example", day(20), None, "allow"),
    ]


def test_most_specific_entry_applies_after_url_normalization(spark):
    entries = [
        ("bad.example", "block", 0, None),
        ("bad.example/docs", "allow", 0, None),
        ("192.0.2.1", "block", 0, 9),
    ]
    cases = {
        "HTTP://user:pw@WWW.Bad.Example.:8080/x?y#z": ("bad.example", True),
        " bad.example": ("bad.example", True),
        "//bad.example//%64ocs/a%zz": ("bad.example/docs", False),
        "https://bad.example/docs/../private": ("bad.example", True),
        "https://bad.example/./x/../docs/": ("bad.example/docs", False),
        "https://bad.example/docsify": ("bad.example", True),
        "https://bad.example?next=/docs": ("bad.example", True),
        "https://bad.example" + "/a" * 50_000: ("bad.example", True),
        "https://" + "a." * 50_000 + "bad.example": ("bad.example", True),
        "https://notbad.example/bad.example": (None, False),
        "https://bad.example@good.example/": (None, False),
        "http://192.0.2.1/": ("192.0.2.1", True),
        "http://[2001:db8::1]:80/": (None, False),
        "": (None, False),
        None: (None, False),
    }
    captures = [*((url, 1) for url in cases), ("bad.example", None)] * 2
    expected = [
        *((url, 1, *classification) for url, classification in cases.items()),
        ("bad.example", None, None, False),
    ] * 2
    assert run_judge_captures(spark, captures, entries) == sort_rows(expected)


def test_random_history_matches_log_replay(spark):
    rng = random.Random(0)
    scopes = ["a.test", "a.test/x", "a.test/x/y", "w.a.test", "w.a.test/x", "b.test"]
    actions = ["remove", "allow", "block"]
    start_days = [rng.randrange(60) for _ in range(70)]
    entries = [
        (rng.choice(scopes), rng.choice(actions), n, n + rng.choice([0, 3, 999]))
        for n in start_days
    ]
    captures = [
        (rng.choice([*scopes, "v.a.test/x/y/z", "c.test"]), rng.randrange(-2, 70))
        for _ in range(600)
    ]

    def replay_log(url, fetch_day):
        for scope in reversed(scopes):
            log = [
                (start, actions.index(action), end)
                for entry_scope, action, start, end in entries
                if entry_scope == scope
            ]
            _, action, end = max(
                (entry for entry in log if entry[0] <= fetch_day), default=(0, 0, 0)
            )
            if scope in url and action and fetch_day < end:
                return url, fetch_day, scope, actions[action] == "block"
        return url, fetch_day, None, False

    assert run_judge_captures(spark, captures, entries) == sort_rows(
        replay_log(*capture) for capture in captures
    )


def test_handles_empty_inputs(spark):
    assert run_judge_captures(spark, [("a.test/x", 1)], []) == [
        ("a.test/x", 1, None, False)
    ]
    assert run_judge_captures(spark, [], [("a.test", "block", 0, None)]) == []
