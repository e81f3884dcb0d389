"""Tests for season progression (standings after each match day) and passing networks."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchloom.analysis import queries
from matchloom.analysis.passing import pass_pairs
from matchloom.operators.pagerank import pagerank
from matchloom.plans.queries import passing_networks
from matchloom.session import create_small_df
from matchloom.sql_specs import load_sql_spec
from tests.support import assert_same_rows, match, collect_sorted_rows, run_sql, table

EDGE_SCHEMA = "network string, source string, target string, weight bigint"


def reference_pagerank(
    weights: dict[tuple[str, str], int], damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank as the stationary distribution of the dense transition matrix."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0].tolist()))


def test_season_progression_ranks_include_idle_teams_and_teams_yet_to_play(
    spark, feeds_with
):
    matches = [
        match("2023-08-01", "Ash", "Birch", (2, 0), home_xg=1.0),
        match("2023-08-02", "Cedar", "Elm", (2, 0)),
        match("2023-08-03", "FC Birch", "Ash", (1, 0), away_xg=2.0),
        *[match("2023-08-04", "Ash", None, (0, 0), home_xg=6.0)] * 2,
        match("2023-08-05", "Ash", "Fir"),
    ]
    rows = collect_sorted_rows(
        queries.season_progression(spark, feeds_with(match_feed=matches)).drop(
            "league", "season"
        )
    )
    assert [(team, match_date.day, *rest) for team, match_date, *rest in rows] == [
        ("ash", 1, 1, 3, 2, 1, 3, 1.0, 1),
        ("ash", 3, 2, 3, 1, 2, 3, 1.5, 0),
        ("ash", 4, 4, 5, 1, 1, 5, 3.75, 1),
        ("birch", 1, 1, 0, -2, 4, 0, None, 0),
        ("birch", 3, 2, 3, -1, 3, 3, None, 1),
        ("cedar", 2, 1, 3, 2, 1, 3, None, 1),
        ("elm", 2, 1, 0, -2, 3, 0, None, 0),
    ]


def test_pass_receiver_is_inferred_from_next_same_team_touch_despite_time_gap(
    spark, aliases
):
    event_rows = [
        (1, 0, "Pass", "Ash", "Al"),
        (1, 0, "Pressure", "Birch", "Xi"),
        (1, 0, "Pass", "Ash United", "Bo"),
        (1, 0, "Carry", "Ash", "Cy"),
        (1, 0, "Pass", "Ash", "Cy"),
        (1, 4, "Pass", "Ash", "Al"),
        (1, 5, "Pass", "Ash", "Bo"),
        (1, 5, "Pass", "Ash", "Bo"),
        (1, 5, "Pass", "Birch", "Xi"),
        (1, 5, "Pass", "Birch", None),
        (1, 6, "Shot", "Birch", "Yu"),
        (1, 6, "Pass", "Birch", "Xi"),
        (2, 7, "Pass", "Birch", "Yu"),
    ]
    columns = ("match_period", "match_minute", "event_type", "team", "player")
    events = [
        {"event_id": i, "match_id": 1, "match_second": 0, **dict(zip(columns, row))}
        for i, row in enumerate(event_rows)
    ]
    pairs_df = pass_pairs(
        table(spark, "event_feed", events[::-1] + events[:3]), aliases
    ).drop("league", "season")
    assert collect_sorted_rows(pairs_df) == [
        ("ash", "Al", "Bo", 2),
        ("ash", "Bo", "Cy", 1),
        ("ash", "Cy", "Al", 1),
    ]


@pytest.mark.parametrize(
    "damping, max_task_links", [(0.85, 1000), (0.3, 10)], ids=["in tasks", "by joins"]
)
def test_pagerank_matches_reference_with_dangling_nodes_and_disconnected_components(
    spark, damping, max_task_links
):
    rng = random.Random(3)
    random_graph = {
        (str(rng.randrange(20)), str(rng.randrange(25) ** 2 % 29)): rng.randint(1, 9)
        for _ in range(60)
    }
    networks = {
        "a": random_graph | {('"x"', ""): 1, ("y", "z"): 2, ("z", "y"): 1},
        "b": {("1", "2"): 5},
    }
    edges = [
        (name, *edge, weight)
        for name, weights in networks.items()
        for edge, weight in weights.items()
    ]
    ranks_df = pagerank(
        create_small_df(spark, edges, EDGE_SCHEMA),
        ["network"],
        damping,
        1e-4,
        max_task_links=max_task_links,
    )
    assert collect_sorted_rows(ranks_df) == [
        (name, node, pytest.approx(rank, rel=1e-4), True)
        for name, weights in networks.items()
        for node, rank in reference_pagerank(weights, damping).items()
    ]


def test_pagerank_flags_and_logs_unconverged_networks(spark, caplog):
    edges_df = create_small_df(
        spark,
        [("loop", "a", "b", 1), ("loop", "b", "a", 1), ("line", "a", "b", 1)],
        EDGE_SCHEMA,
    )
    ranks_df = pagerank(edges_df, ["network"], max_steps=3)
    assert set(collect_sorted_rows(ranks_df, "network", "converged")) == {
        ("line", True),
        ("loop", False),
    }
    assert "1 networks have not converged" in caplog.text


def test_passing_networks_match_brute_force_on_sample_data(spark, sample_feeds):
    networks, expected = defaultdict(dict), []
    for *network_key, passer, receiver, passes in run_sql(
        sample_feeds, load_sql_spec("pass_pairs")
    )[1]:
        networks[tuple(network_key)][passer, receiver] = passes
    for network_key, weights in networks.items():
        for player, rank in reference_pagerank(weights).items():
            passes_made = Counter(
                {
                    receiver: passes
                    for (passer, receiver), passes in weights.items()
                    if passer == player
                }
            )
            passes_received = sum(
                passes
                for (_, receiver), passes in weights.items()
                if receiver == player
            )
            top_receiver = max(sorted(passes_made), key=passes_made.get, default=None)
            expected.append(
                (
                    *network_key,
                    player,
                    passes_made.total(),
                    passes_received,
                    top_receiver,
                    rank,
                )
            )
    assert_same_rows(
        passing_networks(spark, sample_feeds).collect(), expected, tolerance=1e-6
    )


def test_empty_feeds_produce_no_rows(spark, feeds_with):
    feeds_dir = feeds_with()
    assert (
        passing_networks(spark, feeds_dir).collect()
        == queries.season_progression(spark, feeds_dir).collect()
        == []
    )
