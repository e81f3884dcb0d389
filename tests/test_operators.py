"""Test the generic DataFrame operators against brute-force reference implementations."""

import itertools
import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchloom.operators.clustering import k_means
from matchloom.operators.components import connected_components
from matchloom.operators.joins import (
    lookup_join,
    repeated_join,
    slice_join,
    lookup_previous_value,
)
from matchloom.operators.overlap import set_overlap
from matchloom.operators.ranking import exact_median, top_k, with_rank
from matchloom.operators.regression import fit_logistic, line_points, linear_fit
from matchloom.operators.reshape import aggregate_by_block
from matchloom.session import materialize, relay, create_small_df
from matchloom.sources import filesystem
from tests.support import assert_same_rows, collect_sorted_rows


def test_lookup_join_does_not_match_null_keys(spark):
    df = create_small_df(
        spark, [("a", 1), ("a", 1), ("b", 1), (None, 1)], "name string, day int"
    )
    lookup_df = create_small_df(
        spark, [("a", 1, 10), (None, 1, 20)], "name string, day int, value int"
    )
    joined_rows = collect_sorted_rows(lookup_join(df, lookup_df, ["name", "day"]))
    assert joined_rows == [("a", 1, 10), ("a", 1, 10), ("b", 1, None), (None, 1, None)]


def test_repeated_join_shuffles_only_lookup_side_and_unpersists_cache(spark, configure):
    def get_node_names(plan) -> list[str]:
        children = plan.children()
        return [
            plan.nodeName(),
            *(
                name
                for i in range(children.size())
                for name in get_node_names(children.apply(i))
            ),
        ]

    def count_plan_nodes(joined_df) -> Counter:
        return Counter(
            get_node_names(joined_df._jdf.queryExecution().executedPlan().initialPlan())
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).withColumn("key", F.col("id") % 10)
    lookup_df = spark.range(5).selectExpr("2 * id AS key")
    with repeated_join(materialize(df), ["key"]) as join:
        node_counts = count_plan_nodes(join(lookup_df))
        assert (
            node_counts["InMemoryTableScan"],
            node_counts["Exchange"],
            node_counts["Sort"],
        ) == (1, 1, 1)
        assert collect_sorted_rows(join(lookup_df), "id") == [
            (row_id,) for row_id in range(0, 100, 2)
        ]
    assert "InMemoryTableScan" not in count_plan_nodes(join(lookup_df))


def test_repeated_join_salts_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [0] * 900 + list(range(1, 100)) + [None] * 20
    df = create_small_df(spark, enumerate(keys), "id int, key long")
    lookup_df = spark.range(50).toDF("key")
    with repeated_join(materialize(df), ["key"], rows_per_salt=10) as join:
        joined_rows = collect_sorted_rows(
            join(lookup_df).select("id", "key", F.spark_partition_id())
        )
    assert [row[:2] for row in joined_rows] == list(enumerate(keys[:949]))
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < len(joined_rows) / 3
    )


def test_slice_join_rejects_broadcast_of_unbounded_table(spark):
    teams_df = create_small_df(spark, [], "team string")
    with pytest.raises(ValueError, match="grows with the data"):
        slice_join(teams_df, teams_df, ["team"])


def test_lookup_previous_value(spark):
    rng = random.Random(1)
    probes = [(rng.choice("abc"), rng.randrange(20)) for _ in range(60)]
    history = [(rng.choice("abd"), rng.randrange(20), rng.random()) for _ in range(25)]

    def reference_lookup(key, day):
        earlier = [
            (valid_from, value)
            for history_key, valid_from, value in history
            if history_key == key and valid_from < day
        ]
        return max(earlier)[1] if earlier else None

    result_df = lookup_previous_value(
        create_small_df(
            spark, [*probes, (None, 3), ("a", None)], "key string, day int"
        ),
        create_small_df(
            spark,
            [*history, ("a", None, 9.0), (None, 1, 9.0)],
            "key string, day int, value double",
        ),
        "key",
        "day",
        "value",
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*probe, reference_lookup(*probe)) for probe in set(probes)
    )


def test_top_k(spark):
    df = create_small_df(
        spark, [("a", 3), ("a", 1), ("a", 2), ("b", 9)], "grp string, value int"
    )
    assert collect_sorted_rows(top_k(df, ["value"], 2, by=["grp"])) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 9, 1),
    ]
    assert collect_sorted_rows(top_k(df, [F.desc("value")], 2)) == [
        ("a", 3, 2),
        ("b", 9, 1),
    ]


@pytest.fixture(scope="module")
def grouped_values() -> list[tuple]:
    rng = random.Random(2)
    pool = [
        None,
        0.0,
        -0.0,
        1e9,
        -1e9,
        *(round(rng.gauss(50, 0.3), 2) for _ in range(40)),
    ]
    pool += [round(rng.gauss(0, 20), 2) for _ in range(40)]
    sizes = {"odd": 201, "even": 200, "few": 2}
    return [
        *(
            (group, rng.choice(pool))
            for group, size in sizes.items()
            for _ in range(size)
        ),
        ("empty", None),
    ]


def test_with_rank(spark, grouped_values):
    def reference_rank(group, value):
        group_values = [
            other
            for other_group, other in grouped_values
            if other_group == group and other is not None
        ]
        return 1 + sum(value is None or other < value for other in group_values)

    ranked_df = with_rank(
        create_small_df(spark, grouped_values, "grp string, value double"),
        "rank",
        F.col("value"),
        ["grp"],
    )
    assert_same_rows(
        ranked_df.collect(), [(*row, reference_rank(*row)) for row in grouped_values]
    )


def test_exact_median(spark, grouped_values):
    non_null_rows = [row for row in grouped_values if row[1] is not None]
    expected = {
        group: statistics.median(
            value for other_group, value in non_null_rows if other_group == group
        )
        for group, _ in non_null_rows
    }
    medians_df = exact_median(
        create_small_df(spark, grouped_values, "grp string, value double"),
        "value",
        ["grp"],
    )
    assert_same_rows(medians_df.collect(), expected.items())


def test_set_overlap(spark):
    left = [
        ("g", "d"),
        ("g", "a"),
        ("g", "a"),
        ("g", "c"),
        ("g", "b"),
        ("g", None),
        ("nulls", None),
        ("left", "x"),
    ]
    right = [("g", "a"), ("g", "z"), ("g", None), ("nulls", None)]
    input_dfs = [
        create_small_df(spark, rows, "grp string, value string")
        for rows in (left, right)
    ]
    assert collect_sorted_rows(
        set_overlap(*input_dfs, "value", ["grp"], examples=2)
    ) == [
        ("g", 4, 2, 1, True, ["b", "c"], 25.0),
        ("left", 1, 0, 0, False, ["x"], 0.0),
        ("nulls", 0, 0, 0, True, [], 0.0),
    ]


@pytest.mark.parametrize("max_task_links", [0, 1000])
def test_connected_components(spark, max_task_links):
    chain = [(node, node + 1) for node in range(40)]
    star = [(100, leaf) for leaf in range(101, 130)]
    edges_df = create_small_df(
        spark, [*chain, *star, (200, 201), (201, 200), (300, 300)], "a bigint, b bigint"
    )
    components_df = (
        connected_components(edges_df, max_task_links)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    members = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert members == [list(range(41)), list(range(100, 130)), [200, 201], [300]]


def test_relay_cleans_up_checkpoint_files_on_failure(spark):
    df, files = spark.range(3), []
    with pytest.raises(InterruptedError), relay(spark) as checkpoint:
        for _ in range(3):
            df = checkpoint(df.withColumn("id", F.col("id") + 1))
            files += df.inputFiles()
        materialized_df = materialize(df)
        raise InterruptedError
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert collect_sorted_rows(materialized_df) == [(3,), (4,), (5,)]


def test_linear_fit_and_line_points(spark):
    points = {
        "line": [(1, 2), (2, 4), (3, 6), (None, 9), (9, None)],
        "noisy": [(1, 1), (2, 3), (3, 2)],
        "flat": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "upright": [(0.1, 1), (0.1, 2), (0.1, 3)],
        "short": [(1, 1), (2, 2)],
    }
    rows = [(name, *point) for name, group in points.items() for point in group]
    fits_df = linear_fit(
        create_small_df(spark, rows, "name string, x double, y double"),
        "x",
        "y",
        ["name"],
    )
    expected = [
        ("line", 3, 2.0, 0.0, 1.0),
        ("noisy", 3, 0.5, 1.0, 0.25),
        ("flat", 3, 0.0, 0.1, 0.0),
        ("upright", 3, None, None, None),
        ("short", 2, None, None, None),
    ]
    assert_same_rows(fits_df.drop("x_min", "x_max").collect(), expected)
    line_points_df = line_points(
        fits_df.where("name IN ('line', 'short')"), ["name"], F.lit(5)
    )
    assert_same_rows(
        line_points_df.collect(),
        [("line", step, 1 + step / 2, 2.0 + step) for step in range(5)],
    )


def test_fit_logistic_converges_even_with_separable_classes(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(300, 2))
    labels = {
        "noisy": features[:, 0] + rng.logistic(size=300) > 1,
        "separable": features[:, 1] > 2,
    }
    rows = [
        (group, *point, bool(won))
        for group in labels
        for point, won in zip(features.tolist(), labels[group])
    ]
    training_df = create_small_df(
        spark, rows, "grp string, x double, y double, won boolean"
    )
    design = np.column_stack([np.ones(300), features])
    for group, weights in fit_logistic(
        training_df, ["x", "y"], "won", "grp", list(labels), penalty=0.005
    ).items():
        errors = 1 / (1 + np.exp(-design @ weights)) - labels[group]
        gradient = design.T @ errors / 300 + 0.01 * np.array([0, *weights[1:]])
        assert np.abs(gradient).max() < 1e-6


def min_sum_squared_distances(points: np.ndarray, k: int) -> float:
    """Return the minimum within-cluster sum of squares over all assignments to `k` clusters."""
    assignments = np.array(list(itertools.product(range(k), repeat=len(points))))
    explained = sum(
        (((assignments == cluster) @ points) ** 2).sum(axis=1)
        / np.maximum((assignments == cluster).sum(axis=1), 1)
        for cluster in range(k)
    )
    return (points**2).sum() - explained.max()


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_k_means_finds_optimal_clustering(spark, seed):
    points = np.random.default_rng(seed).normal(size=(9, 2)).round(2)
    clustered_rows = k_means(
        create_small_df(spark, points.tolist(), "x double, y double"), ["x", "y"], 4
    ).collect()
    assert {row.cluster for row in clustered_rows} == {0, 1, 2, 3}
    assert sum(row.distance**2 for row in clustered_rows) == pytest.approx(
        min_sum_squared_distances(points, 4)
    )


@pytest.mark.parametrize("max_passes", [1, 100])
def test_k_means_returns_centroid_distances_and_reports_non_convergence(
    spark, caplog, max_passes
):
    points = np.random.default_rng(4).normal(size=(3000, 2)).round(2)
    df = create_small_df(spark, points.tolist(), "x double, y double")
    result_df = k_means(df, ["x", "y"], 4, restarts=5, max_passes=max_passes)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        k_means(df.coalesce(1), ["x", "y"], 4, restarts=5, max_passes=max_passes)
    )
    assert ("not converged" in caplog.text) == (max_passes == 1)
    result_pdf = result_df.toPandas()
    offsets = result_pdf[["x", "y"]] - result_pdf.groupby("cluster")[
        ["x", "y"]
    ].transform("mean")
    assert set(result_pdf["cluster"]) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        result_pdf["distance"], np.hypot(offsets["x"], offsets["y"])
    )


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    df = create_small_df(spark, [(0.1, 0.2)] * 3 + [(0.3, 0.2)], "x double, y double")
    assert collect_sorted_rows(k_means(df, ["x", "y"], 4), "cluster", "distance") == [
        (0, 0.0)
    ] * 3 + [(1, 0.0)]
    assert k_means(df.where("false"), ["x", "y"], 4).isEmpty()


@pytest.mark.parametrize(
    ("max_block_rows", "shuffles"), [(1000, ["team"]), (50, ["team", "team, player"])]
)
def test_only_oversized_blocks_are_partitioned_by_grouping_keys(
    spark, capsys, max_block_rows, shuffles
):
    teams = ["hot"] * 200 + [None] * 60 + [*"abcd"] * 10
    rows = [(team, [None, "x", "y"][i % 3]) for i, team in enumerate(teams)]
    df = create_small_df(spark, rows, "team string, player string")
    counts_df = aggregate_by_block(
        df,
        ["team"],
        lambda subset_df: subset_df.groupBy("team", "player").count(),
        4,
        max_block_rows,
    )
    counts_df.explain()
    plan = re.sub(r"#\d+", "", capsys.readouterr().out)
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == shuffles
    assert Counter(collect_sorted_rows(counts_df)) == Counter(
        (*row, count) for row, count in Counter(rows).items()
    )
