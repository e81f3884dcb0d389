"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from matchloom.models.lineage import build_live_model
from matchloom.models.match_lines import parse_match_lines
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join
from matchloom.registry import all_queries
from matchloom.scope import Scope
from matchloom.session import CHECKPOINT_DIR_KEY, get_shared_dir
from matchloom.sources.feeds import read_feeds
from tests.support import table

# Thresholds are low enough for AQE to treat a third of a small table as a skewed partition.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
# The JVM does not JIT-compile methods above this size, which makes a stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def get_max_method_size(generated_code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.fixture
def executed_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def execute_and_explain(df, mode="simple") -> str:
        df.collect()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def hot_rows(spark):
    team = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(0, 60_000, numPartitions=8).withColumn("team", team)


def test_lookup_join_uses_skew_join_with_aggregated_lookup(
    configure, executed_plan, hot_rows
):
    configure(SKEW_SETTINGS)
    totals_df = hot_rows.groupBy("team").count()
    assert "skew=true" in executed_plan(lookup_join(hot_rows, totals_df, ["team"]))


def test_canonicalize_teams_uses_skew_join_when_aliases_are_not_broadcast(
    configure, executed_plan, hot_rows, aliases
):
    configure(SKEW_SETTINGS)
    assert "skew=true" in executed_plan(
        canonicalize_teams(hot_rows, aliases, "team").groupBy("team").sum("id")
    )


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("winning_profiles", "match_feed"),
        ("head_to_head", "match_feed"),
        ("club_leaderboards", "match_feed"),
        ("win_rate_fits", "match_feed"),
        ("team_name_overlap", "lineup_feed"),
        ("stage_lineups", "lineup_feed"),
        ("player_match_sheet", "lineup_feed"),
        ("player_performance", "player_feed"),
        ("null_profile", "player_feed"),
        ("event_metrics_by_result", "event_feed"),
    ],
)
def test_queries_scan_once_and_stay_within_jit_limit(
    spark, tiny_feeds, configure, executed_plan, name, feed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = all_queries()[name](spark, tiny_feeds)
    plan = executed_plan(result_df)
    assert plan.count(f"/{feed}.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)
    assert (
        get_max_method_size(executed_plan(result_df, "codegen"))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_salting_splits_hot_key_without_aqe(configure, hot_rows, aliases):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    )
    partition_ids_df = canonicalize_teams(hot_rows, aliases, "team", salts=32).select(
        "team", F.spark_partition_id().alias("task")
    )
    assert (
        partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < hot_rows.count() / 10
    )


def test_winning_profiles_do_not_join_aliases(spark, tiny_feeds, executed_plan):
    assert "Join" not in executed_plan(
        all_queries()["winning_profiles"](spark, tiny_feeds)
    )


@pytest.mark.parametrize(
    "name",
    [
        "player_performance",
        "primary_positions",
        "length_quantiles",
        "expected_points_table",
    ],
)
def test_facts_are_aggregated_before_alias_join(
    spark, tiny_feeds, configure, executed_plan, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(all_queries()[name](spark, tiny_feeds))
    join_input_plan = plan.partition("SortMergeJoin")[2].partition("FileScan")[0]
    assert "functions=[partial_" in join_input_plan.rpartition("Exchange")[2]


def test_failing_rows_are_filtered_before_stack(spark, tiny_feeds, executed_plan):
    generator_subplans = executed_plan(
        all_queries()["offending_rows"](spark, tiny_feeds)
    ).split("Generate stack")[1:]
    assert len(generator_subplans) == 4 and all(
        "Filter" in subplan.partition("FileScan")[0] for subplan in generator_subplans
    )


def test_match_lines_are_parsed_once_within_jit_limit(
    spark, tiny_feeds, configure, executed_plan
):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    parsed_df = parse_match_lines(
        *read_feeds(spark, tiny_feeds, "match_lines", "team_aliases")
    )
    assert executed_plan(parsed_df).count("parseJson") == 1
    assert (
        get_max_method_size(executed_plan(parsed_df, "codegen"))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_scope_filter_is_pushed_down_and_unused_columns_are_pruned(
    spark, tiny_feeds, capsys
):
    standings_df = build_live_model(spark, tiny_feeds, "league_standings")
    standings_df.where(Scope.single(["north"]).condition).select(
        "team", "points"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(league,north), EqualTo(season,2023)" in plan
    assert "home_xg" not in plan


def test_read_partitions_uses_partition_pruning(spark, lake, executed_plan):
    bronze = lake.bronze("matches")
    bronze.replace_partitions(
        table(spark, "matches", [{"season": "2022"}, {"season": "2023"}])
    )
    plan = executed_plan(bronze.read_partitions([("north", "2023")]), "formatted")
    assert re.search(r"PartitionFilters: .*season.* = 2023", plan)


def test_top_k_applies_partial_limit_before_shuffle(spark, tiny_feeds, executed_plan):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(all_queries()["league_table"](spark, tiny_feeds)),
    )


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_cluster_session({}))
