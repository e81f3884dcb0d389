"""Fuzzy-match lineup names to the player feed, allowing for different scripts, initials and typos."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.names import DEFAULT_ALPHABETS, latin_name
from matchloom.functions.numbers import percent
from matchloom.operators.edit_distance import edit_distance_join
from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import union_all
from matchloom.scope import SLICE_KEY, build_partition_filter, collect_partitions
from matchloom.session import materialize, run_concurrently

MAX_EDITS = 2
# An initial is less distinctive than a full first name, so abbreviated names get a stricter threshold.
MAX_EDITS_AFTER_INITIAL = 1


def _distinct_latin_names(feed: DataFrame, alphabets: Collection[str]) -> DataFrame:
    distinct_names = feed.select(*SLICE_KEY, "player").distinct()
    return materialize(
        distinct_names.withColumn("latin_name", latin_name("player", tuple(alphabets)))
    )


def _build_search_specs(
    queries: DataFrame, candidates: DataFrame
) -> list[tuple[DataFrame, DataFrame, Column, int]]:
    """Return (queries, candidates, candidate match key, max edits) for full names and for names with an initial."""
    has_initial = F.substring("latin_name", 2, 1) == "."
    return [
        (queries.filter(~has_initial), candidates, F.col("latin_name"), MAX_EDITS),
        (
            queries.filter(has_initial),
            candidates,
            F.regexp_replace("latin_name", "^(.)[^ ]*", "$1."),
            MAX_EDITS_AFTER_INITIAL,
        ),
    ]


def find_similar_names(
    queries: DataFrame, candidates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the distinct pairs of similar names within each `by` group, with their `edit_distance`.

    Both inputs need a `latin_name` column. In the result, `listed_name` comes from `queries` and `latin_name`
    from `candidates`. The matching rules are the same as in `fuzzy_player_links`.
    """

    def deduplicate_names(names: DataFrame) -> DataFrame:
        return materialize(
            names.filter(F.col("latin_name") != "").select(*by, "latin_name").distinct()
        )

    def find_pairs(
        query_names: DataFrame,
        candidate_names: DataFrame,
        match_key: Column,
        max_edits: int,
    ) -> DataFrame:
        keyed_candidates = candidate_names.withColumn("text", match_key)
        pairs = edit_distance_join(
            query_names.withColumnRenamed("latin_name", "text"),
            keyed_candidates,
            by,
            max_edits,
        )
        return lookup_join(
            pairs.toDF(*by, "listed_name", "text", "edit_distance"),
            keyed_candidates,
            [*by, "text"],
            "inner",
        )

    search_specs = _build_search_specs(
        *run_concurrently(
            queries.sparkSession, deduplicate_names, [queries, candidates]
        )
    )
    return union_all(
        run_concurrently(
            queries.sparkSession, lambda spec: find_pairs(*spec), search_specs
        )
    ).drop("text")


def _matches(
    queries: DataFrame, candidates: DataFrame, match_key: Column, max_edits: int
) -> DataFrame:
    """Pair each query `latin_name` with every candidate match key within `max_edits` edits.

    `spellings` counts the candidate names that share the key, and `feed_player` is the one that sorts first.
    """
    key_groups = candidates.filter(F.col("latin_name") != "").groupBy(
        *SLICE_KEY, match_key.alias("text")
    )
    key_groups = key_groups.agg(
        F.count("*").alias("spellings"), F.min("player").alias("feed_player")
    )
    query_names = queries.filter(F.col("latin_name") != "").select(
        *SLICE_KEY, F.col("latin_name").alias("text")
    )
    pairs = edit_distance_join(query_names, key_groups, SLICE_KEY, max_edits).toDF(
        *SLICE_KEY, "latin_name", "text", "edit_distance"
    )
    return lookup_join(pairs, key_groups, [*SLICE_KEY, "text"], "inner")


def fuzzy_player_links(
    lineup_feed: DataFrame,
    player_feed: DataFrame,
    alphabets: Collection[str] = DEFAULT_ALPHABETS,
) -> DataFrame:
    """Link each distinct `lineup_player` to its closest `feed_player`, for league seasons present in both feeds.

    Names written in `alphabets` are transliterated to Latin, and matches may differ by up to `MAX_EDITS` edits.
    For a lineup name such as 'J. Oak', the feed's first names are abbreviated too and `MAX_EDITS_AFTER_INITIAL`
    applies. `candidates` counts the league season's spellings within the threshold, regardless of team. Ties go
    to the spelling that sorts first, and blank names never match.
    """
    spark = lineup_feed.sparkSession
    lineup_names, feed_names = run_concurrently(
        spark,
        partial(_distinct_latin_names, alphabets=alphabets),
        [lineup_feed, player_feed],
    )
    in_both_feeds = build_partition_filter(
        collect_partitions(lineup_names) & collect_partitions(feed_names)
    )
    lineup_names = lineup_names.filter(in_both_feeds).dropna()
    feed_names = feed_names.filter(in_both_feeds)

    matches = union_all(
        run_concurrently(
            spark,
            lambda spec: _matches(*spec),
            _build_search_specs(lineup_names, feed_names),
        )
    )
    best_matches = matches.groupBy(*SLICE_KEY, "latin_name").agg(
        F.sum("spellings").alias("candidates"),
        F.min(F.struct("edit_distance", "feed_player")).alias("best"),
    )
    return lookup_join(lineup_names, best_matches, [*SLICE_KEY, "latin_name"]).select(
        *SLICE_KEY,
        F.col("player").alias("lineup_player"),
        "latin_name",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "best.feed_player",
        "best.edit_distance",
    )


def name_link_rates(links: DataFrame) -> DataFrame:
    """Summarise `fuzzy_player_links` per league season, with the link rate and counts by match type.

    `as_spelled` counts exact matches, `once_cleaned` matches after normalizing case, accents, script or first name,
    and `with_edits` fuzzy matches. `ambiguous` counts the fuzzy matches that have multiple candidates.
    """
    distance = F.col("edit_distance")
    is_exact_match = F.col("feed_player") == F.col("lineup_player")
    counts = links.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("lineup_names"),
        F.count(distance).alias("linked"),
        F.count_if((distance == 0) & is_exact_match).alias("as_spelled"),
        F.count_if((distance == 0) & ~is_exact_match).alias("once_cleaned"),
        F.count_if(distance > 0).alias("with_edits"),
        F.count_if((distance > 0) & (F.col("candidates") > 1)).alias("ambiguous"),
    )
    return counts.withColumn("link_rate", percent("linked", "lineup_names"))
