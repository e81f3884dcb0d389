"""Link each appearance to its lineup record, even when providers disagree on the date or the player's name.

`player_match_sheet` joins on exact date and name. This module uses the date of the fixture's assigned lineup and
fuzzy-matches transliterated names by edit distance within each team. Spellings with the same Latin transliteration
are treated as one player.

Player and team names dominate row size and repeat across matches, so each feed is shuffled with its names only once,
partitioned by squad. Later steps use one row per spelling and season with the dates nested inside it, and appearances
join to their link results on a hash of the spelling.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchloom.functions.dates import appearance_day, lineup_day, try_parse_date
from matchloom.functions.names import DEFAULT_ALPHABETS, latin_name
from matchloom.functions.numbers import finite, percent
from matchloom.models.lineup_links import assign_lineups
from matchloom.models.match_sheet import LINEUP_COUNTS, lineup_stat_columns
from matchloom.models.player_links import find_similar_names
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import aggregate_by_block
from matchloom.scope import SLICE_KEY
from matchloom.session import materialize, run_concurrently

_SQUAD_KEY = (*SLICE_KEY, "team")
_SIDE_KEY = (*_SQUAD_KEY, "match_date")
_PLAYER_KEY = (*_SQUAD_KEY, "latin_name")
_APPEARANCE_KEY = ("spelling_id", "match_date")
_LINEUP_PLAYER_KEY = (*_SQUAD_KEY, "listed_name")
_LINEUP_ENTRY_KEY = (*_LINEUP_PLAYER_KEY, "lineup_date")
_LINEUP_STAT_COLUMNS = ("started", *LINEUP_COUNTS)

# Spark sizes tasks by compressed bytes. A season's dates explode to many times that size, too large to sort in memory.
_ROWS_PER_TASK = 250_000


def _collect_map_by_day(day: str, value: Column | str) -> Column:
    """Aggregate rows with distinct dates into a map from `day` to `value`. The number of dates bounds its size."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct(day, value))))


def _spelling_struct() -> Column:
    """Build the `spelling` key as a struct, so comparisons are null-safe for team and player."""
    return F.struct(*_SQUAD_KEY, "player").alias("spelling")


def _appearances(player_feed: DataFrame) -> DataFrame:
    return player_feed.select(
        *_SQUAD_KEY,
        "player",
        try_parse_date(appearance_day()).alias("match_date"),
        F.col("minutes_played").alias("minutes"),
        "goals",
        finite("xg").alias("xg"),
    )


def _build_spellings(
    appearances: DataFrame, aliases: DataFrame, name: Column, num_partitions: int
) -> DataFrame:
    """Build one row per `spelling`, with its normalized player key and the `days` on which it appears.

    `spelling_id` is stable only after the DataFrame is materialized.
    """

    def collect_match_dates(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SQUAD_KEY, "player").agg(
            F.sort_array(F.collect_set("match_date")).alias("days")
        )

    spellings = aggregate_by_block(
        appearances.select(*_SIDE_KEY, "player"),
        _SQUAD_KEY,
        collect_match_dates,
        num_partitions,
    )
    normalized = canonicalize_teams(
        spellings.select("*", _spelling_struct()), aliases, "team"
    ).withColumn("latin_name", name)
    return normalized.select(
        F.monotonically_increasing_id().alias("spelling_id"),
        "spelling",
        *_PLAYER_KEY,
        "days",
    )


def _build_lineup_entries(
    lineup_feed: DataFrame, aliases: DataFrame, name: Column, num_partitions: int
) -> DataFrame:
    """Build one row per lineup spelling (`lineup_player`), with a map of its `records` by date."""

    def collect_records_by_date(df: DataFrame) -> DataFrame:
        record = F.struct(*(F.max(stat).alias(stat) for stat in _LINEUP_STAT_COLUMNS))
        per_day = df.groupBy(*_SQUAD_KEY, "player", "lineup_date").agg(
            record.alias("record")
        )
        return per_day.groupBy(*_SQUAD_KEY, "player").agg(
            _collect_map_by_day("lineup_date", "record").alias("records")
        )

    parsed = lineup_feed.withColumns(
        {"lineup_date": try_parse_date(lineup_day()), **lineup_stat_columns()}
    )
    valid_rows = parsed.select(
        *_SQUAD_KEY, "lineup_date", *_LINEUP_STAT_COLUMNS, "player"
    ).filter(F.trim("player") != "")
    valid_rows = valid_rows.dropna(subset=[*_SQUAD_KEY, "lineup_date"])
    players = canonicalize_teams(
        aggregate_by_block(
            valid_rows, _SQUAD_KEY, collect_records_by_date, num_partitions
        ),
        aliases,
        "team",
    )
    return players.select(
        *_SQUAD_KEY,
        name.alias("listed_name"),
        F.col("player").alias("lineup_player"),
        "records",
    )


def _shifted_lineup_days(assignment: DataFrame) -> DataFrame:
    """Build each team's `slips` map from match date to assigned lineup dates, omitting dates that map only to themselves."""
    sides = assignment.withColumn("team", F.explode(F.array("home_team", "away_team")))
    per_side = sides.select(*_SIDE_KEY, "lineup_date").dropna().groupBy(*_SIDE_KEY)
    shifted_dates = per_side.agg(F.collect_set("lineup_date").alias("given")).filter(
        F.col("given") != F.array("match_date")
    )
    return shifted_dates.groupBy(*_SQUAD_KEY).agg(
        _collect_map_by_day("match_date", "given").alias("slips")
    )


def _distance_window(partition_keys: Sequence[str]) -> WindowSpec:
    """Return a window over candidates with an equal or smaller edit distance. The range frame includes all ties."""
    return Window.partitionBy(*partition_keys).orderBy("edit_distance")


def _is_unique_nearest(partition_keys: Sequence[str], *candidate_keys: str) -> Column:
    """Check that no other candidate in the partition is at least as close. A candidate has one row per spelling."""
    return F.min(F.struct(*candidate_keys)).over(
        _distance_window(partition_keys)
    ) == F.max(F.struct(*candidate_keys)).over(_distance_window(partition_keys))


def _find_candidate_links(
    spellings: DataFrame,
    lineup_entries: DataFrame,
    shifted_days: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Pair each spelling and match date with the `record` of every similar name in the team's lineups for that date."""
    similar_names = find_similar_names(
        lineup_entries.withColumnRenamed("listed_name", "latin_name"),
        spellings,
        _SQUAD_KEY,
    )
    pairs = lookup_join(
        similar_names.join(spellings.drop("spelling"), list(_PLAYER_KEY)),
        shifted_days,
        _SQUAD_KEY,
    )
    # Spark would reshuffle both join inputs if they had fewer partitions than the session's shuffle setting.
    num_partitions = max(
        num_partitions,
        int(lineup_entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    pairs, lineup_entries = (
        df.repartition(num_partitions, *_LINEUP_PLAYER_KEY)
        for df in (pairs, lineup_entries)
    )
    lineup_dates = F.coalesce(
        F.try_element_at("slips", "match_date"), F.array("match_date")
    )
    exploded = pairs.join(lineup_entries, list(_LINEUP_PLAYER_KEY)).withColumn(
        "match_date", F.explode("days")
    )
    exploded = exploded.withColumn("lineup_date", F.explode(lineup_dates))
    return exploded.withColumn(
        "record", F.try_element_at("records", "lineup_date")
    ).filter(F.isnotnull("record"))


def _resolve_links(candidates: DataFrame, num_partitions: int) -> DataFrame:
    """Build each spelling's `verdicts` map from dates with candidates to the lineup record, or null if ambiguous."""
    merged = candidates.select(
        *_APPEARANCE_KEY,
        "lineup_date",
        "edit_distance",
        _is_unique_nearest(_LINEUP_ENTRY_KEY, "latin_name", "match_date").alias(
            "suits_listing"
        ),
        *(
            F.max(f"record.{stat}")
            .over(_distance_window(_LINEUP_ENTRY_KEY))
            .alias(stat)
            for stat in _LINEUP_STAT_COLUMNS
        ),
        F.min("lineup_player")
        .over(_distance_window(_LINEUP_ENTRY_KEY))
        .alias("lineup_player"),
    ).repartition(num_partitions, "spelling_id")
    is_mutual = F.col("suits_listing") & _is_unique_nearest(
        _APPEARANCE_KEY, "lineup_player", "lineup_date"
    )
    rank = F.row_number().over(_distance_window(_APPEARANCE_KEY))
    nearest = merged.withColumns({"is_mutual": is_mutual, "rank": rank}).filter(
        "rank = 1"
    )
    record = F.when(
        F.col("is_mutual"),
        F.struct(
            "lineup_date", "lineup_player", "edit_distance", *_LINEUP_STAT_COLUMNS
        ),
    )
    return nearest.groupBy("spelling_id").agg(
        _collect_map_by_day("match_date", record).alias("verdicts")
    )


def _digest() -> Column:
    """Hash the `spelling`. `xxhash64` skips nulls, so a flag distinguishes a null team from a null player."""
    return F.xxhash64("spelling", F.isnull("spelling.team"))


def _choose_spelling_join_key(spellings: DataFrame) -> Column:
    """Return the most compact unique join `key`: the spelling hash, or the full struct if any hashes collide."""
    collisions = spellings.groupBy(_digest()).count().filter("count > 1")
    return (_digest() if collisions.isEmpty() else F.col("spelling")).alias("key")


def linked_match_sheet(
    player_feed: DataFrame,
    match_feed: DataFrame,
    lineup_feed: DataFrame,
    aliases: DataFrame,
    alphabets: Collection[str] = DEFAULT_ALPHABETS,
) -> DataFrame:
    """Return one row per player feed row, with the player's lineup record for that match if the link is unambiguous.

    Candidates come from `find_similar_names` on the team's lineup for the date chosen by `assign_lineups`, falling back
    to the match date. `link` is 'linked' if the player and a candidate are each other's unique nearest neighbor, so no
    record is assigned to two players. It is 'contested' if there are candidates but no such pair (e.g. 'Jan Oak' and
    'Jo Oak' both matching one 'J. Oak'), and 'unmatched' if there are no candidates.
    """
    spark = player_feed.sparkSession
    name = latin_name("player", tuple(alphabets))
    appearances = _appearances(player_feed)
    max_row_count = max(
        run_concurrently(spark, lambda feed: feed.count(), [player_feed, lineup_feed])
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(max_row_count / _ROWS_PER_TASK)
    )
    builders = (
        lambda: _build_spellings(appearances, aliases, name, num_partitions),
        lambda: _build_lineup_entries(lineup_feed, aliases, name, num_partitions),
        lambda: _shifted_lineup_days(assign_lineups(match_feed, lineup_feed, aliases)),
    )
    spellings, *lineup_dfs = run_concurrently(
        spark, lambda build: materialize(build()), builders
    )
    join_key = _choose_spelling_join_key(spellings)
    resolved_links = _resolve_links(
        _find_candidate_links(spellings, *lineup_dfs, num_partitions), num_partitions
    )
    link_lookup = spellings.join(resolved_links, "spelling_id", "left").select(
        join_key, "spelling", "team", "verdicts"
    )
    keyed_appearances = appearances.select("*", _spelling_struct()).select(
        join_key, "match_date", "minutes", "goals", "xg"
    )
    # Both join inputs come directly from a shuffle, so AQE can split partitions skewed by a frequent spelling.
    sheet = keyed_appearances.join(link_lookup, "key", "left").withColumn(
        "record", F.try_element_at("verdicts", "match_date")
    )
    has_candidates = F.map_contains_key("verdicts", F.col("match_date"))
    return sheet.select(
        *(f"spelling.{column}" for column in SLICE_KEY),
        "match_date",
        "team",
        F.col("spelling.player").alias("player_name"),
        "minutes",
        "goals",
        "xg",
        F.when(F.isnotnull("record"), "linked")
        .when(has_candidates, "contested")
        .otherwise("unmatched")
        .alias("link"),
        "record.*",
    )


def sheet_link_rates(sheet: DataFrame) -> DataFrame:
    """Compute `linked_match_sheet` link rates per league-season, with counts of links whose date or spelling differs."""
    counts = sheet.groupBy(*SLICE_KEY).agg(
        F.count("*").alias("appearances"),
        F.count_if(F.col("link") == "linked").alias("linked"),
        F.count_if(F.col("lineup_date") != F.col("match_date")).alias("shifted"),
        F.count_if(F.col("lineup_player") != F.col("player_name")).alias("respelled"),
        F.count_if(F.col("link") == "contested").alias("contested"),
    )
    return counts.withColumn("link_rate", percent("linked", "appearances"))
