"""Data profiling for the raw feeds: null rates, range checks, row counts and cardinality."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.names import player_key
from matchloom.functions.numbers import finite, lenient_integer, percent
from matchloom.functions.pitch import is_substitute
from matchloom.models.teams import canonicalize_teams
from matchloom.operators.reshape import stack, union_all
from matchloom.scope import SLICE_KEY


@dataclass(frozen=True)
class RangeRule:
    """The valid range for a column, from `low` (inclusive) to `high` (exclusive)."""

    column: str
    low: float = -math.inf
    high: float = math.inf


# Valid ranges for each feed, keyed by rule name.
RANGE_RULES = {
    "match_feed": {
        "home_xg_negative": RangeRule("home_xg", low=0),
        "away_xg_negative": RangeRule("away_xg", low=0),
        "home_xg_too_high": RangeRule("home_xg", high=10),
    },
    "player_feed": {
        "xg_negative": RangeRule("xg", low=0),
        "minutes_negative": RangeRule("minutes_played", low=0),
    },
}
# Minimum row count for a complete slice of each feed, or for a usable rating history per club.
MIN_ROWS = {
    "match_feed": 100,
    "player_feed": 3000,
    "lineup_feed": 5000,
    "club_ratings": 10,
}
# Columns that are expected to be mostly null, with the minimum expected null percentage.
SPARSE_COLUMNS = {"saves": 80}
# Event columns that could be used for pressing and progression metrics.
PRESSING_COLUMNS = (
    "event_type",
    "press",
    "under_pressure",
    "counterpress",
    "pass_length",
    "pass_progressive_distance",
    "carry_progressive_distance",
)

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def _missing_count(name: str, data_type: str) -> Column:
    quoted = "`" + name.replace("`", "``") + "`"
    return F.count("*") - F.count(
        finite(quoted) if data_type in ("double", "float") else quoted
    )


def null_profile(feeds: Mapping[str, DataFrame], warn_pct: float = 5) -> DataFrame:
    """Return the data type and null rate of every feed column per slice, scanning each feed once."""

    def count_nulls(feed: str, df: DataFrame) -> DataFrame:
        column_stats = {
            name: [
                F.lit(data_type.removesuffix("_ntz")),
                F.count("*"),
                _missing_count(name, data_type),
            ]
            for name, data_type in df.dtypes
            if name.lower() not in SLICE_KEY
        }
        per_column = stack(
            "column_name", ["data_type", "row_count", "null_count"], column_stats
        )
        return (
            df.groupBy(*SLICE_KEY)
            .agg(per_column)
            .select(F.lit(feed).alias("feed"), "*")
        )

    null_pct = percent("null_count", "row_count")
    meets_threshold = null_pct < warn_pct
    for column, expected_pct in SPARSE_COLUMNS.items():
        meets_threshold = F.when(
            F.lower("column_name") == column, null_pct > expected_pct
        ).otherwise(meets_threshold)
    counts = union_all(count_nulls(feed, df) for feed, df in feeds.items())
    return counts.withColumns(
        {
            "null_pct": null_pct,
            "status": F.when(meets_threshold, "ok").otherwise("warn"),
        }
    )


def column_audit(
    df: DataFrame, expected_columns: Sequence[str] = PRESSING_COLUMNS
) -> DataFrame:
    """Report whether each expected column is present (case-insensitive) and its null rate, per slice."""
    actual_columns = {name.lower(): (name, data_type) for name, data_type in df.dtypes}

    def audit_column(column: str) -> list[Column]:
        if column.lower() not in actual_columns:
            return [F.lit(False), F.lit(None).cast("double")]
        return [
            F.lit(True),
            100 * _missing_count(*actual_columns[column.lower()]) / F.count("*"),
        ]

    audits = {column: audit_column(column) for column in expected_columns}
    return df.groupBy(*SLICE_KEY).agg(
        stack("column_name", ["present", "null_pct"], audits)
    )


def range_checks(
    feeds: Mapping[str, DataFrame],
    rules: Mapping[str, Mapping[str, RangeRule]] = RANGE_RULES,
) -> DataFrame:
    """Return the violation count and the most extreme violation per slice and rule. Missing values are skipped."""

    def build_aggs(rule: RangeRule) -> list[Column]:
        value = finite(rule.column).cast("double")
        violation = F.when((value < rule.low) | (value >= rule.high), value)
        excess = F.greatest(rule.low - violation, violation - rule.high)
        return [F.count(value), F.count(violation), F.max_by(violation, excess)]

    measures = ["checked", "violations", "worst"]
    results = union_all(
        df.groupBy(*SLICE_KEY).agg(
            stack(
                "rule",
                measures,
                {name: build_aggs(rule) for name, rule in rules[feed].items()},
            )
        )
        for feed, df in feeds.items()
    )
    return results.select(
        "rule", *SLICE_KEY, *measures, (F.col("violations") == 0).alias("passed")
    )


def ratings_per_club(ratings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the `row_count` of each canonical team's rating history."""
    per_raw_name = ratings.dropna(subset="team").groupBy("team").count()
    return (
        canonicalize_teams(per_raw_name, aliases, "team")
        .groupBy("team")
        .agg(F.sum("count").alias("row_count"))
    )


def volume_check(
    feeds: Mapping[str, DataFrame],
    aliases: DataFrame,
    min_rows: Mapping[str, int] = MIN_ROWS,
) -> DataFrame:
    """Check that each feed slice, or each club in `club_ratings`, meets the minimum row count."""

    def count_rows(feed: str, df: DataFrame) -> DataFrame:
        if feed == "club_ratings":
            counts = ratings_per_club(df, aliases)
        else:
            counts = (
                df.groupBy(*SLICE_KEY)
                .count()
                .select(F.concat_ws("/", *SLICE_KEY), "count")
            )
        minimum = F.lit(min_rows[feed]).cast("bigint").alias("min_rows")
        return counts.toDF("unit", "row_count").select(
            F.lit(feed).alias("feed"), "*", minimum
        )

    volumes = union_all(count_rows(feed, df) for feed, df in feeds.items())
    return volumes.withColumn("passed", F.col("row_count") >= F.col("min_rows"))


def starter_counts(lineup_feed: DataFrame) -> DataFrame:
    """Count starters, substitutes and used substitutes per slice."""
    return lineup_feed.groupBy(*SLICE_KEY).agg(
        F.count_if(~is_substitute()).alias("starters"),
        F.count_if(is_substitute()).alias("substitutes"),
        F.count_if(is_substitute() & (lenient_integer("sub_in") > 0)).alias(
            "substitutes_used"
        ),
    )


def distinct_player_estimates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the number of distinct player names in each feed per slice, per league and overall.

    HyperLogLog sketches are built once per slice, then merged for the coarser grains.
    """
    names = union_all(
        df.dropna(subset="player").select(
            F.lit(feed).alias("feed"), *SLICE_KEY, "player"
        )
        for feed, df in feeds.items()
    )
    # Hash first so that empty names are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(player_key("player")), _SKETCH_PRECISION)
    per_slice = names.groupBy("feed", *SLICE_KEY).agg(
        F.count("*").alias("named_rows"), sketch.alias("sketch")
    )
    grains = per_slice.groupingSets(
        [("feed", *SLICE_KEY), ("feed", "league"), ("feed",)], "feed", *SLICE_KEY
    )
    estimates = grains.agg(
        F.when(F.grouping("league") == 1, "all")
        .when(F.grouping("season") == 1, "league")
        .otherwise("slice")
        .alias("grain"),
        F.sum("named_rows").alias("named_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
    )
    return estimates.select("feed", "grain", *SLICE_KEY, "named_rows", "players")
