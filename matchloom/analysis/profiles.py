"""Comparisons of win, draw and loss metrics from the `winning_profiles` mart.

The mart has one row per slice, result and venue. Means over those rows are unweighted, so a small league
counts as much as a large one. Only `weighted_result_profile` weights each match equally.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.numbers import (
    exact_mean,
    exact_mean_difference,
    round_half_even,
    round_half_up,
    rounded_mean,
)
from matchloom.operators.reshape import stack
from matchloom.scope import SLICE_KEY

# Goals-per-xG threshold above which winners are flagged as clinical.
CLINICAL_RATIO = 1.2
# Bounds that map to 0 and 100 on each radar axis. They are fixed to avoid exaggerating small differences.
RADAR_RANGES = {
    "xg_created": (0.5, 2.0),
    "finishing": (0.7, 1.5),
    "pressing": (0.6, 2.0),
    "territorial": (4.0, 16.0),
    "defensive": (0.4, 1.5),
}
_MIN_RADAR_AXES = 3


def pressing_intensity(ppda: Column | str) -> Column:
    """Convert PPDA to defensive actions per ten passes allowed, so higher values mean more intense pressing."""
    return F.try_divide(F.lit(10), ppda)


def _is_result(label: str) -> Column:
    return F.col("match_result") == label


def _summarize_profiles(
    profiles: DataFrame, by: Sequence[str], total_alias: str, **source_columns: str
) -> DataFrame:
    """Sum matches as `total_alias` and average each source column, aliased to its keyword, per `by` group."""

    def mean(column: str) -> Column:
        return rounded_mean(column, 1 if column == "avg_deep_completions" else 3)

    means = [mean(column).alias(name) for name, column in source_columns.items()]
    return profiles.groupBy(*by).agg(F.sum("matches").alias(total_alias), *means)


def result_profile(profiles: DataFrame) -> DataFrame:
    """Average the profile metrics by match result."""
    return _summarize_profiles(
        profiles,
        ["match_result"],
        "total_matches",
        xg_for="avg_xg_for",
        xg_against="avg_xg_against",
        xg_diff="avg_xg_diff",
        np_xg_for="avg_np_xg_for",
        ppda="avg_ppda",
        opp_ppda="avg_opponent_ppda",
        deep_completions="avg_deep_completions",
        goals_scored="avg_goals_scored",
    )


def weighted_result_profile(team_matches: DataFrame) -> DataFrame:
    """Compute the `result_profile` metrics from `team_matches`, weighting each match equally and ignoring nulls."""

    def mean(column: str, decimals: int = 3) -> Column:
        return round_half_up(F.avg(column), decimals).alias(column)

    return team_matches.groupBy("match_result").agg(
        F.count("*").alias("total_matches"),
        *map(mean, ("xg_for", "xg_against", "xg_diff", "np_xg_for", "ppda")),
        mean("opponent_ppda").alias("opp_ppda"),
        mean("deep_completions", 1),
        mean("goals_scored"),
    )


def home_advantage(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare home and away metrics for each match result."""
    return _summarize_profiles(
        profiles,
        [*by, "match_result", "is_home"],
        "total_matches",
        xg_for="avg_xg_for",
        ppda="avg_ppda",
        deep_completions="avg_deep_completions",
        goals_scored="avg_goals_scored",
    )


def league_variation(profiles: DataFrame) -> DataFrame:
    """Average the metrics of winning teams by league."""
    return _summarize_profiles(
        profiles.filter(_is_result("win")),
        ["league"],
        "win_matches",
        avg_xg_for="avg_xg_for",
        avg_ppda="avg_ppda",
        avg_xg_diff="avg_xg_diff",
        avg_deep="avg_deep_completions",
        avg_goals="avg_goals_scored",
    )


def winning_trend(profiles: DataFrame) -> DataFrame:
    """Average the metrics of winning teams by season."""
    return _summarize_profiles(
        profiles.filter(_is_result("win")),
        ["season"],
        "win_matches",
        avg_xg_for="avg_xg_for",
        avg_ppda="avg_ppda",
        avg_deep="avg_deep_completions",
        avg_np_xg="avg_np_xg_for",
    )


def metric_lift(
    profiles: DataFrame, agg_func: Callable[[Column], Column] = F.max
) -> DataFrame:
    """Return a single row with the percentage lift of winners over losers for each metric.

    By default the maximum win value is compared with the maximum loss value, even when they come from
    different slices. Pass `functions.avg` as `agg_func` to compare means.
    """

    def aggregate_metric(result: str, column: str) -> Column:
        return agg_func(F.when(_is_result(result), F.col(column)))

    def compute_lift(
        column: str, target_result: str = "win", baseline_result: str = "loss"
    ) -> Column:
        baseline = aggregate_metric(baseline_result, column)
        return round_half_up(
            F.try_divide(
                100 * (aggregate_metric(target_result, column) - baseline), baseline
            ),
            1,
        )

    return profiles.agg(
        compute_lift("avg_xg_for").alias("xg_for_pct_lift"),
        compute_lift("avg_np_xg_for").alias("np_xg_pct_lift"),
        compute_lift("avg_ppda", target_result="loss", baseline_result="win").alias(
            "ppda_pct_better"
        ),
        compute_lift("avg_deep_completions").alias("deep_pct_lift"),
        compute_lift("avg_goals_scored").alias("goals_pct_lift"),
        *(
            round_half_up(aggregate_metric(result, f"avg_{metric}"), 3).alias(
                f"{result}_{metric}"
            )
            for metric in ("xg_for", "ppda")
            for result in ("win", "loss")
        ),
    )


def xg_efficiency(profiles: DataFrame) -> DataFrame:
    """Compare goals scored and conceded with xG for each match result."""

    def goals_per_xg(goals_column: str, xg_column: str) -> Column:
        return round_half_up(
            F.try_divide(exact_mean(goals_column), exact_mean(xg_column)), 3
        )

    return profiles.groupBy("match_result").agg(
        F.sum("matches").alias("total_matches"),
        rounded_mean("avg_xg_for", 3).alias("avg_xg_created"),
        rounded_mean("avg_goals_scored", 3).alias("avg_goals"),
        goals_per_xg("avg_goals_scored", "avg_xg_for").alias("goals_per_xg"),
        rounded_mean("avg_xg_against", 3).alias("avg_xg_allowed"),
        rounded_mean("avg_goals_conceded", 3).alias("avg_goals_conceded"),
        goals_per_xg("avg_goals_conceded", "avg_xg_against").alias(
            "conceded_per_xg_allowed"
        ),
    )


def result_contrasts(profiles: DataFrame) -> DataFrame:
    """Compare team and opponent pressing, xG and territory by match result. `sample_size` counts mart rows."""

    def means(*columns: str) -> list[Column]:
        return [rounded_mean(column, 2) for column in columns]

    territory_columns = ("avg_deep_completions", "avg_opponent_deep_completions")
    metrics = {
        "pressing": means("avg_ppda", "avg_opponent_ppda", "avg_ppda_diff"),
        "xg": means("avg_xg_for", "avg_xg_against", "avg_xg_diff"),
        "territory": [
            *means(*territory_columns),
            round_half_up(exact_mean_difference(*territory_columns), 2),
        ],
    }
    contrasts = stack("metric", ["own_value", "opponent_value", "difference"], metrics)
    return profiles.groupBy("match_result").agg(
        contrasts, F.count("*").alias("sample_size")
    )


def league_profiles(profiles: DataFrame, by: Sequence[str] = SLICE_KEY) -> DataFrame:
    """Average metrics across venues per `by` group and result, adding finishing ratio and pressing intensity."""
    metrics = (
        "avg_xg_for",
        "avg_xg_against",
        "avg_goals_scored",
        "avg_goals_conceded",
        "avg_ppda",
        "avg_opponent_ppda",
        "avg_deep_completions",
        "avg_np_xg_for",
    )
    means = profiles.groupBy(*by, "match_result").agg(
        *(exact_mean(column).alias(column) for column in metrics),
        F.sum("matches").alias("sample_size"),
    )
    ratio = round_half_even(F.try_divide("avg_goals_scored", "avg_xg_for"), 3)
    return means.withColumns(
        {
            "goals_xg_diff": round_half_even(
                F.col("avg_goals_scored") - F.col("avg_xg_for"), 4
            ),
            "ratio": ratio,
            "intensity": round_half_even(pressing_intensity("avg_ppda"), 3),
            "clinical": F.coalesce(
                _is_result("win") & (ratio > CLINICAL_RATIO), F.lit(False)
            ),
        }
    )


def win_loss_xg_gap(per_league: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the percentage xG gap between winners and losers in `league_profiles`, for groups that have both."""
    means = per_league.groupBy(*by).agg(
        F.sum("sample_size").alias("sides"),
        F.avg(F.when(_is_result("win"), F.col("avg_xg_for"))).alias("win_xg"),
        F.avg(F.when(_is_result("loss"), F.col("avg_xg_for"))).alias("loss_xg"),
        (F.bool_or(_is_result("win")) & F.bool_or(_is_result("loss"))).alias(
            "has_both"
        ),
    )
    win_xg = F.col("win_xg")
    loss_xg = F.col("loss_xg")
    gap_pct = F.when(loss_xg == 0, 0.0).otherwise(
        F.try_divide(100 * (win_xg - loss_xg), loss_xg)
    )
    return means.filter("has_both").select(
        *by, "sides", win_xg, loss_xg, gap_pct.alias("gap_pct")
    )


def winner_radar(
    profiles: DataFrame,
    by: Sequence[str] = SLICE_KEY,
    ranges: Mapping[str, tuple[float, float]] = RADAR_RANGES,
) -> DataFrame:
    """Score winners from 0 to 100 on five radar axes, keeping `by` groups with at least three non-null scores."""
    xg_for = exact_mean("avg_xg_for")
    winners = profiles.filter(_is_result("win")).groupBy(*by)
    axis_values = winners.agg(
        xg_for.alias("xg_created"),
        F.try_divide(exact_mean("avg_goals_scored"), xg_for).alias("finishing"),
        pressing_intensity(exact_mean("avg_ppda")).alias("pressing"),
        exact_mean("avg_deep_completions").alias("territorial"),
        F.try_divide(F.lit(1), exact_mean("avg_xg_against")).alias("defensive"),
    )

    def scale_axis(axis: str) -> Column:
        low, high = ranges[axis]
        scaled = 100 * (F.col(axis) - low) / (high - low)
        return F.when(
            F.col(axis) > 0, F.greatest(F.lit(0.0), F.least(F.lit(100.0), scaled))
        ).alias(axis)

    return axis_values.select(*by, *map(scale_axis, ranges)).dropna(
        thresh=_MIN_RADAR_AXES, subset=list(ranges)
    )


def winner_xg_differential(
    profiles: DataFrame, by: Sequence[str] = SLICE_KEY
) -> DataFrame:
    """Compute mean xG for minus mean xG against for the winners in each `by` group."""
    xg_for = rounded_mean("avg_xg_for", 3)
    xg_against = rounded_mean("avg_xg_against", 3)
    winners = profiles.filter(_is_result("win")).groupBy(*by)
    return winners.agg(
        xg_for.alias("avg_xg_for"),
        xg_against.alias("avg_xg_against"),
        round_half_up(xg_for - xg_against, 3).alias("xg_differential"),
    )
