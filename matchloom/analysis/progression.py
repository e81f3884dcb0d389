"""Season progression: each team's running totals, table position and recent form after every match day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.operators.joins import lookup_join
from matchloom.operators.reshape import stack
from matchloom.scope import SLICE_KEY
from matchloom.session import materialize

FORM_DAYS = 5

_RANKING_COLUMNS = ("points", "goal_difference")


def _aggregate_match_days(team_matches: DataFrame, form_days: int) -> DataFrame:
    """Compute running totals and form per team and day. Aggregating by day first bounds window size for skewed teams."""
    valid_matches = team_matches.dropna(
        subset=["team", "match_date", "goals_scored", "goals_conceded"]
    )
    match_days = valid_matches.groupBy(*SLICE_KEY, "team", "match_date").agg(
        F.count("*").alias("matches"),
        F.sum("points").alias("points_won"),
        F.sum("score_diff").alias("margin"),
        F.sum("xg_for").alias("xg_for"),
        F.count("xg_for").alias("xg_values"),
        F.bool_or(F.col("score_diff") < 0).alias("lost"),
    )
    window = Window.partitionBy(*SLICE_KEY, "team").orderBy("match_date")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    form_window = window.rowsBetween(1 - form_days, 0)
    last_loss_index = F.max(F.when(F.col("lost"), F.col("turn")).otherwise(0)).over(
        running_window
    )
    return match_days.withColumn("turn", F.count("*").over(running_window)).withColumns(
        {
            "matches_played": F.sum("matches").over(running_window),
            "points": F.sum("points_won").over(running_window),
            "goal_difference": F.sum("margin").over(running_window),
            "form_points": F.sum("points_won").over(form_window),
            "form_xg_for": F.try_divide(
                F.sum("xg_for").over(form_window), F.sum("xg_values").over(form_window)
            ),
            "unbeaten_run": F.col("turn") - last_loss_index,
        }
    )


def _table_positions(match_days: DataFrame) -> DataFrame:
    """Compute `table_position` for each (points, goal difference) pair present after each match day.

    A league may have millions of teams but only a few thousand distinct pairs. Each match day moves a team from
    one pair to another, so a running sum of those transitions gives the daily team count for each pair.
    This allows ranking the distinct pairs instead of individual teams.
    """
    calendar = match_days.select(*SLICE_KEY, "match_date").distinct()
    day_index = {
        "day": F.row_number().over(Window.partitionBy(*SLICE_KEY).orderBy("match_date"))
    }
    # The calendar has at most one row per slice and date, so it is small enough to broadcast.
    calendar = F.broadcast(
        calendar.withColumns(
            day_index | {"last_day": F.count("*").over(Window.partitionBy(*SLICE_KEY))}
        )
    )

    previous_totals = [
        F.col("points") - F.col("points_won"),
        F.col("goal_difference") - F.col("margin"),
    ]
    transitions = {
        "arrives": ["day", *_RANKING_COLUMNS, F.lit(1)],
        "leaves": ["day", *previous_totals, F.lit(-1)],
        "starts": [F.lit(1), *previous_totals, (F.col("turn") == 1).cast("int")],
    }
    transitions = match_days.join(calendar, [*SLICE_KEY, "match_date"]).select(
        *SLICE_KEY,
        "last_day",
        stack("move", ["since", *_RANKING_COLUMNS, "change"], transitions)
    )
    interval_window = Window.partitionBy(*SLICE_KEY, *_RANKING_COLUMNS).orderBy("since")
    intervals = transitions.groupBy(
        *SLICE_KEY, *_RANKING_COLUMNS, "last_day", "since"
    ).agg(
        F.sum(F.sum("change")).over(interval_window).alias("teams"),
        F.coalesce(F.lead("since").over(interval_window) - 1, "last_day")
        .cast("int")
        .alias("until"),
    )
    daily_counts = intervals.filter(F.col("teams") > 0).withColumn(
        "day", F.explode(F.sequence("since", "until"))
    )
    rank_window = Window.partitionBy(*SLICE_KEY, "day").orderBy(
        *map(F.desc, _RANKING_COLUMNS)
    )
    ranked = daily_counts.withColumn(
        "table_position", F.sum("teams").over(rank_window) - F.col("teams") + 1
    )
    return ranked.join(calendar, [*SLICE_KEY, "day"]).select(
        *SLICE_KEY, "match_date", *_RANKING_COLUMNS, "table_position"
    )


def season_progression(
    team_matches: DataFrame, form_days: int = FORM_DAYS
) -> DataFrame:
    """Return one row per team and match day in `team_matches`, excluding matches without a score.

    `table_position` ranks all teams in the slice by points and then goal difference, with ties sharing a rank;
    teams that have not played yet are ranked with zero totals. Form covers the team's last `form_days` match days,
    and `unbeaten_run` counts the match days since its last loss.
    """
    match_days = materialize(_aggregate_match_days(team_matches, form_days))
    ranked = lookup_join(
        match_days,
        _table_positions(match_days),
        [*SLICE_KEY, "match_date", *_RANKING_COLUMNS],
        "inner",
    )
    form_columns = ("form_points", "form_xg_for", "unbeaten_run")
    return ranked.select(
        *SLICE_KEY,
        "team",
        "match_date",
        "matches_played",
        *_RANKING_COLUMNS,
        "table_position",
        *form_columns
    )
