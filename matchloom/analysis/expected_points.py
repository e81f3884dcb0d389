"""Expected points derived from xG, compared with each team's actual points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.pitch import is_plausible_xg
from matchloom.models.teams import canonicalize_teams
from matchloom.scope import TEAM_SEASON_KEY

# For any plausible xG, the probability of exceeding this goal count is below 1e-19.
_MAX_GOALS = 50


def _chances() -> Column:
    """Compute a team's `win` and `draw` probabilities, modelling goals as independent Poisson counts with mean xG."""

    def build_state(
        p_team: Column,
        p_opponent: Column,
        p_fewer: Column,
        p_win: Column,
        p_draw: Column,
    ) -> Column:
        fields = {
            "own": p_team,
            "other": p_opponent,
            "fewer": p_fewer,
            "win": p_win,
            "draw": p_draw,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, goals: Column) -> Column:
        # `p_team` and `p_opponent` are each team's P(score = goals); `p_fewer` is the opponent's P(score < goals).
        p_team = acc["own"]
        p_opponent = acc["other"]
        p_fewer = acc["fewer"]
        next_probabilities = p_team * F.col("xg_for") / (goals + 1), p_opponent * F.col(
            "xg_against"
        ) / (goals + 1)
        return build_state(
            *next_probabilities,
            p_fewer + p_opponent,
            acc["win"] + p_team * p_fewer,
            acc["draw"] + p_team * p_opponent
        )

    initial_state = build_state(
        F.exp(-F.col("xg_for")), F.exp(-F.col("xg_against")), *[F.lit(0.0)] * 3
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_MAX_GOALS)), initial_state, update_state
    )


def expected_points_table(sides: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute unrounded actual and expected points per team and slice, over finished matches with plausible xG.

    A `points_ratio` above 1 means more points than expected. `sides` uses the feed's raw team names; the
    aliases are applied after aggregation.
    """
    finished_sides = sides.dropna(subset=["team", "score_diff"])
    valid_sides = finished_sides.filter(
        is_plausible_xg("xg_for") & is_plausible_xg("xg_against")
    )
    probabilities = valid_sides.select(
        *TEAM_SEASON_KEY,
        "points",
        F.lit(1).alias("matches"),
        F.inline(F.array(_chances()))
    )
    probabilities = probabilities.withColumnsRenamed(
        {"win": "expected_wins", "draw": "expected_draws"}
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("matches", "points", "expected_wins", "expected_draws")
    ]
    team_totals = (
        canonicalize_teams(
            probabilities.groupBy(*TEAM_SEASON_KEY).agg(*sums), aliases, "team"
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*sums)
    )
    expected_points = 3 * F.col("expected_wins") + F.col("expected_draws")
    return team_totals.withColumns(
        {
            "expected_points": expected_points,
            "points_ratio": F.try_divide("points", expected_points),
        }
    )
