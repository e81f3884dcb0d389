"""Forecasts of home win, draw or away win from both teams' pre-match form.

The model has two logistic regressions: one for the probability of a draw, and one for the probability of a home
win given no draw. Their features are the differences between the two teams' form.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchloom.models.staging import MATCH_RESULTS, team_matches
from matchloom.operators.joins import lookup_join
from matchloom.operators.regression import fit_logistic, sigmoid
from matchloom.operators.reshape import stack
from matchloom.scope import FIXTURE_KEY
from matchloom.session import materialize, create_small_df

# Per form metric: the two columns to subtract, the maximum plausible difference in one match (larger values
# are clamped to limit the effect of bad data), and the lookback window in team match days.
_FORM_SPECS = {
    "xg": ("xg_for", "xg_against", 3, 60),
    "recent_xg": ("xg_for", "xg_against", 3, 12),
    "goals": ("goals_scored", "goals_conceded", 4, 60),
    "territory": ("deep_completions", "opponent_deep_completions", 15, 60),
    "pressing": ("opponent_ppda", "ppda", 20, 60),
}
FEATURES = (*(f"{metric}_gap" for metric in _FORM_SPECS), "mismatch")

# Smooth form with this many neutral pseudo-matches, so that a team without history is rated average.
_PRIOR_MATCHES = 3
_PENALTY = 1e-3
_MAX_LOG_ODDS = 10.0
# Round weights and forecasts so that they do not depend on Spark's floating-point summation order.
_DECIMALS = 8
_MODEL_SCHEMA = (
    "drawn array<double>, home_wins array<double>, result_shares array<double>"
)


def _clamp(value: Column, limit: float) -> Column:
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def team_form(sides: DataFrame) -> DataFrame:
    """Compute each team's form, from -1 to 1, at the start of each match day using only earlier days.

    Rows are first aggregated per team and day, so the number of calendar days bounds each window partition's size.
    """
    scaled_diffs = [
        F.avg(_clamp((F.col(left_column) - F.col(right_column)) / limit, 1.0)).alias(
            metric
        )
        for metric, (left_column, right_column, limit, _) in _FORM_SPECS.items()
    ]
    daily_diffs = (
        sides.dropna(subset=["team", "match_date"])
        .groupBy("team", "match_date")
        .agg(*scaled_diffs)
    )
    team_window = Window.partitionBy("team").orderBy("match_date")

    def rolling_total(agg_expr: Column, lookback: int) -> Column:
        # Subtracting two running totals costs O(1) per row, whereas a sliding frame costs O(lookback).
        before_current_day = team_window.rowsBetween(Window.unboundedPreceding, -1)
        before_lookback = team_window.rowsBetween(
            Window.unboundedPreceding, -lookback - 1
        )
        return F.zeroifnull(agg_expr.over(before_current_day)) - F.zeroifnull(
            agg_expr.over(before_lookback)
        )

    form_columns = [
        (
            rolling_total(F.sum(metric), lookback)
            / (rolling_total(F.count(metric), lookback) + _PRIOR_MATCHES)
        ).alias(metric)
        for metric, (*_, lookback) in _FORM_SPECS.items()
    ]
    return daily_diffs.select("team", "match_date", *form_columns)


def match_features(matches: DataFrame) -> DataFrame:
    """Return every match with its `FEATURES` and its `outcome`, which is null if either score is missing."""
    form = materialize(team_form(team_matches(matches)))
    features = matches.select(
        *FIXTURE_KEY,
        F.when(F.col("score_diff").isNotNull(), F.col("result")).alias("outcome"),
    )
    for side in ("home", "away"):
        side_form = form.toDF(
            f"{side}_team",
            "match_date",
            *(f"{side}_{metric}" for metric in _FORM_SPECS),
        )
        features = lookup_join(features, side_form, [f"{side}_team", "match_date"])
    gaps = {
        f"{metric}_gap": F.col(f"home_{metric}") - F.col(f"away_{metric}")
        for metric in _FORM_SPECS
    }
    features = features.fillna(0.0).withColumns(
        {**gaps, "mismatch": F.abs(gaps["xg_gap"])}
    )
    return materialize(features.select(*FIXTURE_KEY, "outcome", *FEATURES))


@dataclass(frozen=True)
class OutcomeModel:
    """The intercept and `FEATURES` weights of both regressions, and each result's share of the training data."""

    drawn: list[float]
    home_wins: list[float]
    result_shares: list[float]

    @classmethod
    def fit(cls, features: DataFrame) -> OutcomeModel:
        """Fit on the `match_features` rows that have an outcome. If there are none, all results are equally likely."""
        training = features.dropna(subset="outcome")
        counts = dict(training.groupBy("outcome").count().collect())
        zero_coefficients = [0.0] * len(FEATURES)
        weights = {
            "drawn": [math.log(1 / 2), *zero_coefficients],
            "home_wins": [0.0, *zero_coefficients],
        }
        if not counts:
            return cls(**weights, result_shares=[1 / 3] * 3)

        outcome = F.col("outcome")
        labels = {
            "drawn": [outcome == "draw"],
            "home_wins": [F.when(outcome != "draw", outcome == "home_win")],
        }
        examples = training.select(
            *FEATURES, stack("question", ["answer"], labels)
        ).dropna(subset="answer")
        trainable_targets = ["drawn"] if set(counts) == {"draw"} else list(labels)
        fitted = fit_logistic(
            examples,
            FEATURES,
            "answer",
            "question",
            trainable_targets,
            _PENALTY,
            _PENALTY,
        )
        weights |= {
            target: [round(weight, _DECIMALS) for weight in fitted[target]]
            for target in fitted
        }
        return cls(
            **weights,
            result_shares=[
                counts.get(result, 0) / sum(counts.values()) for result in MATCH_RESULTS
            ],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON to a new directory."""
        create_small_df(spark, [astuple(self)], _MODEL_SCHEMA).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        """Load a saved model for scoring new matches."""
        return cls(*spark.read.json(path, _MODEL_SCHEMA).first())

    def forecast(self, features: DataFrame) -> DataFrame:
        """Predict result probabilities for each distinct `match_features` fixture with no nulls in its key."""
        probabilities = (
            probability.alias(name)
            for name, probability in zip(
                ("p_home", "p_draw", "p_away"), self._chances()
            )
        )
        return (
            features.dropna(subset=FIXTURE_KEY)
            .select(*FIXTURE_KEY, *probabilities)
            .distinct()
        )

    def scorecard(self, features: DataFrame) -> DataFrame:
        """Return one row with the mean log loss of the model and of a class-prior baseline on labelled matches."""

        def log_loss(probabilities: list[Column]) -> Column:
            outcome_index = F.array_position(
                F.lit(list(MATCH_RESULTS)), F.col("outcome")
            ).cast("int")
            return F.avg(
                -F.coalesce(
                    F.log(F.element_at(F.array(*probabilities), outcome_index)),
                    F.lit(-math.inf),
                )
            )

        return features.dropna(subset=[*FIXTURE_KEY, "outcome"]).agg(
            F.count("*").alias("matches"),
            log_loss(self._chances()).alias("log_loss"),
            log_loss([F.lit(share) for share in self.result_shares]).alias(
                "baseline_log_loss"
            ),
        )

    def _chances(self) -> list[Column]:
        """Return the result probabilities in `MATCH_RESULTS` order."""

        def predict_probability(weights: list[float]) -> Column:
            intercept, *coefficients = weights
            log_odds = sum(
                (
                    coef * F.col(name)
                    for coef, name in zip(coefficients, FEATURES, strict=True)
                ),
                intercept,
            )
            return sigmoid(_clamp(log_odds, _MAX_LOG_ODDS))

        p_draw = predict_probability(self.drawn)
        p_home_given_no_draw = predict_probability(self.home_wins)
        probabilities = [
            (1 - p_draw) * p_home_given_no_draw,
            p_draw,
            (1 - p_draw) * (1 - p_home_given_no_draw),
        ]
        return [F.round(value, _DECIMALS + 2) for value in probabilities]
