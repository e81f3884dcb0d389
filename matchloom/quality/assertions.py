"""The eighteen data quality assertions on the built models. Each is a predicate that matches failing rows."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.numbers import finite
from matchloom.models.lineage import ModelSource
from matchloom.models.staging import MATCH_RESULTS
from matchloom.operators.reshape import stack, union_all
from matchloom.scope import PLAYER_SEASON_KEY, SLICE_KEY, TEAM_SEASON_KEY
from matchloom.session import create_small_df

logger = logging.getLogger(__name__)

# (model name, DataFrame to validate, failure condition by check name)
CheckTarget = tuple[str, DataFrame, Mapping[str, Column]]


def not_null(*columns: str) -> dict[str, Column]:
    """Build a not-null check for each column. Empty strings pass."""
    return {f"not_null_{column}": F.col(column).isNull() for column in columns}


def accepted_values(column: str, values: tuple[str, ...]) -> dict[str, Column]:
    """Build a check that the column contains only `values` or nulls."""
    return {f"accepted_values_{column}": ~F.col(column).isin(*values)}


def _count_sides_per_day(team_matches: DataFrame) -> DataFrame:
    return team_matches.groupBy("match_date", *TEAM_SEASON_KEY).agg(
        F.count("*").alias("appearances")
    )


def duplicate_team_dates(team_matches: DataFrame) -> DataFrame:
    """Return the dates on which a team has multiple rows: duplicates, revised records or a match against itself."""
    return _count_sides_per_day(team_matches).filter(F.col("appearances") > 1)


def _row_checks() -> dict[str, Mapping[str, Column]]:
    """Return the failure conditions of the row-level checks, keyed by model and check name."""
    return {
        "stage_matches": {
            **not_null("match_date", "home_team", "away_team", *SLICE_KEY, "result"),
            **accepted_values("result", MATCH_RESULTS),
            "no_negative_xg": (finite("home_xg") < 0) | (finite("away_xg") < 0),
        },
        "stage_player_stats": not_null(*PLAYER_SEASON_KEY),
        "stage_lineups": not_null(*PLAYER_SEASON_KEY, "is_home"),
    }


def _group_checks(models: ModelSource) -> list[CheckTarget]:
    uniqueness_check = {"team_once_per_date": F.col("appearances") > 1}
    return [
        (
            "team_matches",
            _count_sides_per_day(models.read("team_matches")),
            uniqueness_check,
        )
    ]


def _checks(models: ModelSource) -> list[CheckTarget]:
    return [
        (model, models.read(model), checks) for model, checks in _row_checks().items()
    ] + _group_checks(models)


def _count_failures(targets: Iterable[CheckTarget]) -> DataFrame:
    return union_all(
        df.agg(
            F.lit(model).alias("model"),
            stack(
                "check_name",
                ["failures"],
                {name: [F.count_if(condition)] for name, condition in checks.items()},
            ),
        )
        for model, df, checks in targets
    )


def _summarize_checks(
    spark: SparkSession, counts: Sequence[tuple[str, str, int]]
) -> tuple[DataFrame, bool]:
    failed_checks = [
        f"{model}.{check} ({failures})" for model, check, failures in counts if failures
    ]
    if failed_checks:
        logger.warning(
            "%d of %d checks failed: %s",
            len(failed_checks),
            len(counts),
            ", ".join(failed_checks),
        )
    else:
        logger.info("All %d checks passed", len(counts))
    results = [
        (model, check, failures, not failures) for model, check, failures in counts
    ]
    return (
        create_small_df(
            spark,
            results,
            "model string, check_name string, failures bigint, passed boolean",
        ),
        not failed_checks,
    )


def run_checks(models: ModelSource) -> tuple[DataFrame, bool]:
    """Run every check, with one scan per model. Returns a row per check, and whether all passed."""
    counts = _count_failures(_checks(models))
    return _summarize_checks(counts.sparkSession, counts.collect())


class WriteObserver:
    """Collects row counts and check failures while models are being written, avoiding a second scan.

    Observe the exact DataFrame that is written. Its metrics are then collected in the job's final stage, where
    Spark counts each partition exactly once, even if its task is retried.
    """

    def __init__(self) -> None:
        self._checks = _row_checks()
        self._observations: dict[str, Observation] = {}

    def observe(self, model: str, df: DataFrame) -> DataFrame:
        """Return `df` with an observation attached. Its metrics are available once it has been written."""
        self._observations[model] = Observation()
        failure_counts = [
            F.count_if(condition).alias(name)
            for name, condition in self._checks.get(model, {}).items()
        ]
        return df.observe(
            self._observations[model], F.count("*").alias("row_count"), *failure_counts
        )

    def row_counts(self) -> dict[str, int]:
        """Return the number of rows written to each observed model."""
        return {
            model: observation.get["row_count"]
            for model, observation in self._observations.items()
        }

    def results(self, models: ModelSource) -> tuple[DataFrame, bool]:
        """Return the same results as `run_checks`. Only the uniqueness check still needs to scan a model."""
        metrics = {model: self._observations[model].get for model in self._checks}
        row_failures = [
            (model, name, metrics[model][name])
            for model, checks in self._checks.items()
            for name in checks
        ]
        group_failures = _count_failures(_group_checks(models))
        return _summarize_checks(
            group_failures.sparkSession, row_failures + group_failures.collect()
        )


def offending_rows(models: ModelSource) -> DataFrame:
    """Return one row per check violation, with the failing row serialized as JSON in `record`."""

    def find_violations(
        model: str, df: DataFrame, checks: Mapping[str, Column]
    ) -> DataFrame:
        check_results = stack(
            "check_name",
            ["offends"],
            {name: [condition] for name, condition in checks.items()},
        )
        record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        violations = (
            df.filter(reduce(or_, checks.values()))
            .select("*", check_results)
            .filter("offends")
        )
        return violations.select(
            F.lit(model).alias("model"),
            "check_name",
            *SLICE_KEY,
            record.alias("record"),
        )

    return union_all(find_violations(*target) for target in _checks(models))
