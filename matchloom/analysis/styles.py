"""Playing styles: k-means clusters of team seasons by within-league z-scores for xG, pressing and territory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.numbers import exact_mean
from matchloom.operators.clustering import k_means
from matchloom.scope import TEAM_SEASON_KEY
from matchloom.session import materialize

STYLE_AXES = ("xg_for_z", "ppda_z", "deep_completions_z")


def team_styles(comparison: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a `style` cluster and centroid distance to each `team_comparison` team season with all z-scores."""
    features = comparison.dropna(subset=["team", *STYLE_AXES]).select(
        *TEAM_SEASON_KEY, *STYLE_AXES, "win_rate"
    )
    return k_means(materialize(features), STYLE_AXES, num_clusters).withColumnRenamed(
        "cluster", "style"
    )


def style_centroids(clustered_teams: DataFrame) -> DataFrame:
    """Compute the centroid, team season count and mean win rate for each style."""
    return clustered_teams.groupBy("style").agg(
        *(exact_mean(axis).alias(axis) for axis in STYLE_AXES),
        F.count("*").alias("team_seasons"),
        exact_mean("win_rate").alias("avg_win_rate"),
    )
