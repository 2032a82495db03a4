"""Market values of comparable players, matched on playing metrics."""

from pyspark.sql import DataFrame, SparkSession

from touchline.football import PLAYER_SEASON_KEY
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.summaries import zscore
from touchline.plans.mart.views import (
    METRIC_SLOTS,
    VALUE_MILLIONS_COLUMN,
    complete_rows,
    read_role_metrics,
)
from touchline.runtime import materialize


def comparable_players(
    spark: SparkSession, source_dir: str, peers: int = 5
) -> DataFrame:
    """Find each player-season's nearest neighbours by playing metrics within the same role and season.

    Metrics are standardized to z-scores per role. Constant metrics do not contribute to the distance.
    """
    metrics = materialize(
        complete_rows(read_role_metrics(spark, source_dir), *PLAYER_SEASON_KEY)
    )
    feature_cols = [f"{slot}_z" for slot in METRIC_SLOTS]
    scaled_df = (
        zscore(metrics, METRIC_SLOTS, ["role"])
        .drop(*METRIC_SLOTS)
        .fillna(0.0, feature_cols)
    )
    return nearest_neighbours(
        scaled_df, "player", feature_cols, ["role", "season"], peers
    ).selectExpr(
        *PLAYER_SEASON_KEY,
        "role",
        VALUE_MILLIONS_COLUMN,
        "peer_rank",
        "peer.player AS peer",
        f"peer.{VALUE_MILLIONS_COLUMN} AS peer_value_m",
        "distance",
    )
