"""Input views for the studies: role metrics, performance scores and matched pairs of young and older players."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint

from touchline.football import (
    OLDER_MIN_AGE,
    PLAYER_SEASON_KEY,
    ROLE_METRICS,
    YOUNG_MAX_AGE,
)
from touchline.functions.arithmetic import composite_score
from touchline.functions.text import literal, quoted
from touchline.operators.columns import drop_null_rows, filter_values
from touchline.operators.nearest import nearest_join
from touchline.operators.quantiles import quantile_bins
from touchline.operators.summaries import zscore
from touchline.plans.mart.build import build_mart_from_sources
from touchline.runtime import materialize
from touchline.sources.catalog import Sources

RoleMetrics = Mapping[str, Sequence[str]]

VALUE_MILLIONS_COLUMN = "market_value_m"

# Scores are rounded to six decimals and scaled to integer points, so distances compare without floating-point error.
POINTS_PER_SCORE = 1_000_000

METRIC_FORMULAS = {
    "goals_per_90": "goals_per_90",
    "assists_per_90": "assists_per_90",
    "npxg_per90": "non_penalty_xg_per_90",
    "conv_rate": "try_divide(goals, shots)",
    "sca_per90": "sca_per_90",
    "progressive_passes_per90": "try_divide(progressive_passes, ninety_mins_played)",
    "pass_accuracy": "pass_completion_pct",
    "tackles_per90": "try_divide(tackles, ninety_mins_played)",
    "interceptions_per90": "try_divide(interceptions, ninety_mins_played)",
    "clearances_per90": "try_divide(clearances, ninety_mins_played)",
    "blocks_per90": "try_divide(blocks, ninety_mins_played)",
}


def slots(by_role: RoleMetrics = ROLE_METRICS) -> list[str]:
    """Return the slot column names (`metric_1`, `metric_2`, ...), which hold each role's metrics by position."""
    return [f"metric_{i}" for i in range(1, max(map(len, by_role.values())) + 1)]


METRIC_SLOTS = slots()


def role_metrics(
    mart: DataFrame, formulas: Mapping[str, str] = METRIC_FORMULAS
) -> DataFrame:
    """Compute per-90 and ratio metrics for the mart's outfield players. No minimum playing time is applied."""
    return filter_values(mart, "role", ROLE_METRICS).selectExpr(
        *PLAYER_SEASON_KEY,
        "role",
        "club_name",
        "competition",
        "age",
        "market_value_in_eur",
        VALUE_MILLIONS_COLUMN,
        *[f"{formula} AS {quoted(metric)}" for metric, formula in formulas.items()],
    )


def with_metric_slots(
    metrics: DataFrame, by_role: RoleMetrics = ROLE_METRICS
) -> DataFrame:
    """Copy each row's role-specific metrics into the slot columns, so that one aggregation covers all roles.

    Unused slots are padded with 0. Rows whose role is not in `by_role` are dropped.
    """
    if not by_role or not all(by_role.values()):
        raise ValueError("There must be a role, and each needs a metric")
    if missing_metrics := sorted(
        {name for names in by_role.values() for name in names} - set(metrics.columns)
    ):
        raise ValueError(f"The input lacks the metrics: {', '.join(missing_metrics)}")

    def build_slot_column(index: int) -> Column:
        return _case_by_role(
            {
                role: quoted(names[index]) if index < len(names) else "0D"
                for role, names in by_role.items()
            }
        )

    filtered = filter_values(metrics, "role", by_role)
    return filtered.withColumns(
        {name: build_slot_column(i) for i, name in enumerate(slots(by_role))}
    )


def slot_metric_names(by_role: RoleMetrics = ROLE_METRICS) -> Column:
    """Return an array column of the metric names for each row's role, in slot order."""
    return _case_by_role(
        {
            role: f"array({', '.join(map(literal, names))})"
            for role, names in by_role.items()
        }
    )


def _case_by_role(exprs_by_role: Mapping[str, str]) -> Column:
    return F.expr(
        f"CASE role {' '.join(f'WHEN {literal(role)} THEN {expr}' for role, expr in exprs_by_role.items())} END"
    )


def read_role_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute role metrics from the raw sources in `source_dir`."""
    return role_metrics(build_mart_from_sources(Sources.at(spark, source_dir)))


def complete_rows(
    metrics: DataFrame, *extra_columns: str, by_role: RoleMetrics = ROLE_METRICS
) -> DataFrame:
    """Select `extra_columns`, role, market value and slots for modeling, dropping rows with a null value or slot."""
    required_columns = [VALUE_MILLIONS_COLUMN, *slots(by_role)]
    return drop_null_rows(
        with_metric_slots(metrics, by_role).select(
            *extra_columns, "role", *required_columns
        ),
        required_columns,
    )


def with_performance_score(
    metrics: DataFrame, by_role: RoleMetrics = ROLE_METRICS
) -> DataFrame:
    """Replace the metrics with `perf_score`, the sum of the role's metric z-scores, and its scaled integer `points`."""
    slot_columns = slots(by_role)
    z_scores = [f"{slot}_z" for slot in slot_columns]
    standardized = zscore(
        materialize(with_metric_slots(metrics, by_role).drop(*METRIC_FORMULAS)),
        slot_columns,
        ["role"],
    )
    points = rint(composite_score(z_scores) * POINTS_PER_SCORE).cast("bigint")
    scores = standardized.withColumn("points", points).drop(*slot_columns, *z_scores)
    return scores.selectExpr("*", f"points / {POINTS_PER_SCORE} AS perf_score")


def scored(
    metrics: DataFrame, exact: bool = True, by_role: RoleMetrics = ROLE_METRICS
) -> DataFrame:
    """Replace the metrics with `perf_score` and its quintile `perf_q` within the role."""
    return quantile_bins(
        with_performance_score(metrics, by_role),
        "perf_score",
        "perf_q",
        5,
        ["role"],
        exact,
    )


def age_pairs(
    scores: DataFrame,
    young_max_age: float = YOUNG_MAX_AGE,
    older_min_age: float = OLDER_MIN_AGE,
) -> DataFrame:
    """Match each young player to the older player with the nearest score in the same role, season and quintile."""
    blocking_keys = ["role", "season", "perf_q"]
    players = drop_null_rows(scores, ["age", "market_value_in_eur"]).selectExpr(
        *blocking_keys, "player", "age", "market_value_in_eur AS mv", "points"
    )
    young = players.filter(col("age") <= young_max_age)
    older = players.filter(col("age") >= older_min_age)
    return nearest_join(
        young, older, "points", blocking_keys, tie_break="player"
    ).selectExpr(
        "role",
        "season",
        "player AS young_player",
        "nearest.player AS older_player",
        "perf_q",
        "age AS young_age",
        "nearest.age AS older_age",
        "mv AS young_mv",
        "nearest.mv AS older_mv",
        f"abs(points - nearest.points) / {POINTS_PER_SCORE} AS score_gap",
    )


def role_metric_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the performance metrics for forwards, midfielders and defenders."""
    is_complete = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in (VALUE_MILLIONS_COLUMN, *METRIC_SLOTS)
        )
    )
    metrics = with_metric_slots(read_role_metrics(spark, source_dir)).withColumn(
        "is_complete", is_complete
    )
    return metrics.drop("market_value_in_eur", *METRIC_SLOTS)


def performance_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a standardized score and its exact quintile within the role for every outfield player-season."""
    scores = scored(read_role_metrics(spark, source_dir))
    return scores.select(
        *PLAYER_SEASON_KEY,
        "role",
        "competition",
        VALUE_MILLIONS_COLUMN,
        "perf_score",
        "perf_q",
    )


def approx_performance_quintiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign performance quintiles using approximate quantile boundaries to avoid ranking the scores."""
    return scored(read_role_metrics(spark, source_dir), exact=False).select(
        *PLAYER_SEASON_KEY, "role", "perf_score", "perf_q"
    )


def age_pair_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match young and older players with similar performance to isolate the effect of age."""
    return age_pairs(scored(read_role_metrics(spark, source_dir)))
