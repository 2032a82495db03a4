"""Forward feature selection for each role's market value model, compared with the manually selected metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from touchline.football import PLAYER_SEASON_KEY, ROLE_METRICS
from touchline.operators.ranking import dedup_keep_first
from touchline.operators.regression.selection import forward_selection
from touchline.plans.mart.build import build_mart_from_sources
from touchline.plans.mart.views import (
    METRIC_FORMULAS,
    VALUE_MILLIONS_COLUMN,
    RoleMetrics,
    complete_rows,
    role_metrics,
    slots,
)
from touchline.sources.catalog import Sources
from touchline.sources.schemas import DOUBLE, LONG, STATISTICS_SCHEMAS

PLAYING_TIME_COLUMN = "ninety_mins_played"
NON_FEATURE_COLUMNS = ("row_order", "age", PLAYING_TIME_COLUMN)
# Like the count columns, these are season totals, so they are normalized per 90 minutes.
EXPECTED_STAT_COLUMNS = ("xg", "xag")
# Columns in this table take precedence over columns with the same name in other tables.
PRIMARY_TABLE = "player_passing"


def measures(table: str) -> dict[str, str]:
    """Map a table's feature columns to candidate feature names, adding a table suffix to ambiguous names."""
    aliases = {}
    for field in STATISTICS_SCHEMAS[table]:
        source_tables = [
            table_name
            for table_name, schema in STATISTICS_SCHEMAS.items()
            if field.name in schema.names
        ]
        source_tables = (
            [PRIMARY_TABLE] if PRIMARY_TABLE in source_tables else source_tables
        )
        if (
            field.dataType in (LONG, DOUBLE)
            and field.name not in NON_FEATURE_COLUMNS
            and table in source_tables
        ):
            aliases[field.name] = field.name + (
                table.removeprefix("player") if len(source_tables) > 1 else ""
            )
    return aliases


def with_candidate_features(df: DataFrame, sources: Sources) -> DataFrame:
    """Join the features from each table's first row per player-season, normalizing season totals per 90 minutes."""
    per_90_rates: dict[str, Column] = {}
    for table, schema in STATISTICS_SCHEMAS.items():
        aliases = measures(table)
        features_df = sources[table].select(
            *PLAYER_SEASON_KEY,
            "row_order",
            *[col(name).alias(aliases[name]) for name in aliases]
        )
        deduped_df = dedup_keep_first(
            features_df, PLAYER_SEASON_KEY, ["row_order"]
        ).drop("row_order")
        df = df.join(deduped_df.hint("merge"), list(PLAYER_SEASON_KEY))
        season_total_cols = [
            aliases[name]
            for name in aliases
            if schema[name].dataType == LONG or name in EXPECTED_STAT_COLUMNS
        ]
        per_90_rates |= {
            name: try_divide(name, PLAYING_TIME_COLUMN) for name in season_total_cols
        }
    return df.withColumns(per_90_rates)


def metric_selection(
    spark: SparkSession,
    source_dir: str,
    steps: int = 5,
    by_role: RoleMetrics = ROLE_METRICS,
) -> DataFrame:
    """Run forward selection over all candidate features per role, and compare the fit with that of its predefined metrics."""
    sources = Sources.at(spark, source_dir)
    metrics = role_metrics(
        build_mart_from_sources(sources),
        {**METRIC_FORMULAS, PLAYING_TIME_COLUMN: PLAYING_TIME_COLUMN},
    )
    features_df = with_candidate_features(
        complete_rows(
            metrics, *PLAYER_SEASON_KEY, PLAYING_TIME_COLUMN, by_role=by_role
        ),
        sources,
    )
    candidates = [
        name for table in STATISTICS_SCHEMAS for name in measures(table).values()
    ]
    selected_df = forward_selection(
        features_df, VALUE_MILLIONS_COLUMN, candidates, "role", steps, slots(by_role)
    )
    return selected_df.withColumnsRenamed(
        {"term": "metric", "baseline_r_squared": "own_r_squared"}
    )
