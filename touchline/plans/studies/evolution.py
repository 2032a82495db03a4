"""Market value trends across seasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when

from touchline.football import ALL_PLAYERS, PLAYER_SEASON_KEY, ROLE_METRICS
from touchline.operators.columns import drop_null_rows
from touchline.operators.joins import join_group_summary
from touchline.operators.regression.diagnostics import model_summary
from touchline.operators.regression.factors import ols_one_way
from touchline.operators.regression.inference import INFERENCE_COLUMNS, with_inference
from touchline.plans.mart.build import build_mart_from_sources
from touchline.plans.mart.views import VALUE_MILLIONS_COLUMN
from touchline.plans.studies.boxes import BOX_PLOT_COLUMNS, compute_value_box_stats
from touchline.plans.studies.findings import StudyResult, format_model_summaries
from touchline.runtime import run_concurrently, materialize, measure
from touchline.sources.catalog import Sources


def explode_role_labels(mart: DataFrame) -> DataFrame:
    """Emit each row that has a market value with `role_label` 'All Players' and, for outfield players, again with its role."""
    outfield_role = when(col("role").isin(list(ROLE_METRICS)), col("role"))
    labelled_df = drop_null_rows(mart, [VALUE_MILLIONS_COLUMN]).withColumn(
        "role_label", explode(array(lit(ALL_PLAYERS), outfield_role))
    )
    return drop_null_rows(labelled_df, ["role_label"])


def season_fits(labelled_df: DataFrame) -> DataFrame:
    """Regress market value on season for each role label, using its earliest season as the baseline."""
    fits = ols_one_way(labelled_df, VALUE_MILLIONS_COLUMN, "season", ["role_label"])
    return fits.withColumn("is_baseline", expr("level = baseline")).withColumnRenamed(
        "level", "season"
    )


def build_season_effect_table(fits: DataFrame) -> DataFrame:
    """Return the season effects with their significance tests."""
    return with_inference(fits).select(
        "role_label", "season", "is_baseline", "n", *INFERENCE_COLUMNS
    )


def value_evolution(mart: DataFrame) -> StudyResult:
    """Summarize market values per season and estimate each season's effect relative to the first."""
    group_cols = ["role_label", "season"]
    labelled_df = explode_role_labels(
        materialize(
            mart.select("role", "season", "market_value_in_eur", VALUE_MILLIONS_COLUMN)
        )
    )
    fits, box_stats = run_concurrently(
        mart.sparkSession,
        lambda: materialize(season_fits(labelled_df)),
        lambda: compute_value_box_stats(labelled_df, "market_value_in_eur", group_cols),
    )
    means = fits.selectExpr(
        *group_cols, "mean AS mean_value", "IF(is_baseline, 0, estimate) AS effect"
    )
    tables = {
        "value_evolution_study": join_group_summary(
            box_stats, means, group_cols
        ).select(*group_cols, "n", "mean_value", *BOX_PLOT_COLUMNS, "effect"),
        "season_effects": build_season_effect_table(fits),
    }
    return StudyResult(
        "value_evolution_study",
        tables,
        format_model_summaries(fits.filter("is_baseline"), role="role_label"),
    )


def value_evolution_study(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the distribution and mean of market value per season, overall and per role."""
    return value_evolution(
        build_mart_from_sources(Sources.at(spark, source_dir))
    ).store(spark, output_dir)


def season_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the difference in mean market value between each season and the first, overall and per role."""
    return build_season_effect_table(
        season_fits(
            explode_role_labels(build_mart_from_sources(Sources.at(spark, source_dir)))
        )
    )


def season_model_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test the joint significance of seasons, overall and per role, and report fit statistics and residual diagnostics."""
    mart = build_mart_from_sources(Sources.at(spark, source_dir))
    labelled_df = explode_role_labels(
        materialize(mart.select(*PLAYER_SEASON_KEY, "role", VALUE_MILLIONS_COLUMN))
    )
    fits = measure(season_fits(labelled_df))
    fitted_df = join_group_summary(
        labelled_df, fits.for_join(), ["role_label", "season"]
    )
    residuals = fitted_df.withColumn(
        "residual", expr(f"IF(sse = 0, 0, {VALUE_MILLIONS_COLUMN} - mean)")
    )
    return model_summary(
        fits.table.filter("is_baseline"), residuals, PLAYER_SEASON_KEY, ["role_label"]
    )
