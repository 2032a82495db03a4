"""Market value and role models, trained on past seasons and evaluated on the latest season."""

import logging
import sys
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    sort_array,
)

from touchline.football import PLAYER_SEASON_KEY, ROLE_METRICS, ROLES
from touchline.functions.text import literal
from touchline.operators.columns import drop_null_rows, filter_values
from touchline.operators.joins import join_group_summary, lookup_join
from touchline.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from touchline.plans.mart.build import MART_STAT_COLUMNS, build_mart_from_sources
from touchline.plans.mart.views import (
    METRIC_FORMULAS,
    VALUE_MILLIONS_COLUMN,
    read_role_metrics,
)
from touchline.runtime import (
    run_concurrently,
    prepare_lookup_table,
    materialize,
    resolve_output_folder,
)
from touchline.sources.catalog import Sources

log = logging.getLogger(__name__)

# Offset in millions, added before the log transform so that it is defined for a value of 0.
VALUE_OFFSET = 0.1

# Group effects are fitted per league, then per club, and shrunk towards 0 by adding a pseudo-count of rows.
EFFECT_COLUMNS = ("competition", "club_name")
SHRINKAGE_PSEUDO_COUNT = 5

# The role model converges when the relative change in loss is below this tolerance. The iteration cap is only a safeguard.
ROLE_TOLERANCE = 1e-5
ROLE_MAX_ITERATIONS = 2000

AGE_STEPS = range(18, 38)
SEASON_COUNT_COLUMNS = (
    "goals",
    "shots",
    "progressive_passes",
    "tackles",
    "interceptions",
    "clearances",
    "blocks",
)


def value_feature_exprs() -> dict[str, str]:
    """Return the value model's numeric features as SQL expressions over role metrics.

    Age is encoded as one step indicator per year, since value first rises and then falls with age.
    Zero rates, which suggest very little playing time, and missing rates get their own indicators.
    """
    features = {"year": "double(season)", "age_missing": "double(age IS NULL)"}
    features |= {f"age_{age}": f"IF(age >= {age}, 1D, 0D)" for age in AGE_STEPS}
    features |= {f"is_{role}": f"double(role = '{role}')" for role in ROLE_METRICS}
    for metric in METRIC_FORMULAS:
        features[f"{metric}_log"] = f"IF({metric} > 0, log1p({metric}), 0D)"
        features[f"{metric}_zero"] = f"IF({metric} <= 0, 1D, 0D)"
        features[f"{metric}_missing"] = f"double({metric} IS NULL)"
    return features


def role_feature_exprs() -> dict[str, str]:
    """Return the role model's features as SQL expressions over the mart: square roots of rates and null indicators."""
    features = {}
    for stat in MART_STAT_COLUMNS:
        # Add half a match to the playing time to avoid extreme rates for players with few minutes.
        rate = (
            f"try_divide({stat}, ninety_mins_played + 0.5)"
            if stat in SEASON_COUNT_COLUMNS
            else stat
        )
        features[f"{stat}_root"] = f"sqrt(greatest({rate}, 0D))"
        features[f"{stat}_missing"] = f"double({rate} IS NULL)"
    return features


def train_value_model(train_df: DataFrame, model_dir: str) -> str:
    """Fit the value model on role metrics with a market value, save it under `model_dir`, and return its path.

    Ridge regression on log value needs a single pass and targets the median, which minimizes
    absolute error. League and club effects are then estimated from its residuals.
    """
    labelled_df = train_df.withColumn(
        "label", expr(f"ln(greatest({VALUE_MILLIONS_COLUMN}, 0) + {VALUE_OFFSET})")
    )
    ridge = LinearRegression(solver="normal", regParam=1e-4)
    linear_model = Pipeline(
        stages=[*_build_feature_stages(value_feature_exprs()), ridge]
    ).fit(labelled_df)
    predicted_millions_sql = f"least(greatest(exp(prediction + effects) - {VALUE_OFFSET}, 0), {sys.float_info.max}D)"
    path = _save_model(
        [
            *linear_model.stages,
            _build_column_transformer({"predicted": predicted_millions_sql}),
        ],
        model_dir,
    )

    fitted_df = PipelineModel.load(path).transform(
        labelled_df.withColumn("effects", lit(0.0))
    )
    residuals = materialize(
        fitted_df.groupBy(*EFFECT_COLUMNS).agg(
            expr("sum(label - prediction) AS miss"), expr("count(1) AS n")
        )
    )
    for group_col in EFFECT_COLUMNS:
        effect = expr(f"sum(miss) / (sum(n) + {SHRINKAGE_PSEUDO_COUNT}) AS effect")
        drop_null_rows(residuals, [group_col]).groupBy(group_col).agg(
            effect
        ).write.parquet(f"{path}/effects/{group_col}")
        residuals = (
            _with_effect(residuals, path, group_col)
            .withColumn("miss", expr("miss - n * effect"))
            .drop("effect")
        )
    return path


def predict_value(metrics: DataFrame, model_path: str) -> DataFrame:
    """Add the `predicted` value in millions using a saved model. Unseen clubs and leagues get an effect of 0."""
    df = metrics.withColumn("effects", lit(0.0))
    for group_col in EFFECT_COLUMNS:
        df = (
            _with_effect(df, model_path, group_col)
            .withColumn("effects", expr("effects + effect"))
            .drop("effect")
        )
    return (
        PipelineModel.load(model_path)
        .transform(df)
        .select(*metrics.columns, "predicted")
    )


def train_role_model(train_df: DataFrame, model_dir: str) -> str:
    """Fit a multinomial logistic regression on mart rows with a role, save it under `model_dir`, and return its path."""
    roles = train_df.agg(sort_array(collect_set("role"))).first()[0]
    classifier = LogisticRegression(
        family="multinomial",
        regParam=1e-3,
        tol=ROLE_TOLERANCE,
        maxIter=ROLE_MAX_ITERATIONS,
    )
    labelled_df = train_df.withColumn(
        "label", array_position(lit(roles), col("role")) - 1.0
    )
    stages = (
        Pipeline(stages=[*_build_feature_stages(role_feature_exprs()), classifier])
        .fit(labelled_df)
        .stages
    )
    iterations = stages[-1].summary.totalIterations
    if iterations < ROLE_MAX_ITERATIONS:
        log.info("The role model met its tolerance after %d iterations", iterations)
    else:
        log.warning(
            "The role model did not meet its tolerance in %d iterations", iterations
        )
    label_decoder = _build_column_transformer(
        {"predicted_role": f"array({', '.join(map(literal, roles))})[int(prediction)]"}
    )
    return _save_model([*stages, label_decoder], model_dir)


def predict_role(mart: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_role` and its probability, `confidence`, using a saved model."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return (
        PipelineModel.load(model_path)
        .transform(mart)
        .select(*mart.columns, "predicted_role", confidence)
    )


def value_forecast(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on past seasons and predict the latest season's market values from role, age, club, league and metrics.

    Logs the mean absolute error alongside that of a baseline that predicts each role's median.
    """
    metrics = materialize(read_role_metrics(spark, source_dir))
    latest_season = _get_latest_season(metrics)
    train_df = drop_null_rows(
        metrics.filter(col("season") < latest_season), [VALUE_MILLIONS_COLUMN]
    )
    test_df = metrics.filter(col("season") == latest_season)
    output_cols = [*PLAYER_SEASON_KEY, "role", VALUE_MILLIONS_COLUMN]
    if train_df.isEmpty():
        log.warning("There are no earlier valued seasons to learn from")
        return test_df.select(*output_cols, lit(None).cast("double").alias("predicted"))

    path, medians = run_concurrently(
        spark,
        lambda: train_value_model(
            train_df,
            f"{resolve_output_folder(spark, 'value_forecast', output_dir)}/value_model",
        ),
        lambda: prepare_lookup_table(
            exact_quantiles(
                value_counts(train_df, VALUE_MILLIONS_COLUMN, ["role"]),
                {"median": MEDIAN},
                ["role"],
            )
        ),
    )
    forecast = materialize(
        predict_value(test_df, path).select(*output_cols, "predicted")
    )

    mae_exprs = [
        avg(F.abs(col(VALUE_MILLIONS_COLUMN) - col(prediction_col)))
        for prediction_col in ("predicted", "median")
    ]
    model_mae, baseline_mae = (
        join_group_summary(forecast, medians, ["role"], "left").agg(*mae_exprs).first()
    )
    log.info(
        "Season %d: mean absolute error %s million, against %s for the role's median",
        latest_season,
        model_mae,
        baseline_mae,
    )
    return forecast


def role_imputation_model(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute roles from playing statistics, so that the studies can include rows with a missing role.

    Predicts every row without a role, plus the entire latest season, which is held out from training
    and used to report accuracy.
    """
    mart = materialize(
        build_mart_from_sources(Sources.at(spark, source_dir)).select(
            *PLAYER_SEASON_KEY, "role", *MART_STAT_COLUMNS
        )
    )
    latest_season = _get_latest_season(mart)
    train_df = filter_values(mart.filter(col("season") < latest_season), "role", ROLES)
    inference_df = mart.filter((col("season") == latest_season) | isnull("role"))
    output_cols = [*PLAYER_SEASON_KEY, "role"]
    if train_df.isEmpty():
        log.warning("There are no earlier seasons with a role to learn from")
        return inference_df.selectExpr(
            *output_cols, "string(NULL) AS predicted_role", "double(NULL) AS confidence"
        )

    path = train_role_model(
        train_df,
        f"{resolve_output_folder(spark, 'role_imputation_model', output_dir)}/role_model",
    )
    predictions = materialize(
        predict_role(inference_df, path).select(
            *output_cols, "predicted_role", "confidence"
        )
    )
    accuracy = (
        filter_values(predictions, "role", ROLES)
        .agg(expr("avg(double(role = predicted_role))"))
        .first()[0]
    )
    log.info(
        "Season %d: the predicted role is right for a share of %s",
        latest_season,
        accuracy,
    )
    return predictions


def _get_latest_season(df: DataFrame) -> int:
    return df.agg(F.max("season")).first()[0] or 0


def _build_column_transformer(column_exprs: Mapping[str, str]) -> Transformer:
    select_list = ", ".join(
        f"{formula} AS {name}" for name, formula in column_exprs.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _build_feature_stages(features: Mapping[str, str]) -> list[Transformer]:
    return [
        _build_column_transformer(features),
        VectorAssembler(inputCols=list(features), outputCol="features"),
    ]


def _with_effect(df: DataFrame, model_path: str, group_col: str) -> DataFrame:
    effects = df.sparkSession.read.schema(f"{group_col} string, effect double").parquet(
        f"{model_path}/effects/{group_col}"
    )
    return lookup_join(df, effects, [group_col]).fillna({"effect": 0.0})


def _save_model(stages: list[Transformer], model_dir: str) -> str:
    """Save the end-to-end pipeline model to a unique path, preserving models from earlier runs."""
    model = PipelineModel(stages)
    path = f"{model_dir}/{model.uid}"
    model.save(path)
    log.info("The model is stored at %s", path)
    return path
