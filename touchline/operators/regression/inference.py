"""Classical hypothesis tests and confidence intervals for fitted models. Undefined statistics are null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    lit,
    try_divide,
)

from touchline.functions.distributions import f_p_value, t_critical, t_p_value

INFERENCE_COLUMNS = ("estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high")


def with_inference(terms: DataFrame) -> DataFrame:
    """Run a t-test on each `estimate`, using its `variance_factor` and its model's `n`, `rank` and `sse`.

    Adds `df_resid`, `std_error`, `t_value`, the two-sided `p_value` and the 95% confidence interval.
    """
    return (
        terms.selectExpr(
            "*",
            "n - rank AS df_resid",
            "sqrt(try_divide(sse, n - rank) * variance_factor) AS std_error",
        )
        .withColumn("t_value", try_divide("estimate", "std_error"))
        .withColumns(
            {
                "p_value": t_p_value("t_value", "df_resid"),
                "_reach": t_critical("df_resid"),
            }
        )
        .selectExpr(
            "*",
            "estimate - _reach * std_error AS ci_low",
            "estimate + _reach * std_error AS ci_high",
        )
        .drop("_reach")
    )


def ols_coefficient_table(model: DataFrame, predictors: Column) -> DataFrame:
    """Return inference statistics per model and `term`: 'intercept', then the names in the `predictors` array."""
    terms = arrays_zip(
        concat(array(lit("intercept")), predictors).alias("term"),
        col("coefficients").alias("estimate"),
        col("variance_factors").alias("variance_factor"),
    )
    return with_inference(model.select("*", inline(terms)))


def ols_fit_statistics(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each model's degrees of freedom, R-squared, F-test, log-likelihood and information criteria."""
    fit_stats = model.selectExpr(
        "*",
        "int(rank - 1) AS df_model",
        "n - rank AS df_resid",
        "1 - try_divide((1 - r_squared) * (n - 1), n - rank) AS adj_r_squared",
        "try_divide(try_divide(greatest(sst - sse, 0), rank - 1), try_divide(sse, n - rank)) AS f_value",
        "-n / 2 * (ln(2 * pi() * nullif(sse, 0) / n) + 1) AS log_likelihood",
    )
    return fit_stats.select(
        *by,
        "n",
        "df_model",
        "df_resid",
        "r_squared",
        "adj_r_squared",
        "f_value",
        f_p_value("f_value", "df_model", "df_resid").alias("f_p_value"),
        "log_likelihood",
        expr("2 * rank - 2 * log_likelihood AS aic"),
        expr("rank * ln(n) - 2 * log_likelihood AS bic"),
        *{"condition_number"} & set(model.columns),
    )
