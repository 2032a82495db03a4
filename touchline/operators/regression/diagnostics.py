"""Residual diagnostics: tests for normality and serial correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, exp, expr, lag, lead, spark_partition_id

from touchline.functions.distributions import zero_small_p_value
from touchline.operators.joins import join_group_summary
from touchline.operators.regression.inference import ols_fit_statistics

# The skewness test is not defined for fewer residuals.
OMNIBUS_MIN_ROWS = 8


def ols_residual_diagnostics(
    df: DataFrame, residual_col: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's skew, kurtosis, Jarque-Bera and omnibus tests, and Durbin-Watson ordered by `order_by`.

    To avoid sorting a whole group in one task, rows are range-partitioned and aggregated per partition.
    Differences across partition boundaries are computed from each partition's first and last residuals.
    All statistics are null for a perfect fit.
    """
    partitioned_df = (
        df.select(*by, *order_by, col(residual_col).alias("_e"))
        .repartitionByRange(*by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    range_window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    powers = range(1, 5)
    partial_sums = (
        partitioned_df.withColumns(
            {
                "_before": lag("_e").over(range_window),
                "_after": lead("_e").over(range_window),
            }
        )
        .groupBy(*by, "_range")
        .agg(
            expr("count(1) AS n"),
            expr("sum(pow(_e - coalesce(_before, _e), 2)) AS _steps"),
            expr("max(IF(_before IS NULL, _e, NULL)) AS _first"),
            expr("max(IF(_after IS NULL, _e, NULL)) AS _last"),
            *[
                expr(f"sum({' * '.join(['_e'] * power)}) AS _sum_{power}")
                for power in powers
            ],
        )
        .withColumn(
            "_before", lag("_last").over(Window.partitionBy(*by).orderBy("_range"))
        )
        .selectExpr("*", "coalesce(_first - _before, 0) AS _cut")
    )
    # Residuals have mean 0, so central moments can be derived from raw moments without losing precision.
    residual_stats = (
        partial_sums.groupBy(*by)
        .agg(
            expr("sum(n) AS n"),
            expr("try_divide(sum(_steps + _cut * _cut), sum(_sum_2)) AS durbin_watson"),
            *[expr(f"sum(_sum_{power}) / sum(n) AS a{power}") for power in powers],
        )
        .selectExpr(
            "*",
            "try_divide(a3 - 3 * a1 * a2 + 2 * pow(a1, 3), pow(a2 - a1 * a1, 1.5)) AS skew",
            "try_divide(a4 - 4 * a1 * a3 + 6 * a1 * a1 * a2 - 3 * pow(a1, 4), pow(a2 - a1 * a1, 2)) AS kurtosis",
        )
    )
    test_stats = _with_omnibus(residual_stats).selectExpr(
        "*", "n / 6 * (skew * skew + pow(kurtosis - 3, 2) / 4) AS jarque_bera"
    )
    return test_stats.select(
        *by,
        "n",
        "skew",
        "kurtosis",
        "jarque_bera",
        _chi_squared_sf("jarque_bera").alias("jarque_bera_p"),
        "omnibus",
        _chi_squared_sf("omnibus").alias("omnibus_p"),
        "durbin_watson",
    )


def model_summary(
    model: DataFrame,
    residuals: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per model with its fit statistics and diagnostics for the `residual` column."""
    diagnostics = ols_residual_diagnostics(residuals, "residual", order_by, by)
    return join_group_summary(ols_fit_statistics(model, by), diagnostics.drop("n"), by)


def _chi_squared_sf(statistic: str) -> Column:
    """Return the chi-squared upper-tail probability with two degrees of freedom."""
    return zero_small_p_value(exp(-col(statistic) / 2))


def _with_omnibus(residual_stats: DataFrame) -> DataFrame:
    """Add the omnibus K-squared statistic, using the steps and notation of D'Agostino, Belanger and D'Agostino (1990)."""
    return (
        residual_stats.selectExpr(
            "*", f"IF(n >= {OMNIBUS_MIN_ROWS}, double(n), NULL) AS m"
        )
        .selectExpr(
            "*",
            "skew * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y",
            "3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS beta2",
            "(kurtosis - 3 * (m - 1) / (m + 1))"
            " / sqrt(24 * m * (m - 2) * (m - 3) / (pow(m + 1, 2) * (m + 3) * (m + 5))) AS x",
            "6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))"
            " * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS root_beta1",
        )
        .selectExpr(
            "*",
            "sqrt(2 * (beta2 - 1)) - 1 AS w2",
            "6 + 8 / root_beta1 * (2 / root_beta1 + sqrt(1 + 4 / pow(root_beta1, 2))) AS a",
        )
        .selectExpr(
            "*",
            "asinh(y / sqrt(2 / (w2 - 1))) / sqrt(ln(w2) / 2) AS z_skew",
            "(1 - 2 / (9 * a) - cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z_tails",
        )
        .selectExpr("*", "z_skew * z_skew + z_tails * z_tails AS omnibus")
    )
