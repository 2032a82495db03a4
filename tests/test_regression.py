"""Unit tests for the regression operators on small and degenerate groups."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import coalesce, lit

from tests import brute_force
from tests.brute_force import OlsFit, forward_select_terms, dummy_encode
from tests.compare import assert_same_rows, collect_rows
from touchline.functions.distributions import f_tail, t_quantile
from touchline.operators.regression.bands import bootstrap_band
from touchline.operators.regression.diagnostics import ols_residual_diagnostics
from touchline.operators.regression.factors import ols_fixed_effects, ols_one_way
from touchline.operators.regression.inference import (
    INFERENCE_COLUMNS,
    ols_coefficient_table,
    ols_fit_statistics,
    with_inference,
)
from touchline.operators.regression.least_squares import (
    ols_multi,
    ols_residuals,
    ols_simple,
)
from touchline.operators.regression.minimum_degree import (
    Graph,
    eliminate_low_degree_nodes,
)
from touchline.operators.regression.robust import huber_regression
from touchline.operators.regression.selection import forward_selection
from touchline.operators.regression.two_way import two_way_fixed_effects
from touchline.operators.regression.validation import cross_validate

X = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
Z = [2.0, 1.0, 4.0, 3.0, 6.0, 5.0]
Y = [3.0, 5.0, 6.0, 10.0, 11.0, 13.0]

GROUPS = {
    None: (Y, X, Z),
    "collinear": (Y, X, [2 * x + 1 for x in X]),
    "flat x": (Y, [0.1] * 6, Z),
    "flat y": ([0.1] * 6, X, Z),
    "perfect": ([0.3 * x + 0.7 for x in X], X, Z),
    "no spare row": (Y[:3], X[:3], Z[:3]),
    "far from zero": (Y, [x + 1e8 for x in X], Z),
}


@pytest.fixture(scope="module")
def groups(spark):
    rows = [
        (name, i, *row)
        for name, columns in GROUPS.items()
        for i, row in enumerate(zip(*columns))
    ]
    incomplete_rows = [(None, 9, None, 1.0, 1.0), (None, 9, 1.0, float("nan"), 1.0)]
    return spark.createDataFrame(
        rows + incomplete_rows, "g string, place int, y double, x double, z double"
    )


@pytest.fixture(scope="module")
def models(groups):
    return ols_multi(groups, "y", ["x", "z"], ["g"]).cache()


def collect_by_group(df):
    return {row.g: row for row in df.collect()}


@pytest.mark.parametrize("degrees", [1, 2, 3, 10, 101, 5000])
def test_t_quantile_and_f_tail_match_numerical_integration(degrees):
    assert t_quantile(degrees, 0.05) == pytest.approx(
        brute_force.t_quantile(degrees), rel=1e-9
    )
    for f_value in (1e-6, 0.5, 1.0, 4.0, 30.0):
        for numerator_dof in (1, 4, 5):
            expected = brute_force.f_tail(f_value, numerator_dof, degrees)
            assert f_tail(f_value, numerator_dof, degrees) == pytest.approx(
                expected, rel=1e-8
            )


@pytest.mark.parametrize("degrees", [1e7, 1e9, 1e13])
def test_t_distribution_converges_to_normal_for_large_samples(degrees):
    assert t_quantile(degrees, 0.05) == pytest.approx(1.959963985, rel=1e-6)
    assert f_tail(9.0, 1, degrees) == pytest.approx(0.002699796063, rel=1e-5)
    assert f_tail(1.0, 1, degrees) == pytest.approx(0.317310507863, rel=1e-5)


def test_coefficients_and_inference_match_mllib(groups):
    df = groups.filter("g IS NULL").dropna(subset=["y", "x"])
    model = LinearRegression(labelCol="y", solver="normal").fit(
        VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(df)
    )
    summary = model.summary
    estimates = [*model.coefficients, model.intercept]
    coefficients_df = ols_coefficient_table(
        ols_multi(df, "y", ["x", "z"]), lit(["x", "z"])
    )
    expected = zip(
        ["x", "z", "intercept"],
        estimates,
        summary.coefficientStandardErrors,
        summary.pValues,
    )
    assert_same_rows(
        coefficients_df.select("term", "estimate", "std_error", "p_value"), expected
    )


def test_collinear_terms_yield_minimum_norm_solution(models):
    coefficients_df = ols_coefficient_table(models, lit(["x", "z"])).filter(
        "g IN ('collinear', 'flat x')"
    )
    terms = list(enumerate(["intercept", "x", "z"]))
    expected = [
        (g, term, 4, *OlsFit(*GROUPS[g]).inference(i))
        for g in ("collinear", "flat x")
        for i, term in terms
    ]
    assert_same_rows(
        coefficients_df.select("g", "term", "df_resid", *INFERENCE_COLUMNS), expected
    )


def test_undefined_statistics_are_null(models):
    fits = collect_by_group(ols_fit_statistics(models, ["g"]))
    assert_same_rows([fits[None][1:]], [OlsFit(Y, X, Z).statistics()])
    assert fits["collinear"].condition_number is None
    assert fits["flat y"].r_squared is None
    assert (
        fits["perfect"].r_squared,
        fits["perfect"].f_value,
        fits["perfect"].aic,
    ) == (1.0, None, None)
    assert fits["no spare row"].adj_r_squared is None

    slopes = collect_by_group(
        ols_coefficient_table(models, lit(["x", "z"]))
        .filter("term = 'x'")
        .select("g", *INFERENCE_COLUMNS)
    )
    assert slopes["no spare row"][2:] == (None,) * 5
    assert_same_rows([slopes["perfect"][1:]], [(0.3, 0.0, None, None, 0.3, 0.3)])


def test_ols_is_numerically_stable_with_large_predictor_offset(models):
    assert collect_by_group(models)["far from zero"].coefficients[1:] == pytest.approx(
        OlsFit(Y, X, Z).coefficients[1:], rel=1e-6
    )


def test_ols_simple_returns_null_fit_for_constant_predictor(groups):
    fits = collect_by_group(ols_simple(groups, "y", "x", ["g"]))
    assert [*fits[None].coefficients, fits[None].r_squared] == pytest.approx(
        [0.8, 2.057143, 0.974436], abs=1e-6
    )
    assert (
        fits["flat x"].n,
        fits["flat x"].coefficients,
        fits["flat x"].r_squared,
    ) == (6, [None, None], None)
    assert (fits["flat y"].coefficients[1], fits["flat y"].r_squared) == (0.0, None)
    assert fits["perfect"].sse == 0.0


def test_diagnostics_are_null_for_perfect_fit_and_omnibus_requires_eight_rows(
    groups, models
):
    residuals_df = ols_residuals(groups, models, "y", ["x", "z"], ["g"])
    diagnostics = collect_by_group(
        ols_residual_diagnostics(residuals_df, "residual", ["place"], ["g"])
    )
    assert diagnostics["perfect"][2:] == diagnostics["flat y"][2:] == (None,) * 7
    fit = OlsFit(Y, X, Z)
    assert diagnostics[None].durbin_watson == pytest.approx(
        np.sum(np.diff(fit.residuals) ** 2) / fit.sse
    )
    assert diagnostics[None].omnibus is None


def test_diagnostics_do_not_depend_on_partition_boundaries(spark, as_if_large):
    fit = OlsFit(np.random.default_rng(3).gamma(2.0, size=90).cumsum() % 7)
    residuals_df = spark.createDataFrame(
        list(enumerate(fit.residuals.tolist()))[::-1], "place int, e double"
    )
    assert_same_rows(
        ols_residual_diagnostics(residuals_df, "e", ["place"]), [fit.diagnostics()]
    )


def test_level_effects_are_differences_of_means(spark):
    rows = [
        ("a", 2019, 5.0),
        ("a", 2018, 1.0),
        ("a", 2018, 3.0),
        ("a", 2019, 7.0),
        ("a", None, 9.0),
    ]
    rows += [
        ("single", 2018, 1.0),
        ("flat", 2018, 0.1),
        ("flat", 2018, 0.1),
        ("flat", 2019, 0.1),
    ]
    df = spark.createDataFrame(rows, "g string, season int, y double")
    terms = with_inference(ols_one_way(df, "y", "season", ["g"]))
    expected = [
        ("a", 2018, 2.0, 1.0, 0.8),
        ("a", 2019, 4.0, 2**0.5, 0.8),
        ("single", 2018, 1.0, None, None),
        ("flat", 2018, 0.1, 0.0, None),
        ("flat", 2019, 0.0, 0.0, None),
    ]
    assert_same_rows(
        terms.select("g", "level", "estimate", "std_error", "r_squared"), expected
    )


def test_fixed_effects_skip_groups_without_within_level_predictor_variance(spark):
    levels = ["b", "B", "b", "B", "a", "a"]
    rows = [("fine", *row) for row in zip(levels, X, Y)] + [
        ("between", v, ord(v) / 10, y) for v, y in zip(levels, Y)
    ]
    df = spark.createDataFrame(rows, "g string, league string, x double, y double")
    terms = with_inference(ols_fixed_effects(df, "y", ["x"], "league", ["g"]))
    fit = OlsFit(Y, X, *dummy_encode(levels)[1])
    expected = [
        ("fine", term, fit.r_squared, *fit.inference(i))
        for i, term in enumerate("Bxab")
    ]
    assert_same_rows(
        terms.select(
            "g", coalesce("predictor", "level"), "r_squared", *INFERENCE_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("tile_hosts", [512, 2], ids=["one tile", "several"])
def test_two_way_fixed_effects_match_dummy_variable_ols(spark, tile_hosts):
    rng = np.random.default_rng(5)
    # Players 0 to 7 move among three clubs, 8 and 9 between two others, and 10 never moves.
    players = [*rng.integers(8, size=30).tolist(), 8, 8, 9, 9, 9, 10]
    clubs = [*rng.integers(3, size=30).tolist(), 3, 4, 3, 4, 4, 5]
    x, y = rng.normal(size=(2, len(players))).tolist()
    rows = [("free", *row) for row in zip(players, clubs, x, y)]
    rows += [
        ("absorbed", p, c, p / 3 + c * c / 7, value)
        for p, c, value in zip(players, clubs, y)
    ]
    df = spark.createDataFrame(
        rows + [("one row", 1, 1, 1.0, 1.0)],
        "g string, p int, c int, x double, y double",
    )
    dummies = [*dummy_encode(players)[1], *dummy_encode(clubs)[1]]
    full_fit = OlsFit(y, x, *dummies)
    absorbed_fit = OlsFit(y, *dummies)
    expected = [
        ("free", full_fit.coefficients[1], full_fit.r_squared),
        ("absorbed", None, absorbed_fit.r_squared),
    ]
    fits = two_way_fixed_effects(df, "y", "x", "p", "c", ["g"], tile_hosts)
    assert_same_rows(
        fits.select("g", "slope", "r_squared"), [*expected, ("one row", None, None)]
    )


def test_two_way_fixed_effects_are_exact_on_long_sparse_club_chains(spark):
    rng = np.random.default_rng(6)
    # One player links each club to the next, forming two chains. A few extra transfers add long cycles.
    transfers = [
        (club, club + 1) for club in range(1100) if club != 700
    ] + rng.integers(700, size=(40, 2)).tolist()
    x, y = rng.normal(size=(2, len(transfers), 2))
    rows = [
        ("g", p, clubs[i], float(x[p, i]), float(y[p, i]))
        for p, clubs in enumerate(transfers)
        for i in (0, 1)
    ]
    df = spark.createDataFrame(rows, "g string, p int, c int, x double, y double")
    (fit,) = two_way_fixed_effects(df, "y", "x", "p", "c", ["g"]).collect()

    # Each player has two rows, so first differencing removes the player fixed effects.
    from_club, to_club = np.eye(1101)[np.transpose(transfers)]
    design = np.column_stack([x[:, 1] - x[:, 0], to_club - from_club])
    y_diff = y[:, 1] - y[:, 0]
    solution = np.linalg.lstsq(design, y_diff)[0]
    r_squared = 1 - np.sum((y_diff - design @ solution) ** 2) / 2 / (y.size * y.var())
    assert (fit.host_count, fit.slope, fit.r_squared) == pytest.approx(
        (1101, solution[0], r_squared), rel=1e-7
    )


@pytest.mark.parametrize("clubs", [500, 4000])
def test_node_elimination_reduces_sparse_graph_to_few_tiles_at_any_size(spark, clubs):
    nodes = spark.range(clubs).selectExpr(
        "'g' AS g", "id AS host", "4D AS degree", "0D AS x", "0D AS y"
    )
    offsets = nodes.selectExpr("g", "host", "explode(array(-2, -1, 1, 2)) AS step")
    edges = offsets.selectExpr(
        "g", "host", f"pmod(host + step, {clubs}) AS other", "1D AS weight"
    )
    core, rounds = eliminate_low_degree_nodes(Graph(nodes, edges, ["g"]), 256)
    assert core.size() <= 2 * 256 and len(rounds) <= 2 * np.log2(clubs)


def test_forward_selection_matches_refitting_every_candidate(spark):
    rng = np.random.default_rng(8)
    x = dict(zip("abcd", rng.normal(size=(4, 200)) + 1e6))
    x |= {"A copy": x["c"], "constant": np.full(200, 0.1), "sum": x["a"] + x["b"]}
    y = 3 * x["c"] + x["a"] + rng.normal(size=200)
    rows = [("g", *map(float, row)) for row in zip(*x.values(), y)]
    rows += [("few", *row[1:]) for row in rows[:7]] + [
        ("flat", *row[1:-1], 0.3) for row in rows
    ]
    rows += [
        ("g", invalid_value, *rows[0][2:])
        for invalid_value in (None, float("nan"), float("inf"))
    ]
    df = spark.createDataFrame(rows, ["g", *x, "y"]).repartition(5)
    baseline = OlsFit(y, x["a"] - 1e6).r_squared
    expected = [
        ("g", step, term, 200, r_squared, baseline)
        for step, term, r_squared in forward_select_terms(y, x, 6)
    ]
    assert [row[2] for row in expected[:2]] == ["A copy", "a"] and len(expected) == 4
    assert_same_rows(forward_selection(df, "y", list(x), "g", 6, ["a"]), expected)


def test_huber_regression_handles_leverage_points_and_skips_degenerate_groups(spark):
    rng = np.random.default_rng(7)
    x = np.append(rng.normal(size=60), [90.0, -45.0])
    y = np.append(2 * x[:60] + rng.standard_cauchy(60), [0.0, 500.0])
    rows = [("wild", *row) for row in zip(x.tolist(), y.tolist())]
    rows += [("perfect", v, 2 * v) for v in X] + [("flat x", 1.0, v) for v in Y]
    (fit,) = huber_regression(
        spark.createDataFrame(rows, "g string, x double, y double"), "y", ["x"], ["g"]
    ).collect()
    assert (fit.threshold, fit.loss) == pytest.approx(
        brute_force.minimize_huber_loss(OlsFit(y, x)), rel=1e-8
    )


def test_cross_validation_excludes_held_out_fold_from_training(spark):
    rows = [(1, 0.0, 1.0), (1, 0.0, 3.0), (2, 1.0, 4.0), (3, 0.0, 1e15)]
    folds = cross_validate(
        spark.createDataFrame(rows, "fold int, x double, y double"), "y", ["x"], "fold"
    )
    results = {row.fold: row for row in folds.collect()}
    assert set(results) == {1, 3}, "without fold 2 the predictor is constant"
    assert (results[3].n_train, results[3].n_test, results[3].mae) == (3, 1, 1e15 - 2)


def test_bootstrap_band_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(list(zip(X * 5, (Y + Z) * 3)), "x double, y double")
    single_partition, multi_partition = (
        sorted(collect_rows(bootstrap_band(df.repartition(n), "y", "x", points=5)))
        for n in (1, 7)
    )
    assert [row[-2:] for row in single_partition] == [
        row[-2:] for row in multi_partition
    ]
    assert all(low < fitted < high for _, _, fitted, low, high in single_partition)
