"""Tests that compare studies and refits with dense least-squares fits on the same data."""

from functools import cache

import numpy as np
import pytest

from tests.brute_force import OlsFit, minimize_huber_loss, dummy_encode, t_quantile
from tests.compare import stated_frame
from tests.tables import EDGE_CASE_ROWS, read_table, write_sources
from touchline.football import ALL_ROUND_METRICS, COMPARISON_METRICS, ROLE_METRICS
from touchline.plans.mart.views import read_role_metrics
from touchline.plans.models import refits
from touchline.plans.studies import importance, suite
from touchline.plans.studies.selection import metric_selection


@cache
class ExpectedResults:
    """Compute the expected output rows of each study for a source directory."""

    def __init__(self, source_dir):
        self.mart = stated_frame(source_dir, "player_season_mart").sort_values(
            ["player", "season"]
        )
        self.metrics = stated_frame(source_dir, "role_metric_view").sort_values(
            ["player", "season"]
        )
        self.complete = self.metrics[self.metrics.is_complete]
        self.scores = stated_frame(source_dir, "performance_scores")
        self.pairs = stated_frame(source_dir, "age_pair_view").sort_values(
            ["young_player", "season"]
        )

    def age_fits(self):
        groups = self.pairs.groupby("role")
        return {
            role: OlsFit((g.young_mv - g.older_mv) / 1e6, g.older_age - g.young_age)
            for role, g in groups
        }

    def single_fits(self):
        groups = self.complete.groupby("role")
        return {
            (role, m): OlsFit(g.market_value_m, g[m])
            for role, g in groups
            for m in ROLE_METRICS[role]
        }

    def league_fits(self):
        for role, g in self.scores.dropna().groupby("role"):
            leagues, dummies = dummy_encode(g.competition)
            yield role, leagues, OlsFit(g.market_value_m, g.perf_score, *dummies)

    def season_fits(self):
        valued_pdf = self.mart.dropna(subset="market_value_m")
        for label, g in [
            ("All Players", valued_pdf),
            *valued_pdf[valued_pdf.role.isin(ROLE_METRICS)].groupby("role"),
        ]:
            seasons, dummies = dummy_encode(g.season)
            yield label, seasons, OlsFit(g.market_value_m, *dummies)

    def comparison_fits(self):
        for role, metrics in COMPARISON_METRICS.items():
            g = self.metrics[self.metrics.role == role].dropna(
                subset=["market_value_m", *metrics]
            )
            yield role, OlsFit(g.market_value_m, g[list(metrics)])

    def age_value_study(self):
        terms = list(enumerate(["intercept", "age_gap"]))
        return [
            (r, term, f.n, f.r_squared, *f.inference(i))
            for r, f in self.age_fits().items()
            for i, term in terms
        ]

    def age_gap_regression_band(self):
        for role, fit in self.age_fits().items():
            for i, age_gap in enumerate(
                np.linspace(fit.design[:, 1].min(), fit.design[:, 1].max(), 100)
            ):
                prediction = fit.coefficients @ [1, age_gap]
                margin = t_quantile(fit.df_resid) * fit.std_error([1, age_gap])
                yield role, i, age_gap, prediction, prediction - margin, prediction + margin

    def age_gap_model_summary(self):
        return [
            (role, *fit.statistics()[:-1], *fit.diagnostics()[1:])
            for role, fit in self.age_fits().items()
        ]

    def season_model_summary(self):
        return [
            (label, *fit.statistics()[:-1], *fit.diagnostics()[1:])
            for label, _, fit in self.season_fits()
        ]

    def metric_importance(self):
        fits = self.single_fits()
        for (role, metric), fit in fits.items():
            rank = 1 + sum(
                bool(fits[role, other].r_squared > fit.r_squared)
                for other in ROLE_METRICS[role]
            )
            yield role, metric, fit.n, fit.coefficients[
                0
            ], fit.r_squared, *fit.inference(1), rank

    def league_bias_study(self):
        for role, leagues, fit in self.league_fits():
            for i, term in enumerate(
                [
                    "intercept",
                    "perf_score",
                    *[f"league:{league}" for league in leagues[1:]],
                ]
            ):
                yield role, term, leagues[0], fit.n, *fit.inference(i)

    def season_effects(self):
        for label, seasons, fit in self.season_fits():
            for i, season in enumerate(seasons):
                yield label, season, i == 0, fit.n, *fit.inference(i)

    def role_model_comparison(self):
        return [
            (role, fit.n, fit.coefficients[0], fit.r_squared)
            for role, fit in self.comparison_fits()
        ]

    def role_model_coefficients(self):
        for role, fit in self.comparison_fits():
            for i, term in enumerate(["intercept", *COMPARISON_METRICS[role]]):
                yield role, term, fit.df_resid, *fit.inference(i)

    def role_model_fit_statistics(self):
        return [(role, *fit.statistics()) for role, fit in self.comparison_fits()]

    def residual_diagnostics(self):
        return [(role, *fit.diagnostics()) for role, fit in self.comparison_fits()]

    def club_role_models(self):
        for (club, role), g in self.complete.groupby(["club_name", "role"]):
            if len(g) >= 6:
                fit = fit_market_value(role, g)
                yield club, role, fit.n, *(
                    fit.coefficients if fit.full_rank else [None] * 6
                ), fit.r_squared

    def league_premium_by_season(self):
        for (role, season), g in self.complete.dropna(subset="competition").groupby(
            ["role", "season"]
        ):
            leagues, dummies = dummy_encode(g.competition)
            fit = fit_market_value(role, g, *dummies)
            for i, league in enumerate(
                leagues if fit.full_rank and fit.df_resid else []
            ):
                effect = fit.inference(5 + i)[:2] if i else (0.0, None)
                yield role, int(season), league, leagues[0], int(
                    (g.competition == league).sum()
                ), *effect

    def role_model_cross_validation(self):
        for (role, season), test_pdf in self.complete.groupby(["role", "season"]):
            fit = fit_market_value(
                role,
                self.complete[
                    (self.complete.role == role) & (self.complete.season != season)
                ],
            )
            errors = (
                test_pdf.market_value_m
                - fit_market_value(role, test_pdf).design @ fit.coefficients
            )
            baseline_rmse = np.sqrt(
                np.mean((test_pdf.market_value_m - fit.y.mean()) ** 2)
            )
            yield role, int(season), fit.n, len(test_pdf), np.sqrt(
                np.mean(errors**2)
            ), errors.abs().mean(), baseline_rmse

    def player_club_fixed_effects(self):
        scores_pdf = self.scores.merge(self.mart[["player", "season", "club_name"]])
        for role, g in scores_pdf.dropna(
            subset=["market_value_m", "club_name"]
        ).groupby("role"):
            fit = OlsFit(
                g.market_value_m,
                g.perf_score,
                *dummy_encode(g.player)[1],
                *dummy_encode(g.club_name)[1],
            )
            yield role, fit.n, g.player.nunique(), g.club_name.nunique(), fit.coefficients[
                1
            ], fit.r_squared, 1

    def custom_metric_studies(self):
        for role, metrics in ALL_ROUND_METRICS.items():
            metrics, pdf = list(metrics), self.metrics[self.metrics.role == role]
            g = pdf.dropna(subset=["market_value_m", *metrics])
            full_fit = OlsFit(g.market_value_m, g[metrics])
            residuals = sorted(
                zip(full_fit.residuals, g.player + " (" + g.season.astype(str) + ")")
            )
            scores_pdf = pdf.assign(
                score=((pdf[metrics] - pdf[metrics].mean()) / pdf[metrics].std(ddof=0))
                .sum(axis=1)
                .round(6)
            )
            scores_pdf = scores_pdf.dropna(subset=["market_value_m", "competition"])
            leagues, dummies = dummy_encode(scores_pdf.competition)
            league_fit = OlsFit(scores_pdf.market_value_m, scores_pdf.score, *dummies)
            terms = [
                "intercept",
                "perf_score",
                *[f"league:{league}" for league in leagues[1:]],
            ]
            univariate_fits = {
                metric: OlsFit(g.market_value_m, g[metric]) for metric in metrics
            }
            for study, fit, items in [
                *[
                    ("metric_importance", fit, [(metric, fit.coefficients[1])])
                    for metric, fit in univariate_fits.items()
                ],
                ("league_bias_study", league_fit, zip(terms, league_fit.coefficients)),
                (
                    "role_model_comparison",
                    full_fit,
                    zip(["intercept", *metrics], full_fit.coefficients),
                ),
                (
                    "mispriced_players",
                    full_fit,
                    [
                        (f"Under-valued:{label}", residual)
                        for residual, label in residuals[:10]
                    ],
                ),
                (
                    "mispriced_players",
                    full_fit,
                    [
                        (f"Over-valued:{label}", residual)
                        for residual, label in residuals[-10:]
                    ],
                ),
            ]:
                yield from (
                    (study, role, item, fit.n, fit.r_squared, estimate)
                    for item, estimate in items
                )

    def mispricing_backtest(self):
        market_values = self.mart.set_index(["player", "season"]).market_value_m
        for (role, season), g in self.complete.groupby(["role", "season"]):
            fit = fit_market_value(
                role,
                self.complete[
                    (self.complete.role == role) & (self.complete.season <= season)
                ],
            )
            if fit.n > 6 and fit.full_rank:
                residuals = (
                    g.market_value_m
                    - fit_market_value(role, g).design @ fit.coefficients
                ).round(6)
                value_changes = (
                    market_values.reindex(list(zip(g.player, g.season + 1))).to_numpy()
                    - g.market_value_m
                )
                quintiles = np.searchsorted(
                    np.quantile(residuals, [0.2, 0.4, 0.6, 0.8]) + 1e-9, residuals
                )
                for quintile, quintile_pdf in g.assign(
                    miss=residuals, change=value_changes
                ).groupby(quintiles):
                    observed_changes = quintile_pdf.change.dropna()
                    mean_change = (
                        observed_changes.mean() if len(observed_changes) else None
                    )
                    next_season_stats = (
                        len(observed_changes),
                        int((observed_changes > 0).sum()),
                        mean_change,
                    )
                    yield role, int(season), quintile, len(
                        quintile_pdf
                    ), quintile_pdf.miss.mean(), *next_season_stats

    def comparable_players(self):
        for (role, season), g in self.complete.groupby(["role", "season"]):
            metrics = list(ROLE_METRICS[role])
            vectors = (
                g[metrics]
                / self.complete[self.complete.role == role][metrics].std(ddof=0)
            ).to_numpy()
            for vector, name, value in zip(vectors, g.player, g.market_value_m):
                distances = np.linalg.norm(vectors - vector, axis=1)
                candidates = zip(
                    distances.round(6), g.player, g.market_value_m, distances
                )
                neighbors = sorted(row for row in candidates if row[1] != name)
                yield from (
                    (name, int(season), role, value, rank, *neighbor[1:])
                    for rank, neighbor in enumerate(neighbors[:5], 1)
                )

    def study_suite(self):
        fits = {
            "age_value_study": [
                (role, "main", fit) for role, fit in self.age_fits().items()
            ],
            "metric_importance": [
                (*key, fit) for key, fit in self.single_fits().items()
            ],
            "league_bias_study": [
                (role, "main", fit) for role, _, fit in self.league_fits()
            ],
            "value_evolution_study": [
                (label, "main", fit) for label, _, fit in self.season_fits()
            ],
            "mispriced_players": [
                (role, "main", fit_market_value(role, g))
                for role, g in self.complete.groupby("role")
            ],
            "role_model_comparison": [
                (role, "main", fit) for role, fit in self.comparison_fits()
            ],
        }
        return [
            (study, role, model, fit.n, fit.r_squared)
            for study in fits
            for role, model, fit in fits[study]
        ]


def fit_market_value(role, pdf, *extra_features):
    return OlsFit(pdf.market_value_m, pdf[list(ROLE_METRICS[role])], *extra_features)


def test_rank_metrics_error_names_missing_metric(spark, small_dir):
    with pytest.raises(ValueError, match="lacks the metrics: dribbles$"):
        importance.rank_metrics(
            read_role_metrics(spark, small_dir),
            {"Forward": ["goals_per_90", "dribbles"]},
        )


def test_suite_skips_and_reports_roles_with_too_few_rows(spark, tmp_path, reports):
    models = suite.study_suite(spark, write_sources(tmp_path, EDGE_CASE_ROWS)).collect()
    assert {model.study for model in models} == {"value_evolution_study"}
    assert "Forward is skipped: 0 complete rows" in reports.text
