"""Brute-force reference implementations of the numerical and matching algorithms, independent of the library."""

import math
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np

NODES, WEIGHTS = np.polynomial.legendre.leggauss(400)


def f_tail(value, df_num, df_denom):
    """Return P(F > value) by integrating the density with a trigonometric substitution."""
    limit = math.atan2(math.sqrt(df_denom), math.sqrt(df_num * value))
    angles = (NODES + 1) * limit / 2
    log_beta = (
        math.lgamma(df_num / 2)
        + math.lgamma(df_denom / 2)
        - math.lgamma((df_num + df_denom) / 2)
    )
    log_integrand = (
        (df_denom - 1) * np.log(np.sin(angles))
        + (df_num - 1) * np.log(np.cos(angles))
        - log_beta
    )
    return float(limit * WEIGHTS @ np.exp(log_integrand))


@cache
def t_quantile(degrees):
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if f_tail(middle**2, 1, degrees) > 0.05 else (low, middle)
        )
    return low


def shown(p_value):
    return p_value if p_value >= 1e-12 else 0.0


class OlsFit:
    """Ordinary least squares with an intercept, solved with the pseudo-inverse of the full design matrix."""

    def __init__(self, y, *xs):
        self.y = np.asarray(y, dtype=float)
        self.n = len(self.y)
        self.design = np.column_stack([np.ones(self.n), *xs]).astype(float)
        self.inverse = np.linalg.pinv(self.design, rtol=1e-11)
        self.rank = int(np.linalg.matrix_rank(self.design, rtol=1e-11))
        self.full_rank = self.rank == self.design.shape[1]
        self.df_resid = self.n - self.rank
        self.coefficients = self.inverse @ self.y
        self.residuals = self.y - self.design @ self.coefficients
        self.sse, self.sst = self.residuals @ self.residuals, self.n * self.y.var()
        self.r_squared = 1 - self.sse / self.sst if np.ptp(self.y) else None

    def std_error(self, weights):
        return math.sqrt(self.sse / self.df_resid) * np.linalg.norm(
            np.asarray(weights) @ self.inverse
        )

    def inference(self, index):
        estimate = self.coefficients[index]
        std_err = self.std_error(np.eye(len(self.coefficients))[index])
        margin = t_quantile(self.df_resid) * std_err
        t = estimate / std_err
        return (
            estimate,
            std_err,
            t,
            shown(f_tail(t * t, 1, self.df_resid)),
            estimate - margin,
            estimate + margin,
        )

    def statistics(self):
        n, rank = self.n, self.rank
        f_value = (self.sst - self.sse) / (rank - 1) / (self.sse / self.df_resid)
        log_lik = -n / 2 * (math.log(2 * math.pi * self.sse / n) + 1)
        adj_r2 = 1 - (1 - self.r_squared) * (n - 1) / self.df_resid
        aic_bic = 2 * rank - 2 * log_lik, rank * math.log(n) - 2 * log_lik
        p_value = shown(f_tail(f_value, rank - 1, self.df_resid))
        cond_number = np.linalg.cond(self.design) if self.full_rank else None
        return (
            n,
            rank - 1,
            self.df_resid,
            self.r_squared,
            adj_r2,
            f_value,
            p_value,
            log_lik,
            *aic_bic,
            cond_number,
        )

    def diagnostics(self):
        n = self.n
        e = self.residuals - self.residuals.mean()
        skew = np.mean(e**3) / e.var() ** 1.5
        kurtosis = np.mean(e**4) / e.var() ** 2
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        k_squared = omnibus(n, skew, kurtosis)
        normality_tests = (
            jarque_bera,
            shown(math.exp(-jarque_bera / 2)),
            k_squared,
            shown(math.exp(-k_squared / 2)),
        )
        return (
            n,
            skew,
            kurtosis,
            *normality_tests,
            np.sum(np.diff(self.residuals) ** 2) / self.sse,
        )


def omnibus(n, skew, kurtosis):
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * beta - 2) - 1)
    scaled = y * math.sqrt((w * w - 1) / 2)
    z_skew = math.log(scaled + math.sqrt(scaled**2 + 1)) / math.sqrt(math.log(w))
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    moment3 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / moment3 * (2 / moment3 + math.sqrt(1 + 4 / moment3**2))
    z_kurtosis = (
        1 - 2 / (9 * a) - np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) * math.sqrt(4.5 * a)
    return z_skew**2 + z_kurtosis**2


def dummy_encode(values):
    """Return the sorted levels and an indicator column for each level except the first."""
    levels = sorted(set(values))
    return levels, [np.asarray(values) == level for level in levels[1:]]


def minimize_huber_loss(fit):
    """Return the threshold and minimum Huber loss, running IRLS well past convergence."""
    threshold = 1.345 / 0.6745 * np.median(np.abs(fit.residuals))
    abs_resid = np.abs(fit.residuals)
    for _ in range(3000):
        sqrt_w = np.sqrt(threshold / np.maximum(abs_resid, threshold))
        abs_resid = np.abs(
            fit.y
            - fit.design
            @ np.linalg.lstsq(fit.design * sqrt_w[:, None], fit.y * sqrt_w)[0]
        )
    return threshold, huber_loss(abs_resid, threshold)


def huber_loss(abs_resid, threshold):
    return np.sum(
        np.where(
            abs_resid <= threshold,
            abs_resid**2 / 2,
            threshold * (abs_resid - threshold / 2),
        )
    )


def ratio(a, b):
    """Return 200 * longest common subsequence length / combined length, using dynamic programming."""
    prev_row = [0] * (len(b) + 1)
    for char_a in a:
        row = [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[-1])
            )
        prev_row = row
    return Fraction(200 * prev_row[-1], max(len(a) + len(b), 1))


def weighted_ratio(a, b):
    def partial_ratio(x, y):
        x, y = sorted((x, y), key=len)
        substrings = [y[start : start + len(x)] for start in range(len(y))] + [
            y[:size] for size in range(1, len(x))
        ]
        return max(ratio(x, substring) for substring in substrings)

    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    ordered = [" ".join(sorted(name.split())) for name in (a, b)]
    shared = set(a.split()) & set(b.split())
    if length_ratio < Fraction(3, 2):
        forms = [
            " ".join(sorted(shared) + sorted(set(name.split()) - shared))
            for name in ("", a, b)
        ]
        return max(
            ratio(a, b),
            Fraction(95, 100)
            * max(ratio(*pair) for pair in [ordered, *combinations(forms, 2)]),
        )
    weight = Fraction(9 if length_ratio <= 8 else 6, 10)
    return max(
        ratio(a, b),
        weight * partial_ratio(a, b),
        Fraction(95, 100) * weight * (100 if shared else partial_ratio(*ordered)),
    )


def min_node_by_component(nodes, edges):
    min_node = {node: node for node in nodes}
    while any(min_node[a] != min_node[b] for a, b in edges):
        for a, b in edges:
            min_node[a] = min_node[b] = min(min_node[a], min_node[b])
    return min_node


def forward_select_terms(y, candidates, max_steps):
    """Yield (step, term, R²) for forward selection, fitting each remaining candidate with the selected terms."""
    selected = []
    current_r2 = 0.0
    centred = {name: values - np.mean(values) for name, values in candidates.items()}
    for step in range(1, max_steps + 1):
        r2_by_term = {}
        for name in centred.keys() - set(selected):
            design = np.column_stack(
                [np.ones(len(y)), *[centred[term] for term in (*selected, name)]]
            )
            r2_by_term[name] = 1 - np.var(
                y - design @ np.linalg.lstsq(design, y, rcond=1e-9)[0]
            ) / np.var(y)
        if max(r2_by_term.values()) - current_r2 <= 1e-6:
            return
        selected.append(
            min(
                name
                for name, r2 in r2_by_term.items()
                if r2 >= max(r2_by_term.values()) - 1e-9
            )
        )
        current_r2 = float(r2_by_term[selected[-1]])
        yield step, selected[-1], current_r2
