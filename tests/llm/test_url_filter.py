"""Compare URL rules and host reputations with pure Python references. All hosts and labels are synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from touchline.llm.jobs import URL_RULES, url_verdicts
from touchline.llm.url_filter import (
    beta_lower_bound,
    filter_pages,
    compute_host_reputations,
    classify_urls,
    build_rule_table,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "http://com",
    "http://EXAMPLE.com/en/x",
    "http://example.com/EN/x",
    "http://example.com/en",
    "http://notexample.com/en/x",
    "https://a.www.example.com/en/x?to=http://b.net/es/#top",
    "https://www.example.com?/en/",
    "https://example.com:8080/en/x",
    "https://İ.example.NET/fr/\n/x",
    "ftp://a..net/es/" + "x" * 200_000,
    "http://" + "a." * 50_000 + "net/fr/",
]


def place(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )


def find_longest_matching_rule(url, rules):
    host, path = place(url)
    parts = {rule: (rule.split("/")[0], rule[rule.index("/") :]) for rule in rules}
    matches = [
        rule
        for rule, (suffix, prefix) in parts.items()
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return max(matches, key=lambda rule: (len(rule), len(parts[rule][0])), default=None)


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"http://{host}/{i}", i < n_bad)
        for host, (n_pages, n_bad) in host_counts.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame(rows, "url string, is_bad boolean")


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def reference_rates(host_counts):
    """Compute hierarchically smoothed bad-page rates for hosts with three DNS labels, one level at a time."""
    n_pages, n_bad = (sum(counts) for counts in zip(*host_counts.values()))
    parents = {(): (1 + n_bad, 1 + n_pages - n_bad)}
    for depth in (1, 2, 3):
        totals, bad_counts = Counter(), Counter()
        for host, (n_pages, n_bad) in host_counts.items():
            key = tuple(host.split(".")[::-1][:depth])
            totals[key] += n_pages
            bad_counts[key] += n_bad
        means = {
            key: (parents[key[:-1]][0] - bad_counts[key])
            / (sum(parents[key[:-1]]) - totals[key])
            for key in totals
        }
        covariance = variance = 0
        for key, mean in means.items():
            if (n := totals[key]) > 1:
                residuals = (np.arange(n) < bad_counts[key]) - mean
                covariance += (
                    (n - 1)
                    / (n + 10)
                    * np.outer(residuals, residuals)[~np.eye(n, dtype=bool)].mean()
                )
                variance += (n - 1) / (n + 10) * mean * (1 - mean)
        max_strength = max(variance / covariance - 1, 2) if covariance > 0 else math.inf
        strengths = {
            key: min(max_strength, sum(parents[key[:-1]]) - totals[key])
            for key in totals
        }
        parents = {
            key: (
                strengths[key] * mean + bad_counts[key],
                strengths[key] * (1 - mean) + totals[key] - bad_counts[key],
            )
            for key, mean in means.items()
        }
    return {
        ".".join(key[::-1]): alpha / (alpha + beta)
        for key, (alpha, beta) in parents.items()
    }


def test_sample_pages_use_longest_matching_rule(spark, medium_dir):
    verdicts_df = url_verdicts(spark, medium_dir)
    expected = []
    for page in read_sample_rows(medium_dir, "pages"):
        rule = find_longest_matching_rule(page["url"], URL_RULES)
        expected.append(
            (page["page_id"], *place(page["url"]), rule, URL_RULES.get(rule, "allow"))
        )
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert (
        verdicts_df.select("host", "n_labelled")
        .distinct()
        .agg(F.sum("n_labelled"))
        .first()[0]
        > len(expected) / 4
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )


def test_handles_edge_case_urls_and_rules(spark, at_any_size):
    verdicts = {**URL_RULES, "b.c.org/": "allow", "c.org/ab": "block"}
    urls = [*EDGE_CASE_URLS, "http://b.c.org/abc", *["http://c.org/abc"] * 9]
    extra_rules_df = spark.sql(
        "VALUES ('NET', '/es/', 'allow'), (NULL, '/', 'block'), ('', '', 'block'), ('org', '/', NULL)"
    )
    pages_df = with_conflicting_columns(pages(spark, urls).withColumn("host", lit(1)))
    null_id_df = pages_df.where("page_id = 5").withColumn("page_id", lit(None))
    pages_df = pages_df.union(null_id_df).union(null_id_df)
    verdicts_df = classify_urls(
        pages_df,
        build_rule_table(spark, verdicts).union(extra_rules_df),
        make_outcomes_df(spark, {}),
    )
    rules = [find_longest_matching_rule(url, verdicts) for url in urls]
    expected = [
        (*place(url), rule, verdicts.get(rule, "allow"))
        for url, rule in zip(urls, rules)
    ]
    expected = [(page_id, *row) for page_id, row in enumerate(expected)] + [
        (None, *expected[5])
    ] * 2
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_reputations_match_reference_and_have_lower_error_than_raw_rates(
    spark, at_any_size
):
    rng, true_rates, host_counts = Random(3), {}, {}
    for suffix, suffix_rate in {"com": 0.1, "net": 0.2, "biz": 0.6}.items():
        for domain in range(8):
            domain_rate = rng.betavariate(8 * suffix_rate, 8 * (1 - suffix_rate))
            for i in range(6):
                host, n_pages = f"h{i}.d{domain}.{suffix}", rng.choice(
                    [0, 1, 2, 3, 5, 40]
                )
                true_rates[host] = rng.betavariate(
                    20 * domain_rate, 20 * (1 - domain_rate)
                )
                host_counts[host] = n_pages, sum(
                    rng.random() < true_rates[host] for _ in range(n_pages)
                )
    hosts_df = spark.createDataFrame([(host,) for host in host_counts], "host string")
    rates = dict(
        compute_host_reputations(hosts_df, make_outcomes_df(spark, host_counts))
        .select("host", "bad_share")
        .collect()
    )
    assert rates == pytest.approx(reference_rates(host_counts), rel=1e-6)
    raw_rates = {
        host: n_bad / n_pages
        for host, (n_pages, n_bad) in host_counts.items()
        if n_pages
    }
    errors = [
        sum((estimates[host] - true_rates[host]) ** 2 for host in raw_rates)
        for estimates in (rates, raw_rates)
    ]
    assert errors[0] < errors[1] / 2


def test_blocks_host_given_sufficient_host_or_domain_evidence(spark):
    host_counts = {f"h{i}.good{i % 5}.co.uk": (20, i % 3) for i in range(30)}
    host_counts |= {f"h{i}.spam.co.uk": (12, 11) for i in range(6)}
    host_counts |= {
        "unlucky.good0.co.uk": (1, 1),
        "hacked.good1.co.uk": (60, 58),
        "bad.github.io": (40, 40),
    }
    expected = {
        "new.spam.co.uk": ("spam.co.uk", "block"),
        "me@hacked.good1.co.uk.:80": ("good1.co.uk", "block"),
        "unlucky.good0.co.uk": ("good0.co.uk", "allow"),
        "www.unknown.co.uk": ("unknown.co.uk", "allow"),
        "bad.github.io": ("bad.github.io", "block"),
        "192.0.2.7": ("192.0.2.7", "allow"),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [f"http://{host}/" for host in expected])
    )
    invalid_df = spark.sql(
        "VALUES (NULL, true), ('no host', true), ('http://192.0.2.7/', NULL)"
    )
    labelled_df = make_outcomes_df(spark, host_counts).union(invalid_df)
    rules_df = build_rule_table(spark, {})
    verdicts = classify_urls(
        pages_df, rules_df, labelled_df.union(labelled_df)
    ).collect()
    assert {row.host: (row.domain, row.verdict) for row in verdicts} == expected
    assert {row.host: row.n_labelled for row in verdicts}["bad.github.io"] == 40
    allowed_df = filter_pages(pages_df.union(pages_df), rules_df, labelled_df)
    assert allowed_df.columns == pages_df.columns and sorted(
        row.page_id for row in allowed_df.collect()
    ) == [2, 2, 3, 3, 5, 5]


def test_beta_lower_bound_meets_confidence_level(spark):
    cases = [
        (alpha, beta)
        for alpha in (0.1, 1.0, 2.5, 30.0, 900.0)
        for beta in (0.1, 1.0, 4.0, 700.0)
    ]
    df = spark.createDataFrame(cases, "alpha double, beta double")
    for alpha, beta, bound in df.select(
        "*", beta_lower_bound(col("alpha"), col("beta"), 0.95)
    ).collect():
        x = (np.arange(20_000) + 0.5) / 20_000 * max(bound, 1e-300)
        log_norm = math.lgamma(alpha + beta) - math.lgamma(alpha) - math.lgamma(beta)
        cdf = (
            np.exp(
                log_norm + (alpha - 1) * np.log(x) + (beta - 1) * np.log1p(-x)
            ).mean()
            * bound
        )
        assert cdf < 0.055 and (cdf > 0.045 or min(alpha, beta) <= 1)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            pages(spark, []),
            build_rule_table(spark, URL_RULES),
            make_outcomes_df(spark, {}),
        ).count()
        == 0
    )
