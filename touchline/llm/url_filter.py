"""URL classification by allow and block rules, falling back to host reputation estimated from labelled pages.

A host with only a few labelled pages gives a noisy estimate. Its bad-page rate is therefore shrunk towards that of
its registered domain, the domain's towards its suffix's, and the suffix's towards the global rate. Each level has a
beta-binomial prior whose strength is estimated from the variance between its groups. Everything here is a
DataFrame expression, so no Python worker runs.
"""

from collections.abc import Collection, Mapping
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from touchline.functions.text import text_array
from touchline.operators.joins import skewed_lookup_join
from touchline.runtime import materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "site")

# Second-level labels of country-code TLDs (as in co.uk), and hosting providers that offer public subdomains.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
HOSTING_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "wordpress.com",
)
IP_ADDRESS_SUFFIX = "(address)"

# Minimum prior strength as a pseudo-count of pages, equal to that of a uniform prior.
MIN_PRIOR_STRENGTH = 2.0


class BlockingPolicy(NamedTuple):
    """Policy that blocks a host when its bad-page rate exceeds `bad_share` with the given `confidence`."""

    bad_share: float = 0.3
    confidence: float = 0.95
    public_suffixes: Collection[str] = HOSTING_SUFFIXES


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    policy: BlockingPolicy = BlockingPolicy(),
) -> DataFrame:
    """Return the `host`, `path`, matching `rule` and `verdict` for each (`page_id`, `url`) row.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains by path prefix. The longest
    rule takes precedence, with ties broken by the longer host and then by block over allow. If no rule matches, the
    verdict is "block" when the host's `bad_share_bound` exceeds the policy's `bad_share`. `outcomes` has the `url`
    and `is_bad` of labelled pages. See `compute_host_reputations` for the remaining output columns.

    A null URL, or one without "://", has an empty host and path, matches no rule and is treated as an unknown host.
    URLs are never truncated. Duplicate rows and null ids are preserved. A rule without a host or a verdict is
    ignored, and a null path matches all paths. Any input may be empty. Other columns are ignored.
    """
    parsed = materialize(
        pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
    )
    reputations = compute_host_reputations(parsed.select("host"), outcomes, policy)
    with_rules = skewed_lookup_join(
        parsed, match_rules(parsed.select("host", "path"), rules), ["host", "path"]
    )
    fallback_verdict = when(col("bad_share_bound") > policy.bad_share, BLOCK).otherwise(
        ALLOW
    )
    return skewed_lookup_join(with_rules, reputations, ["host"]).withColumn(
        "verdict", coalesce("verdict", fallback_verdict)
    )


def filter_pages(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    policy: BlockingPolicy = BlockingPolicy(),
) -> DataFrame:
    """Return the rows of `pages` whose `url` is allowed by `classify_urls`, preserving all columns and duplicates."""
    urls = (
        pages.select(coalesce("url", lit("")).alias("url"))
        .distinct()
        .withColumn("page_id", col("url"))
    )
    join_key, flag_col = (
        name + "_" * max(map(len, pages.columns)) for name in ("url", "blocked")
    )
    blocked = classify_urls(urls, rules, outcomes, policy).filter(
        col("verdict") == BLOCK
    )
    blocked = blocked.select(col("page_id").alias(join_key), lit(True).alias(flag_col))
    flagged = skewed_lookup_join(
        pages.withColumn(join_key, coalesce("url", lit(""))), blocked, [join_key]
    )
    return flagged.filter(isnull(flag_col)).drop(join_key, flag_col)


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a mapping of rules like "example.com/en/" to verdicts."""
    entries = arrays_zip(
        text_array(verdicts).alias("rule"),
        text_array(verdicts.values()).alias("verdict"),
    )
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(entries))
        .withColumn("host", substring_index("rule", "/", 1))
    )
    return rules.selectExpr(
        "host", "substring(rule, length(host) + 1) AS path", "verdict"
    )


def url_host(url_col: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first "://" up to "/", "?" or "#". Empty if there is none."""
    return _ascii_lower(coalesce(regexp_extract(url_col, "://([^/?#]*)", 1), lit("")))


def url_path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host up to "?" or "#". Empty if there is no host."""
    return coalesce(regexp_extract(url_col, "://[^/?#]*+([^?#]*)", 1), lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each distinct `host` and `path` with a match.

    For each of a URL's parent domains, this looks up the path lengths of that domain's rules and then joins on path
    prefixes of only those lengths. Both are equi-joins, so even millions of rules cost no more than a shuffle.
    """
    rule_keys = _ascii_lower(col("host")).alias("parent"), coalesce(
        "path", lit("")
    ).alias("prefix")
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).groupBy(*rule_keys)
    rules = materialize(rules.agg(F.max("verdict").alias("verdict")))
    max_labels = rules.agg(F.max(size(split("parent", r"\.")))).first()[0] or 1
    prefix_lengths = rules.groupBy("parent").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    parents = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    candidates = skewed_lookup_join(
        urls.distinct().withColumn("parent", explode(parents)),
        prefix_lengths,
        ["parent"],
        "inner",
    )
    candidates = candidates.withColumn(
        "prefix",
        explode(expr("array_distinct(transform(lengths, n -> left(path, n)))")),
    )
    matches = skewed_lookup_join(
        candidates.drop("lengths"), rules, ["parent", "prefix"], "inner"
    )
    rule = concat("parent", "prefix")
    precedence = struct(length(rule), length("parent"), rule.alias("rule"), "verdict")
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def compute_host_reputations(
    hosts: DataFrame, outcomes: DataFrame, policy: BlockingPolicy = BlockingPolicy()
) -> DataFrame:
    """Compute the posterior bad-page rate of each distinct `host` in `hosts` or `outcomes`.

    Returns its registered `domain` and `suffix`, the page counts `n_labelled` and `n_bad`, the posterior mean
    `bad_share` and its lower bound `bad_share_bound` at the policy's confidence. Hosts that differ only by user name,
    port or trailing dot share one reputation. A host without labelled pages inherits its domain's. Outcomes without
    a host or a label are ignored. Outcomes are deduplicated by URL, and a URL is bad if any of its labels is bad.
    """
    labelled = (
        outcomes.filter(isnotnull("is_bad"))
        .groupBy("url")
        .agg(F.max("is_bad").cast("long").alias("bad"))
    )
    labelled = labelled.select(
        url_host().alias("host"), lit(1).alias("pages"), "bad"
    ).filter("host <> ''")
    unlabelled = hosts.select(coalesce("host", lit("")), lit(0), lit(0))
    host_counts = labelled.union(unlabelled).groupBy("host").agg(*_tallies())
    host_counts = materialize(_with_domain_levels(host_counts, policy.public_suffixes))

    n_pages, n_bad = (count or 0 for count in host_counts.agg(*_tallies()).first())
    posteriors = None
    for depth in range(len(LEVELS)):
        groups = host_counts.groupBy(*LEVELS[: depth + 1]).agg(*_tallies())
        if posteriors is None:
            groups = groups.withColumns(
                {"alpha": lit(1.0 + n_bad), "beta": lit(1.0 + n_pages - n_bad)}
            )
        else:
            groups = skewed_lookup_join(
                groups, posteriors.drop("pages", "bad"), LEVELS[:depth]
            )
        posteriors = _apply_shrinkage(materialize(groups))

    alpha, beta = col("alpha"), col("beta")
    return skewed_lookup_join(
        host_counts.drop("pages", "bad"), posteriors, LEVELS
    ).select(
        "host",
        "domain",
        "suffix",
        col("pages").alias("n_labelled"),
        col("bad").alias("n_bad"),
        (alpha / (alpha + beta)).alias("bad_share"),
        beta_lower_bound(alpha, beta, policy.confidence).alias("bad_share_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound using the cube-root formula of Paulson (1942).

    The formula breaks down for `alpha` < 1 or `beta` < 1/4, where a conservative underestimate is returned.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError(
            f"The confidence must be at least 0.5 and under 1, not {confidence}"
        )
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.25))
    a = 1 / (9 * greatest(alpha, lit(1.0)))
    b = 1 / (9 * beta)
    numerator = greatest((1 - a) ** 2 - z * z * a, lit(0.0))
    odds = (
        alpha
        * (numerator / ((1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * numerator)))
        ** 3
    )
    return when(alpha < 1, 0.0).otherwise(odds / (odds + beta))


def _apply_shrinkage(groups: DataFrame) -> DataFrame:
    """Replace the parent posterior in each group's `alpha` and `beta` with the group's own posterior.

    The prior mean is the parent's mean excluding the group's own pages, to avoid double counting. Two pages in a
    group have covariance mean * (1 - mean) / (strength + 1), which gives the strength by the method of moments. Each
    group with at least two pages has a weight below 1 in that estimate, so a very large host cannot dominate the
    prior. The prior strength is capped at the effective sample size of its mean.
    """
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    sample_size = col("alpha") + col("beta") - pages
    mean = (col("alpha") - bad) / sample_size
    cross_products = (
        bad * (bad - 1)
        - 2 * mean * bad * (pages - 1)
        + mean * mean * pages * (pages - 1)
    )
    covariance = cross_products / (pages * (pages - 1))
    weight = (pages - 1) / (pages + 10)
    correlation_expr = try_divide(
        F.sum(weight * covariance), F.sum(weight * mean * (1 - mean))
    )
    # Round away floating-point differences caused by summation order, so reruns are reproducible.
    correlation = round(
        groups.filter(pages > 1).agg(correlation_expr).first()[0] or 0.0, 9
    )
    strength = (
        least(sample_size, lit(max(1 / correlation - 1, MIN_PRIOR_STRENGTH)))
        if correlation > 0
        else sample_size
    )
    return groups.withColumns(
        {"alpha": strength * mean + bad, "beta": strength * (1 - mean) + pages - bad}
    )


def _with_domain_levels(
    hosts: DataFrame, public_suffixes: Collection[str]
) -> DataFrame:
    """Add each host's `site` (normalized hostname), public `suffix` and registered `domain`."""
    hosts = hosts.withColumn(
        "site", regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    )
    n_labels = when(
        col("site").rlike(rf"(\A|\.)({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z"), 2
    ).otherwise(1)
    for count in sorted({suffix.count(".") + 1 for suffix in public_suffixes} - {1}):
        n_labels = when(
            substring_index("site", ".", -count).isin(list(public_suffixes)), count
        ).otherwise(n_labels)
    is_ip_address = col("site").rlike(r"\A(\[|[0-9.]+\z)")
    levels = {
        "suffix": when(is_ip_address, IP_ADDRESS_SUFFIX).otherwise(
            expr("substring_index(site, '.', -labels)")
        ),
        "domain": when(is_ip_address, col("site")).otherwise(
            expr("substring_index(site, '.', -labels - 1)")
        ),
    }
    return hosts.withColumn("labels", n_labels).withColumns(levels).drop("labels")


def _tallies() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("pages", "bad")]


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
