"""Tests for secret scanning. All credentials are fake and grant no access."""

import re
import string
import sysconfig
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, count, count_if, lit

from tests.llm.corpus import documents, make_edge_case_documents, read_sample_rows
from touchline.llm.forest import Forest, train_forest
from touchline.llm.jobs import read_table, build_bootstrap_scanner
from touchline.llm.secret_candidates import CANDIDATE_PREFILTER_PATTERN, find_candidates
from touchline.llm.secret_scan import (
    REDACTION,
    extract_finding_features,
    fit_scanner,
    generate_synthetic_findings,
)

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def drawn(alphabet, length, seed=0):
    return "".join(Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark, medium_dir):
    return build_bootstrap_scanner(read_table(spark, medium_dir, "documents"))


def collect_secrets(spark, scanner, texts, **options):
    rows = (
        scanner.scan(documents(spark, texts, **options), "source")
        .filter("is_secret")
        .collect()
    )
    return {row.doc_id: texts[row.doc_id][row.start : row.stop] for row in rows}


@given(
    st.lists(
        st.sampled_from(["abcdefgh", "X", "7", "=", ":", "//", "@", '"', " ", "-", "é"])
    ).map("".join)
)
def test_prefilter_has_no_false_negatives(text):
    assert re.search(CANDIDATE_PREFILTER_PATTERN, text) or not list(
        find_candidates(text)
    )


def test_forest_probabilities_match_mllib(spark):
    points = np.random.default_rng(0).random((300, 4))
    rows = [
        (point.tolist(), bool(point[0] + point[1] * point[2] > 0.7)) for point in points
    ]
    train_df = spark.createDataFrame(rows, "features array<double>, label boolean")
    model = train_forest(train_df, trees=5, depth=3, seed=0)
    expected = [model.predictProbability(Vectors.dense(point))[1] for point in points]
    assert Forest.of(spark, model).probabilities(points) == pytest.approx(expected)


def test_precision_and_recall_on_held_out_findings(spark, scanner):
    findings_df = generate_synthetic_findings(spark, scanner.dictionary, 3000, seed=1)
    held_out = extract_finding_features(findings_df, scanner.dictionary).collect()
    labels = np.array([row.label for row in held_out])
    predictions = (
        scanner.forest.probabilities(np.array([row.features for row in held_out]))
        >= scanner.threshold
    )
    assert (
        predictions[labels].mean() > 0.98
        and labels[predictions].mean() > 0.98 > 0.7 > labels.mean()
    )


def test_context_distinguishes_secrets_from_similar_strings(spark, scanner):
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{drawn(MIXED, 64)}\n-----END RSA PRIVATE KEY-----"
    secrets = {
        'so token = "{}" then': drawn(HEX, 40),
        "and password={} too": drawn(HEX, 18),
        "use {} today": "AKIA" + drawn(string.ascii_uppercase, 16),
        "export GITHUB_TOKEN={}": "ghp_" + drawn(MIXED, 36),
        "url=mysql://admin:{}@example.com/db": drawn(MIXED, 12),
        "https://example.com/?page=2&api_key={}&x=1": drawn(MIXED, 32),
        "AWS_SECRET_ACCESS_KEY={}": drawn(MIXED + "/+", 40),
        "the file\n{}\nends": pem_block,
    }
    negatives = [
        f"fixed in commit {drawn(HEX, 40)}",
        f'sha256 = "{drawn(HEX, 64)}"',
        'api_key = "YOUR_API_KEY_HERE"',
        "password=${DB_PASSWORD}",
        f"password: {'*' * 12}",
        f'token = "{REDACTION}"',
        f"order {drawn(string.digits, 16)} shipped",
    ]
    texts = [template.format(value) for template, value in secrets.items()]
    assert collect_secrets(spark, scanner, texts + negatives) == dict(
        enumerate(secrets.values())
    )


def test_precision_and_recall_on_hand_labelled_lines(spark, scanner):
    positives = [
        "mysql://root:Password123@db/x",
        "password: hunter2secret",
        "DB_PASSWORD=correcthorsebatterystaple",
        'conn = connect(host="db", user="app", password="Tr0ub4dor&3")',
        "spring.datasource.password=Wint3r!sC0ming",
        "export PGPASSWORD=marmalade1987",
        "redis://:fl4mingo77@cache:6379/0",
        '{"username": "kim", "passwd": "Blueberry#42"}',
        "smtp_pass = 'ilovemycat2019'",
        "Server=sql1;User Id=sa;Pwd=Zx9!kLm2q;",
        "  MYSQL_ROOT_PASSWORD: s3cr3tP4ss",
        f"SECRET_KEY = '{drawn(MIXED, 50)}'",
        f'curl -H "Authorization: Bearer {drawn(MIXED, 40, 1)}"',
        f"stripe.api_key = 'sk_live_{drawn(MIXED, 24)}'",
        f"client_secret: {drawn(HEX, 32)}",
        f"//registry.example.com/:_authToken=npm_{drawn(MIXED, 36)}",
    ]
    negatives = [
        "rows.sort(key=operator.itemgetter(1))",
        "password = getpass.getpass()",
        "login(user=user, password=password)",
        "token = self.tokens[position]",
        "Password: required",
        "Forgot your password: contact the help desk",
        "0x00f5: 0x00e4,  # LATIN SMALL LETTER",
        "'el_gr': 'el_GR.ISO8859-15',",
        'primary_key = "customer_number"',
        "password_file=/etc/app/pass.txt",
        "color: #ff8800; font-family: Helvetica",
        "Content-Type: application/x-www-form-urlencoded",
        "released on 2024-03-05T10:15:00Z, version=3.12.4rc1",
        "class AbstractSingletonProxyFactoryBean2:",
        "https://example.com/watch?v=dQx4w7WgXkQ&t=10",
        "postgres://user:password@localhost/db",
    ]
    flagged = set(collect_secrets(spark, scanner, positives + negatives))
    correct = flagged & set(range(len(positives)))
    assert (
        {0, 1, 2} <= correct
        and len(correct) >= 0.9 * len(positives)
        and len(correct) >= 0.9 * len(flagged)
    )


def test_false_positive_rate_is_low_on_stdlib_code(spark, scanner):
    stdlib = Path(sysconfig.get_path("stdlib"))
    files = [
        file
        for name in ("", "email", "encodings", "http", "urllib")
        for file in (stdlib / name).glob("*.py")
    ]
    findings_df = scanner.scan(
        documents(spark, [file.read_text(encoding="utf-8") for file in files])
    )
    n_candidates, n_flagged = findings_df.agg(count("*"), count_if("is_secret")).first()
    assert n_candidates > 10_000 and n_flagged < n_candidates / 1000


def test_redacts_only_secret_tokens_in_sample_corpus(spark, scanner, medium_dir):
    expected = [
        re.sub(r'(?i)(?<=token = ")[0-9a-f]{40}', REDACTION, row["text"])
        for row in read_sample_rows(medium_dir)
    ]
    redacted = sorted(
        scanner.redact(read_table(spark, medium_dir, "documents"), "source").collect()
    )
    assert [(row.text, row.n_chars) for row in redacted] == [
        (text, len(text)) for text in expected
    ]


def test_scanner_learns_path_features_from_labelled_findings(spark, scanner):
    texts = [f"token={drawn(HEX, 32, seed)}" for seed in range(120)]
    paths = ["tests/data", "prod/.env"] * 60
    findings_df = scanner.scan(
        documents(spark, texts[:100], source=paths[:100]), "source"
    )
    retrained = fit_scanner(
        findings_df.withColumn("is_secret", col("path") == "prod/.env"),
        [],
        trees=15,
        depth=4,
    )
    assert sorted(
        collect_secrets(spark, retrained, texts[100:], source=paths[100:])
    ) == list(range(1, 20, 2))
    with pytest.raises(ValueError, match="labelled"):
        fit_scanner(findings_df.withColumn("is_secret", lit(None).cast("boolean")), [])


def test_handles_edge_case_rows(spark, scanner):
    df = make_edge_case_documents(spark)
    assert scanner.redact(df, "source").collect() == df.collect()
    prefix = "😀 word " * 100_000
    secret = drawn(HEX, 32)
    duplicates_df = documents(
        spark,
        [f"{prefix}token={secret} é secret={secret}"] * 2,
        ids=[None, None],
        source=None,
    )
    redacted = [row.text for row in scanner.redact(duplicates_df, "source").collect()]
    assert redacted == [f"{prefix}token={REDACTION} é secret={REDACTION}"] * 2
    assert (
        scanner.scan(duplicates_df).count() == 4
        and scanner.scan(documents(spark, [])).collect() == []
    )
