"""Tests for license detection. All files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import make_edge_case_documents
from touchline.llm.license_scan import scan_licenses
from touchline.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    read_templates,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    return sorted(scan_licenses(df, **options).collect())


@cache
def terms(text):
    words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower().replace(".0", ""))
    return Counter(words + [" ".join(pair) for pair in zip(words, words[1:])])


def unit_vector(text):
    n_licenses = len(dict(TEMPLATES))
    doc_freq = Counter(
        term
        for _, term in {
            (name, term) for name, template in TEMPLATES for term in terms(template)
        }
    )
    weights = {
        t: (1 + math.log(n)) * (1 + math.log((1 + n_licenses) / (1 + doc_freq[t])))
        for t, n in terms(text).items()
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def test_detects_every_template_in_wrapped_comment(spark):
    comments = [textwrap.indent(textwrap.fill(text, 70), "# ") for _, text in TEMPLATES]
    notice = "# Copyright Some Body. All rights reserved."
    files = [
        ("main.py", f"{notice}\n#\n{comment}\n\nimport this") for comment in comments
    ]
    assert [row.license for row in scan(spark, files)] == [
        name for name, _ in TEMPLATES
    ]


def test_cosine_similarity_matches_reference(spark):
    texts = [
        "Our code is licensed under the Apache License, Version 2.0",
        "You need a license to park at MIT",
    ]
    templates = [(name, unit_vector(template)) for name, template in TEMPLATES]
    rows = scan(spark, [("a", text) for text in texts], min_cosine=0.0)
    for row, text in zip(rows, texts):
        vector = unit_vector(text)
        cosines = [
            sum(weight * other.get(term, 0) for term, weight in vector.items())
            for _, other in templates
        ]
        assert row.cosine == pytest.approx(max(cosines))
    assert rows[0].license == "Apache-2.0" and rows[0].cosine > 0.6 > rows[1].cosine


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence texts"
)
def test_system_license_files_match_correct_license_or_none(spark):
    texts = read_templates(str(SYSTEM_LICENSES))
    files = [(f"{name}/LICENSE", text) for name, text in texts]
    names = [name for name, _ in texts]
    expected = [
        {"BSD": "BSD-3-Clause", "Artistic": None}.get(
            name, re.sub(r"(-\d)$", r"\1.0", name)
        )
        for name in names
    ]
    assert [row.license for row in scan(spark, files)] == expected
    untitled_files = [(path, text[200:]) for path, text in files]
    full_templates = [
        (f"text-{chr(97 + i) * 9}", text) for i, (_, text) in enumerate(texts)
    ]
    assert [
        row.license for row in scan(spark, untitled_files, templates=full_templates)
    ] == list(dict(full_templates))


def test_statement_match_requires_license_name_version_and_margin(spark):
    statements = {
        "Photos are licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Photos are licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under CC BY-NC-SA 2.5.": None,
        "This work is licensed under the Imaginary Public License, version 2.0.": None,
        "Licensed under the MIT License or licensed under the ISC License.": None,
    }
    assert [
        row.license for row in scan(spark, [("a.txt", text) for text in statements])
    ] == list(statements.values())


def test_custom_template_matches_without_license_keyword(spark):
    templates = [
        ("Beerware", "If we meet some day, you can buy me a beer in return."),
        ("MIT", MIT),
    ]
    rows = scan(
        spark,
        [("a.c", "/* If we meet some day you can buy me a beer in return */")],
        templates=templates,
    )
    assert rows[0].license == "Beerware"


def test_file_inherits_from_nearest_license_file(spark, at_any_size):
    files = {
        ("app/LICENSE", MIT): ("MIT", "own", None),
        ("app/main.py", "print()"): ("MIT", "inherited", "app/LICENSE"),
        ("./app//a/b/deep.py", None): ("MIT", "inherited", "app/LICENSE"),
        ("app/a/own.py", f"{'filler text. ' * 5000}{GPL} More."): (
            "GPL-3.0",
            "own",
            None,
        ),
        ("app/src/license_check.py", "pass"): ("MIT", "inherited", "app/LICENSE"),
        ("app/src/other.py", "pass"): ("MIT", "inherited", "app/LICENSE"),
        ("app/lib/COPYING.txt", GPL): ("GPL-3.0", "own", None),
        ("app/lib/x/y.c", ""): ("GPL-3.0", "inherited", "app/lib/COPYING.txt"),
        ("app/odd/LICENSE.md", "Ask us first."): (None, "none", "app/odd/LICENSE.md"),
        ("app/odd/z.c", "int z;"): (None, "none", "app/odd/LICENSE.md"),
        ("application/main.py", "A poetic license is no licence."): (
            None,
            "none",
            None,
        ),
        (None, "All rights reserved."): (ALL_RIGHTS_RESERVED, "own", None),
        (None, "nothing"): (None, "none", None),
    }
    assert [
        (row.license, row.origin, row.license_file) for row in scan(spark, files)
    ] == list(files.values())


def test_tie_between_root_license_files_is_broken_by_path(spark):
    rows = scan(
        spark,
        [("LICENSE-B", MIT), ("LICENSE-A", MIT), ("LICENSE", None), ("a/b", "text")],
    )
    assert (rows[3].license, rows[3].license_file) == ("MIT", "LICENSE-A")


def test_handles_edge_case_rows_and_empty_input(spark):
    df = make_edge_case_documents(spark).withColumn("path", col("source"))
    rows = scan_licenses(df).collect()
    assert Counter((row.doc_id, row.origin) for row in rows) == Counter(
        (row.doc_id, "none") for row in df.collect()
    )
    assert scan(spark, []) == []
