"""Tests for the corpus pipeline. The injected documents, including the credential in one of them, are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from touchline.llm.jobs import read_table
from touchline.llm.secret_scan import REDACTION
from touchline.sources.stored import ParquetTable


def run_and_collect_stages(spark, docs, sample_dir, folder):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    docs.write.parquet(f"{folder}/documents.parquet")
    read_table(spark, sample_dir, "benchmark").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    stage_dfs = {
        name: ParquetTable(spark, f"{folder}/out", name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.dtypes == docs.dtypes for df in stage_dfs.values())
    return {
        name: df.collect() for name, df in {**stage_dfs, "source_mix": result}.items()
    }


def test_each_stage_handles_its_injected_document(spark, small_dir, tmp_path):
    rng = Random(9)
    sample_df = read_table(spark, small_dir, "documents")
    en_words = re.findall(
        "[a-z]{2,9}",
        " ".join(
            row["text"] for row in read_sample_rows(small_dir) if row["lang"] == "en"
        ),
    )
    clean, leak_prefix, secret_prefix = (
        " ".join(rng.choices(en_words, k=200)) for _ in range(3)
    )
    injected = {
        1000: clean,
        1001: generate_text(rng, 200, "жу ши ка"),
        1002: f"{clean} again",
        1003: f"{leak_prefix} {read_sample_rows(small_dir, 'benchmark')[0]['text']}",
        1004: f"{secret_prefix} password={rng.randbytes(9).hex()}",
    }
    injected_df = documents(spark, list(injected.values()), list(injected), lang=None)
    stages = run_and_collect_stages(
        spark, sample_df.union(injected_df), small_dir, tmp_path
    )

    texts = {
        name: {row.doc_id: row.text for row in rows} for name, rows in stages.items()
    }
    assert texts["language_id"].keys() == {*range(200), 1000, 1002, 1003, 1004}
    assert texts["near_dedup"].keys() & injected.keys() == {1000, 1003, 1004}
    assert texts["decontamination"].keys() & injected.keys() == {1000, 1004}
    assert (
        texts["secret_scan"].keys() == texts["decontamination"].keys()
        and len(texts["secret_scan"]) > 160
    )
    assert (texts["secret_scan"][1000], texts["secret_scan"][1004]) == (
        clean,
        f"{secret_prefix} password={REDACTION}",
    )
    assert texts["source_mix"].items() < texts["secret_scan"].items()
    assert {row.copy for row in stages["source_mix"]} == {1, 2, 3}


def test_all_stages_handle_edge_case_rows(spark, small_dir, tmp_path):
    stages = run_and_collect_stages(
        spark, make_edge_case_documents(spark), small_dir, tmp_path
    )
    assert sorted(
        row.doc_id for row in stages["secret_scan"] if row.doc_id is not None
    ) == [4, 5, 6, 7, 8, 9]


def test_empty_input_produces_empty_output(spark, small_dir, tmp_path):
    assert not any(
        run_and_collect_stages(
            spark, documents(spark, []), small_dir, tmp_path
        ).values()
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    def make_stage(condition):
        return lambda _, docs, __: docs.filter(condition)

    failing_stage = make_stage(raise_error("stopped").isNull())
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_stage("doc_id < 5")), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_stage("doc_id > 1"))],
    )
    assert corpus_pipeline.run(spark, small_dir, str(tmp_path)).count() == 3
