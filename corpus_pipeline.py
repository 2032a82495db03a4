"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous stage's full output.

Every stage processes texts without truncation and preserves all input columns, including extra ones. Empty input
produces empty output. Only the second stage removes duplicate rows; the others treat a duplicate like the original.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import decontaminate
from touchline.llm.jobs import read_table, build_bootstrap_scanner, build_weighted_mix
from touchline.llm.language_id import drop_rejected, fit_language_model
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.runtime import resolve_output_folder
from touchline.sources.catalog import fingerprints
from touchline.sources.stored import ParquetTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language, or whose text is null or contains no letters.

    A tie between two languages or a null `lang` does not cause a document to be dropped.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster and one row per id.

    The five-word shingle similarity threshold of 0.8 is inclusive. Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing any benchmark item from `sf_dir`, regardless of id. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text, including candidates at probability 0.5. Preserves all rows and null texts."""
    return build_bootstrap_scanner(docs).redact(docs, path="source")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, numbering copies in `copy` (`copy_` if that column exists).

    Texts with no words are dropped. Null counts as its own source, and rows tied in sampling are selected together.
    """
    return build_weighted_mix(docs).apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written under its stage name and read back.

    A rerun with the same `output_dir` skips stages that already completed on the same input.
    """
    output_root = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    input_paths = {
        name: f"{sf_dir.rstrip('/')}/{name}.parquet"
        for name in ("documents", "benchmark")
    }
    docs = read_table(spark, sf_dir, "documents")
    lineage = str(fingerprints(spark, input_paths))
    for name, stage in STAGES:
        table = ParquetTable(spark, output_root, name)
        lineage = f"{lineage} > {name}"
        if not table.exists() or table.current().label != lineage:
            table.write(stage(spark, docs, sf_dir), lineage)
        docs = table.read()
    return docs
