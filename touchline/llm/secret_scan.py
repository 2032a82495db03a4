"""Detect secrets in text using high-recall patterns and a random forest that filters out false positives."""

from collections.abc import Iterator
from itertools import islice
from random import Random
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    inline,
    length,
    lit,
    size,
    substring,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from touchline.llm.batches import Batches, text_or_empty
from touchline.llm.forest import Forest, train_forest
from touchline.llm.lexicon import count_units, select_frequent_units
from touchline.llm.secret_candidates import (
    CANDIDATE_PREFILTER_PATTERN,
    FeatureExtractor,
    find_candidates,
)
from touchline.llm.secret_examples import generate_labelled_example
from touchline.llm.words import split_words
from touchline.runtime import materialize_iteration_state

REDACTION = "[REDACTED]"
FINDING_COLUMNS = ("kind", "value", "before", "after", "path")

_LABELLED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in FINDING_COLUMNS]
).add("is_secret", "boolean")
_SCORED_SCHEMA = StructType(
    [
        StructField("start", IntegerType()),
        StructField("stop", IntegerType()),
        *_LABELLED_SCHEMA,
    ]
).add("probability", "double")
_TRAINING_TASKS = 4
_SCORING_BATCH_SIZE = 4096
_FILLER_WORDS = (
    "the with from this that then about server request window before number".split()
)


def build_corpus_dictionary(documents: DataFrame, max_words: int = 50_000) -> list[str]:
    """Return the alphabetic words among the corpus's `max_words` most frequent. Real secrets contain few of them."""
    frequent_words = select_frequent_units(
        materialize_iteration_state(count_units(documents, split_words)), max_words
    )
    return sorted(
        frequent_words.where(col("unit").rlike(r"^\p{L}+$"))
        .select("unit")
        .toArrow()["unit"]
        .to_pylist()
    )


def generate_synthetic_findings(
    spark: SparkSession, dictionary: list[str], num_lines: int = 30_000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings from synthetic lines padded with dictionary words. Add reviewed ones when available."""
    vocabulary = dictionary + _FILLER_WORDS
    arrow_schema = to_arrow_schema(_LABELLED_SCHEMA)

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                {**candidate._asdict(), "path": path, "is_secret": is_secret}
                for line_id in batch["id"].to_pylist()
                for candidate, path, is_secret in generate_labelled_example(
                    Random(f"{seed}:{line_id}"), vocabulary
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Materialize, because generating rows and extracting features in one task would leave a second Python worker running.
    return materialize_iteration_state(
        spark.range(num_lines, numPartitions=_TRAINING_TASKS).mapInArrow(
            generate_batches, _LABELLED_SCHEMA
        )
    )


class SecretScanner(NamedTuple):
    """A trained random forest and the dictionary used to compute its features.

    Its methods read `text` and an optional path column, and scan each text in full without a shuffle.
    Null or empty text produces no findings, and a null path is treated as empty. Duplicate rows and null ids
    get no special handling, and empty input produces no rows.
    """

    forest: Forest
    dictionary: list[str]
    threshold: float = 0.5

    def scan(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return each candidate's `doc_id`, `start` and `stop` code point offsets, `probability` and `is_secret`.

        Rows also include FINDING_COLUMNS so that reviewed findings can be used for retraining. This means the
        output contains the secrets in plaintext. Other columns of `documents` are ignored.
        """
        return documents.select("doc_id", inline(self._findings(path)))

    def redact(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return all rows with each detected secret in `text` replaced by REDACTION.

        `n_chars`, if present, is adjusted by the change in text length. Other columns are unchanged.
        """
        temp_col = "secrets" + "_" * max(map(len, documents.columns))
        scanned = documents.withColumn(
            temp_col,
            F.filter(self._findings(path), lambda finding: finding["is_secret"]),
        )
        clean_starts = array_prepend(col(temp_col)["stop"], 0)
        clean_stops = array_append(col(temp_col)["start"], length("text"))
        clean_parts = zip_with(
            clean_starts,
            clean_stops,
            lambda start, stop: substring("text", start + 1, stop - start),
        )
        redacted = when(
            size(temp_col) > 0, array_join(clean_parts, REDACTION)
        ).otherwise(col("text"))
        scanned = scanned.withColumn(temp_col, redacted)
        if "n_chars" in documents.columns:
            scanned = scanned.withColumn(
                "n_chars",
                col("n_chars") + zeroifnull(length(temp_col) - length("text")),
            )
        return scanned.withColumn("text", col(temp_col)).drop(temp_col)

    def _findings(self, path: str | None) -> Column:
        arrow_type = to_arrow_type(ArrayType(_SCORED_SCHEMA))

        @arrow_udf(ArrayType(_SCORED_SCHEMA))
        def scan_texts(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            extractor = FeatureExtractor(self.dictionary)
            for texts, paths in batches:
                yield pa.array(self._judge(texts, paths, extractor), arrow_type)

        return scan_texts(text_or_empty(), text_or_empty(path) if path else lit(""))

    def _judge(
        self, texts: pa.Array, paths: pa.Array, extractor: FeatureExtractor
    ) -> list[list[dict[str, Any]]]:
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE_PREFILTER_PATTERN)
        ).to_pylist()
        candidates = (
            (index, candidate, paths[index].as_py())
            for index in row_indices
            for candidate in find_candidates(texts[index].as_py())
        )
        findings = [[] for _ in range(len(texts))]
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            features = np.array(
                [
                    extractor(
                        candidate.kind,
                        candidate.value,
                        candidate.before,
                        candidate.after,
                        path,
                    )
                    for _, candidate, path in batch
                ]
            )
            for (index, candidate, path), probability in zip(
                batch, self.forest.probabilities(features).tolist()
            ):
                prediction = {
                    "path": path,
                    "is_secret": probability >= self.threshold,
                    "probability": probability,
                }
                findings[index].append(candidate._asdict() | prediction)
        return findings


def extract_finding_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Compute `features` from FINDING_COLUMNS and `label` from `is_secret`, skipping unlabelled findings."""

    def extract_features(batches: Batches) -> Batches:
        extractor = FeatureExtractor(dictionary)
        for batch in batches:
            features = map(
                extractor, *[batch[name].to_pylist() for name in FINDING_COLUMNS]
            )
            yield pa.record_batch(
                {
                    "features": pa.array(features, pa.list_(pa.float64())),
                    "label": batch["is_secret"],
                }
            )

    labelled = findings.where("is_secret IS NOT NULL").select(
        *map(text_or_empty, FINDING_COLUMNS), "is_secret"
    )
    return labelled.mapInArrow(
        extract_features, "features array<double>, label boolean"
    )


def fit_scanner(
    findings: DataFrame,
    dictionary: list[str],
    max_findings: int = 100_000,
    trees: int = 40,
    depth: int = 14,
) -> SecretScanner:
    """Train a scanner on a hash-based sample of at most `max_findings` labelled findings.

    Null text fields are treated as empty and unlabelled rows are skipped. Raises ValueError if no rows remain.
    """
    sample = (
        extract_finding_features(findings, dictionary)
        .orderBy(xxhash64("features"), "label")
        .limit(max_findings)
    )
    sample = materialize_iteration_state(sample)
    if sample.isEmpty():
        raise ValueError("A scanner needs labelled findings to learn from")
    model = train_forest(sample.repartition(_TRAINING_TASKS), trees, depth, seed=0)
    return SecretScanner(Forest.of(findings.sparkSession, model), dictionary)
