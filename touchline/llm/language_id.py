"""Language identification using a nearest-centroid classifier with multiple centroids per language."""

import math
import sys
import unicodedata
import zlib
from collections import defaultdict
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from touchline.llm.batches import Batches, slice_batches, text_or_empty
from touchline.llm.frames import sum_by_slot
from touchline.runtime import prepare_lookup_table, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500
TEXTS_PER_CENTROID = 25
# IDF smoothing term: n-grams that occur in less than this fraction of texts gain little extra weight.
RARE_SHARE = 0.001
_CLUSTERING_STEPS = 50
_SEPARATOR, _MARK, _LETTER = range(3)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class NgramHasher:
    """Hashes the 1-, 2- and 3-grams of a text's lowercased letters and word boundaries into 2 ** `bits` slots."""

    def __init__(self, bits: int):
        self.bits, self.slots = bits, 1 << bits
        categories = "".join(
            unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
        )
        categories = np.frombuffer(categories.encode(), "S1")
        char_classes = np.select(
            [categories == b"L", categories == b"M"], [_LETTER, _MARK]
        ).astype(np.uint8)
        self._packed_kinds = zlib.compress(char_classes)

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Character class of each code point. The table is about 1 MB, so tasks decompress it lazily."""
        return np.frombuffer(zlib.decompress(self._packed_kinds), np.uint8)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the non-empty hash slots, their n-gram counts, and the number of letters in the text."""
        codes = np.frombuffer(
            f" {unicodedata.normalize('NFC', text).lower()} ".encode("utf-32-le"),
            np.uint32,
        )
        char_classes = self._kinds.take(codes)
        in_word = char_classes != _SEPARATOR
        prev_in_word = np.append(True, in_word[:-1])
        codes = (codes * in_word + np.uint32(1))[in_word | prev_in_word]

        hashes = [codes * np.uint32(0x9E3779B1)]
        for length in (1, 2):
            prefixes = hashes[-1][:-1]
            hashes.append(
                ((prefixes ^ (prefixes >> np.uint32(15))) + codes[length:])
                * np.uint32(0x85EBCA6B)
            )
        counts = np.bincount(np.concatenate(hashes) >> np.uint32(32 - self.bits))
        slots = np.flatnonzero(counts > 0)
        return slots, counts[slots], int(np.count_nonzero(char_classes == _LETTER))

    def vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Like `count`, but return L2-normalized sublinear TF-IDF weights instead of counts."""
        slots, counts, num_letters = self.count(text)
        weights = (1 + np.log(counts.astype(np.float32))) * idf[slots]
        return slots, weights / np.sqrt(weights @ weights), num_letters


class LanguageModel(NamedTuple):
    """A centroid matrix (one column per centroid), each centroid's language, and per-language similarity baselines."""

    ngrams: NgramHasher
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    # Baseline per language: ascending log2 letter counts, and the mean cosine similarity at each length.
    usual: dict[str, tuple[list[float], list[float]]]

    def cosines(self, text: str) -> tuple[np.ndarray, int]:
        """Return the text's cosine similarity to each centroid, and its letter count."""
        slots, weights, num_letters = self.ngrams.vector(text, self.idf)
        return weights @ self.centroids.take(slots, axis=0), num_letters

    def judge(self, text: str, min_score_ratio: float) -> tuple[str, float, bool]:
        """Classify one text and return (language, score, rejected)."""
        cosines, num_letters = self.cosines(text)
        if not num_letters or not self.languages:
            return UNDETERMINED, 0.0, not num_letters
        language = self.languages[cosines.argmax()]
        score = min(float(cosines.max()), 1.0)
        return (
            language,
            score,
            bool(
                score
                < min_score_ratio
                * np.interp(math.log2(num_letters), *self.usual[language])
            ),
        )

    def predict(self, column: str = "text", min_score_ratio: float = 0.45) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected` for each full text, without a shuffle.

        The score is the cosine similarity to the nearest centroid, with ties broken by language in code point order.
        Short texts score low against every centroid, so a text is rejected if its score is below `min_score_ratio`
        times the baseline for its language and length. It still keeps the predicted language. Null texts and texts
        without letters are labelled "und" and rejected. An empty model always predicts "und" and rejects only those.
        """

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def classify_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.judge(text.as_py(), min_score_ratio) for text in texts],
                _PREDICTION_TYPE,
            )

        return classify_texts(text_or_empty(column))


def fit_language_model(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    bits: int = 14,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Document frequencies and rejection thresholds use all such rows, including duplicates. The centroids are
    fitted by spherical k-means on at most `sample_per_language` distinct texts per language, sampled by
    hash. Other columns are ignored. If no rows qualify, the model is empty.
    Raises ValueError for more than MAX_LANGUAGES languages, since the centroids are sent to every task.
    """
    hasher = NgramHasher(bits)
    train_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    train_df = train_df.select(col("lang").cast("string"), text_or_empty())
    sample_df = _sample_per_language(train_df, sample_per_language)
    idf = _compute_idf(train_df, hasher)
    languages, centroids = _fit_centroids(
        sample_df, hasher, idf, centroids_per_language
    )
    model = LanguageModel(hasher, idf, centroids, languages, {})
    return model._replace(usual=_compute_baseline_cosines(train_df, model))


def drop_rejected(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows whose text the model rejects, keeping all columns."""
    return documents.filter(~model.predict()["rejected"])


def _compute_idf(df: DataFrame, hasher: NgramHasher) -> np.ndarray:
    """Compute IDF with all languages weighted equally.

    Otherwise the largest language's n-grams would get the lowest weights, biasing mixed-language texts against it.
    """

    def count_doc_frequencies(batches: Batches) -> Batches:
        # The extra last slot holds the total number of texts.
        frequencies = defaultdict(lambda: np.zeros(hasher.slots + 1, np.int64))
        for batch in slice_batches(batches):
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                frequencies[language][np.append(hasher.count(text)[0], -1)] += 1
        for language, counts in frequencies.items():
            slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "count": counts[slots],
                }
            )

    counts = df.mapInArrow(
        count_doc_frequencies, "lang string, slot long, count long"
    ).groupBy("lang", "slot")
    counts = materialize(counts.agg(F.sum("count").alias("texts")))
    totals = prepare_lookup_table(
        counts.filter(col("slot") == hasher.slots).selectExpr("lang", "texts AS size")
    )
    scaled_frequencies = counts.join(totals, "lang").selectExpr(
        "slot", "floor(1e9 * texts / size) AS count"
    )
    slot_sums = sum_by_slot(scaled_frequencies, hasher.slots + 1)
    return (1 - np.log(slot_sums[:-1] / max(slot_sums[-1], 1) + RARE_SHARE)).astype(
        np.float32
    )


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` text hashes per language and return all matching rows.

    Hashes are split into 2 * `sample_size` buckets so that only the minimum of each bucket has to be sorted.
    """
    df = df.withColumn("draw", xxhash64("text"))
    bucket_minimums = df.groupBy("lang", pmod("draw", lit(2 * sample_size))).agg(
        F.min("draw").alias("draw")
    )
    lowest_hashes = F.slice(sort_array(collect_list("draw")), 1, sample_size)
    sampled_hashes = prepare_lookup_table(
        bucket_minimums.groupBy("lang").agg(explode(lowest_hashes).alias("draw"))
    )
    if sampled_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    return df.join(sampled_hashes, ["lang", "draw"], "left_semi")


def _fit_centroids(
    df: DataFrame, hasher: NgramHasher, idf: np.ndarray, max_k: int
) -> tuple[list[str], np.ndarray]:
    def cluster_language(table: pa.Table) -> pa.Table:
        vectors = np.zeros((len(table), hasher.slots), np.float32)
        for vector, text in zip(vectors, table.sort_by("draw")["text"]):
            slots, weights, _ = hasher.vector(text.as_py(), idf)
            vector[slots] = weights
        centroids = _spherical_kmeans(
            vectors, max(1, min(max_k, len(table) // TEXTS_PER_CENTROID))
        )
        centroid_ids = np.arange(len(centroids))
        return pa.table(
            {
                "lang": table["lang"][: len(centroids)],
                "number": centroid_ids,
                "centroid": list(centroids),
            }
        )

    grouped = df.dropDuplicates(["lang", "draw"]).groupBy("lang")
    centroid_table = grouped.applyInArrow(
        cluster_language, "lang string, number long, centroid array<float>"
    ).toArrow()
    centroid_table = centroid_table.sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    matrix = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, hasher.slots)
    )
    return centroid_table["lang"].to_pylist(), np.ascontiguousarray(matrix.T)


def _spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster unit vectors and return unit centroids. Input order is random, so initialization is round-robin."""
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(_CLUSTERING_STEPS):
        centroids = (np.unique(labels)[:, None] == labels).astype(np.float32) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        prev_labels = labels
        labels = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def _compute_baseline_cosines(
    df: DataFrame, model: LanguageModel
) -> dict[str, tuple[list[float], list[float]]]:
    centroid_ids = {
        language: np.flatnonzero(np.array(model.languages) == language)
        for language in model.languages
    }

    def score_texts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            cosines, lengths = zip(*map(model.cosines, batch["text"].to_pylist()))
            scores = [
                float(row[centroid_ids[lang]].max())
                for row, lang in zip(cosines, batch["lang"].to_pylist())
            ]
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "length": np.log2(np.maximum(lengths, 1)),
                    "cosine": scores,
                }
            )

    scored_df = df.mapInArrow(score_texts, "lang string, length double, cosine double")
    means = scored_df.groupBy("lang", floor("length")).agg(
        F.round(avg("length"), 6), F.round(avg("cosine"), 6)
    )
    baselines = defaultdict(lambda: ([], []))
    for language, _, length, cosine in sorted(means.collect()):
        baselines[language][0].append(length)
        baselines[language][1].append(cosine)
    return dict(baselines)
