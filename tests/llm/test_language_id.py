import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from touchline.llm.jobs import document_languages
from touchline.llm.language_id import (
    MAX_LANGUAGES,
    RARE_SHARE,
    NgramHasher,
    drop_rejected,
    fit_language_model,
)


def collect_predictions(docs, model):
    return [
        tuple(row[1])
        for row in docs.select("doc_id", model.predict()).orderBy("doc_id").collect()
    ]


def test_ngrams_use_only_letters_and_word_boundaries():
    hasher, normalised = NgramHasher(20), " abé ab "
    ngrams = [
        normalised[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalised) - n + 1)
    ]
    slots, counts, n_letters = hasher.count("ABé, 12\nab!")
    assert sorted(counts) == sorted(map(ngrams.count, set(ngrams))) and n_letters == 5
    assert slots.tolist() == hasher.count(normalised)[0].tolist()


def test_held_out_documents_are_classified_correctly_and_accepted(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir)}
    rows = document_languages(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.01


def test_fits_one_centroid_per_script_and_rejects_unknown_languages(spark):
    rng = Random(4)
    variants = [
        ("two", "ta ko mi ra su"),
        ("two", "да не ко ми ту"),
        ("one", "el us or an ib"),
    ]
    labels = [language for language, _ in variants] * 40
    texts = [
        generate_text(rng, rng.randint(3, 120), syllables)
        for _, syllables in variants * 40
    ]
    model = fit_language_model(
        documents(spark, texts, lang=labels),
        centroids_per_language=2,
        sample_per_language=60,
    )
    assert model.languages == ["one", "two", "two"]

    unseen = [
        generate_text(rng, n_words, syllables)
        for n_words in (100, 4)
        for _, syllables in variants
    ]
    *known, unknown = collect_predictions(
        documents(spark, [*unseen, generate_text(rng, 100, "xy wq zh pf gj")]), model
    )
    assert [(language, rejected) for language, _, rejected in known] == [
        (language, False) for language in labels[:6]
    ]
    assert all(score > 0.9 for _, score, _ in known[:3])
    assert unknown[0] in model.languages and unknown[2]


def test_scores_match_dense_tfidf_cosine_similarity(spark):
    rng = Random(5)
    lang_syllables = {"aa": "ta ko mi", "bb": "el us ko"}
    training = {
        lang: [generate_text(rng, 9, syllables) for _ in range(8)]
        for lang, syllables in lang_syllables.items()
    }
    unseen = [
        generate_text(rng, 6, syllables)
        for syllables in [*lang_syllables.values(), "ta el xy"]
    ]

    def count_ngrams(text):
        return Counter(
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        )

    def l2_normalise(vector):
        return vector / np.linalg.norm(vector)

    texts = sum(training.values(), [])
    terms = sorted(set().union(*map(count_ngrams, texts + unseen)))
    idf = 1 - np.log(
        np.mean(
            [[term in count_ngrams(text) for term in terms] for text in texts], axis=0
        )
        + RARE_SHARE
    )

    def vectorise(text):
        counts = np.array([count_ngrams(text)[term] for term in terms])
        return l2_normalise((counts > 0) * (1 + np.log(counts.clip(1))) * idf)

    centroids = {
        lang: l2_normalise(sum(map(vectorise, lang_texts)))
        for lang, lang_texts in training.items()
    }
    expected = [
        max((vectorise(text) @ centroid, lang) for lang, centroid in centroids.items())
        for text in unseen
    ]
    model = fit_language_model(
        documents(spark, texts, lang=["aa"] * 8 + ["bb"] * 8), bits=20
    )
    actual = collect_predictions(documents(spark, unseen), model)
    assert [
        (pytest.approx(score, abs=1e-5), lang) for lang, score, _ in actual
    ] == expected


def test_ties_resolve_to_first_language_and_exceeding_max_languages_raises(spark):
    docs = documents(spark, ["same words"] * 2, lang=["b", "a"])
    assert [
        language for language, *_ in collect_predictions(docs, fit_language_model(docs))
    ] == ["a", "a"]
    labels = list(map(str, range(MAX_LANGUAGES + 1)))
    with pytest.raises(ValueError, match="at most"):
        fit_language_model(documents(spark, ["word"] * len(labels), lang=labels))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = fit_language_model(docs)
    null_id, *rest = collect_predictions(docs, model)
    assert rest[:4] == [("und", 0.0, True)] * 4
    assert {language for language, *_ in [null_id, *rest[4:]]} == {"en"} and rest[
        4
    ] == rest[5]
    accepted_df = drop_rejected(docs, model)
    assert (
        accepted_df.columns == docs.columns
        and accepted_df.filter("doc_id <= 4").count() == 2
    )


@pytest.mark.parametrize("texts", [[], ["no label"]])
def test_model_without_training_data_rejects_only_texts_without_letters(spark, texts):
    model = fit_language_model(documents(spark, texts, lang=None))
    assert collect_predictions(documents(spark, ["words", "12"]), model) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    assert collect_predictions(documents(spark, []), model) == []
