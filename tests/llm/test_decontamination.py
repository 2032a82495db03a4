"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import re
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    read_sample_rows,
)
from touchline.llm.decontamination import (
    IndexConfig,
    decontaminate,
    find_contamination,
    weighted_lcs,
)
from touchline.llm.jobs import benchmark_contamination
from touchline.llm.latent_space import (
    CorpusTerms,
    Words,
    fit_latent_space,
    sample_passages,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=9)


def benchmark(spark, texts, answers=None):
    rows = zip(range(len(texts)), texts, answers or [None] * len(texts))
    return spark.createDataFrame(list(rows), "item_id long, text string, answer string")


@given(SEQUENCES, SEQUENCES)
def test_weighted_lcs_matches_recursive_reference(left, right):
    @cache
    def lcs(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs(i + 1, j),
            lcs(i, j + 1),
            (left[i] == right[j]) * (left[i] + 1) + lcs(i + 1, j + 1),
        )

    assert weighted_lcs(np.equal.outer(left, right), np.array(left) + 1.0)[0] == lcs(
        0, 0
    )


def test_randomised_svd_approximates_exact_svd(spark):
    rng = Random(6)
    topics = [generate_text(rng, 12).split() for _ in range(6)]
    texts = [" ".join(rng.choices(rng.choice(topics), k=32)) for _ in range(80)]
    docs = documents(spark, texts[:40])
    passages = Words.of(pa.array(texts)).passages()
    terms = CorpusTerms.of(docs)
    assert terms.passages == 40 and terms.frequencies.sum() == sum(
        len(set(text.split())) for text in texts[:40]
    )
    space = fit_latent_space(
        sample_passages(docs, terms, 100),
        passages[40:],
        terms,
        rank=6,
        corpus_terms=999,
    )

    slots = np.unique(passages)
    tfidf = (passages[:, :, None] == slots).sum(axis=1) * terms.idf[slots]
    assert space.project(passages) == pytest.approx(
        space.loadings[space.row_of_slot[passages]].sum(axis=1), abs=1e-4
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    basis = np.linalg.qr(
        space.loadings[space.row_of_slot[slots]] / terms.idf[slots, None]
    ).Q
    assert np.linalg.svdvals(tfidf @ basis) == pytest.approx(
        np.linalg.svdvals(tfidf)[:6], rel=0.01
    )


def test_flags_exactly_the_contaminated_sample_documents(spark, medium_dir):
    def normalise(text):
        return "".join(filter(str.isalpha, text.lower()))

    items = [
        normalise(row["text"]) for row in read_sample_rows(medium_dir, "benchmark")
    ]
    expected = {
        row["doc_id"]: any(item in normalise(row["text"]) for item in items)
        for row in read_sample_rows(medium_dir)
    }
    actual = {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, medium_dir).collect()
    }
    assert actual == expected and any(expected.values())


def brute_force_contamination(texts, items):
    """Yield (doc_id, item_id) where a window of twice the item's length has an IDF-weighted LCS of at least 55%."""
    texts, items = (
        [re.findall("[a-z]+", text.lower()) for text in corpus]
        for corpus in (texts, items)
    )
    passages = [
        set(text[start : start + 32])
        for text in texts
        for start in range(0, len(text), 32)
    ]
    passage_freq = Counter(word for passage in passages for word in passage)
    for item_id, item in enumerate(items):
        weights = np.array(
            [
                1 + np.log((1 + len(passages)) / (1 + passage_freq[word]))
                for word in item
            ]
        )
        for doc_id, text in enumerate(texts):
            if (
                weights @ list(map(set(text).__contains__, item))
                >= 0.55 * weights.sum()
            ):
                windows = np.lib.stride_tricks.sliding_window_view(
                    text, min(2 * len(item), len(text))
                )
                lcs = np.zeros((len(windows), windows.shape[1] + 1))
                for word, weight in zip(item, weights):
                    scores = np.maximum(
                        lcs[:, 1:], lcs[:, :-1] + weight * (windows == word)
                    )
                    lcs[:, 1:] = np.maximum.accumulate(scores, axis=1)
                if lcs.max() >= 0.55 * weights.sum():
                    yield doc_id, item_id


@pytest.mark.parametrize(
    "index",
    [IndexConfig(), IndexConfig(item_passages=60, block_bytes=40_000)],
    ids=["whole", "sampled"],
)
def test_retrieval_recalls_paraphrases_found_by_brute_force(spark, index):
    rng = Random(7)
    items = [generate_text(rng, rng.randint(12, 90)) for _ in range(300)]
    leaks = [
        replace_random_words(rng, item, rng.choice([0, 0.2, 0.35]))
        .upper()
        .replace(" ", ", ")
        for item in items
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 99))} {leak} {generate_text(rng, 50)}"
        for leak in leaks
    ]
    texts += [generate_text(rng, 300) for _ in range(300)]
    rows = find_contamination(
        documents(spark, texts), benchmark(spark, items), index=index
    ).collect()
    actual = {(row.doc_id, row.item_id) for row in rows if row.contaminated}
    expected = set(brute_force_contamination(texts, items))
    assert all(doc_id == item_id for doc_id, item_id in actual)
    assert len(expected) > 250 and len(expected & actual) >= 0.98 * len(expected)


def test_short_items_are_reported_separately_and_ties_resolve_to_lowest_id(spark):
    texts = [
        "so: Four small words here!",
        "four small",
        "words here",
        "alpha beta gamma delta epsilon zeta",
    ]
    items = benchmark(
        spark, ["four small words here", "HERE", texts[3], texts[3].upper(), "here"]
    )
    rows = sorted(find_contamination(documents(spark, texts), items).collect())
    expected = [(0, None, [0, 1, 4]), (0, None, []), (0, None, [1, 4]), (2, 2, [])]
    assert [(row.n_items, row.item_id, row.short_items) for row in rows] == expected


def test_answer_confirms_weak_paraphrase_and_shuffled_words_are_not_flagged(spark):
    rng = Random(8)
    words = [f"q{number}" for number in range(40)]
    paraphrase = " ".join(
        word if i % 2 else f"other{i}" for i, word in enumerate(words)
    )
    texts = [
        f"{paraphrase} so it is Forty Two",
        paraphrase,
        " ".join(rng.sample(words, 40)),
        " ".join(words[3:17]),
    ]
    docs = documents(spark, texts + [generate_text(rng, 99) for _ in range(30)])
    items = benchmark(
        spark, [" ".join(words), generate_text(rng, 30)], ["forty-two", None]
    )
    rows = sorted(
        find_contamination(
            docs, items, "answer", index=IndexConfig(block_bytes=200)
        ).collect()
    )
    actual = [
        (row.doc_id, row.lcs_words, row.answer_found)
        for row in rows
        if row.contaminated
    ]
    assert actual == [(0, 20, True), (3, 14, False)]


def test_detects_long_item_from_full_text_or_paraphrased_excerpt(spark):
    rng = Random(9)
    words = generate_text(rng, 20_000).split()
    # Replace every fourth word so that exact excerpt matching cannot detect these.
    perturbed = [word if i % 4 else "other" for i, word in enumerate(words)]
    paraphrases = [
        " ".join(perturbed[start : start + 700]) for start in (0, 9_900, 19_300)
    ]
    texts = [
        " ".join(words),
        *paraphrases,
        " ".join(words[500:530]),
        *[generate_text(rng, 300) for _ in range(40)],
    ]
    rows = sorted(
        find_contamination(
            documents(spark, texts), benchmark(spark, texts[:1])
        ).collect()
    )
    assert [row.doc_id for row in rows if row.contaminated] == [0, 1, 2, 3, 4]
    assert (rows[0].n_items, rows[0].overlap, rows[0].lcs_words) == (1, 1, 20_000)
    assert [row.overlap for row in rows[1:4]] == pytest.approx(
        [0.75 * 700 / 20_000] * 3, rel=0.4
    )


def test_handles_edge_case_rows_and_items(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-20:])
    items = benchmark(spark, [None, "", "word", suffix, "日本語のテキスト"])
    rows = find_contamination(docs, items.union(items)).collect()
    assert len(rows) == docs.count() - 1
    assert {
        (row.doc_id, row.item_id, row.n_items) for row in rows if row.contaminated
    } == {(9, 3, 1), (6, 4, 1)}
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns and clean_df.count() == docs.count() - 2


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, ["a b c d e f"])
        ).collect()
        == []
    )
    assert (
        decontaminate(documents(spark, ["a b c d e f"]), benchmark(spark, [])).count()
        == 1
    )
