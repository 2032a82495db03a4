import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    reference_split_words,
    generate_text,
    read_sample_rows,
)
from touchline.llm.jobs import PIECE_TOKENIZER, likelihood_scores
from touchline.llm.lattice import Lattice, Pieces
from touchline.llm.lattice_scoring import score_documents


def enumerate_segmentations(rest, piece_ids):
    if not rest:
        yield []
    for length in range(1, len(rest) + 1):
        if rest[:length] in piece_ids:
            yield from (
                [piece_ids[rest[:length]], *tail]
                for tail in enumerate_segmentations(rest[length:], piece_ids)
            )


def segmentation_probabilities(word, pieces):
    """Return every segmentation of a word with its probability."""
    piece_ids = {
        spelling: piece_id for piece_id, spelling in enumerate(pieces.spellings)
    }
    return [
        (path, pieces.probabilities[path].prod())
        for path in enumerate_segmentations(f" {word}".encode(), piece_ids)
    ]


def reference_unigram_scores(texts, held_out):
    """Return each text's total, in-vocabulary and training token counts and add-one smoothed score. None is EOS."""
    tokenized = [[*reference_split_words(text), None] for text in texts]
    counts = Counter(
        token
        for doc, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in doc
    )
    total = counts.total()
    scores = [
        sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in doc
        )
        for doc in tokenized
    ]
    return [
        (len(doc), sum(t in counts for t in doc), total, pytest.approx(s))
        for doc, s in zip(tokenized, scores)
    ]


def test_forward_backward_matches_exhaustive_enumeration():
    pieces = Pieces.of(
        {
            b" ": 2,
            b"a": 3,
            b" a": 5,
            b"ab": 4,
            b"ba": 2,
            b"aba": 1,
            "é".encode(): 2,
            b"a ": 9,
        }
    )
    words = ["a", "ababa", "éab", "zz", "baé"]
    counts = np.array([1, 2, 3, 4, 5])
    lattice = Lattice(pa.array(words), pieces)
    expected = np.zeros(len(pieces.spellings))
    marginals = [
        sum(probability for _, probability in segmentation_probabilities(word, pieces))
        for word in words
    ]
    for word, count, marginal in zip(words, counts, marginals):
        for path, probability in segmentation_probabilities(word, pieces):
            np.add.at(expected, path, count * probability / marginal)
    assert lattice.log_likelihoods(np.log(pieces.probabilities)) == pytest.approx(
        np.log(marginals)
    )
    assert lattice.expected_counts(
        np.log(pieces.probabilities), counts
    ) == pytest.approx(expected)


def test_score_without_adaptation_equals_vocabulary_marginal_likelihood(spark):
    pieces = Pieces.read(PIECE_TOKENIZER)
    p_eos = (1 + 1) / (2 + 1 + 2)
    marginals = [
        sum(
            p * (1 - p_eos) ** len(path)
            for path, p in segmentation_probabilities(word, pieces)
        )
        for word in ("the", "cafés")
    ]
    (row,) = score_documents(
        documents(spark, ["The\tcafés "]), PIECE_TOKENIZER, adaptation_steps=0
    ).collect()
    assert row.score == pytest.approx(math.log10(math.prod(marginals) * p_eos))


def test_sample_corpus_scores_match_reference_unigram_model(spark, small_dir):
    rows = read_sample_rows(small_dir)
    scored = sorted(likelihood_scores(spark, small_dir).collect())
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows]
    assert [row.held_out for row in scored] == held_out
    assert [tuple(row[2:6]) for row in scored] == reference_unigram_scores(
        [row["text"] for row in rows], held_out
    )


def test_held_out_texts_are_excluded_from_training_and_out_of_domain_texts_score_low(
    spark,
):
    rng = Random(3)
    training = [generate_text(rng, 200) for _ in range(20)]
    in_domain = generate_text(rng, 99)
    out_of_domain = generate_text(rng, 99, "xq wj yh")

    def score_held_out(texts):
        scored = score_documents(
            documents(spark, training + texts),
            PIECE_TOKENIZER,
            col("doc_id") >= 20,
            1,
            50,
        )
        return [row.score for row in sorted(scored.collect())[20:]]

    scores = score_held_out([in_domain, out_of_domain])
    assert scores[1] < 2 * scores[0] < 0
    assert score_held_out([in_domain]) == pytest.approx(scores[:1])


def test_handles_edge_case_rows(spark, as_if_large):
    docs = make_edge_case_documents(spark)
    scored = (
        score_documents(docs, PIECE_TOKENIZER, col("doc_id") == 6, 1, 10)
        .orderBy("doc_id")
        .collect()
    )
    rows = docs.orderBy("doc_id").collect()
    assert [tuple(row[2:6]) for row in scored] == reference_unigram_scores(
        [r.text for r in rows], [r.doc_id == 6 for r in rows]
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_documents(
            documents(spark, []), PIECE_TOKENIZER, adaptation_steps=1
        ).collect()
        == []
    )
    (row,) = score_documents(
        documents(spark, ["new"]), PIECE_TOKENIZER, lit(True), 1
    ).collect()
    assert tuple(row[2:6]) == (2, 0, 0, 0.0) and row.score < 0
