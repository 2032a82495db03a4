"""Document scoring by marginal likelihood under a unigram model of subword pieces."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log10, zeroifnull

from touchline.llm.batches import Batches, slice_batches
from touchline.llm.frames import sum_by_slot
from touchline.llm.lattice import Lattice, Pieces
from touchline.llm.lexicon import MAX_FREQUENT_UNITS, count_units, sum_over_units
from touchline.llm.words import split_words
from touchline.runtime import materialize_iteration_state

# Prior strength: the vocabulary's original scores carry the weight of this many observed pieces.
PRIOR_PIECES = 1000
# Expected counts are summed in fixed point at this resolution, so summation order does not matter.
_COUNT_UNIT = 2.0**-12
_SLICE_BYTES = 1 << 17


def score_documents(
    documents: DataFrame,
    vocabulary_path: str,
    held_out: Column | None = None,
    adaptation_steps: int = 2,
    max_frequent_units: int = MAX_FREQUENT_UNITS,
) -> DataFrame:
    """Compute each full text's log10 probability, marginalized over all segmentations into vocabulary pieces.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. Pieces never cross
    word boundaries, so the forward algorithm runs once per distinct word, and a text's `score` is the sum over
    its words and end token. The SentencePiece vocabulary is fixed. Piece weights are initialized from its
    scores, then fitted by `adaptation_steps` of expectation-maximization on all words of the documents that
    are not `held_out`. With zero steps, the vocabulary's scores are used unchanged.

    Returns, for every input row, `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (an add-one smoothed word unigram baseline), `score` and `perplexity`.
    Null text is treated as empty, leaving only the end token. Rows with a null `held_out` are used for training.
    Duplicate rows and null IDs get no special handling, empty input returns no rows, and other columns are ignored.
    Very long words are not truncated and take a few seconds per 100 kB in each pass.
    """
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    words = materialize_iteration_state(count_units(documents, split_words, ~held_out))
    train_words = words.filter("counted > 0")
    num_train_docs = documents.filter(~held_out).count()
    word_tokens, word_types = train_words.agg(
        zeroifnull(F.sum("counted")), count("*")
    ).first()
    train_tokens = word_tokens + num_train_docs
    base_denominator = float(train_tokens + word_types + (num_train_docs > 0) + 1)

    pieces = Pieces.read(vocabulary_path)
    log_probabilities, end_probability = _normalize_with_end_token(
        pieces.probabilities, word_tokens, num_train_docs
    )
    for _ in range(adaptation_steps):
        counts = _expected_counts(train_words, pieces, log_probabilities)
        weights = counts + PRIOR_PIECES * pieces.probabilities
        log_probabilities, end_probability = _normalize_with_end_token(
            weights, counts.sum(), num_train_docs
        )

    def score_words(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "unit", _SLICE_BYTES, row_bytes=2):
            log_likelihoods = Lattice(batch["unit"], pieces).log_likelihoods(
                log_probabilities
            )
            yield batch.append_column("score", pa.array(log_likelihoods / math.log(10)))

    lexicon = materialize_iteration_state(
        words.mapInArrow(
            score_words, "unit string, occurrences long, counted long, score double"
        )
    )
    word_metrics = {
        "n_tokens": lit(1).cast("long"),
        "n_known": (col("counted") > 0).cast("long"),
        "base_score": log10((col("counted") + 1) / base_denominator),
    }
    keep_cols = ["doc_id", held_out.alias("held_out")]
    lexicon = lexicon.withColumns(word_metrics)
    totals = sum_over_units(
        documents,
        keep_cols,
        split_words,
        lexicon,
        [*word_metrics, "score"],
        max_frequent_units,
    )
    return totals.select(
        "doc_id",
        "held_out",
        (col("n_tokens") + 1).alias("n_tokens"),
        (col("n_known") + int(num_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + math.log10((num_train_docs + 1) / base_denominator)).alias(
            "base_score"
        ),
        (col("score") + math.log10(end_probability)).alias("score"),
    ).withColumn("perplexity", expr("power(10, -score / n_tokens)"))


def _normalize_with_end_token(
    weights: np.ndarray, num_tokens: float, num_end_tokens: int
) -> tuple[np.ndarray, float]:
    """Return the piece log probabilities and the end token probability, normalized as a single distribution."""
    end_probability = (num_end_tokens + 1) / (num_tokens + num_end_tokens + 2)
    return np.log((1 - end_probability) * weights / weights.sum()), float(
        end_probability
    )


def _expected_counts(
    words: DataFrame, pieces: Pieces, log_probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Batches) -> Batches:
        counts = np.zeros(len(log_probabilities))
        for batch in slice_batches(batches, "unit", _SLICE_BYTES, row_bytes=2):
            counts += Lattice(batch["unit"], pieces).expected_counts(
                log_probabilities, batch["counted"].to_numpy()
            )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "slot": piece_ids,
                "count": np.rint(counts[piece_ids] / _COUNT_UNIT).astype(np.int64),
            }
        )

    partial_counts = words.select("unit", "counted").mapInArrow(
        run_e_step, "slot long, count long"
    )
    return sum_by_slot(partial_counts, len(log_probabilities)) * _COUNT_UNIT
