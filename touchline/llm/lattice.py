"""Lattices of all segmentations of words into subword pieces, vectorized over a batch of words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from touchline.llm.batches import get_bytes_and_offsets, wrap_texts
from touchline.llm.vocabularies import TokenizerFile

WORD_BOUNDARY_MARKER = "▁"


class Pieces(NamedTuple):
    """A vocabulary stored as a byte trie. Pieces 0 to 255 are the single bytes, so every word can be segmented."""

    spellings: list[bytes]
    probabilities: np.ndarray
    # The transition into node n > 0 is steps[n - 1] = 256 * parent + byte. Breadth-first numbering keeps them sorted.
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Pieces":
        """Build a vocabulary with probabilities proportional to `weights`. Missing bytes get the minimum weight."""
        min_weight = min(weights.values())
        weights = {bytes([value]): min_weight for value in range(256)} | weights
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        prefixes = {
            piece[:length] for piece in weights for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        return cls(
            list(weights),
            np.array(list(weights.values())) / sum(weights.values()),
            np.array(
                [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in nodes], np.int32),
        )

    @classmethod
    def read(cls, path: str) -> "Pieces":
        """Load the pieces of a SentencePiece model, replacing the word boundary marker with a space.

        A unigram model's scores are log probabilities and are used directly. A BPE model's scores are
        integers that only rank its pieces, so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=TokenizerFile.read(path).content)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in piece_ids])
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / ranks if np.array_equal(scores, np.round(scores)) else np.exp(scores)
        )
        piece_bytes = [
            model.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ").encode()
            for i in piece_ids
        ]
        return cls.of(dict(zip(piece_bytes, weights.tolist())))


class Lattice:
    """All matches of vocabulary pieces in a batch of words, with each word prefixed by a space."""

    def __init__(self, words: pa.Array, pieces: Pieces):
        # The trailing space is not part of the word. It only reserves a position for the word's final state.
        data, offsets = get_bytes_and_offsets(wrap_texts(words, " ", " "))
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.word_at = np.repeat(np.arange(len(words)), np.diff(offsets))
        remaining_bytes = self.ends[self.word_at] - np.arange(len(data))

        # edges[n - 1, p] is the ID of the n-byte piece starting at position p, or -1 if there is none.
        edges = []
        positions = np.flatnonzero(remaining_bytes > 0)
        nodes = np.zeros(len(positions), np.int64)
        while len(positions):
            transitions = 256 * nodes + data[positions + len(edges)]
            nodes = np.searchsorted(pieces.steps, transitions, side="right")
            matched = pieces.steps[nodes - 1] == transitions
            edges.append(np.full(len(data), -1, np.int32))
            edges[-1][positions[matched]] = pieces.piece_at[nodes[matched]]
            can_extend = matched & (remaining_bytes[positions] > len(edges))
            positions = positions[can_extend]
            nodes = nodes[can_extend]
        self.edges = np.stack(edges)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all of its segmentations."""
        return self._forward(np.append(log_probabilities, -np.inf))[self.ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior probability."""
        weights = np.append(log_probabilities, -np.inf)
        alpha = self._forward(weights)
        beta = self._backward(weights)
        counts = np.zeros(len(log_probabilities))
        for length, edges in enumerate(self.edges, 1):
            starts = np.flatnonzero(edges >= 0)
            piece_ids = edges[starts]
            word_ids = self.word_at[starts]
            posteriors = np.exp(
                alpha[starts]
                + weights[piece_ids]
                + beta[starts + length]
                - alpha[self.ends[word_ids]]
            )
            counts += np.bincount(
                piece_ids, posteriors * word_counts[word_ids], len(counts)
            )
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        alpha = np.zeros(len(self.word_at))
        for offset, word_ids, lengths in self._sweep():
            positions = self.starts[word_ids] + offset
            edge_starts = positions - lengths
            alpha[positions] = _log_sum_exp(
                alpha[edge_starts] + weights[self.edges[lengths - 1, edge_starts]]
            )
        return alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        beta = np.zeros(len(self.word_at))
        for offset, word_ids, lengths in self._sweep():
            positions = self.ends[word_ids] - offset
            beta[positions] = _log_sum_exp(
                beta[positions + lengths] + weights[self.edges[lengths - 1, positions]]
            )
        return beta

    def _sweep(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each byte offset, the words at least that long, and a column vector of the piece lengths that fit."""
        word_lengths = self.ends - self.starts
        sorted_word_ids = np.argsort(word_lengths, kind="stable")
        piece_lengths = np.arange(1, len(self.edges) + 1)[:, None]
        cutoffs = np.searchsorted(
            word_lengths[sorted_word_ids], np.arange(1, word_lengths.max() + 1)
        )
        for offset, cutoff in enumerate(cutoffs.tolist(), 1):
            yield offset, sorted_word_ids[cutoff:], piece_lengths[:offset]


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
