"""Marginal word likelihoods over all segmentations (Kudo, 2018), computed by forward-backward in log space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mostrador.llm.arrays import sizes_to_segment_ids, split_by_bytes
from mostrador.llm.subwords.vocabulary import (
    NO_PIECE,
    SPACE_MARKER,
    Lattice,
    Vocabulary,
    lockstep_positions,
)

_LATTICE_BYTES = 1 << 17
_SECTION = 1 << 16
# The unknown piece's probability is spread uniformly over all Unicode code points.
_LOG_CODE_POINT_COUNT = float(np.log(0x110000))
_PRIOR_END = 1e-3
_PRIOR_UNKNOWN = 1e-6


@dataclass(frozen=True)
class PieceModel:
    """Unigram language model over pieces. The last entry of ``log_probabilities`` is the end-of-sequence token."""

    vocabulary: Vocabulary
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, vocabulary: Vocabulary) -> PieceModel:
        """Build a model from vocabulary scores: unigram log probabilities, or BPE ranks converted with Zipf's law."""
        scores = vocabulary.scores[vocabulary.ordinary]
        if vocabulary.is_bpe:
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 2.0)
        log_probs = np.full(len(vocabulary.pieces) + 1, -np.inf)
        log_probs[vocabulary.ordinary] = (
            scores
            - np.logaddexp.reduce(scores)
            + np.log1p(-_PRIOR_END - _PRIOR_UNKNOWN)
        )
        log_probs[[vocabulary.unknown, -1]] = np.log([_PRIOR_UNKNOWN, _PRIOR_END])
        return cls(vocabulary, log_probs)

    def adapted(self, counts: np.ndarray, prior_weight: float) -> PieceModel:
        """Re-estimate from piece ``counts``, using this model as a prior with ``prior_weight`` pseudo-counts."""
        with np.errstate(divide="ignore"):
            log_counts = np.logaddexp(
                np.log(counts), np.log(prior_weight) + self.log_probabilities
            )
        return PieceModel(
            self.vocabulary, log_counts - np.log(counts.sum() + prior_weight)
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability, including its leading space."""
        log_marginals = np.empty(len(words))
        for batch, sections in self._sections(words):
            for edges, alpha in self._forward(sections):
                log_marginals[batch] = alpha[edges.last_nodes]
        return log_marginals

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given ``words`` and their frequencies in ``counts``."""
        expected = np.zeros(len(self.log_probabilities))
        for batch, sections in self._sections(words):
            alphas, next_beta = [], None
            for edges, alpha in self._forward(sections):
                alphas.append(alpha)
            log_marginals = alpha[edges.last_nodes]
            for section, alpha in zip(reversed(sections), reversed(alphas)):
                if next_beta is not None:
                    edges = _WordLattices(self, section, _SECTION)
                next_beta = beta = edges.backward(next_beta)
                log_posterior = (
                    alpha[edges.tails]
                    + edges.weights
                    + beta[edges.heads]
                    - log_marginals[edges.words]
                )
                expected += np.bincount(
                    edges.pieces,
                    np.exp(log_posterior) * counts[batch][edges.words],
                    len(expected),
                )
        return expected

    def _sections(self, words: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        """Yield word batches whose lattice fits in memory. Oversized words are yielded alone, in overlapping sections."""
        prefixed = pc.binary_join_element_wise(
            SPACE_MARKER, words.cast(pa.string()), ""
        )
        for batch in split_by_bytes(prefixed, _LATTICE_BYTES):
            last = prefixed[batch.stop - 1].as_py()
            if len(last) > _SECTION:
                width, starts = _SECTION + self.vocabulary.longest, range(
                    0, len(last), _SECTION
                )
                yield slice(batch.stop - 1, batch.stop), [
                    pa.array([last[start : start + width]]) for start in starts
                ]
                batch = slice(batch.start, batch.stop - 1)
            if batch.stop > batch.start:
                yield batch, [prefixed[batch]]

    def _forward(
        self, sections: list[pa.Array]
    ) -> Iterator[tuple[_WordLattices, np.ndarray]]:
        initial_alpha = None
        for section in sections:
            edges = _WordLattices(
                self, section, None if section is sections[-1] else _SECTION
            )
            alpha = edges.forward(initial_alpha)
            yield edges, alpha
            initial_alpha = alpha[_SECTION:]


class _WordLattices:
    """Weighted lattices for a batch of words. A word of n characters has its own n + 1 nodes.

    For a section of a longer word, only pieces that start within the first ``limit`` characters are included.
    """

    def __init__(self, model: PieceModel, words: pa.Array, limit: int | None):
        lattice = Lattice(model.vocabulary, words)
        sizes = np.diff(lattice.bounds)
        steps = lockstep_positions(lattice.bounds[:-1], sizes)[:limit]
        positions = np.concatenate(steps)
        rows, length_idx = np.nonzero(
            lattice.pieces.take(positions, axis=0) != NO_PIECE
        )
        starts = positions[rows]
        self.pieces = lattice.pieces[starts, length_idx]
        self.words = sizes_to_segment_ids(sizes)[starts]
        self.weights = model.log_probabilities[self.pieces]
        self.weights[self.pieces == model.vocabulary.unknown] -= _LOG_CODE_POINT_COUNT
        self.tails = starts + self.words
        self.heads = self.tails + length_idx + 1
        self.first_nodes = lattice.bounds[:-1] + np.arange(len(sizes))
        self.last_nodes = self.first_nodes + sizes
        step_offsets = np.searchsorted(rows, np.cumsum([0, *map(len, steps)])).tolist()
        self._steps = list(map(slice, step_offsets, step_offsets[1:]))

    def forward(self, initial_alpha: np.ndarray | None) -> np.ndarray:
        """Return each node's forward log probability, continuing from the previous section's values if given."""
        alpha = np.full(self.last_nodes[-1] + 1, -np.inf)
        if initial_alpha is None:
            alpha[self.first_nodes] = 0
        else:
            alpha[: len(initial_alpha)] = initial_alpha
        for step in self._steps:
            heads = self.heads[step]
            alpha[heads] = np.logaddexp(
                alpha[heads], alpha[self.tails[step]] + self.weights[step]
            )
        return alpha

    def backward(self, next_beta: np.ndarray | None) -> np.ndarray:
        """Return each node's backward log probability, continuing from the next section's values if given."""
        beta = np.full(self.last_nodes[-1] + 1, -np.inf)
        if next_beta is None:
            beta[self.last_nodes] = 0
        else:
            beta[len(self._steps) :] = next_beta[: len(beta) - len(self._steps)]
        for step in reversed(self._steps):
            np.logaddexp.at(
                beta, self.tails[step], beta[self.heads[step]] + self.weights[step]
            )
        return beta
