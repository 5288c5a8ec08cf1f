"""Viterbi decoding of piece lattices in the max-plus semiring.

A path's score is the sum of the transition weights between consecutive pieces. In a unigram model the weight is
the piece's log probability. BPE has no such scores, but its output is the only segmentation in which no pair of
adjacent pieces would merge if encoded in isolation (Berglund and van der Merwe, 2023). The BPE weight is therefore
0 for such compatible pairs and minus infinity otherwise, so the best path is exactly the BPE encoding.

The state at a boundary between two characters is the piece that covers the preceding character. It is indexed by
the piece's length and by how far it extends past the boundary: ``overhang * longest + length - 1``.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from mostrador.llm.arrays import sizes_to_offsets, concat_ranges
from mostrador.llm.subwords.vocabulary import (
    NO_PIECE,
    Lattice,
    Vocabulary,
    lockstep_positions,
)

# A Unicode noncharacter that is in no vocabulary. Added before and after a text so that each end has a single state.
BOUNDARY_MARKER = "\U0010ffff"
_MAX_CACHED_PAIRS = 1 << 19
_SLOT_BITS, _SCATTER = 21, 0x2545F4914F6CDD1D


class _MergeStage(NamedTuple):
    """One stage of a piece's BPE merge sequence: its first and last symbols, and the score of its next merge."""

    first: str
    last: str
    next_score: float


class TransitionWeights:
    """Computes the weight of a piece given the previous piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._apart: dict[int, bool] = {}
        self._histories: dict[int, list[_MergeStage]] = {}

    def __call__(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self.vocabulary.is_bpe:
            return self._unigram_scores[pieces]
        # Most pairs hit the direct-mapped cache; only misses take the slower Python path.
        pairs = prev_pieces.astype(np.int64) << 32 | pieces
        cache = self._recent_pairs
        slots = pairs * _SCATTER >> 64 - _SLOT_BITS
        entries = cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = cache[slots[misses]] = pairs[
                misses
            ] << 1 | self._all_stay_apart(pairs[misses])
        return np.where(entries & 1, 0.0, -np.inf)

    def _all_stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        if len(self._apart) > _MAX_CACHED_PAIRS:
            self._apart.clear()
        codes, uniques = pd.factorize(pairs)
        uniques = uniques.tolist()
        self._apart |= {
            pair: self._stay_apart(*divmod(pair, 1 << 32))
            for pair in uniques
            if pair not in self._apart
        }
        return np.array([self._apart[pair] for pair in uniques])[codes]

    def _stay_apart(self, prev_piece: int, piece: int) -> bool:
        """Replay the merges of two adjacent pieces, highest score first, and check that none crosses their boundary."""
        left_stages = iter(self._history(prev_piece))
        right_stages = iter(self._history(piece))
        left = next(left_stages, None)
        right = next(right_stages, None)
        while left and right:
            boundary_score = self._merge_scores.get(left.last + right.first, -inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score < right.next_score:
                right = next(right_stages)
            elif left.next_score > -inf:
                left = next(left_stages)
            else:
                return True
        return False

    def _history(self, piece: int) -> list[_MergeStage]:
        """Return the merge stages that build a piece from its characters, or an empty list if it is unreachable."""
        if piece not in self._histories:
            symbols = (
                [BOUNDARY_MARKER]
                if piece == self.vocabulary.unknown
                else list(self.vocabulary.pieces[piece])
            )
            stages = []
            while not stages or stages[-1].next_score > -inf:
                scores = [
                    *(
                        self._merge_scores.get(left + right, -inf)
                        for left, right in pairwise(symbols)
                    ),
                    -inf,
                ]
                stages.append(_MergeStage(symbols[0], symbols[-1], max(scores)))
                best_idx = scores.index(max(scores))
                symbols[best_idx : best_idx + 2] = [
                    "".join(symbols[best_idx : best_idx + 2])
                ]
            self._histories[piece] = stages if len(scores) == 1 else []
        return self._histories[piece]

    @cached_property
    def _recent_pairs(self) -> np.ndarray:
        """Direct-mapped cache. Each entry is a pair key shifted left, with the low bit set if the pair is compatible."""
        return np.full(1 << _SLOT_BITS, -1)

    @cached_property
    def _merge_scores(self) -> dict[str, float]:
        vocabulary = self.vocabulary
        return {
            vocabulary.pieces[piece]: float(vocabulary.scores[piece])
            for piece in vocabulary.ordinary
        }

    @cached_property
    def _unigram_scores(self) -> np.ndarray:
        """Piece scores. As in SentencePiece, an unknown character scores 10 below the least likely piece."""
        scores = self.vocabulary.scores.copy()
        scores[self.vocabulary.unknown] = scores[self.vocabulary.ordinary].min() - 10
        return scores


class ChunkBatch:
    """A batch of text chunks that are decoded together. Each piece belongs to the chunk in which it starts.

    ``contexts`` holds each chunk with enough surrounding text to match the pieces that cross either boundary:
    ``margins`` characters of left context come first, followed by the chunk's own ``sizes`` characters.
    """

    def __init__(
        self,
        weights: TransitionWeights,
        contexts: pa.Array,
        margins: np.ndarray | int,
        sizes: np.ndarray,
    ):
        self._weights = weights
        self._longest = weights.vocabulary.longest
        self._lattice = Lattice(weights.vocabulary, contexts)
        self._starts = self._lattice.bounds[:-1] + margins
        self._ends = self._starts + sizes
        # Edges are sorted by start position and indexed like states, relative to the start of the lattice.
        pieces = self._lattice.pieces
        flat_indices = np.flatnonzero(pieces != NO_PIECE)
        starts = flat_indices // self._longest
        self._edges = (
            flat_indices + (flat_indices - starts * self._longest + 1) * self._longest
        )
        self._edge_counts = np.bincount(starts)
        self._first_edges = sizes_to_offsets(self._edge_counts)
        self._ending = np.empty(pieces.size + self._longest, np.int32)
        self._ending[self._edges] = pieces.ravel()[flat_indices]

    def transfer_matrices(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each chunk's exit states and its best scores from entry states (rows) to exit states (columns)."""
        entries, exits = (
            [self._states(boundary) for boundary in side]
            for side in (self._starts, self._ends)
        )
        matrices = [
            np.empty((len(entry_states), len(exit_states)))
            for entry_states, exit_states in zip(entries, exits)
        ]
        for row in range(max(map(len, entries))):
            chunks = np.flatnonzero([row < len(states) for states in entries])
            scores = self._forward(
                chunks, np.array([entries[chunk][row] for chunk in chunks])
            ).ravel()
            for chunk in chunks:
                matrices[chunk][row] = scores[
                    self._ends[chunk] * self._longest + exits[chunk]
                ]
        return list(zip(exits, matrices))

    def best_paths(
        self, entries: np.ndarray | int, exits: np.ndarray | int
    ) -> pa.ListArray:
        """Return the token ids on each chunk's best path between the given states. Ties prefer a longer last piece."""
        scores = self._forward(np.arange(len(self._starts)), entries)
        pieces = self._lattice.pieces
        best_pieces = np.full(len(pieces), NO_PIECE, np.int32)
        ends, length_idx = np.divmod(self._ends * self._longest + exits, self._longest)
        chunk_starts = self._starts
        while (active := ends - length_idx - 1 >= chunk_starts).any():
            starts = (ends - length_idx - 1)[active]
            length_idx = length_idx[active]
            chunk_starts = chunk_starts[active]
            best_pieces[starts] = pieces[starts, length_idx]
            candidate_scores = scores.take(starts, axis=0)
            path_idx, length_idx = np.divmod(
                np.flatnonzero(candidate_scores > -np.inf), self._longest
            )
            prev_pieces = self._ending[starts[path_idx] * self._longest + length_idx]
            candidate_scores[path_idx, length_idx] += self._weights(
                prev_pieces, best_pieces[starts[path_idx]]
            )
            ends = starts
            length_idx = self._longest - 1 - candidate_scores[:, ::-1].argmax(axis=1)
        return self._ids(best_pieces)

    def _states(self, boundary: int) -> np.ndarray:
        first_row = max(boundary - self._longest, 0)
        rows, length_idx = np.nonzero(
            self._lattice.pieces[first_row:boundary] != NO_PIECE
        )
        overhang = first_row + rows + length_idx + 1 - boundary
        return np.sort((overhang * self._longest + length_idx)[overhang >= 0])

    def _forward(self, chunks: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        """Return the best score from the entry state to each piece, by end position (rows) and length (columns)."""
        max_length = self._longest
        starts = self._starts[chunks]
        scores = np.full(len(self._ending), -np.inf)
        scores[starts * max_length + entries] = 0
        for positions in lockstep_positions(starts, self._ends[chunks] - starts):
            reachable = np.flatnonzero(
                scores.reshape(-1, max_length).take(positions, axis=0) > -np.inf
            )
            rows = reachable // max_length
            positions = positions[rows]
            out_degrees = self._edge_counts[positions]
            in_edges = np.repeat(
                reachable + (positions - rows) * max_length, out_degrees
            )
            out_edges = self._edges[
                concat_ranges(self._first_edges[positions], out_degrees)
            ]
            candidate_scores = scores[in_edges] + self._weights(
                self._ending[in_edges], self._ending[out_edges]
            )
            np.maximum.at(scores, out_edges, candidate_scores)
        return scores.reshape(-1, max_length)

    def _ids(self, best_pieces: np.ndarray) -> pa.ListArray:
        """Convert per-character pieces to token id lists, using byte fallback for unknown characters if available."""
        vocabulary = self._weights.vocabulary
        lattice = self._lattice
        counts = (best_pieces != NO_PIECE).astype(np.int64)
        counts[lattice.bounds[1:] - 1] = 0
        unknown = np.flatnonzero(
            (best_pieces == vocabulary.unknown)
            & (counts > 0)
            & (len(vocabulary.byte_ids) > 0)
        )
        utf8_bytes = [
            chr(code_point).encode() for code_point in lattice.points[unknown].tolist()
        ]
        counts[unknown] = list(map(len, utf8_bytes))
        ids = np.repeat(best_pieces, counts)
        if utf8_bytes:
            ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
                np.frombuffer(b"".join(utf8_bytes), np.uint8)
            ]
        return pa.ListArray.from_arrays(sizes_to_offsets(counts)[lattice.bounds], ids)


def find_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state, as a row or column index, at each boundary of a sequence of chunks.

    Max-plus products are associative, so the matrices are combined with a pairwise tree reduction. A top-down
    pass then uses each node's entry and exit states to select the best state between its two children.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        products = [
            (left[:, :, None] + right).max(axis=1)
            for left, right in zip(level[::2], level[1::2])
        ]
        levels.append(products + level[2 * len(products) :])
    states = [0, 0]
    for level in reversed(levels[:-1]):
        child_states = []
        for node, (entry_state, exit_state) in enumerate(pairwise(states)):
            child_states.append(entry_state)
            if 2 * node + 1 < len(level):
                child_states.append(
                    int(
                        (
                            level[2 * node][entry_state]
                            + level[2 * node + 1][:, exit_state]
                        ).argmax()
                    )
                )
        states = [*child_states, 0]
    return states
