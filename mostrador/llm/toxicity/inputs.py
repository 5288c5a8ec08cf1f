"""Network inputs: overlapping word windows, with whole-word and character n-gram features for each word."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from mostrador.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
    hashes,
    sizes_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
    split_by_bytes,
)

WINDOW_WORDS = 32
WINDOW_STEP = 24
_NGRAM_SIZES = (4, 5, 6, 7)
_WORD_FLAG = np.uint64(1 << 63)
_NGRAM_BATCH_BYTES = 1 << 18


def is_word_feature(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the whole-word feature keys. All other keys are the packed bytes of an n-gram."""
    return keys >= _WORD_FLAG


def features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``words`` with their feature keys, ignoring case and leading or trailing punctuation."""
    for batch in split_by_bytes(words, _NGRAM_BATCH_BYTES):
        normalized = pc.utf8_trim(
            pc.utf8_lower(words[batch]), string.punctuation + "¡¿«»“”‘’…"
        )
        yield np.arange(batch.start, batch.stop), hashes(normalized) | _WORD_FLAG
        data, bounds = to_byte_buffer(
            pc.binary_join_element_wise("<", normalized, ">", "")
        )
        word_ids = sizes_to_segment_ids(np.diff(bounds))
        remaining_bytes = bounds[1:][word_ids] - np.arange(len(data))
        packed_bytes = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        ).copy()
        for size in _NGRAM_SIZES:
            ngram_starts = np.flatnonzero(remaining_bytes >= size)
            yield word_ids[ngram_starts] + batch.start, packed_bytes[
                ngram_starts
            ] & np.uint64((1 << 8 * size) - 1)


class Windows:
    """Sliding windows over texts, with each word's in-vocabulary features. A text without words has one empty window."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        words = TokenizedWords(texts)
        unique_words, inverse = words.distinct()
        self.padding = len(unique_words)
        self._words = np.append(inverse, np.int32(self.padding))
        counts = np.maximum(-((WINDOW_WORDS - words.counts) // WINDOW_STEP), 0) + 1
        self.owners = sizes_to_segment_ids(counts)
        self.bounds = sizes_to_offsets(counts)
        self._starts = (
            words.bounds[self.owners]
            + concat_ranges(np.zeros_like(counts), counts) * WINDOW_STEP
        )
        self._ends = words.bounds[1:][self.owners]

        index = pd.Index(vocabulary)
        matches = [np.empty((2, 0), np.int64)]
        for word_ids, keys in features(unique_words):
            rows = index.get_indexer(keys)
            matches.append(np.stack([word_ids[rows >= 0], rows[rows >= 0]]))
        word_ids, rows = np.hstack(matches)
        self._rows = rows[np.argsort(word_ids, kind="stable")]
        self._sizes = np.bincount(word_ids, minlength=self.padding + 1)
        self._first_rows = sizes_to_offsets(self._sizes)
        self._channels = np.where(is_word_feature(vocabulary), 0, 1)

    def __len__(self) -> int:
        return len(self.owners)

    def words(self, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return the given windows' word ids with shape (step, window), using ``padding`` past the end of a text."""
        positions = self._starts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        return self._words[np.where(positions < self._ends[window_ids], positions, -1)]

    def spell(self, word_ids: np.ndarray) -> WordEmbedder:
        rows = self._rows[
            concat_ranges(self._first_rows[word_ids], self._sizes[word_ids])
        ]
        return WordEmbedder(
            len(word_ids),
            2 * sizes_to_segment_ids(self._sizes[word_ids]) + self._channels[rows],
            rows,
        )


class WordEmbedder:
    """Builds word vectors by concatenating each word's embedding with the mean of its n-gram embeddings."""

    def __init__(self, num_words: int, slots: np.ndarray, rows: np.ndarray):
        self._words = num_words
        self._slots = slots
        self._rows = rows
        self._shares = 1 / np.bincount(slots)[slots]

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(self._slots, col[self._rows] * self._shares, 2 * self._words)
            for col in embeddings.T
        ]
        return np.stack(sums, axis=1).astype(embeddings.dtype).reshape(self._words, -1)

    def gradient(self, grad_vectors: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        grad_slots = grad_vectors.reshape(2 * self._words, -1)
        sums = [
            np.bincount(self._rows, col[self._slots] * self._shares, len(embeddings))
            for col in grad_slots.T
        ]
        return np.stack(sums, axis=1).astype(embeddings.dtype)
