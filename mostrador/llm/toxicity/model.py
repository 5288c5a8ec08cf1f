"""The toxicity model, and how it is learned from a sample of labelled texts.

A label says that a text is toxic somewhere, not where. So a text scores as its worst window, and training
alternates between finding each text's worst window and learning from those windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from mostrador.llm.arrays import (
    TokenizedWords,
    sizes_to_offsets,
    hashes,
    sizes_to_segment_ids,
    concat_ranges,
    split_by_bytes,
)
from mostrador.llm.toxicity.inputs import Windows, features, is_word_feature
from mostrador.llm.toxicity.network import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
)

_EMBEDDING_SIZE = 4
_HIDDEN_UNITS = 8
_WINDOWS_PER_BATCH = 1024
_COUNT_BATCH_BYTES = 1 << 19
_MAX_FREQUENT_WORDS = 128
_MAX_DISCRIMINATIVE_FEATURES = 20_000
_MIN_EVIDENCE = 12.0
_WORDS_PER_TEXT = 5
# How likely a harmless window is to carry a toxic label. Allowing for that keeps such labels from being memorised.
_LABEL_NOISE = 0.02
_SEARCHES = 3
_STEPS_PER_SEARCH = 100
_TOXIC_PER_BATCH = 24
_CLEAN_PER_BATCH = 36


@dataclass(frozen=True)
class ToxicityModel:
    """The keys of the known features, and the network's weights with one embedding for each of them."""

    vocabulary: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability that its worst window is toxic."""
        worst = [np.empty(0)]
        for run in split_by_bytes(texts):
            windows = Windows(texts[run], self.vocabulary)
            worst.append(np.maximum.reduceat(self.logits(windows), windows.bounds[:-1]))
        return sigmoid(np.concatenate(worst))

    def logits(self, windows: Windows) -> np.ndarray:
        vectors = windows.spell(np.arange(windows.padding + 1)).vectors(
            self.weights["embeddings"]
        )
        found = []
        for first in range(0, len(windows), _WINDOWS_PER_BATCH):
            words = windows.words(slice(first, first + _WINDOWS_PER_BATCH))
            found.append(
                ForwardPass(
                    self.weights, vectors.take(words, axis=0), words != windows.padding
                ).logits
            )
        return np.concatenate(found)


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Learn from texts and their boolean labels. Without examples of both kinds, every score is near 0."""
    random = np.random.default_rng(seed)
    weights = init_weights(2 * _EMBEDDING_SIZE, _HIDDEN_UNITS, random)
    original = _deduplication_mask(texts, toxic)
    texts, toxic = texts.filter(original), toxic[original]
    if toxic.all() or not toxic.any():
        weights |= {
            "embeddings": np.zeros((0, _EMBEDDING_SIZE), np.float32),
            "output_bias": np.float32([-10]),
        }
        return ToxicityModel(np.empty(0, np.uint64), weights)

    vocabulary, leanings = _select_vocabulary(texts, toxic)
    weights["embeddings"] = random.normal(
        0, 0.01, (len(vocabulary), _EMBEDDING_SIZE)
    ).astype(np.float32)
    weights["embeddings"][:, 0] = leanings
    weights["output_bias"] -= 3
    model = ToxicityModel(vocabulary, weights)
    windows = Windows(texts, vocabulary)
    optimiser = Adam(weights, dict.fromkeys(weights, 0.01) | {"embeddings": 0.0007})

    word_leanings = (
        windows.spell(np.arange(windows.padding + 1))
        .vectors(leanings[:, None])
        .sum(axis=1)
    )
    suspicion = (word_leanings**2)[windows.words(slice(None))].sum(axis=0)
    clean_windows = np.flatnonzero(~toxic[windows.owners])
    for search in range(_SEARCHES):
        if search:
            suspicion = model.logits(windows)
        worst = np.lexsort((-suspicion, windows.owners))[windows.bounds[:-1]]
        hardest = worst[~toxic][
            np.argsort(-suspicion[worst[~toxic]])[: (~toxic).sum() // 10 + 1]
        ]
        for _ in range(_STEPS_PER_SEARCH):
            clean = [
                random.choice(pool, _CLEAN_PER_BATCH)
                for pool in (hardest, worst[~toxic], clean_windows)
            ]
            batch = np.concatenate(
                [random.choice(worst[toxic], _TOXIC_PER_BATCH), *clean]
            )
            optimiser.step(
                _compute_gradients(
                    weights, windows, batch, toxic[windows.owners[batch]], random
                )
            )
    return model


def _compute_gradients(
    weights: Weights,
    windows: Windows,
    batch: np.ndarray,
    toxic: np.ndarray,
    random: np.random.Generator,
) -> Weights:
    """The gradient of the log loss. Some windows hide their words, so that characters learn to stand alone."""
    words = windows.words(batch)
    distinct, places = np.unique(words.ravel(), return_inverse=True)
    spellings = windows.spell(distinct)
    shown = np.ones((len(batch), 2 * _EMBEDDING_SIZE), np.float32)
    shown[random.random(len(batch)) < 0.2, :_EMBEDDING_SIZE] = 0
    inputs = (
        spellings.vectors(weights["embeddings"])[places.reshape(words.shape)] * shown
    )
    run = ForwardPass(weights, inputs, words != windows.padding, training=True)
    chances = sigmoid(run.logits)
    believed = toxic * chances / (chances + _LABEL_NOISE * (1 - chances))
    found, by_input = run.gradients((chances - believed) / len(batch))
    by_vector = np.stack(
        [
            np.bincount(places, part)
            for part in (by_input * shown).reshape(len(places), -1).T
        ],
        axis=1,
    )
    return found | {"embeddings": spellings.gradient(by_vector, weights["embeddings"])}


def _deduplication_mask(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Which texts are no near copy of an earlier one with their label, going by their smallest shingle hashes.

    Many copies of one toxic text would otherwise make all of its rare words look toxic.
    """
    seen = (set(), set())
    original = np.ones(len(texts), bool)
    for run in split_by_bytes(texts, _COUNT_BATCH_BYTES):
        words = TokenizedWords(texts[run])
        distinct, places = words.distinct()
        for row, hashed in enumerate(
            np.split(hashes(distinct)[places], words.bounds[1:-1]), run.start
        ):
            smallest = set(
                np.unique(hashed[:-2] + 3 * hashed[1:-1] + 5 * hashed[2:])[:8].tolist()
            )
            original[row] = len(smallest & seen[int(toxic[row])]) < 5
            seen[int(toxic[row])].update(smallest)
    return original


def _select_vocabulary(
    texts: pa.Array, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The features worth an embedding, and how far each leans to the toxic side, to start its embedding from.

    These are the most frequent words, as context, and the features whose share of toxic texts is too high for
    chance by a likelihood-ratio test. Embeddings of all the other rare features would only memorise the sample.
    """
    keys, in_toxic = _count_features(texts.filter(toxic))
    clean_keys, clean_counts = _count_features(texts.filter(~toxic))
    in_clean = np.zeros(len(keys))
    _, shared, clean_shared = np.intersect1d(
        keys, clean_keys, assume_unique=True, return_indices=True
    )
    in_clean[shared] = clean_counts[clean_shared]

    expected = (in_toxic.sum() + 1) / (in_toxic.sum() + clean_counts.sum() + 2)
    total = in_toxic + in_clean
    evidence = in_toxic * np.log(in_toxic / (total * expected))
    evidence += in_clean * np.log(np.maximum(in_clean, 1) / (total * (1 - expected)))
    leanings = np.log((in_toxic / expected + 1) / (in_clean / (1 - expected) + 1))
    telling = (evidence >= _MIN_EVIDENCE) & (leanings > 1.5)
    most_telling = np.flatnonzero(telling)[
        np.argsort(-evidence[telling])[:_MAX_DISCRIMINATIVE_FEATURES]
    ]
    words = np.flatnonzero(is_word_feature(keys))
    chosen = np.union1d(
        most_telling, words[np.argsort(-total[words])[:_MAX_FREQUENT_WORDS]]
    )
    return keys[chosen], (np.where(telling, leanings, 0)[chosen] / 4).astype(np.float32)


def _count_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all features in ascending order, and how many different words, a few per text, have each."""
    keys, counts = np.empty(0, np.uint64), np.empty(0)
    for run in split_by_bytes(texts, _COUNT_BATCH_BYTES):
        words = TokenizedWords(texts[run])
        distinct, places = words.distinct()
        if not len(distinct):
            continue
        owners, found = map(np.concatenate, zip(*features(distinct)))
        found, numbers = np.unique(
            found[np.argsort(owners, kind="stable")], return_inverse=True
        )
        sizes = np.bincount(owners)
        rows, places = np.divmod(
            pd.unique(sizes_to_segment_ids(words.counts) * len(distinct) + places),
            len(distinct),
        )
        used = numbers[concat_ranges(sizes_to_offsets(sizes)[places], sizes[places])]
        pairs, uses = np.unique(
            np.repeat(rows, sizes[places]) * len(found) + used, return_counts=True
        )
        in_run = np.bincount(pairs % len(found), np.minimum(uses, _WORDS_PER_TEXT))
        keys, merged = np.unique(np.concatenate([keys, found]), return_inverse=True)
        counts = np.bincount(merged, np.concatenate([counts, in_run]))
    return keys, counts
