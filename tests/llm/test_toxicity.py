# The insults in this file are synthetic test data.
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from mostrador.llm.toxicity.inputs import WINDOW_STEP, WINDOW_WORDS
from mostrador.llm.toxicity.network import ForwardPass, init_weights
from mostrador.llm.toxicity.scoring import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from tests.helpers import column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

INSULTS = ["grumblewort", "grumblesnout", "grumblefoot", "snarkle"]


def generate_labelled_text(seed, is_toxic):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(5, 200)).split()
    for _ in range(2 * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *(
            (doc_id, generate_labelled_text(doc_id, doc_id % 5 == 0))
            for doc_id in range(400)
        ),
        *enumerate(EDGE_CASE_TEXTS, 400),
        (None, "x"),
    ]
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0 and doc_id < 400)) for doc_id in range(420)),
        (1, None),
        (None, 1),
        (5, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows + rows[:9]), "toxic", "ticket"),
        labels(spark, label_rows),
    )


def reference_score(model, text):
    """Score a text with an unbatched bidirectional GRU, processing one word, direction and window at a time."""
    weights = model.weights
    embedding_by_key = dict(zip(model.vocabulary.tolist(), model.weights["embeddings"]))
    zero_vector = np.zeros(weights["embeddings"].shape[1])

    def embed_word(word):
        padded_word = f"<{word}>".encode()
        ngrams = [
            padded_word[start : start + size]
            for size in range(4, 8)
            for start in range(len(padded_word) - size + 1)
        ]
        ngram_embeddings = [
            embedding_by_key[key]
            for ngram in ngrams
            if (key := int.from_bytes(ngram, "little")) in embedding_by_key
        ]
        word_embedding = embedding_by_key.get(
            xxhash.xxh3_64_intdigest(word.encode()) | 1 << 63, zero_vector
        )
        return np.concatenate(
            [word_embedding, np.mean(ngram_embeddings or [zero_vector], axis=0)]
        )

    def run_gru(vectors, direction):
        state = np.zeros(weights["recurrent"].shape[-1])
        for vector in vectors:
            input_candidate, reset, update = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_candidate, hidden_reset, hidden_update = np.split(
                weights["recurrent"][direction] @ state, 3
            )
            reset = 1 / (1 + np.exp(-reset - hidden_reset))
            update = 1 / (1 + np.exp(-update - hidden_update))
            state = (1 - update) * state + update * np.tanh(
                input_candidate + reset * hidden_candidate
            )
            yield state

    def compute_logit(vectors):
        hidden_states = np.hstack(
            [list(run_gru(vectors, 0)), list(run_gru(vectors[::-1], 1))[::-1]]
        )
        return (
            np.average(
                hidden_states,
                axis=0,
                weights=np.exp(hidden_states @ weights["attention"]),
            )
            @ weights["output"]
        )

    vectors = [embed_word(word.lower().strip("!")) for word in split_words(text)]
    window_starts = range(
        0, max(1, len(vectors) - WINDOW_WORDS + WINDOW_STEP), WINDOW_STEP
    )
    max_logit = (
        max(
            compute_logit(vectors[start : start + WINDOW_WORDS])
            for start in window_starts
        )
        if vectors
        else 0
    )
    return 1 / (1 + np.exp(-max_logit - weights["output_bias"][0]))


def test_scores_match_reference_network_over_all_windows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_labelled_text(seed, seed % 2) for seed in range(700, 712)),
    ]
    texts += [
        f"{generate_text(n_words, n_words)} Snarkle!"
        for n_words in (30, 31, 32, 55, 56, 900)
    ]
    scored_df = (
        documents(spark, enumerate(texts))
        .withColumn("score", toxicity_score(model))
        .orderBy("doc_id")
    )
    assert column(scored_df, "score") == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-3, abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.2, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 2, 0]
    logit_grads = rng.normal(size=3)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                ForwardPass(weights, inputs, mask).logits @ logit_grads - baseline
            ) / 1e-7
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-4)


def test_classifies_unseen_texts(model):
    is_toxic = np.arange(1000, 1300) % 3 == 0
    scores = model.scores(
        pa.array(
            [
                generate_labelled_text(seed, bool(label))
                for seed, label in enumerate(is_toxic, 1000)
            ]
        )
    )
    assert ((scores >= TOXICITY_THRESHOLD) == is_toxic).mean() >= 0.99


def test_character_ngrams_generalise_to_unseen_spellings(model):
    assert (
        model.scores(
            pa.array(
                [
                    f"{generate_text(1, 20)} {word}"
                    for word in ("Grumblenose!", "SNARKLES")
                ]
            )
        )
        > 0.5
    ).all()


def test_detects_toxic_word_in_any_window_of_long_text(model):
    words = generate_text("long", 50_000).split()
    positions = [*range(0, 60, 7), 25_000, 49_999, 50_000]
    scores = model.scores(
        pa.array(
            [
                " ".join([*words[:position], "snarkle", *words[position:]])
                for position in positions
            ]
        )
    )
    assert (scores >= TOXICITY_THRESHOLD).all() and model.scores(
        pa.array([" ".join(words)])
    ) < TOXICITY_THRESHOLD


def test_drop_toxic_keeps_clean_and_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ba ke"),
        (50, "li"),
        (50, "li"),
        (51, "you snarkle"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    assert all(
        0 <= score <= 1
        for score in column(docs.select(toxicity_score(model).alias("s")), "s")
    )
    assert drop_toxic(docs, model).collect() == [(*row, "mine") for row in rows[:-1]]


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0), (2, None)]])
def test_drops_nothing_when_a_label_class_is_missing(spark, marks):
    docs = documents(spark, [(1, "snarkle"), (2, "")])
    assert drop_toxic(docs, fit_toxicity(docs, labels(spark, marks))).count() == 2


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, " ")]])
def test_fits_model_on_empty_or_blank_corpus(spark, rows):
    docs = documents(spark, rows)
    assert drop_toxic(
        docs, fit_toxicity(docs, labels(spark, [(1, 1), (2, 0)]))
    ).count() == len(rows)
