"""Small synthetic corpora and embeddings, plus reference implementations for checking results."""

import random
import re

import numpy as np

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS",
    "ÀÉ ñ\xa0x 漢字 🙂\u2003y\x85z",
    "\vin and\fout\r\n",
    "\x00 nul",
]
SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add a string column for each name, to test for collisions with an operator's own column names."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def embeddings(spark, rows, element_type="float"):
    data = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return spark.createDataFrame(data, f"vec_id long, embedding array<{element_type}>")


def make_invalid_vectors(dimension):
    padding = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
    ]


def connected_component_labels(adjacency):
    """Label each node of a boolean adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (
            min_neighbour_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return labels
