import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from mostrador.llm.byte_bpe import get_tokenizer_path
from mostrador.llm.subwords.codec import decode, encode
from tests.helpers import column, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def bpe_path():
    return get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture
def unigram_path(tmp_path):
    """Write a small unigram model with random scores as hand-encoded protobuf and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    texts = sorted(
        {*"ab▁", *("".join(rng.choices("ab▁", k=rng.randint(2, 6))) for _ in range(80))}
    )
    path = Path(tmp_path, "unigram.model")
    path.write_bytes(
        encode_piece("<unk>", 0, 2)
        + b"".join(encode_piece(text, -rng.uniform(2, 9), 1) for text in texts)
    )
    return str(path)


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *" \n\t.=-aeé漢🙂\U000e0101\U0010ffff",
        " ",
        "   ",
        "the",
        "ing",
        "tion",
        "<s>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        "a" * 301,
        " " * 70,
        "=" * 99,
        "internationalization" * 9,
    ]


@pytest.mark.parametrize(
    ("giant_bytes", "chunk"), [(1 << 16, 512), (1 << 16, 5), (0, 3), (20, 17)]
)
def test_bpe_ids_match_sentencepiece_and_round_trip(
    spark, bpe_path, giant_bytes, chunk
):
    texts = make_edge_case_texts()
    reference = SentencePieceProcessor(model_file=bpe_path)
    encoded_df = encode(
        documents(spark, enumerate(texts)), bpe_path, giant_bytes, chunk
    )
    rows = collect_records(encoded_df.withColumn("restored", decode("ids", bpe_path)))
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        assert row["ids"] == (
            None if row["text"] is None else reference.encode(row["text"])
        )
        assert (
            row["restored"] == row["text"] == texts[row["doc_id"]] and row["round_trip"]
        )


def test_oversized_texts_are_fully_encoded(spark, bpe_path):
    texts = [generate_text(1, 40_000), generate_text(2, 40_000).replace(" ", "")]
    rows = collect_records(encode(documents(spark, enumerate(texts)), bpe_path))
    expected = SentencePieceProcessor(model_file=bpe_path).encode(texts)
    assert {row["doc_id"]: row["ids"] for row in rows} == dict(enumerate(expected))


@pytest.mark.parametrize(("giant_bytes", "chunk"), [(1 << 16, 512), (0, 4)])
def test_unigram_segmentation_likelihood_matches_sentencepiece(
    spark, unigram_path, giant_bytes, chunk
):
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_file=unigram_path)
    texts = ["".join(rng.choices("aaabbb ?", k=rng.randint(0, 60))) for _ in range(200)]
    encoded_df = encode(
        documents(spark, enumerate(texts)), unigram_path, giant_bytes, chunk
    )
    rows = collect_records(
        encoded_df.withColumn("restored", decode("ids", unigram_path))
    )
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference.encode(row["text"])
        assert sorted(row["ids"]) == sorted(expected)
        assert row["restored"] == reference.decode(expected)
        assert row["round_trip"] == (row["restored"] == row["text"])


def test_decode_handles_special_null_and_out_of_range_ids(spark, bpe_path):
    reference = SentencePieceProcessor(model_file=bpe_path)
    valid_ids = [
        [],
        [1, *reference.encode("hi there"), 2],
        [*reference.encode("a"), 3 + 0xE6, 3 + 0xBC, 0],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*valid_ids, None, [None, -5, 1 << 30]]], "ids array<int>"
    )
    decoded_df = ids_df.select(decode("ids", bpe_path).alias("text"))
    assert column(decoded_df, "text") == [*map(reference.decode, valid_ids), None, ""]


def test_encode_preserves_rows_and_columns(spark, bpe_path):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a giant"), (1, "a giant"), (1, "a giant"), (1, "a")]),
        "key",
        "ids",
    )
    encoded_df = encode(docs_df, bpe_path, giant_bytes=3)
    assert encoded_df.columns == [*docs_df.columns, "round_trip"]
    assert sorted((len(row.ids), row.key) for row in encoded_df.collect()) == [
        (1, "mine"),
        *[(2, "mine")] * 3,
    ]
    assert encode(documents(spark, []), bpe_path).collect() == []
