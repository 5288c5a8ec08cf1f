# The insult, name and email address in this file are synthetic test data.
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mostrador.llm import jobs
from mostrador.llm.byte_bpe import get_tokenizer_path
from mostrador.llm.packing import assemble_sequences, pack_documents
from mostrador.llm.simhash import group_by_simhash
from mostrador.llm.subwords.codec import decode, encode
from tests.helpers import collect_records
from tests.llm.corpus import documents, generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "spans": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(corpus_dir, texts, toxicity_labels=()):
    doc_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "spans": "mine"}
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(doc_rows, DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    label_rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in toxicity_labels
    ]
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path, out_dir):
    passage = generate_text("passage", 60)
    labelled_texts = {
        doc_id: f"{generate_text(doc_id, 90)}{' snarkle' * (doc_id % 4 == 0)} {generate_text(-doc_id - 1, doc_id % 30)}"
        for doc_id in range(200)
    }
    injected_texts = {
        300: f"{generate_text('long', 20_000)} snarkle",
        301: labelled_texts[1],
        302: labelled_texts[2].upper(),
        303: f"{generate_text(303, 200)} {passage}",
        304: f"{passage}\n{generate_text(304, 200)}",
        305: "ba ke Zebedee ana@example.com li",
        306: None,
        307: "",
        None: generate_text("no id", 20),
    }
    texts = labelled_texts | injected_texts
    rows = [*texts.items(), (3, texts[3])]
    corpus_dir = write_corpus(
        tmp_path, rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in labelled_texts]
    )
    pieces = collect_records(
        corpus_pipeline.run(spark, corpus_dir, out_dir).orderBy(
            F.asc_nulls_last("doc_id"), "start"
        )
    )

    dropped_ids = {*range(0, 200, 4), 300, 301, 302, 307}
    expected_texts = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
    }
    expected_texts |= {304: generate_text(304, 200), 305: "ba ke [REDACTED] [EMAIL] li"}
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        assert pq.read_table(f"{out_dir}/{stage_name}.parquet").schema.equals(
            DOCUMENTS_SCHEMA
        )
    cleaned_rows = pq.read_table(f"{out_dir}/pii.parquet").sort_by("doc_id").to_pylist()
    expected_rows = [
        (doc_id, text, text and len(text), "mine")
        for doc_id, text in expected_texts.items()
    ]
    assert [tuple(row.values()) for row in cleaned_rows] == expected_rows
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    expected_token_ids = [
        token_id
        for text in expected_texts.values()
        for token_id in (*tokenizer.encode(text or "").ids, 0)
    ]
    assert (
        np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4").tolist()
        == expected_token_ids
    )


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    executed_stages = []
    failing_stages = {"d"}
    out_dir = str(tmp_path / "out")

    def make_stage(name):
        def append_name(spark, docs, corpus_dir):
            executed_stages.append(name)
            suffix = F.raise_error("stopped") if name in failing_stages else F.lit(name)
            return docs.withColumn("text", F.concat("text", suffix))

        return name, append_name

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abcde")))
    corpus_dir = write_corpus(tmp_path, [(1, "")])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, out_dir)
    failing_stages.clear()
    for _ in range(2):
        assert [
            row.text
            for row in corpus_pipeline.run(spark, corpus_dir, out_dir).collect()
        ] == ["abcde"]
    assert "".join(executed_stages) == "abcdde"
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [(1, "new ")]), out_dir)
        .first()
        .text
        == "new abcde"
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_empty_input_returns_no_groups_texts_or_sequences(spark):
    docs = documents(spark, [])
    piece_model_path = get_tokenizer_path(jobs.PIECE_MODEL)
    assert group_by_simhash(docs).collect() == []
    assert (
        encode(docs, piece_model_path).select(decode("ids", piece_model_path)).collect()
        == []
    )
    assert (
        assemble_sequences(
            pack_documents(docs, get_tokenizer_path(jobs.BYTE_TOKENIZER))
        ).collect()
        == []
    )


def test_reports_summarise_operator_output(spark, tmp_path):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    corpus_dir = write_corpus(tmp_path, [(1, None), (2, "\v10.0.0.1 \té  a@b.c\f")])
    null_text_row, pii_row = collect_records(
        jobs.personal_data(spark, corpus_dir).orderBy("doc_id")
    )
    assert list(null_text_row.values()) == [1, 0, 0, 0, 0, sha256(""), ""]
    assert list(pii_row.values()) == [
        2,
        1,
        1,
        0,
        0,
        sha256("email:14:19,ip:1:9"),
        "email:14:19,ip:1:9,term:11:12",
    ]
    passages = jobs.repeated_passages(spark, corpus_dir).orderBy("doc_id").collect()
    assert passages == [(1, 0, 0, sha256("")), (2, 3, 0, sha256("10.0.0.1 é a@b.c"))]
    assert jobs.simhash_duplicates(spark, corpus_dir).filter(
        "doc_id = 1"
    ).collect() == [(1, "0" * 16, 1)]
    assert jobs.packed_pieces(spark, corpus_dir).filter(
        "doc_id = 1"
    ).first().ids_crc32 == zlib.crc32(bytes(4))
    assert [
        row.round_trip for row in jobs.piece_round_trip(spark, corpus_dir).collect()
    ] == [True, True]


def test_detects_held_out_toxic_documents(spark, sample_dir):
    scores_df = jobs.toxicity_scores(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = collect_records(scores_df)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    predicted, is_toxic = np.array(
        [(row["predicted"], row["toxic"]) for row in rows if row["held_out"]], bool
    ).T
    assert (
        (predicted == is_toxic).mean() >= 0.92
        and predicted[is_toxic].mean() >= 0.85
        and is_toxic[predicted].mean() >= 0.7
    )
