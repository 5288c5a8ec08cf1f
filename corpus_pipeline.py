"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and the toxicity ``labels.parquet``. Each stage writes a Parquet table
that the next stage reads, so an executor failure only recomputes part of one stage and intermediate results can be
inspected. An interrupted run resumes after its last completed stage when restarted with the same directories.

Every stage processes texts without truncation and returns an empty table for empty input. Extra columns pass
through unchanged, regardless of their names, until the final stage, which ignores them.
"""

from __future__ import annotations

import argparse
from hashlib import sha256
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.byte_bpe import get_tokenizer_path
from mostrador.llm.frames import read_table
from mostrador.llm.jobs import BYTE_TOKENIZER, toxicity_model
from mostrador.llm.packing import pack_documents
from mostrador.llm.pii import sanitise
from mostrador.llm.simhash import drop_near_duplicates
from mostrador.llm.substrings import remove_repeated_passages
from mostrador.llm.toxicity.scoring import drop_toxic
from mostrador.session import build_session, resolve_output_dir
from mostrador.sources.files import Folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    All documents are kept if there are no labels. Null text is scored as an empty string, and duplicate rows are
    either all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words that also occur in a document with a smaller id. Rows left empty are kept."""
    return _apply_text_operator(
        docs, lambda text_df: remove_repeated_passages(text_df, window_words=50)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it. All rows are kept, and null text stays null."""
    return _apply_text_operator(docs, sanitise)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows and pack the chunks into 1024-token sequences. Null text is treated as empty."""
    return pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), capacity=1024, end_id=0
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each under ``out_dir``, and return the packed chunks.

    A completed stage writes a marker file with its table name to ``_stages`` and is skipped while its input is
    unchanged. Output is never overwritten: if an earlier attempt left ``NAME.parquet``, ``NAME-2.parquet`` is written.
    """
    output_folder = Folder(spark, resolve_output_dir(spark, out_dir))
    markers = Folder(spark, f"{output_folder.uri}/_stages")
    docs = read_table(spark, sf_dir, "documents")
    lineage = " ".join(
        Folder(spark, f"{sf_dir}/{table}.parquet").stamp()
        for table in ("documents", "labels")
    )
    for name, stage in STAGES:
        marker = f"{name}-{sha256(lineage.encode()).hexdigest()[:32]}"
        if marker not in markers:
            candidate_names = (
                f"{name}-{attempt}" if attempt > 1 else name for attempt in count(1)
            )
            table = next(
                table
                for table in candidate_names
                if f"{table}.parquet" not in output_folder
            )
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_folder.uri}/{table}.parquet"
            )
            markers.create_text(marker, table)
        docs = read_table(spark, output_folder.uri, markers.read_text(marker))
        lineage = marker
    return docs


def _apply_text_operator(docs: DataFrame, operator) -> DataFrame:
    """Apply ``operator`` to the text column and recompute ``n_chars`` if present. Other columns are unchanged."""
    passthrough_struct = F.struct("*").dropFields("text").alias("others")
    result_df = operator(docs.select("doc_id", "text", passthrough_struct)).select(
        "others.*", "text"
    )
    if "n_chars" in docs.columns:
        result_df = result_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return result_df.to(docs.schema.toNullable())


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
