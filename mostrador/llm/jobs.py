"""Jobs that run the corpus operators on the tables in a data directory and return compact reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.best_two_fit import pack_best_two_fit
from mostrador.llm.byte_bpe import get_tokenizer_path
from mostrador.llm.conversations.openings import find_shared_prefixes
from mostrador.llm.conversations.prefix_trie import group_turns, build_prefix_trie
from mostrador.llm.conversations.report import build_trie_report
from mostrador.llm.divergence.audit import audit_sources
from mostrador.llm.frames import read_table
from mostrador.llm.language_model import fit_language_model, score_documents
from mostrador.llm.multiprobe import find_nearest_neighbours
from mostrador.llm.nn_descent import group_similar_embeddings
from mostrador.llm.packing import pack_documents
from mostrador.llm.pii import PATTERNS, sanitise
from mostrador.llm.simhash import group_by_simhash
from mostrador.llm.substrings import remove_repeated_passages
from mostrador.llm.subwords.codec import encode
from mostrador.llm.toxicity.model import ToxicityModel
from mostrador.llm.toxicity.scoring import (
    TOXICITY_THRESHOLD,
    fit_toxicity,
    toxicity_score,
)
from mostrador.llm.training_rows import build_training_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, and flag the one to keep per cluster."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans as ``kind:start:end``, with a SHA-256 digest of the pattern matches."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ).alias(kind)

    spans_by_kind = sanitise(_read_texts(spark, data_dir)).select(
        "doc_id", *map(format_spans, [*PATTERNS, "term"])
    )
    return spans_by_kind.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.concat_ws(",", *PATTERNS), 256).alias("base_sha256"),
        F.concat_ws(",", *PATTERNS, "term").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, and report each piece with a checksum of its token ids."""
    pieces = pack_documents(
        _read_texts(spark, data_dir),
        get_tokenizer_path(BYTE_TOKENIZER),
        capacity=1024,
        end_id=0,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(0, of=10)
    model = fit_language_model(
        docs.filter(~is_held_out), get_tokenizer_path(PIECE_MODEL)
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, excluding itself, of each embedding with id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, count=20
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the remainder."""
    deduplicated = remove_repeated_passages(
        _read_texts(spark, data_dir), window_words=50
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints (3-word shingles) are connected within Hamming distance 2."""
    groups = group_by_simhash(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and check that decoding them reproduces the text."""
    encoded = encode(_read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id", F.array_size("ids").alias("n_tokens"), "ids", "round_trip"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on 75% of the labels."""
    docs = _read_texts(spark, data_dir)
    score = toxicity_score(toxicity_model(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out 25% of the labels for evaluation."""
    return fit_toxicity(docs, labels.filter(~_in_fold(2, of=4)))


def tightly_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into 2048-token sequences, splitting only oversized ones; report each piece's checksum."""
    pieces = pack_best_two_fit(
        _read_texts(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        capacity=2048,
        end_id=0,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def tightly_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing from ``tightly_packed_pieces`` as padded training rows of token ids and positions."""
    return build_training_rows(
        pack_best_two_fit(
            _read_texts(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
        )
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report term distribution divergence between each language's sources, and their top 200 overrepresented terms."""
    return audit_sources(
        read_table(spark, data_dir, "documents"), min_docs=3, top_terms=200
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation prefix with the number of conversations sharing it and the words sharing would save."""
    return build_trie_report(
        build_prefix_trie(group_turns(read_table(spark, data_dir, "conversations")))
    )


def conversation_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leading turns each conversation shares with an earlier one, so that training can skip them."""
    return find_shared_prefixes(
        build_prefix_trie(group_turns(read_table(spark, data_dir, "conversations")))
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
