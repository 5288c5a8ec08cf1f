"""Pack documents into training sequences with minimal padding and balanced compute cost.

Attention is masked at document boundaries, so a segment of n tokens has a linear cost in the dense layers plus a
quadratic cost in attention. Documents are hash-partitioned into pools of bounded size. Each pool allocates the
minimum number of sequences for its tokens and assigns documents, longest first, to the cheapest sequence they fit in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import release_memory
from mostrador.llm.byte_bpe import BatchTokenizer
from mostrador.llm.frames import estimate_corpus_bytes, assign_blocks

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def attention_cost(num_tokens, break_even: float):
    """Return a segment's cost in token units. At ``break_even`` tokens, the attention and linear costs are equal."""
    return num_tokens + num_tokens * num_tokens / break_even


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    break_even: float = 4096.0,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and pack the tokens into sequences of at most ``capacity``.

    Returns one row per segment: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    the token ``ids`` as little-endian uint32, ``sequence_id`` (not consecutive), ``offset`` within that sequence,
    and ``cost``. A document is split only if it fits in no sequence, and each pool of about ``pool_bytes`` of text
    leaves less than one sequence of padding. The result does not depend on partitioning.

    Null or empty text is encoded as just ``end_id``. Duplicate rows are packed separately, and null ids are
    preserved. Ties are broken by the smaller id and the earlier sequence. Other columns are ignored.
    """
    tokenizer = BatchTokenizer(tokenizer_path)
    num_pools = estimate_corpus_bytes(docs_df) // pool_bytes + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        release_memory()
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = tokenizer.encode(pool["text"].combine_chunks())
        token_ids, doc_offsets = np.insert(
            token_ids.astype("<u4"), doc_offsets[1:], end_id
        ), doc_offsets + np.arange(len(doc_offsets))
        doc_lengths = np.diff(doc_offsets)
        doc_idx, start, length, sequence_idx, offset = np.array(
            list(balance(doc_lengths, capacity, break_even)), np.int64
        ).T
        segments = [
            token_ids[pos : pos + size].tobytes()
            for pos, size in zip(doc_offsets[doc_idx] + start, length)
        ]
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "ids": pa.array(segments, pa.binary()),
                "doc_tokens": doc_lengths[doc_idx],
                "sequence_id": sequence_idx * num_pools + pool["block"][0].as_py(),
                "offset": offset,
            }
        )

    pooled_df = assign_blocks(
        docs_df.select(F.col("doc_id").cast("long"), "text"), num_pools
    )
    segments_df = pooled_df.groupBy("block").applyInArrow(pack_pool, _PIECES_SCHEMA)
    return segments_df.withColumn("cost", attention_cost(F.col("length"), break_even))


def assemble_sequences(segments_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids``, ``lengths`` for attention masking, and ``cost``."""
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    sequences_df = segments_df.groupBy("sequence_id").agg(
        sorted_segments, F.sum("cost").alias("cost")
    )
    return sequences_df.select(
        "sequence_id", token_ids, F.col("parts.length").alias("lengths"), "cost"
    )


def balance(
    doc_lengths: np.ndarray, capacity: int, break_even: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign documents to sequences, yielding (document index, start, length, sequence index, offset) per segment."""
    remainders = doc_lengths % capacity
    num_shared_sequences = sequence_idx = -(-int(remainders.sum()) // capacity)
    for doc_idx in np.flatnonzero(doc_lengths >= capacity).tolist():
        for start in range(0, doc_lengths[doc_idx] - remainders[doc_idx], capacity):
            yield doc_idx, start, capacity, sequence_idx, 0
            sequence_idx += 1

    costs = np.zeros(num_shared_sequences)
    free_capacity = np.full(num_shared_sequences, capacity)
    for doc_idx in np.argsort(-remainders, kind="stable").tolist():
        remaining = int(remainders[doc_idx])
        while remaining:
            length = min(remaining, int(free_capacity.max()))
            cheapest_idx = int(
                np.where(free_capacity >= length, costs, np.inf).argmin()
            )
            yield doc_idx, doc_lengths[
                doc_idx
            ] - remaining, length, cheapest_idx, capacity - free_capacity[cheapest_idx]
            costs[cheapest_idx] += attention_cost(length, break_even)
            free_capacity[cheapest_idx] -= length
            remaining -= length
